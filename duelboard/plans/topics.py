"""Topic jobs over the opening prompts of the vote log.

Two ways to label prompts with topics:

* category topics: the pair's first category label (a fixed, checkable labelling, with every
  tenth prompt held back as an outlier) feed term counts, top terms, sizes, samples and
  outlier reassignment;
* clustered topics: TF-IDF prompt vectors, reduced to ten dimensions and clustered by
  k-means, for the open-ended topic model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duelboard.operators import topics as TP
from duelboard.operators.encoding import Encoder, character_profile, encode_prompts
from duelboard.plans.common import tables
from duelboard.session import cut_lineage, fresh_dir


def deduplicated_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TP.prompt_dedup(tables(spark, data_dir).votes())


def cleaned_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TP.stopword_removal(deduplicated_prompts(spark, data_dir))


def _category_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return TP.category_topics(TP.prompt_dedup(t.votes()), t.pairs(), t.vocab())


def category_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TP.ngram_counts(_category_labelled(spark, data_dir))


def category_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return TP.topic_terms(TP.term_weights(category_term_counts(spark, data_dir)))


def category_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = _category_labelled(spark, data_dir)
    terms = TP.topic_terms(TP.term_weights(TP.ngram_counts(labelled)))
    return TP.topic_sizes(labelled, terms)


def category_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = _category_labelled(spark, data_dir)
    return TP.topic_samples(labelled, TP.seeded_strength(F.col("id")))


def category_outliers_by_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier reassignment; the term weights feed three branches (idf, topic vectors and
    their norms), so they are computed once and stored."""
    labelled = _category_labelled(spark, data_dir)
    return TP.outliers_by_similarity(labelled, cut_lineage(TP.term_weights(TP.ngram_counts(labelled))))


def category_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes, terms and labels of the category topics after their outliers have moved."""
    labelled = cut_lineage(_category_labelled(spark, data_dir))
    counts = cut_lineage(TP.term_counts(labelled))
    weights = cut_lineage(TP.term_weights(TP.shared_terms(counts)))
    return TP.topic_refresh(labelled, TP.outliers_by_similarity(labelled, weights), counts)


# ---- clustered topics ------------------------------------------------------------------

def vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return TP.prompt_vectors(deduplicated_prompts(spark, data_dir))


def encoded_prompts(spark: SparkSession, data_dir: str, encoder: Encoder = character_profile) -> DataFrame:
    """A vector per distinct prompt from the caller's encoder."""
    return encode_prompts(deduplicated_prompts(spark, data_dir), encoder)


def reduced_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return TP.vector_reduction(vectors(spark, data_dir))


def clustered_prompts(prompts: DataFrame) -> DataFrame:
    """Prompts with their k-means topic and strength (vectors built and reduced on the way).

    The reduced vectors are checkpointed: k-means reads them many times.
    """
    reduced = cut_lineage(TP.vector_reduction(TP.prompt_vectors(prompts)))
    assigned = TP.topic_assignment(reduced)
    return prompts.join(assigned, "id")


def assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustered_prompts(deduplicated_prompts(spark, data_dir)).select("id", "topic", "strength")


def hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = cut_lineage(clustered_prompts(deduplicated_prompts(spark, data_dir)))
    # both are read several times: the terms are counted once
    counts = cut_lineage(TP.ngram_counts(labelled))
    return TP.topic_hierarchy(cut_lineage(TP.term_weights(counts)))


def outliers_by_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = cut_lineage(clustered_prompts(deduplicated_prompts(spark, data_dir)))
    return TP.outliers_by_distribution(labelled, TP.term_weights(TP.ngram_counts(labelled)))


def topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic job end to end: clusters, reduced outliers, top terms, sizes and samples.

    Outliers move by similarity, those left by distribution; then sizes, terms and labels are
    brought up to date. The refreshed topics, the samples and the hierarchy are written under the
    job's output folder; the returned table has one row per prompt with its topic, strength, the
    topic after outlier reduction and that topic's label.
    """
    labelled = cut_lineage(clustered_prompts(deduplicated_prompts(spark, data_dir)))
    counts = cut_lineage(TP.term_counts(labelled))
    weights = cut_lineage(TP.term_weights(TP.shared_terms(counts)))
    by_similarity = cut_lineage(TP.outliers_by_similarity(labelled, weights).select("id", "new_topic"))
    left = labelled.join(by_similarity.where("new_topic = -1"), "id", "left_semi")
    by_distribution = TP.outliers_by_distribution(left, weights).select("id", "new_topic")
    moves = cut_lineage(by_similarity.where("new_topic <> -1").unionByName(by_distribution))
    root = fresh_dir(spark, "topic-model")
    TP.topic_refresh(labelled, moves, counts).write.parquet(f"{root}/topics")
    TP.topic_samples(labelled, F.col("strength")).write.parquet(f"{root}/topic_samples")
    TP.topic_hierarchy(weights).write.parquet(f"{root}/topic_hierarchy")
    labels = spark.read.parquet(f"{root}/topics").select(F.col("topic").alias("final_topic"), "label")
    return (
        labelled.join(moves, "id", "left")
        .select("id", "opening_msg", "topic", "strength", F.coalesce("new_topic", "topic").alias("final_topic"))
        .join(F.broadcast(labels), "final_topic", "left")
        .select("id", "opening_msg", "topic", "strength", "final_topic", "label")
    )


# ---- reference SQL -------------------------------------------------------------------
# The category-topic results stated in plain SQL over the raw tables; tests run these in
# DuckDB and compare.

_STOP_WORDS_SQL = "[" + ", ".join(f"'{w}'" for w in TP.DEFAULT_STOP_WORDS) + "]"

DEDUPLICATED_PROMPTS_SQL = """
SELECT id, conversation_pair_id, opening_msg, lower(opening_msg) AS opening_msg_lower
FROM (
  SELECT v.*, row_number() OVER (PARTITION BY opening_msg ORDER BY timestamp, id) AS rn
  FROM arena_votes v WHERE opening_msg IS NOT NULL
)
WHERE rn = 1
"""

CLEANED_PROMPTS_SQL = f"""
SELECT id, opening_msg,
       array_to_string(list_filter(regexp_split_to_array(opening_msg, '[ \\t\\n\\x0B\\f\\r]+'),
                                   lambda p: p <> '' AND NOT list_contains({_STOP_WORDS_SQL}, p)), ' ') AS cleaned
FROM ({DEDUPLICATED_PROMPTS_SQL})
"""

_LABELLED_SQL = f"""
SELECT p.id, p.opening_msg, p.opening_msg_lower,
       CAST(CASE WHEN p.id % 10 = 0 THEN -1 WHEN v.position IS NOT NULL THEN v.position - 1 ELSE -1 END AS INTEGER) AS topic
FROM ({DEDUPLICATED_PROMPTS_SQL}) p
LEFT JOIN arena_pairs ap USING (conversation_pair_id)
LEFT JOIN category_vocab v ON v.category = ap.categories[1]
"""

_PROMPT_GRAMS_SQL = f"""
WITH toks AS (
  SELECT id, topic,
         list_filter(regexp_extract_all(opening_msg_lower, '[\\p{{L}}\\p{{N}}]{{2,}}'),
                     lambda t: NOT list_contains({_STOP_WORDS_SQL}, t)) AS toks
  FROM ({_LABELLED_SQL})
)
SELECT t.id, t.topic, array_to_string(t.toks[g.i : g.i + w.n - 1], ' ') AS term
FROM toks t
CROSS JOIN (VALUES (1), (2), (3)) w(n)
CROSS JOIN LATERAL generate_series(1, len(t.toks) - w.n + 1) g(i)
"""

CATEGORY_TERM_COUNTS_SQL = f"""
WITH counts AS (SELECT topic, term, count(*) AS count FROM ({_PROMPT_GRAMS_SQL}) GROUP BY topic, term)
SELECT topic, term, count FROM counts
WHERE term IN (SELECT term FROM counts GROUP BY term HAVING count(*) >= 2)
"""

_TERM_WEIGHTS_SQL = f"""
WITH c AS ({CATEGORY_TERM_COUNTS_SQL}),
per_topic AS (SELECT topic, sum(count) AS topic_total FROM c GROUP BY topic),
per_term AS (SELECT term, sum(count) AS f FROM c GROUP BY term),
avg_total AS (SELECT CAST(sum(topic_total) AS DOUBLE) / count(*) AS a FROM per_topic)
SELECT c.topic, c.term, (CAST(c.count AS DOUBLE) / pt.topic_total) * ln(1 + avg_total.a / pf.f) AS weight
FROM c JOIN per_topic pt USING (topic) JOIN per_term pf USING (term), avg_total
"""

CATEGORY_TOP_TERMS_SQL = f"""
SELECT topic, position, term, weight FROM (
  SELECT topic, term, weight,
         CAST(row_number() OVER (PARTITION BY topic ORDER BY weight DESC, term) AS INTEGER) AS position
  FROM ({_TERM_WEIGHTS_SQL})
)
WHERE position <= 10
"""

CATEGORY_SIZES_SQL = f"""
WITH sizes AS (
  SELECT topic, count(*) AS n_prompts FROM ({_LABELLED_SQL})
  WHERE topic BETWEEN 0 AND 99 GROUP BY topic
),
labels AS (
  SELECT topic, string_agg(term, ', ' ORDER BY position) AS label
  FROM ({CATEGORY_TOP_TERMS_SQL}) WHERE position <= 9 GROUP BY topic
)
SELECT s.topic, s.n_prompts, coalesce(l.label, '') AS label FROM sizes s LEFT JOIN labels l USING (topic)
"""

# h(x): the integer of the first 8 hex digits of md5(x)
_STRENGTH_SQL = "(CAST('0x' || substr(md5('s:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) % 1000) / 1000.0"
_SAMPLE_KEY_SQL = "CAST('0x' || substr(md5('20:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT)"

CATEGORY_SAMPLES_SQL = f"""
WITH scored AS (SELECT *, {_STRENGTH_SQL} AS strength FROM ({_LABELLED_SQL})),
threshold AS (SELECT quantile_cont(strength, 0.8) AS thr FROM scored),
eligible AS (
  SELECT s.topic, s.id, s.opening_msg, s.strength, {_SAMPLE_KEY_SQL} AS sample_key
  FROM scored s, threshold
  WHERE s.topic <> -1 AND s.strength >= threshold.thr
    AND len(list_filter(regexp_split_to_array(s.opening_msg, '[ \\t\\n\\x0B\\f\\r]+'), lambda p: p <> '')) >= 5
)
SELECT topic, id, opening_msg, strength FROM (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY sample_key, id) AS rn FROM eligible
)
WHERE rn <= 20
"""

# cosine between each outlier prompt's term vector and each topic's term-weight vector
CATEGORY_OUTLIERS_SQL = f"""
WITH c AS ({CATEGORY_TERM_COUNTS_SQL}),
per_topic AS (SELECT topic, sum(count) AS topic_total FROM c GROUP BY topic),
avg_total AS (SELECT CAST(sum(topic_total) AS DOUBLE) / count(*) AS a FROM per_topic),
idf AS (SELECT term, ln(1 + avg_total.a / sum(count)) AS idf FROM c, avg_total GROUP BY term, avg_total.a),
topic_vec AS (
  SELECT c.topic, c.term, (CAST(c.count AS DOUBLE) / pt.topic_total) * idf.idf AS weight
  FROM c JOIN per_topic pt USING (topic) JOIN idf USING (term) WHERE c.topic >= 0
),
topic_norm AS (SELECT topic, sqrt(sum(weight * weight)) AS n FROM topic_vec GROUP BY topic),
outliers AS (SELECT id FROM ({_LABELLED_SQL}) WHERE topic = -1),
occ AS (
  SELECT g.id, g.term, count(*) AS occ
  FROM ({_PROMPT_GRAMS_SQL}) g JOIN idf USING (term) WHERE g.topic = -1 GROUP BY g.id, g.term
),
doc_vec AS (
  SELECT o.id, o.term, CAST(o.occ AS DOUBLE) / sum(o.occ) OVER (PARTITION BY o.id) * idf.idf AS v
  FROM occ o JOIN idf USING (term)
),
doc_norm AS (SELECT id, sqrt(sum(v * v)) AS n FROM doc_vec GROUP BY id),
cosines AS (
  SELECT d.id, t.topic, sum(d.v * t.weight) / (any_value(dn.n) * any_value(tn.n)) AS cosine
  FROM doc_vec d JOIN topic_vec t USING (term) JOIN doc_norm dn USING (id) JOIN topic_norm tn USING (topic)
  GROUP BY d.id, t.topic
),
best AS (
  SELECT id, topic, cosine FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY cosine DESC, topic) AS rn FROM cosines
  ) WHERE rn = 1
)
SELECT o.id,
       CAST(CASE WHEN coalesce(b.cosine, 0.0) >= 0.1 THEN b.topic ELSE -1 END AS INTEGER) AS new_topic,
       coalesce(b.cosine, 0.0) AS similarity
FROM outliers o LEFT JOIN best b USING (id)
"""

# the category topics once more, after outliers have moved to the topics found above
_MOVED_SQL = f"""
SELECT l.id, l.opening_msg, l.opening_msg_lower, coalesce(o.new_topic, l.topic) AS topic, l.topic AS old_topic
FROM ({_LABELLED_SQL}) l LEFT JOIN ({CATEGORY_OUTLIERS_SQL}) o USING (id)
"""

CATEGORY_REFRESH_SQL = f"""
WITH sizes AS (
  SELECT topic, count(*) AS n_prompts, count(*) FILTER (WHERE old_topic = -1 AND topic <> -1) AS n_moved
  FROM ({_MOVED_SQL}) GROUP BY topic
),
best AS (
  SELECT topic, list(term ORDER BY position) AS terms
  FROM ({CATEGORY_TOP_TERMS_SQL.replace(_LABELLED_SQL, _MOVED_SQL)}) GROUP BY topic
)
SELECT topic, n_prompts, n_moved, coalesce(terms, []) AS terms,
       coalesce(array_to_string(terms[1:9], ', '), '') AS label
FROM sizes LEFT JOIN best USING (topic)
"""
