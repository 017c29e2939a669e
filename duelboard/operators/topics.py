"""Topics of the opening prompts: dedup, term extraction, class-based term weights, clusters.

Documents are prompts; a topic is a label per prompt (from a caller's rule or from k-means).
Term statistics are group-bys over exploded n-grams; per-topic top-k lists use a two-stage
top-k (per topic and salt bucket, then per topic) so a huge topic never sorts in one task.
Similarities between prompts and topics are joins on the term, whose fan-out is bounded by
the number of topics, never all pairs of prompts.

Class-based term weight of term x in topic c: tf(x, c) * ln(1 + A / f(x)), where tf is the
term's share of the topic's term occurrences, f the term's occurrences over all topics and A
the mean number of term occurrences per topic.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import IDF, PCA, HashingTF, Normalizer
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duelboard.functions.columns import md5_prefix_int
from duelboard.operators.quantiles import exact_quantile
from duelboard.session import cut_lineage

# Default stop words removed before term extraction (English function words and courtesy
# words of prompts); matching is case-sensitive.
DEFAULT_STOP_WORDS = (
    "the", "a", "of", "to", "and", "in", "for", "on", "with", "my", "is", "how", "what", "why",
    "can", "you", "please", "about", "this", "that", "some", "me",
)
WHITESPACE = r"\s+"
TOKEN = r"([\p{L}\p{N}]{2,})"
MAX_NGRAM = 3


def prompt_dedup(votes: DataFrame) -> DataFrame:
    """One row per exact opening text, from its earliest vote by (timestamp, id), with a
    lower-case copy. A min over a struct combines map-side, so popular prompts repeated
    verbatim collapse before the shuffle; texts are told apart by digest, not sorted whole."""
    first = F.min(F.struct("timestamp", "id", "conversation_pair_id")).alias("v")
    text = F.first("opening_msg").alias("opening_msg")
    return (
        votes.where(F.col("opening_msg").isNotNull())
        .groupBy(F.sha2(F.col("opening_msg").cast("binary"), 256).alias("_digest"))
        .agg(first, text)
        .select(
            F.col("v.id").alias("id"),
            F.col("v.conversation_pair_id").alias("conversation_pair_id"),
            "opening_msg",
            F.lower("opening_msg").alias("opening_msg_lower"),
        )
    )


def stopword_removal(prompts: DataFrame, stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """Split on runs of white space, drop empty pieces and stop words, rejoin with spaces."""
    pieces = F.split(F.col("opening_msg"), WHITESPACE)
    kept = F.filter(pieces, lambda p: (p != F.lit("")) & ~p.isin(*stop_words))
    return prompts.select("id", "opening_msg", F.array_join(kept, " ").alias("cleaned"))


def tokens(text_lower: Column, stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> Column:
    """Maximal runs of two or more letters or digits, stop words removed, in order."""
    found = F.regexp_extract_all(text_lower, F.lit(TOKEN), 1)
    return F.filter(found, lambda t: ~t.isin(*stop_words))


def ngrams(toks: Column, max_n: int = MAX_NGRAM) -> Column:
    """Every run of 1 to max_n consecutive tokens, joined by one space.

    Runs of n come from those of n - 1 and the tokens after them, in time linear in the prompt.
    """
    toks = F.coalesce(toks, F.array().cast("array<string>"))
    parts = [toks]
    for n in range(2, max_n + 1):
        count = F.greatest(F.size(toks) - F.lit(n - 1), F.lit(0))
        parts.append(F.zip_with(F.slice(parts[-1], 1, count), F.slice(toks, n, count), lambda a, b: F.concat_ws(" ", a, b)))
    return F.flatten(F.array(*parts))


def placed_ngrams(toks: Column, max_n: int = MAX_NGRAM) -> Column:
    """The n-grams of `ngrams` with the place of their first token: structs of begin (from 1) and term."""
    places = F.flatten(
        F.array(*[F.when(F.size(toks) >= n, F.sequence(F.lit(1), F.size(toks) - F.lit(n - 1))).otherwise(F.array().cast("array<int>")) for n in range(1, max_n + 1)])
    )
    return F.arrays_zip(places.alias("begin"), ngrams(toks, max_n).alias("term"))


def category_topics(prompts: DataFrame, pairs: DataFrame, vocab: DataFrame) -> DataFrame:
    """Topic labels from the pair's first category: its vocabulary position - 1, or -1 when
    the label is missing or unknown, the pair is unknown, or the id is a multiple of ten
    (a held-back outlier share)."""
    first = pairs.select("conversation_pair_id", F.get(F.col("categories"), 0).alias("_label"))
    positions = F.broadcast(vocab.select(F.col("category").alias("_label"), "position"))
    joined = prompts.join(first, "conversation_pair_id", "left").join(positions, "_label", "left")
    topic = (
        F.when(F.col("id") % 10 == 0, F.lit(-1))
        .when(F.col("position").isNotNull(), F.col("position") - 1)
        .otherwise(F.lit(-1))
        .cast("int")
    )
    return joined.select(*prompts.columns, topic.alias("topic"))


def with_tokens(df: DataFrame, keep: Sequence[str], stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """`keep` columns plus the prompt's tokens as a column `_toks`.

    The tokens are a column of their own (not an inlined expression) so the regex runs once
    per prompt, not once per n-gram slice.
    """
    return df.select(*keep, tokens(F.col("opening_msg_lower"), stop_words).alias("_toks"))


def prompt_terms(prompts: DataFrame, stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """One row per n-gram occurrence: (id, topic, term)."""
    toks = with_tokens(prompts, ["id", "topic"], stop_words)
    return toks.select("id", "topic", F.explode(ngrams(F.col("_toks"))).alias("term"))


def term_counts(labelled: DataFrame, stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """Occurrences of each term per topic."""
    return prompt_terms(labelled, stop_words).groupBy("topic", "term").agg(F.count(F.lit(1)).alias("count"))


def shared_terms(counts: DataFrame, min_topics: int = 2) -> DataFrame:
    """Only the terms found in at least `min_topics` topics."""
    spread = F.count(F.lit(1)).over(Window.partitionBy("term"))
    return counts.withColumn("_topics", spread).where(F.col("_topics") >= min_topics).drop("_topics")


def ngram_counts(labelled: DataFrame, stop_words: Sequence[str] = DEFAULT_STOP_WORDS, min_topics: int = 2) -> DataFrame:
    """Occurrences of each term per topic, for terms found in at least `min_topics` topics."""
    return shared_terms(term_counts(labelled, stop_words), min_topics)


def moved_term_counts(counts: DataFrame, moved: DataFrame, stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """Term counts after prompts have moved (id, opening_msg_lower, topic, new_topic).

    Only the moved prompts are read again: their terms are taken off the old topic and added to
    the new one. `counts` must hold all terms, those of a single topic too.
    """
    sides = F.array(
        F.struct(F.col("topic"), F.lit(-1).alias("count")), F.struct(F.col("new_topic").alias("topic"), F.lit(1).alias("count"))
    )
    terms = with_tokens(moved.where("topic <> new_topic"), ["topic", "new_topic"], stop_words)
    changes = terms.select("topic", "new_topic", F.explode(ngrams(F.col("_toks"))).alias("term")).select("term", F.inline(sides))
    together = counts.select("topic", "term", "count").unionByName(changes)
    return together.groupBy("topic", "term").agg(F.sum("count").alias("count")).where("count > 0")


def topic_refresh(
    labelled: DataFrame, moves: DataFrame, counts: DataFrame, k: int = 10, label_terms: int = 9
) -> DataFrame:
    """Every topic's size, best terms and label after outlier prompts have moved.

    `labelled` are the prompts with their old topics, `moves` the new topic of each outlier (id,
    new_topic), `counts` the old topics' `term_counts`. A topic without terms has an empty list
    and label.
    """
    outliers = labelled.where(F.col("topic") == -1).join(moves.select("id", "new_topic"), "id")
    moved = cut_lineage(outliers.select("id", "opening_msg_lower", "topic", "new_topic").where("new_topic <> -1"))
    sides = F.array(
        F.struct(F.lit(-1).alias("topic"), F.lit(-1).alias("n"), F.lit(0).alias("came")),
        F.struct(F.col("new_topic").alias("topic"), F.lit(1).alias("n"), F.lit(1).alias("came")),
    )
    sizes = (
        labelled.select("topic", F.lit(1).alias("n"), F.lit(0).alias("came"))
        .unionByName(moved.select(F.inline(sides)))
        .groupBy("topic")
        .agg(F.sum("n").alias("n_prompts"), F.sum("came").alias("n_moved"))
        .where("n_prompts > 0")
    )
    best = topic_terms(term_weights(cut_lineage(shared_terms(moved_term_counts(counts, moved)))), k)
    ordered = F.array_sort(F.collect_list(F.struct("position", "term")))
    terms = best.groupBy("topic").agg(F.transform(ordered, lambda x: x["term"]).alias("terms"))
    none = F.array().cast("array<string>")
    return (
        sizes.join(terms, "topic", "left")
        .withColumn("terms", F.coalesce("terms", none))
        .withColumn("label", F.array_join(F.slice("terms", 1, label_terms), ", "))
    )


def term_weights(counts: DataFrame) -> DataFrame:
    """Class-based TF-IDF weight of every (topic, term); also returns idf = ln(1 + A / f)."""
    # per-topic totals have one row per topic: broadcast; the per-term total is a window over
    # the term, so the (topic, term) counts are shuffled once by term and never joined back
    per_topic = counts.groupBy("topic").agg(F.sum("count").alias("_topic_total"))
    avg = per_topic.agg((F.sum("_topic_total") / F.count(F.lit(1))).alias("_A"))
    with_f = counts.withColumn("_f", F.sum("count").over(Window.partitionBy("term")))
    return (
        with_f.join(F.broadcast(per_topic), "topic")
        .crossJoin(F.broadcast(avg))
        .select(
            "topic",
            "term",
            "count",
            F.log(F.lit(1.0) + F.col("_A") / F.col("_f")).alias("idf"),
            (F.col("count") / F.col("_topic_total")).alias("tf"),
        )
        .withColumn("weight", F.col("tf") * F.col("idf"))
    )


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, salt_buckets: int = 16,
          salt_of: Column | None = None, rank_col: str = "position") -> DataFrame:
    """The first k rows per group in `order`, numbered 1..k in `rank_col`.

    First the top k within (group, salt bucket) — buckets split a huge group over tasks —
    then the top k of those candidates per group (at most k x buckets rows each).
    """
    group = list(group)
    salt = salt_of if salt_of is not None else F.xxhash64(*[F.col(c) for c in df.columns])
    salted = df.withColumn("_salt", F.pmod(salt, F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    cands = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return cands.withColumn(rank_col, F.row_number().over(w2).cast("int")).where(F.col(rank_col) <= k)


def topic_terms(weights: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-weighted terms per topic, ties by term."""
    best = top_k(
        weights.select("topic", "term", "weight"),
        ["topic"],
        [F.desc("weight"), F.asc("term")],
        k,
        salt_of=F.xxhash64("term"),
    )
    return best.select("topic", "position", "term", "weight")


def topic_sizes(labelled: DataFrame, terms: DataFrame, max_topic: int = 99, label_terms: int = 9) -> DataFrame:
    """Prompts per topic for topics 0..max_topic, labelled with the first terms joined by ', '."""
    sizes = labelled.where((F.col("topic") >= 0) & (F.col("topic") <= max_topic)).groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_prompts")
    )
    labels = (
        terms.where(F.col("position") <= label_terms)
        .groupBy("topic")
        .agg(F.array_sort(F.collect_list(F.struct("position", "term"))).alias("_t"))
        .select("topic", F.array_join(F.transform("_t", lambda s: s["term"]), ", ").alias("label"))
    )
    return sizes.join(labels, "topic", "left").select(
        "topic", "n_prompts", F.coalesce("label", F.lit("")).alias("label")
    )


def seeded_strength(id_col: Column) -> Column:
    """A reproducible pseudo-strength in [0, 1) from the prompt id (md5-prefix of 's:<id>')."""
    return (md5_prefix_int(F.concat(F.lit("s:"), id_col.cast("string"))) % 1000) / F.lit(1000.0)


def topic_samples(
    labelled: DataFrame, strength: Column, k: int = 20, quantile: float = 0.8, min_words: int = 5, seed: int = 20
) -> DataFrame:
    """Up to k prompts per non-outlier topic with at least `min_words` words and a strength at
    or above the global `quantile`, picked in seeded-hash order (ties by id)."""
    scored = labelled.withColumn("strength", strength)
    threshold = exact_quantile(scored, "strength", quantile)
    words = F.size(F.filter(F.split(F.col("opening_msg"), WHITESPACE), lambda p: p != F.lit("")))
    eligible = (
        scored.where((F.col("topic") != -1) & (words >= min_words) & (F.col("strength") >= F.lit(threshold)))
        .withColumn("_key", md5_prefix_int(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string"))))
    )
    picked = top_k(
        eligible.select("topic", "id", "opening_msg", "strength", "_key"),
        ["topic"],
        [F.asc("_key"), F.asc("id")],
        k,
        salt_of=F.xxhash64("id"),
    )
    return picked.select("topic", "id", "opening_msg", "strength")


def _cosine_to_topics(doc_terms: DataFrame, weights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cosine between each document vector (keys..., term, value) and each topic vector of
    `weights` (topics >= 0), as (keys..., topic, cosine); a join on the term."""
    keys = list(keys)
    topic_vec = weights.where(F.col("topic") >= 0).select("topic", "term", F.col("weight").alias("_tw"))
    topic_norm = topic_vec.groupBy("topic").agg(F.sqrt(F.sum(F.col("_tw") * F.col("_tw"))).alias("_tn"))
    doc_norm = doc_terms.groupBy(*keys).agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("_dn"))
    dots = doc_terms.join(topic_vec, "term").groupBy(*keys, "topic").agg(
        F.sum(F.col("value") * F.col("_tw")).alias("_dot")
    )
    return (
        dots.join(topic_norm, "topic")
        .join(doc_norm, keys)
        .select(*keys, "topic", (F.col("_dot") / (F.col("_dn") * F.col("_tn"))).alias("cosine"))
    )


def _doc_term_values(terms: DataFrame, keys: Sequence[str], idf: DataFrame) -> DataFrame:
    """Term values of documents: share of the document's vocabulary occurrences times idf."""
    keys = list(keys)
    occ = terms.join(idf, "term").groupBy(*keys, "term", "idf").agg(F.count(F.lit(1)).alias("_occ"))
    total = F.sum("_occ").over(Window.partitionBy(*keys))
    return occ.select(*keys, "term", (F.col("_occ") / total * F.col("idf")).alias("value"))


def outliers_by_similarity(
    labelled: DataFrame, weights: DataFrame, threshold: float = 0.1, stop_words: Sequence[str] = DEFAULT_STOP_WORDS
) -> DataFrame:
    """For each outlier prompt (topic -1): the most similar topic by term-weight cosine (ties
    to the lower topic), adopted when the cosine reaches `threshold`, else -1."""
    idf = weights.select("term", "idf").distinct()
    outliers = labelled.where(F.col("topic") == -1)
    values = _doc_term_values(prompt_terms(outliers, stop_words).select("id", "term"), ["id"], idf)
    cos = _cosine_to_topics(values, weights, ["id"])
    best = cos.groupBy("id").agg(F.max(F.struct(F.col("cosine"), (-F.col("topic")).alias("_neg"))).alias("_b"))
    return (
        outliers.select("id")
        .join(best, "id", "left")
        .select(
            "id",
            F.coalesce(F.col("_b.cosine"), F.lit(0.0)).alias("similarity"),
            (-F.col("_b._neg")).cast("int").alias("_topic"),
        )
        .select(
            "id",
            F.when(F.col("similarity") >= threshold, F.col("_topic")).otherwise(F.lit(-1)).cast("int").alias("new_topic"),
            "similarity",
        )
    )


def outliers_by_distribution(
    labelled: DataFrame,
    weights: DataFrame,
    window: int = 4,
    threshold: float = 0.1,
    stop_words: Sequence[str] = DEFAULT_STOP_WORDS,
) -> DataFrame:
    """Reassign outlier prompts by a topic distribution summed over sliding token windows.

    Each window of `window` consecutive tokens (the whole prompt when shorter) is compared
    with every topic by term-weight cosine; summing over windows gives the prompt's topic
    distribution. The prompt moves to its strongest topic when that topic's mean window
    similarity reaches `threshold`.

    A cosine is linear in the window's unit vector, so the unit vectors of a prompt's windows are
    added up first, and topics are met once per prompt and term instead of once per window.
    """
    idf = weights.select("term", "idf").distinct()
    toks = with_tokens(labelled.where(F.col("topic") == -1), ["id"], stop_words).withColumn(
        "windows", F.greatest(F.size("_toks") - F.lit(window - 1), F.lit(1))
    )
    begin, size = F.col("begin"), F.size(F.split("term", " "))
    # an n-gram is in the windows that begin no later than it does and end no earlier
    inside = F.sequence(F.greatest(begin + size - window, F.lit(1)), F.least(begin, F.col("windows")))
    unit = F.col("value") / F.sqrt(F.sum(F.col("value") * F.col("value")).over(Window.partitionBy("id", "win")))
    added = (
        toks.select("id", "windows", F.inline(placed_ngrams(F.col("_toks"), min(MAX_NGRAM, window))))
        .join(idf, "term")
        .repartition("id")  # serves every grouping up to the next join
        .select("id", "windows", "term", "idf", F.explode(inside).alias("win"))
        .groupBy("id", "windows", "win", "term", "idf")
        .agg((F.count(F.lit(1)) * F.col("idf")).alias("value"))
        .select("id", "windows", "term", unit.alias("value"))
        .groupBy("id", "windows", "term")
        .agg(F.sum("value").alias("value"))
    )
    topic_vec = weights.where(F.col("topic") >= 0).select("topic", "term", "weight")
    norms = topic_vec.groupBy("topic").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    dist = (
        added.join(topic_vec, "term")
        .groupBy("id", "windows", "topic")
        .agg(F.sum(F.col("value") * F.col("weight")).alias("dot"))
        .join(F.broadcast(norms), "topic")
        .select("id", "topic", (F.col("dot") / F.col("norm")).alias("_s"), F.col("windows").alias("_nw"))
    )
    best = dist.groupBy("id").agg(
        F.max(F.struct((F.col("_s") / F.col("_nw")).alias("score"), (-F.col("topic")).alias("_neg"))).alias("_b")
    )
    return (
        labelled.where(F.col("topic") == -1)
        .select("id")
        .join(best, "id", "left")
        .select(
            "id",
            F.when(F.col("_b.score") >= threshold, -F.col("_b._neg")).otherwise(F.lit(-1)).cast("int").alias("new_topic"),
            F.coalesce(F.col("_b.score"), F.lit(0.0)).alias("score"),
        )
    )


# Clusters that topics are made from, and so the most topics of one run.
TOPIC_CLUSTERS = 100


# ---- prompt vectors and clusters -------------------------------------------------------

def prompt_vectors(prompts: DataFrame, num_features: int = 1024, stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """TF-IDF vector per prompt over hashed terms (1- to 3-grams); width `num_features`.

    The term counts are stored: fitting the weights and every later pass over the vectors read
    them, instead of finding, splitting and hashing all prompts again.
    """
    terms = with_tokens(prompts, ["id"], stop_words).select("id", ngrams(F.col("_toks")).alias("terms"))
    hashed = HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features).transform(terms)
    tf = cut_lineage(hashed.select("id", "tf"))
    model = IDF(inputCol="tf", outputCol="features").fit(tf)
    return model.transform(tf).select("id", "features")


def _rows_of_same_covariance(vectors: DataFrame) -> DataFrame:
    """Two rows per dimension whose covariance is that of all the vectors (their only column)."""
    column = vectors.columns[0]
    squares = RowMatrix(MLUtils.convertVectorColumnsFromML(vectors, column)).computeGramianMatrix().toArray()
    found = vectors.select(Summarizer.metrics("mean", "count").summary(F.col(column)).alias("found")).first()["found"]
    n, mean = found["count"], found["mean"].toArray()
    spread, axes = np.linalg.eigh((squares - n * np.outer(mean, mean)) / max(n - 1, 1))
    half = (axes * np.sqrt(np.maximum(spread, 0) * (2 * len(mean) - 1) / 2)).T
    return vectors.sparkSession.createDataFrame([(Vectors.dense(x),) for x in np.concatenate([half, -half])], [column])


def vector_reduction(vectors: DataFrame, k: int = 10) -> DataFrame:
    """Unit-length vectors reduced to k dimensions by PCA (cosine neighbourhoods kept).

    Spark's PCA fills in the zeros of every vector to find the covariance. Here it comes from sums
    over the few terms a prompt has, and the PCA is fitted to as many rows as keep that covariance.
    """
    unit = Normalizer(inputCol="features", outputCol="unit", p=2.0).transform(vectors)
    model = PCA(k=k, inputCol="unit", outputCol="reduced").fit(_rows_of_same_covariance(unit.select("unit")))
    return model.transform(unit).select("id", vector_to_array("reduced").alias("reduced"))


def merged_topics(centers: Sequence[Sequence[float]], sizes: dict[int, int], min_size: int) -> dict[int, int]:
    """The topic of every cluster, largest topic first, after joining the smallest to its
    nearest neighbour until none is under `min_size`; -1 for all if even together they are."""
    groups = {c: ([c], sizes.get(c, 0), np.array(x, dtype=float)) for c, x in enumerate(centers)}
    while len(groups) > 1:
        least = min(groups, key=lambda c: (groups[c][1], c))
        if groups[least][1] >= min_size:
            break
        own, n, at = groups.pop(least)
        near = min(groups, key=lambda c: (float(np.sum((groups[c][2] - at) ** 2)), c))
        others, m, other = groups[near]
        groups[near] = (others + own, m + n, (other * m + at * n) / max(m + n, 1))
    ranked = sorted(groups.values(), key=lambda g: (-g[1], g[0]))
    return {c: (topic if n >= min_size else -1) for topic, (own, n, _) in enumerate(ranked) for c in own}


def topic_assignment(
    reduced: DataFrame, k: int = TOPIC_CLUSTERS, min_size: int = 50, max_distance_sd: float = 3.0, seed: int = 0
) -> DataFrame:
    """Topics of at least `min_size` prompts from `k` k-means clusters.

    Points farther than mean + `max_distance_sd` standard deviations from their cluster's centre
    become outliers (-1). Clusters that are then under `min_size` join the nearest one, so `k`
    is the most topics there can be; if all prompts together are too few, all are outliers.
    strength = 1 / (1 + distance / mean distance of the cluster), in (0, 1]."""
    data = reduced.select("id", array_to_vector("reduced").alias("v"), "reduced")
    model = KMeans(k=k, seed=seed, featuresCol="v", predictionCol="cluster").fit(data)
    centers = [c.tolist() for c in model.clusterCenters()]
    spark = reduced.sparkSession
    center_df = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centers)], "cluster int, center array<double>"
    )
    assigned = model.transform(data).join(F.broadcast(center_df), "cluster")
    dist = F.sqrt(
        F.aggregate(F.zip_with("reduced", "center", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda a, b: a + b)
    )
    with_d = assigned.select("id", "cluster", dist.alias("distance"))
    stats = with_d.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("_size"), F.avg("distance").alias("_mean"), F.stddev_pop("distance").alias("_sd")
    )
    keep = F.col("distance") <= F.col("_mean") + F.lit(max_distance_sd) * F.col("_sd")
    out = with_d.join(F.broadcast(stats), "cluster")
    kept = {r["cluster"]: r["count"] for r in out.where(keep).groupBy("cluster").count().collect()}  # k rows at most
    topics = spark.createDataFrame(list(merged_topics(centers, kept, min_size).items()), "cluster int, _topic int")
    return out.join(F.broadcast(topics), "cluster").select(
        "id",
        F.when(keep, F.col("_topic")).otherwise(F.lit(-1)).cast("int").alias("topic"),
        (F.lit(1.0) / (F.lit(1.0) + F.col("distance") / F.greatest(F.col("_mean"), F.lit(1e-12)))).alias("strength"),
    )


def topic_similarity(weights: DataFrame) -> DataFrame:
    """Cosine similarity of every pair of distinct topics (>= 0) over their term weights.
    The self-join is on the term, so only topics sharing a term meet."""
    vec = weights.where(F.col("topic") >= 0).select("topic", "term", "weight")
    norm = vec.groupBy("topic").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("n"))
    a = vec.select(F.col("topic").alias("t1"), "term", F.col("weight").alias("w1"))
    b = vec.select(F.col("topic").alias("t2"), "term", F.col("weight").alias("w2"))
    dots = a.join(b, "term").where(F.col("t1") < F.col("t2")).groupBy("t1", "t2").agg(
        F.sum(F.col("w1") * F.col("w2")).alias("dot")
    )
    n1 = norm.select(F.col("topic").alias("t1"), F.col("n").alias("n1"))
    n2 = norm.select(F.col("topic").alias("t2"), F.col("n").alias("n2"))
    return dots.join(n1, "t1").join(n2, "t2").select(
        "t1", "t2", (F.col("dot") / (F.col("n1") * F.col("n2"))).alias("similarity")
    )


HIERARCHY_SCHEMA = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("parent", T.IntegerType()),
        T.StructField("left_child", T.IntegerType()),
        T.StructField("right_child", T.IntegerType()),
        T.StructField("similarity", T.DoubleType()),
        T.StructField("n_topics", T.IntegerType()),
    ]
)


def _merge_tree(pdf: pd.DataFrame) -> pd.DataFrame:
    """Average-linkage merges over a topic similarity table (topics x topics, small)."""
    topics = sorted(set(pdf["t1"].tolist()) | set(pdf["t2"].tolist()))
    if len(topics) < 2:
        return pd.DataFrame(columns=[f.name for f in HIERARCHY_SCHEMA.fields])
    index = {t: i for i, t in enumerate(topics)}
    m = len(topics)
    sim = np.zeros((m, m))
    for t1, t2, s in zip(pdf["t1"], pdf["t2"], pdf["similarity"]):
        sim[index[t1], index[t2]] = sim[index[t2], index[t1]] = s
    clusters = {t: [index[t]] for t in topics}
    sizes = {t: 1 for t in topics}
    next_id = max(topics) + 1
    rows = []
    step = 1
    while len(clusters) > 1:
        keys = sorted(clusters)
        best = None
        for i, a in enumerate(keys):
            for b in keys[i + 1:]:
                s = float(sim[np.ix_(clusters[a], clusters[b])].mean())
                if best is None or s > best[0]:
                    best = (s, a, b)
        s, a, b = best
        clusters[next_id] = clusters.pop(a) + clusters.pop(b)
        sizes[next_id] = sizes.pop(a) + sizes.pop(b)
        rows.append((step, next_id, a, b, s, sizes[next_id]))
        next_id += 1
        step += 1
    return pd.DataFrame(rows, columns=[f.name for f in HIERARCHY_SCHEMA.fields])


def topic_hierarchy(weights: DataFrame) -> DataFrame:
    """A binary tree over topics: repeatedly join the two most similar groups (average cosine).

    Similarities come from a Spark join on terms; the merge loop runs over the topics x topics
    similarity table (bounded by the number of topics) in one pandas call.
    """
    # each topic with itself, so that one sharing no term with the others is in the tree too
    itself = weights.where(F.col("topic") >= 0).select(
        F.col("topic").alias("t1"), F.col("topic").alias("t2"), F.lit(1.0).alias("similarity")
    )
    sims = topic_similarity(weights).union(itself.distinct()).withColumn("_all", F.lit(0))
    return sims.groupBy("_all").applyInPandas(_merge_tree, HIERARCHY_SCHEMA)
