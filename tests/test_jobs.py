"""Whole jobs on the small test tables: exports read back unchanged, the merged match table
equals a full rebuild, the stream equals the batch, and topic building blocks agree with
direct computations."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from duelboard.operators import topics as TP
from duelboard.plans import match_table
from duelboard.plans.common import known_reactions, tables
from duelboard.plans.common import match_table as full_match_table
from duelboard.streaming import elo_stream
from frames import assert_same_rows, spark_rows


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_merged_match_table_equals_full_rebuild(spark, dataset):
    folder = data_dir(dataset)
    merged = match_table.match_table_upsert(spark, folder)
    rebuilt = full_match_table(tables(spark, folder))
    cols = [c for c in rebuilt.columns]
    assert spark_rows(merged.select(*cols)) == spark_rows(rebuilt)


def test_stream_equals_batch(spark):
    folder = data_dir("sf0.001")
    t = tables(spark, folder)
    streamed = elo_stream.elo_stream(spark, folder)
    batch = elo_stream.batch_ratings(t.votes(), t.pairs())
    assert spark_rows(streamed.select(*batch.columns), 9) == spark_rows(batch, 9)


def test_ngrams_are_consecutive_runs(spark):
    df = spark.createDataFrame([(1, ["aa", "bb", "cc", "dd"]), (2, ["xx"]), (3, [])], "id long, toks array<string>")
    got = {r.id: r.g for r in df.select("id", TP.ngrams(F.col("toks")).alias("g")).collect()}
    assert sorted(got[1]) == sorted(["aa", "bb", "cc", "dd", "aa bb", "bb cc", "cc dd", "aa bb cc", "bb cc dd"])
    assert got[2] == ["xx"] and got[3] == []


def test_tokens_drop_stop_words_and_short_runs(spark):
    df = spark.createDataFrame([("how to sort a list in python 3, quickly? the été",)], "t string")
    got = df.select(TP.tokens(F.col("t")).alias("x")).first().x
    assert got == ["sort", "list", "python", "quickly", "été"]


def test_two_stage_top_k_equals_a_full_sort(spark):
    rng = random.Random(5)
    rows = [(rng.choice([0, 1, 2]), f"t{i}", float(rng.randint(0, 30))) for i in range(600)]
    rows += [(9, "only", 1.0)]  # a topic with fewer rows than k
    df = spark.createDataFrame(rows, "topic int, term string, weight double")
    got = TP.topic_terms(df, k=7)
    want = []
    for topic in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == topic), key=lambda r: (-r[2], r[1]))[:7]
        want += [(topic, i + 1, term, w) for i, (_, term, w) in enumerate(ranked)]
    import pandas as pd

    assert_same_rows(got, pd.DataFrame(want, columns=["topic", "position", "term", "weight"]))


def test_topic_hierarchy_merges_every_topic_once(spark):
    # four made-up topics: 0 and 1 share their terms, 2 and 3 share theirs
    rows = [(0, "sql", 1.0), (0, "join", 0.5), (1, "sql", 0.9), (1, "join", 0.6),
            (2, "poem", 1.0), (2, "rhyme", 0.4), (3, "poem", 0.8), (3, "rhyme", 0.5), (3, "join", 0.05)]
    weights = spark.createDataFrame(rows, "topic int, term string, weight double")
    tree = sorted(TP.topic_hierarchy(weights).collect(), key=lambda r: r.step)
    assert len(tree) == 3
    first_two = [{r.left_child, r.right_child} for r in tree[:2]]
    assert {0, 1} in first_two and {2, 3} in first_two
    assert tree[-1].n_topics == 4


def test_outliers_move_to_the_most_similar_topic(spark):
    # made-up prompts: topic 0 is about sql joins, topic 1 about poems; ids 10 and 20 are outliers
    labelled = spark.createDataFrame(
        [(1, "sql join tables", 0), (2, "sql join rows", 0), (3, "write poem rhyme", 1),
         (4, "poem rhyme words", 1), (10, "sql join question", -1), (20, "nothing shared here", -1)],
        "id long, opening_msg_lower string, topic int",
    )
    weights = TP.term_weights(TP.ngram_counts(labelled, min_topics=1))
    got = {r.id: r for r in TP.outliers_by_similarity(labelled, weights).collect()}
    assert got[10].new_topic == 0 and got[10].similarity > 0.1
    assert got[20].new_topic == -1 and got[20].similarity == 0.0


def test_stream_resumes_after_a_stop(spark, tmp_path):
    folder = data_dir("sf0.001")
    t = tables(spark, folder)
    votes = t.votes()
    cut = votes.selectExpr("percentile_approx(received_at, 0.5) AS c").first().c
    source = str(tmp_path / "votes")
    checkpoint = str(tmp_path / "checkpoint")
    votes.where(F.col("received_at") < F.lit(cut)).write.parquet(source)
    elo_stream.run_stream(spark, source, t.pairs(), checkpoint)
    votes.where(F.col("received_at") >= F.lit(cut)).write.mode("append").parquet(source)
    resumed = elo_stream.run_stream(spark, source, t.pairs(), checkpoint)
    batch = elo_stream.batch_ratings(votes, t.pairs())
    assert spark_rows(resumed.select(*batch.columns), 9) == spark_rows(batch, 9)


def test_reapplied_increment_changes_nothing(spark, tmp_path):
    folder = data_dir("odd")
    t = tables(spark, folder)
    cut = F.lit(match_table.UPSERT_CUT).cast("timestamp")
    votes, reactions, pairs = t.votes(), t.reactions(), t.pairs()
    store = match_table.MatchTableStore(spark, str(tmp_path / "store"))
    store.build(votes.where(F.col("received_at") < cut), reactions.where(F.col("received_at") < cut), pairs)
    new_votes, new_reactions = votes.where(F.col("received_at") >= cut), reactions.where(F.col("received_at") >= cut)
    once = spark_rows(store.upsert(new_votes, new_reactions, pairs))
    twice = spark_rows(store.upsert(new_votes, new_reactions, pairs))
    assert once == twice
    rebuilt = match_table.with_month(full_match_table(t))
    assert spark_rows(store.matches().select(*rebuilt.columns)) == spark_rows(rebuilt)


def test_unknown_category_is_rejected(spark):
    from duelboard.plans import basic

    with pytest.raises(ValueError):
        basic.coding_matches(spark, data_dir("sf0.001"), category="no such label")


def test_missing_or_retyped_column_fails_the_read(spark, tmp_path):
    from duelboard.sources.arena import ArenaTables, SchemaMismatch

    folder = tmp_path / "broken"
    votes = spark.read.parquet(f"{data_dir('sf0.001')}/arena_votes.parquet")
    votes.drop("chosen_model_name").write.parquet(str(folder / "arena_votes.parquet"))
    votes.withColumn("id", F.col("id").cast("string")).write.parquet(str(folder / "arena_reactions.parquet"))
    with pytest.raises(SchemaMismatch, match="chosen_model_name"):
        ArenaTables(spark, str(folder)).votes()
    with pytest.raises(SchemaMismatch):
        ArenaTables(spark, str(folder)).reactions()


def test_failed_merge_leaves_the_previous_version(spark, tmp_path):
    from pyspark.sql.types import LongType

    folder = data_dir("sf0.001")
    t = tables(spark, folder)
    cut = F.lit(match_table.UPSERT_CUT).cast("timestamp")
    votes, reactions, pairs = t.votes(), t.reactions(), t.pairs()
    store = match_table.MatchTableStore(spark, str(tmp_path / "store"))
    store.build(votes.where(F.col("received_at") < cut), reactions.where(F.col("received_at") < cut), pairs)
    before = spark_rows(store.matches())
    version = store.current_version()

    def fail(x):
        raise RuntimeError("simulated executor failure")  # made up for the test

    broken = votes.where(F.col("received_at") >= cut).withColumn("id", F.udf(fail, LongType())("id"))
    with pytest.raises(Exception):
        store.upsert(broken, reactions.where(F.col("received_at") >= cut), pairs)
    assert store.current_version() == version
    assert spark_rows(store.matches()) == before
    store.upsert(votes.where(F.col("received_at") >= cut), reactions.where(F.col("received_at") >= cut), pairs)
    rebuilt = match_table.with_month(full_match_table(t))
    assert spark_rows(store.matches().select(*rebuilt.columns)) == spark_rows(rebuilt)


def test_planted_topics_are_recovered(spark):
    # made-up prompts from three separate vocabularies, 60 each
    rng = random.Random(2)
    vocab = {
        0: ["sql", "join", "index", "query", "table", "schema", "postgres", "column"],
        1: ["poem", "rhyme", "verse", "sonnet", "stanza", "metaphor", "haiku", "ode"],
        2: ["recipe", "oven", "flour", "butter", "bake", "dough", "sugar", "yeast"],
    }
    rows, truth = [], {}
    for topic, words in vocab.items():
        for i in range(60):
            pid = topic * 1000 + i
            text = " ".join(rng.choice(words) for _ in range(8))
            rows.append((pid, text, text))
            truth[pid] = topic
    prompts = spark.createDataFrame(rows, "id long, opening_msg string, opening_msg_lower string")
    reduced = TP.vector_reduction(TP.prompt_vectors(prompts, num_features=256), k=3)
    assigned = {r.id: r for r in TP.topic_assignment(reduced, k=3, min_size=50).collect()}
    clusters = defaultdict(set)
    for pid, row in assigned.items():
        clusters[row.topic].add(truth[pid])
        assert 0.0 < row.strength <= 1.0
    kept = {t: s for t, s in clusters.items() if t != -1}
    assert len(kept) == 3
    assert all(len(s) == 1 for s in kept.values())
    outliers = sum(1 for r in assigned.values() if r.topic == -1)
    assert outliers <= 10


def test_merge_rewrites_only_touched_months(spark, tmp_path):
    folder = data_dir("sf0.001")
    t = tables(spark, folder)
    cut = F.lit(match_table.UPSERT_CUT).cast("timestamp")
    votes, reactions, pairs = t.votes(), t.reactions(), t.pairs()
    store = match_table.MatchTableStore(spark, str(tmp_path / "store"))
    store.build(votes.where(F.col("received_at") < cut), reactions.where(F.col("received_at") < cut), pairs)
    first = store.current_version()
    store.upsert(votes.where(F.col("received_at") >= cut), reactions.where(F.col("received_at") >= cut), pairs)
    manifest = store.manifest()
    kept = {(p, m) for p, m, v in manifest if v == first}
    rewritten = {(p, m) for p, m, v in manifest if v != first}
    assert rewritten, "the increment changes some months"
    assert any(p == "matches" for p, _ in kept), "months before the increment are not rewritten"
    # every stored month appears once, and the merged table is still complete
    assert len({(p, m) for p, m, _ in manifest}) == len(manifest)
    rebuilt = match_table.with_month(full_match_table(t))
    assert spark_rows(store.matches().select(*rebuilt.columns)) == spark_rows(rebuilt)
