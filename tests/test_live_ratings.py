"""Ratings kept current from streamed feedback equal the ratings of the whole logs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from duelboard.operators import bradley_terry as BT
from duelboard.operators import matches as M
from duelboard.operators import pairwise as P
from duelboard.plans import rankings
from duelboard.sources import schemas
from duelboard.sources.arena import ArenaTables
from duelboard.streaming.live_ratings import current_ratings, deciding_feedback, follow_feedback, matches_of_pairs


def rounded(ratings):
    return {r.model_name: (r.rating and round(r.rating, 6), r.n_played) for r in ratings.collect()}


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_any_order_batches_and_restarts_give_the_ratings_of_the_whole_logs(spark, tmp_path, dataset):
    tables = ArenaTables(spark, data_dir(dataset))
    paths = [str(tmp_path / name) for name in ("votes", "reactions")]
    logs = [tables.votes(), tables.reactions()]
    for run in range(2):
        # a third of the feedback lands twice
        landed = [log.withColumn("part", F.pmod(F.xxhash64("id", F.lit(3)), F.lit(3))) for log in logs]
        for log, path in zip(landed, paths, strict=True):
            own = log.where(F.col("part") == 2) if run else log.where("part <> 2").union(log.where("part = 0"))
            own.drop("part").orderBy(F.xxhash64("id", F.lit(run))).repartition(2).write.mode("append").parquet(path)
        got = follow_feedback(spark, *paths, tables.pairs(), str(tmp_path / "state"), max_files_per_trigger=1 if run else None)
    assert rounded(got) == rounded(rankings.bradley_terry(spark, data_dir(dataset)))
    assert rounded(follow_feedback(spark, *paths, tables.pairs(), str(tmp_path / "state"))) == rounded(got)


def test_late_feedback_takes_back_matches(spark, tmp_path):
    def rows(schema, columns, values):
        # only the named columns are filled
        have = spark.createDataFrame(values, ", ".join(f"{c} {schema[c].dataType.simpleString()}" for c in columns))
        return have.select(*(F.col(f.name) if f.name in columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema))

    at = [dt.datetime(2025, 1, 1, hour) for hour in range(9)]
    pairs = rows(schemas.PAIRS, ["conversation_pair_id", "model_a_name", "model_b_name"], [("x", "p", "q"), ("y", "q", "p"), ("z", "p", "r")])
    vote = ["conversation_pair_id", "id", "timestamp", "model_a_name", "model_b_name", "chosen_model_name"]
    reaction = ["conversation_pair_id", "id", "timestamp", "msg_rank", "model_pos", "liked"]
    turns = [
        ([("x", 1, at[5], "p", "q", "p"), ("lost", 9, at[5], "p", "q", "p")], [("y", 1, at[1], 1, "a", True), ("z", 7, at[1], 1, "a", True)]),
        # an earlier vote of x for q; a second reaction of y, and a third and fourth of z
        ([("x", 2, at[4], "p", "q", "q")], [("y", 2, at[1], 0, "b", True), ("z", 8, at[1], 1, "b", True), ("z", 9, at[1], 3, "b", True), ("z", 6, at[1], 0, "b", True)]),
        # a still earlier vote of x that is unusable
        ([("x", 3, at[3], "p", "q", "someone")], [("y", 2, at[1], 0, "b", True)]),
    ]
    seen = [[], []]
    for votes, reactions in turns:
        seen = [seen[0] + votes, seen[1] + reactions]
        rows(schemas.VOTES, vote, votes).write.mode("append").parquet(str(tmp_path / "votes"))
        rows(schemas.REACTIONS, reaction, reactions).write.mode("append").parquet(str(tmp_path / "reactions"))
        got = follow_feedback(spark, str(tmp_path / "votes"), str(tmp_path / "reactions"), pairs, str(tmp_path / "state"))
        whole = M.all_matches(rows(schemas.VOTES, vote, seen[0]), rows(schemas.REACTIONS, reaction, seen[1]), pairs)
        assert rounded(got) == rounded(BT.bt_ratings(P.pair_counts(whole)))
    assert rounded(current_ratings(spark, str(tmp_path / "state"))) == {"p": (None, 1), "q": (None, 1)}
    assert spark.read.parquet(str(tmp_path / "state/ratings")).select("updated_at").distinct().count() == 3


def test_pairs_are_taken_in_without_a_python_call_for_each(spark):
    tables = ArenaTables(spark, data_dir("sf0.001"))
    logs = [log.union(log.limit(50)) for log in (tables.votes(), tables.reactions())]
    matches = matches_of_pairs(deciding_feedback(*logs), tables.pairs())
    plan = matches._jdf.queryExecution().executedPlan().toString()
    assert "Pandas" not in plan and "Python" not in plan
    whole = M.all_matches(tables.votes(), tables.reactions(), tables.pairs())
    got = matches.select("conversation_pair_id", F.inline("matches"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, whole.select(*got.columns).collect()))
