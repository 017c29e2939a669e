"""Matches packed into runs: seeded draws and orders without a row per draw."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from duelboard.functions.digests import joined_prefix_ints, numbered_prefix_ints
from duelboard.operators import bootstrap as BS
from duelboard.operators import elo as E
from duelboard.operators import runs as R


def prefix_int(text: str) -> int:
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def made_up_matches(spark, n=25_000):
    """Matches of twelve models, with ids too long for one block of a digest among them."""
    i = F.col("id")
    return spark.range(n).select(
        F.timestamp_seconds(i % 500).alias("ts"),
        F.concat(F.lit("pair-"), i.cast("string"), F.when(i % 7 == 0, F.lit("-" * 60)).otherwise("")).alias("conversation_pair_id"),
        F.lit("vote").alias("source"),
        F.concat(F.lit("m"), F.xxhash64(i) % 6).alias("model_a"),
        F.concat(F.lit("m"), F.xxhash64(i, i) % 6).alias("model_b"),
        F.pmod(F.hash(i), F.lit(3)).cast("int").alias("score"),
    )


def test_digests_equal_the_library_ones():
    assert numbered_prefix_ints("0:3:", 0, 1200).tolist() == [prefix_int(f"0:3:{k}") for k in range(1200)]
    texts = ["", "a", "é" * 20, "x" * 54, "y" * 55, "z" * 200, "a"]
    assert joined_prefix_ints("", texts).tolist() == [prefix_int(x) for x in texts]


def test_draws_in_runs_are_small_and_give_the_ratings_of_the_rows(spark):
    matches = made_up_matches(spark)
    runs = BS.bootstrap_resample(matches, 3, 5, in_runs=True)
    size = runs.groupBy("replicate").agg(F.sum("n").alias("n"), F.sum(F.length("outcomes")).alias("bytes")).collect()
    assert sorted((r.replicate, r.n, r.bytes) for r in size) == [(r, 25_000, 50_000) for r in (1, 2, 3)]
    packed = {(r.replicate, r.model_name): (r.rating, r.n_played) for r in BS.bootstrap_elo(runs).collect()}
    rows = {(r.replicate, r.model_name): (r.rating, r.n_played) for r in BS.bootstrap_elo(BS.bootstrap_resample(matches, 3, 5)).collect()}
    assert packed == rows


def test_one_chain_and_shuffled_orders_replay_every_match_in_order(spark):
    matches = made_up_matches(spark)
    assert R.pack_matches(matches, E.MATCH_ORDER).agg(F.sum(F.length("outcomes"))).first()[0] == 50_000
    own = [r.asDict() for r in matches.collect()]

    def replayed(order):
        state = {}
        for m in sorted(own, key=order):
            a, b = (state.setdefault(m[x], [1000.0, 0]) for x in ("model_a", "model_b"))
            gap = max(-400.0, min(400.0, a[0] - b[0]))
            delta = 40.0 * (m["score"] / 2 - 1 / (1 + 10 ** (-gap / 400)))
            a[0] += delta
            b[0] -= delta
            a[1] += 1
            b[1] += 1
        return state

    expected = replayed(lambda m: (m["ts"], m["conversation_pair_id"]))
    assert {r.model_name: [r.rating, r.n_played] for r in E.elo_ratings(matches).collect()} == expected
    orders = [replayed(lambda m, s=s: (prefix_int(f"{s}:{m['conversation_pair_id']}"), m["conversation_pair_id"])) for s in range(2)]
    for r in E.elo_shuffle_mean(matches, permutations=2).collect():
        assert r.mean_rating == pytest.approx(sum(x[r.model_name][0] for x in orders) / 2, abs=1e-9)
        assert r.n_played == expected[r.model_name][1]


def test_no_matches_give_no_ratings(spark):
    none = made_up_matches(spark, 0)
    assert BS.bootstrap_elo(BS.bootstrap_resample(none, 3, 0, in_runs=True)).count() == 0
    assert E.elo_ratings(none).count() == 0 and E.elo_shuffle_mean(none, 2).count() == 0


def test_replicates_and_permutations_are_spread_evenly_over_the_tasks(spark):
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = BS.bootstrap_resample(made_up_matches(spark, 100), 2 * parts, 0, in_runs=True)
    tasks = runs.groupBy(F.spark_partition_id()).agg(F.countDistinct("replicate").alias("n")).collect()
    assert [r.n for r in tasks] == [2] * parts
