"""Bootstrap leaderboards with the method, the feedback and the rating rule as parameters."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from duelboard.functions.columns import nearest_rank_index
from duelboard.operators import bootstrap as BS
from duelboard.operators import raters as R
from duelboard.plans import leaderboards
from duelboard.plans.common import match_table, tables


def by_model(rows):
    return {r.model_name: r for r in rows.collect()}


def test_points_share_over_exact_draws(spark):
    folder = data_dir("sf0.001")
    played = defaultdict(lambda: defaultdict(list))
    for r in BS.bootstrap_resample(match_table(tables(spark, folder)), 100, 0).collect():
        if r.model_a != r.model_b:
            played[r.model_a][r.replicate].append(r.score / 2)
            played[r.model_b][r.replicate].append(1 - r.score / 2)
    shares = {m: [sum(own[i]) / len(own[i]) if i in own else 0.5 for i in range(1, 101)] for m, own in played.items()}
    ranks = defaultdict(list)
    for i in range(100):
        for rank, m in enumerate(sorted(shares, key=lambda m: (-round(shares[m][i], 6), m)), 1):
            ranks[m].append(rank)
    low, high = nearest_rank_index(100, 0.025), nearest_rank_index(100, 0.975)
    got = by_model(leaderboards.points_leaderboard(spark, folder))
    assert set(got) == set(shares)
    for m, r in got.items():
        own = sorted(shares[m])
        assert (r.median, r.p2_5, r.p97_5) == pytest.approx(((own[49] + own[50]) / 2, own[low], own[high]))
        assert (r.rank_p2_5, r.rank_p97_5) == (sorted(ranks[m])[low], sorted(ranks[m])[high])


def test_another_rule_needs_nothing_else(spark):
    matches = match_table(tables(spark, data_dir("sf0.001")))

    def appearances(draws, by):
        sides = draws.select(*by, F.explode(F.array("model_a", "model_b")).alias("model_name"))
        return sides.groupBy(*by, "model_name").agg(F.count("*").cast("double").alias("rating"))

    got = by_model(R.rater_summary(matches, R.Rater(appearances, 0.0), 10))
    total = matches.count() * 2
    assert sum(r.median for r in got.values()) == pytest.approx(total, rel=0.1)
    assert got["dorado-pro-1.5"].rank == 1 + sum(r.median > got["dorado-pro-1.5"].median for r in got.values())
    assert set(by_model(R.rater_summary(matches, R.BRADLEY_TERRY, 3))) == set(got)


def test_leaderboards_per_source(spark):
    folder = data_dir("sf0.001")
    rows = leaderboards.source_leaderboards(spark, folder, 100).collect()
    assert len({(r.method, r.source, r.model_name) for r in rows}) == len(rows)
    for source in ("vote", "reaction"):
        matches = match_table(tables(spark, folder), source == "vote", source == "reaction")
        exact = by_model(R.rater_summary(matches, R.ELO, 100))
        own = {r.model_name: r for r in rows if (r.method, r.source) == ("elo_random", source)}
        assert {m: r.median for m, r in own.items()} == {m: exact[m].median for m in own}
        counts = dict(matches.select(F.explode(F.array("model_a", "model_b")).alias("m")).groupBy("m").count().collect())
        assert all(r.n_match == counts[r.model_name] for r in rows if r.source == source)
    matches = match_table(tables(spark, folder))
    with pytest.raises(ValueError, match="unknown method"):
        leaderboards.configured_leaderboard(matches, "glicko")
    with pytest.raises(ValueError, match="at least one"):
        leaderboards.configured_leaderboard(matches, "ml", include_votes=False, include_reactions=False)


def test_monthly_leaderboard_has_every_model_that_played(spark):
    folder = data_dir("sf0.001")
    month = F.to_date(F.date_trunc("month", "ts")).alias("month")
    due = match_table(tables(spark, folder)).select(month, F.explode(F.array("model_a", "model_b")).alias("model_name")).distinct()
    got = leaderboards.monthly_leaderboard(spark, folder, 20)
    assert sorted(map(tuple, got.select("month", "model_name").collect())) == sorted(map(tuple, due.collect()))
    for r in got.collect():
        assert (r.median is None) == (r["rank"] is None) == (r.rank_p2_5 is None)


def test_superiority_within_replicates(spark):
    rows = [(1, "a", 3.0), (1, "b", 1.0), (1, "c", None), (2, "a", 1.0), (2, "b", 1.0000000001), (2, "c", 5.0), (3, "a", 0.0), (3, "b", 2.0), (3, "c", None), (1, "d", None), (2, "d", None), (3, "d", None)]
    got = BS.rating_superiority(spark.createDataFrame(rows, "replicate int, model_name string, rating double"))
    shares = {(r.model_a, r.model_b): r.p_above for r in got.collect()}
    assert len(shares) == 12
    assert shares["a", "b"] == shares["b", "a"] == 0.5
    assert (shares["a", "c"], shares["c", "a"]) == (0.0, 1.0)
    assert shares["a", "d"] is None and shares["d", "c"] is None


def test_superiority_agrees_with_exact_draws(spark):
    folder = data_dir("sf0.01")
    got = {(r.model_a, r.model_b): r.p_above for r in leaderboards.rating_superiority(spark, folder, 1000).collect()}
    draws = BS.bootstrap_bt(BS.bootstrap_resample(match_table(tables(spark, folder)), 200, 0))
    exact = BS.rating_superiority(BS.bootstrap_fill(draws, 200)).collect()
    assert len(got) == len(exact)
    for r in exact:
        # 200 replicates instead of the 1000 that an error of 0.12 is stated for
        assert abs(got[r.model_a, r.model_b] - r.p_above) < 0.2
        assert got[r.model_a, r.model_b] + got[r.model_b, r.model_a] == pytest.approx(1)
