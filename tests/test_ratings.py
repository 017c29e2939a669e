"""Elo, Bradley-Terry and bootstrap summaries against direct re-computations on small,
made-up match tables (model names p, q, r, ... are invented for the tests)."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from duelboard.operators import bootstrap as B
from duelboard.operators import bradley_terry as BT
from duelboard.operators import elo as E
from duelboard.operators import pairwise as P

MATCH_SCHEMA = "conversation_pair_id string, source string, ts timestamp, model_a string, model_b string, score int"
T0 = dt.datetime(2025, 1, 1)


def match_rows(triples):
    """(model_a, model_b, score) in replay order -> match rows one second apart."""
    return [
        (f"cp-{i:04d}", "vote", T0 + dt.timedelta(seconds=i), a, b, s) for i, (a, b, s) in enumerate(triples)
    ]


def replay(triples, k=40.0, scale=400.0, start=1000.0):
    """The Elo update rule, one match at a time."""
    ratings, games = {}, {}
    for a, b, s in triples:
        ra, rb = ratings.get(a, start), ratings.get(b, start)
        d = max(-scale, min(scale, ra - rb))
        e = 1.0 / (1.0 + 10 ** (-d / scale))
        delta = k * (s / 2.0 - e)
        ratings[a] = ra + delta
        ratings[b] = ratings.get(b, start) - delta
        games[a] = games.get(a, 0) + 1
        games[b] = games.get(b, 0) + 1
    return ratings, games


def test_elo_worked_example(spark):
    triples = [("p", "q", 2), ("p", "q", 2), ("p", "q", 1), ("q", "r", 2), ("q", "r", 2)]
    df = spark.createDataFrame(match_rows(triples), MATCH_SCHEMA)
    got = {r.model_name: (r.rating, r.n_played) for r in E.elo_ratings(df).collect()}
    assert got["p"][0] == pytest.approx(1033.4332, abs=1e-4)
    assert got["q"][0] == pytest.approx(1007.8867, abs=1e-4)
    assert got["r"][0] == pytest.approx(958.6801, abs=1e-4)
    assert got["p"][1] == 3 and got["q"][1] == 5 and got["r"][1] == 2


def test_elo_matches_direct_replay_with_odd_rows(spark):
    rng = random.Random(7)
    models = ["p", "q", "r", "s", "t"]
    triples = [(rng.choice(models), rng.choice(models), rng.choice([0, 1, 2])) for _ in range(300)]
    triples += [("p", "p", 2), ("u", "p", 0)]  # a self-match and a late newcomer
    rows = match_rows(triples)
    rng.shuffle(rows)  # the replay order comes from ts, not from row order
    df = spark.createDataFrame(rows, MATCH_SCHEMA).repartition(5)
    want, games = replay(triples)
    got = {r.model_name: (r.rating, r.n_played) for r in E.elo_ratings(df).collect()}
    assert set(got) == set(want)
    for m, (rating, n) in got.items():
        assert rating == pytest.approx(want[m], abs=1e-9)
        assert n == games[m]
    assert sum(r for r, _ in got.values()) / len(got) == pytest.approx(1000.0, abs=1e-9)


def test_elo_groups_replay_independently(spark):
    a = [("p", "q", 2), ("q", "r", 0)]
    b = [("r", "p", 1), ("p", "q", 0), ("q", "p", 2)]
    rows = [("x",) + r for r in match_rows(a)] + [("y",) + r for r in match_rows(b)]
    df = spark.createDataFrame(rows, "grp string, " + MATCH_SCHEMA)
    got = {(r.grp, r.model_name): r.rating for r in E.elo_ratings(df, by=["grp"]).collect()}
    for grp, triples in (("x", a), ("y", b)):
        want, _ = replay(triples)
        for m, v in want.items():
            assert got[(grp, m)] == pytest.approx(v, abs=1e-9)


def test_elo_continues_from_saved_state(spark):
    triples = [("p", "q", 2), ("q", "r", 1), ("r", "p", 0), ("s", "q", 2), ("p", "s", 1)]
    rows = match_rows(triples)
    full = spark.createDataFrame(rows, MATCH_SCHEMA)
    first = spark.createDataFrame(rows[:3], MATCH_SCHEMA)
    rest = spark.createDataFrame(rows[3:], MATCH_SCHEMA)
    state = E.elo_ratings(first)
    continued = {r.model_name: (r.rating, r.n_played) for r in E.elo_ratings(rest, initial=state).collect()}
    whole = {r.model_name: (r.rating, r.n_played) for r in E.elo_ratings(full).collect()}
    assert set(continued) == set(whole)
    for m in whole:
        assert continued[m][0] == pytest.approx(whole[m][0], abs=1e-9)
        assert continued[m][1] == whole[m][1]


def bt_fit(spark, triples):
    df = spark.createDataFrame(match_rows(triples), MATCH_SCHEMA)
    return {r.model_name: (r.rating, r.n_played) for r in BT.bt_ratings(P.pair_counts(df)).collect()}


def test_bradley_terry_worked_example(spark):
    got = bt_fit(spark, [("p", "q", 2), ("p", "q", 2), ("p", "q", 1)])
    assert got["p"][0] == pytest.approx(1139.7940, abs=1e-3)
    assert got["q"][0] == pytest.approx(860.2060, abs=1e-3)
    assert got["p"][1] == 3


def test_bradley_terry_score_equations_and_symmetry(spark):
    rng = random.Random(3)
    models = ["p", "q", "r", "s"]
    triples = []
    for _ in range(200):
        a, b = rng.sample(models, 2)
        triples.append((a, b, rng.choice([0, 1, 2, 2])))
    got = bt_fit(spark, triples)
    swapped = bt_fit(spark, [(b, a, 2 - s) for a, b, s in triples])
    for m in models:
        assert got[m][0] == pytest.approx(swapped[m][0], abs=1e-6)
    # at the maximum, each model's expected score equals its actual score (draws as halves)
    t = {m: (got[m][0] - 1000.0) / 400.0 for m in models}
    for m in models:
        actual = expected = 0.0
        for a, b, s in triples:
            if m not in (a, b):
                continue
            other = b if m == a else a
            won = s / 2.0 if m == a else 1.0 - s / 2.0
            actual += won
            expected += 1.0 / (1.0 + 10 ** (t[other] - t[m]))
        assert expected == pytest.approx(actual, abs=1e-6)
    assert np.mean([got[m][0] for m in models]) == pytest.approx(1000.0, abs=1e-6)


def test_bradley_terry_components_and_unbounded_groups(spark):
    # p/q form one group with both winning sometimes; r always beats s (no finite maximum)
    triples = [("p", "q", 2), ("q", "p", 2), ("p", "q", 1), ("r", "s", 2), ("s", "r", 0)]
    got = bt_fit(spark, triples)
    assert (got["p"][0] + got["q"][0]) / 2 == pytest.approx(1000.0, abs=1e-6)
    assert got["r"][0] is None and got["s"][0] is None


def test_bootstrap_summaries_match_direct_computation(spark):
    rng = random.Random(11)
    rows = []
    for rep in range(1, 41):
        for m in ["p", "q", "r"]:
            if m == "r" and rep % 4 == 0:
                continue  # r is missing from some replicates and gets the default
            rows.append((rep, m, 1000.0 + rng.gauss(0, 30) + {"p": 50, "q": 0, "r": -20}[m]))
    ratings = spark.createDataFrame(rows, "replicate int, model_name string, rating double")
    grid = B.bootstrap_fill(ratings, 40)
    assert grid.count() == 120
    filled = {(r.replicate, r.model_name): r.rating for r in grid.collect()}
    assert filled[(4, "r")] == 1000.0
    summary = {r.model_name: r for r in B.rank_intervals(grid).collect()}
    for m in ["p", "q", "r"]:
        vals = sorted(v for (rep, name), v in filled.items() if name == m)
        n = len(vals)
        assert summary[m].median == pytest.approx(float(np.median(vals)), abs=1e-9)
        # quantile q: the sorted value at zero-based index floor((n - 1) q + 0.5)
        assert summary[m].p2_5 == pytest.approx(vals[math.floor((n - 1) * 0.025 + 0.5)], abs=1e-9)
        assert summary[m].p97_5 == pytest.approx(vals[math.floor((n - 1) * 0.975 + 0.5)], abs=1e-9)
    medians = sorted(summary, key=lambda m: (-round(summary[m].median, 6), m))
    assert [summary[m].rank for m in medians] == [1, 2, 3]


def test_bootstrap_resample_is_seeded_and_complete(spark):
    triples = [("p", "q", 2), ("q", "r", 0), ("r", "p", 1), ("p", "r", 2)]
    df = spark.createDataFrame(match_rows(triples), MATCH_SCHEMA)
    a = B.bootstrap_resample(df, replicates=5, seed=1).orderBy("replicate", "draw").collect()
    b = B.bootstrap_resample(df, replicates=5, seed=1).orderBy("replicate", "draw").collect()
    assert a == b
    assert len(a) == 5 * len(triples)
    assert {(r.replicate, r.draw) for r in a} == {(i, j) for i in range(1, 6) for j in range(len(triples))}


def test_draws_store_only_what_they_return(spark, monkeypatch):
    # made-up matches, one without a pair, one without a model
    rows = match_rows([("p", "q", 2), ("q", None, 0), ("r", "p", 1)])
    rows[0] = (None, *rows[0][1:])
    df = spark.createDataFrame(rows, MATCH_SCHEMA)
    stored, store = [], B.cut_lineage
    monkeypatch.setattr(B, "cut_lineage", lambda x: stored.append(x.columns) or store(x))
    wide = B.bootstrap_resample(df.withColumn("categories", F.array(F.lit("coding"))), replicates=4, seed=3)
    assert stored == [["conversation_pair_id", "source", "model_a", "model_b", "score"]]
    ordered = sorted(rows, key=lambda r: (r[2], r[0] or "", r[1]))
    for r in wide.collect():
        at = int(hashlib.md5(f"3:{r.replicate}:{r.draw}".encode()).hexdigest()[:8], 16) % 3
        pair, source, _, *match = ordered[at]
        assert tuple(r)[2:] == (pair, source, *match)
