"""Jobs that put several results together: category leaderboards, the report and its files, and
the topic model."""

from __future__ import annotations

import glob
import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from duelboard.operators import bootstrap as BS
from duelboard.operators import cost as C
from duelboard.operators import matches as M
from duelboard.operators import raters as R
from duelboard.operators import topics as TP
from duelboard.plans import leaderboards, rankings, topics
from duelboard.plans.common import match_table, tables
from duelboard.session import output_root

FLAGS = leaderboards.FEEDBACK_FLAGS


def by_model(rows):
    return {r.model_name: r for r in rows}


def assert_near_exact_draws(rows, matches, replicates=100):
    """Medians and quantiles within the error that `replicates` replicates allow for."""
    exact = by_model(R.rater_summary(matches, R.BRADLEY_TERRY, replicates).collect())
    slack = math.sqrt(1000 / replicates)
    for r in rows:
        own = exact[r.model_name]
        if r.median is None or own.median is None:
            continue
        width = max(own.p97_5 - own.p2_5, r.p97_5 - r.p2_5)
        assert abs(r.median - own.median) <= slack * width / 10 + 0.05
        assert abs(r.p2_5 - own.p2_5) <= slack * width / 4 + 0.05
    return exact


def test_category_leaderboards(spark):
    folder = data_dir("sf0.01")
    t = tables(spark, folder)
    matches = match_table(t)
    own = M.category_matches(matches, t.vocab(), "coding")
    for job, played in ((leaderboards.category_leaderboard, matches), (leaderboards.category_cost_leaderboard, own)):
        board = job(spark, folder).collect()
        exact = assert_near_exact_draws(board, own)
        energy = by_model(C.model_energy(played).collect())
        assert {r.model_name for r in board} == set(exact) & set(energy)
        for r in board:
            assert r.n_match == energy[r.model_name].n_match
            assert r.conso_all_conv == pytest.approx(energy[r.model_name].conso_all_conv)
    with pytest.raises(ValueError, match="unknown category"):
        leaderboards.category_leaderboard(spark, folder, "Coding ")


def test_methods_side_by_side(spark):
    folder = data_dir("sf0.001")
    got = by_model(leaderboards.method_comparison(spark, folder, 20).collect())
    for column, sources in (("elo_votes", (True, False)), ("elo_reactions", (False, True)), ("elo_both", (True, True))):
        exact = by_model(R.rater_summary(match_table(tables(spark, folder), *sources), R.ELO, 20).collect())
        assert {m: r[column] for m, r in got.items() if r[column] is not None} == {m: r.median for m, r in exact.items()}
    cells = BS.multinomial_bt_bootstrap(match_table(tables(spark, folder), True, False), 20)
    exact = by_model(BS.rank_intervals(BS.bootstrap_fill(cells, 20)).collect())
    assert all(r.bt_votes == (exact[m].median if m in exact else None) for m, r in got.items())


def test_standings_follow_the_ratings(spark):
    folder = data_dir("sf0.001")
    ratings = by_model(rankings.elo(spark, folder).collect())
    got = sorted(rankings.standings(spark, folder).collect(), key=lambda r: r.position)
    assert [r.position for r in got] == list(range(1, len(ratings) + 1))
    assert [round(r.rating, 6) for r in got] == sorted((round(r.rating, 6) for r in ratings.values()), reverse=True)


def test_outliers_by_windows_of_tokens(spark):
    # made up: topic words in runs, so that the windows of an outlier speak for one topic
    weights = [(0, "red", 0.5, 1.0), (0, "blue", 0.4, 1.0), (1, "cat", 0.7, 2.0), (1, "dog", 0.2, 1.5), (1, "red", 0.1, 1.0)]
    texts = {1: "red blue red cat dog", 2: "dog cat", 3: "nothing here", 4: "", 5: "red xx yy zz ww vv uu tt", 6: "red blue"}
    prompts = spark.createDataFrame([(i, x, 0 if i == 6 else -1) for i, x in texts.items()], "id long, opening_msg_lower string, topic int")
    table = spark.createDataFrame(weights, "topic int, term string, weight double, idf double")
    vectors, idf = defaultdict(dict), {}
    for topic, term, weight, rarity in weights:
        vectors[topic][term], idf[term] = weight, rarity

    def cosine(tokens, topic):
        own = {x: n / sum(v for k, v in Counter(tokens).items() if k in idf) * idf[x] for x, n in Counter(tokens).items() if x in idf}
        size = math.hypot(*own.values()) * math.hypot(*vectors[topic].values()) if own else 1
        return sum(v * vectors[topic].get(x, 0) for x, v in own.items()) / size

    got = {r.id: r for r in TP.outliers_by_distribution(prompts, table).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    for i, r in got.items():
        tokens = texts[i].split()
        windows = [tokens[k : k + 4] for k in range(max(1, len(tokens) - 3))]
        means = {topic: sum(cosine(w, topic) for w in windows) / len(windows) for topic in vectors}
        best = max(means, key=lambda topic: (means[topic], -topic))
        assert r.score == pytest.approx(means[best])
        assert r.new_topic == (best if means[best] >= 0.1 else -1)


def test_topic_model(spark):
    folder = data_dir("sf0.01")
    rows = topics.topic_model(spark, folder).collect()
    assert len(rows) == topics.deduplicated_prompts(spark, folder).count()
    assert all(r.final_topic == r.topic for r in rows if r.topic != -1)
    newest = max(glob.glob(f"{output_root(spark)}/topic-model-*"))
    stored = {r.topic: r for r in spark.read.parquet(f"{newest}/topics").collect()}
    assert {x: r.n_prompts for x, r in stored.items()} == Counter(r.final_topic for r in rows)
    assert {x: r.n_moved for x, r in stored.items() if r.n_moved} == Counter(r.final_topic for r in rows if r.topic == -1 and r.final_topic != -1)
    assert all(r.label == stored[r.final_topic].label for r in rows)
    samples = spark.read.parquet(f"{newest}/topic_samples").groupBy("topic").agg(F.count("*").alias("n"), F.min("strength").alias("least")).collect()
    limit = sorted(r.strength for r in rows)[int((len(rows) - 1) * 0.8)]
    assert samples and all(r.n <= 20 and r.least >= limit for r in samples)
