"""Jobs that help to choose a model: the frugal frontier, length-adjusted ratings, and vectors
from a caller's encoder, each against a direct computation on small made-up rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from duelboard.operators.encoding import character_profile, encode_prompts
from duelboard.operators.frontier import frugal_frontier
from duelboard.operators.length_effect import POINTS, length_adjusted_ratings


def test_frugal_frontier_equals_comparing_all_models(spark):
    models = [("a", 1100.0, 3.0), ("b", 1100.0004, 2.0), ("c", 1000.0, 2.0), ("d", 1000.0, 1.0), ("e", 1000.0, 1.0), ("f", 900.0, 0.0), ("g", 800.0, 0.0), ("h", 950.0, 5.0), ("i", None, 0.0), ("j", 2000.0, None)]
    ratings = spark.createDataFrame([x[:2] for x in models], "model_name string, rating double")
    energy = spark.createDataFrame([x[::2] for x in models], "model_name string, mean_conso_per_token double")
    known = [(n, round(r, 3), e) for n, r, e in models if r is not None and e is not None]
    want = {}
    for name, rating, own in known:
        better = min(((e, -r, n) for n, r, e in known if r >= rating and e <= own and (r, e) != (rating, own)), default=None)
        want[name] = (better is None, better and better[2], 1 - better[0] / own if better and own else None)
    got = {r.model_name: (r.on_frontier, r.better_model, r.energy_saved) for r in frugal_frontier(ratings, energy).collect()}
    assert got == want


def test_length_adjusted_ratings_are_at_the_top_of_the_likelihood(spark):
    rng = np.random.default_rng(3)
    names = ["p", "q", "r"]
    rows = []
    for _ in range(200):
        a, b = rng.choice(3, 2, replace=False)
        rows.append((names[a], names[b], int(rng.integers(0, 3)), float(rng.integers(1, 900)), float(rng.integers(1, 900))))
    odd = [("p", "p", 2, 5.0, 6.0), ("p", "q", 2, 0.0, 6.0), ("p", "q", 2, None, 6.0), ("p", "q", 2, math.nan, 6.0), ("p", "q", 2, math.inf, 6.0)]
    schema = "model_a string, model_b string, score int, total_conv_a_output_tokens double, total_conv_b_output_tokens double"
    out = length_adjusted_ratings(spark.createDataFrame(rows + odd, schema)).collect()
    t = {r.model_name: (r.rating - 1000) / POINTS for r in out}
    c = out[0].length_effect / POINTS
    slope = {**{n: -t[n] for n in names}, "c": -c}
    for a, b, score, x, y in rows:
        x = math.log2(x / y)
        rest = score / 2 - 1 / (1 + math.exp(-(t[a] - t[b] + c * x)))
        slope[a] += rest
        slope[b] -= rest
        slope["c"] += rest * x
    assert max(map(abs, slope.values())) < 1e-6
    assert sum(r.n_played for r in out) == 400 and abs(sum(t.values())) < 1e-9
    assert length_adjusted_ratings(spark.createDataFrame([], schema)).count() == 0


def test_encoder_gets_batches_of_whole_texts(spark):
    texts = ["", "Ab c", "é日本" * 50, " x "]
    prompts = spark.createDataFrame(list(enumerate(texts)), "id long, opening_msg string").coalesce(1)
    got = {r.id: r.vector for r in encode_prompts(prompts, character_profile, batch_size=3).collect()}
    for key, text in enumerate(texts):
        counts = [sum(ord(c) % 16 == i for c in text) for i in range(16)]
        assert got[key] == pytest.approx([x / max(math.hypot(*counts), 1) for x in counts], abs=1e-6)
    with pytest.raises(Exception, match="2 vectors for 3 texts|3 vectors for 4 texts"):
        encode_prompts(prompts, lambda texts: [[0.0]] * (len(texts) - 1)).collect()
