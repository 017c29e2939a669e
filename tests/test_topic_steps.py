"""Steps of the topic jobs on made-up prompts: n-grams, their windows and stored term counts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import PCA
from pyspark.ml.linalg import Vectors

from duelboard.operators import topics as TP


def grams(tokens):
    return [" ".join(tokens[i : i + n]) for n in (1, 2, 3) for i in range(len(tokens) - n + 1)]


def test_windows_with_longer_terms_meet_each_topic_once(spark, capsys):
    texts = ["aa bb cc dd ee aa bb", "aa bb cc", "bb cc dd aa", "dd", "cc dd ee ff gg hh ii jj"]
    terms = ["aa", "aa bb", "bb cc dd", "cc dd", "dd", "ee"]
    weights = [(topic, term, 0.1 + (i * 3 + topic * 5) % 7, 1.0 + i) for i, term in enumerate(terms) for topic in range(3)]
    prompts = spark.createDataFrame([(i, x, -1) for i, x in enumerate(texts)], "id long, opening_msg_lower string, topic int")
    table = spark.createDataFrame(weights, "topic int, term string, weight double, idf double")
    moved = TP.outliers_by_distribution(prompts, table)
    idf = {term: x for _, term, _, x in weights}
    for r in moved.collect():
        tokens, scores = texts[r.id].split(), Counter()
        windows = [tokens[k : k + 4] for k in range(max(1, len(tokens) - 3))]
        for own in (Counter(x for x in grams(w) if x in idf) for w in windows):
            size = math.hypot(*(n * idf[x] for x, n in own.items())) or 1
            for topic in range(3):
                vector = {term: w for t, term, w, _ in weights if t == topic}
                scores[topic] += sum(n * idf[x] * vector[x] for x, n in own.items()) / size / math.hypot(*vector.values())
        assert r.score == pytest.approx(max(scores.values()) / len(windows))
    moved.explain()
    steps = [line for line in capsys.readouterr().out.splitlines() if "Aggregate(" in line]
    assert steps and not any("win#" in line and "topic#" in line for line in steps)


def test_vectors_read_stored_term_counts(spark, capsys):
    prompts = spark.createDataFrame([(1, "red fish blue fish"), (2, "red")], "id long, opening_msg_lower string")
    vectors = TP.prompt_vectors(prompts)
    vectors.explain()
    assert "regexp_extract_all" not in capsys.readouterr().out
    assert {r.id: r.features.numNonzeros() > 0 for r in vectors.collect()} == {1: True, 2: False}


def test_reduction_fits_few_rows_and_equals_a_fit_to_all_vectors(spark, monkeypatch):
    draw = np.random.default_rng(0)
    rows = [(i, Vectors.sparse(12, sorted(draw.choice(12, 3, replace=False).tolist()), (draw.random(3) + 0.1).tolist())) for i in range(300)]
    unit = [(i, Vectors.sparse(12, v.indices, v.values / np.linalg.norm(v.values))) for i, v in rows]
    whole = PCA(k=3, inputCol="unit", outputCol="reduced").fit(spark.createDataFrame(unit, ["id", "unit"])).pc.toArray()
    fitted, fit = [], PCA.fit
    monkeypatch.setattr(PCA, "fit", lambda self, data: fitted.append(data.count()) or fit(self, data))
    got = {r.id: r.reduced for r in TP.vector_reduction(spark.createDataFrame(rows, ["id", "features"]), 3).collect()}
    assert fitted == [24]
    # an axis may point either way
    assert np.abs([got[i] for i, _ in unit]) == pytest.approx(np.abs([v.toArray() @ whole for _, v in unit]), abs=1e-9)
