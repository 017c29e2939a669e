"""Exact quantiles by repeated histograms against a full sort."""

from __future__ import annotations

import numpy as np
import pytest

from duelboard.operators.quantiles import exact_quantile


@pytest.mark.parametrize("kind", ["continuous", "skewed", "few", "tiny"])
def test_equals_a_full_sort(spark, kind):
    draw = np.random.default_rng(5)
    values = {
        "continuous": draw.random(5000),
        "skewed": np.exp(draw.normal(0, 12, 3000)),
        "few": draw.integers(0, 4, 1000).astype(float),
        "tiny": np.array([1.0, np.nextafter(1.0, 2), np.nextafter(1.0, 0), -1e300, 1e300]),
    }[kind]
    rows = spark.createDataFrame([(float(x),) for x in values] + [(None,), (float("nan"),)], "x double")
    for q in (0.0, 0.31, 0.8, 1.0):
        assert exact_quantile(rows, "x", q, bins=16) == pytest.approx(np.quantile(values, q), rel=1e-12)


def test_nothing_to_rank(spark):
    assert exact_quantile(spark.createDataFrame([(None,)], "x double"), "x", 0.5) is None
