"""What feedback flags are worth, and how well ratings predict the next month."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from conftest import data_dir
from duelboard.operators.length_effect import POINTS, flag_effects
from duelboard.plans import rankings

MATCH = "ts timestamp, model_a string, model_b string, score int"


def made_up_matches(n: int) -> list[tuple]:
    rng = random.Random(3)
    start = dt.datetime(2025, 1, 20, tzinfo=dt.timezone.utc)
    return [(start + dt.timedelta(hours=5 * i), *rng.choices("abcd", k=2), rng.randrange(3)) for i in range(n)]


def test_flag_effects_are_at_the_top_of_the_likelihood(spark):
    rng = random.Random(8)
    rows = [(*rng.sample("abc", 2), rng.choice([0, 1, 2, 2]), *rng.choices([True, False, None], k=4), None, None) for _ in range(300)]
    schema = "model_a string, model_b string, score int, " + ", ".join(f"conv_{x}_{s} boolean" for x in "xyz" for s in "ab")
    swapped = [(b, a, 2 - s, xb, xa, yb, ya, None, None) for a, b, s, xa, xb, ya, yb, _, _ in rows]
    got, mirrored = ({r.flag: r for r in flag_effects(spark.createDataFrame(x, schema), "xyz").collect()} for x in (rows, swapped))
    leads = [(a, b, s / 2, bool(xa) - bool(xb), bool(ya) - bool(yb)) for a, b, s, xa, xb, ya, yb, _, _ in rows]
    assert [got[x].n_one_sided for x in "xyz"] == [sum(r[3] != 0 for r in leads), sum(r[4] != 0 for r in leads), 0]
    assert got["z"].effect == 0
    assert all(mirrored[x].effect == pytest.approx(got[x].effect, abs=1e-6) for x in "xyz")
    # with the effects fixed, climb to the best strengths; then no effect's slope is left
    c, t = [got[x].effect / POINTS for x in "xy"], dict.fromkeys("abc", 0.0)
    chance = lambda a, b, x, y: 1 / (1 + math.exp(-(t[a] - t[b] + c[0] * x + c[1] * y)))
    for _ in range(3000):
        slope = {m: -v for m, v in t.items()}
        for a, b, s, x, y in leads:
            gap = s - chance(a, b, x, y)
            slope[a] += gap
            slope[b] -= gap
        t = {m: t[m] + 0.01 * slope[m] for m in t}
    for k in (0, 1):
        assert sum((s - chance(a, b, x, y)) * (x, y)[k] for a, b, s, x, y in leads) == pytest.approx(c[k], abs=1e-5)
    assert [r.effect for r in flag_effects(spark.createDataFrame([], schema), "xyz").collect()] == [0, 0, 0]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_jobs_over_whole_logs(spark, dataset):
    folder = data_dir(dataset)
    flags = rankings.flag_worth(spark, folder).collect()
    assert len(flags) == 7 and all(math.isfinite(r.effect) for r in flags)
    assert all(0 < r.log_loss < 2 for r in rankings.backtest(spark, folder).collect())
