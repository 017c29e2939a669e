"""Daily Elo against a worked example and a match-by-match computation."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from conftest import data_dir
from duelboard.plans import basic, rankings


def test_equals_taking_each_match_by_itself(spark):
    folder = data_dir("sf0.01")
    days = defaultdict(list)
    for m in basic.matches(spark, folder).collect():
        days[m.ts.date()].append(m)
    ratings = defaultdict(lambda: 1000.0)
    for day in sorted(days):
        rated = [m for m in days[day] if m.model_a != m.model_b]
        today = Counter(x for m in rated for x in (m.model_a, m.model_b))
        start = dict(ratings)
        for m in rated:
            apart = max(-400, min(400, start.get(m.model_a, 1000) - start.get(m.model_b, 1000)))
            step = 40 * min(1, 10 / max(today[m.model_a], today[m.model_b]))
            delta = step * (m.score / 2 - 1 / (1 + 10 ** (-apart / 400)))
            ratings[m.model_a] += delta
            ratings[m.model_b] -= delta
    got = {r.model_name: r.rating for r in rankings.daily_elo(spark, folder).collect()}
    assert got.keys() >= ratings.keys()
    assert all(got[name] == pytest.approx(ratings[name], abs=1e-6) for name in got)
