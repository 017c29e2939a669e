"""Activity figures on rows built here: arrival-delay bin edges, weekly results of
self-matches, and month-to-month rating drift with gaps and single months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from conftest import data_dir
from duelboard.operators import activity as A
from duelboard.plans import activity as AP


def _ts(seconds: float) -> dt.datetime:
    return dt.datetime(2025, 3, 3, 12, 0, 0) + dt.timedelta(seconds=seconds)


def test_arrival_delay_bin_edges(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    schema = T.StructType(
        [T.StructField("timestamp", T.TimestampType()), T.StructField("received_at", T.TimestampType())]
    )
    base = _ts(0)
    delays = [-5, 0, 60, 60.5, 3600, 3601, 86400, 86400.25, 200000]
    rows = [(base, _ts(d)) for d in delays]
    # a repeated delivery counts twice; rows missing a time are left out
    rows += [(base, _ts(60)), (None, base), (base, None)]
    got = A.arrival_delay(spark.createDataFrame(rows, schema), "vote").collect()
    assert len(got) == 1
    r = got[0].asDict()
    assert r["day"] == dt.date(2025, 3, 3) and r["log"] == "vote"
    assert (r["n_rows"], r["within_1m"], r["within_1h"], r["within_1d"], r["after_1d"]) == (10, 4, 2, 2, 2)
    assert r["max_delay_s"] == 200000.0


def test_weekly_activity_counts_both_sides_of_a_self_match(spark):
    schema = "source string, ts timestamp, model_a string, model_b string, score int"
    rows = [
        ("vote", dt.datetime(2025, 3, 2, 23, 0), "m1", "m2", 2),  # Sunday: week of Feb 24
        ("vote", dt.datetime(2025, 3, 3, 0, 30), "m1", "m2", 0),  # Monday: week of Mar 3
        ("vote", dt.datetime(2025, 3, 4), "m1", "m1", 2),
        ("reaction", dt.datetime(2025, 3, 5), "m2", "m1", 1),
    ]
    got = {
        (r.model_name, r.week, r.source): (r.n_matches, r.wins, r.draws, r.losses)
        for r in A.model_activity(spark.createDataFrame(rows, schema)).collect()
    }
    feb24, mar3 = dt.date(2025, 2, 24), dt.date(2025, 3, 3)
    assert got == {
        ("m1", feb24, "vote"): (1, 1, 0, 0),
        ("m2", feb24, "vote"): (1, 0, 0, 1),
        ("m1", mar3, "vote"): (3, 1, 0, 2),
        ("m2", mar3, "vote"): (1, 1, 0, 0),
        ("m1", mar3, "reaction"): (1, 0, 1, 0),
        ("m2", mar3, "reaction"): (1, 0, 1, 0),
    }
    spans = {r.model_name: r for r in A.service_span(A.model_activity(spark.createDataFrame(rows, schema))).collect()}
    assert (spans["m1"].first_week, spans["m1"].last_week, spans["m1"].active_weeks, spans["m1"].n_matches) == (
        feb24, mar3, 2, 5
    )


def test_rating_drift_against_previous_rated_month(spark):
    schema = "month date, model_name string, median double, p2_5 double, p97_5 double"
    jan, feb, mar = dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)
    rows = [
        (jan, "m1", 1000.0, 990.0, 1010.0),
        (feb, "m1", 1030.0, 1010.0, 1050.0),  # intervals touch at 1010
        (mar, "m1", 1100.0, 1060.0, 1140.0),
        (jan, "m2", 950.0, 900.0, 1000.0),
        (mar, "m2", 940.0, 920.0, 960.0),  # absent in February: compared with January
        (feb, "m3", 1200.0, 1100.0, 1300.0),  # a single month
    ]
    got = {
        (r.model_name, r.month): (r.prev_month, r.median_change, r.intervals_overlap)
        for r in A.rating_drift(spark.createDataFrame(rows, schema)).collect()
    }
    assert got == {
        ("m1", jan): (None, None, None),
        ("m1", feb): (jan, 30.0, True),
        ("m1", mar): (feb, 70.0, False),
        ("m2", jan): (None, None, None),
        ("m2", mar): (jan, -10.0, True),
        ("m3", feb): (None, None, None),
    }


def test_rating_drift_passes_over_unrated_months(spark):
    schema = "month date, model_name string, median double, p2_5 double, p97_5 double"
    jan, feb, mar = dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)
    rows = [(jan, "m1", 1000.0, 990.0, 1010.0), (feb, "m1", None, None, None), (mar, "m1", 1100.0, 1060.0, 1140.0)]
    got = {r.month: (r.prev_month, r.median_change, r.intervals_overlap) for r in A.rating_drift(spark.createDataFrame(rows, schema)).collect()}
    assert got == {jan: (None, None, None), feb: (None, None, None), mar: (jan, 100.0, False)}


def test_monthly_rating_drift_follows_the_monthly_leaderboard(spark):
    folder = data_dir("sf0.001")
    got = AP.monthly_rating_drift(spark, folder, replicates=20)
    assert got.columns == [
        "model_name", "month", "median", "p2_5", "p97_5", "prev_month", "prev_median", "median_change",
        "intervals_overlap",
    ]
    rows = got.collect()
    assert rows
    for r in rows:
        if r.prev_month is None:
            assert r.median_change is None
        else:
            assert r.prev_month < r.month
            assert abs(r.median_change - (r.median - r.prev_median)) < 1e-9
