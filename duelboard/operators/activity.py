"""Arena activity over time: how late feedback lands, when models play, how ratings move.

These are the figures read next to a leaderboard. The arrival delay of the logs tells how
long a stream must wait for late rows before it finalizes a pair; the weekly matches of a
model show when it entered and left the arena, which a single rating hides; and the
month-to-month move of a model's rating, with the overlap of its two intervals, says
whether a change is more than resampling noise.

Everything is a grouped aggregate with map-side partial combination (counts, sums, min and
max), or a window over a per-model table whose size is models x periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# upper bounds, in seconds, of the arrival-delay bins: a minute, an hour, a day
DELAY_BINS = (("within_1m", 60), ("within_1h", 3600), ("within_1d", 86400))


def arrival_delay(events: DataFrame, log: str) -> DataFrame:
    """Per event day: delivered rows of one log binned by received_at minus timestamp.

    Every delivered row counts (a row delivered twice is seen twice by a stream); rows
    without either time are left out. Bins are (-inf, 1 min], (1 min, 1 h], (1 h, 1 d] and
    beyond a day; `max_delay_s` is the largest delay of the day in seconds.
    """
    delay = (F.unix_micros("received_at") - F.unix_micros("timestamp")) / F.lit(1e6)
    rows = events.where(F.col("timestamp").isNotNull() & F.col("received_at").isNotNull()).select(
        F.to_date("timestamp").alias("day"), delay.alias("delay_s")
    )
    bins = []
    low = None
    for name, high in DELAY_BINS:
        cond = F.col("delay_s") <= high
        if low is not None:
            cond = cond & (F.col("delay_s") > low)
        bins.append(F.count_if(cond).alias(name))
        low = high
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *bins,
        F.count_if(F.col("delay_s") > low).alias("after_1d"),
        F.max("delay_s").alias("max_delay_s"),
    ).select(
        "day", F.lit(log).alias("log"), "n_rows", *[n for n, _ in DELAY_BINS], "after_1d", "max_delay_s"
    )


def model_activity(matches: DataFrame) -> DataFrame:
    """Matches per model, ISO week (Monday) and feedback source, with the model's results.

    A self-match counts once for each side, as in the roster.
    """
    recs = matches.select(
        "source",
        F.to_date(F.date_trunc("week", F.col("ts"))).alias("week"),
        F.inline(
            F.array(
                F.struct(
                    F.col("model_a").alias("model_name"),
                    (F.col("score") == 2).alias("won"),
                    (F.col("score") == 0).alias("lost"),
                ),
                F.struct(
                    F.col("model_b").alias("model_name"),
                    (F.col("score") == 0).alias("won"),
                    (F.col("score") == 2).alias("lost"),
                ),
            )
        ),
    )
    return (
        recs.where(F.col("model_name").isNotNull())
        .groupBy("model_name", "week", "source")
        .agg(
            F.count(F.lit(1)).alias("n_matches"),
            F.count_if("won").alias("wins"),
            F.count_if(~F.col("won") & ~F.col("lost")).alias("draws"),
            F.count_if("lost").alias("losses"),
        )
    )


def service_span(activity: DataFrame) -> DataFrame:
    """Per model, from its weekly activity: first and last week played, weeks with at least
    one match, and all matches. Reads the small per-week table, not the matches."""
    weekly = activity.groupBy("model_name", "week").agg(F.sum("n_matches").alias("n"))
    return weekly.groupBy("model_name").agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.count(F.lit(1)).alias("active_weeks"),
        F.sum("n").cast("long").alias("n_matches"),
    )


def rating_drift(periodic: DataFrame, period: str = "month", by: Sequence[str] = ()) -> DataFrame:
    """Each model's change of median rating from its previous rated period.

    `periodic` holds (by..., period, model_name, median, p2_5, p97_5), one row per model and
    period. `intervals_overlap` is true when the two [p2_5, p97_5] intervals meet, so the
    move is within the resampling spread; it is NULL for a model's first period. A period whose
    median is NULL is not rated: it is compared with none, and none with it.
    """
    by = list(by)
    earlier = Window.partitionBy(*by, "model_name").orderBy(period).rowsBetween(Window.unboundedPreceding, -1)
    rated = F.col("median").isNotNull()
    last = F.last(F.when(rated, F.struct(period, "median", "p2_5", "p97_5")), ignorenulls=True).over(earlier)

    def prev(c: str):
        return F.when(rated, last[c])

    return periodic.select(
        *by,
        "model_name",
        period,
        "median",
        "p2_5",
        "p97_5",
        prev(period).alias(f"prev_{period}"),
        prev("median").alias("prev_median"),
        (F.col("median") - prev("median")).alias("median_change"),
        ((F.col("p2_5") <= prev("p97_5")) & (prev("p2_5") <= F.col("p97_5"))).alias("intervals_overlap"),
    )
