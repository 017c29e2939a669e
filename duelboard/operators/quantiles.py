"""Exact quantiles of large columns by repeated histograms."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 1024


def _ranked_value(values: DataFrame, rank: int, low: float, high: float, bins: int) -> float:
    """The value that has `rank` others before it in order; all values lie in [low, high]."""
    while low < high:
        width = high / bins - low / bins
        number = F.least(F.floor((F.col("v") - low) / width), F.lit(bins - 1)) if width > 0 else F.when(F.col("v") > low, 1).otherwise(0)
        inside = values.where(F.col("v").between(low, high))
        counted = inside.groupBy(number.alias("bin")).agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
        for own in sorted(counted.collect(), key=lambda x: x.low):  # at most `bins` rows
            if rank < own.n:
                low, high = own.low, own.high
                break
            rank -= own.n
    return low


def exact_quantile(rows: DataFrame, column: str, q: float, bins: int = BINS) -> float | None:
    """The q-quantile of a numeric column, interpolated between neighbours at (N - 1) * q.

    Each pass counts the values per bin of the range that holds the wanted one and narrows it to
    that bin, so no task sorts the column and no value is approximated, however many distinct
    ones there are. NULL and NaN are left out; None if there is nothing else.
    """
    values = rows.select(F.col(column).cast("double").alias("v")).where("v is not null and not isnan(v)")
    total = values.agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).first()
    if not total.n:
        return None
    at = (total.n - 1) * q
    below = _ranked_value(values, math.floor(at), total.low, total.high, bins)
    if at == math.floor(at):
        return below
    above = _ranked_value(values, math.floor(at) + 1, total.low, total.high, bins)
    return below + (above - below) * (at - math.floor(at))
