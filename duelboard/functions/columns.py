"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """A double column with NaN turned into NULL (NaN sorts above every number in Spark)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def md5_prefix_int(text: Column) -> Column:
    """The integer of the first 8 hex digits of the MD5 of a UTF-8 text.

    A seeded, partition-independent pseudo-random number: the same value in any engine that
    has MD5, which `rand(seed)` is not (its stream depends on the partitioning).
    """
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def flag(col: Column | str) -> Column:
    """A nullable boolean as 0/1, NULL counting as false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(False)).cast("long")


def is_true(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(False))


def nearest_rank_index(n: int, q: float) -> int:
    """Zero-based index of the 'nearest' quantile q among n sorted values."""
    return int(math.floor((n - 1) * q + 0.5))


def nearest_rank_pick(sorted_values: Column, n: Column, q: float) -> Column:
    """Pick the 'nearest' q-quantile from an ascending array whose length is the column n; NULL
    from an empty one."""
    idx = F.floor((n - F.lit(1)) * F.lit(q) + F.lit(0.5)).cast("int")
    return F.get(sorted_values, idx)


def ratio_half_up_2(wins: Column, decisive: Column) -> Column:
    """wins / decisive rounded to 2 places, half up, in exact integer arithmetic.

    Floating rounding turns 0.125 into 0.12 or 0.13 depending on representation; the integer
    form ((200 w + d) div (2 d)) / 100 is exact. NULL when there is no decisive game.
    """
    w = wins.cast("long")
    d = decisive.cast("long")
    return F.when(
        d > 0, ((F.lit(200) * w + d).cast("long") / (F.lit(2) * d)).cast("long") / F.lit(100.0)
    )


def both_sides(*side_structs: Column) -> Column:
    """inline() argument turning each row into one record per side, read in a single scan."""
    return F.array(*side_structs)


LN10 = math.log(10.0)
