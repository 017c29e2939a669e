"""How late a stream's rows may be so that a chosen share of them still counts as on time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MINUTE_US = 60_000_000


def lateness_bound(log: DataFrame, kept_in_1000: int = 999) -> DataFrame:
    """The smallest delay with which `kept_in_1000` of 1000 rows (timestamp, received_at) are on
    time: n_rows, n_on_time, bound_us. No row for an empty log.

    Delays are first counted by the minute; only those of the minute where the bound lies are
    then told apart, so no task orders the whole log.
    """
    delay = F.greatest(F.unix_micros("received_at") - F.unix_micros("timestamp"), F.lit(0))
    delays = log.select(delay.alias("bound_us"), F.floor(delay / MINUTE_US).alias("minute"))
    minutes = delays.groupBy("minute").agg(F.count("*").alias("n"))
    upto = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    enough = F.col("so_far") * 1000 >= F.col("n_rows") * kept_in_1000
    minute = (
        minutes.withColumn("n_rows", F.sum("n").over(whole))
        .withColumn("so_far", F.sum("n").over(upto))
        .filter(enough)
        .orderBy("minute")
        .limit(1)
        .select("minute", "n_rows", (F.col("so_far") - F.col("n")).alias("before"))
    )
    upto = Window.orderBy("bound_us").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        delays.join(F.broadcast(minute), "minute")
        .groupBy("n_rows", "before", "bound_us")
        .agg(F.count("*").alias("n"))
        .withColumn("so_far", F.col("before") + F.sum("n").over(upto))
        .filter(enough)
        .orderBy("bound_us")
        .limit(1)
        .select("n_rows", F.col("so_far").alias("n_on_time"), "bound_us")
    )
