"""Models worth their energy: no other is rated as high for less."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def frugal_frontier(ratings: DataFrame, energy: DataFrame) -> DataFrame:
    """Per model whether no other beats it, else the most frugal one that does.

    A model beats another if it is rated at least as high (to 3 decimals) for at most the same
    energy per token, and better in one of the two. Both inputs have one row per model, so one
    window over them all stays small.
    """
    models = (
        ratings.where(F.col("rating").isNotNull())
        .join(energy.where(F.col("mean_conso_per_token").isNotNull()), "model_name")
        .select("model_name", "rating", "mean_conso_per_token", F.round("rating", 3).alias("level"))
    )
    as_frugal = Window.orderBy("mean_conso_per_token").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    other = F.struct(
        F.col("mean_conso_per_token").alias("energy"), (-F.col("level")).alias("below"), F.col("model_name").alias("name")
    )
    level, own = F.col("level"), F.col("mean_conso_per_token")
    beats = F.filter("others", lambda x: (-x["below"] > level) | ((-x["below"] == level) & (x["energy"] < own)))
    return (
        models.withColumn("others", F.collect_list(other).over(as_frugal))
        .withColumn("better", F.array_min(beats))
        .select(
            "model_name",
            "rating",
            "mean_conso_per_token",
            F.col("better").isNull().alias("on_frontier"),
            F.col("better.name").alias("better_model"),
            F.when(own != 0, 1 - F.col("better.energy") / own).alias("energy_saved"),
        )
    )
