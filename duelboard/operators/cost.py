"""Cost and energy per model: parameters, tokens, match counts, energy ratios, adjusted ratings.

Every figure is read from both sides of each match in one scan (`inline` of two side
records) and aggregated with map-side combining; ratios are always ratios of sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duelboard.operators.matches import side_records

DEFAULT_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)
# Rating points per unit of normalised log cost in the adjusted rating.
COST_SCALE = 366.0


def model_match_counts(matches: DataFrame, *by: str) -> DataFrame:
    """Appearances per model over both sides (a self-match counts twice)."""
    return (
        side_records(matches)
        .groupBy(*by, "model_name")
        .agg(F.count(F.lit(1)).alias("n_match"))
    )


def model_params(matches: DataFrame) -> DataFrame:
    """First known active parameter count per model in match order, side A before side B."""
    recs = side_records(matches, "active_params").where(
        F.col("active_params").isNotNull() & F.col("model_name").isNotNull()
    )
    order = F.struct("ts", "conversation_pair_id", "source", "side")
    return recs.groupBy("model_name").agg(F.min_by("active_params", order).alias("active_params"))


def model_tokens(matches: DataFrame) -> DataFrame:
    """Total output tokens per model over both sides; NULLs skipped, 0 when all are NULL."""
    return (
        side_records(matches, "output_tokens")
        .groupBy("model_name")
        .agg(F.coalesce(F.sum("output_tokens"), F.lit(0.0)).alias("total_output_tokens"))
    )


def energy_from_side_records(recs: DataFrame, *by: str) -> DataFrame:
    """Energy figures from side records (model_name, output_tokens, kwh).

    n_match counts the records; per-token energy is NULL for positive energy over zero
    tokens, and a model with zero energy over zero tokens is removed.
    """
    agg = recs.where(F.col("model_name").isNotNull()).groupBy(*by, "model_name").agg(
        F.coalesce(F.sum("output_tokens"), F.lit(0.0)).alias("total_output_tokens"),
        F.coalesce(F.sum("kwh"), F.lit(0.0)).alias("conso_all_conv"),
        F.count(F.lit(1)).alias("n_match"),
    )
    tokens = F.col("total_output_tokens")
    energy = F.col("conso_all_conv")
    return agg.where(~((tokens == 0) & (energy == 0))).select(
        *by,
        "model_name",
        "total_output_tokens",
        "conso_all_conv",
        "n_match",
        (energy / F.col("n_match")).alias("mean_conso_per_match"),
        F.when(tokens != 0, energy / tokens).alias("mean_conso_per_token"),
    )


def model_energy(matches: DataFrame, *by: str) -> DataFrame:
    """Per model: total tokens, total kWh, matches, kWh per match and kWh per token."""
    return energy_from_side_records(side_records(matches, "output_tokens", "kwh"), *by)


def normalized_log_cost(energy: DataFrame, mean_how: str = "token") -> DataFrame:
    """log10 of energy per token (or per match) minus its median across models.

    The median is a one-row global aggregate over the per-model table, joined back as a
    broadcast scalar; models whose value is NULL or not above 0 are left out.
    """
    column = {"token": "mean_conso_per_token", "match": "mean_conso_per_match"}.get(mean_how)
    if column is None:
        raise ValueError("mean_how must be 'token' or 'match'")
    logs = energy.where(F.col(column) > 0).select(
        "model_name", F.log10(F.col(column)).alias("x")
    )
    med = logs.agg(F.median("x").alias("med"))
    return logs.crossJoin(F.broadcast(med)).select(
        "model_name", (F.col("x") - F.col("med")).alias("cost")
    )


def cost_adjusted_rating(
    ratings: DataFrame,
    cost: DataFrame,
    catalog: DataFrame,
    weights: tuple[float, ...] = DEFAULT_WEIGHTS,
    rating_col: str = "median",
) -> DataFrame:
    """median - w * 366 * cost for each penalty weight w, with catalog details (inner joins)."""
    grid = F.explode(F.array(*[F.lit(float(w)) for w in weights])).alias("weight")
    joined = (
        ratings.select("model_name", F.col(rating_col).alias("median"))
        .join(cost, "model_name")
        .join(catalog.select("model_name", "name", "organization", "license"), "model_name")
    )
    return joined.select(
        "model_name", grid, "median", "cost", "name", "organization", "license"
    ).select(
        "model_name",
        "weight",
        "median",
        "cost",
        (F.col("median") - F.col("weight") * F.lit(COST_SCALE) * F.col("cost")).alias(
            "adjusted_rating"
        ),
        "name",
        "organization",
        "license",
    )


def rating_vs_cost(
    ratings: DataFrame,
    energy: DataFrame,
    catalog: DataFrame,
    license: str | None = None,
    organization: str | None = None,
    rating_col: str = "median",
) -> DataFrame:
    """Rating beside total, per-match and per-token energy for catalogued models."""
    out = (
        ratings.select("model_name", F.col(rating_col).alias("median"))
        .join(
            energy.select(
                "model_name", "conso_all_conv", "mean_conso_per_match", "mean_conso_per_token"
            ),
            "model_name",
        )
        .join(catalog.select("model_name", "organization", "license"), "model_name")
    )
    if license is not None:
        out = out.where(F.col("license") == F.lit(license))
    if organization is not None:
        out = out.where(F.col("organization") == F.lit(organization))
    return out.select(
        "model_name",
        "median",
        "conso_all_conv",
        "mean_conso_per_match",
        "mean_conso_per_token",
        "organization",
        "license",
    )


def needless_energy(matches: DataFrame) -> DataFrame:
    """Per model its matches and energy, and the energy beyond its opponent's in matches that it
    didn't win (needless_kwh), also as a part of all its energy.

    Takes matches between two different models whose energy is known on both sides. The part is
    NULL for a model without any energy.
    """
    a, b = F.col("total_conv_a_kwh"), F.col("total_conv_b_kwh")
    known = [(x >= 0) & (x < float("inf")) for x in (a, b)]

    def side(name: str, own: Column, other: Column, won: int) -> Column:
        wasted = F.when((F.col("score") != won) & (own > other), own - other).otherwise(0.0)
        return F.struct(F.col(name).alias("model_name"), own.alias("kwh"), wasted.alias("needless"))

    sides = matches.where((F.col("model_a") != F.col("model_b")) & known[0] & known[1]).select(
        F.inline(F.array(side("model_a", a, b, 2), side("model_b", b, a, 0)))
    )
    return (
        sides.groupBy("model_name")
        .agg(F.count("*").alias("n_matches"), F.sum("kwh").alias("total_kwh"), F.sum("needless").alias("needless_kwh"))
        .withColumn("needless_share", F.when(F.col("total_kwh") > 0, F.col("needless_kwh") / F.col("total_kwh")))
    )
