"""The frugality study: mean shuffled Elo from reaction scores beside energy use per model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duelboard.operators import cost as C
from duelboard.operators import elo as E
from duelboard.operators import netscores as N
from duelboard.operators.matches import known_reactions
from duelboard.plans import basic
from duelboard.plans.common import tables
from duelboard.sources.arena import load_enriched


def reaction_row_energy(reactions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Energy per model counted over reaction rows: each reaction (once per id) contributes
    its pair's side-a figures to model_a_name and side-b figures to model_b_name."""
    rows = load_enriched(reactions.dropDuplicates(["id"]), pairs)
    recs = rows.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("model_a_name").alias("model_name"),
                    F.col("total_conv_a_output_tokens").alias("output_tokens"),
                    F.col("total_conv_a_kwh").alias("kwh"),
                ),
                F.struct(
                    F.col("model_b_name").alias("model_name"),
                    F.col("total_conv_b_output_tokens").alias("output_tokens"),
                    F.col("total_conv_b_kwh").alias("kwh"),
                ),
            )
        )
    )
    return C.energy_from_side_records(recs)


def energy_rating_study(spark: SparkSession, data_dir: str, permutations: int = 100) -> DataFrame:
    t = tables(spark, data_dir)
    reactions, pairs = t.reactions(), t.pairs()
    net = N.net_matches(N.net_reaction_scores(known_reactions(reactions, pairs), with_ts=True))
    ratings = E.elo_shuffle_mean(net, permutations=permutations).select("model_name", "mean_rating")
    energy = reaction_row_energy(reactions, pairs)
    return (
        ratings.join(energy, "model_name")
        .join(t.catalog().select("model_name", "name", "organization", "license"), "model_name")
        .select(
            "model_name",
            "mean_rating",
            "n_match",
            "total_output_tokens",
            "conso_all_conv",
            "mean_conso_per_match",
            "mean_conso_per_token",
            "name",
            "organization",
            "license",
        )
    )


# ---- reference SQL -------------------------------------------------------------------
# The study's energy figures stated in plain SQL over the raw tables; tests run it in DuckDB.

REACTION_ENERGY_SQL = f"""
WITH r AS (
  SELECT DISTINCT ON (x.id) x.model_a_name, x.model_b_name, pa.*
  FROM arena_reactions x JOIN ({basic.PAIR_ATTRIBUTES_SQL}) pa USING (conversation_pair_id)
),
sides AS (
  SELECT model_a_name AS model_name, total_conv_a_output_tokens AS tokens, total_conv_a_kwh AS kwh FROM r
  UNION ALL
  SELECT model_b_name AS model_name, total_conv_b_output_tokens AS tokens, total_conv_b_kwh AS kwh FROM r
),
totals AS (
  SELECT model_name, CAST(coalesce(sum(tokens), 0) AS DOUBLE) AS total_output_tokens,
         CAST(coalesce(sum(kwh), 0) AS DOUBLE) AS conso_all_conv, count(*) AS n_match
  FROM sides WHERE model_name IS NOT NULL GROUP BY model_name
)
SELECT model_name, n_match, total_output_tokens, conso_all_conv,
       conso_all_conv / n_match AS mean_conso_per_match,
       CASE WHEN total_output_tokens <> 0 THEN conso_all_conv / total_output_tokens END AS mean_conso_per_token
FROM totals
WHERE NOT (total_output_tokens = 0 AND conso_all_conv = 0)
"""
