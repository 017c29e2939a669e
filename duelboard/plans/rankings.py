"""Rating jobs: Elo replays, incremental Elo, Bradley-Terry, and the exact bootstrap stages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duelboard.operators import bootstrap as BS
from duelboard.operators import bradley_terry as BT
from duelboard.operators import elo as E
from duelboard.operators import matches as M
from duelboard.operators import netscores as N
from duelboard.operators import cost as C
from duelboard.operators import pairwise as P
from duelboard.operators.backtest import rating_backtest
from duelboard.operators.frontier import frugal_frontier
from duelboard.operators.length_effect import flag_effects, length_adjusted_ratings
from duelboard.operators.period_elo import period_elo
from duelboard.plans import basic
from duelboard.plans.common import known_reactions, match_table, shared_match_table, tables
from duelboard.session import cut_lineage, fresh_dir
from duelboard.sources import schemas

ELO_UPDATE_CUT = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
SMALL_BOOTSTRAP = 20
SEED = 0


def elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elo of every model, all matches replayed once in (ts, pair, source) order."""
    return E.elo_ratings(match_table(tables(spark, data_dir)))


def daily_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elo updated once per day from that day's matches together: the rating for large logs."""
    return period_elo(match_table(tables(spark, data_dir)))


def elo_tiered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elo with smaller steps for ratings above 2400 and for pairs of experienced models."""
    return E.elo_ratings(match_table(tables(spark, data_dir)), tiered=True)


def write_ratings(ratings: DataFrame, path: str) -> DataFrame:
    """Write a rating state and return it read back with its declared schema."""
    ratings.select("model_name", "rating", "n_played").write.mode("errorifexists").parquet(path)
    return ratings.sparkSession.read.schema(schemas.RATINGS).parquet(path)


def continue_elo(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Continue saved Elo ratings with newer matches (new models start fresh, idle ones carry)."""
    return E.elo_ratings(batch, initial=state)


def elo_incremental(
    spark: SparkSession, data_dir: str, cut: dt.datetime = ELO_UPDATE_CUT
) -> DataFrame:
    """Save Elo state for matches before `cut`, then update it with the later matches.

    Each state version is written to its own folder under the job's output root; the
    returned table is the updated state as stored.
    """
    m = shared_match_table(tables(spark, data_dir))
    cut_lit = F.lit(cut).cast("timestamp")
    root = fresh_dir(spark, "elo-state")
    saved = write_ratings(E.elo_ratings(m.where(F.col("ts") < cut_lit)), f"{root}/v0")
    updated = continue_elo(saved, m.where(F.col("ts") >= cut_lit))
    return write_ratings(updated, f"{root}/v1")


def elo_shuffled(spark: SparkSession, data_dir: str, permutations: int = 100) -> DataFrame:
    """Mean Elo over seeded orderings of the net-reaction matches."""
    net = N.net_matches(N.net_reaction_scores(known_reactions(tables(spark, data_dir)), with_ts=True))
    return E.elo_shuffle_mean(net, permutations=permutations)


def standings(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    return E.rating_standings(elo(spark, data_dir), model)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return BT.bt_training_rows(P.pair_counts(match_table(tables(spark, data_dir))))


def bradley_terry(spark: SparkSession, data_dir: str) -> DataFrame:
    return BT.bt_ratings(P.pair_counts(match_table(tables(spark, data_dir))))


def length_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings at equal answer length, and what twice the length is worth."""
    return length_adjusted_ratings(match_table(tables(spark, data_dir)))


def flag_worth(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feedback flag is worth to voters in rating points, at equal strength."""
    t = tables(spark, data_dir)
    flags = [f"conv_{flag}_{side}" for flag in schemas.FEEDBACK_FLAGS for side in "ab"]
    first = M.vote_dedup(t.votes(), *flags)
    matches = M.vote_matches(first, t.pairs()).join(first.select("conversation_pair_id", *flags), "conversation_pair_id")
    return flag_effects(matches, schemas.FEEDBACK_FLAGS)


def backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well daily Elo and Bradley-Terry predict each month's winners from earlier months."""
    return rating_backtest(match_table(tables(spark, data_dir)))


def frugal_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which models are worth their energy, and a more frugal, equally good one for the others."""
    m = shared_match_table(tables(spark, data_dir))
    return frugal_frontier(BT.bt_ratings(P.pair_counts(m)), C.model_energy(m))


# ---- exact bootstrap stages (B = 20, seed 0) -----------------------------------------

def resample(spark: SparkSession, data_dir: str, replicates: int = SMALL_BOOTSTRAP, in_runs: bool = False) -> DataFrame:
    return BS.bootstrap_resample(match_table(tables(spark, data_dir)), replicates, SEED, in_runs=in_runs)


def resampled_elo(spark: SparkSession, data_dir: str, replicates: int = SMALL_BOOTSTRAP) -> DataFrame:
    return BS.bootstrap_elo(resample(spark, data_dir, replicates, in_runs=True))


def resampled_bt(spark: SparkSession, data_dir: str, replicates: int = SMALL_BOOTSTRAP) -> DataFrame:
    return BS.bootstrap_bt(resample(spark, data_dir, replicates))


def filled_grid(spark: SparkSession, data_dir: str, replicates: int = SMALL_BOOTSTRAP) -> DataFrame:
    # one row per replicate and model, read by every step that follows: replayed once, then stored
    ratings = cut_lineage(resampled_elo(spark, data_dir, replicates))
    return BS.bootstrap_fill(ratings.select("replicate", "model_name", "rating"), replicates)


def intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return BS.score_intervals(filled_grid(spark, data_dir))


def ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return BS.median_rank(intervals(spark, data_dir))


def rank_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return BS.rank_intervals(filled_grid(spark, data_dir))


# ---- reference SQL -------------------------------------------------------------------
# The seeded bootstrap draws (B = 20, seed 0) stated in plain SQL; tests run it in DuckDB.

RESAMPLE_SQL = f"""
WITH m AS (
  SELECT *, row_number() OVER (ORDER BY ts, conversation_pair_id, source) - 1 AS idx
  FROM ({basic.MATCH_TABLE_SQL})
),
total AS (SELECT count(*) AS n FROM m),
draws AS (
  SELECT CAST(r.r AS INTEGER) AS replicate, CAST(k.k AS BIGINT) AS draw,
         CAST('0x' || substr(md5('0:' || r.r || ':' || k.k), 1, 8) AS BIGINT) % total.n AS idx
  FROM generate_series(1, 20) r(r) CROSS JOIN total CROSS JOIN LATERAL generate_series(0, total.n - 1) k(k)
)
SELECT d.replicate, d.draw, m.conversation_pair_id, m.source, m.model_a, m.model_b, m.score
FROM draws d JOIN m USING (idx)
"""

TRAINING_ROWS_SQL = f"""
WITH p AS ({basic.PAIR_COUNTS_SQL}),
models AS (SELECT model_a AS m, CAST(row_number() OVER (ORDER BY model_a) - 1 AS INTEGER) AS i FROM (SELECT DISTINCT model_a FROM p)),
labelled AS (
  SELECT model_a, model_b, 1 AS label, CAST(2 * a_wins + draws AS DOUBLE) AS weight FROM p
  UNION ALL SELECT model_a, model_b, 0, CAST(2 * b_wins + draws AS DOUBLE) FROM p
)
SELECT model_a, model_b, CAST(label AS INTEGER) AS label, weight, ln(10) AS feature_a, -ln(10) AS feature_b,
       a.i AS model_index_a, b.i AS model_index_b
FROM labelled JOIN models a ON model_a = a.m JOIN models b ON model_b = b.m
"""
