"""Leaderboards: bootstrap medians, rating and rank intervals, energy use, and the report.

Bradley-Terry leaderboards resample outcome cells (B fits of models^2-sized counts, spread
over tasks); Elo leaderboards replay exact hashed draws, one replicate per sorted group.
Grouped leaderboards (per category, per month) run as one job keyed by the group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duelboard.operators import bootstrap as BS
from duelboard.operators import cost as C
from duelboard.operators import matches as M
from duelboard.operators import pairwise as P
from duelboard.operators import preferences as PR
from duelboard.operators import raters as R
from duelboard.operators.period_elo import period_elo_bootstrap
from duelboard.plans.common import enriched_votes, known_reactions, match_table, shared_match_table, tables
from duelboard.session import cut_lineage
from duelboard.sources.schemas import FEEDBACK_FLAGS

SEED = 0
LEADERBOARD_REPLICATES = 1000
DEFAULT_REPLICATES = 100
DEFAULT_CATEGORY = "coding"
MIN_CATEGORY_MATCHES = 5000

SUMMARY = ["model_name", "median", "p2_5", "p97_5", "rank", "rank_p2_5", "rank_p97_5"]
ENERGY = ["total_output_tokens", "conso_all_conv", "n_match", "mean_conso_per_match", "mean_conso_per_token"]


def bt_summary(
    matches: DataFrame, replicates: int, by: Sequence[str] = (), seed: int = SEED
) -> DataFrame:
    """Bootstrap summary per model (and group) from Bradley-Terry fits of resampled cells."""
    by = list(by)
    # B x models rows, read by the fill and both interval steps: fitted once, then stored
    ratings = cut_lineage(BS.multinomial_bt_bootstrap(matches, replicates, seed, by))
    grid = BS.bootstrap_fill(ratings, replicates, by)
    return BS.rank_intervals(grid, by)


def elo_summary(matches: DataFrame, replicates: int, seed: int = SEED) -> DataFrame:
    """Bootstrap summary per model from Elo replays of exact hashed draws."""
    return R.rater_summary(matches, R.ELO, replicates, seed)


# How a leaderboard can be rated: Bradley-Terry, or Elo over draws in random order.
METHODS = {"ml": bt_summary, "elo_random": elo_summary}


def summary_of(
    matches: DataFrame, method: str, include_votes: bool = True, include_reactions: bool = True, replicates: int = 100
) -> tuple[DataFrame, DataFrame]:
    """Bootstrap summary by the given method from the chosen feedback, and the matches it is from."""
    if method not in METHODS:
        raise ValueError(f"unknown method {method!r}: choose one of {', '.join(METHODS)}")
    if not (include_votes or include_reactions):
        raise ValueError("at least one of include_votes and include_reactions must be true")
    chosen = [source for source, wanted in (("vote", include_votes), ("reaction", include_reactions)) if wanted]
    own = matches.where(F.col("source").isin(chosen))
    return METHODS[method](own, replicates), own


def with_energy(summary: DataFrame, energy: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Inner join of the bootstrap summary with per-model energy figures."""
    by = list(by)
    return summary.join(energy.select("model_name", *ENERGY), "model_name").select(
        *by, *SUMMARY, *ENERGY
    )


def bt_leaderboard(matches: DataFrame, replicates: int = LEADERBOARD_REPLICATES) -> DataFrame:
    """The flagship table: Bradley-Terry bootstrap summary joined with energy use."""
    return with_energy(bt_summary(matches, replicates), C.model_energy(matches))


def leaderboard(spark: SparkSession, data_dir: str, replicates: int = LEADERBOARD_REPLICATES) -> DataFrame:
    return bt_leaderboard(shared_match_table(tables(spark, data_dir)), replicates)


def elo_leaderboard(spark: SparkSession, data_dir: str, replicates: int = DEFAULT_REPLICATES) -> DataFrame:
    m = shared_match_table(tables(spark, data_dir))
    return with_energy(elo_summary(m, replicates), C.model_energy(m))


def category_leaderboard(
    spark: SparkSession,
    data_dir: str,
    category: str = DEFAULT_CATEGORY,
    replicates: int = DEFAULT_REPLICATES,
    energy_from_category: bool = False,
) -> DataFrame:
    """One category's leaderboard; energy from all matches unless `energy_from_category`."""
    t = tables(spark, data_dir)
    m = shared_match_table(t)
    cm = M.category_matches(m, t.vocab(), category)
    energy = C.model_energy(cm if energy_from_category else m)
    return with_energy(bt_summary(cm, replicates), energy)


def category_cost_leaderboard(
    spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    return category_leaderboard(spark, data_dir, category, energy_from_category=True)


def matches_by_category(matches: DataFrame, vocab: DataFrame, min_matches: int) -> DataFrame:
    """Each match once per distinct vocabulary label it carries, for categories with at least
    `min_matches` matches. The vocabulary is a fixed small table and is broadcast."""
    tagged = matches.select(
        "*", F.explode(F.array_distinct(F.col("categories"))).alias("category")
    ).join(F.broadcast(vocab.select("category")), "category", "left_semi")
    big = tagged.groupBy("category").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") >= min_matches
    )
    return tagged.join(F.broadcast(big.select("category")), "category", "left_semi")


def all_category_leaderboards(
    spark: SparkSession,
    data_dir: str,
    min_matches: int = MIN_CATEGORY_MATCHES,
    replicates: int = DEFAULT_REPLICATES,
) -> DataFrame:
    t = tables(spark, data_dir)
    tagged = matches_by_category(match_table(t), t.vocab(), min_matches)
    return bt_summary(tagged, replicates, by=["category"]).select("category", *SUMMARY)


def category_leaderboards_with_energy(
    spark: SparkSession,
    data_dir: str,
    min_matches: int = MIN_CATEGORY_MATCHES,
    replicates: int = DEFAULT_REPLICATES,
) -> DataFrame:
    """Every qualifying category's leaderboard, energy figures from all matches."""
    t = tables(spark, data_dir)
    m = shared_match_table(t)
    tagged = matches_by_category(m, t.vocab(), min_matches)
    summary = bt_summary(tagged, replicates, by=["category"])
    return with_energy(summary, C.model_energy(m), by=["category"])


def monthly_leaderboard(
    spark: SparkSession, data_dir: str, replicates: int = DEFAULT_REPLICATES
) -> DataFrame:
    m = match_table(tables(spark, data_dir)).withColumn(
        "month", F.to_date(F.date_trunc("month", F.col("ts")))
    )
    return bt_summary(m, replicates, by=["month"]).select("month", *SUMMARY)


def report(
    board: DataFrame, h2h_matches: DataFrame, combined_prefs: DataFrame
) -> DataFrame:
    """Leaderboard rows with mean win probability (from the board's medians), weighted win
    rate and feedback-flag counts, best model first. Joins are left joins on model_name."""
    mwp = P.mean_win_probability(board.select("model_name", "median"), rating_col="median").select(
        "model_name", "mean_win_prob"
    )
    wwr = P.weighted_win_rate(P.head_to_head(h2h_matches)).select("model_name", "win_rate")
    prefs = combined_prefs.select("model_name", *FEEDBACK_FLAGS, "total_prefs", "positive_prefs_ratio")
    return (
        board.join(mwp, "model_name", "left")
        .join(wwr, "model_name", "left")
        .join(prefs, "model_name", "left")
        .orderBy(F.asc_nulls_last("rank"))
    )


def final_report(spark: SparkSession, data_dir: str, replicates: int = LEADERBOARD_REPLICATES) -> DataFrame:
    t = tables(spark, data_dir)
    m = shared_match_table(t)
    board = cut_lineage(bt_leaderboard(m, replicates))
    prefs = PR.combined_preferences(
        PR.vote_preferences(enriched_votes(t)), PR.reaction_preferences(known_reactions(t))
    )
    return report(board, m, prefs)


METHOD_COLUMNS = ["bt_votes", "bt_reactions", "bt_both", "elo_votes", "elo_reactions", "elo_both"]
# What a leaderboard can be made from: votes, reactions.
FEEDBACK = {"votes": (True, False), "reactions": (False, True), "both": (True, True)}


def method_comparison(
    spark: SparkSession, data_dir: str, replicates: int = DEFAULT_REPLICATES
) -> DataFrame:
    """Median bootstrap ratings per model for each method and feedback source, side by side."""
    m = shared_match_table(tables(spark, data_dir))
    parts = [
        summary_of(m, method, *chosen, replicates)[0].select("model_name", "median", F.lit(f"{prefix}_{name}").alias("config"))
        for name, chosen in FEEDBACK.items()
        for method, prefix in (("ml", "bt"), ("elo_random", "elo"))
    ]
    wide = reduce(DataFrame.unionByName, parts).groupBy("model_name").pivot("config", METHOD_COLUMNS).agg(F.first("median"))
    return wide.select("model_name", *METHOD_COLUMNS)


def configured_leaderboard(
    matches: DataFrame,
    method: str = "ml",
    include_votes: bool = True,
    include_reactions: bool = True,
    replicates: int = DEFAULT_REPLICATES,
) -> DataFrame:
    """The leaderboard by one method ('ml' or 'elo_random') from votes, reactions or both.

    Everything, energy use included, comes from the chosen feedback only. Another method, or no
    feedback at all, is an error.
    """
    summary, own = summary_of(matches, method, include_votes, include_reactions, replicates)
    return with_energy(summary, C.model_energy(own))


def source_leaderboards(spark: SparkSession, data_dir: str, replicates: int = DEFAULT_REPLICATES) -> DataFrame:
    """Both methods' leaderboards from votes alone and from reactions alone."""
    m = shared_match_table(tables(spark, data_dir))
    boards = [
        configured_leaderboard(m, method, source == "vote", source == "reaction", replicates).select(
            F.lit(method).alias("method"), F.lit(source).alias("source"), *SUMMARY, *ENERGY
        )
        for method in METHODS
        for source in ("vote", "reaction")
    ]
    return reduce(DataFrame.unionByName, boards)


def period_elo_leaderboard(spark: SparkSession, data_dir: str, replicates: int = DEFAULT_REPLICATES) -> DataFrame:
    """Leaderboard by Elo updated once per day: the Elo leaderboard for very large logs."""
    m = shared_match_table(tables(spark, data_dir))
    ratings = cut_lineage(period_elo_bootstrap(m, replicates, SEED))
    return with_energy(BS.rank_intervals(BS.bootstrap_fill(ratings, replicates)), C.model_energy(m))


def points_leaderboard(spark: SparkSession, data_dir: str, rater: R.Rater = R.POINTS, replicates: int = DEFAULT_REPLICATES) -> DataFrame:
    """Bootstrap summary by the caller's own rating rule; by default the share of points won."""
    return R.rater_summary(match_table(tables(spark, data_dir)), rater, replicates, SEED)


def rating_superiority(spark: SparkSession, data_dir: str, replicates: int = LEADERBOARD_REPLICATES) -> DataFrame:
    """How sure the leaderboard's bootstrap is that one model is rated above another."""
    ratings = cut_lineage(BS.multinomial_bt_bootstrap(match_table(tables(spark, data_dir)), replicates, SEED))
    return BS.rating_superiority(BS.bootstrap_fill(ratings, replicates))
