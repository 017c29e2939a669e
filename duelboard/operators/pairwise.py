"""Pairwise aggregations: pair counts, the head-to-head grid, win rates and win probabilities.

Matches are first reduced to counts per (model_a, model_b, score) with map-side partial
aggregation; the mirroring into both orientations happens on those counts, whose number is
bounded by the square of the number of models, never on the match rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duelboard.functions.columns import ratio_half_up_2


def outcome_cells(matches: DataFrame, *by: str) -> DataFrame:
    """Match counts per (by..., model_a, model_b, score): the sufficient statistic of every
    pairwise ranking that ignores order."""
    return matches.groupBy(*by, "model_a", "model_b", "score").agg(
        F.count(F.lit(1)).alias("n_cell")
    )


def _pair_totals(cells: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Per unordered pair (lo < hi by name): wins of lo, wins of hi, draws."""
    lo = F.least("model_a", "model_b")
    a_is_lo = F.col("model_a") == lo
    winner_is_lo = ((F.col("score") == 2) & a_is_lo) | ((F.col("score") == 0) & ~a_is_lo)
    winner_is_hi = ((F.col("score") == 2) & ~a_is_lo) | ((F.col("score") == 0) & a_is_lo)
    n = F.col("n_cell")
    return (
        cells.where(F.col("model_a") != F.col("model_b"))
        .groupBy(*by, lo.alias("lo"), F.greatest("model_a", "model_b").alias("hi"))
        .agg(
            F.sum(F.when(winner_is_lo, n).otherwise(0)).alias("lo_wins"),
            F.sum(F.when(winner_is_hi, n).otherwise(0)).alias("hi_wins"),
            F.sum(F.when(F.col("score") == 1, n).otherwise(0)).alias("draws"),
        )
    )


def pair_counts_from_cells(cells: DataFrame, *by: str) -> DataFrame:
    """Mirrored wins, losses and draws per ordered pair of distinct models."""
    totals = _pair_totals(cells, by)
    rows = F.array(
        F.struct(
            F.col("lo").alias("model_a"),
            F.col("hi").alias("model_b"),
            F.col("lo_wins").alias("a_wins"),
            F.col("hi_wins").alias("b_wins"),
            F.col("draws").alias("draws"),
        ),
        F.struct(
            F.col("hi").alias("model_a"),
            F.col("lo").alias("model_b"),
            F.col("hi_wins").alias("a_wins"),
            F.col("lo_wins").alias("b_wins"),
            F.col("draws").alias("draws"),
        ),
    )
    return totals.select(*by, F.inline(rows)).select(
        *by,
        "model_a",
        "model_b",
        F.col("a_wins").cast("long").alias("a_wins"),
        F.col("b_wins").cast("long").alias("b_wins"),
        F.col("draws").cast("long").alias("draws"),
        (F.col("a_wins") + F.col("b_wins") + F.col("draws")).cast("long").alias("n"),
    )


def pair_counts(matches: DataFrame, *by: str) -> DataFrame:
    """Wins, losses and draws per ordered model pair, both orientations holding the totals.

    Self-matches are left out. This is the whole input of a Bradley-Terry fit.
    """
    return pair_counts_from_cells(outcome_cells(matches, *by), *by)


def head_to_head(matches: DataFrame, *by: str, swap_draws_and_b_wins: bool = False) -> DataFrame:
    """Head-to-head grid over ordered pairs, self-matches on the diagonal.

    Each match gives a record for (model_a, model_b) and the reversed record for
    (model_b, model_a). a_win_ratio is a_wins / (a_wins + b_wins) rounded half up to 2
    places, NULL without a decisive game. `swap_draws_and_b_wins` reproduces a historical
    coding in which draws were counted as B wins and B wins as draws.
    """
    cells = outcome_cells(matches, *by)
    score = F.col("score")
    if swap_draws_and_b_wins:
        score = F.when(score == 1, F.lit(0)).when(score == 0, F.lit(1)).otherwise(score)
    n = F.col("n_cell")
    recs = F.array(
        F.struct(
            F.col("model_a").alias("x"),
            F.col("model_b").alias("y"),
            F.when(score == 2, n).otherwise(0).alias("w"),
            F.when(score == 0, n).otherwise(0).alias("l"),
            F.when(score == 1, n).otherwise(0).alias("d"),
        ),
        F.struct(
            F.col("model_b").alias("x"),
            F.col("model_a").alias("y"),
            F.when(score == 0, n).otherwise(0).alias("w"),
            F.when(score == 2, n).otherwise(0).alias("l"),
            F.when(score == 1, n).otherwise(0).alias("d"),
        ),
    )
    grid = (
        cells.select(*by, F.inline(recs))
        .groupBy(*by, F.col("x").alias("model_a"), F.col("y").alias("model_b"))
        .agg(
            F.sum("w").cast("long").alias("a_wins"),
            F.sum("l").cast("long").alias("b_wins"),
            F.sum("d").cast("long").alias("draws"),
        )
    )
    return grid.select(
        *by,
        "model_a",
        "model_b",
        "a_wins",
        "b_wins",
        "draws",
        (F.col("a_wins") + F.col("b_wins") + F.col("draws")).alias("count"),
        ratio_half_up_2(F.col("a_wins"), F.col("a_wins") + F.col("b_wins")).alias("a_win_ratio"),
    )


def head_to_head_grid(h2h: DataFrame) -> DataFrame:
    """The grid in wide form: one row per model_a, one column per model_b holding the ratio."""
    return h2h.groupBy("model_a").pivot("model_b").agg(F.first("a_win_ratio"))


def weighted_win_rate(h2h: DataFrame, *by: str) -> DataFrame:
    """Mean of the rounded pair ratios weighted by games, over both roles of each model."""
    rated = h2h.where(F.col("a_win_ratio").isNotNull())
    recs = F.array(
        F.struct(
            F.col("model_a").alias("model_name"),
            (F.col("a_win_ratio") * F.col("count")).alias("ws"),
            F.col("count").alias("c"),
        ),
        F.struct(
            F.col("model_b").alias("model_name"),
            ((F.lit(1.0) - F.col("a_win_ratio")) * F.col("count")).alias("ws"),
            F.col("count").alias("c"),
        ),
    )
    return (
        rated.select(*by, F.inline(recs))
        .groupBy(*by, "model_name")
        .agg(
            F.sum("ws").alias("final_weighted_sum"),
            F.sum("c").cast("long").alias("final_total_count"),
        )
        .withColumn("win_rate", F.col("final_weighted_sum") / F.col("final_total_count"))
    )


def win_loss_draw(matches: DataFrame, *by: str) -> DataFrame:
    """Per model (self-matches excluded): wins, losses and draws over both sides."""
    cells = outcome_cells(matches, *by).where(F.col("model_a") != F.col("model_b"))
    n = F.col("n_cell")
    s = F.col("score")
    recs = F.array(
        F.struct(
            F.col("model_a").alias("model_name"),
            F.when(s == 2, n).otherwise(0).alias("w"),
            F.when(s == 0, n).otherwise(0).alias("l"),
            F.when(s == 1, n).otherwise(0).alias("d"),
        ),
        F.struct(
            F.col("model_b").alias("model_name"),
            F.when(s == 0, n).otherwise(0).alias("w"),
            F.when(s == 2, n).otherwise(0).alias("l"),
            F.when(s == 1, n).otherwise(0).alias("d"),
        ),
    )
    return (
        cells.select(*by, F.inline(recs))
        .groupBy(*by, "model_name")
        .agg(
            F.sum("w").cast("long").alias("wins"),
            F.sum("l").cast("long").alias("losses"),
            F.sum("d").cast("long").alias("draws"),
        )
    )


def closed_form_ratings(matches: DataFrame, *by: str) -> DataFrame:
    """A closed-form rating per model, 1000 + 400 log10((w + d/2 + 1) / (l + d/2 + 1)).

    Smoothed log-odds of scoring on the Elo scale: deterministic and order free, used where
    a rating is needed as an input but the rating method itself is not under study.
    """
    wld = win_loss_draw(matches, *by)
    half = F.col("draws") / F.lit(2.0)
    return wld.select(
        *by,
        "model_name",
        (
            F.lit(1000.0)
            + F.lit(400.0)
            * F.log10((F.col("wins") + half + F.lit(1.0)) / (F.col("losses") + half + F.lit(1.0)))
        ).alias("rating"),
    )


def pair_win_probability(ratings: DataFrame, *by: str, rating_col: str = "rating") -> DataFrame:
    """Expected score 1 / (1 + 10^((r_b - r_a) / 400)) for every ordered pair of distinct models.

    The output has one row per ordered pair of models by definition, so the self-join is over
    the per-model rating table (one row per model), never over match rows.
    """
    a = ratings.select(*by, F.col("model_name").alias("model_a"), F.col(rating_col).alias("rating_a"))
    b = ratings.select(*by, F.col("model_name").alias("model_b"), F.col(rating_col).alias("rating_b"))
    cond = [a[k] == b[k] for k in by] + [a["model_a"] != b["model_b"]]
    joined = a.join(b, cond, "inner").select(
        *[a[k] for k in by], "model_a", "model_b", "rating_a", "rating_b"
    )
    return joined.withColumn(
        "win_probability",
        F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (F.col("rating_b") - F.col("rating_a")) / F.lit(400.0))),
    )


def mean_win_probability(ratings: DataFrame, *by: str, rating_col: str = "rating") -> DataFrame:
    """Per model, the plain mean of its win probability against each other rated model."""
    pairs = pair_win_probability(ratings, *by, rating_col=rating_col)
    return pairs.groupBy(*by, F.col("model_a").alias("model_name")).agg(
        F.first("rating_a").alias("median"), F.avg("win_probability").alias("mean_win_prob")
    )
