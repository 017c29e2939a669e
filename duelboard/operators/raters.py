"""Bootstrap summaries for any rule that turns matches into one number per model."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duelboard.operators import bootstrap as BS
from duelboard.operators import bradley_terry as BT
from duelboard.operators import elo as E
from duelboard.operators import pairwise as P
from duelboard.session import cut_lineage


@dataclass(frozen=True)
class Rater:
    """A rating rule and what a model gets where the rule leaves it out.

    `rate` takes matches (model_a, model_b, score, draw, and the columns named in its second
    argument) and returns one row (those columns, model_name, rating) per group and model. It
    is written as DataFrame operations, so all replicates are rated in one job. A rule with
    `in_runs` takes the draws packed into runs instead, see `bootstrap_resample`. A rule that reads
    few of a match's `columns` can name them, so that the others are not stored.
    """

    rate: Callable[[DataFrame, Sequence[str]], DataFrame]
    default: float
    in_runs: bool = False
    columns: Sequence[str] = BS.DRAWN_COLUMNS


def points_share(matches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per model the share of points won, a draw being half a point; matches of a model against
    itself are left out."""
    sides = F.array(
        F.struct(F.col("model_a").alias("model_name"), (F.col("score") / 2).alias("points")),
        F.struct(F.col("model_b").alias("model_name"), (1 - F.col("score") / 2).alias("points")),
    )
    met = matches.where(F.col("model_a") != F.col("model_b")).select(*by, F.inline(sides))
    return met.groupBy(*by, "model_name").agg(F.avg("points").alias("rating"))


def elo(draws: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Elo ratings of runs of matches replayed in draw order."""
    return E.elo_from_runs(draws, by)


def bradley_terry(matches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Bradley-Terry ratings from each group's pair counts."""
    return BT.bt_ratings(P.pair_counts(matches, *by), by)


OUTCOME = ("model_a", "model_b", "score")
POINTS = Rater(points_share, 0.5, columns=OUTCOME)
BRADLEY_TERRY = Rater(bradley_terry, BS.DEFAULT_START, columns=OUTCOME)
ELO = Rater(elo, BS.DEFAULT_START, in_runs=True)


def rater_summary(matches: DataFrame, rater: Rater, replicates: int = 100, seed: int = 0) -> DataFrame:
    """Median, intervals and ranks per model over replicates rated one by one.

    The draws depend on the seed alone, so different raters are compared on the same replicates.
    """
    draws = BS.bootstrap_resample(matches, replicates, seed, columns=rater.columns, in_runs=rater.in_runs)
    ratings = cut_lineage(rater.rate(draws, ["replicate"]).select("replicate", "model_name", "rating"))
    return BS.rank_intervals(BS.bootstrap_fill(ratings, replicates, default=rater.default))
