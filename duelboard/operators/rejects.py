"""Feedback that gave no match: which pairs, and why, so that losses can be traced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duelboard.operators.matches import vote_score


def _known_pairs(pairs: DataFrame) -> DataFrame:
    has_models = F.col("model_a_name").isNotNull() & F.col("model_b_name").isNotNull()
    return pairs.select("conversation_pair_id", has_models.alias("has_models"))


def vote_rejects(votes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Voted pairs without a match: no_pair, no_model, no_verdict or unknown_choice.

    As in the match table, a pair's first vote decides; n_feedback counts its distinct votes.
    """
    names = F.col("model_a_name").isNotNull() & F.col("model_b_name").isNotNull()
    first = F.struct("timestamp", "id", names.alias("has_models"), "chosen_model_name", vote_score().alias("score"))
    per_pair = votes.groupBy("conversation_pair_id").agg(
        F.min(first).alias("first"), F.count_distinct("id").alias("n_feedback")
    )
    reason = (
        F.when(F.col("has_models").isNull(), "no_pair")
        .when(~F.col("first.has_models"), "no_model")
        .when(F.col("first.score").isNotNull(), None)
        .when(F.col("first.chosen_model_name").isNull(), "no_verdict")
        .otherwise("unknown_choice")
    )
    return _rejected(per_pair.join(_known_pairs(pairs), "conversation_pair_id", "left"), "vote", reason)


def reaction_rejects(reactions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs with reactions but no match: no_pair, no_side, no_model or too_many (three or more
    reactions that name a side). Copies of a reaction count once."""
    per_pair = (
        reactions.dropDuplicates(["id"])
        .groupBy("conversation_pair_id")
        .agg(F.count("model_pos").alias("n_sided"), F.count("*").alias("n_feedback"))
    )
    reason = (
        F.when(F.col("has_models").isNull(), "no_pair")
        .when(F.col("n_sided") == 0, "no_side")
        .when(~F.col("has_models"), "no_model")
        .when(F.col("n_sided") > 2, "too_many")
    )
    return _rejected(per_pair.join(_known_pairs(pairs), "conversation_pair_id", "left"), "reaction", reason)


def _rejected(per_pair: DataFrame, source: str, reason: Column) -> DataFrame:
    return per_pair.select(
        F.lit(source).alias("source"), "conversation_pair_id", reason.alias("reason"), "n_feedback"
    ).where(F.col("reason").isNotNull())
