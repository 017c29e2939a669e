"""Declared schemas of the arena logs and of the tables this library produces.

Raw logs are always read with these schemas, never inferred, so that a renamed or
retyped column fails the job at read time instead of silently producing NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven feedback flags a voter can tick for each side, positives first.
POSITIVE_FLAGS = ["useful", "creative", "complete", "clear_formatting"]
NEGATIVE_FLAGS = ["incorrect", "superficial", "instructions_not_followed"]
FEEDBACK_FLAGS = POSITIVE_FLAGS + NEGATIVE_FLAGS

# Pair attributes attached to every vote, reaction and match.
PAIR_ATTRIBUTES = [
    "categories",
    "model_a_active_params",
    "model_b_active_params",
    "total_conv_a_output_tokens",
    "total_conv_a_kwh",
    "total_conv_b_output_tokens",
    "total_conv_b_kwh",
]
# Attributes whose NaN values are read as NULL (energy and token figures).
NAN_AS_NULL_ATTRIBUTES = [
    "total_conv_a_output_tokens",
    "total_conv_a_kwh",
    "total_conv_b_output_tokens",
    "total_conv_b_kwh",
]

PAIRS = T.StructType(
    [
        T.StructField("conversation_pair_id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("model_a_name", T.StringType()),
        T.StructField("model_b_name", T.StringType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("model_a_active_params", T.DoubleType()),
        T.StructField("model_b_active_params", T.DoubleType()),
        T.StructField("total_conv_a_output_tokens", T.DoubleType()),
        T.StructField("total_conv_b_output_tokens", T.DoubleType()),
        T.StructField("total_conv_a_kwh", T.DoubleType()),
        T.StructField("total_conv_b_kwh", T.DoubleType()),
        T.StructField("conv_turns", T.LongType()),
    ]
)

VOTES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("conversation_pair_id", T.StringType()),
        T.StructField("model_a_name", T.StringType()),
        T.StructField("model_b_name", T.StringType()),
        T.StructField("chosen_model_name", T.StringType()),
        T.StructField("both_equal", T.BooleanType()),
    ]
    + [T.StructField(f"conv_{flag}_a", T.BooleanType()) for flag in FEEDBACK_FLAGS]
    + [T.StructField(f"conv_{flag}_b", T.BooleanType()) for flag in FEEDBACK_FLAGS]
    + [T.StructField("opening_msg", T.StringType())]
)

REACTIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("conversation_pair_id", T.StringType()),
        T.StructField("model_a_name", T.StringType()),
        T.StructField("model_b_name", T.StringType()),
        T.StructField("model_pos", T.StringType()),
        T.StructField("msg_rank", T.LongType()),
        T.StructField("liked", T.BooleanType()),
        T.StructField("disliked", T.BooleanType()),
    ]
    + [T.StructField(flag, T.BooleanType()) for flag in FEEDBACK_FLAGS]
    + [
        T.StructField("refers_to_model", T.StringType()),
        T.StructField("comment", T.StringType()),
    ]
)

CATALOG = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("organization", T.StringType()),
        T.StructField("license", T.StringType()),
    ]
)

CATEGORY_VOCAB = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("position", T.LongType()),
    ]
)

# The common match table every ranking reads: 2 = side A wins, 1 = draw, 0 = side B wins.
MATCHES = T.StructType(
    [
        T.StructField("conversation_pair_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("model_a", T.StringType()),
        T.StructField("model_b", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("model_a_active_params", T.DoubleType()),
        T.StructField("model_b_active_params", T.DoubleType()),
        T.StructField("total_conv_a_output_tokens", T.DoubleType()),
        T.StructField("total_conv_a_kwh", T.DoubleType()),
        T.StructField("total_conv_b_output_tokens", T.DoubleType()),
        T.StructField("total_conv_b_kwh", T.DoubleType()),
    ]
)

MATCH_COLUMNS = [f.name for f in MATCHES.fields]

# Per-model rating state, as saved between incremental Elo updates.
RATINGS = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("n_played", T.LongType()),
    ]
)

# Per-model energy figures (the cost side of every leaderboard).
MODEL_ENERGY = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("total_output_tokens", T.DoubleType()),
        T.StructField("conso_all_conv", T.DoubleType()),
        T.StructField("n_match", T.LongType()),
        T.StructField("mean_conso_per_match", T.DoubleType()),
        T.StructField("mean_conso_per_token", T.DoubleType()),
    ]
)

PREFERENCES = T.StructType(
    [T.StructField("model_name", T.StringType())]
    + [T.StructField(flag, T.LongType()) for flag in FEEDBACK_FLAGS]
    + [
        T.StructField("total_prefs", T.LongType()),
        T.StructField("positive_prefs_ratio", T.DoubleType()),
    ]
)
