"""Bradley-Terry ratings kept current from the vote and reaction logs read as streams.

Feedback on a pair may land in any order and long after the first of it: an earlier vote
replaces a later one, a second reaction can turn a match around, a third takes it back. The
stream's state holds, for every pair, its first vote and its reactions. A batch writes the matches
that the pairs it touched have now; a pair's latest matches replace all its earlier ones. So the
ratings depend neither on the order nor on the batches in which the logs arrived.

Spark's checkpoint sees to it that every row enters the state once. A batch that was broken off and
is done again writes the same matches under the same number, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duelboard.functions.columns import is_true
from duelboard.operators import bradley_terry as BT
from duelboard.operators import matches as M
from duelboard.operators import pairwise as P
from duelboard.plans.common import tables
from duelboard.session import fresh_dir, use_utc
from duelboard.sources import schemas
from duelboard.streaming.elo_stream import streamable_path

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MATCHES = "conversation_pair_id string, matches array<struct<model_a: string, model_b: string, score: int>>, batch long"


def deciding_feedback(votes: DataFrame, reactions: DataFrame) -> DataFrame:
    """Each pair's first vote and all its reactions, from both logs as streams."""
    vote = F.struct(
        "timestamp", "id", F.col("model_a_name").alias("model_a"), F.col("model_b_name").alias("model_b"), M.vote_score().alias("score")
    )
    reaction = F.struct("msg_rank", "id", "model_pos", is_true("liked").alias("liked"))
    feedback = votes.select("conversation_pair_id", vote.alias("vote")).unionByName(
        reactions.where(F.col("model_pos").isNotNull()).select("conversation_pair_id", reaction.alias("reaction")),
        allowMissingColumns=True,
    )
    return feedback.groupBy("conversation_pair_id").agg(
        F.min("vote").alias("vote"), F.collect_set("reaction").alias("reactions")
    )


def matches_of_pairs(feedback: DataFrame, pairs: DataFrame) -> DataFrame:
    """The matches that the deciding feedback of known pairs gives: none, one or two for each."""
    named = pairs.select("conversation_pair_id", "model_a_name", "model_b_name")
    n = F.size(F.array_distinct(F.col("reactions.id")))
    reaction_score = M.reaction_outcome(n, F.array_min("reactions"), F.array_max("reactions"))
    matches = F.array(
        F.struct("vote.model_a", "vote.model_b", F.col("vote.score").alias("score")),
        F.struct(F.col("model_a_name").alias("model_a"), F.col("model_b_name").alias("model_b"), reaction_score.alias("score")),
    )
    whole = F.filter(matches, lambda m: m["model_a"].isNotNull() & m["model_b"].isNotNull() & m["score"].isNotNull())
    return feedback.join(named, "conversation_pair_id").select("conversation_pair_id", whole.alias("matches"))


def ratings_from_matches(stored: DataFrame) -> DataFrame:
    """Bradley-Terry ratings of the matches that every pair had in its latest batch."""
    latest = stored.groupBy("conversation_pair_id").agg(F.max_by("matches", "batch").alias("matches"))
    return BT.bt_ratings(P.pair_counts(latest.select(F.inline("matches"))))


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started meanwhile keep their state on the workers' disks: it grows with the pairs."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def follow_feedback(
    spark: SparkSession,
    votes_path: str,
    reactions_path: str,
    pairs: DataFrame,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take in all feedback that has landed under the two paths and return the current ratings.

    `folder` keeps the stream's checkpoint, the pairs' matches and the table of ratings. A call with
    the same folder goes on where the last one stopped, or was broken off, and adds its ratings
    to the table under a later `updated_at`.
    """
    use_utc(spark)

    def stream(path: str, schema) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)

    def store(feedback: DataFrame, batch: int) -> None:
        matches = matches_of_pairs(feedback, pairs).withColumn("batch", F.lit(batch).cast("long"))
        matches.write.mode("append").parquet(f"{folder}/matches")

    feedback = deciding_feedback(stream(votes_path, schemas.VOTES), stream(reactions_path, schemas.REACTIONS))
    with _state_on_disk(spark):
        query = (
            feedback.writeStream.outputMode("update")
            .foreachBatch(store)
            .option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    stored = spark.read.schema(MATCHES).parquet(f"{folder}/matches")
    ratings_from_matches(stored).withColumn("updated_at", F.current_timestamp()).write.mode("append").parquet(f"{folder}/ratings")
    return current_ratings(spark, folder)


def current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The latest ratings in the stored table."""
    ratings = spark.read.parquet(f"{folder}/ratings")
    latest = ratings.agg(F.max("updated_at").alias("updated_at"))
    return ratings.join(F.broadcast(latest), "updated_at").select("model_name", "rating", "n_played")


def live_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings from a folder's vote and reaction logs read as streams, pairs as a static table."""
    t = tables(spark, data_dir)
    logs = (streamable_path(spark, t.path(name)) for name in ("arena_votes", "arena_reactions"))
    return follow_feedback(spark, *logs, t.pairs(), fresh_dir(spark, "live-ratings"))
