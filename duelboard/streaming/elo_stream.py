"""Elo ratings kept current from the vote log read as a stream.

The vote log arrives in `received_at` order. A vote is late when it lands more than one hour
after its own timestamp; late votes are ignored. Because every other vote lands within the
hour, once the stream has seen rows received up to R, no vote with a timestamp before
R - 1 hour can still arrive. Each micro-batch therefore:

1. drops late votes and votes of unknown pairs, and merges the rest into the *pending* first
   vote of each pair (an earlier vote replaces a later one);
2. ignores votes of pairs already *finalized*, whose first vote is settled;
3. finalizes pending first votes with a timestamp before R - 1 hour, scores them and folds
   them, in (timestamp, pair) order, into the settled ratings; finalized batches follow each
   other in time, so the replay order is the batch order;
4. publishes *current* ratings: the settled ratings continued with the still-pending matches
   in order. After the whole log has been read they equal the batch computation.

State lives under the query's state folder, one version per micro-batch id, committed last
through a pointer file; finalized pair ids are appended per batch. A restart resumes from
the stream checkpoint: a batch already committed is skipped, a half-written one is redone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duelboard.operators import elo as E
from duelboard.operators import matches as M
from duelboard.plans.common import tables
from duelboard.plans.match_table import pair_months
from duelboard.session import fresh_dir, use_utc
from duelboard.sources import schemas
from duelboard.sources.pointer import VersionPointer

LATENESS = "INTERVAL 1 HOUR"
HEAD_COLUMNS = ["conversation_pair_id"] + M.VOTE_KEEP
HEAD_SCHEMA = T.StructType(
    [schemas.VOTES["conversation_pair_id"]] + [schemas.VOTES[c] for c in M.VOTE_KEEP]
)
DONE_SCHEMA = T.StructType(
    [
        T.StructField("conversation_pair_id", T.StringType()),
        T.StructField("batch", T.LongType()),
        T.StructField("pair_month", T.DateType()),
    ]
)


def on_time(votes: DataFrame) -> DataFrame:
    """Votes that landed at most one hour after their timestamp."""
    return votes.where(F.col("received_at") <= F.col("timestamp") + F.expr(LATENESS))


def batch_ratings(votes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ratings the stream converges to: on-time votes, first vote per pair, Elo in order."""
    matches = M.vote_matches(M.vote_dedup(on_time(votes)), pairs)
    return E.elo_ratings(matches, order=["ts", "conversation_pair_id"])


class StreamingElo:
    """The foreachBatch handler and the state it keeps under `state_dir`."""

    def __init__(self, spark: SparkSession, state_dir: str, pairs: DataFrame):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.pairs = pairs
        self.created = pair_months(pairs)
        self.pointer = VersionPointer(spark, self.state_dir)

    def _path(self, batch_id: int, part: str) -> str:
        return f"{self.state_dir}/b{batch_id:012d}/{part}"

    def _committed(self) -> int | None:
        value = self.pointer.read()
        return int(value) if value is not None else None

    def _load(self, part: str, schema: T.StructType) -> DataFrame:
        committed = self._committed()
        if committed is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._path(committed, part))

    def _done(self, months: set) -> DataFrame:
        """Finalized pairs created in `months`, as of the committed batch.

        The finalized set grows with the whole history; it is partitioned by batch and by the
        month the pair was created, and a batch reads only the months of its own pairs.
        """
        committed = self._committed()
        if committed is None or not months:
            return self.spark.createDataFrame([], DONE_SCHEMA)
        return (
            self.spark.read.schema(DONE_SCHEMA)
            .parquet(f"{self.state_dir}/done")
            .where((F.col("batch") <= F.lit(committed)) & F.col("pair_month").isin(sorted(months)))
        )

    def _max_received(self):
        committed = self._committed()
        if committed is None:
            return None
        row = self.spark.read.parquet(self._path(committed, "meta")).first()
        return row["max_received"] if row else None

    def current(self) -> DataFrame:
        """The published ratings of the last committed batch."""
        return self._load("current", schemas.RATINGS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        committed = self._committed()
        if committed is not None and batch_id <= committed:
            return
        spark = self.spark
        pair_ids = self.pairs.select("conversation_pair_id")
        arrived = batch.select(*schemas.VOTES.fieldNames())
        stats = arrived.agg(F.max("received_at").alias("m")).first()
        previous_max = self._max_received()
        seen_max = max([v for v in (previous_max, stats["m"]) if v is not None], default=None)

        fresh = on_time(arrived).join(pair_ids, "conversation_pair_id", "left_semi").select(*HEAD_COLUMNS)
        fresh_months = {
            r[0] for r in fresh.select("conversation_pair_id").distinct()
            .join(self.created, "conversation_pair_id").select("pair_month").distinct().collect()
        }
        pending = self._load("pending", HEAD_SCHEMA)
        candidates = M.vote_dedup(pending.unionByName(fresh)).join(
            self._done(fresh_months).select("conversation_pair_id"), "conversation_pair_id", "left_anti"
        )
        if seen_max is None:
            cutoff = F.lit(None).cast("timestamp")
        else:
            cutoff = F.lit(seen_max).cast("timestamp") - F.expr(LATENESS)
        candidates = candidates.withColumn("_final", F.coalesce(F.col("timestamp") < cutoff, F.lit(False)))
        candidates = candidates.persist()
        final_heads = candidates.where("_final").select(*HEAD_COLUMNS)
        still_pending = candidates.where(~F.col("_final")).select(*HEAD_COLUMNS)

        settled = self._load("ratings", schemas.RATINGS)
        order = ["ts", "conversation_pair_id"]
        ratings = E.elo_ratings(M.vote_matches(final_heads, self.pairs), order=order, initial=settled)
        ratings.write.mode("overwrite").parquet(self._path(batch_id, "ratings"))
        ratings = spark.read.schema(schemas.RATINGS).parquet(self._path(batch_id, "ratings"))
        current = E.elo_ratings(M.vote_matches(still_pending, self.pairs), order=order, initial=ratings)
        current.write.mode("overwrite").parquet(self._path(batch_id, "current"))
        still_pending.write.mode("overwrite").parquet(self._path(batch_id, "pending"))
        final_heads.select("conversation_pair_id").join(self.created, "conversation_pair_id").write.mode(
            "overwrite"
        ).option("partitionOverwriteMode", "static").partitionBy("pair_month").parquet(
            f"{self.state_dir}/done/batch={batch_id}"
        )
        spark.createDataFrame([(seen_max,)], "max_received timestamp").write.mode("overwrite").parquet(
            self._path(batch_id, "meta")
        )
        candidates.unpersist()
        self.pointer.write(str(batch_id))


def run_stream(
    spark: SparkSession,
    votes_path: str,
    pairs: DataFrame,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume every vote file available under `votes_path` and return the current ratings.

    Calling it again with the same `checkpoint` resumes where the previous run stopped.
    """
    use_utc(spark)
    reader = spark.readStream.schema(schemas.VOTES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(votes_path)
    handler = StreamingElo(spark, f"{checkpoint}/elo-state", pairs)
    query = (
        stream.writeStream.foreachBatch(handler.process)
        .option("checkpointLocation", f"{checkpoint}/stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return handler.current()


def streamable_path(spark: SparkSession, path: str) -> str:
    """A file stream source reads folders; a table stored as one file is read through a glob."""
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    return path[:-1] + "[" + path[-1] + "]"


def elo_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elo ratings from a folder's vote log read as a stream, with pairs as a static table."""
    t = tables(spark, data_dir)
    votes = streamable_path(spark, t.path("arena_votes"))
    return run_stream(spark, votes, t.pairs(), fresh_dir(spark, "elo-stream"))
