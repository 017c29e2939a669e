"""The stored match table: a batch build from the raw logs and incremental merges of new rows.

Layout under a root folder (any Hadoop-compatible file system):

    root/v000007/matches/month=YYYY-MM-01/...          match rows, by the UTC month of ts
    root/v000007/vote_heads/pair_month=YYYY-MM-01/...  first vote of every known pair (valid or
                                                       not), by the month the pair was created
    root/v000007/reaction_rows/pair_month=.../...      every known reaction once per id (narrow)
    root/v000007/manifest/                             (part, month, version): where each
                                                       month of each part is stored
    root/v000001/match_funnel/                         per-source counts of the build
    root/CURRENT.<n>                                    name of the committed version

Versions are copy-on-write at month level. A merge rewrites only the months it changes and
lists the untouched months of earlier versions in its manifest, so its cost follows the size
of the increment and of the months it touches, not the size of the table. New logs mostly
concern recent pairs, so the state months of touched pairs are few; the match months a merge
rewrites are those where the touched pairs' matches were (known from the old state) and
where they now fall.

A merge never modifies a committed version: it writes its folder completely, then replaces
the next CURRENT.<n> (write to a temporary name, then rename). A run that fails before the rename leaves
the previous version current, and a retry rewrites the same version folder from scratch; the
same increment applied twice gives the same table, because first votes are a minimum and
reactions are deduplicated by id.

The two state tables make a merge exact without rescanning the raw logs: a pair's vote match
depends only on its first vote, and its reaction match on its set of reactions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duelboard.operators import matches as M
from duelboard.plans import basic
from duelboard.plans.common import tables
from duelboard.session import cut_lineage, fresh_dir
from duelboard.sources import schemas
from duelboard.sources.pointer import VersionPointer

UPSERT_CUT = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)

STORED_COLUMNS = ["conversation_pair_id", "source", "ts", "month"] + schemas.MATCH_COLUMNS[3:]
HEAD_COLUMNS = ["conversation_pair_id"] + M.VOTE_KEEP
REACTION_COLUMNS = ["id", "conversation_pair_id", "timestamp", "model_pos", "msg_rank", "liked"]

STORED_SCHEMA = T.StructType(
    [schemas.MATCHES[c] for c in ("conversation_pair_id", "source", "ts")]
    + [T.StructField("month", T.DateType())]
    + [schemas.MATCHES[c] for c in schemas.MATCH_COLUMNS[3:]]
)


def with_month(matches: DataFrame) -> DataFrame:
    """Add month, the first day of the UTC month of ts, in the stored column order."""
    return matches.withColumn("month", F.to_date(F.date_trunc("month", F.col("ts")))).select(
        *STORED_COLUMNS
    )


MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("part", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("version", T.StringType()),
    ]
)
HEAD_SCHEMA = T.StructType([schemas.VOTES[c] for c in HEAD_COLUMNS])
ROW_SCHEMA = T.StructType([schemas.REACTIONS[c] for c in REACTION_COLUMNS])
# the month column each part is partitioned by
PART_KEYS = {"matches": "month", "vote_heads": "pair_month", "reaction_rows": "pair_month"}
# pairs without a creation time are kept together under this month
UNDATED_PAIRS = dt.date(1970, 1, 1)


def month_start(col: Column) -> Column:
    """First day of the UTC month of a timestamp (the session runs in UTC)."""
    return F.to_date(F.date_trunc("month", col))


def pair_months(pairs: DataFrame) -> DataFrame:
    """(conversation_pair_id, pair_month): the month each pair was created."""
    return pairs.select(
        "conversation_pair_id",
        F.coalesce(month_start(F.col("created_at")), F.lit(UNDATED_PAIRS)).alias("pair_month"),
    )


def _months(df: DataFrame, col: str) -> set[dt.date]:
    """The distinct months of a column, on the driver (bounded by the number of months)."""
    return {r[0] for r in df.select(col).distinct().collect() if r[0] is not None}


class MatchTableStore:
    """Versioned match table under `root`; see the module docstring for the layout."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._pointer = VersionPointer(spark, self.root)
        sc = spark.sparkContext
        self._path_cls = sc._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_cls(self.root).getFileSystem(sc._jsc.hadoopConfiguration())

    def current_version(self) -> str | None:
        return self._pointer.read()

    def _next_version(self) -> str:
        current = self.current_version()
        number = int(current[1:]) + 1 if current else 1
        return f"v{number:06d}"

    def _dir(self, version: str, part: str) -> str:
        return f"{self.root}/{version}/{part}"

    # ---- reading -----------------------------------------------------------------------
    def manifest(self) -> list[tuple[str, dt.date, str]]:
        """(part, month, version) of every stored month of the committed version."""
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed match table under {self.root}")
        rows = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self._dir(version, "manifest")).collect()
        return [(r.part, r.month, r.version) for r in rows]

    def _read(self, manifest, part: str, schema: T.StructType, months: set | None = None) -> DataFrame:
        """The stored rows of `part` (optionally only some months), without the month column."""
        key = PART_KEYS[part]
        paths = [
            f"{self.root}/{version}/{part}/{key}={month.isoformat()}"
            for p, month, version in manifest
            if p == part and (months is None or month in months)
        ]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def matches(self) -> DataFrame:
        stored = self._read(self.manifest(), "matches", schemas.MATCHES)
        return stored.withColumn("month", month_start(F.col("ts"))).select(*STORED_COLUMNS)

    # ---- writing -----------------------------------------------------------------------
    def _written_months(self, version: str, part: str) -> set[dt.date]:
        folder = self._path_cls(self._dir(version, part))
        if not self._fs.exists(folder):
            return set()
        prefix = PART_KEYS[part] + "="
        names = [status.getPath().getName() for status in self._fs.listStatus(folder)]
        return {dt.date.fromisoformat(n[len(prefix):]) for n in names if n.startswith(prefix)}

    def _write_part(self, version: str, part: str, rows: DataFrame) -> list:
        """Write the changed months of a part and give their manifest entries.

        A leftover folder of a failed attempt at this version is cleared (static overwrite),
        never read.
        """
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(PART_KEYS[part]).parquet(self._dir(version, part))
        return [(part, month, version) for month in sorted(self._written_months(version, part))]

    def _write_state(self, version: str, votes: DataFrame, reactions: DataFrame, created: DataFrame) -> list:
        """Write first votes and reactions, of known pairs only, each once: the join that finds a
        pair's month drops the unknown ones."""
        heads = M.vote_dedup(votes).select(*HEAD_COLUMNS).join(created, "conversation_pair_id")
        rows = reactions.select(*REACTION_COLUMNS).dropDuplicates(["id"]).where(F.col("model_pos").isNotNull())
        entries = self._write_part(version, "vote_heads", heads)
        return entries + self._write_part(version, "reaction_rows", rows.join(created, "conversation_pair_id"))

    def _commit(self, version: str, entries: list) -> None:
        self.spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            self._dir(version, "manifest")
        )
        self._pointer.write(version)

    def build(self, votes: DataFrame, reactions: DataFrame, pairs: DataFrame) -> DataFrame:
        """Full rebuild from raw votes, reactions and pairs; returns the stored table.

        The state is written first and the matches are made from it, so that the raw logs are
        deduplicated once.
        """
        version = self._next_version()
        entries = self._write_state(version, votes, reactions, pair_months(pairs))
        heads = self._read(entries, "vote_heads", HEAD_SCHEMA)
        rows = self._read(entries, "reaction_rows", ROW_SCHEMA)
        matches = M.vote_matches(heads, pairs).unionByName(M.known_reaction_matches(rows, pairs))
        entries += self._write_part(version, "matches", with_month(matches))
        stored = self._read(entries, "matches", schemas.MATCHES)
        M.match_funnel(votes, reactions, pairs, stored).write.mode("overwrite").parquet(self._dir(version, "match_funnel"))
        self._commit(version, entries)
        return self.matches()

    def upsert(self, new_votes: DataFrame, new_reactions: DataFrame, pairs: DataFrame) -> DataFrame:
        """Merge newly landed raw rows so that the table equals a rebuild over all rows.

        Reads and rewrites only the state months of the touched pairs and the match months
        their matches leave or enter.
        """
        manifest, version = self.manifest(), self._next_version()
        created = pair_months(pairs)
        landed = new_votes.select("conversation_pair_id", F.lit("vote").alias("source")).unionByName(
            new_reactions.where(F.col("model_pos").isNotNull()).select("conversation_pair_id", F.lit("reaction").alias("source"))
        )
        touched = cut_lineage(landed.distinct().join(created, "conversation_pair_id"))
        state_months = _months(touched, "pair_month")
        touched_v, touched_r = (touched.where(F.col("source") == x).select("conversation_pair_id") for x in ("vote", "reaction"))

        old_heads = self._read(manifest, "vote_heads", HEAD_SCHEMA, state_months)
        old_rows = self._read(manifest, "reaction_rows", ROW_SCHEMA, state_months)
        state = self._write_state(
            version,
            old_heads.unionByName(new_votes.select(*HEAD_COLUMNS)),
            old_rows.unionByName(new_reactions.select(*REACTION_COLUMNS)),
            created,
        )
        new_heads = self._read(state, "vote_heads", HEAD_SCHEMA).join(touched_v, "conversation_pair_id", "left_semi")
        new_rows = self._read(state, "reaction_rows", ROW_SCHEMA).join(touched_r, "conversation_pair_id", "left_semi")
        changed = cut_lineage(M.vote_matches(new_heads, pairs).unionByName(M.known_reaction_matches(new_rows, pairs)))

        # where the touched pairs' matches were (from the old state) and where they now fall
        was_v = old_heads.join(touched_v, "conversation_pair_id", "left_semi").select(
            month_start(F.col("timestamp")).alias("m")
        )
        was_r = (
            old_rows.join(touched_r, "conversation_pair_id", "left_semi")
            .groupBy("conversation_pair_id")
            .agg(month_start(F.min("timestamp")).alias("m"))
            .select("m")
        )
        now = changed.select(month_start(F.col("ts")).alias("m"))
        match_months = _months(was_v.unionByName(was_r).unionByName(now), "m")

        stored = self._read(manifest, "matches", schemas.MATCHES, match_months)
        kept = stored.join(touched, ["conversation_pair_id", "source"], "left_anti").select(*schemas.MATCH_COLUMNS)
        written = self._write_part(version, "matches", with_month(kept.unionByName(changed)))
        keep = [
            (part, month, old)
            for part, month, old in manifest
            if month not in (match_months if part == "matches" else state_months)
        ]
        self._commit(version, keep + state + written)
        return self.matches()


def match_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored match table from the raw logs of a folder and return it as stored."""
    t = tables(spark, data_dir)
    store = MatchTableStore(spark, fresh_dir(spark, "match-table"))
    return store.build(t.votes(), t.reactions(), t.pairs())


def match_table_upsert(spark: SparkSession, data_dir: str, cut: dt.datetime = UPSERT_CUT) -> DataFrame:
    """Build from rows received before `cut`, then merge the rows received since."""
    t = tables(spark, data_dir)
    cut_lit = F.lit(cut).cast("timestamp")
    votes, reactions, pairs = t.votes(), t.reactions(), t.pairs()
    store = MatchTableStore(spark, fresh_dir(spark, "match-table"))
    store.build(votes.where(F.col("received_at") < cut_lit), reactions.where(F.col("received_at") < cut_lit), pairs)
    return store.upsert(
        votes.where(F.col("received_at") >= cut_lit), reactions.where(F.col("received_at") >= cut_lit), pairs
    )


# ---- reference SQL -------------------------------------------------------------------
# The stored table's rows stated in plain SQL over the raw tables; tests run it in DuckDB.

STORED_MATCHES_SQL = f"""
SELECT conversation_pair_id, source, ts, CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) AS month,
       model_a, model_b, score, categories, model_a_active_params, model_b_active_params,
       total_conv_a_output_tokens, total_conv_a_kwh, total_conv_b_output_tokens, total_conv_b_kwh
FROM ({basic.MATCH_TABLE_SQL})
"""
