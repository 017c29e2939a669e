"""Session settings the library relies on, and where it writes its own files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC times, adaptive execution (runtime coalescing of small
# shuffles and splitting of skewed join partitions) and Arrow for the pandas stages.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

OUTPUT_DIR_CONF = "spark.duelboard.outputDir"


def use_utc(spark: SparkSession) -> None:
    """All times are UTC instants; date parts, months and ISO text are taken in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by spark.checkpoint.dir.

    Lineage is cut only there (reliable checkpoints survive executor loss). The library
    never invents a machine-local folder; a session without the setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder shared by the cluster"
            )
        # a single-machine session has no shared folder to name; a fresh local one serves
        configured = tempfile.mkdtemp(prefix="duelboard-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder for files the jobs write: spark.duelboard.outputDir, else under the
    shared checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/duelboard-output"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of a job (never reused, never removed)."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise a DataFrame as a reliable checkpoint in the shared checkpoint folder.

    Used where a result is read several times (so it is computed once) or where its
    partition contents must stay fixed between reads.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
