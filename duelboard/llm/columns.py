"""Helpers shared by the corpus jobs: reading tables, keeping only the columns a job needs,
and reading Arrow text columns as bytes."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes of text that one vectorised pass works on; a longer single text is taken in pieces.
PASS_BYTES = 1 << 20
# Ids that every executor may hold; larger sets of ids are shuffled.
HELD_IDS = 4_000_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a dataset folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def keyed_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Only the key and the text: whatever other columns are called, they cannot clash."""
    return docs.select(F.col(key).cast("long").alias(key), F.col(text).cast("string").alias(text))


def in_share(key: Column, parts: int, part: int) -> Column:
    """Whether the CRC-32 of a key written as text falls into one of `parts` equal shares."""
    return F.coalesce(F.crc32(key.cast("string")) % parts == part, F.lit(False))


def tokenizer_folder() -> str:
    """The folder of tokenizer files named by TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each row's bounds in them; NULL counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def row_runs(bounds: np.ndarray, most: int = PASS_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive runs of rows that together hold at most `most` bytes, or one longer row."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def broadcast_up_to(rows: DataFrame, most: int) -> DataFrame:
    """The rows, marked for broadcast if there are at most `most`; beyond that Spark shuffles.

    Counts the rows, so pass a stored or cheap result.
    """
    return F.broadcast(rows) if rows.count() <= most else rows
