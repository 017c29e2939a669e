"""Write documents as files of compressed token ids, and read them back.

Documents are ordered by id over all files. Every file is Parquet with one row per block: the
documents in it, their numbers of ids, and the ids coded by `codec`. Blocks decode on their
own, so a damaged or lost block costs only its own documents, and readers work in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duelboard.llm.codec import LANE_IDS, MOST_LANES, decode_block, encode_block
from duelboard.llm.columns import keyed_text, table, tokenizer_folder
from duelboard.llm.tokens import encoded_rows, encoder, read_tokenizer
from duelboard.session import fresh_dir

BLOCK_IDS = MOST_LANES * LANE_IDS
# Ids that a reader hands on at a time.
BATCH_IDS = 1 << 20


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 2) -> None:
    """Write the ids of documents (doc_id, text), each with the end id, to a new folder.

    NULL and empty texts have the end id alone. Repeated rows are written each; other columns
    are ignored. A block holds whole documents: it ends with the one that fills it.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, first, keys, held, size = encoder(tokenizer_json), TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            columns = [
                pa.array([part], pa.int32()),
                pa.array([first], pa.int64()),
                pa.array([keys], pa.list_(pa.int64())),
                pa.array([[len(x) for x in held]], pa.list_(pa.int64())),
                pa.array([encode_block(np.concatenate(held))], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, ["part", "first", "doc_ids", "sizes", "block"])

        for batch in batches:
            ids_of = batch.column(0).to_pylist()
            for row, ids in encoded_rows(batch.column(1), encode, end_id):
                keys.append(ids_of[row])
                held.append(ids)
                size += len(ids)
                if size >= BLOCK_IDS:
                    yield block()
                    first, keys, held, size = first + size, [], [], 0
        if held:
            yield block()

    ordered = keyed_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = ordered.mapInArrow(write, "part int, first long, doc_ids array<long>, sizes array<long>, block binary")
    blocks.write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder: doc_id, start (ids of all documents before it), and its ids as
    little-endian unsigned 32-bit integers. Fails on damaged blocks."""
    blocks = spark.read.parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before, total = {}, 0
    for row in sizes.orderBy("part").collect():  # one row per file
        before[row["part"]], total = total, total + row["n"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = memoryview(decode_block(row["block"]).astype("<u4").tobytes())
                ends = np.cumsum([0, *row["sizes"]])
                starts = ends[:-1] + row["first"] + before[row["part"]]
                at = 0
                while at < len(starts):
                    to = max(at + 1, int(np.searchsorted(ends, ends[at] + BATCH_IDS, "right")) - 1)
                    own = [bytes(data[4 * ends[i] : 4 * ends[i + 1]]) for i in range(at, to)]
                    columns = [pa.array(row["doc_ids"][at:to], pa.int64()), pa.array(starts[at:to]), pa.array(own, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])
                    at = to

    return blocks.mapInArrow(read, "doc_id long, start long, ids binary")


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json", folder: str | None = None
) -> DataFrame:
    """Write all documents' token ids to files, and list each as read back from them."""
    path = fresh_dir(spark, "tokens")
    write_token_files(table(spark, data_dir, "documents"), path, read_tokenizer(f"{folder or tokenizer_folder()}/{tokenizer}"))
    ids = read_token_files(spark, path)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
