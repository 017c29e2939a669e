"""Pack tokenized documents into training sequences of a fixed length.

Documents are tokenized once and cut into full sequences and a remainder. The pieces are
dealt at random into groups of bounded size, and each group is packed by first-fit
decreasing: longest pieces first, each into the first sequence with room, found through a
tournament tree over the sequences' free room.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duelboard.llm.columns import keyed_text, table, tokenizer_folder
from duelboard.llm.tokens import encoded_rows, encoder, read_tokenizer
from duelboard.session import cut_lineage

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PACKED = f"{PIECES}, sequence_id long, offset long"
# Pieces that one task packs together: enough that the last sequences' padding is negligible.
GROUP_PIECES = 20_000


class RoomTree:
    """The free room of all sequences, with the highest of every pair above it."""

    def __init__(self, sequences: int, room: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.most = [room] * (2 * self.leaves)

    def take(self, size: int) -> int:
        """Put `size` tokens into the first sequence with room for them; its number."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        place = node - self.leaves
        most[node] -= size
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return place


def first_fit_decreasing(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """For sizes in falling order: each piece's sequence and its offset in it."""
    tree = RoomTree(len(sizes), room)
    places = np.fromiter((tree.take(x) for x in sizes.tolist()), np.int64, len(sizes))
    offsets = np.zeros(len(sizes), np.int64)
    order = np.argsort(places, kind="stable")
    before = np.cumsum(sizes[order]) - sizes[order]
    first = np.flatnonzero(np.diff(places[order], prepend=-1))
    offsets[order] = before - np.repeat(before[first], np.diff(first, append=len(order)))
    return places, offsets


def cut_pieces(docs: DataFrame, tokenizer_json: str, length: int, end_id: int) -> DataFrame:
    """Every document's pieces: full sequences from its start, then the remainder."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json)
        for batch in batches:
            rows = []
            keys = batch.column(0).to_pylist()
            for row, ids in encoded_rows(batch.column(1), encode, end_id):
                data = memoryview(ids.astype("<u4").tobytes())
                for start in range(0, len(ids), length):
                    part = data[4 * start : 4 * (start + length)]
                    rows.append((keys[row], start, len(part) // 4, zlib.crc32(part), len(ids)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            names = [x.split()[0] for x in PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names)

    return keyed_text(docs).mapInArrow(cut, PIECES)


def pack(docs: DataFrame, tokenizer_json: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Documents (doc_id, text) as pieces placed in sequences of at most `length` tokens.

    A NULL or empty text is one piece holding the end id alone. Repeated rows are packed each
    on its own. An empty table gives an empty result; other columns are ignored.
    """
    pieces = cut_lineage(cut_pieces(docs, tokenizer_json, length, end_id))
    groups = pieces.count() // GROUP_PIECES + 1

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        places, offsets = first_fit_decreasing(group["length"].to_numpy(), length)
        return group.drop(columns="_group").assign(sequence_id=(key[0] << 32) + places, offset=offsets)

    dealt = F.pmod(F.xxhash64("doc_id", "start", F.lit("group")), F.lit(groups))
    return pieces.withColumn("_group", dealt).groupBy("_group").applyInPandas(place, PACKED)


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json", folder: str | None = None
) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with each piece's checksum."""
    path = f"{folder or tokenizer_folder()}/{tokenizer}"
    return pack(table(spark, data_dir, "documents"), read_tokenizer(path))
