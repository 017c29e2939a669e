"""Score texts by how likely a model learned from the corpus finds them.

A text counts as its words in lower case, parted by single spaces and closed by an end mark,
and gets two log probabilities: one from the words' frequencies alone, and one from the bytes
before each byte by context-tree weighting (`context_tree`).

Words and contexts are counted over the whole corpus, so neither the driver nor a task holds
the model. Documents are dealt into blocks; each block asks once for each of its distinct words
and contexts, a question goes to the part of the model that has its key, and the answers come
back to the block's documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duelboard.llm.columns import in_share, table
from duelboard.llm.context_tree import DEPTH, STEM, ShortContexts, weigh_stems
from duelboard.llm.words import mix, word_passes
from duelboard.session import cut_lineage

# Text that asks together: a larger block repeats fewer questions, a smaller one spreads better.
BLOCK_BYTES = 1 << 27
LEAST_BLOCK_BYTES = 1 << 20
# Parts of the model, for words and for contexts each. More would leave a block few keys for each.
MOST_PARTS = 4096
END, SPACE = 10, 32
# The end of a text counts as a word with this key.
END_WORD = np.uint64(0)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def packed(keys: np.ndarray) -> bytes:
    """Sorted keys as compressed differences."""
    steps = np.diff(keys, prepend=keys.dtype.type(0)).tobytes()
    return len(steps).to_bytes(8, "little") + pa.compress(steps, "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    """The keys that `packed` wrote."""
    steps = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.cumsum(np.frombuffer(steps, np.uint64), dtype=np.uint64)


def text_keys(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of rows: the first row, the keys of all words and of all bytes with their
    contexts, and the rows that both belong to, counted from the first.

    A text too long for one pass comes in several. Before a text stand end marks.
    """
    before, begun = np.full(DEPTH, END, np.uint8), False
    for words in word_passes(column):
        rows, ends = max(1, words.last - words.first), 0 if words.open else DEPTH
        owner = np.repeat(np.arange(rows), words.counts)
        lengths = words.ends - words.starts
        # a space before every word but a text's first
        lead = np.ones(len(lengths), np.int64)
        lead[1:] = owner[1:] == owner[:-1]
        lead[:1] = begun
        read = np.cumsum(lengths) - lengths
        start = np.cumsum(lengths + lead) - lengths + owner * ends
        within = np.arange(int(lengths.sum()))
        sizes = np.bincount(owner, lengths + lead, rows).astype(np.int64) + ends
        stops = np.cumsum(sizes)
        own = np.full(int(stops[-1]) + DEPTH, SPACE, np.uint8)
        own[:DEPTH] = before
        own[DEPTH + within + np.repeat(start - read, lengths)] = _LOWER[words.data[within + np.repeat(words.starts - read, lengths)]]
        told = np.ones(int(stops[-1]), bool)
        for back in range(1, ends + 1):
            own[DEPTH + stops - back] = END
            told[stops - back] = back == ends
        keys = own[DEPTH:].astype(np.uint64)
        for back in range(1, DEPTH + 1):
            keys |= own[DEPTH - back : len(own) - back].astype(np.uint64) << np.uint64(8 * (DEPTH + 1 - back))
        hashes = words.hashes
        if words.open:
            before, begun = own[-DEPTH:], begun or len(lengths) > 0
        else:
            before, begun = np.full(DEPTH, END, np.uint8), False
            hashes, owner = np.append(hashes, np.full(rows, END_WORD)), np.append(owner, np.arange(rows))
        yield words.first, hashes, owner, keys[told], np.repeat(np.arange(rows), sizes)[told]


class Counts:
    """Distinct keys with their summed counts."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, counts))
        if len(self.parts) > 16:
            self.parts = [self.total()]

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        """All keys in order and their counts."""
        keys, place = np.unique(np.concatenate([x[0] for x in self.parts]), return_inverse=True)
        return keys, np.bincount(place, np.concatenate([x[1] for x in self.parts]), len(keys))


def _questions(parts: int):
    """Per block and part of the model, the distinct keys and how often they were learned."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[Counts, Counts]] = {}
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            for block in np.unique(blocks):
                own = batch.filter(pa.array(blocks == block))
                learned = own.column("learned").to_numpy(zero_copy_only=False).astype(float)
                into = held.setdefault(int(block), (Counts(), Counts()))
                for first, words, word_rows, keys, rows in text_keys(own.column("text")):
                    for counts, found, row in zip(into, (words, keys), (word_rows, rows), strict=True):
                        codes, distinct = pd.factorize(found)
                        counts.add(distinct, np.bincount(codes, learned[first + row], len(distinct)))
        for block, into in held.items():
            for kind, counts in enumerate(into):
                keys, n = counts.total()
                part = (mix(keys >> np.uint64(8 * (DEPTH + 1 - STEM)) if kind else keys) % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                bounds = np.searchsorted(part[order], np.arange(parts + 1))
                for i in np.flatnonzero(np.diff(bounds)).tolist():
                    at = order[bounds[i] : bounds[i + 1]]
                    columns = [[block], [i + kind * parts], [packed(keys[at])], [n[at].astype("<u4").tobytes()]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(columns, (pa.int32(), pa.int32(), pa.binary(), pa.binary()), strict=True)],
                        ["block", "part", "keys", "counts"],
                    )

    return ask


def _sum_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every part's distinct keys and counts over all blocks."""
    held: dict[int, Counts] = {}
    for batch in batches:
        for part, keys, counts in zip(*(batch.column(x).to_pylist() for x in ("part", "keys", "counts")), strict=True):
            held.setdefault(part, Counts()).add(unpacked(keys), np.frombuffer(counts, "<u4").astype(float))
    for part, sums in held.items():
        keys, counts = sums.total()
        columns = [[part], [packed(keys)], [counts.astype("<i8").tobytes()], [int(counts.sum())], [int((counts > 0).sum())]]
        types = (pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(columns, types, strict=True)], ["part", "keys", "counts", "total", "known"]
        )


def _stem_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stems' nodes in the given parts of the model, summed by last byte and place."""
    for batch in batches:
        for keys, counts in zip(*(batch.column(x).to_pylist() for x in ("keys", "counts")), strict=True):
            nodes, _ = weigh_stems(unpacked(keys), np.frombuffer(counts, "<i8").astype(float))
            places, at = np.unique(nodes.last * np.uint64(256) + nodes.place, return_inverse=True)
            sums = [np.bincount(at, x, len(places)) for x in (nodes.zeros, nodes.ones, nodes.whole)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(places.astype(np.int64)), *(pa.array(x) for x in sums)], ["place", "zeros", "ones", "whole"]
            )


def _answers(parts: int, short):
    """Answer each block's questions to a part, whose own row (block NULL) comes before them:
    the count of a word, the log probability of a byte."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = keys = values = None
        for batch in batches:
            out: list[tuple[int, bool, bytes, bytes]] = []
            for block, number, own, counts in zip(*(batch.column(x).to_pylist() for x in ("block", "part", "keys", "counts")), strict=True):
                own = unpacked(own)
                if block is None:
                    part, keys, values = number, own, np.frombuffer(counts, "<i8").astype(float)
                    if number >= parts:
                        values = short.value.log_chances(keys, weigh_stems(keys, values)[1])
                elif number == part:
                    found = values[np.searchsorted(keys, own)]
                    out.append((block, number >= parts, packed(own), found.astype("<f4" if number >= parts else "<f8").tobytes()))
                else:
                    raise RuntimeError(f"part {number} of the model is missing")
            types = (pa.int32(), pa.bool_(), pa.binary(), pa.binary())
            columns = zip(*out, strict=True) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(x), t) for x, t in zip(columns, types, strict=True)], ["block", "bytes", "keys", "found"]
            )

    return answer


def _scores(total: int, known: int):
    """Documents' sums over the answers to their block, which come before them."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        answers: dict[bool, list[tuple[np.ndarray, np.ndarray]]] = {False: [], True: []}
        tables = None
        for batch in batches:
            asked = batch.column("keys").is_valid().to_numpy(zero_copy_only=False)
            for own in batch.filter(pa.array(asked)).select(["bytes", "keys", "found"]).to_pylist():
                answers[own["bytes"]].append((unpacked(own["keys"]), np.frombuffer(own["found"], "<f4" if own["bytes"] else "<f8")))
            docs = batch.filter(pa.array(~asked))
            if not len(docs):
                continue
            if tables is None:
                tables = []
                for kind in (False, True):
                    keys, values = (np.concatenate(x) for x in zip(*answers[kind], strict=True))
                    order = np.argsort(keys)
                    tables.append((keys[order], values[order].astype(float)))
                answers.clear()
            sums = np.zeros((4, len(docs)))
            for first, words, word_rows, keys, rows in text_keys(docs.column("text")):
                codes, distinct = pd.factorize(words)
                counts = tables[0][1][np.searchsorted(tables[0][0], distinct)]
                base = np.log10((counts + 0.5) / (total + 0.5 * (known + 1)))
                spread = slice(first, first + int(word_rows.max(initial=0)) + 1)
                size = spread.stop - first
                for i, values in enumerate((None, counts > 0, base)):
                    sums[i, spread] += np.bincount(word_rows, values if values is None else values[codes], size)
                codes, distinct = pd.factorize(keys)
                chances = tables[1][1][np.searchsorted(tables[1][0], distinct)]
                sums[3, spread] += np.bincount(rows, chances[codes], size)
            columns = [docs.column("doc_id"), *(pa.array(x.astype(np.int64)) for x in sums[:2]), *(pa.array(x) for x in sums[2:])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return score


def score_likelihood(docs: DataFrame, learned: Column) -> DataFrame:
    """Documents (doc_id, text) with n_tokens, n_known, train_tokens, base_score and score.

    The model learns from the rows for which `learned` is true. Words are runs of anything but
    ASCII white space, A-Z count as a-z, and the end of a text counts as one more word. Scores
    are log10 probabilities: `base_score` from word frequencies with half a count added to each
    word and to an unknown one, `score` from the bytes of the words by context-tree weighting. A
    NULL text is an empty one. Repeated rows score alike and are learned as often as they
    occur; other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + max(size // BLOCK_BYTES, min(2 * spark.sparkContext.defaultParallelism, size // LEAST_BLOCK_BYTES))
    parts = min(blocks, MOST_PARTS)
    block = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).cast("int")
    dealt = rows.withColumn("block", block)
    asked = cut_lineage(
        dealt.repartitionById(blocks, "block").mapInArrow(_questions(parts), "block int, part int, keys binary, counts binary")
    )
    learned_parts = cut_lineage(
        asked.select("part", "keys", "counts")
        .repartitionById(2 * parts, "part")
        .mapInArrow(_sum_parts, "part int, keys binary, counts binary, total long, known long")
    )
    of_words = learned_parts.filter(F.col("part") < parts).agg(F.sum("total"), F.sum("known")).first()
    total, known = (x or 0 for x in of_words)
    # at most 256 x 255 rows: the bits of the next byte after every single byte
    stems = (
        learned_parts.filter(F.col("part") >= parts)
        .select("keys", "counts")
        .mapInArrow(_stem_sums, "place long, zeros double, ones double, whole double")
        .groupBy("place")
        .agg(*(F.sum(x).alias(x) for x in ("zeros", "ones", "whole")))
        .toPandas()
    )
    place = stems["place"].to_numpy()
    short = ShortContexts(place >> 8, place & 255, *(stems[x].to_numpy() for x in ("zeros", "ones", "whole")))
    answers = (
        learned_parts.select(F.lit(None).cast("int").alias("block"), "part", "keys", "counts")
        .union(asked)
        .repartitionById(2 * parts, "part")
        .sortWithinPartitions("part", F.asc_nulls_first("block"))
        .mapInArrow(_answers(parts, spark.sparkContext.broadcast(short)), "block int, bytes boolean, keys binary, found binary")
    )
    nothing = [F.lit(None).cast(t).alias(name) for name, t in (("bytes", "boolean"), ("keys", "binary"), ("found", "binary"))]
    return (
        answers.select("block", F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"), "bytes", "keys", "found")
        .union(dealt.select("block", "doc_id", "text", *nothing))
        .repartitionById(blocks, "block")
        .sortWithinPartitions(F.col("keys").isNull())
        .mapInArrow(_scores(total, known), "doc_id long, n_tokens long, n_known long, base_score double, score double")
        .select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; a fifth of them is held out from learning."""
    held_out = in_share(F.col("doc_id"), 5, 1)
    scored = score_likelihood(table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
