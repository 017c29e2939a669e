"""Predict each text's language from the languages whose n-grams it shares.

Three-letter sequences typical of a language set that language's bit in a bit-sliced Bloom
filter: one look-up returns all languages that hold a sequence. A text's language is the one
with the most of its sequences, after taking out the expected number of false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from duelboard.llm.columns import in_share, row_runs, table, utf8
from duelboard.llm.words import mix
from duelboard.session import cut_lineage

HASHES = 3
# Filter rows for each sequence of the language with the most, at the least.
ROWS_PER_GRAM = 16
BITS = 63
# A sequence counts as typical of a language if it is at least this common there against the
# language where it is most common.
TYPICAL = 0.2
# ... and if it is at least this part of all the language's sequences. So no language has more than
# two million, however large the corpus, and the filter has 2^25 rows at most.
RAREST = 2.0**-21
UNKNOWN = "und"

_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """For every character: its lower-case code if it is a letter, else 0."""
    if not _letters:
        codes = np.zeros(0x110000, np.uint64)
        for code in range(0x110000):
            if (char := chr(code)).isalpha():
                codes[code] = ord(char.lower()[0])
        _letters.append(codes)
    return _letters[0]


def letter_trigrams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of rows: the first and the next run's row, all trigrams and their rows.

    A trigram is three characters packed into 63 bits: letters in lower case, and 0 for any
    run of other characters and for both ends of a text. Texts without letters have none.
    """
    table_, column = _letter_table(), pc.fill_null(column, "")
    for first, last in row_runs(utf8(column)[1]):
        texts = column.slice(first, last - first).to_pylist()
        codes = np.frombuffer("".join(f" {x} " for x in texts).encode("utf-32-le", "replace"), np.uint32)
        rows = np.repeat(np.arange(last - first), np.fromiter(map(len, texts), np.int64, len(texts)) + 2)
        codes = table_[codes]
        keep = np.ones(len(codes), bool)
        keep[1:] = (codes[1:] > 0) | (codes[:-1] > 0) | (rows[1:] != rows[:-1])
        codes, rows = codes[keep], rows[keep]
        whole = rows[2:] == rows[:-2]
        grams = (codes[:-2] << np.uint64(42)) | (codes[1:-1] << np.uint64(21)) | codes[2:]
        yield first, last, grams[whole], rows[:-2][whole]


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts per language of one partition."""
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        grams, places = np.unique(np.concatenate([x[0] for x in parts]), return_inverse=True)
        return grams, np.bincount(places, np.concatenate([x[1] for x in parts])).astype(np.int64)

    for batch in batches:
        langs = np.array(batch.column(1).to_pylist(), object)
        for first, last, grams, rows in letter_trigrams(batch.column(0)):
            for lang in set(langs[first:last]):
                parts = held.setdefault(lang, [])
                parts.append(np.unique(grams[langs[first:last][rows] == lang], return_counts=True))
                if len(parts) > 16:
                    held[lang] = [merge(parts)]
    for lang, parts in held.items():
        grams, counts = merge(parts)
        for at in range(0, len(grams), 100_000):
            part = slice(at, at + 100_000)
            own = [pa.array(grams[part].astype(np.int64)), pa.array(counts[part])]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(own[0])), *own], ["lang", "gram", "n"])


def filter_rows(grams: np.ndarray, size: int) -> np.ndarray:
    """The rows of every trigram in a filter of `size` rows, a power of two, one line per hash function."""
    first, step = mix(grams), mix(grams ^ np.uint64(0x5851F42D4C957F2D)) | np.uint64(1)
    shift = np.uint64(64 - (size - 1).bit_length())
    return np.stack([((first + np.uint64(i) * step) >> shift).astype(np.int64) for i in range(HASHES)])


class LanguageFilter:
    """Languages, most frequent first, and for every 63 of them one mask per filter row."""

    def __init__(self, langs: list[str], masks: np.ndarray):
        self.langs, self.masks = langs, masks
        bits = [(masks[i // BITS] >> np.uint64(i % BITS)) & np.uint64(1) for i in range(len(langs))]
        self.false = np.array([x.mean() for x in bits]) ** HASHES

    def shares(self, grams: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
        """Per row and language, how many trigrams the language has beyond false positives."""
        places = filter_rows(grams, self.masks.shape[1])
        total = np.bincount(rows, minlength=count)
        out = np.zeros((count, len(self.langs)))
        for block, masks in enumerate(self.masks):
            found = np.bitwise_and.reduce([masks[x] for x in places])
            for i in range(block * BITS, min((block + 1) * BITS, len(self.langs))):
                has = (found >> np.uint64(i % BITS)) & np.uint64(1)
                hits = np.bincount(rows[has > 0], minlength=count)
                out[:, i] = (hits - total * self.false[i]) / max(1 - self.false[i], 1e-9)
        return np.maximum(out, 0)


def learn_languages(labelled: DataFrame) -> LanguageFilter:
    """Build the filter from all texts (text, lang) whose language is known."""
    known = labelled.select("text", F.col("lang").cast("string").alias("lang")).filter("text is not null and lang is not null")
    counts = known.mapInArrow(_count_trigrams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    langs = [x.lang for x in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()]
    if not langs:
        return LanguageFilter([], np.zeros((0, 2), np.uint64))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    typical = cut_lineage(
        counts.join(totals, "lang")
        .withColumn("share", F.col("n") / F.col("total"))
        .withColumn("most", F.max("share").over(Window.partitionBy("gram")))
        .filter((F.col("share") >= TYPICAL * F.col("most")) & (F.col("share") >= RAREST))
        .select("lang", "gram")
    )
    most = typical.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    size = 1 << (ROWS_PER_GRAM * most - 1).bit_length()
    number = {lang: i for i, lang in enumerate(langs)}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = np.array([number[x] for x in batch.column(0).to_pylist()], np.int64)
            rows = filter_rows(batch.column(1).to_numpy().astype(np.uint64), size).ravel()
            columns = [rows, np.tile(numbers // BITS, HASHES), np.tile(np.int64(1) << (numbers % BITS), HASHES)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["row", "block", "mask"])

    rows = (
        typical.mapInArrow(place, "row long, block long, mask long")
        .groupBy("row", "block")
        .agg(F.bit_or("mask").alias("mask"))
        .toPandas()
    )
    masks = np.zeros((-(-len(langs) // BITS), size), np.uint64)
    masks[rows["block"], rows["row"]] = rows["mask"].to_numpy().astype(np.uint64)
    return LanguageFilter(langs, masks)


def predict_language(docs: DataFrame, languages: LanguageFilter) -> DataFrame:
    """Documents (doc_id, text) with lang_pred and a score from 0 to 1.

    The score is the best language's part of all languages' sequences. A text that is NULL or
    has no letter is `und` with score 0, and so is any text if no language was learned. Of
    equal languages, and for a text of unknown sequences, the one with more training texts is
    taken. Repeated rows are predicted alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.langs, UNKNOWN], object)
        for batch in batches:
            best, score = np.full(len(batch), -1), np.zeros(len(batch))
            if model.langs:
                for first, last, grams, rows in letter_trigrams(batch.column(1)):
                    shares = model.shares(grams, rows, last - first)
                    lettered = np.bincount(rows, grams > 0, last - first) > 0
                    best[first:last] = np.where(lettered, shares.argmax(axis=1), -1)
                    score[first:last] = shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1e-9)
            score[best < 0] = 0
            columns = [batch.column(0), pa.array(names[best].tolist(), pa.string()), pa.array(np.clip(score, 0, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents; a quarter of them is held out from learning."""
    docs = table(spark, data_dir, "documents")
    held_out = in_share(F.col("doc_id"), 4, 2)
    predicted = predict_language(docs, learn_languages(docs.filter(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
