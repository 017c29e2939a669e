"""Score text quality by the labels of the most similar labelled documents.

Texts become latent-semantic vectors: hashed words and character patterns, weighted by
rarity and projected to a few dimensions that are fitted on a bounded sample of labelled
documents. Every document is compared with all sample vectors in blocks of exact cosine
products, and its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duelboard.llm.columns import in_share, keyed_text, table
from duelboard.llm.words import word_passes

# Labelled documents that the classifier is fitted on, drawn by a hash of their id.
SAMPLE_DOCS = 8192
DIMENSIONS = 48
NEIGHBOURS = 25
# Features of a text. The driver holds the sample's: about 40 MB for SAMPLE_DOCS documents.
WORD_BUCKETS = 1024
CLASSES = 38
FEATURES = WORD_BUCKETS + CLASSES * CLASSES

# Character classes: all lower-case letters are one, so are capitals, digits and non-ASCII
# bytes; control characters are one too, and ASCII marks stand for themselves.
_CLASS = np.full(256, 3, np.int64)
_CLASS[:128] = 0
_CLASS[48:58], _CLASS[65:91], _CLASS[97:123] = 1, 2, 3
_MARKS = [x for x in range(33, 127) if not chr(x).isalnum()]
_CLASS[32], _CLASS[10] = 4, 5
_CLASS[_MARKS] = 6 + np.arange(len(_MARKS))


def text_features(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """For runs of rows: the first row and each row's feature counts over its whole text."""
    held = np.zeros(FEATURES, np.float32)
    for words in word_passes(column):
        rows = max(1, words.last - words.first)
        counts = np.zeros((rows, FEATURES), np.float32)
        at = np.repeat(np.arange(rows), words.counts) * FEATURES
        buckets = (words.hashes >> np.uint64(53)).astype(np.int64) % WORD_BUCKETS
        counts += np.bincount(at + buckets, minlength=rows * FEATURES).reshape(rows, -1)
        # character pairs belong to the row of the word they stand in or before
        kinds = _CLASS[words.data]
        if len(words.hashes):
            owner = np.zeros(len(words.data), np.int64)
            owner[words.starts[1:]] = np.diff(at)
            owner = np.cumsum(owner) + at[0]
            pairs = kinds[:-1] * CLASSES + kinds[1:] + owner[:-1] + WORD_BUCKETS
            counts += np.bincount(pairs, minlength=rows * FEATURES).reshape(rows, -1)
        counts[0] += held
        held = counts[0] if words.open else np.zeros(FEATURES, np.float32)
        if not words.open:
            yield words.first, counts


class NeighbourVote:
    """Labelled vectors and the projection that makes a vector of a text's features."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, block: int = 512):
        self.labels = labels.astype(np.float32)
        # only one block at a time is held weighted and at full width
        blocks = [features[at : at + block] for at in range(0, len(features), block)]
        present = sum((x > 0).sum(axis=0) for x in blocks)
        self.rarity = np.log((1 + len(features)) / (1 + present)).astype(np.float32) + 1
        # the leading right singular vectors, by power iteration on a random start
        basis = np.random.default_rng(7).standard_normal((FEATURES, DIMENSIONS)).astype(np.float32)
        for _ in range(6):
            basis = np.linalg.qr(sum(x.T @ (x @ basis) for x in map(self._weigh, blocks)))[0]
        self.basis = basis.astype(np.float32)
        self.vectors = np.concatenate([self.project(x) for x in blocks])

    def _weigh(self, features: np.ndarray) -> np.ndarray:
        out = np.log1p(features, dtype=np.float32)
        out *= self.rarity
        for part in (slice(0, WORD_BUCKETS), slice(WORD_BUCKETS, FEATURES)):
            out[:, part] /= np.maximum(np.linalg.norm(out[:, part], axis=1, keepdims=True), 1e-9)
        return out

    def project(self, features: np.ndarray) -> np.ndarray:
        """Unit vectors of the texts (zero where a text has no features)."""
        out = self._weigh(features) @ self.basis
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def score(self, features: np.ndarray, block: int = 256) -> np.ndarray:
        """The part of the neighbours' similarity that comes from those with label 1."""
        out = np.empty(len(features))
        count = min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(features), block):
            near = self.project(features[at : at + block]) @ self.vectors.T
            best = np.argpartition(-near, count - 1, axis=1)[:, :count]
            weight = np.maximum(np.take_along_axis(near, best, axis=1), 1e-6) ** 4
            out[at : at + block] = (weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1)
        return out


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCS) -> NeighbourVote | None:
    """Fit on at most `sample` labelled documents (labels: doc_id, quality); None without any."""
    chosen = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
        .filter("doc_id is not null and quality is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample)
    )

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, counts in text_features(batch.column(1)):
                rows = pa.array([x.astype("<f2").tobytes() for x in np.minimum(counts, 60_000)], pa.binary())
                own = [x.slice(first, len(counts)) for x in (batch.column(0), batch.column(2))]
                yield pa.RecordBatch.from_arrays([own[0], own[1], rows], ["doc_id", "quality", "features"])

    rows = (
        keyed_text(docs)
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "text", "quality")
        .mapInArrow(featured, "doc_id long, quality int, features binary")
        .toArrow()
    )
    if not len(rows):
        return None
    labels = rows["quality"].to_numpy()
    order = np.lexsort((labels, rows["doc_id"].to_numpy()))
    features = np.empty((len(rows), FEATURES), "<f2")
    for place, row in enumerate(order.tolist()):
        features[place] = np.frombuffer(rows["features"][row].as_buffer(), "<f2")
    del rows
    return NeighbourVote(features, labels[order])


def score_quality(docs: DataFrame, model: NeighbourVote | None) -> DataFrame:
    """Documents (doc_id, text) with a score from 0 to 1 and `predicted`: 1 from 0.5 on.

    NULL and empty texts are compared like all others; without any labels every score is 0.5.
    Repeated rows score alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.full(len(batch), 0.5)
            if shared.value is not None:
                for first, counts in text_features(batch.column(1)):
                    out[first : first + len(counts)] = shared.value.score(counts)
            columns = [batch.column(0), pa.array(np.clip(out, 0, 1)), pa.array((out >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted"])

    return keyed_text(docs).mapInArrow(score, "doc_id long, score double, predicted int")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; the labels of a third of them are held out from fitting."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = in_share(F.col("doc_id"), 3, 1)
    scored = score_quality(docs, fit_quality(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
