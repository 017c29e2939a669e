"""Find each query vector's nearest vectors by cosine, reading as few dimensions as it takes.

Vectors lie in lists around centres. Within the lists a query probes, all vectors are rotated
and compared block of columns by block: after each block a hypothesis test on the distance so
far abandons candidates that cannot be expected to come near enough. What is left is measured
exactly, in double precision, on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from duelboard.llm.columns import table
from duelboard.session import cut_lineage

# Vectors that the centres are fitted on, drawn by a hash of their id.
SAMPLE_VECTORS = 20_000
MOST_LISTS = 4096
# A query probes as many lists as held this part of the sample's true neighbours.
SAMPLE_RECALL = 0.98
COLUMNS = 16
# How sure the test is that an abandoned candidate is too far: higher abandons fewer.
CAUTION = 2.1
# Vectors and queries that one task compares at a time.
TASK_VECTORS, TASK_QUERIES = 16_384, 2_048
FOUND = "query_id long, vec_id long, score double"


def valid_vectors(column: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a finite vector that isn't zero (of `width` numbers), and those vectors."""
    column = column.cast(pa.list_(pa.float64()))
    sizes = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if width is None:
        width = int(np.bincount(sizes).argmax()) if len(sizes) else 0
    starts = (np.cumsum(sizes) - sizes)[sizes == width]
    rows, vectors = np.flatnonzero(sizes == width), values[starts[:, None] + np.arange(width)]
    with np.errstate(over="ignore", invalid="ignore"):
        fine = np.isfinite(vectors).all(axis=1) & (vectors != 0).any(axis=1)
    return rows[fine], vectors[fine]


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors scaled to length 1; scaled by their largest number first, so none overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of the sample by spherical k-means."""
    rng = np.random.default_rng(11)
    sample = unit(sample).astype(np.float32)
    centres = sample[rng.permutation(len(sample))[:lists]]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 1e-6, sums / np.maximum(lengths, 1e-6), centres)
    return centres


def lists_to_probe(sample: np.ndarray, centres: np.ndarray, count: int, queries: int = 512) -> int:
    """How many of the lists nearest to a query it takes to hold SAMPLE_RECALL of its `count`
    nearest vectors, as seen in the sample."""
    sample = unit(sample).astype(np.float32)
    near = sample[:queries] @ sample.T
    near[np.arange(len(near)), np.arange(len(near))] = -2
    wanted = np.argsort(-near, axis=1)[:, :count]
    lists = (sample @ centres.T).argmax(axis=1)
    places = np.argsort(np.argsort(-(sample[:queries] @ centres.T), axis=1), axis=1)
    ranks = np.sort(np.take_along_axis(places, lists[wanted], axis=1), axis=None)
    return int(ranks[min(len(ranks) - 1, int(SAMPLE_RECALL * len(ranks)))]) + 1


def scan(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int) -> pd.DataFrame:
    """Each query's `count` nearest among the vectors, but for its own row."""
    width = vectors.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))[0]
    exact_q, exact_v = unit(queries), unit(vectors)
    turned_q, turned_v = (exact_q @ rotation).astype(np.float32), (exact_v @ rotation).astype(np.float32)
    found = []
    for at in range(0, len(queries), 64):
        block_q = turned_q[at : at + 64]
        first = slice(0, min(COLUMNS, width))
        apart = (block_q[:, first] ** 2).sum(axis=1)[:, None] + (turned_v[:, first] ** 2).sum(axis=1)[None]
        apart -= 2 * block_q[:, first] @ turned_v[:, first].T
        apart[query_ids[at : at + 64, None] == ids[None]] = np.inf
        # the most promising candidates give each query's first bound
        least = min(count + 1, len(ids))
        near = np.argpartition(apart, least - 1, axis=1)[:, :least]
        whole = ((block_q[:, None] - turned_v[near]) ** 2).sum(axis=2)
        whole[np.isinf(np.take_along_axis(apart, near, axis=1))] = np.inf
        bound = np.sort(whole, axis=1)[:, count - 1] if least >= count else np.full(len(block_q), np.inf)
        seen = first.stop
        limit = bound * seen / width * (1 + CAUTION / np.sqrt(seen)) ** 2 if seen < width else bound
        q, v = np.nonzero((apart <= limit[:, None] + 1e-5) & np.isfinite(apart))
        distance = apart[q, v]
        while seen < width and len(q):
            part = slice(seen, min(seen + COLUMNS, width))
            distance = distance + ((block_q[q, part] - turned_v[v, part]) ** 2).sum(axis=1)
            seen = part.stop
            limit = bound * seen / width * (1 + CAUTION / np.sqrt(seen)) ** 2 if seen < width else bound
            keep = distance <= limit[q] + 1e-5
            q, v, distance = q[keep], v[keep], distance[keep]
        score = (exact_q[at + q] * exact_v[v]).sum(axis=1)
        order = np.lexsort((ids[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        best = place < count
        found.append(pd.DataFrame({"query_id": query_ids[at + q[best]], "vec_id": ids[v[best]], "score": score[best]}))
    return pd.concat(found)


def nearest(vectors: DataFrame, is_query: Column, count: int = 5) -> DataFrame:
    """The `count` nearest vectors of every query row: query_id, rank, vec_id, score.

    Vectors (vec_id, embedding) that are NULL or zero, hold NULL or non-finite numbers or have
    another length than most take no part. Ties go to the smaller vec_id; repeated vectors are
    all candidates. Without valid vectors the result is empty. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("asks"))
    rows = rows.filter("vec_id is not null and embedding is not null")
    total = rows.count()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("embedding").toArrow()
    drawn = valid_vectors(sample["embedding"].combine_chunks())[1] if total else np.zeros((0, 0))
    if not len(drawn):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = drawn.shape[1]
    centres = fit_centres(drawn, min(MOST_LISTS, max(1, int(np.sqrt(total)))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            valid, own = valid_vectors(batch.column(1), width)
            near = (unit(own).astype(np.float32) @ centres.T).argmax(axis=1) if len(own) else np.zeros(0, int)
            taken = batch.take(pa.array(valid))
            packed = pa.array([x.tobytes() for x in own], pa.binary())
            columns = [pa.array(near.astype(np.int32)), taken.column(0), taken.column(2), packed]
            yield pa.RecordBatch.from_arrays(columns, ["list", "vec_id", "asks", "vector"])

    placed = cut_lineage(rows.mapInArrow(place, "list int, vec_id long, asks boolean, vector binary"))
    sizes = np.zeros(len(centres), np.int64)
    for row in placed.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    probes = lists_to_probe(drawn, centres, count)
    # a list's vectors are dealt over as many tasks as its size asks for
    parts = np.maximum(1, -(-sizes // TASK_VECTORS))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            own = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.float64).reshape(len(batch), -1)
            order = np.argsort(-(unit(own).astype(np.float32) @ centres.T), axis=1)
            held = np.cumsum(sizes[order], axis=1) - sizes[order]
            wanted = ((np.arange(len(centres)) < probes) | (held <= count)) & (sizes[order] > 0)
            row, rank = np.nonzero(wanted)
            lists = order[row, rank]
            copies = parts[lists]
            part = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            lists, taken = np.repeat(lists, copies), batch.take(pa.array(np.repeat(row, copies)))
            columns = [pa.array(lists.astype(np.int32)), pa.array(part.astype(np.int32)), taken.column(0), taken.column(1)]
            yield pa.RecordBatch.from_arrays(columns, ["list", "part", "vec_id", "vector"])

    asked = placed.filter("asks").select("vec_id", "vector").mapInArrow(probe, "list int, part int, vec_id long, vector binary")
    # likewise the queries of a list, for which its vectors are read again
    rounds = max(1, -(-total // (TASK_QUERIES * len(centres))))
    asked = asked.withColumn("round", F.pmod(F.xxhash64("vec_id"), F.lit(rounds)).cast("int"))
    spread = F.element_at(F.array(*map(F.lit, parts.tolist())), F.col("list") + 1)
    dealt = placed.select(
        "list",
        F.pmod(F.xxhash64("vec_id", F.lit("part")), spread).cast("int").alias("part"),
        "vec_id",
        "vector",
        F.explode(F.sequence(F.lit(0), F.lit(int(rounds - 1)))).alias("round"),
    )

    def compare(queries: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(own):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        as_array = lambda x: np.frombuffer(b"".join(x["vector"]), np.float64).reshape(len(x), -1)
        return scan(queries["vec_id"].to_numpy(), as_array(queries), own["vec_id"].to_numpy(), as_array(own), count)

    keys = ["list", "part", "round"]
    found = asked.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(compare, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest of all embeddings for every embedding whose id is divisible by 50."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest(vectors, F.col("vec_id") % 50 == 0)
