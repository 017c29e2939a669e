"""Rank documents for query texts by the words they share.

Every task indexes the documents it reads: the impact of each query word in each document, one
posting list per word, with a sparse table that gives the highest impact between any two places
of a list. The search starts from all documents as one interval. Added up over a query's words,
the highest impacts bound what any document of an interval can score. The interval with the
highest bound is split at the document of its highest impact, which is scored, until no
interval's bound reaches the documents already found. No document is left out that could rank.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from duelboard.llm.columns import keyed_text, table, utf8
from duelboard.llm.words import word_passes

TOP = 20
# Query text that one search holds; more queries are searched in several turns.
HELD_BYTES = 1 << 25
# Postings that a task indexes at once.
HELD_POSTINGS = 1_000_000
# Intervals split together.
SPLITS = 512
# The first ranking of a query's documents is spread over this many groups.
GROUPS = 64
# All ASCII characters but letters and digits part words.
_PARTED = np.arange(256, dtype=np.uint8)
_PARTED[[x for x in range(128) if not chr(x).isalnum()]] = 32


def term_counts(column: pa.Array, vocabulary: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every row its number of words, and (row, term, count) for its words, in order.

    Terms are word hashes, or places in a sorted vocabulary of them; words outside are left out.
    """
    data, bounds = utf8(column)
    spaced = pa.Array.from_buffers(pa.large_string(), len(column), [None, pa.py_buffer(bounds), pa.py_buffer(_PARTED[data])])
    sizes = np.zeros(len(column), np.int64)
    rows, terms = [], []
    for words in word_passes(spaced):
        owner = words.first + np.repeat(np.arange(len(words.counts)), words.counts)
        sizes += np.bincount(owner, minlength=len(column))
        found = words.hashes
        if vocabulary is not None:
            place = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
            known = vocabulary[place] == found
            owner, found = owner[known], place[known]
        rows.append(owner)
        terms.append(found)
    row, term = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (rows, terms))
    order = np.lexsort((term, row)) if vocabulary is None else np.argsort(row * len(vocabulary) + term)
    row, term = row[order], term[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (term[1:] != term[:-1])
    at = np.flatnonzero(new)
    return sizes, row[at], term[at], np.diff(np.append(at, len(row)))


@dataclass
class Queries:
    """Distinct query words (hashes, sorted), and per query the places of its words in them and
    how often it has each."""

    vocabulary: np.ndarray
    terms: list[np.ndarray]
    times: list[np.ndarray]


def read_queries(texts: pa.Array) -> Queries:
    """The words of the given texts."""
    _, rows, hashes, times = term_counts(texts)
    vocabulary, place = np.unique(hashes, return_inverse=True)
    bounds = np.searchsorted(rows, np.arange(1, len(texts)))
    return Queries(vocabulary, np.split(place, bounds), np.split(times, bounds))


@dataclass
class Weights:
    """Each query word's weight, the documents with words and the words in all of them."""

    of_terms: np.ndarray
    documents: int
    words: int

    def impacts(self, terms: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What words add to a document's score, by their count in it and its size in words."""
        damping = 75 + (25 * sizes * self.documents) // self.words
        return self.of_terms[terms] * ((1_000_000_000 * counts) // (1000 * counts + 12 * damping))


class Index:
    """Posting lists, one after another, of some documents in the order of their ids."""

    def __init__(self, documents: int, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, vocabulary: int):
        self.documents = documents
        self.keys = terms * documents + rows
        order = np.argsort(self.keys)
        self.keys, self.impacts = self.keys[order], impacts[order]
        self.starts = np.searchsorted(self.keys, np.arange(vocabulary + 1) * documents)
        # for every place, where the highest impact of the next 1, 2, 4 ... postings is
        self.highest = [np.arange(len(order), dtype=np.int32)]
        longest = int(np.diff(self.starts).max(initial=0))
        while 2 << (len(self.highest) - 1) <= longest:
            last, step = self.highest[-1], 1 << (len(self.highest) - 1)
            one, two = last[:-step], last[step:]
            self.highest.append(np.where(self.impacts[two] > self.impacts[one], two, one))
        self.offsets = np.cumsum([0] + [len(x) for x in self.highest])
        self.highest = np.concatenate(self.highest)

    def peaks(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the highest impact between two places is, and the impact: 0 if none is there."""
        length = high - low
        filled = length > 0
        level = np.frexp(np.maximum(length, 1))[1] - 1
        base = self.offsets[level]
        one = self.highest[np.where(filled, base + low, 0)]
        two = self.highest[np.where(filled, base + high - (1 << level), 0)]
        best = np.where(self.impacts[two] > self.impacts[one], two, one)
        return best, np.where(filled, self.impacts[best], 0)

    def search(self, terms: np.ndarray, times: np.ndarray, least: int, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the `top` best with a score of at least `least`, and their
        scores; equal scores are all kept."""
        found, scores = [], []
        low, high = self.starts[terms][None], self.starts[terms + 1][None]
        peak, best = self.peaks(low, high)
        best = best * times
        while len(low):
            bounds = best.sum(axis=1)
            open_ = bounds >= least
            low, high, peak, best, bounds = (x[open_] for x in (low, high, peak, best, bounds))
            if not len(low):
                break
            now = np.zeros(len(low), bool)
            now[np.argpartition(-bounds, SPLITS - 1)[:SPLITS] if len(low) > SPLITS else slice(None)] = True
            from_, to = low[now], high[now]
            middle = peak[now, best[now].argmax(axis=1)]
            document = self.keys[middle] % self.documents
            wanted = terms * self.documents + document[:, None]
            place = np.searchsorted(self.keys, wanted)
            inside = np.minimum(place, len(self.keys) - 1)
            has = self.keys[inside] == wanted
            found.append(document)
            scores.append((np.where(has, self.impacts[inside], 0) * times).sum(axis=1))
            if sum(map(len, scores)) >= top:
                every = np.concatenate(scores)
                least = max(least, int(np.partition(every, len(every) - top)[len(every) - top]))
            new_low, new_high = np.concatenate([from_, place + has]), np.concatenate([place, to])
            new_peak, new_best = self.peaks(new_low, new_high)
            low, high = np.concatenate([low[~now], new_low]), np.concatenate([high[~now], new_high])
            peak, best = np.concatenate([peak[~now], new_peak]), np.concatenate([best[~now], new_best * times])
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        found, scores = np.concatenate(found), np.concatenate(scores)
        return found[scores >= least], scores[scores >= least]


def _count_documents(queries):
    """Per query word the documents that have it; under -1 those with words, under -2 all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(queries.value.vocabulary)
        totals = np.zeros(size + 2, np.int64)
        for batch in batches:
            sizes, _, terms, _ = term_counts(batch.column(0), queries.value.vocabulary)
            totals[:size] += np.bincount(terms, minlength=size)
            totals[-1] += int((sizes > 0).sum())
            totals[-2] += int(sizes.sum())
        term = np.append(np.arange(size), [-2, -1])
        yield pa.RecordBatch.from_arrays([pa.array(term[totals > 0]), pa.array(totals[totals > 0])], ["term", "n"])

    return count


def _search_documents(queries, weights, top: int):
    """The best documents of a partition for every query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: Queries = queries.value
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(asked.terms)
        held: list[tuple[np.ndarray, ...]] = []

        def index_held() -> None:
            ids, rows, terms, impacts = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            if not len(rows):
                return
            index = Index(len(ids), rows, terms, impacts, len(asked.vocabulary))
            for i, (own_ids, own_scores) in enumerate(best):
                if len(asked.terms[i]):
                    least = int(own_scores[-1]) if len(own_ids) == top else 1
                    found, scores = index.search(asked.terms[i], asked.times[i], least, top)
                    own_ids, own_scores = np.append(own_ids, ids[found]), np.append(own_scores, scores)
                    order = np.lexsort((own_ids, -own_scores))[:top]
                    best[i] = own_ids[order], own_scores[order]

        seen = postings = 0
        for batch in batches:
            sizes, rows, terms, counts = term_counts(batch.column(1), asked.vocabulary)
            held.append((batch.column(0).to_numpy(), rows + seen, terms, weights.value.impacts(terms, counts, sizes[rows])))
            seen, postings = seen + len(batch), postings + len(rows)
            if postings >= HELD_POSTINGS:
                index_held()
                seen = postings = 0
        if held:
            index_held()
        for i, (ids, scores) in enumerate(best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), i)), pa.array(ids), pa.array(scores)], ["query", "doc_id", "score"]
            )

    return search


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The `top` documents (doc_id, text) of highest score for every item (item_id, text).

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z
    count as a-z. A query word weighs more the fewer documents have it, and adds less with each
    occurrence and in longer texts. Equal scores go by doc_id. Documents without a shared word
    are not returned, so neither are NULL and empty texts, and an empty table gives an empty
    result. Rows without doc_id take no part; rows that share one are documents of their own.
    Texts of one item_id are one query; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = keyed_text(docs).filter(F.col("doc_id").isNotNull())
    items = items.select("item_id", F.col("text").cast("string").alias("text")).filter("text is not null").distinct()
    turns = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // HELD_BYTES
    found = []
    for turn in range(turns):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn)
        held = own.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_list("text")), "\n").alias("text")).toArrow()
        asked = read_queries(held["text"].combine_chunks())
        if not len(asked.vocabulary):
            continue
        queries = spark.sparkContext.broadcast(asked)
        counts = docs.select("text").mapInArrow(_count_documents(queries), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        totals = {x.term: x.n for x in counts.collect()}
        documents, words = totals.get(-1, 0), totals.get(-2, 0)
        of_terms = [math.floor(1000 * math.log((2 * documents + 2) / (2 * totals.get(i, 0) + 1))) for i in range(len(asked.vocabulary))]
        weights = spark.sparkContext.broadcast(Weights(np.array(of_terms, np.int64), documents, max(words, 1)))
        numbers = spark.createDataFrame(pa.table({"query": np.arange(len(held)), "item_id": held["item_id"]}))
        hits = docs.mapInArrow(_search_documents(queries, weights, top), "query long, doc_id long, score long")
        found.append(hits.join(F.broadcast(numbers), "query").select("item_id", "doc_id", "score"))
    if not found:
        return items.join(docs.select("doc_id"), F.lit(False)).select("item_id", F.lit(1).alias("rank"), "doc_id", F.lit(0).cast("long").alias("score"))
    rows = found[0]
    for more in found[1:]:
        rows = rows.union(more)
    order = [F.desc("score"), F.asc("doc_id")]
    group = F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS))
    first = rows.withColumn("group", group).withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "group").orderBy(*order)))
    return (
        first.filter(F.col("rank") <= top)
        .withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
        .filter(F.col("rank") <= top)
        .select("item_id", "rank", "doc_id", "score")
    )


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents closest in words to every benchmark item."""
    return best_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
