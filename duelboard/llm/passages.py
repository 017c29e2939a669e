"""Find passages that repeat, exactly or with edits, in several documents.

All short word sequences of every text are seeds. A seed found in several documents ties each of
them to the first one. Where a passage's seeds lead to different places, every full-length window
of it is tied to the first document with that window as well, so that a passage made of common
sentences finds its source too. For each such pair of documents, seeds in the same order on both sides are
chained, with a cost for the words between them, by way of a Fenwick tree of the best chains so
far. A chain is then aligned outwards word by word to the ends of the passage: first on one byte
of each word's hash, which rules out most chains, then on the whole hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duelboard.llm.columns import HELD_IDS, broadcast_up_to, keyed_text, table
from duelboard.llm.links import beside_firsts, values_of
from duelboard.llm.words import hashed_words, mix, shingles
from duelboard.session import cut_lineage

SEED_WORDS = 5
PASSAGE_WORDS = 50
# What a word between two seeds of a chain costs on either side, against 1 for a seed's word.
GAP_COST = 0.1
# Part of a passage's words that must be the same in both documents.
SAME_WORDS = 0.7
# Words by which a chain may be drawn out at either end.
REACH = 64
# Seeds that a task gathers before it deals them out.
HELD_SEEDS = 400_000
RUN = ["a", "b", "x", "y", "n"]


def dealt(key: np.ndarray, columns: list[np.ndarray], bits: int) -> pa.RecordBatch:
    """Rows of whole numbers dealt to 2**bits parts by the key's top bits, one binary per part.

    Bytes of equal rank stand side by side, so that the shuffle compresses them well.
    """
    order = np.argsort(key)
    parts = (key[order] >> np.uint64(64 - bits)).astype(np.int64)
    rows = np.stack([x[order].astype(np.int64) for x in columns], axis=1)
    starts = np.flatnonzero(np.diff(parts, prepend=-1))
    binaries = [x.view(np.uint8).T.tobytes() for x in np.split(rows, starts[1:])] if len(rows) else []
    return pa.RecordBatch.from_arrays([pa.array(parts[starts]), pa.array(binaries, pa.binary())], ["part", "rows"])


def gathered(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """The `width` columns of each part, from dealt rows sorted by part."""
    part, held = None, []
    for batch in batches:
        for own, rows in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if held and own != part:
                yield np.concatenate(held).T
                held = []
            part = own
            held.append(np.ascontiguousarray(np.frombuffer(rows, np.uint8).reshape(8 * width, -1).T).view(np.int64))
    if held:
        yield np.concatenate(held).T


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it in any column; the first row does."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([x[1:] != x[:-1] for x in columns], axis=0)
    return new


def tied_seeds(docs: DataFrame, bits: int) -> DataFrame:
    """Every seed that several documents (doc_id, text) hold, at each of its places, with the
    first document and place that hold it: (doc, place, first, first_place), dealt by document."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for row, words in hashed_words(batch.column(1)):
                if len(words) < SEED_WORDS:
                    continue
                seeds = shingles(words, SEED_WORDS)
                held.append((seeds, np.full(len(seeds), keys[row], np.int64), np.arange(len(seeds))))
                size += len(seeds)
                if size > HELD_SEEDS:
                    seeds, doc, place = map(np.concatenate, zip(*held, strict=True))
                    yield dealt(seeds, [seeds, doc, place], bits)
                    held, size = [], 0
        if held:
            seeds, doc, place = map(np.concatenate, zip(*held, strict=True))
            yield dealt(seeds, [seeds, doc, place], bits)

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in gathered(batches, 3):
            seed, doc, place = columns[:, np.lexsort(columns[::-1])]
            starts = np.flatnonzero(_changes(seed))
            sizes = np.diff(starts, append=len(seed))
            several = np.repeat(doc[starts + sizes - 1] > doc[starts], sizes)
            ties = [doc, place, np.repeat(doc[starts], sizes), np.repeat(place[starts], sizes)]
            ties = [x[several] for x in ties]
            yield dealt(mix(ties[0].astype(np.uint64)), ties, bits)

    kind = "part long, rows binary"
    seeds = docs.mapInArrow(deal, kind).repartition("part").sortWithinPartitions("part")
    return seeds.mapInArrow(tie, kind).repartition("part").sortWithinPartitions("part")


def _run_rows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Runs of n words that a document b shares with the first holder a of their seeds; and, with
    n = 0 and their hash as a, the windows of `words` words whose seeds have no common source.

    A seed's source follows from its words, so all documents that hold a window agree on whether
    it is listed; the seeds of the others tie each holder to the first one by themselves.
    """
    more = max(0, words - SEED_WORDS)
    for columns in gathered(batches, 4):
        order = np.lexsort((columns[1], columns[1] - columns[3], columns[2], columns[0]))
        doc, place, first, first_place = columns[:, order]
        if not len(doc):
            continue
        starts = np.flatnonzero(_changes(doc, first, place - first_place) | (np.diff(place, prepend=place[0]) > 1))
        ends = np.append(starts[1:], len(doc)) - 1
        found = np.stack([first[starts], doc[starts], first_place[starts], place[starts], place[ends] - place[starts] + SEED_WORDS])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found[:, found[0] != found[1]]], RUN)

        order = np.lexsort((columns[1], columns[0]))
        doc, place, first, first_place = columns[:, order]
        once = _changes(doc, place)
        doc, place, first, first_place = (x[once] for x in (doc, place, first, first_place))
        if len(doc) <= more:
            continue
        row = np.cumsum(_changes(doc, place - np.arange(len(place))))
        source = np.cumsum(_changes(doc, first, place - first_place))
        end = len(doc) - more
        listed = np.flatnonzero((row[:end] == row[more:]) & (source[:end] != source[more:]))
        sources = mix(mix(first.astype(np.uint64)) + first_place.astype(np.uint64))
        windows = shingles(sources, more + 1)[listed].astype(np.int64)
        none = np.zeros(len(listed), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (windows, doc[listed], none, place[listed], none)], RUN)


def joined(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of n shared words from (x, y) on, with those that overlap or touch made one."""
    if len(x) == 1:
        return x, y, n
    order = np.lexsort((x, y - x))
    x, y, n = x[order], y[order], n[order]
    # runs of different offsets lie far apart on one line
    at = x + (np.cumsum(_changes(y - x)) << 40)
    reach = np.maximum.accumulate(at + n)
    starts = np.flatnonzero(np.append(True, at[1:] > reach[:-1]))
    return x[starts], y[starts], reach[np.append(starts[1:], len(x)) - 1] - at[starts]


def spread(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few seeds as cover runs of n shared words from (x, y) on, sorted by x then y."""
    if len(x) == 1 and n[0] == SEED_WORDS:
        return x, y
    counts = -(-n // SEED_WORDS)
    run = np.repeat(np.arange(len(n)), counts)
    step = (np.arange(len(run)) - (np.cumsum(counts) - counts)[run]) * SEED_WORDS
    step = np.minimum(step, n[run] - SEED_WORDS)
    x, y = x[run] + step, y[run] + step
    order = np.lexsort((y, x))
    return x[order], y[order]


def chains(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int]]:
    """The best chains of seeds at (x, y), sorted by x then y, as (first, last) seed numbers.

    A seed follows the earlier one, before it on both sides, whose chain is worth most less the
    cost of the words in between; it starts a chain where that is worth nothing. Of chains with
    one start the best is taken.
    """
    if len(x) == 1:
        return [(0, 0)]
    ranks = np.searchsorted(np.unique(y), y) + 1
    size = int(ranks.max()) + 1
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * size
    worth, start = [0.0] * len(x), list(range(len(x)))
    xs, ys, rs = x.tolist(), y.tolist(), ranks.tolist()
    at = 0
    while at < len(xs):
        end = at
        while end < len(xs) and xs[end] == xs[at]:
            end += 1
        for i in range(at, end):
            best, before, node = -np.inf, -1, rs[i] - 1
            while node > 0:
                if tree[node][0] > best:
                    best, before = tree[node]
                node &= node - 1
            gain = best - GAP_COST * (xs[i] + ys[i]) if before >= 0 else 0.0
            worth[i] = SEED_WORDS + max(gain, 0.0)
            if gain > 0:
                # overlapping seeds share words: only the new ones count
                worth[i] -= max(0, SEED_WORDS - min(xs[i] - xs[before], ys[i] - ys[before]))
                start[i] = start[before]
        for i in range(at, end):
            key, node = (worth[i] + GAP_COST * (xs[i] + ys[i]), i), rs[i]
            while node < size:
                if key > tree[node]:
                    tree[node] = key
                node += node & -node
        at = end
    ends: dict[int, int] = {}
    for i in range(len(xs)):
        if start[i] not in ends or worth[i] > worth[ends[start[i]]]:
            ends[start[i]] = i
    return list(ends.items())


def _pair_rows(found: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
    """Pairs with their chains' spans, and the words of b, `size` from `at` on, that aligning
    the chains may read."""
    at = [max(0, int(spans[:, 2].min()) - REACH) for _, _, spans in found]
    columns = [
        pa.array([a for a, _, _ in found], pa.int64()),
        pa.array([b for _, b, _ in found], pa.int64()),
        pa.array([spans.tobytes() for _, _, spans in found], pa.binary()),
        pa.array(at, pa.int64()),
        pa.array([int(x[2][:, 3].max()) + REACH - y for x, y in zip(found, at, strict=True)], pa.int64()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["a", "b", "note", "at", "size"])


PAIRS = "a long, b long, note binary, at long, size long"


def _chain_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of runs sorted by (a, b): one row per pair with the spans of its chains and then of
    its single runs, as a chain may join passages that lie too far apart to be one."""
    held = [np.zeros(0, np.int64)] * 5

    def work(rows: list[np.ndarray], whole: bool) -> tuple[pa.RecordBatch, list[np.ndarray]]:
        a, b, x, y, n = rows
        edges = np.flatnonzero((np.diff(a) != 0) | (np.diff(b) != 0)) + 1
        bounds = [0, *edges.tolist(), *([len(a)] if whole and len(a) else [])]
        found = []
        for first, last in zip(bounds, bounds[1:], strict=False):
            if last == first + 1:
                i, j, k = int(x[first]), int(y[first]), int(n[first])
                found.append((int(a[first]), int(b[first]), np.array([(i, i + k, j, j + k)], np.int64)))
                continue
            runs = joined(x[first:last], y[first:last], n[first:last])
            own_x, own_y = (v.tolist() for v in spread(*runs))
            spans = [(own_x[i], own_x[j] + SEED_WORDS, own_y[i], own_y[j] + SEED_WORDS) for i, j in chains(np.array(own_x), np.array(own_y))]
            spans += [(i, i + k, j, j + k) for i, j, k in zip(*(v.tolist() for v in runs), strict=True)]
            found.append((int(a[first]), int(b[first]), np.array(list(dict.fromkeys(spans)), np.int64)))
        return _pair_rows(found), [v[bounds[-1] :] for v in rows]

    for batch in batches:
        held = [np.concatenate([v, batch.column(n).to_numpy()]) for v, n in zip(held, RUN, strict=True)]
        if len(held[0]) and (held[0][0] != held[0][-1] or held[1][0] != held[1][-1]):
            done, held = work(held, whole=False)
            yield done
    if len(held[0]):
        yield work(held, whole=True)[0]


def drawn_out(one: np.ndarray, two: np.ndarray) -> int:
    """How many further words two texts share from here on, allowing for a few changed ones."""
    size = min(len(one), len(two), REACH)
    if not size:
        return 0
    worth = np.cumsum(np.where(one[:size] == two[:size], 1, -2))
    best = int(worth.argmax())
    return best + 1 if worth[best] > 0 else 0


def most_drawn_out(one: np.ndarray, two: np.ndarray) -> int:
    """The most that `drawn_out` can give for words of which only a part of the hash is known."""
    size = min(len(one), len(two), REACH)
    same = (one[:size] == two[:size]).tobytes()
    # the longest start of which more than two thirds agree: no longer one can have more that do
    while size and (most := (3 * same.count(1, 0, size) - 1) // 2) < size:
        size = max(most, 0)
    return size


def align(one: np.ndarray, two: np.ndarray, span: np.ndarray) -> tuple[int, int, int, int, float]:
    """A chain's span drawn out to the passage's ends, and the part of its words in both texts."""
    a, b, c, d = span.tolist()
    back = drawn_out(one[max(0, a - REACH) : a][::-1], two[max(0, c - REACH) : c][::-1])
    on = drawn_out(one[b : b + REACH], two[d : d + REACH])
    a, b, c, d = a - back, b + on, c - back, d + on
    left, n = np.unique(one[a:b], return_counts=True)
    right, m = np.unique(two[c:d], return_counts=True)
    _, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    return a, b, c, d, float(np.minimum(n[i], m[j]).sum() / max(b - a, d - c))


def _contents(kind: type) -> Callable:
    """Makes the contents of documents: each word's hash, cut to its lowest bytes."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in hashed_words(batch.column(1)):
                columns = [batch.column(0).slice(row, 1), pa.array([words.astype(kind).tobytes()], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "own"])

    return make


def _side_by_side(docs: DataFrame, pairs: DataFrame, kind: type) -> DataFrame:
    """Each document `a` and, of its partners, the words that aligning their chains may read."""
    width = np.dtype(kind).itemsize
    near = F.expr(f"substring(own, cast(at * {width} + 1 as int), cast(size * {width} as int))")
    return beside_firsts(pairs, values_of(docs, pairs, _contents(kind)), near)


def _texts_and_spans(batch: pa.RecordBatch, kind: type) -> Iterator[tuple]:
    """Rows (a, b, words, spans, at); b and the last two are None for the words of `a` itself."""
    columns = (batch.column(x).to_pylist() for x in ("a", "b", "note", "own"))
    for a, b, note, own in zip(*columns, strict=True):
        words = np.frombuffer(own, kind)
        if b is None:
            yield a, None, words, None, None
            continue
        spans = np.frombuffer(note, np.int64).reshape(-1, 4)
        yield a, b, words, spans, max(0, int(spans[:, 2].min()) - REACH)


def _copies(docs: DataFrame, words: int) -> DataFrame:
    """Documents with the text of an earlier one, of at least `words` words: doc_id, first, size.

    Texts are told apart by their SHA-256.
    """
    digests = cut_lineage(docs.select("doc_id", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest")).filter("digest is not null"))
    classes = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    firsts = broadcast_up_to(cut_lineage(classes.select("digest", "first")), HELD_IDS // 4)
    size = F.size(F.array_remove(F.split("text", r"[\x09-\x0D\x20]+"), ""))
    sizes = docs.join(firsts, F.col("doc_id") == F.col("first"), "left_semi").select(F.col("doc_id").alias("first"), size.alias("size"))
    long = broadcast_up_to(cut_lineage(sizes.filter(F.col("size") >= words).distinct()), HELD_IDS // 4)
    return cut_lineage(digests.join(firsts, "digest").filter("doc_id <> first").join(long, "first").select("doc_id", "first", "size").distinct())


def repeated_passages(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """Passages of at least `words` words that a document (doc_id, text) repeats from another
    with a smaller doc_id: doc_id, start, end, source_id, source_start, source_end, same.

    Places count words from 0; `end` is exclusive. `same` is the part of the words that both
    share. NULL, empty and short texts have none; rows with one doc_id count as one text; other
    columns are ignored. A passage may be listed with several sources. A document whose whole
    text an earlier one has is listed once, as that one's copy; only the first of equal texts is
    searched for passages.
    """
    docs = keyed_text(docs).filter("doc_id is not null")
    copies = _copies(docs, words)
    docs = docs.join(broadcast_up_to(copies.select("doc_id"), HELD_IDS), "doc_id", "left_anti")
    # parts of about 16 MB of text
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(8, (size >> 24).bit_length())
    found = cut_lineage(
        tied_seeds(docs, bits).mapInArrow(lambda x: _run_rows(x, words), "a long, b long, x long, y long, n long")
    )
    windows = found.filter("n = 0").select(F.col("a").alias("window"), "b", "y")
    first = windows.groupBy("window").agg(F.min(F.struct("b", "y")).alias("first"), F.max("b").alias("last"))
    first = first.filter("last > first.b").select("window", F.col("first.b").alias("a"), F.col("first.y").alias("x"))
    first = broadcast_up_to(cut_lineage(first), HELD_IDS // 2)
    whole = windows.join(first, "window").filter("b > a").select("a", "b", "x", "y", F.lit(words).cast("long").alias("n"))
    runs = found.filter("n > 0").union(whole)
    pairs = cut_lineage(runs.repartition("a", "b").sortWithinPartitions("a", "b").mapInArrow(_chain_rows, PAIRS))

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = np.zeros(0, np.uint8)
        for batch in batches:
            found = []
            for a, b, two, spans, at in _texts_and_spans(batch, np.uint8):
                if b is None:
                    one = two
                    continue
                kept = []
                for x, x_end, y, y_end in spans.tolist():
                    size = y_end - y
                    if size < words:
                        size += most_drawn_out(one[max(0, x - REACH) : x][::-1], two[max(0, y - at - REACH) : y - at][::-1])
                    if size < words:
                        size += most_drawn_out(one[x_end : x_end + REACH], two[y_end - at : y_end - at + REACH])
                    kept.append(size >= words)
                if any(kept):
                    found.append((a, b, spans[kept]))
            yield _pair_rows(found)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = np.zeros(0, np.uint64)
        for batch in batches:
            rows = []
            for a, b, two, spans, at in _texts_and_spans(batch, np.uint64):
                if b is None:
                    one = two
                    continue
                done: list[tuple[int, int]] = []
                for span in spans:
                    if any(start <= span[2] - at and span[3] - at <= end for start, end in done):
                        continue
                    x, x_end, y, y_end, same = align(one, two, span - np.array([0, 0, at, at]))
                    if y_end - y >= words and same >= SAME_WORDS:
                        done.append((y, y_end))
                        rows.append((b, y + at, y_end + at, a, x, x_end, same))
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            kinds = [pa.int64()] * 6 + [pa.float64()]
            arrays = [pa.array(v, kind) for v, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names)

    names = ["doc_id", "start", "end", "source_id", "source_start", "source_end", "same"]
    schema = ", ".join(f"{x} {'double' if x == 'same' else 'long'}" for x in names)
    pairs = cut_lineage(_side_by_side(docs, pairs, np.uint8).mapInArrow(sift, PAIRS))
    whole = F.col("size").cast("long")
    zero = F.lit(0).cast("long")
    copied = copies.select("doc_id", zero, whole, F.col("first"), zero, whole, F.lit(1.0))
    return _side_by_side(docs, pairs, np.uint64).mapInArrow(measure, schema).distinct().union(copied)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All passages of 50 words or more that documents repeat from earlier ones."""
    return repeated_passages(table(spark, data_dir, "documents"))
