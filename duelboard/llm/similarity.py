"""Link texts whose sets of word shingles are nearly equal, and group them.

Two sets with a Jaccard similarity of at least the threshold differ in a bounded number of
shingles. Hashing all shingles into more segments than that leaves some segment equal in both
sets, so sets that share no segment need no comparison. Sizes are taken in bands, each with as
many segments as its largest sets can differ in. Short texts get half as many segments, each
also indexed with any one shingle left out: then a segment may differ by one shingle.

Some segments hold nothing but words that very many texts share, and would bring all of those
together. So there are a few segments more than needed, and every set gives up as many entries:
those that cost most, being shared by most sets. Linked sets share more entries than either gives
up, and the rarest of them is given up by neither. Pairs that share an entry are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from duelboard.llm.columns import HELD_IDS, broadcast_up_to, keyed_text, table
from duelboard.llm.links import beside_firsts, components, values_of
from duelboard.llm.words import hashed_words, mix, shingles
from duelboard.session import cut_lineage

# Bands up to this size index segments with one shingle left out: it costs an entry a shingle,
# which only short texts can afford and only they need, as their segments are few.
SHORT = 64
# Entries that every set gives up, for each band: a few, and one more for so many segments.
GIVEN_UP = 2
SEGMENTS_GIVEN_UP = 16
# 64-bit numbers in a set's short sketch, and the least in its full one.
SKETCH = 8


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct shingles of a text's words, sorted."""
    return np.unique(shingles(words, size))


def most_different(total: int, percent: int) -> int:
    """How many shingles two sets of `total` together can differ in at `percent` similarity."""
    return total - 2 * -(-percent * total // (100 + percent))


class Bands:
    """Size bands such that a set's partners are in its own band, the one below or above."""

    def __init__(self, percent: int):
        self.percent = percent
        self.lows = [1]

    def of(self, size: int) -> int:
        """The band of a set size."""
        while self.lows[-1] <= size:
            self.lows.append(self.lows[-1] * 100 // self.percent + 1)
        return int(np.searchsorted(self.lows, size, "right")) - 1

    def segments(self, band: int) -> tuple[int, int, int, bool]:
        """For pairs whose larger set is in a band: segments, how many of them may be empty in
        both sets, how many entries each set gives up, and whether one shingle may be left out
        of each segment."""
        self.of(self.lows[band])
        top = self.lows[band + 1] - 1
        different = max(most_different(total, self.percent) for total in range(max(2, 2 * top - 3), 2 * top + 1))
        if different < 1:
            return 0, 0, 0, False  # only equal sets
        needed = (different + 2) // 2 if top <= SHORT else different + 1
        given_up = GIVEN_UP + needed // SEGMENTS_GIVEN_UP
        spare = 0 if top <= SHORT else 2 + different // 32
        return needed + spare + given_up, spare, given_up, top <= SHORT


def index_entries(own: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The index entries of one set: hashes of its segments for each band it has partners in,
    with the band and how many of the band's entries the set gives up."""
    found = [(np.zeros(0, np.uint64), 0, 0)]
    if not len(own):
        return tuple(np.zeros(0, x) for x in (np.uint64, np.int32, np.int32))
    band = bands.of(len(own))
    for larger in (band, band + 1):
        count, spare, given_up, leave_out = bands.segments(larger)
        if not count or larger > band and 100 * len(own) < bands.percent * bands.lows[larger]:
            continue
        segment = ((own >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.uint32)  # rises with `own`
        filled, starts = np.unique(segment, return_index=True)
        values = mix(own)
        sums = np.add.reduceat(values, starts)
        places, entries = filled, sums
        empty = count - len(filled)
        if leave_out:
            less = np.repeat(sums, np.diff(starts, append=len(own))) - values
            places, entries = np.concatenate([places, segment]), np.concatenate([entries, less])
        if empty and (leave_out or empty > spare):
            # sets with few empty segments share a filled one; those with more meet here
            hollow = np.setdiff1d(np.arange(count, dtype=np.uint32), filled)
            places, entries = np.concatenate([places, hollow]), np.concatenate([entries, np.zeros(empty, np.uint64)])
        found.append((np.unique(mix(entries ^ mix(places.astype(np.uint64) + (np.uint64(larger) << np.uint64(32))))), larger, given_up))
    sizes = [len(x) for x, _, _ in found]
    return np.concatenate([x for x, _, _ in found]), *(np.repeat(np.array([x[i] for x in found], np.int32), sizes) for i in (1, 2))


def _rows_of_sets(make: Callable, names: list[str], size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every text, the columns that `make` gives for its id and shingle set."""
    for batch in batches:
        keys, parts, held = batch.column(0).to_pylist(), [], 0
        for row, words in hashed_words(batch.column(1)):
            parts.append(make(keys[row], shingle_set(words, size)))
            held += len(parts[-1][0])
            if held > 200_000:
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(x) for x in zip(*parts, strict=True)], names)
                parts, held = [], 0
        if parts:
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(x) for x in zip(*parts, strict=True)], names)


def parity_sketch(own: np.ndarray) -> np.ndarray:
    """Whether each cell holds an odd number of the set's shingles, as bits of 64-bit numbers.

    A shingle that two sets don't share changes one cell, so they differ in at least as many
    shingles as their sketches differ in cells. There are at least as many cells as shingles
    (a power of two), so that sets with little in common are told apart at any size.
    """
    count = max(64 * SKETCH, 1 << (len(own) - 1).bit_length())
    cells = np.bincount((own & np.uint64(count - 1)).astype(np.int64), minlength=count) & 1
    return np.packbits(cells.astype(np.uint8)).view(np.int64)


def _digest(key: int, own: np.ndarray) -> list[pa.Array]:
    sums = np.array([own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64)], np.uint64).astype(np.int64)
    full = parity_sketch(own)
    # cells laid on each other make a smaller sketch with the same promise
    short = np.bitwise_xor.reduce(full.reshape(-1, SKETCH))
    sketches = [pa.array([x], pa.list_(pa.int64())) for x in (short, full)]
    return [pa.array([key], pa.int64()), pa.array([len(own)]), pa.array(sums[:1]), pa.array(sums[1:]), *sketches]


def _packed(key: int, own: np.ndarray) -> list[pa.Array]:
    return [pa.array([key], pa.int64()), pa.array([own.tobytes()], pa.binary())]


def _entries(bands: Bands, key: int, own: np.ndarray) -> list[pa.Array]:
    entries = index_entries(own, bands)[0].astype(np.int64)
    return [pa.array(entries), pa.array(np.full(len(entries), key))]


def _banded_entries(bands: Bands, key: int, own: np.ndarray) -> list[pa.Array]:
    entries, band, given_up = index_entries(own, bands)
    return [pa.array(entries.astype(np.int64)), pa.array(np.full(len(entries), key)), pa.array(band), pa.array(given_up)]


def _costly_entries_given_up(entries: DataFrame, shared: DataFrame) -> DataFrame:
    """Members (b) of the entries that more than two texts share, with the entry's first text (a),
    after each text has given up the entries that most texts share."""
    crowded = broadcast_up_to(shared.filter("n > 2").select("entry", "n"), HELD_IDS)
    dearest = Window.partitionBy("doc", "band").orderBy(F.desc("n"), "entry")
    kept = cut_lineage(
        entries.join(crowded, "entry")
        .withColumn("place", F.row_number().over(dearest))
        .filter("place > given_up")
        .select("entry", F.col("doc").alias("b"))
    )
    first = kept.groupBy("entry").agg(F.min("b").alias("a"), F.max("b").alias("last")).filter("a < last").select("entry", "a")
    return kept.join(broadcast_up_to(cut_lineage(first), HELD_IDS), "entry").select("entry", "a", "b").filter("a <> b")


def compare(pairs: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """Exact shared and united set sizes of pairs (a, b): a, b, shared, united.

    Repeated ids count once."""
    rows = values_of(docs, pairs, partial(_rows_of_sets, _packed, ["doc", "own"], size))
    lined_up = beside_firsts(pairs.withColumn("note", F.lit(None).cast("binary")), rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.zeros(0, np.uint64)
        for batch in batches:
            rows = []
            columns = (batch.column(x).to_pylist() for x in ("a", "b", "own"))
            for a, b, own in zip(*columns, strict=True):
                other = np.frombuffer(own, np.uint64)
                if b is None:
                    first = other
                    continue
                places = np.minimum(np.searchsorted(first, other), len(first) - 1)
                shared = int((first[places] == other).sum())
                rows.append((a, b, shared, len(first) + len(other) - shared))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["a", "b", "shared", "united"])

    return lined_up.mapInArrow(measure, "a long, b long, shared long, united long")


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Documents (doc_id, text) with their shingle count and group: doc_id, n_shingles, component_id.

    A text of fewer than `size` words, but not none, is one shingle; texts without words, and
    NULL texts, are alone in their groups. Two texts link if 100 * shared >= percent * united
    shingles. A group is all texts joined by links, named by its smallest doc_id. Repeated rows
    are copies of each other; other columns are ignored.
    """
    docs = keyed_text(docs)
    sets = cut_lineage(
        docs.mapInArrow(
            partial(_rows_of_sets, _digest, ["doc_id", "n_shingles", "one", "two", "short", "full"], size),
            "doc_id long, n_shingles long, one long, two long, short array<long>, full array<long>",
        )
    )
    # equal sets are one class, for which its smallest document stands from here on
    alike = ["n_shingles", "one", "two"]
    classes = sets.filter("n_shingles > 0").groupBy(*alike).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    copied = classes.filter("copies > 1").drop("copies")
    copies = cut_lineage(sets.join(copied, alike).select("doc_id", "first"))
    others = copies.filter("doc_id <> first").select("doc_id")
    texts = docs.filter("doc_id is not null").join(broadcast_up_to(others, HELD_IDS), "doc_id", "left_anti")

    bands = Bands(percent)
    entries = texts.mapInArrow(partial(_rows_of_sets, partial(_entries, bands), ["entry", "doc"], size), "entry long, doc long")
    shared = cut_lineage(
        entries.groupBy("entry").agg(F.min("doc").alias("a"), F.max("doc").alias("b"), F.count("*").alias("n")).filter("a < b")
    )
    # every text with the first of its entry; entries of two texts are settled by that
    columns = ["entry", "doc", "band", "given_up"]
    banded = texts.mapInArrow(
        partial(_rows_of_sets, partial(_banded_entries, bands), columns, size), "entry long, doc long, band int, given_up int"
    )
    members = cut_lineage(_costly_entries_given_up(banded, shared))
    sketches = sets.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "short", "full").dropDuplicates(["id"])
    pairs = shared.filter("n = 2").select("a", "b").union(members.select("a", "b")).distinct()
    pairs = _likely(pairs, sketches, percent)
    is_link = F.col("shared") * 100 >= F.col("united") * percent
    links = compare(pairs, texts, size).filter(is_link).select("a", "b")
    groups = components(links)

    rest = cut_lineage(_cross_pairs(members, groups, sketches, percent))
    more = compare(rest, texts, size).filter(is_link).select("a", "b")
    groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    named = groups.select(F.col("node").alias("first"), "component")
    return (
        sets.join(copies.dropDuplicates(["doc_id"]), "doc_id", "left")
        .withColumn("first", F.coalesce("first", "doc_id"))
        .join(named, "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    )


def _allowed(percent: int) -> Column:
    """How many shingles linked sets x and y may differ in, as in most_different."""
    total = F.col("x.n") + F.col("y.n")
    return total - 2 * F.ceil(total * percent / (100 + percent) - 1e-9)


def _may_link(percent: int) -> Column:
    """Whether the short sketches of sets x and y allow a link."""
    cells = [F.bit_count(F.get("x.short", F.lit(i)).bitwiseXOR(F.get("y.short", F.lit(i)))) for i in range(SKETCH)]
    return sum(cells[1:], cells[0]) <= _allowed(percent)


def _likely_sets(percent: int) -> Column:
    """Whether the sizes and full sketches of sets x and y allow a link."""

    def laid_over(one: Column, two: Column) -> Column:
        return F.zip_with(one, two, lambda x, y: x.bitwiseXOR(y))

    def halved(own: str, other: str) -> Column:
        size = F.size(other)
        folded = laid_over(F.slice(own, F.lit(1), size), F.slice(own, size + 1, size))
        return F.when(F.size(own) > size, folded).otherwise(F.col(own))

    # sets of nearly equal size have equally many cells, or one of them twice as many
    small, large = F.least("x.n", "y.n"), F.greatest("x.n", "y.n")
    cells = laid_over(halved("x.full", "y.full"), halved("y.full", "x.full"))
    differ = F.aggregate(cells, F.lit(0), lambda total, x: total + F.bit_count(x))
    return (small * 100 >= large * percent) & (differ <= _allowed(percent))


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that sizes and full sketches allow to link."""
    one, two = sketches.drop("short").alias("x"), sketches.drop("short").alias("y")
    both = pairs.join(one, F.col("a") == F.col("x.id")).join(two, F.col("b") == F.col("y.id"))
    return cut_lineage(both.filter(_likely_sets(percent)).select("a", "b"))


def _cross_pairs(members: DataFrame, groups: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs of one entry that may still link two groups: a, b.

    Members of an entry have been compared with its first text only. Those outside that text's
    group are strays, and may link to each other or to any member of another group. Common
    phrases bring together ever more texts that are not alike, so the full sketches are compared
    right where two of them meet: those pairs are never written.
    """
    own, first = (groups.select(F.col("node").alias(x), F.col("component").alias(f"group_{x}")) for x in ("b", "a"))
    placed = members.join(own, "b", "left").join(first, "a", "left")
    placed = placed.select("entry", "b", F.coalesce("group_b", "b").alias("own"), F.coalesce("group_a", "a").alias("main"))
    placed = cut_lineage(placed)
    small = sketches.select(F.col("id").alias("b"), "n", "short", "full")
    strays = placed.filter("own <> main")
    members = placed.join(strays.select("entry").distinct(), "entry", "left_semi").join(small, "b").alias("x")
    strays = strays.join(small, "b").alias("y")
    # two strays meet once, a stray and a member of the first text's group always
    once = (F.col("x.own") == F.col("x.main")) | (F.col("x.b") < F.col("y.b"))
    apart = (F.col("x.own") != F.col("y.own")) & once & _may_link(percent) & _likely_sets(percent)
    return (
        members.join(strays, (F.col("x.entry") == F.col("y.entry")) & apart)
        .select(F.least("x.b", "y.b").alias("a"), F.greatest("x.b", "y.b").alias("b"))
        .distinct()
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents by links of 4-word shingles at 0.85 similarity."""
    return similar_groups(table(spark, data_dir, "documents"), size=4, percent=85)
