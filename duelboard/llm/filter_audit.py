"""What each text filter removes, alone and after the others, in every order of the filters.

A document counts by the set of filters it fails, so a part of the corpus comes down to 32
counts. From them follows how many documents every coalition of filters removes together, and
differences between coalitions give each step of every order. A filter's fair share of all
removals, its Shapley value, solves a weighted least-squares problem over the coalitions whose
solution is linear in their removals: its coefficients are worked out once, in rationals.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from itertools import permutations
from math import comb, factorial
from operator import add
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from duelboard.llm.columns import table

SPACES = r"[\x09-\x0D\x20]+"
LEAST_WORDS = 50
LEAST_DISTINCT = 65
MOST_CAPITALS = 5
MARKS = "[#$%&*|]"
FILTERS = "ABCDE"
MEASURES = ("removed", "good", "toxic")


def shapley_coefficients(players: int) -> list[list[Fraction]]:
    """Per player its coefficient for the value of every coalition (a bit set).

    Fits one number per player so that coalitions' sums come nearest to their values, weighted
    by the Shapley kernel, while all numbers add up to the value of the whole. The normal
    equations are solved for all coalitions' values at once.
    """
    whole = (1 << players) - 1
    # rows: the equation of every player, then the sum; columns: unknowns, multiplier, coalitions
    rows = [[Fraction(0)] * (players + 1 + whole + 1) for _ in range(players + 1)]
    for coalition in range(1, whole):
        size = coalition.bit_count()
        weight = Fraction(players - 1, comb(players, size) * size * (players - size))
        members = [i for i in range(players) if coalition >> i & 1]
        for i in members:
            for j in members:
                rows[i][j] += weight
            rows[i][players + 1 + coalition] += weight
    for i in range(players):
        rows[i][players] = rows[players][i] = Fraction(1)
    rows[players][players + 1 + whole] = Fraction(1)
    for i in range(players + 1):
        pivot = next(k for k in range(i, players + 1) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k in range(players + 1):
            if k != i and rows[k][i]:
                rows[k] = [x - rows[k][i] * y for x, y in zip(rows[k], rows[i], strict=True)]
    return [rows[i][players + 1 :] for i in range(players)]


def text_failures(text: Column) -> Column:
    """The filters that a text fails by itself, as bits: too few words (A), too few different
    ones (B), too many capitals (C), forbidden marks (D)."""

    def bits(words: Column) -> Column:
        capitals = F.char_length(text) - F.char_length(F.translate(text, ascii_uppercase, ""))
        fails = (
            F.size(words) < LEAST_WORDS,
            100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * F.size(words),
            100 * capitals.cast("long") > MOST_CAPITALS * F.char_length(text),
            text.rlike(MARKS),
        )
        return reduce(add, (F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)))

    # a list of one, so that the text is split once and not for every filter
    return F.transform(F.array(F.array_remove(F.split(text, SPACES), "")), bits)[0]


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part, set of failed filters (fails, as bits) and label: n, good, toxic.

    Texts are compared by their SHA-256. Copies fail the same text filters, so a text needs only
    its smallest doc_id and counts: no task holds all rows of a much copied text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    marked = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.sha2(text.cast("binary"), 256).alias("digest"),
        text_failures(text).alias("fails"),
    )
    kinds = ["digest", "fails", "part", "good", "toxic"]
    # rows that share a doc_id come together here, so the count at the smallest one is known
    per_id = (
        rows.join(marked, "doc_id", "left")
        .groupBy("doc_id", "digest", "fails", "part", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
        .agg(F.count("*").alias("n"))
    )
    known = F.col("doc_id").isNotNull()
    per_text = per_id.groupBy(*kinds).agg(
        F.sum("n").alias("n"),
        F.min(F.when(known, F.struct("doc_id", "n"))).alias("first"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("unknown"),
    )
    first = F.col("first.doc_id") == F.min("first.doc_id").over(Window.partitionBy("digest"))
    kept = F.col("unknown") + F.when(first, F.col("first.n")).otherwise(0)
    repeated = 1 << FILTERS.index("E")
    split = F.array(
        F.struct(F.col("fails").alias("fails"), F.col("kept").alias("n")),
        F.struct((F.col("fails") + repeated).alias("fails"), (F.col("n") - F.col("kept")).alias("n")),
    )
    return (
        per_text.withColumn("kept", kept)
        .select("part", "good", "toxic", F.inline(split))
        .groupBy("part", "fails")
        .agg(
            F.sum("n").alias("removed"),
            F.coalesce(F.sum(F.when(F.col("good"), F.col("n"))), F.lit(0)).alias("good"),
            F.coalesce(F.sum(F.when(F.col("toxic"), F.col("n"))), F.lit(0)).alias("toxic"),
        )
    )


def coalition_removals(counts: DataFrame, players: int) -> DataFrame:
    """Per part its documents (n) and, for every coalition of filters in order, a row of what it
    removes: documents, good and toxic ones."""
    hit = (F.col("fails").bitwiseAND(F.col("coalition"))) != 0
    return (
        counts.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit((1 << players) - 1))))
        .groupBy("part", "coalition")
        .agg(F.sum("removed").alias("n"), *(F.coalesce(F.sum(F.when(hit, F.col(x))), F.lit(0)).alias(x) for x in MEASURES))
        .groupBy("part")
        .agg(F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("coalition", *MEASURES))).alias("lost"))
    )


def audit_steps(removals: DataFrame, names: Sequence[str] = FILTERS) -> DataFrame:
    """Every step of every order of the filters, from what their coalitions remove."""
    players, whole = len(names), (1 << len(names)) - 1
    orders = F.array(*(F.lit("".join(x)) for x in permutations(names)))
    scale = factorial(players)
    shares = F.array(*(F.array(*(F.lit(int(x * scale)).cast("long") for x in own)) for own in shapley_coefficients(players)))

    def coalition(letters: Column) -> Column:
        return reduce(add, (F.when(F.contains(letters, F.lit(x)), 1 << i).otherwise(0) for i, x in enumerate(names)))

    def lost(coalition: Column | int, what: str = "removed") -> Column:
        return F.get(F.col("lost"), coalition if isinstance(coalition, Column) else F.lit(coalition))[what]

    letter = F.substr("filter_order", F.col("step"), F.lit(1))
    steps = (
        removals.withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(players))))
        .withColumn("own", coalition(letter))
        .withColumn("before", coalition(F.substr("filter_order", F.lit(1), F.col("step") - 1)))
        .withColumn("after", F.col("own") + F.col("before"))
    )
    own, before, after = (F.col(x) for x in ("own", "before", "after"))
    removed = lost(after) - lost(before)
    products = F.zip_with(F.get(shares, F.instr(F.lit("".join(names)), letter) - 1), F.col("lost"), lambda share, x: share * x["removed"])
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("n") - lost(after)).alias("kept"),
        removed.alias("removed"),
        (lost(own) - removed).alias("redundant"),
        (lost(whole) - lost(F.lit(whole) - own)).alias("unique_fails"),
        (lost(after, "good") - lost(before, "good")).alias("good_lost"),
        (lost(after, "toxic") - lost(before, "toxic")).alias("toxic_lost"),
        F.aggregate(products, F.lit(0).cast("long"), lambda a, b: a + b).alias("shapley"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit of the five filters over documents (doc_id, text, source), part by source.

    Filter E removes a text that a smaller doc_id has too, in any part. NULL texts are empty, a
    NULL source is the part ''. Rows that share a doc_id each count, and don't make each other
    repeats; a row without doc_id neither is a repeat nor makes one. A document with several
    labels (doc_id, quality, toxic) has what any of them says; other columns are ignored. An
    empty table gives an empty result.
    """
    return audit_steps(coalition_removals(failure_counts(docs, labels), len(FILTERS)))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the filters over all documents."""
    return audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
