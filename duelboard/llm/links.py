"""Work on pairs of documents: connected groups, and each pair's contents side by side."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duelboard.llm.columns import HELD_IDS, broadcast_up_to
from duelboard.session import cut_lineage

# Partners of one document that one task compares with it.
PART_PAIRS = 1000


def components(links: DataFrame) -> DataFrame:
    """For links (a, b) between ids: every linked id (node) with the smallest id it reaches
    (component), but for those smallest ids themselves.

    Alternates two steps until nothing moves: each node ties its larger neighbours, then its
    smaller ones, to the smallest node it knows. Both keep all groups connected, and take a
    number of rounds that grows with the logarithm of the longest chain.
    """
    high, low = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    edges = cut_lineage(links.filter("a <> b").select(high, low).distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.filter("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = cut_lineage(
            small.select("u", F.col("m").alias("v"))
            .union(small.filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")))
            .distinct()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now


def values_of(docs: DataFrame, pairs: DataFrame, make: Callable) -> DataFrame:
    """The contents (doc, own) that `make` gives for the batches of documents (doc_id, text)
    that are in a pair (a, b), a row for each row of documents."""
    wanted = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    held = docs.join(broadcast_up_to(wanted, HELD_IDS), "doc_id", "left_semi")
    return cut_lineage(held.mapInArrow(make, "doc long, own binary"))


def beside_firsts(pairs: DataFrame, values: DataFrame, near: Column | None = None) -> DataFrame:
    """Pairs (a, b, note) laid out so that a task reads the contents of `a`, with b NULL, and
    then those of its partners `b`: a, part, b, note, own.

    The contents of `a` are read once for every PART_PAIRS of its partners, so a document with
    very many partners is compared by many tasks and never copied per partner. `near` gives the
    part of a partner's contents (own) that the pair needs; without it all are laid out.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / PART_PAIRS).alias("parts"))
    first = parts.join(values, parts["a"] == values["doc"]).select(
        "a",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
        F.lit(None).cast("long").alias("b"),
        F.lit(None).cast("binary").alias("note"),
        "own",
    )
    partners = (
        pairs.join(parts, "a")
        .withColumn("part", F.pmod(F.xxhash64("b"), F.col("parts")))
        .join(values, F.col("b") == values["doc"])
        .select("a", "part", "b", "note", (F.col("own") if near is None else near).alias("own"))
    )
    return first.union(partners).repartition("a", "part").sortWithinPartitions("a", "part", F.asc_nulls_first("b"))
