"""Assign documents to shards by descending a weighted tree of regions, racks and shards.

At every level a row draws one value per child from a hash of its key and the child's name,
scaled by the child's weight, and follows the highest. A child's draw depends on nothing but
its own name and weight, so a changed weight moves rows only into or out of that child's
subtree; all others stay where they are. A shard that joins later hangs below the root with
its own weight until the tree is laid out anew, so it takes rows only into itself.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from duelboard.llm.columns import keyed_text, table

# Rows of a shard are numbered bucket by bucket, so no task sorts a whole shard.
SLOT_BUCKETS = 64
# Region, rack, shard.
LEVELS = 3


@dataclass(frozen=True)
class Leaf:
    """One shard and its place; `joined` marks one added after the tree was laid out."""

    shard: int
    region: str
    rack: str
    weight: float = 1.0
    joined: bool = False


def even_tree(shards: int, regions: int = 4, racks: int = 2) -> list[Leaf]:
    """Shards 0 to n-1 of equal weight, dealt over regions and racks in blocks."""
    per_rack = -(-shards // (regions * racks))
    return [
        Leaf(i, f"region{i // per_rack // racks}", f"rack{i // per_rack}") for i in range(shards)
    ]


def with_shard(tree: list[Leaf], region: str, rack: str, weight: float = 1.0) -> list[Leaf]:
    """The tree with one more shard, which takes over its share from all others alike."""
    shard = max(leaf.shard for leaf in tree) + 1
    return [*tree, Leaf(shard, region, rack, weight, joined=True)]


def with_weight(tree: list[Leaf], shard: int, weight: float) -> list[Leaf]:
    """The tree with another weight for one shard."""
    return [replace(leaf, weight=weight) if leaf.shard == shard else leaf for leaf in tree]


def shard_of(key: Column, tree: list[Leaf]) -> Column:
    """The shard of a key. Shards of weight 0 take no rows."""
    live = [leaf for leaf in tree if leaf.weight > 0]
    if not live:
        raise ValueError("no shard has a positive weight")
    # children of every node by the node's place in this list; the root comes first
    children: dict[str, dict[str, float]] = {"": {}}
    shards: dict[str, int] = {}
    for leaf in live:
        if leaf.joined:
            path = [f"/joined{leaf.shard}"] * LEVELS
        else:
            path = [f"/{leaf.region}", f"/{leaf.region}/{leaf.rack}", f"/{leaf.region}/{leaf.rack}/{leaf.shard}"]
        for above, node in zip(["", *path], path, strict=False):
            if above != node:
                below = children.setdefault(above, {})
                below[node] = below.get(node, 0.0) + leaf.weight
            children.setdefault(node, {})
        shards[path[-1]] = leaf.shard
    place = {node: i for i, node in enumerate(children)}
    options = F.array(
        *(
            F.array(
                *(
                    F.struct(F.lit(place[x]).alias("node"), F.lit(x).alias("name"), F.lit(w).alias("weight"))
                    for x, w in (below or {node: 1.0}).items()
                )
            )
            for node, below in children.items()
        )
    )

    def draw(child: Column) -> Column:
        # ln(u) / weight for a hashed u in (0, 1): the highest wins in proportion to weight
        u = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
        return F.struct((F.log(u) / child["weight"]).alias("draw"), child["node"].alias("node"))

    node = F.lit(0)
    for _ in range(LEVELS):
        node = F.array_max(F.transform(F.get(options, node), draw))["node"]
    return F.get(F.array(*(F.lit(shards.get(x)).cast("int") for x in children)), node)


def numbered_within(rows: DataFrame, group: str, key: str, name: str) -> DataFrame:
    """Number the rows of every group from 0 without gaps, in the order of hash bucket and key.

    Buckets are numbered apart and shifted by the counts of the buckets before them; only
    groups x SLOT_BUCKETS counts are gathered.
    """
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(SLOT_BUCKETS)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        bucketed.groupBy(group, "_bucket")
        .count()
        .select(group, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift"))
    )
    local = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(key))
    return (
        bucketed.withColumn("_local", local)
        .join(shifts, [group, "_bucket"])
        .withColumn(name, (F.col("_shift") + F.col("_local") - 1).cast("long"))
        .drop("_bucket", "_local", "_shift")
    )


def assign_shards(docs: DataFrame, tree: list[Leaf], grown: list[Leaf] | None = None) -> DataFrame:
    """Documents (doc_id, text) with their shard, slot in it, size and checksum.

    A NULL text has size 16 and the checksum of an empty text; other columns are ignored.
    Repeated rows with one doc_id share a shard and get slots of their own. An empty table
    gives an empty result. With `grown`, each row also gets its shard in that tree.
    """
    key = F.col("doc_id")
    text = F.coalesce("text", F.lit(""))
    placed = keyed_text(docs).select(
        "doc_id",
        (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(key, tree).alias("shard"),
        (shard_of(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
    )
    return numbered_within(placed, "shard", "doc_id", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """All documents over `shards` equal shards, and where each goes with one shard more."""
    tree = even_tree(shards)
    grown = with_shard(tree, "region0", "rack0")
    return assign_shards(table(spark, data_dir, "documents"), tree, grown)
