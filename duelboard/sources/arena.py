"""Readers for the arena logs: declared schemas, required-column checks, pair enrichment."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duelboard.functions.columns import nan_to_null
from duelboard.sources import schemas

# Columns a table may lack without failing the read; they are then NULL.
_OPTIONAL = {
    "arena_reactions": {"comment"},
    "arena_pairs": {"conv_turns", "created_at"},
    "arena_votes": {"opening_msg"},
}

TABLE_SCHEMAS = {
    "arena_pairs": schemas.PAIRS,
    "arena_votes": schemas.VOTES,
    "arena_reactions": schemas.REACTIONS,
    "model_catalog": schemas.CATALOG,
    "category_vocab": schemas.CATEGORY_VOCAB,
}


class SchemaMismatch(ValueError):
    """A source lacks a required column or stores it with another type."""


def check_columns(found: T.StructType, declared: T.StructType, table: str) -> None:
    """Fail if a required column of `declared` is missing from `found` or has another type."""
    have = {f.name: f.dataType for f in found.fields}
    optional = _OPTIONAL.get(table, set())
    problems = []
    for field in declared.fields:
        if field.name not in have:
            if field.name not in optional:
                problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet table with its declared schema after checking the file's own schema.

    Reading the footer schema is cheap (no data scan); the declared schema then fixes column
    order and types, so downstream plans never depend on inference.
    """
    declared = TABLE_SCHEMAS[table]
    check_columns(spark.read.parquet(path).schema, declared, table)
    return spark.read.schema(declared).parquet(path)


@dataclass
class ArenaTables:
    """The five arena tables of one dataset folder, `<data_dir>/<table>.parquet`."""

    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        return f"{self.data_dir.rstrip('/')}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        return read_declared(self.spark, self.path(table), table)

    def pairs(self) -> DataFrame:
        return self.table("arena_pairs")

    def votes(self) -> DataFrame:
        return self.table("arena_votes")

    def reactions(self) -> DataFrame:
        return self.table("arena_reactions")

    def catalog(self) -> DataFrame:
        return self.table("model_catalog")

    def vocab(self) -> DataFrame:
        return self.table("category_vocab")


def pair_attributes(pairs: DataFrame, with_models: bool = False) -> DataFrame:
    """The seven pair attributes keyed by pair id, NaN energy and token values as NULL.

    With `with_models`, the pair's model_a_name and model_b_name come along.
    """
    cols = [F.col("conversation_pair_id")]
    if with_models:
        cols += [F.col("model_a_name"), F.col("model_b_name")]
    for name in schemas.PAIR_ATTRIBUTES:
        if name in schemas.NAN_AS_NULL_ATTRIBUTES:
            cols.append(nan_to_null(name).alias(name))
        else:
            cols.append(F.col(name))
    return pairs.select(*cols)


def load_enriched(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """Attach the pair attributes to each vote or reaction row; rows of unknown pairs drop out.

    An inner equi-join on the pair id. `pairs` holds one row per id, so the join never
    multiplies rows; both sides are shuffled by pair id (or the small side broadcast when
    Spark's size check allows), and adaptive execution splits a skewed pair id.
    """
    return events.join(pair_attributes(pairs), "conversation_pair_id", "inner").select(
        *events.columns, *schemas.PAIR_ATTRIBUTES
    )
