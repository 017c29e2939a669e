"""Shared building blocks of the jobs: table access and the standard match table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duelboard.operators import matches as M
from duelboard.session import cut_lineage, use_utc
from duelboard.sources.arena import ArenaTables, load_enriched


def tables(spark: SparkSession, data_dir: str) -> ArenaTables:
    """The arena tables of a folder; the session is switched to UTC, which every job assumes."""
    use_utc(spark)
    return ArenaTables(spark, data_dir)


def match_table(
    t: ArenaTables, include_votes: bool = True, include_reactions: bool = True
) -> DataFrame:
    """The match table of a dataset folder (votes and/or reactions)."""
    return M.all_matches(
        t.votes(), t.reactions(), t.pairs(), include_votes=include_votes, include_reactions=include_reactions
    )


def shared_match_table(
    t: ArenaTables, include_votes: bool = True, include_reactions: bool = True
) -> DataFrame:
    """The match table computed once and stored as a checkpoint in the shared folder.

    For jobs that read the match table more than once (ratings and energy, bootstrap and
    head-to-head): the raw logs are scanned and joined once, and every later read is a scan
    of the far smaller stored table.
    """
    return cut_lineage(match_table(t, include_votes, include_reactions))


def enriched_votes(t: ArenaTables) -> DataFrame:
    return load_enriched(t.votes(), t.pairs())


def known_reactions(t: ArenaTables) -> DataFrame:
    return M.known_reactions(t.reactions(), t.pairs())
