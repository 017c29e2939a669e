"""From raw feedback to matches: first-vote dedup, vote and reaction scoring, the match table.

A match scores 2 when side A wins, 1 for a draw and 0 when side B wins. Every operator here is
a projection, filter or aggregate keyed by the pair id, so each is one hash shuffle at most and
all aggregates combine map-side before the shuffle: even a pair id holding a large share of
the rows is reduced to a few values per task before it reaches its reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duelboard.functions.columns import is_true
from duelboard.sources import schemas
from duelboard.sources.arena import pair_attributes

VOTE_KEEP = ["id", "timestamp", "model_a_name", "model_b_name", "chosen_model_name", "both_equal"]


def vote_dedup(votes: DataFrame, *others: str) -> DataFrame:
    """First vote of each pair by (timestamp, id), chosen before any validity check, with
    `others` as further columns.

    Written as `min(struct(timestamp, id, ...))` rather than a row_number window: the
    aggregate runs partially on the map side, so repeated copies and busy pairs collapse
    before the shuffle and no pair's rows are ever sorted in one task.
    """
    # struct fields compare left to right: timestamp first, then id
    keep = [*VOTE_KEEP, *others]
    order_first = ["timestamp", "id"] + [c for c in keep if c not in ("timestamp", "id")]
    first = F.min(F.struct(*[F.col(c) for c in order_first])).alias("v")
    return (
        votes.groupBy("conversation_pair_id")
        .agg(first)
        .select("conversation_pair_id", *[F.col(f"v.{c}").alias(c) for c in keep])
    )


def vote_agreement(votes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per day of a pair's first vote: how often a pair got more than one vote, how often its
    usable votes disagree, and how often the first vote is unusable while a later one is not
    (such a pair yields no vote match, since the first vote is chosen before validation).

    Every figure per pair is a minimum or maximum (of the first (timestamp, id), of the ids,
    of the scores), which repeated copies of a vote do not change: no dedup shuffle is
    needed, and the aggregate combines map-side, so a pair with very many votes costs no
    more than others. Two ids differ exactly when the pair has a second vote, and the lowest
    and highest usable scores differ exactly when two usable votes disagree.
    """
    usable = F.when(F.col("model_a_name").isNotNull() & F.col("model_b_name").isNotNull(), vote_score())
    known = votes.join(pairs.select("conversation_pair_id"), "conversation_pair_id", "left_semi")
    scored = known.select("conversation_pair_id", "timestamp", "id", usable.cast("int").alias("score"))
    per_pair = scored.groupBy("conversation_pair_id").agg(
        F.min(F.struct("timestamp", "id", "score")).alias("first"),
        F.min("id").alias("lo_id"),
        F.max("id").alias("hi_id"),
        F.min("score").alias("lo"),
        F.max("score").alias("hi"),
    )
    return per_pair.groupBy(F.to_date(F.col("first.timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("lo_id") != F.col("hi_id")).alias("n_repeated"),
        F.count_if(F.col("lo") != F.col("hi")).alias("n_disagree"),
        F.count_if(F.col("first.score").isNull() & F.col("hi").isNotNull()).alias("n_first_unusable"),
    )


def _match_columns(df: DataFrame) -> DataFrame:
    return df.select(*schemas.MATCH_COLUMNS)


def vote_score() -> Column:
    """A vote's verdict as a score for side a: 1 draw, 2 a wins, 0 b wins, NULL unusable.

    both_equal true gives a draw even when a model is also chosen; otherwise the exact chosen
    name decides (no trimming or case folding). A decisive self-match therefore scores 2.
    """
    chosen = F.col("chosen_model_name")
    return (
        F.when(is_true("both_equal"), F.lit(1))
        .when(chosen == F.col("model_a_name"), F.lit(2))
        .when(chosen == F.col("model_b_name"), F.lit(0))
    )


def vote_matches(first_votes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Score each pair's first vote; votes of unknown pairs or without a usable verdict drop.

    The score follows `vote_score`; a vote missing either model name is unusable.
    """
    score = vote_score()
    scored = (
        first_votes.where(F.col("model_a_name").isNotNull() & F.col("model_b_name").isNotNull())
        .withColumn("score", score.cast("int"))
        .where(F.col("score").isNotNull())
    )
    return _match_columns(
        scored.join(pair_attributes(pairs), "conversation_pair_id", "inner").select(
            "conversation_pair_id",
            F.lit("vote").alias("source"),
            F.col("timestamp").alias("ts"),
            F.col("model_a_name").alias("model_a"),
            F.col("model_b_name").alias("model_b"),
            "score",
            *schemas.PAIR_ATTRIBUTES,
        )
    )


def known_reactions(reactions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Reactions of pairs present in the pair table, each reaction id once.

    Copies share their id, so dropDuplicates on id (a partial aggregate, shuffled by id and
    therefore free of pair skew) removes them; a left-semi join keeps known pairs.
    """
    return reactions.dropDuplicates(["id"]).join(
        pairs.select("conversation_pair_id"), "conversation_pair_id", "left_semi"
    )


def _reaction() -> Column:
    """A reaction as a struct ordered by (msg_rank, id), so min/max/sort follow message order."""
    return F.struct(F.col("msg_rank"), F.col("id"), F.col("model_pos"), F.col("liked"))


def reaction_sessions(reactions: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per pair: its models, first reaction time and reactions sorted by (msg_rank, id)."""
    sessions = (
        known_reactions(reactions, pairs)
        .where(F.col("model_pos").isNotNull())
        .groupBy("conversation_pair_id")
        .agg(
            F.min("timestamp").alias("first_ts"),
            F.count(F.lit(1)).alias("n_reactions"),
            F.array_sort(F.collect_list(_reaction())).alias("sorted"),
        )
    )
    reordered = F.transform(
        "sorted",
        lambda r: F.struct(
            r["id"].alias("id"),
            r["msg_rank"].alias("msg_rank"),
            r["model_pos"].alias("model_pos"),
            r["liked"].alias("liked"),
        ),
    )
    return sessions.join(
        pairs.select(
            "conversation_pair_id",
            F.col("model_a_name").alias("model_a"),
            F.col("model_b_name").alias("model_b"),
        ),
        "conversation_pair_id",
        "inner",
    ).select(
        "conversation_pair_id",
        "model_a",
        "model_b",
        "first_ts",
        "n_reactions",
        reordered.alias("reactions"),
    )


def _side_score(side: Column, wins: Column) -> Column:
    """Score from 'side X wins' (wins true) or 'side X loses' (wins false)."""
    return (
        F.when((side == "a") & wins, F.lit(2))
        .when((side == "a") & ~wins, F.lit(0))
        .when((side == "b") & wins, F.lit(0))
        .when((side == "b") & ~wins, F.lit(2))
    )


def reaction_outcome(n: Column, r1: Column, r2: Column) -> Column:
    """Match score from a pair's first two reactions (sorted by msg_rank, id).

    One reaction: its side wins if liked, else loses. Two: both liked, the same side wins or,
    across sides, equal rank draws and the earlier message wins; both not liked mirrors this
    with losing; one of each across sides, the liked side wins; one of each on one side, it
    wins only if the like is strictly earlier. Three or more give NULL (no match).
    """
    l1 = is_true(r1["liked"])
    l2 = is_true(r2["liked"])
    s1, s2 = r1["model_pos"], r2["model_pos"]
    same_side = s1 == s2
    same_rank = r1["msg_rank"] == r2["msg_rank"]
    two = (
        F.when(l1 & l2 & same_side, _side_score(s1, F.lit(True)))
        .when(l1 & l2 & same_rank, F.lit(1))
        .when(l1 & l2, _side_score(s1, F.lit(True)))
        .when(~l1 & ~l2 & same_side, _side_score(s1, F.lit(False)))
        .when(~l1 & ~l2 & same_rank, F.lit(1))
        .when(~l1 & ~l2, _side_score(s1, F.lit(False)))
        .when(~same_side, F.when(l1, _side_score(s1, F.lit(True))).otherwise(_side_score(s2, F.lit(True))))
        # one like and one non-like on the same side: a win only for a strictly earlier like
        .otherwise(_side_score(s1, l1 & (r1["msg_rank"] < r2["msg_rank"])))
    )
    return F.when(n == 1, _side_score(s1, l1)).when(n == 2, two).cast("int")


def reaction_matches(reactions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Score pairs with one or two reactions; pairs with three or more give no match."""
    return known_reaction_matches(known_reactions(reactions, pairs), pairs)


def known_reaction_matches(known: DataFrame, pairs: DataFrame) -> DataFrame:
    """The matches of reactions that are known to be of `pairs`, each id once.

    Only the count and the first and last reaction are needed, so the aggregate is
    count/min/max of a struct: bounded state per pair, combined map-side, instead of
    collecting every reaction of a pair into one list.
    """
    per_pair = (
        known.where(F.col("model_pos").isNotNull())
        .groupBy("conversation_pair_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("timestamp").alias("ts"),
            F.min(_reaction()).alias("r1"),
            F.max(_reaction()).alias("r2"),
        )
        .where(F.col("n") <= 2)
        .withColumn("score", reaction_outcome(F.col("n"), F.col("r1"), F.col("r2")))
        .where(F.col("score").isNotNull())
    )
    attrs = pair_attributes(pairs, with_models=True).withColumnRenamed(
        "model_a_name", "model_a"
    ).withColumnRenamed("model_b_name", "model_b")
    return _match_columns(
        per_pair.join(attrs, "conversation_pair_id", "inner")
        .where(F.col("model_a").isNotNull() & F.col("model_b").isNotNull())
        .withColumn("source", F.lit("reaction"))
    )


def all_matches(
    votes: DataFrame,
    reactions: DataFrame,
    pairs: DataFrame,
    include_votes: bool = True,
    include_reactions: bool = True,
) -> DataFrame:
    """The match table: vote matches and reaction matches, a bag union told apart by source.

    A pair with both a vote and reactions yields two matches. The replay order used by every
    order-dependent ranking is (ts, conversation_pair_id, source).
    """
    if not (include_votes or include_reactions):
        raise ValueError("at least one of include_votes and include_reactions must be true")
    parts = []
    if include_votes:
        parts.append(vote_matches(vote_dedup(votes), pairs))
    if include_reactions:
        parts.append(reaction_matches(reactions, pairs))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def check_category(vocab: DataFrame, category: str) -> None:
    """Reject a label outside the category vocabulary (a small fixed table)."""
    if vocab.where(F.col("category") == F.lit(category)).limit(1).count() == 0:
        raise ValueError(f"unknown category {category!r}: not in the category vocabulary")


def category_matches(matches: DataFrame, vocab: DataFrame, category: str) -> DataFrame:
    """Matches whose categories contain the label exactly (case, blanks and accents as stored)."""
    check_category(vocab, category)
    return matches.where(F.coalesce(F.array_contains("categories", category), F.lit(False)))


def tag_categories(rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """Each row once per distinct vocabulary label in its `categories`, as column `category`.

    The vocabulary is a fixed list of labels (it does not grow with the logs), so it is
    broadcast; labels outside it (other case, stray blanks) are dropped, and so are rows
    without a known label.
    """
    return rows.select(
        "*", F.explode(F.array_distinct(F.col("categories"))).alias("category")
    ).join(F.broadcast(vocab.select("category")), "category", "left_semi")


def match_funnel(
    votes: DataFrame, reactions: DataFrame, pairs: DataFrame, matches: DataFrame
) -> DataFrame:
    """Per source: raw rows read, distinct known pairs seen, matches kept and pairs dropped."""
    known = pairs.select("conversation_pair_id")

    def seen(rows: DataFrame, source: str) -> DataFrame:
        return (
            rows.select("conversation_pair_id")
            .distinct()
            .join(known, "conversation_pair_id", "left_semi")
            .agg(F.count(F.lit(1)).alias("pairs_seen"))
            .withColumn("source", F.lit(source))
        )

    read = votes.agg(F.count(F.lit(1)).alias("rows_read")).withColumn("source", F.lit("vote")).unionByName(
        reactions.agg(F.count(F.lit(1)).alias("rows_read")).withColumn("source", F.lit("reaction"))
    )
    kept = matches.groupBy("source").agg(F.count(F.lit(1)).alias("matches_kept"))
    seen_all = seen(votes, "vote").unionByName(seen(reactions, "reaction"))
    return (
        read.join(seen_all, "source")
        .join(kept, "source", "left")
        .select(
            "source",
            "rows_read",
            "pairs_seen",
            F.coalesce("matches_kept", F.lit(0)).cast("long").alias("matches_kept"),
            (F.col("pairs_seen") - F.coalesce("matches_kept", F.lit(0))).cast("long").alias("pairs_dropped"),
        )
    )


def side_records(matches: DataFrame, *fields: str) -> DataFrame:
    """Each match as two records, one per side, in a single scan.

    `fields` are base names such as "active_params" or "output_tokens"; the record carries
    model_name, side ('a' or 'b') and each field read from that side's column.
    """
    side_cols = {
        "active_params": ("model_a_active_params", "model_b_active_params"),
        "output_tokens": ("total_conv_a_output_tokens", "total_conv_b_output_tokens"),
        "kwh": ("total_conv_a_kwh", "total_conv_b_kwh"),
    }

    def side(model: str, tag: str, idx: int) -> Column:
        return F.struct(
            F.col(model).alias("model_name"),
            F.lit(tag).alias("side"),
            *[F.col(side_cols[f][idx]).alias(f) for f in fields],
        )

    keep = [c for c in ("conversation_pair_id", "source", "ts") if c in matches.columns]
    return matches.select(*keep, F.inline(F.array(side("model_a", "a", 0), side("model_b", "b", 1))))


def model_roster(matches: DataFrame) -> DataFrame:
    """Distinct models on either side, with appearances (a self-match counts twice)."""
    return (
        side_records(matches)
        .where(F.col("model_name").isNotNull())
        .groupBy("model_name")
        .agg(F.count(F.lit(1)).alias("n_matches"))
    )


def catalog_enrich(roster: DataFrame, catalog: DataFrame, how: str = "inner") -> DataFrame:
    """Attach display name, organization and license; uncatalogued models drop (inner join).

    The catalog is a fixed-size dimension, so it is broadcast.
    """
    return roster.select("model_name").join(
        catalog.select("model_name", "name", "organization", "license"),
        "model_name",
        how,
    )

