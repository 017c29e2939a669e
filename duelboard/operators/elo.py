"""Elo ratings as a sorted, streaming fold.

Elo is order dependent: each update needs the ratings left by the previous match. What can be
parallel is *independent replays* (one per bootstrap replicate, permutation, category or
month). The plan is therefore:

    rows.repartition(P, *group).sortWithinPartitions(*group, kind, order).mapInPandas(fold)

Spark sorts (spilling to disk as needed); the fold walks the Arrow batches of a partition in
order, keeps only the ratings of the group in hand (O(models) memory) and emits a group's
final ratings as soon as the next group starts. No group is ever materialised in memory.

An ungrouped replay is one chain and therefore one task. Its matches are sorted in parallel and
packed into runs (see `duelboard.operators.runs`), so that this task neither sorts them nor reads
more than a few bytes of each. Use Bradley-Terry when a single very large arena must be rated in
parallel.

Incremental updates seed the fold with saved ratings: state rows (kind 0) sort before the
matches (kind 1) of their group, so the same fold continues a chain from any cut point.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duelboard.functions.digests import joined_prefix_ints
from duelboard.operators import runs as R

DEFAULT_K = 40.0
DEFAULT_SCALE = 400.0
DEFAULT_START = 1000.0
MATCH_ORDER = ("ts", "conversation_pair_id", "source")


def elo_rule(k: float = DEFAULT_K, scale: float = DEFAULT_SCALE, start: float = DEFAULT_START, tiered: bool = False):
    """Build the function that plays matches in order and updates ratings and game counts.

    It takes the state (model -> [rating, games]), the models' names, and per match the numbers
    of both models among them and the score. Per match: d = clamp(r_a - r_b, -scale, scale),
    e = 1 / (1 + 10^(-d / scale)), delta = K' (score / 2 - e); A gains delta, then B loses it;
    both game counts rise. K' is K, or with `tiered` K/4 when either rating exceeds 2400 and
    else K/2 when both models have played more than 30 games.
    """

    def play(state: dict[str, list], names: Sequence[str], a: np.ndarray, b: np.ndarray, score: np.ndarray) -> None:
        own = [state.get(name, [start, 0]) for name in names]
        rating, games = [x[0] for x in own], [x[1] for x in own]
        for i, j, points in zip(a.tolist(), b.tolist(), (score / 2.0).tolist()):
            ra, rb = rating[i], rating[j]
            d = ra - rb
            if d > scale:
                d = scale
            elif d < -scale:
                d = -scale
            step = k
            if tiered:
                if ra > 2400.0 or rb > 2400.0:
                    step = k / 4.0
                elif games[i] > 30 and games[j] > 30:
                    step = k / 2.0
                games[i] += 1
                games[j] += 1
            delta = step * (points - 1.0 / (1.0 + 10.0 ** (-d / scale)))
            rating[i] += delta
            rating[j] -= delta
        if not tiered:
            games = (np.array(games) + np.bincount(a, minlength=len(own)) + np.bincount(b, minlength=len(own))).tolist()
        for name, *new in zip(names, rating, games):
            if new[1] or name in state:  # a run may name models that none of its matches has
                state[name] = new

    return play


def _final(group_cols: Sequence[str], key: tuple, state: dict[str, list]) -> pd.DataFrame:
    """The ratings of one group as rows."""
    data = {c: [value] * len(state) for c, value in zip(group_cols, key)}
    data["model_name"] = list(state)
    data["rating"] = [x[0] for x in state.values()]
    data["n_played"] = [x[1] for x in state.values()]
    return pd.DataFrame(data)


def elo_fold(group_cols: Sequence[str], play):
    """Build the per-partition fold used by mapInPandas.

    Input batches carry group columns, kind (0 = saved state, 1 = match), model_a, model_b,
    score, init_rating and init_n, sorted by group, kind and replay order.
    """

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, {}
        for pdf in batches:
            keys = list(zip(*[pdf[c].tolist() for c in group_cols]))
            cuts = [i for i in range(1, len(keys)) if keys[i] != keys[i - 1]]
            for first, last in zip([0, *cuts], [*cuts, len(keys)]):
                if first == last:
                    continue
                if keys[first] != key:
                    if state:
                        yield _final(group_cols, key, state)
                    key, state = keys[first], {}
                own = pdf.iloc[first:last]
                saved = own[own["kind"] == 0]
                for name, rating, n in zip(saved["model_a"], saved["init_rating"], saved["init_n"]):
                    state[name] = [float(rating), int(n)]
                own = own.iloc[len(saved) :]
                names, a, b = R.numbered(own["model_a"], own["model_b"])
                play(state, names, a, b, own["score"].to_numpy(dtype=np.int64))
        if state:
            yield _final(group_cols, key, state)

    return fold


def elo_run_fold(group_cols: Sequence[str], play):
    """Like `elo_fold`, over runs of matches (and rows of saved state: one model, its rating and
    games, no outcomes) in replay order."""

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, {}
        for pdf in batches:
            for row in pdf.to_dict("records"):
                own = tuple(row[c] for c in group_cols)
                if own != key:
                    if state:
                        yield _final(group_cols, key, state)
                    key, state = own, {}
                if row["n"]:
                    play(state, row["models"], *R.unpack(len(row["models"]), row["outcomes"]))
                else:
                    state[row["models"][0]] = [float(row["init_rating"]), int(row["init_n"])]
        if state:
            yield _final(group_cols, key, state)

    return fold


def _output_schema(df: DataFrame, group_cols: Sequence[str]) -> T.StructType:
    fields = [df.schema[c] for c in group_cols]
    return T.StructType(
        [T.StructField(f.name, f.dataType) for f in fields]
        + [
            T.StructField("model_name", T.StringType()),
            T.StructField("rating", T.DoubleType()),
            T.StructField("n_played", T.LongType()),
        ]
    )


def elo_ratings(
    matches: DataFrame,
    by: Sequence[str] = (),
    order: Sequence[str | Column] = MATCH_ORDER,
    initial: DataFrame | None = None,
    k: float = DEFAULT_K,
    scale: float = DEFAULT_SCALE,
    start: float = DEFAULT_START,
    tiered: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """Replay matches in `order` within each group of `by`, from fresh or saved ratings.

    `initial` holds saved state rows (by..., model_name, rating, n_played); models absent from
    it start at `start` with no games. Returns (by..., model_name, rating, n_played) for
    every model in the state or the matches of its group.
    """
    by = list(by)
    play = elo_rule(k, scale, start, tiered)
    if not by:
        return _one_chain(matches, order, initial).mapInPandas(elo_run_fold([], play), _output_schema(matches, []))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ord_struct = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order_cols)])
    rows = matches.select(
        *by,
        F.lit(1).alias("kind"),
        ord_struct.alias("ord"),
        F.col("model_a"),
        F.col("model_b"),
        F.col("score").cast("int").alias("score"),
        F.lit(None).cast("double").alias("init_rating"),
        F.lit(None).cast("long").alias("init_n"),
    )
    if initial is not None:
        seeds = initial.select(
            *by,
            F.lit(0).alias("kind"),
            F.lit(None).cast(rows.schema["ord"].dataType).alias("ord"),
            F.col("model_name").alias("model_a"),
            F.lit(None).cast("string").alias("model_b"),
            F.lit(None).cast("int").alias("score"),
            F.col("rating").cast("double").alias("init_rating"),
            F.col("n_played").cast("long").alias("init_n"),
        )
        rows = rows.unionByName(seeds)
    n = num_partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartition(n, *by).sortWithinPartitions(*by, "kind", "ord").drop("ord")
    return ordered.mapInPandas(elo_fold(by, play), _output_schema(matches, by))


def _one_chain(matches: DataFrame, order: Sequence[str | Column], initial: DataFrame | None) -> DataFrame:
    """All matches as runs in one partition, in order, after the rows of saved state."""
    runs = R.pack_matches(matches, order).select(
        "*", F.lit(None).cast("double").alias("init_rating"), F.lit(None).cast("long").alias("init_n")
    )
    if initial is not None:
        saved = initial.select(
            F.lit(-1).alias("part"),
            F.lit(0).alias("run"),
            F.lit(0).alias("n"),
            F.array("model_name").alias("models"),
            F.lit(b"").alias("outcomes"),
            F.col("rating").cast("double").alias("init_rating"),
            F.col("n_played").cast("long").alias("init_n"),
        )
        runs = runs.unionByName(saved)
    return runs.repartition(1).sortWithinPartitions("part", "run")


def elo_from_runs(runs: DataFrame, by: Sequence[str], **rule) -> DataFrame:
    """Elo of each group whose runs lie together in one partition, in replay order."""
    return runs.mapInPandas(elo_run_fold(by, elo_rule(**rule)), _output_schema(runs, by))


def _shuffle_keys(permutations: int):
    """Give every run once per permutation, with the sort key of each of its matches."""

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.to_dict("records"):
                ids = row.pop("carried")
                for perm in range(permutations):
                    yield pd.DataFrame([row | {"perm": perm, "keys": joined_prefix_ints(f"{perm}:", ids).tobytes()}])

    return keyed


def elo_shuffle_mean(
    matches: DataFrame, permutations: int = 100, k: float = DEFAULT_K, start: float = DEFAULT_START
) -> DataFrame:
    """Mean final Elo rating over seeded random orderings of the matches.

    Permutation s orders matches by md5-prefix(s || ':' || pair id), ties by pair id. Each
    permutation is an independent replay, so the permutations run in parallel. They are sorted as
    runs in pair-id order with a key of four bytes per match.
    """
    # runs are small but make much work, so their tasks are not to be joined by size
    parts = int(matches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = R.pack_matches(matches, ["conversation_pair_id"], carry="conversation_pair_id")
    runs = packed.repartition(parts, "part", "run")
    copies = runs.mapInPandas(_shuffle_keys(permutations), f"{R.RUNS}, perm int, keys binary")

    def shuffled(perm: int, n: int, keys: np.ndarray) -> Iterator[np.ndarray]:
        order = np.argsort(keys, kind="stable")
        yield from (order[at : at + R.LONG_RUN] for at in range(0, n, R.LONG_RUN))

    ratings = elo_from_runs(R.rearrange(copies, "perm", shuffled), ["perm"], k=k, start=start)
    return ratings.groupBy("model_name").agg(
        F.avg("rating").alias("mean_rating"), F.max("n_played").alias("n_played")
    )


def rating_standings(ratings: DataFrame, model: str | None = None) -> DataFrame:
    """Models best first: position (1..N, ties by name), rating and games played.

    The window runs over the per-model rating table, one row per model.
    """
    w = Window.orderBy(F.desc("rating"), F.asc("model_name"))
    out = ratings.select(
        F.row_number().over(w).alias("position"), "model_name", "rating", "n_played"
    )
    if model is not None:
        out = out.where(F.col("model_name") == F.lit(model))
    return out
