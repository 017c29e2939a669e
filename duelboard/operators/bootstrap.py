"""Bootstrap confidence intervals for ratings.

Two ways to draw replicates:

* `bootstrap_resample` draws exactly: replicate r, draw k takes the match numbered
  md5-prefix(seed:r:k) mod n in replay order. It needs a dense row number, built without a
  global window (see `index_in_order`), and materialises B x n rows.
  With `in_runs` it makes the same draws for replays such as the order-dependent Elo bootstrap,
  which need only models and scores: packed, in draw order, without a join or a sort of them.
* `multinomial_bt_bootstrap` resamples the *outcome cells* (model_a, model_b, score) instead
  of rows: a multinomial draw of size n over the cell frequencies has exactly the
  distribution of the counts of n rows drawn with replacement. Bradley-Terry needs only those
  counts, so a replicate costs O(cells) instead of O(n), and B = 1000 replicates are cheap.

Replicate ratings are summarised per model by `score_intervals`, `median_rank` and
`rank_intervals` (medians, nearest-rank quantiles and rank quantiles).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duelboard.functions.columns import md5_prefix_int, nan_to_null, nearest_rank_pick
from duelboard.functions.digests import numbered_prefix_ints
from duelboard.operators import runs as R
from duelboard.operators.bradley_terry import fit_pair_counts
from duelboard.operators.elo import elo_from_runs, elo_ratings
from duelboard.operators.pairwise import outcome_cells, pair_counts
from duelboard.session import cut_lineage

DEFAULT_START = 1000.0
LOW_Q = 0.025
HIGH_Q = 0.975
MATCH_ORDER = ("ts", "conversation_pair_id", "source")
DRAWN_COLUMNS = ("conversation_pair_id", "source", "model_a", "model_b", "score")


def index_in_order(df: DataFrame, order: Sequence[str], columns: Sequence[str]) -> tuple[DataFrame, int]:
    """`columns` and `row_idx`, the 0-based position of each row in `order` (a unique key), and the
    number of rows.

    A global row_number window would move every row into one task. Instead the rows are
    range-partitioned and sorted in parallel, written as a reliable checkpoint (so that
    partition contents are fixed however often they are read), counted per partition, and
    numbered as partition offset + position within the partition.
    """
    spark = df.sparkSession
    ordered = cut_lineage(df.orderBy(*order).select(*columns))
    located = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    sizes = located.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, total = [], 0
    for row in sorted(sizes, key=lambda r: r["_pid"]):
        offsets.append((int(row["_pid"]), total))
        total += int(row["_n"])
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset long")
    indexed = located.join(F.broadcast(offset_df), "_pid").select(
        *columns,
        (F.col("_offset") + (F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), 33))).alias(
            "row_idx"
        ),
    )
    return indexed, total


def bootstrap_resample(
    matches: DataFrame,
    replicates: int = 20,
    seed: int = 0,
    order: Sequence[str] = MATCH_ORDER,
    columns: Sequence[str] = DRAWN_COLUMNS,
    in_runs: bool = False,
) -> DataFrame:
    """B replicates of n draws with replacement, in draw order: one row per (replicate, draw).

    Draw k of replicate r takes match number md5-prefix(seed:r:k) mod n. The draws are
    generated by `range` in parallel and equi-joined to the numbered matches, of which only
    `columns` are stored. With `in_runs` the result holds models and scores
    only, packed into runs (see `duelboard.operators.runs`).
    """
    if in_runs:
        return _runs_of_draws(matches, replicates, seed, order)
    spark = matches.sparkSession
    indexed, n = index_in_order(matches, order, columns)
    if n == 0:
        schema = T.StructType(
            [T.StructField("replicate", T.IntegerType()), T.StructField("draw", T.LongType())]
            + [matches.schema[c] for c in columns]
        )
        return spark.createDataFrame([], schema)
    if n > 1 << 32:
        raise ValueError(f"{n} matches: the 32-bit draws reach only the first {1 << 32}")
    draws = spark.range(replicates * n).select(
        (F.col("id") / F.lit(n)).cast("long").cast("int").alias("_r0"),
        (F.col("id") % F.lit(n)).alias("draw"),
    )
    draws = draws.select(
        (F.col("_r0") + F.lit(1)).alias("replicate"),
        "draw",
    ).withColumn(
        "row_idx",
        md5_prefix_int(
            F.concat_ws(":", F.lit(str(seed)), F.col("replicate").cast("string"), F.col("draw").cast("string"))
        )
        % F.lit(n),
    )
    return draws.join(indexed.select("row_idx", *columns), "row_idx").select(
        "replicate", "draw", *columns
    )


def _runs_of_draws(matches: DataFrame, replicates: int, seed: int, order: Sequence[str]) -> DataFrame:
    """The draws of `bootstrap_resample` as runs, each replicate in one partition, in draw order.

    Every replicate gets a packed copy of the matches and picks its draws from it.
    """

    def drawn(replicate: int, n: int, keys: np.ndarray) -> Iterator[np.ndarray]:
        if n > 1 << 32:
            raise ValueError(f"{n} matches: the 32-bit draws reach only the first {1 << 32}")
        for first in range(0, n, R.LONG_RUN):
            yield numbered_prefix_ints(f"{seed}:{replicate}:", first, min(first + R.LONG_RUN, n)) % n

    packed = cut_lineage(R.pack_matches(matches, order))
    each = F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate")
    return R.rearrange(packed.select(each, "*", F.lit(b"").alias("keys")), "replicate", drawn)


def bootstrap_elo(draws: DataFrame, **elo_kwargs) -> DataFrame:
    """Elo per replicate, replayed in draw order from a fresh state; replicates in parallel.

    Takes draws as rows or, far cheaper for large logs, in runs.
    """
    if "outcomes" in draws.columns:
        return elo_from_runs(draws, ["replicate"], **elo_kwargs)
    return elo_ratings(draws, by=["replicate"], order=["draw"], **elo_kwargs)


def bootstrap_bt(draws: DataFrame) -> DataFrame:
    """Bradley-Terry per replicate from the replicate's pair counts (a repeated draw counts twice)."""
    from duelboard.operators.bradley_terry import bt_ratings

    return bt_ratings(pair_counts(draws, "replicate"), by=["replicate"]).select(
        "replicate", "model_name", "rating"
    )


def _group_seed(values: Sequence) -> int:
    return zlib.crc32(repr(tuple(values)).encode("utf-8"))


def _fit_cells(a, b, score, counts) -> pd.DataFrame:
    """Bradley-Terry fit from resampled outcome cells (self-match cells ignored)."""
    keep = (a != b) & (counts > 0)
    a, b, score, counts = a[keep], b[keep], score[keep], counts[keep]
    if len(a) == 0:
        return pd.DataFrame({"model_name": [], "rating": []})
    lo = np.where(a < b, a, b)
    hi = np.where(a < b, b, a)
    a_is_lo = a == lo
    lo_w = counts * (((score == 2) & a_is_lo) | ((score == 0) & ~a_is_lo))
    hi_w = counts * (((score == 2) & ~a_is_lo) | ((score == 0) & a_is_lo))
    dr = counts * (score == 1)
    tot = (
        pd.DataFrame({"lo": lo, "hi": hi, "lw": lo_w, "hw": hi_w, "d": dr})
        .groupby(["lo", "hi"], sort=False)
        .sum()
        .reset_index()
    )
    fit = fit_pair_counts(
        np.concatenate([tot["lo"].to_numpy(), tot["hi"].to_numpy()]),
        np.concatenate([tot["hi"].to_numpy(), tot["lo"].to_numpy()]),
        np.concatenate([tot["lw"].to_numpy(), tot["hw"].to_numpy()]),
        np.concatenate([tot["hw"].to_numpy(), tot["lw"].to_numpy()]),
        np.concatenate([tot["d"].to_numpy(), tot["d"].to_numpy()]),
    )
    return fit[["model_name", "rating"]]


def multinomial_bt_bootstrap(
    matches: DataFrame,
    replicates: int = 1000,
    seed: int = 0,
    by: Sequence[str] = (),
    tasks_per_group: int | None = None,
) -> DataFrame:
    """Bradley-Terry ratings of B bootstrap replicates per group, resampling outcome cells.

    The cells of a group (at most 3 x models^2 rows) are copied to `tasks_per_group` tasks,
    each fitting a contiguous range of replicates with its own seeded generator, so the
    result does not depend on partitioning. Returns (by..., replicate, model_name, rating),
    rating NULL where a replicate has no finite answer for the model's component.
    """
    by = list(by)
    spark = matches.sparkSession
    chunks = tasks_per_group or max(1, min(replicates, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    cells = outcome_cells(matches, *by)
    spread = cells.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("_chunk")
    )
    per_chunk = -(-replicates // chunks)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        # rows arrive in any order; the seeded draws go by position
        pdf = pdf.sort_values(["model_a", "model_b", "score"])
        chunk = int(pdf["_chunk"].iloc[0])
        key = [pdf[c].iloc[0] for c in by]
        a = pdf["model_a"].to_numpy(dtype=object)
        b = pdf["model_b"].to_numpy(dtype=object)
        score = pdf["score"].to_numpy()
        freq = pdf["n_cell"].to_numpy(dtype=np.int64)
        n = int(freq.sum())
        p = freq / n
        gseed = _group_seed(key)
        outs = []
        first = chunk * per_chunk + 1
        for r in range(first, min(first + per_chunk, replicates + 1)):
            rng = np.random.default_rng([seed, gseed, r])
            counts = rng.multinomial(n, p)
            fit = _fit_cells(a, b, score, counts)
            fit["replicate"] = r
            outs.append(fit)
        out = pd.concat(outs, ignore_index=True) if outs else pd.DataFrame()
        if out.empty:
            # typed empty columns: an untyped empty column would be float and fail the
            # conversion to a date or string group column
            empty = {c: pd.Series([], dtype=object) for c in by + ["model_name"]}
            empty["replicate"] = pd.Series([], dtype="int32")
            empty["rating"] = pd.Series([], dtype="float64")
            return pd.DataFrame(empty)[by + ["replicate", "model_name", "rating"]]
        for c, v in zip(by, key):
            out[c] = v
        return out[by + ["replicate", "model_name", "rating"]]

    schema = T.StructType(
        [T.StructField(c, matches.schema[c].dataType) for c in by]
        + [
            T.StructField("replicate", T.IntegerType()),
            T.StructField("model_name", T.StringType()),
            T.StructField("rating", T.DoubleType()),
        ]
    )
    fitted = spread.groupBy(*by, "_chunk").applyInPandas(run, schema)
    return fitted.withColumn("rating", nan_to_null("rating"))


def bootstrap_fill(
    ratings: DataFrame, replicates: int, by: Sequence[str] = (), default: float = DEFAULT_START
) -> DataFrame:
    """Complete the replicate x model grid: a model seen in any replicate of its group gets
    `default` (and filled = true) in the replicates where it has no row.

    The grid is generated from the per-model table with explode(sequence(1, B)) and
    left-joined to the ratings; a present but NULL rating stays NULL.
    """
    by = list(by)
    models = ratings.select(*by, "model_name").distinct()
    grid = models.select(*by, "model_name", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate"))
    present = ratings.select(*by, "replicate", "model_name", "rating", F.lit(True).alias("_present"))
    joined = grid.join(present, by + ["replicate", "model_name"], "left")
    return joined.select(
        *by,
        "replicate",
        "model_name",
        F.when(F.col("_present").isNull(), F.lit(default)).otherwise(F.col("rating")).alias("rating"),
        F.col("_present").isNull().alias("filled"),
    )


def score_intervals(grid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per model: median of its replicate ratings and the 2.5% / 97.5% nearest-rank quantiles.

    NULL ratings (no finite answer) are left out; a model that has no others keeps its row, with
    NULL figures. Each model's list holds at most B values.
    """
    by = list(by)
    stats = grid.groupBy(*by, "model_name").agg(
        F.median("rating").alias("median"),
        F.array_sort(F.collect_list("rating")).alias("_vals"),
    )
    n = F.size("_vals")
    return stats.select(
        *by,
        "model_name",
        "median",
        nearest_rank_pick(F.col("_vals"), n, LOW_Q).alias("p2_5"),
        nearest_rank_pick(F.col("_vals"), n, HIGH_Q).alias("p97_5"),
    )


def median_rank(intervals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Ordinal rank by descending median (rounded to 6 places), ties by model name; NULL without
    a median."""
    by = list(by)
    w = Window.partitionBy(*by).orderBy(F.desc_nulls_last(F.round("median", 6)), F.asc("model_name"))
    rank = F.when(F.col("median").isNotNull(), F.row_number().over(w))
    return intervals.select(*by, "model_name", "median", rank.alias("rank"))


def rank_intervals(grid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Median, quantiles, median rank and the 2.5% / 97.5% quantiles of per-replicate ranks.

    Ranks within a replicate order the models by rating (rounded to 6 places) descending,
    ties by name; each replicate window holds one row per model.
    """
    by = list(by)
    intervals = score_intervals(grid, by)
    ranks = median_rank(intervals, by)
    w = Window.partitionBy(*by, "replicate").orderBy(F.desc(F.round("rating", 6)), F.asc("model_name"))
    per_rep = grid.where(F.col("rating").isNotNull()).select(
        *by, "model_name", F.row_number().over(w).alias("rep_rank")
    )
    rank_q = per_rep.groupBy(*by, "model_name").agg(
        F.array_sort(F.collect_list("rep_rank")).alias("_ranks")
    )
    n = F.size("_ranks")
    rank_q = rank_q.select(
        *by,
        "model_name",
        nearest_rank_pick(F.col("_ranks"), n, LOW_Q).cast("int").alias("rank_p2_5"),
        nearest_rank_pick(F.col("_ranks"), n, HIGH_Q).cast("int").alias("rank_p97_5"),
    )
    return (
        intervals.join(ranks.select(*by, "model_name", "rank"), by + ["model_name"])
        .join(rank_q, by + ["model_name"], "left")
        .select(
            *by,
            "model_name",
            "median",
            "p2_5",
            "p97_5",
            F.col("rank").cast("int").alias("rank"),
            "rank_p2_5",
            "rank_p97_5",
        )
    )


def rating_superiority(grid: DataFrame) -> DataFrame:
    """For every two models, the share of replicates that rate the first above the second.

    Ratings are compared within each replicate, after rounding to 6 places; equal ones count
    half, and replicates without a finite rating for both are left out (NULL if none is left).
    Each pair meets once per replicate and gives both of its rows.
    """
    rated = grid.select("replicate", "model_name", F.round("rating", 6).alias("rating"))
    first, second = (rated.select("replicate", *(F.col(x).alias(f"{x}_{side}") for x in ("model_name", "rating"))) for side in "ab")
    above = F.when(F.col("rating_a") > F.col("rating_b"), 1.0).when(F.col("rating_a") == F.col("rating_b"), 0.5)
    finite = F.col("rating_a").isNotNull() & F.col("rating_b").isNotNull()
    shares = (
        first.join(second, "replicate")
        .where(F.col("model_name_a") < F.col("model_name_b"))
        .groupBy("model_name_a", "model_name_b")
        .agg(F.avg(F.when(finite, F.coalesce(above, F.lit(0.0)))).alias("p"))
    )
    a, b, p = F.col("model_name_a"), F.col("model_name_b"), F.col("p")
    rows = F.array(
        F.struct(a.alias("model_a"), b.alias("model_b"), p.alias("p_above")),
        F.struct(b.alias("model_a"), a.alias("model_b"), (1 - p).alias("p_above")),
    )
    return shares.select(F.inline(rows))
