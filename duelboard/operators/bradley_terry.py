"""Bradley-Terry maximum-likelihood ratings on the Elo scale.

The likelihood depends on the matches only through pair counts, so a fit never sees match
rows: Spark reduces matches to pair counts (one row per ordered pair of models), and each
group's counts, bounded by the square of the number of models, are solved in one pandas call
by Newton's method. Many groups (categories, months, bootstrap replicates) are solved in
parallel by `groupBy(...).applyInPandas`.

Model: P(i beats j) = 1 / (1 + 10^(t_j - t_i)), draws counted as half a win for each side;
rating = 400 t + 1000, centred so ratings average 1000 within each connected component of
the "played against" graph. When a component splits into two sets where one never beat or
drew the other, no finite maximum exists and the whole component is rated NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duelboard.functions.columns import LN10, nan_to_null

DEFAULT_SCALE = 400.0
DEFAULT_START = 1000.0


def _components(m: int, ia: np.ndarray, ib: np.ndarray) -> np.ndarray:
    """Connected-component label per node of an undirected graph (union-find)."""
    parent = list(range(m))

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in zip(ia.tolist(), ib.tolist()):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    return np.array([find(i) for i in range(m)])


def _reaches_all(start: int, nodes: set[int], adj: dict[int, list[int]]) -> bool:
    seen = {start}
    stack = [start]
    while stack:
        x = stack.pop()
        for y in adj.get(x, ()):
            if y not in seen:
                seen.add(y)
                stack.append(y)
    return nodes <= seen


def _newton(m: int, ia, ib, s_ab, s_ba, tol: float = 1e-11, max_iter: int = 200):
    """Maximise sum s_ab log sig(x_a - x_b) + s_ba log sig(x_b - x_a), x_0 fixed at 0.

    Natural-log scale. Returns (x, converged).
    """
    x = np.zeros(m)
    n = s_ab + s_ba

    def loglik(v):
        d = v[ia] - v[ib]
        return float(np.sum(-s_ab * np.logaddexp(0.0, -d) - s_ba * np.logaddexp(0.0, d)))

    ll = loglik(x)
    for _ in range(max_iter):
        d = x[ia] - x[ib]
        p = 1.0 / (1.0 + np.exp(-d))
        r = s_ab - n * p
        g = np.zeros(m)
        np.add.at(g, ia, r)
        np.add.at(g, ib, -r)
        w = n * p * (1.0 - p)
        h = np.zeros((m, m))
        np.add.at(h, (ia, ia), w)
        np.add.at(h, (ib, ib), w)
        np.add.at(h, (ia, ib), -w)
        np.add.at(h, (ib, ia), -w)
        try:
            step = np.linalg.solve(h[1:, 1:], g[1:])
        except np.linalg.LinAlgError:
            step = np.linalg.lstsq(h[1:, 1:], g[1:], rcond=None)[0]
        full = np.concatenate([[0.0], step])
        t = 1.0
        while True:
            cand = x + t * full
            new_ll = loglik(cand)
            if new_ll >= ll - 1e-12 or t < 1e-8:
                break
            t *= 0.5
        x, ll = cand, new_ll
        if np.max(np.abs(t * full)) < tol:
            return x, True
    return x, False


def fit_pair_counts(
    model_a: Sequence[str],
    model_b: Sequence[str],
    a_wins: Sequence[float],
    b_wins: Sequence[float],
    draws: Sequence[float],
    scale: float = DEFAULT_SCALE,
    start: float = DEFAULT_START,
) -> pd.DataFrame:
    """Solve one group's mirrored pair counts; returns model_name, rating (NaN if no finite
    answer) and n_played (non-self matches)."""
    a = np.asarray(model_a, dtype=object)
    b = np.asarray(model_b, dtype=object)
    aw = np.asarray(a_wins, dtype=float)
    bw = np.asarray(b_wins, dtype=float)
    dr = np.asarray(draws, dtype=float)
    names = sorted(set(a.tolist()) | set(b.tolist()))
    if not names:
        return pd.DataFrame({"model_name": [], "rating": [], "n_played": []})
    index = {name: i for i, name in enumerate(names)}
    ia_all = np.array([index[x] for x in a.tolist()], dtype=np.int64)
    ib_all = np.array([index[x] for x in b.tolist()], dtype=np.int64)
    m = len(names)
    n_played = np.zeros(m)
    np.add.at(n_played, ia_all, aw + bw + dr)
    # each unordered pair once
    once = ia_all < ib_all
    ia, ib = ia_all[once], ib_all[once]
    s_ab = aw[once] + dr[once] / 2.0
    s_ba = bw[once] + dr[once] / 2.0
    comp = _components(m, ia, ib)
    ratings = np.full(m, np.nan)
    for c in np.unique(comp):
        nodes = np.flatnonzero(comp == c)
        node_set = set(nodes.tolist())
        in_c = np.isin(ia, nodes)
        ca, cb, cs_ab, cs_ba = ia[in_c], ib[in_c], s_ab[in_c], s_ba[in_c]
        fwd: dict[int, list[int]] = {}
        bwd: dict[int, list[int]] = {}
        for x, y, sxy, syx in zip(ca.tolist(), cb.tolist(), cs_ab.tolist(), cs_ba.tolist()):
            if sxy > 0:
                fwd.setdefault(x, []).append(y)
                bwd.setdefault(y, []).append(x)
            if syx > 0:
                fwd.setdefault(y, []).append(x)
                bwd.setdefault(x, []).append(y)
        root = int(nodes[0])
        if len(nodes) < 2 or not (
            _reaches_all(root, node_set, fwd) and _reaches_all(root, node_set, bwd)
        ):
            continue
        local = {int(g): i for i, g in enumerate(nodes.tolist())}
        la = np.array([local[x] for x in ca.tolist()], dtype=np.int64)
        lb = np.array([local[x] for x in cb.tolist()], dtype=np.int64)
        x, converged = _newton(len(nodes), la, lb, cs_ab, cs_ba)
        if not converged:
            raise RuntimeError(f"the rating fit of {len(nodes)} models did not converge")
        t = x / LN10
        ratings[nodes] = scale * (t - t.mean()) + start
    return pd.DataFrame(
        {"model_name": names, "rating": ratings, "n_played": n_played.astype(np.int64)}
    )


def _schema(pair_counts: DataFrame, by: Sequence[str]) -> T.StructType:
    return T.StructType(
        [T.StructField(c, pair_counts.schema[c].dataType) for c in by]
        + [
            T.StructField("model_name", T.StringType()),
            T.StructField("rating", T.DoubleType()),
            T.StructField("n_played", T.LongType()),
        ]
    )


def bt_ratings(
    pair_counts: DataFrame,
    by: Sequence[str] = (),
    scale: float = DEFAULT_SCALE,
    start: float = DEFAULT_START,
) -> DataFrame:
    """Bradley-Terry ratings per group of `by` from mirrored pair counts.

    Each group's input is its pair-count rows (at most models x models), so groups are
    bounded by the number of models, not by the number of matches.
    """
    by = list(by)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = fit_pair_counts(
            pdf["model_a"], pdf["model_b"], pdf["a_wins"], pdf["b_wins"], pdf["draws"], scale, start
        )
        for c in by:
            out[c] = pdf[c].iloc[0]
        return out[by + ["model_name", "rating", "n_played"]]

    cols = by + ["model_a", "model_b", "a_wins", "b_wins", "draws"]
    if by:
        grouped = pair_counts.select(*cols).groupBy(*by)
    else:
        grouped = pair_counts.select(*cols, F.lit(0).alias("_all")).groupBy("_all")
    fitted = grouped.applyInPandas(solve, _schema(pair_counts, by))
    return fitted.withColumn("rating", nan_to_null("rating"))


def bt_training_rows(pair_counts: DataFrame) -> DataFrame:
    """Two weighted logistic rows per ordered pair: label 1 weighs 2 a_wins + draws, label 0
    weighs 2 b_wins + draws; features +ln 10 for model_a and -ln 10 for model_b.

    Model indexes are positions in the sorted list of distinct models, numbered by a window
    over the per-model table.
    """
    names = (
        pair_counts.select(F.col("model_a").alias("model_name"))
        .union(pair_counts.select(F.col("model_b").alias("model_name")))
        .distinct()
    )
    index = names.select(
        "model_name",
        (F.row_number().over(Window.orderBy("model_name")) - 1).cast("int").alias("model_index"),
    )
    rows = pair_counts.select(
        "model_a",
        "model_b",
        F.inline(
            F.array(
                F.struct(
                    F.lit(1).alias("label"),
                    (F.lit(2) * F.col("a_wins") + F.col("draws")).cast("double").alias("weight"),
                ),
                F.struct(
                    F.lit(0).alias("label"),
                    (F.lit(2) * F.col("b_wins") + F.col("draws")).cast("double").alias("weight"),
                ),
            )
        ),
    )
    ia = index.select(F.col("model_name").alias("model_a"), F.col("model_index").alias("model_index_a"))
    ib = index.select(F.col("model_name").alias("model_b"), F.col("model_index").alias("model_index_b"))
    return rows.join(ia, "model_a").join(ib, "model_b").select(
        "model_a",
        "model_b",
        "label",
        "weight",
        F.lit(LN10).alias("feature_a"),
        F.lit(-LN10).alias("feature_b"),
        "model_index_a",
        "model_index_b",
    )
