"""Model ratings together with what else decides a match: answer length, or feedback flags.

Each match is explained by the two models' strengths and by effects that are the same for all
models. Spark sums the likelihood's slopes and curvatures per model pair in every step, so only a
table of model pairs reaches the driver, however many matches there are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duelboard.functions.columns import is_true
from duelboard.session import cut_lineage

MAX_STEPS = 100
POINTS = 400 / math.log(10)


def _usable(tokens: str) -> Column:
    return (F.col(tokens) > 0) & (F.col(tokens) < float("inf"))


def fit_effects(rows: DataFrame, effects: Sequence[str]) -> tuple[dict[str, float], dict[str, int], np.ndarray]:
    """Each model's strength and matches, and the size of each effect.

    Rows (model_a, model_b, s, n and a column for each effect) stand for n matches in which
    model_a won the part s and leads by that much in each effect. Strengths and effects have a
    standard normal prior, so there is always exactly one finite answer.
    """
    spark = rows.sparkSession
    pairs = rows.groupBy("model_a", "model_b").agg(F.sum("n")).toPandas()
    names = sorted({*pairs["model_a"], *pairs["model_b"]})
    place = {name: i for i, name in enumerate(names)}
    size, more = len(names), len(effects)
    both = [(i, j) for i in range(more) for j in range(i, more)]
    found = np.zeros(size + more)  # strengths, then effects
    for _ in range(MAX_STEPS if names else 0):
        leads = [(x, y, float(found[place[x]] - found[place[y]])) for x, y in zip(pairs["model_a"], pairs["model_b"], strict=True)]
        lead = spark.createDataFrame(leads, "model_a string, model_b string, lead double")
        ahead = sum((float(found[size + i]) * F.col(x) for i, x in enumerate(effects)), F.col("lead"))
        p = 1 / (1 + F.exp(-ahead))
        sums = (
            rows.join(lead, ["model_a", "model_b"])
            .select("model_a", "model_b", *effects, (F.col("n") * (F.col("s") - p)).alias("g"), (F.col("n") * p * (1 - p)).alias("h"))
            .groupBy("model_a", "model_b")
            .agg(
                F.sum("g"), F.sum("h"),
                *(F.sum(F.col("g") * F.col(x)) for x in effects),
                *(F.sum(F.col("h") * F.col(x)) for x in effects),
                *(F.sum(F.col("h") * F.col(effects[i]) * F.col(effects[j])) for i, j in both),
            )
            .toPandas()
        )
        slope, curve = -found, np.eye(size + more)
        for x, y, g, h, *rest in sums.itertuples(index=False, name=None):
            i, j = place[x], place[y]
            slope[[i, j]] += [g, -g]
            curve[np.ix_([i, j], [i, j])] += [[h, -h], [-h, h]]
            slope[size:] += rest[:more]
            across = np.array(rest[more : 2 * more])
            curve[i, size:] += across
            curve[j, size:] -= across
            for (k, m), value in zip(both, rest[2 * more :], strict=True):
                curve[size + k, size + m] += value
        curve[size:, :size] = curve[:size, size:].T
        curve[size:, size:] = np.triu(curve[size:, size:]) + np.triu(curve[size:, size:], 1).T
        step = np.linalg.solve(curve, slope)
        found = found + step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    else:
        if names:
            raise RuntimeError(f"the ratings did not settle in {MAX_STEPS} steps")
    played = dict.fromkeys(names, 0)
    for x, y, n in pairs.itertuples(index=False):
        played[x] += int(n)
        played[y] += int(n)
    return dict(zip(names, found[:size].tolist(), strict=True)), played, found[size:]


def length_adjusted_ratings(matches: DataFrame) -> DataFrame:
    """Per model its rating at equal answer length, the points that twice the length is worth
    (length_effect, the same in every row) and its matches.

    Takes matches between two different models with known answer lengths.
    """
    a, b = "total_conv_a_output_tokens", "total_conv_b_output_tokens"
    rows = cut_lineage(
        matches.where((F.col("model_a") != F.col("model_b")) & _usable(a) & _usable(b)).select(
            "model_a", "model_b", (F.col("score") / 2).alias("s"), F.log2(F.col(a) / F.col(b)).alias("x"), F.lit(1).alias("n")
        )
    )
    strengths, played, effects = fit_effects(rows, ["x"])
    out = [(name, 1000 + POINTS * t, float(POINTS * effects[0]), played[name]) for name, t in strengths.items()]
    return matches.sparkSession.createDataFrame(out, "model_name string, rating double, length_effect double, n_played long")


def flag_effects(matches: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Per feedback flag, the matches in which only one side has it (n_one_sided) and the rating
    points that having it alone is worth, at equal strength of the models (effect).

    Takes matches between two different models with columns conv_<flag>_a and conv_<flag>_b;
    a NULL flag counts as not set. A flag that is never one-sided has effect 0.
    """
    lead = lambda x: is_true(F.col(f"conv_{x}_a")).cast("int") - is_true(F.col(f"conv_{x}_b")).cast("int")
    cells = cut_lineage(
        matches.where(F.col("model_a") != F.col("model_b"))
        .select("model_a", "model_b", (F.col("score") / 2).alias("s"), *(lead(x).alias(x) for x in flags))
        .groupBy("model_a", "model_b", "s", *flags)
        .agg(F.count("*").alias("n"))
    )
    _, _, effects = fit_effects(cells, flags)
    counts = cells.agg(*(F.coalesce(F.sum(F.when(F.col(x) != 0, F.col("n"))), F.lit(0)).alias(x) for x in flags)).first()
    out = [(x, int(counts[x]), float(POINTS * effect) if counts[x] else 0.0) for x, effect in zip(flags, effects, strict=True)]
    return matches.sparkSession.createDataFrame(out, "flag string, n_one_sided long, effect double")
