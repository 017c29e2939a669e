"""Matches in replay order, packed into runs of a few bytes a match.

A replay needs nothing of a match but its two models and its score. A run holds up to `RUN`
consecutive matches: the distinct models' names once, and one small number per match for the two
models and the score. That takes two bytes a match up to 147 models, so even a very long chain of
matches is cheap to shuffle, to store and to read in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame

RUN = 10_000
# Matches per run where runs are made from other runs.
LONG_RUN = 1 << 16
# Place of the run in the order (part, then run), its number of matches, models and outcomes.
RUNS = "part int, run int, n int, models array<string>, outcomes binary"


def numbered(model_a: Sequence, model_b: Sequence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct models, and the number of each match's two models among them."""
    both = np.concatenate([np.asarray(model_a, dtype=object), np.asarray(model_b, dtype=object)])
    numbers, names = pd.factorize(both, use_na_sentinel=False)
    return names, numbers[: len(model_a)], numbers[len(model_a) :]


def pack(n_models: int, a: np.ndarray, b: np.ndarray, score: np.ndarray) -> np.ndarray:
    """One number per outcome, in the smallest type that holds all outcomes of so many models."""
    return ((a * n_models + b) * 3 + score).astype(np.min_scalar_type(3 * n_models**2))


def unpack(n_models: int, outcomes: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both models' numbers and the score of every match of a run."""
    pairs, score = np.divmod(np.frombuffer(outcomes, np.min_scalar_type(3 * n_models**2)).astype(np.int64), 3)
    return *np.divmod(pairs, n_models), score


def pack_matches(matches: DataFrame, order: Sequence[str | Column], carry: str | None = None) -> DataFrame:
    """The matches (model_a, model_b, score 0 to 2) in `order`, a unique key, as runs.

    The rows are sorted in parallel; `part` and `run` number the runs in that order. The values
    of a text column named by `carry` come along as the array `carried`.
    """

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, run = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, len(batch), RUN):
                own = batch.iloc[at : at + RUN]
                names, a, b = numbered(own["model_a"], own["model_b"])
                outcomes = pack(len(names), a, b, own["score"].to_numpy(dtype=np.int64)).tobytes()
                row = {"part": [part], "run": [run], "n": [len(own)], "models": [names], "outcomes": [outcomes]}
                yield pd.DataFrame(row | ({"carried": [own[carry].to_numpy()]} if carry else {}))
                run += 1

    columns = ["model_a", "model_b", "score", *([carry] if carry else [])]
    schema = f"{RUNS}, carried array<string>" if carry else RUNS
    return matches.orderBy(*order).select(*columns).mapInPandas(packed, schema)


def _joined(runs: Iterator[tuple]) -> tuple[list, np.ndarray, np.ndarray]:
    """The models, outcomes and keys of many runs as those of one."""
    numbers: dict = {}
    held, keys = [], []
    for models, outcomes, key in runs:
        held.append(([numbers.setdefault(x, len(numbers)) for x in models], outcomes))
        keys.append(np.frombuffer(key, np.uint32))
    for at, (own, outcomes) in enumerate(held):
        a, b, score = unpack(len(own), outcomes)
        own = np.array(own)
        held[at] = pack(len(numbers), own[a], own[b], score)
    return list(numbers), np.concatenate(held), np.concatenate(keys)


def rearrange(copies: DataFrame, group: str, places: Callable[[int, int, np.ndarray], Iterator[np.ndarray]]) -> DataFrame:
    """Runs of each group's matches taken in another order, or drawn from them.

    `copies` holds runs, an integer column `group` and `keys` (four bytes a match, or none).
    `places` takes the group, its number of matches and their keys, and gives the wanted matches'
    places piece by piece. Each group comes out in one partition, in the new order. The task that
    makes it holds a few bytes per match of one group, instead of a row of each being sorted.
    """

    def moved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for x in batches for row in zip(x[group], x["models"], x["outcomes"], x["keys"]))
        for value, own in groupby(rows, key=lambda row: row[0]):
            models, outcomes, keys = _joined(row[1:] for row in own)
            for run, at in enumerate(places(int(value), len(outcomes), keys)):
                row = {group: value, "part": 0, "run": run, "n": len(at), "models": models, "outcomes": outcomes[at].tobytes()}
                yield pd.DataFrame([row])

    # dealt out in turn: by hash, some tasks would get several groups and others none
    parts = int(copies.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = copies.repartitionById(parts, group).sortWithinPartitions(group, "part", "run")
    return placed.select(group, "models", "outcomes", "keys").mapInPandas(moved, f"{group} int, {RUNS}")
