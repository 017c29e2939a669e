"""Prompt vectors from an encoder that the caller brings."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

Encoder = Callable[[list[str]], Sequence[Sequence[float]]]


def encode_prompts(prompts: DataFrame, encoder: Encoder, batch_size: int = 256) -> DataFrame:
    """One vector per prompt (id, opening_msg): id, vector.

    The encoder is called in the workers on up to `batch_size` texts, taken as stored. A wrong
    number of vectors fails the job, as vectors would land on other prompts.
    """

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), batch_size):
                part = frame.iloc[at : at + batch_size]
                vectors = encoder(part["opening_msg"].tolist())
                if len(vectors) != len(part):
                    raise ValueError(f"the encoder gave {len(vectors)} vectors for {len(part)} texts")
                yield pd.DataFrame({"id": part["id"].to_numpy(), "vector": [np.asarray(x, np.float32) for x in vectors]})

    return prompts.select("id", "opening_msg").mapInPandas(encode, "id long, vector array<float>")


def character_profile(texts: list[str]) -> list[np.ndarray]:
    """A small encoder without a model: how often code points fall into each of 16 classes (by
    remainder), as a unit vector; zeros for the empty text."""
    found = []
    for text in texts:
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        counts = np.bincount(points % 16, minlength=16)
        found.append(counts / max(np.linalg.norm(counts), 1))
    return found
