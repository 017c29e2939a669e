"""Vectorised word hashing: 64-bit hashes of the words of many texts at once.

A word's hash is a polynomial in its bytes, read off prefix sums over the whole pass, so no
Python runs per word. Words are maximal runs of bytes other than the ASCII white space
characters (tab to carriage return, and space); A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from duelboard.llm.columns import PASS_BYTES, row_runs, utf8

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Marks that may part from a letter or digit before them, where a caller wants that.
MARKS = b"!\"#$%&()*+,-./:;=?@[]_"
_MARK, _ALNUM = np.zeros(256, bool), np.zeros(256, bool)
_MARK[list(MARKS)] = True
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_VALUES[65:91] = _VALUES[97:123]
_BASE = 0x9E3779B97F4A7C13
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < size:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(size, PASS_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0], _powers[1]


@dataclass
class WordPass:
    """The words of some adjoining rows. Rows first to last-1 end here, and row `last` goes on
    in the next pass if `open`."""

    first: int
    last: int
    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray
    open: bool = False


def _hash_pass(data: np.ndarray, bounds: np.ndarray, first: int, last: int, part: bool, more: bool = False) -> WordPass:
    if not len(data):
        none = np.zeros(0, np.int64)
        return WordPass(first, last, data, none.astype(np.uint64), none, none, np.diff(bounds), more)
    space = _SPACE[data]
    before, after = np.empty(len(data), bool), np.empty(len(data), bool)
    before[0] = after[-1] = True
    before[1:], after[:-1] = space[:-1], space[1:]
    filled = bounds[1:] > bounds[:-1]
    before[bounds[:-1][filled]] = True
    after[bounds[1:][filled] - 1] = True
    if part:
        cut = _MARK[data[1:]] & _ALNUM[data[:-1]]
        before[1:] |= cut
        after[:-1] |= cut
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after)
    powers, inverse = _power_tables(len(data))
    values = _VALUES[data] * powers[: len(data)]
    total = np.cumsum(values)
    hashes = mix((total[ends] - total[starts] + values[starts]) * inverse[starts])
    return WordPass(first, last, data, hashes, starts, ends + 1, np.diff(np.searchsorted(starts, bounds)), more)


def word_passes(column: pa.Array, part_marks: bool = False) -> Iterator[WordPass]:
    """All words of a string column in order. A text longer than one pass comes in several,
    cut at white space. With `part_marks`, marks after an ASCII letter or digit begin a word."""
    data, bounds = utf8(column)
    for first, last in row_runs(bounds):
        at, end = int(bounds[first]), int(bounds[last])
        while end - at > PASS_BYTES:
            stop = at + PASS_BYTES
            while stop < end and not _SPACE[data[stop]]:
                stop += 1
            yield _hash_pass(data[at:stop], np.array([0, stop - at]), first, first, part_marks, more=True)
            at = stop
        inner = np.maximum(bounds[first : last + 1] - at, 0)
        yield _hash_pass(data[at:end], inner, first, last, part_marks)


def hashed_words(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Every row's number and the hashes of its words in order."""
    held: list[np.ndarray] = []
    for words in word_passes(column):
        if words.open:
            held.append(words.hashes)
            continue
        at = 0
        for row, count in enumerate(words.counts.tolist(), words.first):
            own = words.hashes[at : at + count]
            at += count
            yield row, np.concatenate([*held, own]) if held else own
            held = []


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of `size` consecutive words; a shorter text gives one for all of it."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = out * np.uint64(0xD1342543DE82EF95) + words[i : len(words) - size + 1 + i]
    return mix(out + np.uint64(size))
