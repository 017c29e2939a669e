"""Byte probabilities by context-tree weighting.

The next byte is taken bit by bit. Under every context of zero to DEPTH bytes, the zeros and
ones seen at a bit give a Krichevsky-Trofimov estimate, and each context weighs its own
estimate against that of the longer contexts below it by how well either would have told what
was learned. Counts alone decide the weights, so the tree can be built from summed counts.

A key is a context and the byte after it in one integer: the byte before the next one stands
highest, so the contexts that end alike, which share a part of the tree, are neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH = 5
# Keys with the same last bytes are weighed together; shorter contexts follow from their sums.
STEM = 2
_LOG2 = np.log(2.0)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for x > 0: a Stirling series from x + 8 on."""
    y = x + 8.0
    steps = np.prod([x + i for i in range(8)], axis=0)
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - np.log(steps)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of one sequence with so many zeros and ones, its odds learned on the way."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def weigh(zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of what was learned at nodes, from their own estimates and the summed
    log probabilities of the longer contexts; and the part that their own estimate has in it."""
    own = log_estimate(zeros, ones) - _LOG2
    whole = np.logaddexp(own, longer - _LOG2)
    return whole, np.exp(own - whole)


@dataclass
class StemNodes:
    """The nodes of contexts of STEM bytes: the context's last byte, the place in the tree of
    the next byte's bits (1 for the first bit), both counts and the log probability."""

    last: np.ndarray
    place: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    whole: np.ndarray


def weigh_stems(keys: np.ndarray, counts: np.ndarray) -> tuple[StemNodes, np.ndarray]:
    """For sorted distinct keys of whole stems: the nodes of the stems, and per bit and key the
    probability that the bit is one, by the contexts of STEM bytes and more.

    A key may have the count 0: what was never seen has even odds.
    """
    levels = []
    for depth in range(DEPTH, STEM - 1, -1):
        unread = np.uint64(8 * (DEPTH - depth) + 8)
        levels.append(np.unique(((keys >> unread) << np.uint64(8)) | (keys & np.uint64(255)), return_inverse=True))
    parts, chances = [], np.empty((8, len(keys)))
    for bit in range(8):
        one = ((keys >> np.uint64(7 - bit)) & np.uint64(1)).astype(float) * counts
        chance = whole = member = None
        for distinct, place in levels:
            nodes = distinct >> np.uint64(8 - bit)
            new = np.ones(len(nodes), bool)
            new[1:] = nodes[1:] != nodes[:-1]
            node = (np.cumsum(new) - 1)[place]
            size = int(new.sum())
            ones = np.bincount(node, one, size)
            zeros = np.bincount(node, counts, size) - ones
            estimate = ((ones + 0.5) / (ones + zeros + 1))[node]
            if chance is None:
                whole, chance = log_estimate(zeros, ones), estimate
            else:
                whole, share = weigh(zeros, ones, np.bincount(node[member], whole, size))
                chance = chance + share[node] * (estimate - chance)
            member = np.empty(size, np.int64)
            member[node] = np.arange(len(keys))
        chances[bit] = chance
        stems = nodes[new]
        below = np.uint64((1 << bit) - 1)
        last = stems >> np.uint64(bit + 8 * (STEM - 1))
        parts.append((last, (stems & below) + np.uint64(1 << bit), zeros, ones, whole))
    return StemNodes(*(np.concatenate(x) for x in zip(*parts, strict=True))), chances


class ShortContexts:
    """What contexts shorter than a stem say: a share of their own and the rest for the stem."""

    def __init__(self, last: np.ndarray, place: np.ndarray, zeros: np.ndarray, ones: np.ndarray, whole: np.ndarray):
        """From the sums of the stems' nodes per last byte and place."""
        tables = np.zeros((3, 256, 256))
        tables[:, last.astype(np.int64), place.astype(np.int64)] = zeros, ones, whole
        one_byte, share = weigh(*tables)
        zeros, ones = tables[:2].sum(axis=1)
        _, none = weigh(zeros, ones, one_byte.sum(axis=0))
        estimate = (tables[1] + 0.5) / (tables[0] + tables[1] + 1)
        self.own = none * (ones + 0.5) / (zeros + ones + 1) + (1 - none) * share * estimate
        self.rest = (1 - none) * (1 - share)

    def log_chances(self, keys: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """The log10 probability of each key's byte after its context."""
        last = (keys >> np.uint64(8 * DEPTH)).astype(np.int64)
        byte = (keys & np.uint64(255)).astype(np.int64)
        out = np.zeros(len(keys))
        for bit in range(8):
            place = (byte >> (8 - bit)) + (1 << bit)
            one = self.own[last, place] + self.rest[last, place] * chances[bit]
            out += np.log10(np.where((byte >> (7 - bit)) & 1, one, 1 - one))
        return out
