"""Adaptive context-mixing range coder for blocks of token ids.

Each id is predicted from the id before it, from the two before it, and from how often ids
occurred so far. The three predictions are mixed by how well each has done at its level of
confidence, and the mixture drives a range coder. A block is cut into lanes that are coded in
step, so that numpy codes one id of every lane at a time; all lanes share the model. Nothing
is carried from block to block, and each block holds checksums of its bytes and of its ids.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

HEADER = struct.Struct("<4sIIIIII")  # mark, ids, id range, lanes, bytes' and ids' checksum, words
MARK = b"TCM1"
LANE_IDS = 512
MOST_LANES = 4096
TOTAL_BITS = 24
PAIR_BITS = 18
LEVELS = 16
U32 = np.uint64(32)
LOW = np.uint64(0xFFFFFFFF)


class Mixture:
    """What the coder expects next in every lane; learns from what comes."""

    def __init__(self, lanes: int, ids: int):
        self.ids = ids
        self.bits = max(16, (ids - 1).bit_length() + 3)
        if self.bits > TOTAL_BITS - 4:
            raise ValueError(f"ids up to {ids} are beyond this format")
        self.counts = np.zeros(ids, np.int64)
        self.seen: list[np.ndarray] = []
        # for one and for two ids before: the id that followed last, and its confidence
        self.next = [np.zeros(ids, np.int32), np.zeros(1 << PAIR_BITS, np.int32)]
        self.sure = [np.zeros(len(x), np.int8) for x in self.next]
        self.hits = [np.full(LEVELS, 0.4), np.full(LEVELS, 0.4)]
        self.tries = [np.ones(LEVELS), np.ones(LEVELS)]
        self.last = self.older = np.zeros(lanes, np.int64)
        self.step = 0
        self._count()

    def _count(self) -> None:
        if self.seen:
            self.counts += np.bincount(np.concatenate(self.seen), minlength=self.ids)
            self.seen = []
        total = 1 << self.bits
        spare = total - self.ids
        widths = 1 + self.counts * spare // max(1, int(self.counts.sum()))
        widths[int(self.counts.argmax())] += total - int(widths.sum())
        self.edges = np.concatenate([[0], np.cumsum(widths)]).astype(np.uint64)
        self.at_slot = np.repeat(np.arange(self.ids, dtype=np.int32), widths)

    def expect(self) -> None:
        """Look up the two guesses of every lane and the room that each gets."""
        pair = (self.last * 0x9E3779B1 + self.older * 0x85EBCA6B) & 0xFFFFFFFF
        self.places = [self.last, pair >> (32 - PAIR_BITS)]
        self.guess = [x[p] for x, p in zip(self.next, self.places, strict=True)]
        self.level = [x[p] for x, p in zip(self.sure, self.places, strict=True)]
        most = (1 << TOTAL_BITS) * 15 / 16
        one, two = ((h / t)[level] for h, t, level in zip(self.hits, self.tries, self.level, strict=True))
        self.two = (two * most).astype(np.uint64)
        self.both = self.two + np.where(self.guess[0] == self.guess[1], 0, one * (most - self.two)).astype(np.uint64)
        self.rest = np.uint64(1 << TOTAL_BITS) - self.both

    def range_of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each lane's id lies in the total, and how wide."""
        bits = np.uint64(self.bits)
        start = self.both + (self.edges[ids] * self.rest >> bits)
        end = self.both + (self.edges[ids + 1] * self.rest >> bits)
        by_one, by_two = ids == self.guess[0], ids == self.guess[1]
        by_one &= self.both > self.two
        by_two &= self.two > 0
        start = np.where(by_two, np.uint64(0), np.where(by_one, self.two, start))
        end = np.where(by_two, self.two, np.where(by_one, self.both, end))
        return start, end - start

    def id_at(self, place: np.ndarray) -> np.ndarray:
        """The id whose range holds a place in the total."""
        bits = np.uint64(self.bits)
        inside = np.maximum(place, self.both) - self.both
        slot = (((inside + np.uint64(1)) << bits) - np.uint64(1)) // self.rest
        ids = np.where(place < self.both, self.guess[0], self.at_slot[np.minimum(slot, len(self.at_slot) - 1)])
        return np.where(place < self.two, self.guess[1], ids).astype(np.int64)

    def learn(self, ids: np.ndarray) -> None:
        """Take in what came in every lane."""
        for i in (0, 1):
            level, hit = self.level[i], ids == self.guess[i]
            self.hits[i] = self.hits[i] + np.bincount(level[hit], minlength=LEVELS)
            self.tries[i] = self.tries[i] + np.bincount(level, minlength=LEVELS)
            self.sure[i][self.places[i]] = np.where(hit, np.minimum(level + 1, LEVELS - 1), level // 2)
            self.next[i][self.places[i]] = np.where(hit | (level > 1), self.guess[i], ids)
        self.seen.append(ids)
        self.older, self.last = self.last, ids
        self.step += 1
        if self.step & (self.step - 1) == 0:  # the counts count from steps 1, 2, 4, 8 ... on
            self._count()


def encode_block(ids: np.ndarray) -> bytes:
    """One block of ids (below 2**17), able to be decoded on its own."""
    count = len(ids)
    lanes = min(MOST_LANES, max(1, count // LANE_IDS))
    steps = -(-count // lanes)
    most = int(ids.max()) + 1 if count else 1
    lined_up = np.zeros(lanes * steps, np.int64)
    lined_up[:count] = ids
    lined_up = np.ascontiguousarray(lined_up.reshape(lanes, steps).T)
    model = Mixture(lanes, most)
    out = np.zeros((lanes, steps + 2), np.uint32)
    used = np.zeros(lanes, np.int64)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    for now in lined_up:
        model.expect()
        start, size = model.range_of(now)
        unit = width >> np.uint64(TOTAL_BITS)
        moved = low + unit * start
        over = np.flatnonzero(moved < low)
        place = used[over] - 1
        while len(over):  # carry into the words already written
            out[over, place] += np.uint32(1)
            on = out[over, place] == 0
            over, place = over[on], place[on] - 1
        low, width = moved, unit * size
        small = np.flatnonzero(width <= LOW)
        out[small, used[small]] = low[small] >> U32
        used[small] += 1
        low[small] <<= U32
        width[small] <<= U32
        model.learn(now)
    rows = np.arange(lanes)
    out[rows, used], out[rows, used + 1] = low >> U32, low & LOW
    used += 2
    words = out[np.arange(out.shape[1]) < used[:, None]]
    body = used.astype("<u4").tobytes() + words.astype("<u4").tobytes()
    check = zlib.crc32(ids.astype("<u4").tobytes())
    return HEADER.pack(MARK, count, most, lanes, zlib.crc32(body), check, len(words)) + body


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; raises ValueError if the block is damaged."""
    mark, count, most, lanes, body_check, check, size = HEADER.unpack_from(block)
    body = block[HEADER.size :]
    if mark != MARK or zlib.crc32(body) != body_check:
        raise ValueError("the block of token ids is damaged")
    used = np.frombuffer(body, "<u4", lanes).astype(np.int64)
    words = np.concatenate([np.frombuffer(body, "<u4", size, 4 * lanes), np.zeros(1, np.uint32)]).astype(np.uint64)
    steps = -(-count // lanes)
    model = Mixture(lanes, most)
    at = np.cumsum(used) - used
    ahead = words[at] << U32 | words[at + 1]
    at += 2
    width = np.full(lanes, 2**64 - 1, np.uint64)
    out = np.zeros((steps, lanes), np.int64)
    for now in range(steps):
        model.expect()
        unit = width >> np.uint64(TOTAL_BITS)
        ids = model.id_at(np.minimum(ahead // unit, np.uint64((1 << TOTAL_BITS) - 1)))
        start, part = model.range_of(ids)
        ahead -= unit * start
        width = unit * part
        small = np.flatnonzero(width <= LOW)
        ahead[small] = ahead[small] << U32 | words[np.minimum(at[small], size)]
        at[small] += 1
        width[small] <<= U32
        model.learn(ids)
        out[now] = ids
    ids = np.ascontiguousarray(out.T).reshape(-1)[:count].astype(np.uint32)
    if zlib.crc32(ids.astype("<u4").tobytes()) != check:
        raise ValueError("the block of token ids does not match its checksum")
    return ids
