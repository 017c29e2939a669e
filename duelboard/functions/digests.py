"""MD5 prefixes of many short texts at once, for seeded draws inside tasks."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

import numpy as np

_SHIFTS = ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21))
_SINES = [int(2**32 * abs(math.sin(i + 1))) for i in range(64)]
_START = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
# Texts hashed together, so that the intermediate columns stay in the processor's cache.
_TOGETHER = 1 << 14
# The longest text that fits MD5's first block.
LONGEST = 55


def md5_prefix_ints(texts: np.ndarray) -> np.ndarray:
    """The integers of the first 8 hex digits of the MD5 of texts of one length, at most `LONGEST`
    bytes: one text per row of a byte matrix. Same values as `columns.md5_prefix_int`."""
    size = texts.shape[1]
    out = np.empty(len(texts), np.uint32)
    for at in range(0, len(texts), _TOGETHER):
        own = texts[at : at + _TOGETHER]
        block = np.zeros((len(own), (size // 4 + 1) * 4), np.uint8)
        block[:, :size] = own
        block[:, size] = 0x80
        words = [np.ascontiguousarray(x) for x in block.view("<u4").T]
        words += [0] * (14 - len(words)) + [size * 8, 0]
        out[at : at + len(own)] = _first_word(words, len(own)).byteswap()
    return out


def _first_word(words: list, n: int) -> np.ndarray:
    """The first word of the MD5 of n one-block messages, given as 16 words (columns or numbers)."""
    a, b, c, d = (np.full(n, x, np.uint32) for x in _START)
    for i in range(64):
        turn = i // 16
        if turn == 0:
            mixed, word = d ^ (b & (c ^ d)), words[i]
        elif turn == 1:
            mixed, word = c ^ (d & (b ^ c)), words[(5 * i + 1) % 16]
        elif turn == 2:
            mixed, word = b ^ c ^ d, words[(3 * i + 5) % 16]
        else:
            mixed, word = c ^ (b | ~d), words[7 * i % 16]
        mixed += a
        if isinstance(word, int):
            mixed += np.uint32((word + _SINES[i]) % 2**32)
        else:
            mixed += word
            mixed += np.uint32(_SINES[i])
        shift = _SHIFTS[turn][i % 4]
        turned = mixed << np.uint32(shift)
        turned |= mixed >> np.uint32(32 - shift)
        turned += b
        a, b, c, d = d, turned, b, c
    return a + np.uint32(_START[0])


def numbered_prefix_ints(prefix: str, first: int, last: int) -> np.ndarray:
    """`md5_prefix_ints` of the prefix followed by each number from `first` to `last` - 1."""
    parts, head = [], np.frombuffer(prefix.encode(), np.uint8)
    while first < last:
        digits = len(str(first))
        stop = min(last, 10**digits)
        texts = np.empty((stop - first, len(head) + digits), np.uint8)
        texts[:, : len(head)] = head
        left = np.arange(first, stop, dtype=np.min_scalar_type(stop))
        for place in range(digits):
            left, digit = np.divmod(left, 10)
            texts[:, -1 - place] = digit + 48
        parts.append(md5_prefix_ints(texts))
        first = stop
    return np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def joined_prefix_ints(prefix: str, texts: Sequence[str]) -> np.ndarray:
    """The integers of the first 8 hex digits of the MD5 of the prefix followed by each text."""
    coded = np.array([f"{prefix}{x}".encode() for x in texts], dtype=object)
    sizes = np.array([len(x) for x in coded], dtype=np.int64)
    out = np.empty(len(coded), np.uint32)
    for size in np.unique(sizes):
        own = sizes == size
        if size <= LONGEST:
            out[own] = md5_prefix_ints(np.frombuffer(b"".join(coded[own]), np.uint8).reshape(own.sum(), size))
        else:
            out[own] = [int.from_bytes(hashlib.md5(x).digest()[:4], "big") for x in coded[own]]
    return out
