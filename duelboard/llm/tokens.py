"""Token ids of whole texts by a tokenizer file, encoding every distinct word once.

Text repeats its words, so each worker keeps the ids of the words it has met, by the words'
hashes, and joins them per text. This gives the tokenizer's own ids where letter case and
white space leave no trace in them; other tokenizers encode the texts as they are.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from duelboard.llm.columns import row_runs, utf8
from duelboard.llm.words import MARKS, WordPass, word_passes

# Words a worker remembers before it starts afresh (a power of two: under 150 MB).
MOST_WORDS = 1 << 21


def read_tokenizer(path: str) -> str:
    """A tokenizer file's JSON, so that workers need no folder in common with the driver."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordTable:
    """Numbers 64-bit keys in the order of their first appearance, many keys at a time."""

    def __init__(self, most: int):
        self.keys = np.zeros(2 * most, np.uint64)
        self.numbers = np.full(2 * most, -1, np.int32)
        self.size = 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number, or -1."""
        mask = np.uint64(len(self.keys) - 1)
        found = np.full(len(keys), -1, np.int32)
        left, slots = np.arange(len(keys)), keys & mask
        while len(left):
            numbers = self.numbers[slots]
            same = self.keys[slots] == keys[left]
            found[left[same]] = numbers[same]
            on = ~same & (numbers >= 0)
            left, slots = left[on], (slots[on] + np.uint64(1)) & mask
        return found

    def add(self, keys: np.ndarray) -> None:
        """Number new, distinct keys."""
        mask = np.uint64(len(self.keys) - 1)
        numbers = np.arange(self.size, self.size + len(keys), dtype=np.int32)
        self.size += len(keys)
        left, slots = np.arange(len(keys)), keys & mask
        while len(left):
            free = self.numbers[slots] < 0
            self.numbers[slots[free]] = numbers[left[free]]  # of keys with one slot, the last stays
            self.keys[slots[free]] = keys[left[free]]
            on = self.numbers[slots] != numbers[left]
            left, slots = left[on], (slots[on] + np.uint64(1)) & mask


class Encoder:
    """Encodes texts to id arrays; remembers words between calls."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        probe = ["ab", "b", "1", "c.", "(d"]
        apart = [i for word in probe for i in self.encode(word)]
        self.by_word = all(
            self.encode(x) == apart for x in (" ".join(probe), " \n " + "\r\t".join(probe).upper() + "  ")
        )
        marks = MARKS.decode()
        added = "".join(x.content for x in self.tokenizer.get_added_tokens_decoder().values())
        self.part_marks = not set(marks) & set(added) and all(
            self.encode(f"{word}{marks}") == self.encode(word) + self.encode(marks) for word in ("a", "7")
        )
        self._forget()

    def encode(self, text: str) -> list[int]:
        """The tokenizer's ids of one text."""
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.table = WordTable(MOST_WORDS)
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(MOST_WORDS + 1, np.int64)  # of each word's ids, and the end of the last

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        # words of ASCII letters share calls: their ids are told apart by where they start
        sizes = np.zeros(len(words), np.int64)
        plain = np.fromiter(map(str.isascii, words), bool, len(words))
        alone = [words[i] for i in np.flatnonzero(~plain)]
        rest = [x.ids for x in self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)]
        sizes[~plain] = list(map(len, rest))
        joined = [words[i] for i in np.flatnonzero(plain)]
        shared = []
        counts = np.zeros(len(joined), np.int64)
        for at in range(0, len(joined), 256):
            part = joined[at : at + 256]
            encoded = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            begins = np.cumsum([0, *(len(w) + 1 for w in part[:-1])])
            places = np.fromiter((x[0] for x in encoded.offsets), np.int64, len(encoded.offsets))
            counts[at : at + 256] = np.bincount(np.searchsorted(begins, places, "right") - 1, minlength=len(part))
            shared += encoded.ids
        sizes[plain] = counts
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        new = np.array(shared + [i for x in rest for i in x], np.uint32)
        first, last = self.table.size, self.table.size + len(words)
        used = int(self.starts[first])
        if used + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(new), len(self.ids)), np.uint32)])
        self.ids[used : used + len(new)] = new
        self.starts[first + 1 : last + 1] = used + np.cumsum(sizes[order])
        self.table.add(keys[order])

    def join(self, words: WordPass) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words of a pass, and how many each row has."""
        if self.table.size + len(words.hashes) > MOST_WORDS:
            self._forget()
        numbers = self.table.find(words.hashes)
        unknown = np.flatnonzero(numbers < 0)
        if len(unknown):
            keys, first = np.unique(words.hashes[unknown], return_index=True)
            data, first = words.data.tobytes(), unknown[first]
            spans = zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)
            self._learn(keys, [data[a:b].decode("utf-8", "replace") for a, b in spans])
            numbers[unknown] = self.table.find(words.hashes[unknown])
        starts = self.starts[numbers]
        sizes = self.starts[numbers + 1] - starts
        before = np.zeros(len(numbers) + 1, np.int64)
        np.cumsum(sizes, out=before[1:])
        ids = self.ids[np.repeat(starts - before[:-1], sizes) + np.arange(before[-1])]
        return ids, np.diff(before[np.concatenate([[0], np.cumsum(words.counts)])])


_encoders: dict[int, Encoder] = {}


def encoder(tokenizer_json: str) -> Encoder:
    """This worker's encoder for a tokenizer, kept from task to task."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks fill the cores
        _encoders.clear()
        _encoders[key] = Encoder(tokenizer_json)
    return _encoders[key]


def encoded_rows(column: pa.Array, encode: Encoder, end_id: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each row's number and its ids with the end id; a NULL text counts as empty."""
    if not encode.by_word:
        column = pc.fill_null(column, "")
        for first, last in row_runs(utf8(column)[1]):
            for row, text in enumerate(column.slice(first, last - first).to_pylist(), first):
                yield row, np.array([*encode.encode(text), end_id], np.uint32)
        return
    held: list[np.ndarray] = []
    for words in word_passes(column, encode.part_marks):
        ids, sizes = encode.join(words)
        if words.open:
            held.append(ids)
            continue
        at = 0
        for row, size in enumerate(sizes.tolist(), words.first):
            yield row, np.concatenate([*held, ids[at : at + size], [end_id]]).astype(np.uint32)
            at, held = at + size, []
