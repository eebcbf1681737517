"""Words and their hashes for whole batches of texts at once.

A word is a longest run of bytes other than the space and the control
characters 9 to 13. Words are found and hashed for all texts of a batch in a
few numpy passes over the UTF-8 bytes; no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Java pattern of a word, for the same definition in column expressions.
WORD = r"[^\x20\x09-\x0D]+"

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

# Texts are handled in pieces of about this many bytes, to stay in the CPU's caches.
PIECE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A random value for each byte, and none for white space inside a hashed segment of words.
BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = np.uint64(0xD6E8FEB86659FD93)
_powers = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash's base, modulo 2**64."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 2 * len(_powers), 1024), _BASE)
        steps[0] = 1
        _powers = np.cumprod(steps)
    return _powers[:n]


def segment_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each segment of byte values; a segment ends where the next starts."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=len(values))
    at = np.arange(starts[0], len(values)) - np.repeat(starts, lengths)
    sums = np.add.reduceat(values[starts[0] :] * powers(int(lengths.max()))[at], starts - starts[0])
    return mix(sums)


@dataclass
class Texts:
    """The bytes of several texts in a row; text i covers offsets[i] to offsets[i + 1]."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Texts:
        """From an Arrow string array; a null text is an empty one."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text_of(self, at: np.ndarray) -> np.ndarray:
        """The text in which each of these ascending byte positions lies."""
        return np.searchsorted(self.offsets, at, side="right") - 1

    def edges(self) -> np.ndarray:
        """For each byte position, and the end, whether a text starts there."""
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        return edge

    def lower(self) -> Texts:
        """With A to Z as a to z."""
        return Texts(_LOWER[self.data], self.offsets)


@dataclass
class Words:
    """All words of some texts in order: their text, byte range and hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    @classmethod
    def of(cls, texts: Texts, outside: np.ndarray = SPACE) -> Words:
        """``outside`` tells for each byte value whether it parts words."""
        inside = ~outside[texts.data]
        edge = texts.edges()
        before = np.concatenate(([False], inside))[:-1] & ~edge[:-1]
        after = np.concatenate((inside, [False]))[1:] & ~edge[1:]
        start = np.flatnonzero(inside & ~before)
        end = np.flatnonzero(inside & ~after) + 1
        return cls(texts.text_of(start), start, end, segment_hashes(np.where(inside, BYTE[texts.data], np.uint64(0)), start))

    def counts(self, texts: Texts) -> np.ndarray:
        return np.bincount(self.text, minlength=len(texts))


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in slices of about ``size`` bytes of text, or members of lists, or one row if it is longer."""
    for batch in batches:
        if not batch.num_rows:
            continue
        length = pc.list_value_length if pa.types.is_list(batch.column(column).type) else pc.binary_length
        ends = np.cumsum(pc.fill_null(length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(ends // size, prepend=0)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            if b > a:
                yield batch.slice(a, b - a)


def joined(contents: pa.Array, ids: pa.Array) -> pa.Array:
    """For each list of ids the bytes of all their ``contents`` in a row; a null list gives null."""
    taken = contents.take(ids.flatten())
    if taken.null_count:
        raise ValueError("an id has no token")
    ends = np.cumsum(np.concatenate(([0], pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))))
    offsets = np.frombuffer(taken.buffers()[1], np.int64)[: len(taken) + 1][ends] if len(taken) else ends * 0
    rows = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), taken.buffers()[2] or pa.py_buffer(b"")])
    return pc.if_else(ids.is_valid(), rows, None).cast(pa.binary())
