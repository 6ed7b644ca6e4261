"""Words of many texts at once, as flat NumPy arrays.

A word is a run of bytes other than space and the five ASCII control blanks
(tab to carriage return).  Those bytes never occur inside a UTF-8 sequence, so
words are found on the raw bytes of an Arrow string column, without a Python
object per word.  Every word gets a 64-bit hash that depends on its bytes only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: The characters that separate words, for regular expressions.
BLANKS = r"\x20\x09-\x0D"

CHUNK_BYTES = 1 << 17
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    out = np.full(n, base & _MASK, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest chunk seen."""

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, dtype=np.uint64)

    def __reduce__(self) -> tuple:
        return _Powers, ()  # sent to executors empty

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES)
            self.up = powers(_BASE, size)
            self.down = powers(pow(_BASE, -1, 1 << 64), size)
        return self.up[:n], self.down


_POWERS = _Powers()


@dataclass
class Words:
    """The words of consecutive texts ``first_text`` to ``first_text + len(counts) - 1``."""

    first_text: int
    data: np.ndarray     # bytes of the texts
    starts: np.ndarray   # first byte of each word in data
    ends: np.ndarray     # byte after each word
    bounds: np.ndarray   # words of text i are bounds[i]:bounds[i + 1]
    text_starts: np.ndarray | None = None  # first byte of each text, and the end of the last

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of_word(self) -> np.ndarray:
        """Index of each word's text within the chunk."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """64-bit hash of every word's bytes."""
        up, down = _POWERS.upto(len(self.data))
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * up, out=sums[1:])
        return mix64((sums[self.ends] - sums[self.starts]) * down[self.starts])


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated UTF-8 bytes of a string column and the texts' offsets; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.empty(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_chunks(offsets: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of about ``chunk_bytes`` bytes, one text at least."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + chunk_bytes, side="right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def split_words(column: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Words]:
    """Words of a string column, in chunks of whole texts, so memory doesn't grow with the column."""
    data, offsets = text_bytes(column)
    for i, j in text_chunks(offsets, chunk_bytes):
        part = data[offsets[i]:offsets[j]]
        cuts = offsets[i:j + 1] - offsets[i]
        inside = _IS_WORD[part]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = np.flatnonzero(np.diff(cuts))
        first[cuts[filled]] = inside[cuts[filled]]
        last[cuts[filled + 1] - 1] = inside[cuts[filled + 1] - 1]
        starts = np.flatnonzero(first)
        yield Words(i, part, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, cuts), cuts)
