"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column.

A word is a run of characters other than the six ASCII white-space characters.
Word and window hashes are 64 bits wide: polynomials modulo 2**64, mixed at the
end, so equal words or windows have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 21


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Powers:
    """Powers of the hash base and of its inverse, grown on demand and kept for a task."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                steps = np.full(n + n // 4, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        return self.up[:n], self.down[:n]


@dataclass
class Words:
    """Words of consecutive rows: byte spans, hashes, and the first word of each row."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # row r has the words first[r] to first[r + 1]
    hashes: np.ndarray
    sums: np.ndarray  # of the byte values before each place, from which any span's hash follows

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
        """Hash of each span of bytes."""
        return mix((self.sums[ends] - self.sums[starts]) * powers.to(len(self.sums))[1][starts])

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, row offsets) for runs of rows of about ``limit`` bytes.

    A null reads as an empty text. A text longer than the limit is a run of its own.
    """
    column = column.cast(pa.large_string())
    ends = column_bytes(column)[1]
    i, n = 0, len(column)
    while i < n:
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + limit, "right")) - 1)
        part = column.slice(i, j - i)
        data, offsets = column_bytes(pc.fill_null(part, "") if part.null_count else part)  # a copy of this run only
        yield i, j, data[offsets[0] : offsets[-1]], offsets - offsets[0]
        i = j


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes behind a column of texts, and where in them each row starts and the last one ends."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of the rows that ``offsets`` cuts out of ``data`` start and end."""
    n = len(data)
    gap = gaps[data]
    edge = np.ones(n + 1, bool)
    edge[1:] = gap
    edge[offsets] = True
    starts = np.flatnonzero(edge[:n] & ~gap)
    edge[:n] = gap
    edge[n] = True
    edge[offsets] = True
    ends = np.flatnonzero(edge[1:] & ~gap) + 1
    return starts, ends


def find_words(data: np.ndarray, offsets: np.ndarray, powers: Powers, lower: bool = False, gaps: np.ndarray = SPACE) -> Words:
    """The words of the rows that ``offsets`` cuts out of ``data``.

    ``lower`` folds A-Z first; ``gaps`` flags the bytes that stand between words.
    """
    if lower:
        data = LOWER[data]
    n = len(data)
    starts, ends = word_spans(data, offsets, gaps)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers.to(n + 1)[0][:n], out=sums[1:])
    words = Words(data, starts, ends, np.searchsorted(starts, offsets), starts, sums)
    words.hashes = words.span_hashes(starts, ends, powers)
    return words


def window_hashes(words: Words, width: int, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``width`` words that lies within one row."""
    n = len(words.hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    up, down = powers.to(len(words.hashes) + 1)
    sums = np.zeros(len(words.hashes) + 1, np.uint64)
    np.cumsum(words.hashes * up[:-1], out=sums[1:])
    rows = words.rows
    at = np.flatnonzero(rows[:n] == rows[width - 1 :])
    return at, mix((sums[at + width] - sums[at]) * down[at])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
