"""Whole columns of text as byte arrays, so tasks count and hash words without per-word Python.

A word is a longest run of characters other than ASCII white space.  White
space is single-byte in UTF-8, so words are found on the bytes of a text.
Positions and lengths are in bytes unless a name says code points.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_VALUE = np.random.default_rng(20240611).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 2**64)
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x + np.uint64((salt * _STEP + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash step and of its inverse, grown to the longest slice seen."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 1 << 16)
            for name, step in (("up", _STEP), ("down", _STEP_BACK)):
                powers = np.full(size, np.uint64(step))
                powers[0] = 1
                setattr(cls, name, np.cumprod(powers, dtype=np.uint64))
        return cls.up, cls.down


class TextSlice:
    """Consecutive texts as one byte array; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.offsets = offsets
        self._sums: np.ndarray | None = None
        self._words: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> TextSlice:
        """The same texts with A-Z in lower case."""
        return TextSlice(LOWER[self.data], self.offsets)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words in order, and the number of words of each text."""
        if self._words is None:
            self._words = self._runs(WHITE[self.data])
        return self._words

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all non-empty lines, split at line feeds, and their number per text."""
        return self._runs(self.data == 0x0A)

    def runs_of(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Longest runs of the bytes marked in the 256-entry table ``members``."""
        return self._runs(~members[self.data])

    def _runs(self, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = len(breaks)
        if n == 0:
            none = np.zeros(0, np.int64)
            return none, none, np.zeros(len(self), np.int64)
        first = np.zeros(n + 1, bool)
        first[self.offsets] = True
        inside = ~breaks
        opens = inside & first[:-1]
        opens[1:] |= inside[1:] & breaks[:-1]
        closes = inside & first[1:]
        closes[-1] = inside[-1]
        closes[:-1] |= inside[:-1] & breaks[1:]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        return starts, ends, np.diff(np.searchsorted(starts, self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each stretch of bytes; equal stretches hash alike wherever they stand."""
        if len(starts) == 0:
            return np.zeros(0, np.uint64)
        up, down = _Powers.upto(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUE[self.data] * up[:len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])

    def count(self, marks: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked."""
        sums = np.zeros(len(marks) + 1, np.int64)
        np.cumsum(marks, out=sums[1:])
        return np.diff(sums[self.offsets])


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, TextSlice]]:
    """Cut a string column (nulls as empty texts) into slices of about ``limit`` bytes.

    Yields the row number of each slice's first text with the slice.  A text
    is never cut: one longer than the limit is a slice of its own.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
        to = min(to, len(texts))
        yield at, TextSlice(raw[ends[at]:ends[to]], ends[at:to + 1] - ends[at])
        at = to


def windows(values: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive values within a text.

    Returns the hashes and the position of each window's first value.
    """
    if len(values) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    n = len(values) - size + 1
    out = values[:n].copy()
    for k in range(1, size):
        out = mix(out, k) + values[k:k + n]
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(values))
    at = np.flatnonzero(left[:n] >= size)
    return mix(out[at], size), at


def text_of_word(counts: np.ndarray) -> np.ndarray:
    """The text number of each word."""
    return np.repeat(np.arange(len(counts)), counts)


def per_text(columns: Callable[[pa.Array], dict[str, np.ndarray | pa.Array]], keep: tuple[str, ...],
             names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function: the ``keep`` columns plus what ``columns`` makes of ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = columns(batch.column("text"))
            arrays = [batch.column(k) for k in keep]
            arrays += [x if isinstance(x := made[n], (pa.Array, pa.ChunkedArray)) else pa.array(x) for n in names]
            yield pa.RecordBatch.from_arrays(arrays, names=[*keep, *names])

    return run
