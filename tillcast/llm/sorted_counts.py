"""Counts of 64-bit keys as sorted arrays in blocks: made by Spark tasks, memory-mapped by those that look things up.

Tasks sum the counts of their own texts first.  These partial counts are cut
into blocks of keys, and one task for each block adds them up and writes its
arrays under the shared folder.  Only block names and sums pass through the
driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tillcast.llm.array_store import map_array, write_arrays
from tillcast.llm.text_arrays import slices

PARTIAL = "block int, keys binary, counts binary"
BLOCK = "block int, file string, n long, total long, ones long, twos long, threes long, fours long"


def pack(values: np.ndarray, rising: bool = False) -> bytes:
    """An array of whole numbers compressed for the shuffle; ``rising`` ones by their steps."""
    if rising:
        values = np.diff(values, prepend=values.dtype.type(0))
    # The high bytes of neighbours are alike, so they are put side by side.
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes(), 1)


def unpack(parts: list[bytes], kind: str, rising: bool = False) -> np.ndarray:
    """The arrays that were packed, one after another."""
    width, out = np.dtype(kind).itemsize, []
    for part in parts:
        values = np.ascontiguousarray(np.frombuffer(zstandard.decompress(part), np.uint8).reshape(width, -1).T).view(kind).ravel()
        out.append(np.cumsum(values, dtype=kind) if rising else values)
    return np.concatenate(out)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts."""
    if len(keys) == 0:
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)


def spread(n: int) -> np.ndarray:
    """First keys of ``n`` blocks of equal width over all 64-bit keys, for keys that are hashes."""
    return np.array([(i << 64) // n for i in range(n)], np.uint64)


def partial_counts(keys: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """Sorted keys cut at ``starts`` into one row for each block that has any."""
    cuts = [*np.searchsorted(keys, starts).tolist(), len(keys)]
    small = counts.astype("<u4")
    keys = keys.astype("<u8")
    rows = [(i, pack(keys[a:b], True), pack(small[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    return pa.RecordBatch.from_pydict({"block": pa.array([r[0] for r in rows], pa.int32()),
                                       "keys": pa.array([r[1] for r in rows], pa.binary()),
                                       "counts": pa.array([r[2] for r in rows], pa.binary())})


def counts_of_counts(counts: np.ndarray) -> dict[str, list[int]]:
    """How many keys there are, the sum of their counts, and how many occur once, twice, three and four times."""
    few = np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)
    return {"n": [len(counts)], "total": [int(counts.sum())], "ones": [int(few[1])], "twos": [int(few[2])],
            "threes": [int(few[3])], "fours": [int(few[4])]}


def write_blocks(partial: DataFrame, folder: str, kind: str, totals: bool = True) -> list:
    """Sum the partial counts of each block and write its keys, counts and running totals; one row for each block."""

    def finish(table: pa.Table) -> pa.Table:
        keys, counts = summed(unpack(table.column("keys").to_pylist(), "<u8", True),
                              unpack(table.column("counts").to_pylist(), "<u4").astype(np.int64))
        if len(counts) and counts.max() >= 1 << 32:
            raise OverflowError(f"a count of {counts.max()} needs more than 32 bits")
        running = [(np.cumsum(counts) - counts).astype("<u8")] if totals else []
        name = write_arrays(f"{folder}/{kind}", keys.astype("<u8"), counts.astype("<u4"), *running)
        return pa.table({"block": pa.array([table.column("block")[0].as_py()], pa.int32()), "file": [name], **counts_of_counts(counts)})

    return written_blocks(partial.groupBy("block").applyInArrow(finish, BLOCK), f"{folder}/{kind}_blocks")


def written_blocks(blocks: DataFrame, table: str) -> list:
    """Write the rows that describe blocks and return them in order."""
    blocks.write.parquet(table)
    return blocks.sparkSession.read.schema(BLOCK).parquet(table).orderBy("block").collect()


class SortedBlocks:
    """One sorted array kept as blocks; finds keys and reads the arrays that lie beside it."""

    def __init__(self, folder: str, names: Iterable[str], kinds: tuple[str, ...], skip: int = 0):
        self.arrays = [[map_array(folder, name, i, kind) for i, kind in enumerate(kinds, skip)] for name in names]
        self.before = np.cumsum([0, *(len(a[0]) for a in self.arrays)])
        self.first = np.array([a[0][0] for a in self.arrays], np.uint64)

    def find(self, keys: np.ndarray, *values: int) -> list[np.ndarray]:
        """Place of each of the sorted ``keys`` in the whole array, -1 if it isn't there, and its values, else 0."""
        place, found = np.full(len(keys), -1), [np.zeros(len(keys), np.int64) for _ in values]
        cuts = [0, *np.searchsorted(keys, self.first[1:]).tolist(), len(keys)]
        for arrays, before, a, b in zip(self.arrays, self.before.tolist(), cuts, cuts[1:]):
            if a < b:
                at = np.minimum(np.searchsorted(arrays[0], keys[a:b]), len(arrays[0]) - 1)
                hit = arrays[0][at] == keys[a:b]
                place[a:b] = np.where(hit, at + before, -1)
                for out, value in zip(found, values):
                    out[a:b] = np.where(hit, arrays[value][at], 0)
        return [place, *found]

    def take(self, places: np.ndarray, *values: int) -> list[np.ndarray]:
        """Values at places in the whole array."""
        order = np.argsort(places, kind="stable")
        found = [np.zeros(len(places), np.uint64) for _ in values]
        cuts = np.searchsorted(places[order], self.before).tolist()
        for arrays, before, a, b in zip(self.arrays, self.before.tolist(), cuts, cuts[1:]):
            if a < b:
                for out, value in zip(found, values):
                    out[order[a:b]] = arrays[value][places[order[a:b]] - before]
        return found


@dataclass(frozen=True)
class WordTable:
    """Where the counts of hashed words are; small enough to send to every task.

    Word numbers are places in the order of hashes.  ``totals`` are the running
    totals of counts before each block, and after the last.
    """

    folder: str
    names: tuple[str, ...]
    totals: tuple[int, ...]
    n_words: int

    @classmethod
    def of(cls, folder: str, kind: str, blocks: list) -> WordTable:
        used = [b for b in blocks if b["n"]]
        return cls(f"{folder}/{kind}", tuple(b["file"] for b in used),
                   tuple(np.cumsum([0, *(b["total"] for b in used)]).tolist()), sum(b["n"] for b in used))

    def open(self) -> Words:
        return Words(self)


class Words:
    """A mapped word table."""

    def __init__(self, table: WordTable):
        self.table = table
        self.blocks = SortedBlocks(table.folder, table.names, ("<u8", "<u4", "<u8"))
        self.totals = np.array(table.totals[:-1] or [0], np.int64)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number (-1: unknown) and count of each word."""
        distinct, back = np.unique(hashes, return_inverse=True)
        number, count = self.blocks.find(distinct, 1)
        return number[back], count[back]

    def shares(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Share of all occurrences that come before a word in the order of numbers, and its own share.

        Numbers of no word have no share and come after all others.
        """
        known = (numbers >= 0) & (numbers < self.table.n_words)
        numbers = np.where(known, numbers, 0)
        count, before = (x.astype(np.int64) for x in self.blocks.take(numbers, 1, 2))
        block = np.searchsorted(self.blocks.before, numbers, "right") - 1
        total = max(self.table.totals[-1], 1)
        return (np.where(known, (self.totals[np.minimum(block, len(self.totals) - 1)] + before) / total, 1.0),
                np.where(known, count / total, 0.0))

    def ranges(self, first: np.ndarray, second: np.ndarray, n: int) -> np.ndarray:
        """Which of ``n`` ranges of word pairs, in order of first and then second word, each pair is in.

        Ranges hold about equally many occurrences if words follow each other
        by chance; a very frequent first word is divided among several.
        """
        distinct, back = np.unique(np.concatenate([first, second]), return_inverse=True)
        return self.ranges_of(*self.shares(distinct), back[:len(first)], back[len(first):], n)

    @staticmethod
    def ranges_of(before: np.ndarray, own: np.ndarray, first: np.ndarray, second: np.ndarray, n: int) -> np.ndarray:
        """The same from the shares of some words and the places of the pairs' words among them."""
        return np.clip(((before[first] + own[first] * before[second]) * n).astype(np.int64), 0, n - 1)


def block_rows(rows: DataFrame, starts: np.ndarray) -> DataFrame:
    """Partial counts from rows of ``key`` and ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield partial_counts(*summed(batch.column("key").to_numpy().view(np.uint64), batch.column("n").to_numpy()), starts)

    return rows.select("key", "n").mapInArrow(run, PARTIAL)


def count_keys(documents: DataFrame, keys_of: Callable, starts: np.ndarray, most: int = 4_000_000) -> DataFrame:
    """Partial counts of the keys of all texts, summed in each task before they are shuffled.

    ``keys_of()`` is called once in each task and returns a function from a slice of texts to keys.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make, held, size = keys_of(), [], 0
        for batch in batches:
            for _, part in slices(batch.column("text")):
                held.append(np.unique(make(part), return_counts=True))
                size += len(held[-1][0])
                if size > most:
                    held = [summed(*map(np.concatenate, zip(*held)))]
                    if len(held[0][0]) > most // 2:
                        yield partial_counts(*held.pop(), starts)
                    size = sum(len(keys) for keys, _ in held)
        if held:
            yield partial_counts(*summed(*map(np.concatenate, zip(*held))), starts)

    return documents.select("text").mapInArrow(count, PARTIAL)
