"""A weighted acyclic automaton that holds counts of sequences of up to three symbols.

Arcs lead from the root by the first symbol, then by the second to a state, and
from there by the third to the end; the last arcs carry the counts.  States
with the same arcs and counts are one state.  As most pairs go on in few ways,
once each, most of them share their state with others.

The count of a pair is the sum over its last arcs.  Symbol 0 in third place
stands for every continuation that isn't told apart, the end of the text too.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import zstandard

from tillcast.llm.text_arrays import mix
from tillcast.llm.word_ids import gather

_KINDS = ("<u4", "<u8", "<u4", "<u4", "<u8", "<u4", "<u8")


def _starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def summed(pairs: np.ndarray, thirds: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct sequences in order, the first two symbols in one 64-bit number, with the sums of their counts."""
    order = np.lexsort((thirds, pairs))
    pairs, thirds, counts = pairs[order], thirds[order], counts[order]
    begins = np.union1d(_starts(pairs), _starts(thirds))
    return pairs[begins], thirds[begins], np.add.reduceat(counts, begins) if len(begins) else counts


class CountAutomaton:
    """Arrays of arcs: those of first symbol i are ``second[first_at[i]:first_at[i + 1]]``, and likewise for states."""

    def __init__(self, *arrays: np.ndarray):
        self.first, self.first_at, self.second, self.state, self.state_at, self.third, self.count = arrays

    @classmethod
    def build(cls, pairs: np.ndarray, thirds: np.ndarray, counts: np.ndarray) -> CountAutomaton:
        """From distinct sequences in order, as ``summed`` returns them."""
        begins = _starts(pairs)
        sizes = np.diff(np.append(begins, len(pairs)))
        kept = state = np.arange(len(begins))
        if len(begins):
            arcs = mix(mix(thirds.astype(np.uint64)) + counts.astype(np.uint64))
            _, like, shared = np.unique(np.add.reduceat(arcs, begins), return_index=True, return_inverse=True)
            # States are merged by a hash of their arcs, but only if the arcs are really the same.
            if np.array_equal(sizes, sizes[like][shared]) and all(
                    np.array_equal(x, gather(x, begins[like][shared], sizes)) for x in (thirds, counts)):
                kept, state = like, shared
        heads = pairs[begins]
        first = heads >> np.uint64(32)
        opened = _starts(first)
        return cls(first[opened].astype("<u4"), np.append(opened, len(heads)).astype("<u8"), heads.astype("<u4"),
                   state.astype("<u4"), np.concatenate([[0], np.cumsum(sizes[kept])]).astype("<u8"),
                   gather(thirds, begins[kept], sizes[kept]).astype("<u4"), gather(counts, begins[kept], sizes[kept]).astype("<u8"))

    def pairs(self) -> np.ndarray:
        """All first and second symbols that begin a sequence, in order."""
        return (np.repeat(self.first.astype(np.uint64), np.diff(self.first_at.astype(np.int64))) << np.uint64(32)) | self.second

    def pair_counts(self) -> np.ndarray:
        """The count of each of ``pairs``: the sum over the arcs of its state."""
        if len(self.state) == 0:
            return np.zeros(0, np.int64)
        return np.add.reduceat(self.count.astype(np.int64), self.state_at[:-1].astype(np.int64))[self.state]

    def sequences(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What the automaton was built from."""
        at = self.state_at.astype(np.int64)
        starts, sizes = at[:-1][self.state], np.diff(at)[self.state]
        return np.repeat(self.pairs(), sizes), gather(self.third, starts, sizes), gather(self.count, starts, sizes).astype(np.int64)

    @classmethod
    def union(cls, automata: Iterable[CountAutomaton]) -> CountAutomaton:
        """One automaton for all sequences of the others; counts of equal ones are added."""
        parts = [a.sequences() for a in automata]
        return cls.build(*summed(*map(np.concatenate, zip(*parts))))

    def pruned(self, least: int) -> CountAutomaton:
        """Without pairs that occur less often; of the others, rarer thirds become symbol 0, so pairs keep their counts."""
        pairs, thirds, counts = self.sequences()
        often = np.repeat(self.pair_counts() >= least, np.diff(self.state_at.astype(np.int64))[self.state])
        pairs, thirds, counts = pairs[often], thirds[often], counts[often]
        return self.build(*summed(pairs, np.where(counts >= least, thirds, 0).astype(np.uint32), counts))

    def dumps(self) -> bytes:
        arrays = (self.first, self.first_at, self.second, self.state, self.state_at, self.third, self.count)
        return zstandard.compress(np.array([len(a) for a in arrays], "<u8").tobytes() + b"".join(a.tobytes() for a in arrays), 1)

    @classmethod
    def loads(cls, data: bytes) -> CountAutomaton:
        data = zstandard.decompress(data)
        sizes, at, arrays = np.frombuffer(data, "<u8", len(_KINDS)).tolist(), 8 * len(_KINDS), []
        for n, kind in zip(sizes, _KINDS):
            arrays.append(np.frombuffer(data, kind, n, at))
            at += arrays[-1].nbytes
        return cls(*arrays)
