"""Token ids of whole texts, put together from the ids of their distinct words.

A text holds few distinct words next to all its words, and tokenizers that
split at white space give a word the same ids wherever it stands.  So a task
encodes each distinct word once and copies its ids to every place.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tillcast.llm.text_arrays import slices

KEPT_WORDS = 1_000_000


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches ``flat[start:start + length]``, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    if total == 0:
        return flat[:0]
    shift = starts - (ends - lengths)
    return flat[np.repeat(shift, lengths) + np.arange(total)]


class WordIds:
    """Encodes columns of text by way of their distinct words.

    ``encode_words`` takes a list of distinct words and returns all their ids
    in a row and the number of ids of each.  Words stay known from one call to
    the next until there are ``kept_words`` of them, which bounds memory.
    """

    def __init__(self, encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 kept_words: int = KEPT_WORDS):
        self.encode_words = encode_words
        self.kept_words = kept_words
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, words: list[str], hashes: np.ndarray) -> None:
        ids, lengths = self.encode_words(words)
        known = np.concatenate([self.known, hashes])
        starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        lengths = np.concatenate([self.lengths, lengths])
        order = np.argsort(known, kind="stable")
        self.known, self.starts, self.lengths = known[order], starts[order], lengths[order]
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the number of ids of each text (null: none)."""
        ids, counts = [], np.zeros(len(texts), np.int64)
        for at, part in slices(texts):
            starts, ends, per_text = part.words()
            if len(starts) == 0:
                continue
            distinct, first, place = np.unique(part.hashes(starts, ends), return_index=True, return_inverse=True)
            new = ~np.isin(distinct, self.known, assume_unique=True)
            if new.any() and len(self.known) + new.sum() > self.kept_words:
                self._forget()
                new[:] = True
            if new.any():
                raw = part.data.tobytes()
                self._learn([raw[a:b].decode("utf-8", "replace")
                             for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())], distinct[new])
            row = np.searchsorted(self.known, distinct)[place]
            lengths = self.lengths[row]
            ids.append(gather(self.ids, self.starts[row], lengths))
            sums = np.concatenate([[0], np.cumsum(lengths)])
            upto = np.concatenate([[0], np.cumsum(per_text)])
            counts[at:at + len(part)] = np.diff(sums[upto])
        return (np.concatenate(ids) if ids else np.zeros(0, np.uint32)), counts
