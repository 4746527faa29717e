"""Quality rules run as a short-circuit cascade.

Rules differ in cost and in how much they reject.  Each rule is timed on a
few hundred documents, and the rules then run in the order of rejections per second:
a document that one rule rejects is never shown to the later ones.  The order
changes only the time taken, not which documents stay, because a document
stays only if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.text_arrays import WHITE, TextSlice, slices, text_of_word, windows

REPEAT_WINDOW = 5
SAMPLE_ROWS = 500
#: Longer texts are left out of the sample, to bound what reaches the driver.
SAMPLE_BYTES = 100_000
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
_UPPER = np.zeros(256, bool)
_UPPER[ord("A"):ord("Z") + 1] = True
_LETTER = _UPPER.copy()
_LETTER[ord("a"):ord("z") + 1] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[ord("0"):ord("9") + 1] = True


@dataclass(frozen=True)
class Rule:
    """A named test; ``rejects`` marks the texts of a slice that fail it."""

    name: str
    rejects: Callable[[TextSlice], np.ndarray]


def code_points(part: TextSlice) -> np.ndarray:
    """Code points outside ASCII white space, per text."""
    starts, ends, counts = part.words()
    letters = np.zeros(len(part.data) + 1, np.int64)
    np.cumsum((part.data & 0xC0) != 0x80, out=letters[1:])
    return np.bincount(text_of_word(counts), letters[ends] - letters[starts], len(part)).astype(np.int64)


def repeated_lines(part: TextSlice) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text, per text."""
    starts, ends, counts = part.lines()
    solid = np.zeros(len(part.data) + 1, np.int64)
    words = part.words()[0]
    solid[words + 1] = 1
    np.cumsum(solid, out=solid)
    text = text_of_word(counts)
    # A word that began before the line break can't reach into the next line, so a start is enough.
    worded = solid[ends] > solid[starts]
    return _repeats(part.hashes(starts, ends)[worded], text[worded], len(part))[1]


def repeated_words(part: TextSlice, size: int = REPEAT_WINDOW) -> np.ndarray:
    """Words inside ``size``-word windows that occur at least twice in their text, per text."""
    starts, ends, counts = part.words()
    found, at = windows(part.hashes(starts, ends), counts, size)
    text = text_of_word(counts)
    again = _repeats(found, text[at], len(part))[0]
    cover = np.zeros(len(starts) + size + 1, np.int64)
    np.add.at(cover, at[again], 1)
    np.add.at(cover, at[again] + size, -1)
    covered = np.cumsum(cover)[:len(starts)] > 0
    return np.bincount(text[covered], minlength=len(part)).astype(np.int64)


def _repeats(values: np.ndarray, text: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the values that occur twice or more in their text; per text, how many repeat an earlier one."""
    order = np.argsort(values, kind="stable")  # rows keep their text order, so equal (value, text) stand together
    v, t = values[order], text[order]
    same = (v[1:] == v[:-1]) & (t[1:] == t[:-1])
    again = np.zeros(len(values), bool)
    again[order[1:][same]] = True
    later = np.bincount(text[again], minlength=n_texts).astype(np.int64)
    again[order[:-1][same]] = True
    return again, later


def text_figures(texts: pa.Array) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of every text (a null text counts as empty)."""
    out = {k: np.zeros(len(texts), np.int64)
           for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    for at, part in slices(texts):
        rows = slice(at, at + len(part))
        out["n_words"][rows] = part.words()[2]
        out["word_chars"][rows] = code_points(part)
        out["n_symbols"][rows] = part.count(_SYMBOLS[part.data])
        out["n_dup_lines"][rows] = repeated_lines(part)
        out["n_repeat_words"][rows] = repeated_words(part)
    return out


def _symbols(part: TextSlice) -> np.ndarray:
    return part.count(_SYMBOLS[part.data]) * 10 > np.maximum(part.words()[2], 1)


def _capitals(part: TextSlice) -> np.ndarray:
    letters = part.count(_LETTER[part.data])
    return (letters >= 40) & (part.count(_UPPER[part.data]) * 2 > letters)


def _digits(part: TextSlice) -> np.ndarray:
    return part.count(_DIGIT[part.data]) * 2 > np.maximum(part.count(~WHITE[part.data]), 1)


def _word_length(part: TextSlice) -> np.ndarray:
    words = part.words()[2]
    chars = code_points(part)
    return (chars < 2 * words) | (chars > 25 * words)


def _lines(part: TextSlice) -> np.ndarray:
    """Three lines or more, and over 30% of all lines, repeat an earlier one."""
    again = repeated_lines(part)
    return (again >= 3) & (again * 10 > 3 * part.lines()[2])


def _same_word(part: TextSlice) -> np.ndarray:
    """A tenth of the words or more repeat the word just before them."""
    starts, ends, counts = part.words()
    h = part.hashes(starts, ends)
    text = text_of_word(counts)
    same = (h[1:] == h[:-1]) & (text[1:] == text[:-1])
    return np.bincount(text[1:][same], minlength=len(part)) * 10 > np.maximum(counts, 1)


RULES = (
    Rule("symbols", _symbols),
    Rule("capitals", _capitals),
    Rule("digits", _digits),
    Rule("word_length", _word_length),
    Rule("repeated_lines", _lines),
    Rule("same_word_again", _same_word),
)


def cascade_order(sample: pa.Array, rules: Sequence[Rule] = RULES) -> tuple[Rule, ...]:
    """The rules in the order of rejections per second on a sample of texts, each rule timed alone."""
    took, failed = dict.fromkeys(rules, 1e-9), dict.fromkeys(rules, 0)
    for _, part in slices(sample):
        for rule in rules:
            alone = TextSlice(part.data, part.offsets)
            began = time.perf_counter()
            failed[rule] += int(rule.rejects(alone).sum())
            took[rule] += time.perf_counter() - began
    return tuple(sorted(rules, key=lambda r: -failed[r] / took[r]))


def rule_sample(documents: DataFrame) -> pa.Array:
    """Texts to time the rules on: from all over the table, of moderate length, and past the first check."""
    texts = documents.select("text")
    share = min(1.0, 2 * SAMPLE_ROWS / max(texts.count(), 1))
    # take() reads partitions only until it has enough rows.
    rows = texts.sample(share, seed=5).where(F.octet_length("text") <= SAMPLE_BYTES).take(SAMPLE_ROWS)
    sample = pa.array([row["text"] for row in rows], pa.string())
    return sample.filter(pa.array(~base_failed(text_figures(sample))))


def base_failed(figures: dict[str, np.ndarray]) -> np.ndarray:
    """Under 10 words, or over a fifth of the words in repeated five-word windows."""
    return (figures["n_words"] < 10) | (100 * figures["n_repeat_words"] > 20 * figures["n_words"])


def run_cascade(texts: pa.Array, rules: Sequence[Rule], alive: np.ndarray) -> np.ndarray:
    """Which of the ``alive`` texts no rule rejects; each rule sees only what the ones before it kept."""
    alive = alive.copy()
    for rule in rules:
        left = np.flatnonzero(alive)
        if len(left) == 0:
            break
        for at, part in slices(texts.take(pa.array(left))):
            alive[left[at:at + len(part)]] = ~rule.rejects(part)
    return alive


def filter_by_rules(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Figures and verdict of every document.

    A document fails at once if it has under 10 words, or if over a fifth of
    its words stand in repeated five-word windows; the rest run through the
    cascade.  Null and empty texts have zero words and fail.  Returns doc_id,
    the figures, ``base_failed`` and ``kept``; other columns are ignored.
    """
    ordered = cascade_order(rule_sample(documents), rules)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            made = text_figures(texts)
            made["base_failed"] = base_failed(made)
            made["kept"] = run_cascade(texts, ordered, ~made["base_failed"])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(made[n]) for n in names)],
                                             names=["doc_id", *names])

    return documents.select("doc_id", "text").mapInArrow(
        judge, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
               "n_repeat_words long, base_failed boolean, kept boolean")


def document_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality figures and verdict of every document of ``documents``."""
    return filter_by_rules(spark.read.parquet(f"{source_dir}/documents.parquet"))
