"""An interpolated modified Kneser-Ney model of word triples, counted and applied by Spark.

The model lives in files of the shared folder as sorted arrays of numbers:

* words: hashes of all training words in order, with their counts.  A word's
  place in that order is its number.
* triples: for each pair of words in order, where it is followed by what, how
  often, and by how many words once, twice, and in all.
* pairs: in how many different words' company each pair of words is found,
  that is, how many words come before it.
* the same figures for single words, summed from those of the pairs.

Each kind is cut into blocks that hold about equally many words, also where one
word is very frequent.  A task makes one block from partial counts and writes
it; the tasks that score texts memory-map all blocks, so the workers of a
machine share one copy in its page cache.  Only block names and sums pass
through the driver.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.array_store import map_array, write_arrays
from tillcast.llm.count_automaton import summed as summed_triples
from tillcast.llm.sorted_counts import (
    BLOCK, PARTIAL, SortedBlocks, Words, WordTable, count_keys, counts_of_counts, pack, partial_counts, spread, summed, unpack,
    write_blocks, written_blocks,
)
from tillcast.llm.text_arrays import TextSlice, slices
from tillcast.llm.word_ids import gather
from tillcast.session import run_location

END = np.uint64(0x5DEECE66D)
HELD_TOKENS = 3_000_000
#: Pairs with more different words after them have the sums over those stored.
SHORT = 8
#: Texts are scored in larger slices than they are counted in, as each goes through all blocks.
SCORED_BYTES = 4 << 20
TRIPLES = "block int, pairs binary, sizes binary, thirds binary, counts binary"
_LOW, _SHIFT = np.uint64(0xFFFFFFFF), np.uint64(32)
#: What is kept for each word, at eight times its number: pairs that it begins by how often they are found, and pairs that it ends.
_USES, _ONES, _TWOS, _MORE, _BEFORE = range(5)


def tokens(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of each text with an end token after each text; tokens per text."""
    part = part.lowered()
    starts, ends, counts = part.words()
    return np.insert(part.hashes(starts, ends), np.cumsum(counts), END), counts + 1


def discounts(blocks: list) -> tuple[float, ...]:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2, and 3 or more."""
    n1, n2, n3, n4 = (sum(b[k] for b in blocks) for k in ("ones", "twos", "threes", "fours"))
    if not (n1 and n2 and n3 and n4):
        return 0.0, 0.5, 0.75, 0.9  # too few counts to estimate from
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return 0.0, *(min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1))


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first.astype(np.uint64) << _SHIFT) | (second.astype(np.uint64) & _LOW)


def before(number: np.ndarray, per_text: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers two places and one place before each token; before a text stands the number ``n_words``, twice."""
    begins = np.cumsum(per_text) - per_text
    one = np.concatenate([[n_words], number[:-1]])
    one[begins] = n_words
    two = np.concatenate([[n_words], one[:-1]])
    two[begins] = n_words
    return two, one


def by_block(blocks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each block that occurs, and where."""
    # Numbers of 16 bits are sorted digit by digit, which is several times faster.
    order = np.argsort(blocks.astype(np.uint16) if len(blocks) and blocks.max() < 1 << 16 else blocks, kind="stable")
    used, cuts = np.unique(blocks[order], return_index=True)
    for block, a, b in zip(used.tolist(), cuts, [*cuts[1:], len(order)]):
        yield block, order[a:b]


def _count_triples(documents: DataFrame, words: WordTable, n: int) -> DataFrame:
    """Partial counts of all triples; those with the same two first words go to the same of ``n`` blocks.

    Blocks are ranges of middle words, and of first words where one middle word is frequent.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, size = words.open(), [], 0

        def counted() -> pa.RecordBatch:
            pairs, thirds, counts = summed_triples(*map(np.concatenate, zip(*held)))
            held.clear()
            begins = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
            distinct, sizes = pairs[begins], np.diff(np.append(begins, len(pairs)))
            blocks = known.ranges((distinct & _LOW).astype(np.int64), (distinct >> _SHIFT).astype(np.int64), n)
            order = np.argsort(blocks, kind="stable")
            distinct, sizes, begins = distinct[order], sizes[order], begins[order]
            thirds, counts = gather(thirds, begins, sizes), gather(counts, begins, sizes).astype("<u4")
            used, cuts = np.unique(blocks[order], return_index=True)
            cuts, ends = np.append(cuts, len(order)), np.concatenate([[0], np.cumsum(sizes)])
            rows = [(pack(distinct[a:b], True), pack(sizes[a:b].astype("<u4")), pack(thirds[ends[a]:ends[b]]), pack(counts[ends[a]:ends[b]]))
                    for a, b in zip(cuts, cuts[1:])]
            return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *(pa.array(c, pa.binary()) for c in zip(*rows))],
                                              names=["block", "pairs", "sizes", "thirds", "counts"])

        for batch in batches:
            for _, part in slices(batch.column("text")):
                hashes, per_text = tokens(part)
                number = known.look_up(hashes)[0]
                held.append((pair_keys(*before(number, per_text, words.n_words)), number.astype(np.uint32), np.ones(len(number), np.int64)))
                size += len(number)
                if size > HELD_TOKENS:
                    yield counted()
                    size = 0
        if size:
            yield counted()

    return documents.select("text").mapInArrow(run, TRIPLES)


def _write_triples(folder: str) -> Callable[[pa.Table], pa.Table]:
    def finish(table: pa.Table) -> pa.Table:
        read = lambda name, kind, rising=False: unpack(table.column(name).to_pylist(), kind, rising)
        pairs, thirds, counts = summed_triples(np.repeat(read("pairs", "<u8", True), read("sizes", "<u4")), read("thirds", "<u4"),
                                               read("counts", "<u4").astype(np.int64))
        if counts.max() >= 1 << 32:
            raise OverflowError(f"a count of {counts.max()} needs more than 32 bits")
        begins = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
        sizes = np.diff(np.append(begins, len(pairs)))
        wide = np.flatnonzero(sizes > SHORT)
        sums = [np.add.reduceat(x, begins, dtype=np.int64)[wide].astype("<u4") for x in (counts, counts == 1, counts == 2)]
        name = write_arrays(folder, pairs[begins].astype("<u8"), np.append(begins, len(pairs)).astype("<u4"), thirds.astype("<u4"),
                            *small_counts(counts), wide.astype("<u4"), *sums)
        return pa.table({"block": table.column("block").slice(0, 1), "file": [name], **counts_of_counts(counts)})
    return finish


def small_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts in a byte each; of those from 255 on, the places and the counts."""
    large = np.flatnonzero(counts >= 255)
    return np.minimum(counts, 255).astype("<u1"), large.astype("<u4"), counts[large].astype("<u4")


class Triples:
    """One mapped block of triples."""

    def __init__(self, folder: str, name: str):
        kinds = ("<u8", "<u4", "<u4", "<u1", "<u4", "<u4", "<u4", "<u4", "<u4", "<u4")
        (self.pairs, self.at, self.thirds, self.small, self.large, self.large_counts, self.wide, *self.sums) = (
            map_array(folder, name, i, kind) for i, kind in enumerate(kinds))

    def counts(self, places: np.ndarray) -> np.ndarray:
        counts = self.small[places].astype(np.int64)
        large = np.flatnonzero(counts == 255)
        counts[large] = self.large_counts[np.searchsorted(self.large, places[large])]
        return counts

    def find(self, pairs: np.ndarray, thirds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Count of each triple, and how often its first two words are followed by any word, by those seen once, twice, more often.

        Any order of ``pairs`` will do, but sorted ones are found much faster.
        """
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        hit = self.pairs[at] == pairs
        low, end = (np.where(hit, self.at[at + k], 0).astype(np.int64) for k in (0, 1))
        uses, ones, twos = self._followers(at, low, end)
        more, last = end - low - ones - twos, len(self.thirds) - 1
        high, open_ = end.copy(), np.flatnonzero(low < end)
        while len(open_):  # bisection in the stretch of each pair
            middle = (low[open_] + high[open_]) // 2
            less = self.thirds[middle] < thirds[open_]
            low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
            open_ = open_[low[open_] < high[open_]]
        place = np.minimum(low, last)
        found = np.flatnonzero((low < end) & (self.thirds[place] == thirds))
        count = np.zeros(len(pairs), np.int64)
        count[found] = self.counts(place[found])
        return count, uses, ones, twos, more

    def _followers(self, at: np.ndarray, low: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
        """Sums over the words that follow each pair: stored for pairs with many of them, else added up here."""
        out = [np.zeros(len(at), np.int64) for _ in range(3)]
        few = end - low <= SHORT
        here = np.flatnonzero(few & (low < end))
        for step in range(SHORT):
            counts = self.counts(low[here] + step)
            for total, more in zip(out, (counts, counts == 1, counts == 2)):
                total[here] += more
            here = here[low[here] + step + 1 < end[here]]
        many = np.flatnonzero(~few)
        stored = np.searchsorted(self.wide, at[many])
        for total, sums in zip(out, self.sums):
            total[many] = sums[stored]
        return out


@dataclass(frozen=True)
class TripleModel:
    """Where the model's blocks are, and its sums; small enough to send to every task."""

    folder: str
    words: WordTable
    n_blocks: int
    triples: tuple[tuple[int, str], ...]
    pairs: tuple[tuple[int, str], ...]
    singles: tuple[str, ...]
    discounts: tuple[tuple[float, ...], ...]
    distinct_pairs: int
    word_rest: float

    @property
    def tokens(self) -> int:
        return self.words.totals[-1]


def _count_pairs(triples: DataFrame, folder: str, words: WordTable, n: int) -> DataFrame:
    """How many different words come before each pair, from one block of triples at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = words.open()
        for batch in batches:
            for name in batch.column("file").to_pylist():
                block = Triples(folder, name)
                middle = np.repeat(block.pairs & _LOW, np.diff(block.at.astype(np.int64)))
                keys, counts = np.unique(pair_keys(middle, block.thirds), return_counts=True)
                for at, own in by_block(known.ranges((keys >> _SHIFT).astype(np.int64), (keys & _LOW).astype(np.int64), n)):
                    yield pa.RecordBatch.from_pydict({"block": pa.array([at], pa.int32()), "keys": pa.array([pack(keys[own], True)], pa.binary()),
                                                      "counts": pa.array([pack(counts[own].astype("<u4"))], pa.binary())})

    return triples.mapInArrow(run, PARTIAL)


def _count_singles(pairs: DataFrame, folder: str, starts: np.ndarray) -> DataFrame:
    """The figures of single words, from one block of pairs at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("file").to_pylist():
                keys, counts = map_array(folder, name, 0, "<u8"), map_array(folder, name, 1, "<u4").astype(np.int64)
                first, last, often = (keys >> _SHIFT) * np.uint64(8), (keys & _LOW) * np.uint64(8), np.minimum(counts, 3)
                one = np.ones(len(keys), np.int64)
                yield partial_counts(*summed(np.concatenate([first + np.uint64(_USES), first + often.astype(np.uint64), last + np.uint64(_BEFORE)]),
                                             np.concatenate([counts, one, one])), starts)

    return pairs.mapInArrow(run, PARTIAL)


def fit_triples(documents: DataFrame, blocks: int | None = None) -> TripleModel:
    """Count the word triples of all texts and write the model under the shared folder.

    ``blocks`` defaults to the session's shuffle partitions.  Every text, null
    and empty ones too, ends with an end token.
    """
    spark = documents.sparkSession
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = run_location(spark, "word_triples")
    words = WordTable.of(folder, "words", write_blocks(count_keys(documents, lambda: lambda part: tokens(part)[0], spread(n)), folder, "words"))
    if words.n_words >= (1 << 32) - 1:
        raise OverflowError("word numbers need more than 32 bits")

    triples = written_blocks(_count_triples(documents, words, n).groupBy("block").applyInArrow(_write_triples(f"{folder}/triples"), BLOCK),
                             f"{folder}/triple_blocks")
    listed = lambda kind: spark.read.schema(BLOCK).parquet(f"{folder}/{kind}_blocks").select("file").repartition(n, "file")
    pairs = write_blocks(_count_pairs(listed("triple"), f"{folder}/triples", words, n), folder, "pairs", totals=False)
    starts = np.array([i * (words.n_words + 1) // n * 8 for i in range(n)], np.uint64)
    singles = write_blocks(_count_singles(listed("pairs"), f"{folder}/pairs", starts), folder, "singles", totals=False)

    # The discounts of single words come from how many words come before each of them.
    befores = [counts_of_counts(np.asarray(map_array(f"{folder}/singles", b["file"], 1, "<u4"))[
        np.asarray(map_array(f"{folder}/singles", b["file"], 0, "<u8")) % np.uint64(8) == _BEFORE].astype(np.int64)) for b in singles if b["n"]]
    befores = [{k: v[0] for k, v in b.items()} for b in befores]
    d = discounts(befores)
    total, ones, twos, ended = (sum(b[k] for b in befores) for k in ("total", "ones", "twos", "n"))
    rest = (d[1] * ones + d[2] * twos + d[3] * (ended - ones - twos)) / total if total else 1.0
    return TripleModel(folder, words, n, tuple((b["block"], b["file"]) for b in triples), tuple((b["block"], b["file"]) for b in pairs),
                       tuple(b["file"] for b in singles), (d, discounts(pairs), discounts(triples)), total, rest / (words.n_words + 1))


class TripleScorer:
    """Scores tokens with a memory-mapped model."""

    def __init__(self, model: TripleModel):
        self.model = model
        self.words: Words = model.words.open()
        self.n_words = model.words.n_words
        self.triples = {block: Triples(f"{model.folder}/triples", name) for block, name in model.triples}
        self.pairs = {block: SortedBlocks(f"{model.folder}/pairs", [name], ("<u8", "<u4")) for block, name in model.pairs}
        self.singles = SortedBlocks(f"{model.folder}/singles", model.singles, ("<u8", "<u4"))

    @staticmethod
    def _mixed(count: np.ndarray, uses: np.ndarray, few: list[np.ndarray], d: tuple[float, ...], lower: np.ndarray) -> np.ndarray:
        """A discounted share of what follows, and the rest by the lower order."""
        d, used = np.array(d), np.maximum(uses, 1)
        rest = np.where(uses > 0, sum(d[k] * n for k, n in enumerate(few, 1)) / used, 1.0)
        return np.where(count > 0, (count - d[np.minimum(count, 3)]) / used, 0.0) + rest * lower

    def chances(self, words: np.ndarray, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
        """Probability of each third word after the other two.

        ``words`` are different numbers, -1 for unknown words; the others are places in it.
        """
        model, n = self.model, self.model.n_blocks
        # What is known of single words is looked up once for each.
        order = np.argsort(words.astype(np.uint64))
        keys = words[order].astype(np.uint64) * np.uint64(8)
        figures = np.zeros((5, len(words)), np.int64)
        for f in range(5):
            figures[f, order] = np.where(words[order] >= 0, self.singles.find(keys + np.uint64(f), 1)[1], 0)
        shares = self.words.shares(words)

        befores = figures[_BEFORE]
        alone = (np.where(befores > 0, befores - np.array(model.discounts[0])[np.minimum(befores, 3)], 0) / max(model.distinct_pairs, 1)
                 + model.word_rest)[third]
        count, keys = np.zeros(len(third), np.int64), pair_keys(words[second], words[third])
        for block, at in by_block(self.words.ranges_of(*shares, second, third, n)):
            if block in self.pairs:
                at = at[np.argsort(keys[at])]
                count[at] = self.pairs[block].find(keys[at], 1)[1]
        paired = self._mixed(count, figures[_USES][second], [figures[f][second] for f in (_ONES, _TWOS, _MORE)], model.discounts[1], alone)

        found, keys, last = np.zeros((5, len(third)), np.int64), pair_keys(words[first], words[second]), words[third].astype(np.uint32)
        for block, at in by_block(self.words.ranges_of(*shares, second, first, n)):
            if block in self.triples:
                at = at[np.argsort(keys[at])]
                found[:, at] = self.triples[block].find(keys[at], last[at])
        return self._mixed(found[0], found[1], list(found[2:]), model.discounts[2], paired)

    def log10(self, number: np.ndarray, per_text: np.ndarray) -> np.ndarray:
        """Log10 probability of each token after the two before it; ``number`` is -1 for unknown words."""
        words, place = np.unique(number, return_inverse=True)
        return np.log10(self.chances(np.append(words, self.n_words), *before(place, per_text, len(words)), place))


@functools.lru_cache(maxsize=1)
def _scorer(model: TripleModel) -> TripleScorer:
    """One scorer for each Python worker, kept from task to task."""
    return TripleScorer(model)


def score_texts(documents: DataFrame, model: TripleModel) -> DataFrame:
    """Log10 probability of every text, next to that of a smoothed model of single words.

    Null and empty texts have one token, the end.  Returns doc_id, n_tokens,
    n_known, train_tokens, base_score, score and ``perplexity`` per token.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(model)
        unit = model.tokens + 0.5 * (scorer.n_words + 1)
        for batch in batches:
            n, known = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            base, score = np.zeros(len(batch)), np.zeros(len(batch))
            for at, part in slices(batch.column("text"), SCORED_BYTES):
                rows = slice(at, at + len(part))
                hashes, per_text = tokens(part)
                number, count = scorer.words.look_up(hashes)
                begin = np.cumsum(per_text) - per_text
                n[rows] = per_text
                known[rows] = np.add.reduceat(count > 0, begin, dtype=np.int64)
                base[rows] = np.add.reduceat(np.log10((count + 0.5) / unit), begin)
                score[rows] = np.add.reduceat(scorer.log10(number, per_text), begin)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_tokens": n, "n_known": known,
                "train_tokens": np.full(len(batch), model.tokens), "base_score": base, "score": score,
                "perplexity": 10 ** np.minimum(-score / np.maximum(n, 1), 300)})

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, train_tokens long, "
             "base_score double, score double, perplexity double")


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all ``documents`` with a model of four fifths of them; the rest is held out."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model = fit_triples(documents.where(~held_out))
    return score_texts(documents, model).withColumn("held_out", held_out)
