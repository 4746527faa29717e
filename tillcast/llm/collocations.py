"""Finds collocations: phrases of two or three words that occur together far more often than apart.

Words are counted per language first.  Every task then builds a weighted
acyclic automaton of the word sequences in its texts, again and again as it
reads, and cuts it into ranges of prefixes.  The automata of a range are united
and their counts added.  A phrase is scored by the counts of its parts, which
the automaton of the part's own range knows.

Phrases stay inside pieces of text between punctuation marks or line ends.
Rare words can't be part of a frequent phrase; leaving them out changes no count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm.count_automaton import CountAutomaton, summed
from tillcast.llm.sorted_counts import Words, WordTable, block_rows, spread, write_blocks
from tillcast.llm.text_arrays import TextSlice, mix, slices
from tillcast.llm.word_ids import gather
from tillcast.session import run_location

LEAST_COUNT = 10
TOP = 2000
#: A phrase goes if a longer one holds at least this percentage of its occurrences.
COVERED = 50
#: Occurrences that a task holds before it builds an automaton, and those that a range of prefixes should have.
HELD = 1_000_000
RANGE_OCCURRENCES = 2_000_000

_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
_WORD = ~_BREAKS
_WORD[[0x20, 0x09]] = False


class Tokens:
    """The words of a slice of texts: where they are, a hash of word and language, and which go on in the same piece."""

    def __init__(self, part: TextSlice, languages: np.ndarray):
        self.part = part.lowered()
        self.starts, self.ends, per_text = self.part.runs_of(_WORD)
        self.text = np.repeat(np.arange(len(part)), per_text)
        self.keys = mix(self.part.hashes(self.starts, self.ends) ^ languages[self.text])

    def joined(self) -> np.ndarray:
        """Whether each word but the last is followed by the next one in the same piece."""
        breaks = np.concatenate([[0], np.cumsum(_BREAKS[self.part.data])])
        return (self.text[1:] == self.text[:-1]) & (breaks[self.ends[:-1]] == breaks[self.starts[1:]])

    def words(self, at: np.ndarray) -> pa.Array:
        lengths = self.ends[at] - self.starts[at]
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        data = gather(self.part.data, self.starts[at], lengths)
        return pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _tokens(batch: pa.RecordBatch) -> Iterator[tuple[Tokens, pa.Array]]:
    """The words of a batch's texts by slices, with the languages of their texts."""
    languages = batch.column("lang").dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(x) for x in languages.dictionary.to_pylist()], np.uint64)
    of_text = hashes[languages.indices.to_numpy()] if len(batch) else hashes
    for at, part in slices(batch.column("text")):
        yield Tokens(part, of_text[at:at + len(part)]), languages.slice(at, len(part))


def count_words(documents: DataFrame) -> DataFrame:
    """lang, word, key and number of occurrences ``n`` of every word of every language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def merged() -> pa.Table:
            table = pa.concat_tables(held)
            _, first, back = np.unique(table.column("key").to_numpy(), return_index=True, return_inverse=True)
            counts = np.bincount(back, table.column("n").to_numpy(), len(first)).astype(np.int64)
            return table.take(pa.array(first)).set_column(3, "n", pa.array(counts)).combine_chunks()

        for batch in batches:
            for tokens, languages in _tokens(batch):
                keys, first, counts = np.unique(tokens.keys, return_index=True, return_counts=True)
                held.append(pa.table({"lang": languages.take(pa.array(tokens.text[first])).dictionary_decode(),
                                      "word": tokens.words(first), "key": keys.view(np.int64), "n": counts}))
            if sum(map(len, held)) > HELD:
                held = [merged()]
                if len(held[0]) > HELD // 2:
                    yield from held.pop().to_batches()
        if held:
            yield from merged().to_batches()

    return (documents.mapInArrow(run, "lang string, word string, key long, n long")
            .groupBy("lang", "word", "key").agg(F.sum("n").alias("n")))


def shard_automata(documents: DataFrame, words: WordTable, n_ranges: int) -> DataFrame:
    """Automata of the word sequences in each task's texts, one row for each range of prefixes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, size = words.open(), [], 0

        def built() -> pa.RecordBatch:
            pairs, thirds, counts = summed(*map(np.concatenate, zip(*held)))
            held.clear()
            distinct, back = np.unique(pairs, return_inverse=True)
            ranges = known.ranges((distinct >> np.uint64(32)).astype(np.int64), (distinct & np.uint64(0xFFFFFFFF)).astype(np.int64),
                                  n_ranges)[back]
            order = np.argsort(ranges, kind="stable")
            used, cuts = np.unique(ranges[order], return_index=True)
            parts = [order[a:b] for a, b in zip(cuts, [*cuts[1:], len(order)])]
            return pa.RecordBatch.from_pydict({
                "range": pa.array(used, pa.int32()),
                "automaton": pa.array([CountAutomaton.build(pairs[p], thirds[p], counts[p]).dumps() for p in parts], pa.binary())})

        for batch in batches:
            for tokens, _ in _tokens(batch):
                if len(tokens.keys) < 2:
                    continue
                number, joined = known.look_up(tokens.keys)[0], tokens.joined()
                at = np.flatnonzero(joined & (number[:-1] >= 0) & (number[1:] >= 0))
                goes_on = np.append(joined[1:], False)[at]
                third = np.where(goes_on, np.append(number[2:], -1)[at] + 1, 0).astype(np.uint32)
                held.append(((number[at].astype(np.uint64) << np.uint64(32)) | number[at + 1].astype(np.uint64), third,
                             np.ones(len(at), np.int64)))
                size += len(at)
                if size > HELD:
                    yield built()
                    size = 0
        if size:
            yield built()

    return documents.mapInArrow(run, "range int, automaton binary")


def _united(least: int) -> Callable[[pa.Table], pa.Table]:
    def unite(table: pa.Table) -> pa.Table:
        parts = map(CountAutomaton.loads, table.column("automaton").to_pylist())
        whole = CountAutomaton.union(parts).pruned(least)
        return pa.table({"range": table.column("range").slice(0, 1), "automaton": pa.array([whole.dumps()], pa.binary())})
    return unite


def _split(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)


def phrase_counts(automata: DataFrame, words: WordTable, n_ranges: int, least: int) -> DataFrame:
    """All frequent phrases with the counts of their parts.

    Returns the hashes of the words (``third`` is null for pairs), count ``a``,
    counts of the parts at the first and second cut (``l1``, ``r1``, ``l2``,
    ``r2``) and ``longest``, the count of the most frequent longer phrase around it.
    """
    tail = "range int, pair long, before long, a long, head long"

    def tails(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Phrases of three words, sent to the range of their last two."""
        known = words.open()
        for batch in batches:
            for data in batch.column("automaton").to_pylist():
                automaton = CountAutomaton.loads(data)
                pairs, thirds, counts = automaton.sequences()
                heads = np.repeat(automaton.pair_counts(), np.diff(np.append(np.unique(pairs, return_index=True)[1], len(pairs))))
                told = thirds > 0
                first, second = _split(pairs[told])
                third = thirds[told].astype(np.int64) - 1
                yield pa.RecordBatch.from_pydict({
                    "range": pa.array(known.ranges(second, third, n_ranges), pa.int32()),
                    "pair": ((second.astype(np.uint64) << np.uint64(32)) | third.astype(np.uint64)).view(np.int64),
                    "before": first, "a": counts[told], "head": heads[told]})

    def score(asked: pa.Table, stored: pa.Table) -> pa.Table:
        """Look up the last two words of longer phrases here, and list this range's own pairs."""
        known = words.open()
        automaton = CountAutomaton.loads(stored.column("automaton")[0].as_py())
        pairs, counts = automaton.pairs(), automaton.pair_counts()
        at = np.searchsorted(pairs, asked.column("pair").to_numpy().view(np.uint64))
        a, head, before = (asked.column(x).to_numpy() for x in ("a", "head", "before"))
        longest = np.zeros(len(pairs), np.int64)
        np.maximum.at(longest, at, a)
        owners, thirds, own = automaton.sequences()
        told = thirds > 0
        np.maximum.at(longest, np.searchsorted(pairs, owners[told]), own[told])
        first, second = _split(pairs)
        hashes, number = (np.concatenate(x) for x in zip(*(known.blocks.take(x, 0, 1) for x in (first, second, before))))
        n, m = len(pairs), len(a)
        key1, key2, key3 = (hashes[:n].view(np.int64), hashes[n:2 * n].view(np.int64), hashes[2 * n:].view(np.int64))
        f1, f2, f3 = (x.astype(np.int64) for x in (number[:n], number[n:2 * n], number[2 * n:]))
        none = pa.nulls(n, pa.int64())
        two = pa.table({"first": key1, "second": key2, "third": none, "a": counts, "l1": f1, "r1": f2, "l2": none, "r2": none,
                        "longest": longest})
        three = pa.table({"first": key3, "second": key1[at], "third": key2[at], "a": a, "l1": f3, "r1": counts[at],
                          "l2": head, "r2": f2[at], "longest": np.zeros(m, np.int64)})
        return pa.concat_tables([two, three])

    asked = automata.mapInArrow(tails, tail)
    return (asked.groupBy("range").cogroup(automata.groupBy("range")).applyInArrow(
        score, "first long, second long, third long, a long, l1 long, r1 long, l2 long, r2 long, longest long"))


def _score(left: str, right: str) -> Column:
    """floor(1000000 a a / (left right)) in whole numbers of up to 38 digits."""
    a, l, r = (F.col(c).cast("decimal(18,0)") for c in ("a", left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)


def find_collocations(documents: DataFrame, least: int = LEAST_COUNT, top: int = TOP, covered: int = COVERED) -> DataFrame:
    """The best collocations of each language.

    A phrase of ``least`` or more occurrences is cut in two parts where its
    score, a million times a² / (l r), is lowest; a, l and r count the phrase
    and its parts.  It goes if a longer phrase with at least ``covered`` percent
    of its occurrences holds it.  Returns lang, rank, phrase, a, l, r, n (all
    words of the language) and score, ``top`` rows for each language.

    A null language is ``und``, null and empty texts have no words, and repeated
    rows count again.  An empty table gives an empty one.  Columns besides lang
    and text are ignored.
    """
    spark, folder = documents.sparkSession, run_location(documents.sparkSession, "collocations")
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    count_words(texts).write.parquet(f"{folder}/words")
    all_words = spark.read.parquet(f"{folder}/words")
    frequent = all_words.where(F.col("n") >= least)
    n_blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    words = WordTable.of(folder, "counts", write_blocks(block_rows(frequent, spread(n_blocks)), folder, "counts"))
    n_ranges = words.totals[-1] // RANGE_OCCURRENCES + 1

    (shard_automata(texts, words, n_ranges).repartition(n_ranges, "range")
     .groupBy("range").applyInArrow(_united(least), "range int, automaton binary").write.parquet(f"{folder}/automata"))
    phrases = phrase_counts(spark.read.schema("range int, automaton binary").parquet(f"{folder}/automata"), words, n_ranges, least)

    second_cut = F.coalesce(F.col("score2") < F.col("score1"), F.lit(False))
    scored = (phrases.where(100 * F.col("longest") < covered * F.col("a"))
              .withColumns({"score1": _score("l1", "r1"), "score2": _score("l2", "r2")})
              .select("first", "second", "third", "a", *(F.when(second_cut, F.col(f"{x}2")).otherwise(F.col(f"{x}1")).alias(x)
                                                         for x in ("l", "r", "score"))))
    word = lambda place: frequent.select(F.col("key").alias(place), F.col("word").alias(f"{place}_word"))
    best = [F.col("score").desc(), F.col("a").desc()]
    by_language = Window.partitionBy("lang")
    close = (scored.join(frequent.select(F.col("key").alias("first"), "lang", F.col("word").alias("first_word")), "first")
             .withColumn("place", F.rank().over(by_language.orderBy(*best))).where(F.col("place") <= top))
    named = (close.join(word("second"), "second").join(word("third"), "third", "left")
             .withColumn("phrase", F.concat_ws(" ", "first_word", "second_word", "third_word"))
             .withColumn("rank", F.row_number().over(by_language.orderBy(*best, "phrase")).cast("long")).where(F.col("rank") <= top))
    sizes = all_words.groupBy("lang").agg(F.sum("n").alias("n"))
    return named.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collocations of all ``documents``."""
    return find_collocations(spark.read.parquet(f"{source_dir}/documents.parquet"))
