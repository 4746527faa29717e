"""Quality classifier by importance resampling.

Two generative models over hashed n-grams are counted: one of good example
documents, one of all documents.  A document's importance weight is the ratio
of its probabilities under the two, taken per n-gram so that length doesn't
decide.  Drawing k documents in proportion to their weights without
replacement is the same as adding Gumbel noise to the log weights and taking
the k largest sums, which is how the draw is made here.

N-grams are byte trigrams and word pairs; a word repeated at once counts as
one and the same pair whatever the word, so that stuttering text is seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.text_arrays import TextSlice, mix, slices, text_of_word
from tillcast.session import run_location

BITS = 16
BUCKETS = 1 << BITS
#: N-grams that one document counts for; noise is small next to the weight of this many.
SHARPNESS = 400.0
#: Log weight of a text without words.
WORTHLESS = -1e6
EXAMPLES = 20_000
#: Held-out examples of each kind that it takes to find the cut; with fewer, all examples find it.
LEAST_HELD_OUT = 20
SEED = 29


def ngrams(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all n-grams, trigrams below word pairs, and the text each is from."""
    data = part.data.astype(np.uint32)
    text = text_of_word(np.diff(part.offsets))
    near = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)
    near = (near ^ (near >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - BITS)
    inside = text[:-2] == text[2:]
    starts, ends, counts = part.words()
    word, owner = part.hashes(starts, ends), text_of_word(counts)
    pair = np.where(word[1:] == word[:-1], np.uint64(0), mix(word[:-1]) + word[1:])
    pair = (mix(pair) >> np.uint64(64 - BITS)).astype(np.uint32) + np.uint32(BUCKETS)
    joined = owner[1:] == owner[:-1]
    return np.concatenate([near[inside], pair[joined]]), np.concatenate([text[:-2][inside], owner[1:][joined]])


def ngram_counts(documents: DataFrame) -> np.ndarray:
    """Counts of all hash buckets over all texts; each task sends one row for each bucket it met."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 * BUCKETS, np.int64)
        for batch in batches:
            for _, part in slices(batch.column("text")):
                sums += np.bincount(ngrams(part)[0], minlength=len(sums))
        met = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"bucket": met, "n": sums[met]})

    rows = (documents.select("text").mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())  # at most 2 * BUCKETS rows
    out = np.zeros(2 * BUCKETS)
    out[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return out


@dataclass(frozen=True)
class Weights:
    """Log probability ratio of each hash bucket, and the least log weight of a document like the examples."""

    ratios: np.ndarray
    least: float = -np.inf

    def of(self, texts: pa.Array) -> np.ndarray:
        """Log importance weight of each text; ``WORTHLESS`` for one without words."""
        out = np.zeros(len(texts))
        for at, part in slices(texts):
            bucket, text = ngrams(part)
            n = np.where(part.words()[2] > 0, np.bincount(text, minlength=len(part)), 0)
            total = np.bincount(text, self.ratios[bucket], len(part))
            out[at:at + len(part)] = np.where(n > 0, SHARPNESS * total / np.maximum(n, 1), WORTHLESS)
        return out


def best_cut(good: np.ndarray, bad: np.ndarray) -> float:
    """The weight that parts good from bad examples with the highest mean accuracy; halfway in the widest such gap."""
    if len(good) == 0 or len(bad) == 0:
        return -np.inf
    values = np.concatenate([good, bad])
    order = np.argsort(values, kind="stable")
    gains = np.concatenate([np.full(len(good), -1 / len(good)), np.full(len(bad), 1 / len(bad))])[order]
    score, values = np.cumsum(gains)[:-1], values[order]
    best = np.flatnonzero(np.isclose(score, score.max()))
    best = best[np.argmax(values[best + 1] - values[best])]
    return float(values[best] + values[best + 1]) / 2


def fit_weights(documents: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> Weights:
    """Count both models over all texts and find the weight that parts good from bad examples.

    ``labels`` has doc_id and quality, 1 for good.  At most ``examples`` of
    them are used, those with the smallest hashed ids, for the model of good
    text and for the cut; a quarter of them is held out from the model and
    finds the cut, as a model thinks too well of texts that it was made from.
    The model of all text is counted over all documents.
    Without good or without bad examples no document is rejected.
    """
    known = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg(F.max("quality").cast("int").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples))
    labelled = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")  # ``examples`` rows at most
    held_out = F.xxhash64("doc_id", F.lit("cut")) % 4 == 0
    target, raw = ngram_counts(labelled.where((F.col("quality") == 1) & ~held_out)), ngram_counts(documents)
    ratios = np.zeros(2 * BUCKETS)
    for kind in (slice(0, BUCKETS), slice(BUCKETS, None)):
        p, q = target[kind] + 1, raw[kind] + 1
        ratios[kind] = np.log(p / p.sum()) - np.log(q / q.sum())
    weights = Weights(ratios)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"good": pc.equal(batch.column("quality"), 1), "held_out": batch.column("held_out"),
                                              "weight": weights.of(batch.column("text"))})

    found = (labelled.select("text", "quality", held_out.alias("held_out"))
             .mapInArrow(weigh, "good boolean, held_out boolean, weight double").toPandas())
    apart = found[found.held_out]
    if min(apart.good.sum(), (~apart.good).sum()) >= LEAST_HELD_OUT:
        found = apart
    return Weights(ratios, best_cut(found.weight[found.good].to_numpy(), found.weight[~found.good].to_numpy()))


def kth_largest(values: DataFrame, k: int, parts: int = 1024) -> float:
    """The k-th largest value of a one-column table, by counting in ever narrower ranges."""
    name = values.columns[0]
    low, high = values.agg(F.min(name), F.max(name)).first()
    while low < high:
        step = (high - low) / parts
        if low + step == low:
            break
        place = F.least(F.floor((F.col(name) - low) / step), F.lit(parts - 1))
        counts = dict(values.where(F.col(name).between(low, high)).groupBy(place.alias("place"))
                      .agg(F.struct(F.count("*"), F.min(name), F.max(name))).collect())  # at most ``parts`` rows
        for i in sorted(counts, reverse=True):
            n, least, most = counts[i]
            if n >= k:
                low, high = least, most
                break
            k -= n
    return low


def resample(documents: DataFrame, weights: Weights, seed: int = SEED) -> tuple[DataFrame, float]:
    """Log weight and noisy log weight of every document, and the noisy weight from which documents are drawn.

    As many documents are drawn as have a weight like the good examples.
    Noise depends on doc_id and ``seed`` alone, so reruns agree.
    """

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = weights.of(batch.column("text"))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "weight": weight,
                                              "drawn_by": weight + gumbel(batch.column("doc_id"), seed)})

    path = run_location(documents.sparkSession, "quality_weights")
    schema = "doc_id long, weight double, drawn_by double"
    documents.select("doc_id", "text").mapInArrow(weigh, schema).write.parquet(path)
    scored = documents.sparkSession.read.schema(schema).parquet(path)
    k = scored.where(F.col("weight") >= weights.least).count()
    return scored, kth_largest(scored.select("drawn_by"), k) if k else np.inf


def gumbel(ids: pa.Array, seed: int) -> np.ndarray:
    """Standard Gumbel noise for each id; a null id counts as 0."""
    bits = mix(ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64), seed)
    return -np.log(-np.log(((bits >> np.uint64(11)).astype(float) + 0.5) / 2**53))


def classify_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, log importance weight and whether the draw keeps the document.

    Null and empty texts are rejected, unless there are no examples to judge by.
    """
    scored, least = resample(documents, fit_weights(documents, labels))
    return scored.select("doc_id", "weight", (F.col("drawn_by") >= least).alias("kept"))


def drawn_documents(documents: DataFrame, labels: DataFrame, seed: int = SEED) -> DataFrame:
    """The documents that the draw keeps, with all their columns.

    Weights are worked out again while reading, which is cheaper than
    shuffling the texts to join them with the outcome.
    """
    weights = fit_weights(documents, labels)
    _, least = resample(documents, weights, seed)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(weights.of(batch.column("text")) + gumbel(batch.column("doc_id"), seed) >= least))

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify all ``documents``, with the good ones of ``labels`` as examples."""
    return classify_quality(spark.read.parquet(f"{source_dir}/documents.parquet"),
                            spark.read.parquet(f"{source_dir}/labels.parquet"))
