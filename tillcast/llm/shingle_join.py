"""Joins documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

Shingles are hashed into groups, and a document is a point: the number of its
shingles in each group.  Two documents share at most the sum of the smaller
counts of every group, so a tree over the points, with the largest counts of
each branch, leaves out most pairs without looking at their shingles.  The
pairs it leaves are compared shingle by shingle.

A tree can't hold all documents of a cluster, so those that could be similar
are first brought together.  Similar sets differ in few shingles, which leaves
some groups of a finer division untouched; documents meet wherever they have
a group with the same shingles in it.  At the least similarity joined, each of
64 groups stays untouched with a chance of 0.24 or more, so a pair is missed
with a chance of about 1 in 40 million, and more alike pairs far less often.

Equal sets are joined before all that, by a digest, and stand for one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.components import group_components, local_components, meetings
from tillcast.llm.grouped_batches import groups
from tillcast.llm.text_arrays import TextSlice, mix, slices, text_of_word, windows
from tillcast.session import run_location

SIZE = 5
KEYS = 64
#: Similarity as a fraction: 100 * common >= 75 * all.
PART, WHOLE = 75, 100
CHUNK = 4096
LEAF = 32
BRANCHES = 16


def shingles(part: TextSlice, size: int = SIZE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, text by text, and their number per text.

    Words are lower-cased from A to Z.  A text with fewer words than ``size``
    has one shingle, all its words; one without words has none.
    """
    part = part.lowered()
    starts, ends, counts = part.words()
    word, text = part.hashes(starts, ends), text_of_word(counts)
    found, at = windows(word, counts, size)
    hashes, owner = [found], [text[at]]
    for short in range(1, size):
        pick = (counts == short)[text]
        found, at = windows(word[pick], np.where(counts == short, short, 0), short)
        hashes.append(found)
        owner.append(text[pick][at])
    hashes, owner = np.concatenate(hashes), np.concatenate(owner)
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order], kind="stable")]
    hashes, owner = hashes[order], owner[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[first], np.bincount(owner[first], minlength=len(part)).astype(np.int64)


def meeting_keys(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which similar sets meet, set by set, and their number per set.

    Sets divide their shingles into groups by the power of two at or below
    their size, and by that at or below 4/3 of it: similar sizes have one of
    these in common.  Small sets are divided again and again until there are
    ``KEYS`` groups, large ones use the first ``KEYS`` of their groups.
    """
    n = len(counts)
    base = np.floor(np.log2(np.maximum(counts, 1))).astype(np.int64)
    above = np.floor(np.log2(np.maximum(counts * 4 / 3, 1))).astype(np.int64)
    owner = text_of_word(counts)
    keys = np.zeros((n, 2, KEYS), np.uint64)
    for side, level in enumerate((base, above)):
        if side:
            level = np.where(above > base, above, -1)
        n_groups = np.maximum(4, (1 << (np.maximum(level, 0) + 1)) // 5)
        for turn in range(KEYS // 4):
            live = (level >= 0) & (turn * n_groups < KEYS)
            if not live.any():
                break
            pick = live[owner]
            mine, h = owner[pick], mix(hashes[pick], turn + 1)
            group = ((h >> np.uint64(32)) * n_groups[mine].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            group += turn * n_groups[mine]
            inside = group < KEYS
            np.add.at(keys.reshape(-1), (mine[inside] * 2 + side) * KEYS + group[inside], mix(h[inside]))
        salt = mix((np.maximum(level, 0)[:, None] * KEYS + np.arange(KEYS)).astype(np.uint64))
        keys[:, side] = np.where(keys[:, side] != 0, mix(keys[:, side] + salt), 0)
    flat = keys.reshape(n, 2 * KEYS)
    return flat[flat != 0], (flat != 0).sum(1)


def group_counts(hashes: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """The point of each set: shingles in each of a power of two of groups, one to two in each on average."""
    width = 1 << np.maximum(np.floor(np.log2(np.maximum(counts, 1))).astype(np.int64), 4)
    place = np.cumsum(width) - width
    owner = text_of_word(counts)
    group = ((mix(hashes, 99) >> np.uint64(32)) * width[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    flat = np.bincount(place[owner] + group, minlength=int(width.sum()))
    if len(flat) and flat.max() > 255:  # beyond any chance for distinct hashes
        raise OverflowError("a group of shingles needs more than one byte")
    flat = flat.astype(np.uint8)
    return np.split(flat, place[1:]) if len(counts) else []


def same_width(points: list[np.ndarray]) -> np.ndarray:
    """Points as one matrix, with the groups of wider ones added up to the width of the narrowest."""
    least, most = min(map(len, points)), max(map(len, points))
    kind = np.uint16 if most < 1 << 14 else np.uint32  # a set has less than two shingles for each of its groups
    return np.stack([p if len(p) == least else p.reshape(least, -1).sum(1, dtype=kind) for p in points]).astype(kind)


class CountTree:
    """An R-tree over count points that finds those which could share enough with a given one.

    Leaves hold up to ``LEAF`` neighbouring points and inner nodes up to
    ``BRANCHES`` neighbouring nodes.  Each has the largest counts and the
    smallest set below it, so a search goes on only below nodes that could
    share enough.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.points, self.sizes = points, sizes
        self.leaf = np.zeros(len(points), np.int64)
        tops, least = [], []
        parts = [np.arange(len(points))]
        while parts:
            part = parts.pop()
            if len(part) > LEAF:
                spread = points[part].max(0) - points[part].min(0)
                order = part[np.argsort(points[part, int(spread.argmax())], kind="stable")]
                parts += [order[:len(order) // 2], order[len(order) // 2:]]
            else:
                self.leaf[part] = len(tops)
                tops.append(points[part].max(0))
                least.append(sizes[part].min())
        self.levels = [(np.stack(tops), np.array(least))]
        while len(self.levels[-1][0]) > BRANCHES:
            tops, least = self.levels[-1]
            first = np.arange(0, len(tops), BRANCHES)
            self.levels.append((np.maximum.reduceat(tops, first), np.minimum.reduceat(least, first)))

    def _leaves(self, i: int) -> np.ndarray:
        """Which leaves could hold a point similar to point i, from the top of the tree down."""
        open_ = np.ones(len(self.levels[-1][0]), bool)
        for tops, least in reversed(self.levels):
            if len(open_) < len(tops):
                open_ = np.repeat(open_, BRANCHES)[:len(tops)]
            at = np.flatnonzero(open_)
            open_[at] = self._enough(i, tops[at], least[at])
        return open_

    def _enough(self, i: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        common = np.minimum(others, self.points[i]).sum(1, dtype=np.int64)
        return (WHOLE + PART) * common >= PART * (self.sizes[i] + sizes)

    def near(self, i: int, rest: np.ndarray) -> np.ndarray:
        """Which of the points ``rest`` could be similar to point i."""
        out = np.ones(len(rest), bool)
        if len(self.levels[0][0]) > 1:
            out = self._leaves(i)[self.leaf[rest]]
        left = np.flatnonzero(out)
        out[left] = self._enough(i, self.points[rest[left]], self.sizes[rest[left]])
        return out


def similar_parts(sets: list[np.ndarray]) -> np.ndarray:
    """Exact components of similar sets: the lowest number of each one's component."""
    counts = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    tree = CountTree(same_width(group_counts(flat, counts)), counts)
    number = np.unique(flat, return_inverse=True)[1]
    ends = np.cumsum(counts)
    each = np.split(number, ends[:-1])
    held = np.zeros(int(number.max()) + 1, bool)

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        out = tree.near(i, rest)
        left = rest[out]
        if len(left):
            held[each[i]] = True
            common = np.array([np.count_nonzero(held[each[j]]) for j in left.tolist()])
            held[each[i]] = False
            out[out] = WHOLE * common >= PART * (counts[i] + counts[left] - common)
        return out

    return local_components(len(sets), linked)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), values.view(np.int64))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, part in slices(batch.column("text")):
            hashes, counts = shingles(part)
            owner = text_of_word(counts)
            digest = np.zeros((2, len(part)), np.uint64)
            for k in range(2):
                np.add.at(digest[k], owner, mix(hashes, 7 + k))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(at, len(part)), pa.array(counts), *(pa.array(d.view(np.int64)) for d in digest),
                 _lists(*meeting_keys(hashes, counts)), pa.array([p.tobytes() for p in group_counts(hashes, counts)], pa.binary())],
                names=["doc_id", "n_shingles", "digest_a", "digest_b", "keys", "point"])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each document with the first of those it could be similar to, group by group."""
    for table in groups(batches, "block"):
        ids = table.column("id").to_numpy()
        points = same_width([np.frombuffer(p, np.uint8) for p in table.column("point").to_pylist()])
        tree = CountTree(points, table.column("n_shingles").to_numpy())
        label = local_components(len(ids), tree.near)
        far = label != np.arange(len(ids))
        yield pa.RecordBatch.from_pydict({"a": ids[far], "b": ids[label[far]]})


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each document with the first of those it is similar to, directly or through others."""
    for table in groups(batches, "block"):
        ids = table.column("id").to_numpy()
        label = similar_parts([np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()])
        far = label != np.arange(len(ids))
        yield pa.RecordBatch.from_pydict({"a": ids[far], "b": ids[label[far]]})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, part in slices(batch.column("text")):
            hashes, counts = shingles(part)
            each = np.split(hashes, np.cumsum(counts)[:-1])
            yield pa.RecordBatch.from_arrays([batch.column("id").slice(at, len(part)),
                                              pa.array([s.tobytes() for s in each], pa.binary())], names=["id", "shingles"])


def similar_documents(documents: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Component of every document under links between similar ones.

    Returns doc_id, n_shingles and ``component_id``, the smallest doc_id that
    links reach.  A null text, or one without words, has no shingles and is
    linked with nothing.  Rows with the same doc_id count as one document if
    their texts agree.  More than ``chunk`` possibly similar documents are
    compared in pairs of chunks, by many tasks.
    """
    spark = documents.sparkSession
    folder = run_location(spark, "shingle_join")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    sketches = written(documents.select("doc_id", "text").mapInArrow(
        _sketch, "doc_id long, n_shingles long, digest_a long, digest_b long, keys array<long>, point binary"), "sketches")
    digest = ["n_shingles", "digest_a", "digest_b"]
    copies = written(sketches.where("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("id")), "copies")
    distinct = sketches.join(copies.select("id"), F.col("doc_id") == F.col("id"), "left_semi").dropDuplicates(["doc_id"])

    points = distinct.select(F.col("doc_id").alias("id"), "n_shingles", "point")
    met = written(meetings(distinct.select(F.col("doc_id").alias("id"), "keys")), "meetings")
    near = group_components(met, points, _candidates, chunk)
    clusters = written(near.join(near.groupBy("component").agg(F.count("*").alias("n")), "component")
                       .select("id", F.col("component").alias("cluster"), "n"), "clusters")

    # Few texts are in a cluster.  They are picked by a table of bare ids, which is most often small enough to broadcast.
    picked = written(clusters.select("id"), "picked")
    sets = (documents.select(F.col("doc_id").alias("id"), "text").join(picked, "id", "left_semi")
            .mapInArrow(_sets, "id long, shingles binary"))
    found = group_components(clusters, sets, _verify, chunk)
    return (sketches.select("doc_id", *digest).join(copies, digest, "left")
            .join(found, "id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id")))


def document_similarity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of similar documents among all ``documents``."""
    return similar_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
