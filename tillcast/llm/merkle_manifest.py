"""A Merkle manifest of a table: one root digest, and short proofs that a row belongs to it.

Every row is a leaf.  The rows of a group (a language, say) are put in order
and every ``fanout`` digests in a row are hashed to the digest above them,
until one is left; the groups' digests are hashed to the root in the same way.
A record of a digest and its children is stored for every inner node.  Records
of up to ``PAGE_NODES`` neighbouring leaves and all that is between them and
one node above lie together in a page, found by the digest of that node.

Proofs are made by descent.  From the root on, the digits of a row's rank say
which child to follow, and the children left aside are collected.  All rows
asked for go down together, so every page is read once, and no task gets more
than a page's share of them, however large a group is.  Turned round, the
collected steps lead from the row up to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.session import run_location

PAGE_NODES = 1024
#: Bytes of a digest.
SIZE = 32
PAGE = "tree long, page long, top binary, levels int, digests array<binary>, children array<binary>"
PATH = "array<binary>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: for each column ``-`` if it is null, else its length in bytes, a colon and its value."""
    fields = [F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")) for c in columns]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(f, F.lit("-")) for f in fields)), 256))


def parent(children: bytes) -> bytes:
    """Digest of a run of digests, hashed as hexadecimal text."""
    return hashlib.sha256(children.hex().encode()).digest()


def height(size: int, fanout: int) -> int:
    """Levels between ``size`` nodes and the one above them all."""
    levels = 0
    while size > 1:
        size, levels = -(-size // fanout), levels + 1
    return levels


def fold(digest: bytes, path: list[bytes]) -> bytes:
    """The root that a leaf's digest leads to.

    Each step of ``path`` is one byte for the place among its siblings, and the siblings' digests.
    """
    for step in path:
        at = 1 + step[0] * SIZE
        digest = parent(step[1:at] + digest + step[at:])
    return digest


@dataclass(frozen=True)
class Manifest:
    """Where the tables of a manifest are: leaves, and pages of the groups' trees and of the tree above them."""

    folder: str
    fanout: int
    page_levels: int
    depth: int
    top_depth: int
    root: bytes

    @property
    def width(self) -> int:
        return self.fanout ** self.page_levels


def _ranked(sorted_leaves: DataFrame) -> DataFrame:
    """Adds ``tree`` (number of the group in order), ``size`` (rows of the group) and ``rank`` in it.

    Leaves lie in order by ``place``, which counts rows within a partition.
    The windows run over one row for each group and partition.
    """
    part, row = F.shiftrightunsigned("place", 33).alias("part"), F.col("place").bitwiseAND((1 << 33) - 1).alias("row")
    leaves = sorted_leaves.select("*", part, row)
    group = Window.partitionBy("group")
    counted = (leaves.groupBy("group", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
               .select(F.col("group").alias("its_group"), F.col("part").alias("its_part"), "first",
                       F.sum("n").over(group).alias("size"),
                       F.coalesce(F.sum("n").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
                       (F.dense_rank().over(Window.orderBy(F.col("group").asc_nulls_first())) - 1).cast("long").alias("tree")))
    return (leaves.join(counted, (F.col("part") == F.col("its_part")) & F.col("group").eqNullSafe(F.col("its_group")))
            .select("tree", "size", (F.col("before") + F.col("row") - F.col("first")).alias("rank"), "digest", "carried"))


def _write_pages(nodes: DataFrame, folder: str, fanout: int, page_levels: int) -> int:
    """Write the trees over ``nodes`` (tree, size, rank, digest), one table for each level of pages; returns their number."""
    spark, width = nodes.sparkSession, fanout ** page_levels
    largest = nodes.agg(F.max("size")).first()[0] or 0
    depth = max(1, -(-height(largest, fanout) // page_levels))

    def build(level: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                for row in batch.to_pylist():
                    levels = min(max(height(row["size"], fanout) - level * page_levels, 0), page_levels)
                    here, digests, children = [n["digest"] for n in row["nodes"]], [], []
                    for _ in range(levels):
                        runs = [b"".join(here[i:i + fanout]) for i in range(0, len(here), fanout)]
                        here = [parent(r) for r in runs]
                        digests, children = digests + here, children + runs
                    out.append({"tree": row["tree"], "page": row["page"], "size": row["size"], "top": here[0],
                                "levels": levels, "digests": digests, "children": children})
                yield pa.RecordBatch.from_pylist(out, schema=schema)
        return run

    binaries = pa.list_(pa.binary())
    schema = pa.schema([("tree", pa.int64()), ("page", pa.int64()), ("top", pa.binary()), ("levels", pa.int32()),
                        ("digests", binaries), ("children", binaries), ("size", pa.int64())])
    for level in range(depth):
        (nodes.groupBy("tree", "size", F.floor(F.col("rank") / width).alias("page"))
         .agg(F.sort_array(F.collect_list(F.struct("rank", "digest"))).alias("nodes"))
         .mapInArrow(build(level), f"{PAGE}, size long").write.parquet(f"{folder}/{level}"))
        nodes = (spark.read.schema(f"{PAGE}, size long").parquet(f"{folder}/{level}")
                 .select("tree", "size", F.col("page").alias("rank"), F.col("top").alias("digest")))
    return depth


def write_manifest(rows: DataFrame, group: Column, order: Column, digest: Column, carried: Column,
                   fanout: int = 2, page_nodes: int = PAGE_NODES) -> Manifest:
    """Write the manifest of a table under the shared folder.

    Every row is a leaf with the given ``digest`` (see ``row_digest``).  Leaves
    of a group go by ``order``, nulls first, then by digest, so that rows with
    equal keys have a place too; groups go in order, null first.  ``carried`` is
    kept with the leaf for those who ask for proofs.  The manifest of an empty
    table has an empty root.
    """
    if not 2 <= fanout <= 256:
        raise ValueError("fanout must be from 2 to 256")
    spark, folder = rows.sparkSession, run_location(rows.sparkSession, "manifest")
    rows.select(group.alias("group"), order.alias("key"), digest.alias("digest"), carried.alias("carried")).write.parquet(f"{folder}/rows")
    keys = [F.col("group").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("digest")]
    (spark.read.parquet(f"{folder}/rows").repartitionByRange(*keys).sortWithinPartitions(*keys)
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/leaves"))
    page_levels = 1
    while fanout ** (page_levels + 1) <= page_nodes:
        page_levels += 1
    depth = _write_pages(leaves(spark, folder), f"{folder}/pages", fanout, page_levels)
    tops = spark.read.schema(PAGE).parquet(f"{folder}/pages/{depth - 1}").select(F.col("tree").alias("rank"), F.col("top").alias("digest"))
    above = tops.select(F.lit(0).cast("long").alias("tree"), F.lit(tops.count()).cast("long").alias("size"), "rank", "digest")
    top_depth = _write_pages(above, f"{folder}/top", fanout, page_levels)
    root = spark.read.schema(PAGE).parquet(f"{folder}/top/{top_depth - 1}").first()
    return Manifest(folder, fanout, page_levels, depth, top_depth, bytes(root.top) if root else b"")


def leaves(spark: SparkSession, folder: str) -> DataFrame:
    """tree, size, rank, digest and carried of every leaf."""
    return _ranked(spark.read.parquet(f"{folder}/leaves"))


def _descend(manifest: Manifest, pages: str, depth: int, starts: DataFrame, asked: DataFrame) -> DataFrame:
    """Go down from the top of each tree to the nodes asked for.

    ``starts`` has tree, digest and path so far; ``asked`` has tree, rank and
    ``request``, which is handed on.  Returns tree, rank, digest, path from
    the top on, and request.
    """
    spark, fanout, width = starts.sparkSession, manifest.fanout, manifest.width

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("wanted")
            requests = wanted.flatten()
            ends = np.cumsum(np.asarray(wanted.value_lengths())).tolist()
            ranks, digests, paths = requests.field("rank").to_pylist(), [], []
            rows = zip([0, *ends], ends, batch.column("digest").to_pylist(), batch.column("path").to_pylist(),
                       batch.column("levels").to_pylist(), batch.column("digests").to_pylist(), batch.column("children").to_pylist())
            for a, b, top, before, levels, known, below in rows:
                records = dict(zip(known, below))
                for rank in ranks[a:b]:
                    digest, path = top, before.copy()
                    for level in reversed(range(levels)):
                        digit, children = rank // fanout ** level % fanout, records[digest]
                        at = digit * SIZE
                        digest = children[at:at + SIZE]
                        path.append(bytes([digit]) + children[:at] + children[at + SIZE:])
                    digests.append(digest)
                    paths.append(path)
            trees = np.repeat(batch.column("tree").to_numpy(), np.diff([0, *ends]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(trees), requests.field("rank"), pa.array(digests, pa.binary()), pa.array(paths, pa.list_(pa.binary())),
                 requests.field("request")], names=["tree", "rank", "digest", "path", "request"])

    here = starts.select("tree", F.lit(0).cast("long").alias("rank"), "digest", "path")
    for level in reversed(range(depth)):
        below = asked
        if level:  # the pages on the way, each once for all that is asked for below it
            below = (asked.select("tree", F.floor(F.col("rank") / width ** level).alias("rank")).distinct()
                     .withColumn("request", F.lit(None).cast("int")))
        request = below.schema["request"].dataType.simpleString()
        below = (below.groupBy("tree", F.floor(F.col("rank") / width).alias("page"))
                 .agg(F.collect_list(F.struct("rank", "request")).alias("wanted")))
        stored = (spark.read.schema(PAGE).parquet(f"{pages}/{level}").dropDuplicates(["top"])
                  .select("top", "levels", "digests", "children"))
        here = (here.withColumnRenamed("rank", "page").join(stored, F.col("digest") == F.col("top")).join(below, ["tree", "page"])
                .select("tree", "digest", "path", "levels", "digests", "children", "wanted")
                .mapInArrow(follow, f"tree long, rank long, digest binary, path {PATH}, request {request}"))
    return here


def proofs(manifest: Manifest, asked: DataFrame) -> DataFrame:
    """Proofs of the leaves asked for by ``tree``, ``rank`` and a column ``request`` of any type.

    Returns request, ``leaf`` and ``subroot`` (digests of the leaf and its group) and ``path``,
    the steps from the leaf up to the root (see ``fold``).
    """
    spark = asked.sparkSession
    start = spark.createDataFrame([(0, bytearray(manifest.root), [])], f"tree long, digest binary, path {PATH}")
    trees = asked.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank")).distinct().withColumn("request", F.lit(0))
    groups = (_descend(manifest, f"{manifest.folder}/top", manifest.top_depth, start, trees)
              .select(F.col("rank").alias("tree"), "digest", "path"))
    groups.write.parquet(folder := run_location(spark, "proofs"))
    groups = spark.read.schema(groups.schema).parquet(folder)
    found = _descend(manifest, f"{manifest.folder}/pages", manifest.depth, groups, asked)
    return (found.join(groups.select("tree", F.col("digest").alias("subroot")), "tree")
            .select("request", F.col("digest").alias("leaf"), "subroot", F.reverse("path").alias("path")))


def check_rows(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """Check every row against the manifest by the digest it has now.

    The manifest must carry a struct of ``doc_id`` and ``received``, the digest
    of the row as it was read or sent later.  Returns doc_id, leaf, subroot,
    root, ``proof_sha256`` (digest of the siblings on the way up),
    ``folded_root`` (where the received digest leads to) and ``verified``;
    digests are hexadecimal text.
    """
    asked = leaves(spark, manifest.folder).select("tree", "rank", F.col("carried").alias("request"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, received = batch.column("path").to_pylist(), batch.column("received").to_pylist()
            roots = [fold(digest, path) for digest, path in zip(received, paths)]
            siblings = [parent(b"".join(step[1:] for step in path)).hex() for path in paths]
            text = {"leaf": batch.column("leaf").to_pylist(), "subroot": batch.column("subroot").to_pylist(),
                    "root": [manifest.root] * len(batch)}
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), **{k: pa.array([d.hex() for d in v], pa.string()) for k, v in text.items()},
                 "proof_sha256": pa.array(siblings, pa.string()), "folded_root": pa.array([r.hex() for r in roots], pa.string()),
                 "verified": pa.array([r == manifest.root for r in roots], pa.bool_())})

    return (proofs(manifest, asked).select("request.doc_id", "request.received", "leaf", "subroot", "path")
            .mapInArrow(check, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
                               "folded_root string, verified boolean"))
