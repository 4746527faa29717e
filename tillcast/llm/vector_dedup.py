"""Finds near-duplicate embeddings by Euclidean hashing and exact cosine checks.

A normalised vector is projected on random Gaussian directions, and each
projection is cut into steps of equal width.  Close vectors fall into the same
step more often than distant ones.  A table joins several such steps into one
key; vectors that share a key in any table are compared exactly.

For two vectors of cosine 0.95 one step agrees with a chance of 0.87, all 18
steps of a table with 0.09, and at least one of 64 tables with 0.997; for
cosine 0.98 it is over 0.99999.  Unrelated vectors share a table's key with a
chance of 2 in a million.  More vectors want more steps and more tables.

Links are then counted anew among all members of a component, so that the
count doesn't rest on which of its pairs the tables happened to bring together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.components import chunk_pairs, group_components, local_components, meetings
from tillcast.llm.grouped_batches import groups
from tillcast.llm.text_arrays import mix
from tillcast.session import run_location

LEAST_COSINE = 0.95
TABLES = 64
STEPS = 18
WIDTH = 2.0
CHUNK = 2048
SEED = 5


def unit_vectors(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Vectors in double precision, scaled to length 1."""
    out = []
    for v in column.to_pylist():
        x = np.array(v, float)
        x /= np.abs(x).max()
        out.append(x / np.sqrt(x @ x))
    return out


def table_keys(vectors: np.ndarray, tables: int = TABLES, steps: int = STEPS, width: float = WIDTH) -> np.ndarray:
    """One key for each vector (row) and table (column); vectors of different lengths share no keys."""
    size = vectors.shape[1]
    rng = np.random.default_rng([SEED, size])
    directions, shift = rng.standard_normal((size, tables * steps)), rng.uniform(0, width, tables * steps)
    step = np.floor((vectors @ directions + shift) / width).astype(np.int64).view(np.uint64).reshape(-1, tables, steps)
    key = np.broadcast_to(mix(np.arange(tables, dtype=np.uint64), size), step.shape[:2])
    for i in range(steps):
        key = mix(key + step[:, :, i])
    return key.view(np.int64)


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 2000):
            some = batch.slice(at, 2000)
            vectors = unit_vectors(some.column("vector"))
            keys: list = [None] * len(vectors)
            for size in {len(v) for v in vectors}:
                rows = [i for i, v in enumerate(vectors) if len(v) == size]
                for i, k in zip(rows, table_keys(np.stack([vectors[i] for i in rows]))):
                    keys[i] = k
            yield pa.RecordBatch.from_arrays([some.column("id"), pa.array(keys, pa.list_(pa.int64()))], names=["id", "keys"])


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each vector with the first one it reaches within a group, all checked exactly."""
    for table in groups(batches, "block"):
        ids, vectors = table.column("id").to_numpy(), np.stack(unit_vectors(table.column("vector")))
        label = local_components(len(ids), lambda i, rest: vectors[rest] @ vectors[i] >= LEAST_COSINE)
        far = label != np.arange(len(ids))
        yield pa.RecordBatch.from_pydict({"a": ids[far], "b": ids[label[far]]})


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each vector within a block; a block of two chunks counts only links between them."""
    for table in groups(batches, "block"):
        vectors = np.stack(unit_vectors(table.column("vector")))
        own, copies = table.column("own").to_numpy(), table.column("copies").to_numpy()
        links = np.zeros(len(vectors), np.int64)
        for at in range(0, len(vectors), 512):
            rows = slice(at, at + 512)
            linked = vectors[rows] @ vectors.T >= LEAST_COSINE
            if own.min() != own.max():
                linked &= own[rows, None] != own
            else:
                linked[np.arange(len(linked)), np.arange(at, at + len(linked))] = False
            links[rows] = linked @ copies
        yield pa.RecordBatch.from_pydict({"id": table.column("id").to_numpy(), "links": links})


def similar_vectors(embeddings: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Links, component and verdict of every vector.

    Returns vec_id, ``n_links`` (other vectors with a cosine of 0.95 or more),
    ``component_id`` (the smallest vec_id that links reach) and ``kept``, true
    for that vector alone.  Null, empty and zero vectors and those with null or
    non-finite components link with nothing.  Equal vectors are counted, not
    compared.  Columns besides vec_id and embedding are ignored.
    """
    spark = embeddings.sparkSession
    folder = run_location(spark, "vector_dedup")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    vector = F.col("embedding").cast("array<double>")
    sound = (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(vector, lambda x: x != 0))
    rows = embeddings.select("vec_id", vector.alias("vector"), F.coalesce(sound, F.lit(False)).alias("sound"))
    digest = [F.xxhash64("vector").alias("digest_a"), F.xxhash64(F.lit(1), "vector").alias("digest_b")]
    distinct = written(rows.where("sound").select("vec_id", "vector", *digest).groupBy("digest_a", "digest_b")
                       .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "distinct")

    keys = distinct.select("id", "vector").mapInArrow(_hash, "id long, keys array<long>")
    found = group_components(written(meetings(keys), "meetings"), distinct.select("id", "vector"), _close, chunk)
    members = (found.join(found.groupBy("component").agg(F.count("*").alias("n")), "component")
               .withColumnRenamed("component", "cluster").join(distinct.select("id", "vector", "copies"), "id"))
    # With several chunks, a chunk's block with itself holds the links within it.
    counts = (chunk_pairs(members, chunk).select("block", "id", "vector", "copies", "own")
              .repartition("block").sortWithinPartitions("block", "id").mapInArrow(_count, "id long, links long")
              .groupBy("id").agg(F.sum("links").alias("links")))
    outcome = (distinct.select("digest_a", "digest_b", "id", "copies").join(found, "id", "left").join(counts, "id", "left")
               .select("digest_a", "digest_b", F.coalesce("component", "id").alias("component"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (rows.select("vec_id", *(F.when(F.col("sound"), d).alias(n) for d, n in zip(digest, ("digest_a", "digest_b"))))
            .join(outcome, ["digest_a", "digest_b"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicates among all ``embeddings``."""
    return similar_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
