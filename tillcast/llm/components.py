"""Connected components of links that are spread over a cluster."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.session import run_location


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: ``id`` and ``component``.

    ``links`` has the long columns a and b.  In turn, every id hands its larger
    neighbours, then its smaller ones, to the smallest id it knows, until
    nothing changes.  The rounds grow with the logarithm of the longest chain.
    No id's neighbours are gathered in one place: smallest ids are summed up
    before they are shuffled, and joins split skewed keys.
    """
    spark = links.sparkSession
    folder = run_location(spark, "components")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "0")
    before, turn = None, 0
    while (now := state(edges)) != before and now[0]:
        before, turn = now, turn + 1
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = written(larger.where("a <> b").distinct(), f"{turn}-larger")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = (larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .union(least.select("a", "least")))
        edges = written(smaller.where("a <> b").distinct(), f"{turn}")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def meetings(keys: DataFrame) -> DataFrame:
    """Groups of ids that have a key in common: ``cluster`` (the group), its size ``n`` and ``id``.

    ``keys`` has an id and its array of keys.  Keys that bring the same ids
    together make one group, known by its size and the sum of its ids' hashes.
    """
    same_key = Window.partitionBy("key")
    return (keys.select("id", F.explode("keys").alias("key"))
            .withColumn("n", F.count("*").over(same_key))
            .withColumn("members", F.sum(F.shiftright(F.xxhash64("id"), 24)).over(same_key))
            .where("n > 1").select(F.xxhash64("n", "members").alias("cluster"), "n", "id").distinct())


def chunk_pairs(members: DataFrame, chunk: int) -> DataFrame:
    """Cut groups into blocks of bounded size so that any two members share exactly one block.

    ``members`` has a ``cluster`` and its number of members ``n`` next to each
    id.  A group of up to ``chunk`` members is one block; members of a larger
    one are dealt to chunks, and every pair of chunks is a block.  Adds
    ``block``, the member's chunk ``own`` and the block's chunk ``other``.
    """
    chunks = F.ceil(F.col("n") / chunk).cast("int")
    return (members.withColumn("own", F.pmod(F.xxhash64("id"), chunks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
            .withColumn("block", F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other"))))


def group_components(members: DataFrame, values: DataFrame, compare: Callable, chunk: int) -> DataFrame:
    """Components of the links that ``compare`` finds within groups; a task holds about two chunks of a group at most.

    ``members`` has a ``cluster`` and its number of members ``n`` next to each
    id, and ``values`` what is compared of each id.  ``compare`` gets batches
    in the order of ``block`` and returns links a and b.

    Every chunk of a group first meets the group's first chunk.  That joins
    near copies at a cost that grows with their number.  Those left outside
    the group's largest component then meet all others.
    """
    spark = members.sparkSession
    folder = run_location(spark, "group_components")

    def links(blocks: DataFrame) -> DataFrame:
        return (blocks.select("block", "id").join(values, "id").repartition("block").sortWithinPartitions("block", "id")
                .mapInArrow(compare, "a long, b long"))

    def chunks(n: str) -> Column:
        return F.ceil(F.col(n) / chunk).cast("int")

    def dealt(n: Column) -> Column:
        return F.pmod(F.xxhash64("id"), n).cast("int")

    every = F.sequence(F.lit(0), chunks("n") - 1)
    found = components(links(members.withColumn("own", dealt(chunks("n")))
                             .withColumn("other", F.explode(F.when(F.col("own") == 0, every).otherwise(F.array("own"))))
                             .withColumn("block", F.xxhash64("cluster", "other"))))
    large = members.where(F.col("n") > chunk)
    if large.isEmpty():
        return found
    parts = large.join(found, "id", "left").select("cluster", "n", "id", F.coalesce("component", "id").alias("part"))
    parts.write.parquet(f"{folder}/parts")
    parts = spark.read.schema(parts.schema).parquet(f"{folder}/parts")
    largest = (parts.groupBy("cluster", "part").agg(F.count("*").alias("size"))
               .groupBy("cluster").agg(F.max(F.struct("size", "part")).alias("largest"))
               .select("cluster", F.col("largest.part").alias("main"), F.col("largest.size").alias("inside")))
    outside = F.col("part") != F.col("main")
    blocks = (parts.join(largest, "cluster").withColumn("outside", F.col("n") - F.col("inside")).where("outside > 0")
              .withColumn("own", F.when(outside, dealt(chunks("outside"))).otherwise(chunks("outside") + dealt(chunks("inside"))))
              .withColumn("other", F.explode(F.sequence(F.lit(0), chunks("outside") - 1 + F.when(outside, chunks("inside")).otherwise(0))))
              .withColumn("block", F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other"))))
    return components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).union(links(blocks)))


def local_components(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Component number of each of ``n`` items: the lowest number in it.

    ``linked(i, rest)`` tells which of the items ``rest`` are linked to item i.
    Items already reached are not looked at again, so a group of copies costs
    one look at each.
    """
    label, rest = np.arange(n), np.arange(n)
    while len(rest) > 1:
        seed, rest = int(rest[0]), rest[1:]
        reached = [seed]
        while reached and len(rest):
            hit = linked(reached.pop(), rest)
            found, rest = rest[hit], rest[~hit]
            label[found] = seed
            reached += found.tolist()
    return label
