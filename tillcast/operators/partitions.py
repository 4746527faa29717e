"""How rows are dealt to tasks that hold many of them at once."""

from __future__ import annotations

from pyspark.sql import DataFrame


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` together, in as many partitions as the session's shuffles have, three a core at least.

    For rows that are hardly ever equal: an aggregate by the same keys then
    holds those of one small partition, not those of a whole file split.  The
    explicit number keeps adaptive execution from merging partitions that are
    small only while they are compressed.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 3 * spark.sparkContext.defaultParallelism)
    return df.repartition(n, *keys)
