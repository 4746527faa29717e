"""File sources and sinks: delimited text exports and written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str, sep: str = ",") -> DataFrame:
    """Export ``df`` as headed CSV at ``path`` and return it read back with its own schema.

    Reading the export back cuts the lineage, so later actions do not
    recompute the plan that produced it.
    """
    df.write.mode("overwrite").option("header", True).option("sep", sep).csv(path)
    return read_delimited(df.sparkSession, path, df.schema, sep)


def read_delimited(spark: SparkSession, paths: str | list[str], schema: T.StructType,
                   sep: str = ",") -> DataFrame:
    """Read headed delimited text with a declared schema (no inference)."""
    return (spark.read.schema(schema).option("header", True).option("sep", sep)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").csv(paths))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
