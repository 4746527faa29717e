"""Daily revenue kept current from a stream of till-line files.

Each micro-batch is added to a revenue ledger under its own label.  The ledger
compares it only with lines of the sale months it touches, and adds its sums
per shop and day.  No watermark is used: a late line updates its own, earlier
day however late it comes.  Progress lives in the stream checkpoint; a batch
replayed after a failure is either in the ledger as a whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.ledger import RevenueLedger
from tillcast.session import code_version, stable_location
from tillcast.sources.tables import SCHEMAS


def run_daily_revenue_stream(spark: SparkSession, source_folder: str, state_dir: str,
                             files_per_batch: int = 100) -> DataFrame:
    """Process every till-line file available in ``source_folder`` and return daily revenue.

    Files are read as a stream with the declared till-line schema, oldest
    first, ``files_per_batch`` per micro-batch.  Stopping and restarting at
    any point gives the same final result.
    """
    ledger = RevenueLedger(spark, state_dir)

    def add(batch: DataFrame, number: int) -> None:
        ledger.add(batch, f"batch {number}")

    stream = (spark.readStream.schema(SCHEMAS["till_lines"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_folder))
    query = (stream.writeStream
             .foreachBatch(add)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return ledger.daily().drop("changed")


def till_stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue kept current by the till-line stream, after all files present have arrived.

    The stream's state stays where it is: a later call goes on from its
    checkpoint and reads only files that are new.
    """
    state = stable_location(spark, "till_stream", source_dir, code_version())
    return run_daily_revenue_stream(spark, f"{source_dir.rstrip('/')}/till_lines.parquet*", state)
