"""Forecast scores from the stream of till closings."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tillcast.sources.tables import SCHEMAS, Tables
from tillcast.streaming.closing_stream import FORECAST_WATCH_SQL, run_closing_stream


def test_restarted_stream_with_repeated_files_equals_sql(spark, data_root, tmp_path):
    source = os.path.join(data_root, "odd")
    closings, inbox, state = Tables(spark, source).day_closings, str(tmp_path / "inbox"), str(tmp_path / "state")
    early = F.col("printed_at") < F.lit("2020-01-01").cast("timestamp_ntz")
    # Later closings come first, then earlier ones, then some of both again.
    for part in (closings.where(~early), closings.where(early), closings.where(F.dayofmonth("printed_at") < 9)):
        part.repartition(2).write.mode("append").parquet(inbox)
        scores = run_closing_stream(spark, inbox, state, files_per_batch=1)
    assert_same(scores, duck(source, FORECAST_WATCH_SQL))


def test_a_correction_also_changes_the_week_after(spark, tmp_path):
    monday, at = dt.date(2022, 5, 2), dt.datetime(2022, 6, 1)
    rows = [(7, monday + dt.timedelta(days=7 * i), 10000, at) for i in range(4)]
    inbox, state = str(tmp_path / "inbox"), str(tmp_path / "state")
    spark.createDataFrame(rows, SCHEMAS["day_closings"]).write.parquet(inbox)
    before = {r.week_start: r for r in run_closing_stream(spark, inbox, state).collect()}
    assert [before[monday + dt.timedelta(days=7 * i)].mae for i in (1, 2, 3)] == [0, 0, 0]
    spark.createDataFrame([(7, monday + dt.timedelta(days=7), 13000, at + dt.timedelta(days=90))], SCHEMAS["day_closings"]).write.mode(
        "append").parquet(inbox)
    after = {r.week_start: r for r in run_closing_stream(spark, inbox, state).collect()}
    assert [after[monday + dt.timedelta(days=7 * i)].mae for i in (1, 2, 3)] == [30, 30, 0]
    last = after[monday + dt.timedelta(days=21)]
    assert (last.usual_mae, last.ratio) == (30, 0) and after[monday + dt.timedelta(days=7)].usual_mae is None
