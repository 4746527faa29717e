"""Declared schemas of the raw input tables and a reader that applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _I = T.LongType(), T.StringType(), T.DoubleType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "till_lines": _schema(("line_id", _L), ("shop_id", _L), ("product_code", _S),
                          ("sale_date", _S), ("sale_time", _S), ("item_price", _L),
                          ("payment", _S), ("file_year", _I),
                          ("loaded_at", T.TimestampNTZType())),
    "shops": _schema(("shop_id", _L), ("shop_name", _S), ("region_code", _S),
                     ("station_id", _L), ("counter_id", _L), ("shop_kind", _S),
                     ("opened_on", T.DateType()), ("closed_weekday", _S),
                     ("winter_break", T.BooleanType())),
    "weather_obs": _schema(("station_id", _L), ("dt", _L), ("dt_iso", _S), ("temp", _D),
                           ("feels_like", _D), ("pressure", _L), ("humidity", _L),
                           ("wind_speed", _D), ("wind_deg", _L), ("rain_1h", _D),
                           ("snow_1h", _D), ("clouds_all", _L), ("weather_id", _L),
                           ("weather_main", _S), ("weather_description", _S)),
    "weather_forecasts": _schema(("station_id", _L), ("forecast_dt_unixtime", _L),
                                 ("forecast_dt_iso", _S), ("slice_dt_unixtime", _L),
                                 ("slice_dt_iso", _S), ("temperature", _D), ("dew_point", _D),
                                 ("pressure", _D), ("humidity", _D), ("clouds", _D),
                                 ("wind_speed", _D), ("wind_deg", _D), ("rain", _D),
                                 ("snow", _D), ("probability", _D)),
    "foot_traffic": _schema(("counter_id", _L), ("measured_at", _S),
                            ("pedestrians_count", _L)),
    "forecast_requests": _schema(("request_id", _L), ("shop_id", _L),
                                 ("origin", T.DateType()), ("granularity", _S),
                                 ("requested_at", T.TimestampNTZType())),
    "day_closings": _schema(("shop_id", _L), ("business_day", T.DateType()), ("total_cents", _L),
                            ("printed_at", T.TimestampNTZType())),
    "export_lines": _schema(("row_id", _L), ("file_id", _L), ("shop_id", _L), ("file_year", _I),
                            ("line_text", _S)),
    "holiday_sheet": _schema(("line_no", _L), ("line_text", _S)),
    "econ_readings": _schema(("indicator", _S), ("region_code", _S), ("reported_on", _S),
                             ("value_text", _S), ("published_at", T.TimestampNTZType())),
    "lockdowns": _schema(("period_id", _L), ("region_code", _S), ("severity", _S),
                         ("starts_on", T.DateType()), ("ends_on", T.DateType())),
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<source_dir>/<name>.parquet``.

    The declared schema is applied, so no schema is inferred and a scan only
    reads the columns a plan uses.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor for the raw tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.source_dir, name)
