"""Table jobs: ingestion, cached results, merges into daily revenue, training runs and their log."""

from __future__ import annotations

import datetime as dt
import functools
import operator
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.models import grouped, presets
from tillcast.models.score import score
from tillcast.models.trend import TrendSpec
from tillcast.operators.clean import conform
from tillcast.operators.exports import EXPORT_REASONS, export_line_table, validate_exports
from tillcast.operators.ledger import RevenueLedger
from tillcast.operators.lines import LINE_REASONS, clean_line_table, validate_lines
from tillcast.operators.revenue import daily_revenue
from tillcast.operators.rules import Rule, clean_records, counted_by
from tillcast.plans.forecast_jobs import Inputs
from tillcast.session import code_version, run_location, stable_location
from tillcast.sources.cache import cached_result, exists
from tillcast.sources.files import write_table
from tillcast.sources.models import save_models
from tillcast.sources.tables import SCHEMAS, Tables, read_table
from tillcast.sources.warehouse import APPEND, REPLACE, WarehouseTable

LINE_TABLE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("shop_id", T.LongType()),
    T.StructField("product_code", T.StringType()), T.StructField("sale_day", T.DateType()),
    T.StructField("sale_hour", T.IntegerType()), T.StructField("price_cents", T.LongType()),
    T.StructField("payment", T.StringType()), T.StructField("file_year", T.IntegerType()),
    T.StructField("late", T.BooleanType())])
LINE_COLUMNS = [f.name for f in LINE_TABLE_SCHEMA]


def ingest_lines(spark: SparkSession, source_dir: str, where: str,
                 file_years: list[int] | None = None, max_records_per_file: int = 5_000_000) -> DataFrame:
    """Load till exports into the clean line table at ``where``; invalid rows go to quarantine.

    Exports are read with their declared schema.  Lines already in the table
    are left out by an anti-join — a copy of a line has the same sale day, so
    only the partitions of the incoming days are read — which makes a rerun after a stop, or a run on more files,
    add each line at most once.  The table is partitioned by ``sale_day``.
    """
    t = Tables(spark, source_dir)
    raw = t.till_lines
    if file_years:
        raw = raw.where(F.col("file_year").isin(file_years))
    checked = validate_lines(raw, t.shops)
    bad = checked.where(F.col("reason").isNotNull()).drop("ds", "hour", "cents").dropDuplicates()
    return add_lines(clean_line_table(checked), bad, LINE_REASONS, where, max_records_per_file=max_records_per_file)


def add_lines(fresh: DataFrame, bad: DataFrame, reasons: tuple[str, ...], where: str, by_day: bool = True,
              max_records_per_file: int = 5_000_000) -> DataFrame:
    """Add the lines and quarantined rows that the tables at ``where`` don't hold yet.

    Lines are the same if they agree in line_id, quarantined rows if they agree
    in every column, nulls included.  The new lines are compared only with those
    of their own days, or, if a line's day can be corrected (not ``by_day``),
    with those between the smallest and largest new line_id.  Newly quarantined
    rows are counted by reason as they are written, in ``<where>/rejected``.
    """
    spark, table, quarantine = fresh.sparkSession, f"{where}/lines", f"{where}/quarantine"
    fresh.write.parquet(staged := run_location(spark, "fresh_lines"))
    fresh = spark.read.schema(fresh.schema).parquet(staged)
    if exists(spark, table, complete=False):
        fresh = fresh.join(held_lines(spark, table, fresh, by_day), "line_id", "left_anti")
    if exists(spark, quarantine, complete=False):
        held = spark.read.schema(bad.schema).parquet(quarantine).select([F.col(c).alias(f"held_{c}") for c in bad.columns])
        same = [F.col(c).eqNullSafe(F.col(f"held_{c}")) for c in bad.columns]
        bad = bad.join(held, functools.reduce(operator.and_, same), "left_anti")
    bad, counts = counted_by(bad, "reason", reasons)
    bad.write.mode("append").parquet(quarantine)
    (spark.createDataFrame(list(counts.get.items()), "reason string, n_rows long").coalesce(1)
     .write.mode("append").parquet(f"{where}/rejected"))
    (fresh.repartitionByRange("sale_day", "line_id").write.mode("append").partitionBy("sale_day")
     .option("maxRecordsPerFile", max_records_per_file).parquet(table))
    return spark.read.schema(LINE_TABLE_SCHEMA).parquet(table).select(*LINE_COLUMNS)


def held_lines(spark: SparkSession, table: str, fresh: DataFrame, by_day: bool) -> DataFrame:
    """line_id of the lines in the table that could be among the new ones."""
    have = spark.read.schema(LINE_TABLE_SCHEMA).parquet(table)
    if by_day:  # one value for each calendar day of the new lines
        have = have.where(F.col("sale_day").isin([r.sale_day for r in fresh.select("sale_day").distinct().collect()]))
    else:
        low, high = fresh.agg(F.min("line_id"), F.max("line_id")).first()
        have = have.where(F.col("line_id").between(F.lit(low).cast("long"), F.lit(high).cast("long")))
    return have.select("line_id")


def ingest_exports(lines: DataFrame, shops: DataFrame, where: str) -> DataFrame:
    """Load lines of delimited exports into the clean line table at ``where``.

    ``lines`` comes from a table of raw lines or from ``read_export_folder``.
    Invalid lines go to the quarantine with a reason; equal ones of a file
    appear there once.  Exports may correct a line's day, so a line is known
    by ``line_id`` alone, and a rerun repeats none.
    """
    checked = validate_exports(lines, shops)
    bad = checked.where(F.col("reason").isNotNull()).select("file_id", "shop_id", "file_year", "line_text", "reason")
    return add_lines(export_line_table(checked), bad.distinct(), EXPORT_REASONS, where, by_day=False)


def ingest_delimited_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly ``;``-separated till exports in the clean line table; invalid lines are quarantined.

    The table stays where it is, so a later call adds only lines that are new.
    """
    t = Tables(spark, source_dir)
    return ingest_exports(t.export_lines, t.shops, stable_location(
        spark, "ingest_delimited_exports", source_dir, code_version()))


def ingest_till_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, typed till lines without repeats; invalid rows are quarantined with a reason.

    The table stays where it is, so a later call adds only lines that are new.
    """
    return ingest_lines(spark, source_dir, stable_location(spark, "ingest_till_lines", source_dir, code_version()))


def cached_daily_revenue_at(spark: SparkSession, source_dir: str, where: str) -> DataFrame:
    """Daily revenue per shop from the saved result at ``where``, else computed and saved."""
    def build() -> DataFrame:
        return daily_revenue(Tables(spark, source_dir).till_lines).select("shop_id", "ds", "y", "n_lines")
    return cached_result(spark, build, where, min_rows=2)


def cached_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue served from a saved result for this source folder when present."""
    return cached_daily_revenue_at(spark, source_dir, stable_location(
        spark, "cached_daily_revenue", source_dir, code_version()))


def upsert_daily_revenue(spark: SparkSession, source_dir: str, where: str,
                         split: dt.datetime = dt.datetime(2022, 1, 1)) -> DataFrame:
    """Build daily revenue from lines loaded before ``split``, then merge the later lines.

    Both steps are versions of a revenue ledger at ``where``; ``changed`` marks
    the days that the merge inserted or updated.  Merging the same lines again,
    after a stop or by mistake, changes nothing.
    """
    lines = Tables(spark, source_dir).till_lines
    # A wall-clock literal, so the split does not depend on any time zone.
    at = F.to_timestamp_ntz(F.lit(split.strftime("%Y-%m-%d %H:%M:%S")))
    ledger = RevenueLedger(spark, where)
    ledger.add(lines.where(F.col("loaded_at") < at), "base")
    return ledger.daily(since=ledger.add(lines.where(F.col("loaded_at") >= at), f"loaded since {split}"))


def daily_revenue_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue of lines loaded before 2022, merged with the lines loaded since."""
    return upsert_daily_revenue(spark, source_dir, run_location(spark, "daily_revenue_upsert"))


def publish_yearly(lines: DataFrame, table: WarehouseTable) -> None:
    """Publish till lines year by year: the first year replaces the table, later ones are appended.

    A last publication replaces it with all lines that have a price.  Each
    line is published once, in all its columns.
    """
    lines.dropDuplicates(["line_id"]).write.parquet(staged := run_location(lines.sparkSession, "yearly_lines"))
    lines = lines.sparkSession.read.schema(lines.schema).parquet(staged)
    for i, (year,) in enumerate(sorted(lines.select("file_year").distinct().collect())):
        table.publish(conform(lines.where(F.col("file_year") == year), SCHEMAS["till_lines"]), APPEND if i else REPLACE)
    table.publish(conform(lines.where(F.col("item_price").isNotNull()), SCHEMAS["till_lines"]), REPLACE)


def version_history(table: WarehouseTable, schema: T.StructType) -> DataFrame:
    """Lines and revenue of every file year in every version of a published line table.

    Every part is summed once; the versions that hold it share its sums.
    """
    spark, held, rows = table.spark, [], []
    for v in table.versions():
        held = [v.part] if v.action == REPLACE else [*held, v.part]
        rows += [(v.number, v.action, part) for part in held]
    holds = spark.createDataFrame(rows, "version int, action string, part string")
    sums = table.read_parts(schema, [v.part for v in table.versions()]).groupBy("part", "file_year").agg(
        F.count("*").alias("n"), F.sum(F.coalesce("item_price", F.lit(0))).alias("cents"))
    return (holds.join(sums, "part").groupBy("version", "file_year", "action")
            .agg(F.sum("n").cast("long").alias("n_lines"), (F.sum("cents").cast("double") / 100.0).alias("revenue")))


def publish_orders_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the yearly till exports as the table ``orders_full`` and report on all its versions."""
    table = WarehouseTable(spark, run_location(spark, "warehouse"), "orders_full")
    publish_yearly(Tables(spark, source_dir).till_lines, table)
    return version_history(table, SCHEMAS["till_lines"])


#: What a row of a raw table must have to be of use.
RAW_TABLE_RULES = {
    "till_lines": [Rule("item_price")],
    "weather_obs": [Rule("temp"), Rule("temp", -60, 60), Rule("humidity", 0, 100)],
    "weather_forecasts": [Rule("temperature"), Rule("rain"), Rule("probability"), Rule("probability", 0, 1)],
    "foot_traffic": [Rule("pedestrians_count")],
    "day_closings": [Rule("total_cents"), Rule("total_cents", 6000, 230000)],
}


def clean_raw_tables(spark: SparkSession, source_dir: str, where: str | None = None) -> DataFrame:
    """Clean the raw tables by ``RAW_TABLE_RULES`` and return how many rows each rule rejects.

    Clean and rejected rows are written to a folder for each table under ``where``.
    """
    where = where or run_location(spark, "clean_tables")
    counts = [(name, rule, n) for name, rules in RAW_TABLE_RULES.items()
              for rule, n in clean_records(read_table(spark, source_dir, name), rules, f"{where}/{name}").items()]
    return spark.createDataFrame(counts, "table_name string, rule string, n_rows long")


TRAIN_SPEC = TrendSpec(regressors=presets.plain_regressors(presets.ALL_DAILY_COVARIATES))
RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("shop_id", T.LongType()),
    T.StructField("n_train", T.LongType()), T.StructField("n_test", T.LongType()),
    T.StructField("mae", T.DoubleType()), T.StructField("status", T.StringType()),
    T.StructField("model_path", T.StringType()), T.StructField("split", T.DateType()),
    T.StructField("logged_at", T.TimestampNTZType())])


def train_and_log(spark: SparkSession, source_dir: str, history: str, run_id: str | None = None,
                  split: dt.date = dt.date(2022, 6, 1)) -> DataFrame:
    """Train per-shop models before ``split``, score the next 16 days, save and log the run.

    Models go to a model table of the run; held-out days are scored from that
    table with Spark column expressions.  Metrics and the model table's
    location are appended to the run history at ``history``, partitioned by
    run id.
    """
    run_id = run_id or f"run-{uuid.uuid4().hex[:12]}"
    end = split + dt.timedelta(days=15)
    inp = Inputs(spark, source_dir)
    f = write_table(inp.features(), run_location(spark, "training_features"))
    regs = TRAIN_SPEC.regressor_names
    train = f.where(F.col("ds") < F.lit(split))
    test = f.where((F.col("ds") >= F.lit(split)) & (F.col("ds") <= F.lit(end)))
    model_path = f"{history}/models/run_id={run_id}/{uuid.uuid4().hex}"
    models = save_models(grouped.fit_table(train, ["shop_id"], TRAIN_SPEC), model_path)
    scored = score(models, test.select("shop_id", "ds", "y", *regs), ["shop_id"], regs)
    # A single training day has no trend: it is its own forecast.
    only = train.groupBy("shop_id").agg(F.avg("y").alias("_only"))
    yhat = F.coalesce("yhat", "_only")
    mae = scored.join(only, "shop_id").groupBy("shop_id").agg(F.avg(F.abs(yhat - F.col("y"))).alias("_mae"))
    counts = (f.groupBy("shop_id").agg(
        F.count_if(F.col("ds") < F.lit(split)).alias("n_train"),
        F.count_if((F.col("ds") >= F.lit(split)) & (F.col("ds") <= F.lit(end))).alias("n_test")))
    shops = inp.daily().select("shop_id").distinct()
    r = shops.join(counts, "shop_id", "left").join(mae, "shop_id", "left")
    n_train = F.coalesce("n_train", F.lit(0)).cast("long")
    n_test = F.coalesce("n_test", F.lit(0)).cast("long")
    ok = (n_train > 0) & (n_test > 0) & F.col("_mae").isNotNull()
    out = r.select(F.lit(run_id).alias("run_id"), "shop_id", n_train.alias("n_train"),
                   n_test.alias("n_test"), F.when(ok, F.col("_mae")).alias("mae"),
                   F.when(ok, F.lit("ok")).otherwise(F.lit("skipped")).alias("status"),
                   F.lit(model_path).alias("model_path"), F.lit(split).alias("split"),
                   F.localtimestamp().alias("logged_at"))
    out.write.mode("append").partitionBy("run_id").parquet(f"{history}/runs")
    return logged_runs(spark, history).where(F.col("run_id") == run_id)


def logged_runs(spark: SparkSession, history: str) -> DataFrame:
    """The run history; of a run that was logged again, only the last attempt."""
    runs = spark.read.schema(RUN_SCHEMA).parquet(f"{history}/runs")
    last = runs.groupBy("run_id").agg(F.max("logged_at").alias("logged_at"))
    return runs.join(last, ["run_id", "logged_at"], "left_semi").select(*RUN_SCHEMA.names)


def train_and_log_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """One training run: per-shop models, held-out MAE, saved models and a logged run."""
    hist = stable_location(spark, "run_history", source_dir, code_version())
    return train_and_log(spark, source_dir, hist).select("run_id", "shop_id", "n_train", "n_test",
                                                         "mae", "status")


def run_history_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log a new training run and return the whole run history of this source folder."""
    hist = stable_location(spark, "run_history", source_dir, code_version())
    train_and_log(spark, source_dir, hist)
    return logged_runs(spark, hist)


INGEST_TILL_LINES_SQL = """
WITH v AS (
  SELECT t.*, coalesce(try_strptime(sale_date, '%Y-%m-%d'), try_strptime(sale_date, '%d.%m.%Y'))::DATE AS d,
         TRY_CAST(split_part(sale_time, ':', 1) AS INTEGER) AS h
  FROM till_lines t WHERE shop_id IN (SELECT shop_id FROM shops))
SELECT line_id, any_value(shop_id) AS shop_id, any_value(upper(trim(product_code))) AS product_code,
       any_value(d) AS sale_day, any_value(h)::INTEGER AS sale_hour, any_value(item_price) AS price_cents,
       any_value(payment) AS payment, any_value(file_year)::INTEGER AS file_year,
       any_value(year(d) < file_year) AS late
FROM v WHERE d IS NOT NULL AND h BETWEEN 0 AND 23 AND item_price IS NOT NULL
GROUP BY line_id"""

DAILY_REVENUE_UPSERT_SQL = """
WITH l AS (
  SELECT line_id, any_value(shop_id) AS shop_id,
         any_value(coalesce(try_strptime(sale_date, '%Y-%m-%d'), try_strptime(sale_date, '%d.%m.%Y'))::DATE) AS ds,
         any_value(coalesce(item_price, 0)) AS cents,
         min(loaded_at) < TIMESTAMP '2022-01-01 00:00:00' AS in_base
  FROM till_lines GROUP BY line_id)
SELECT shop_id, ds, sum(cents)::DOUBLE / 100 AS y, count(*)::BIGINT AS n_lines,
       bool_or(NOT in_base) AS changed
FROM l WHERE ds IS NOT NULL GROUP BY shop_id, ds"""

PUBLISHED_VERSIONS_SQL = """
WITH l AS (
  SELECT line_id, any_value(file_year) AS file_year, any_value(item_price) AS item_price FROM till_lines GROUP BY line_id),
y AS (SELECT file_year, row_number() OVER (ORDER BY file_year) AS version FROM (SELECT DISTINCT file_year FROM l)),
v AS (
  SELECT version, CASE WHEN version = 1 THEN 'replace' ELSE 'append' END AS action, false AS last FROM y
  UNION ALL SELECT max(version) + 1, 'replace', true FROM y),
r AS (
  SELECT v.version, v.action, l.* FROM v, l JOIN y USING (file_year)
  WHERE CASE WHEN v.last THEN item_price IS NOT NULL ELSE y.version <= v.version END)
SELECT version::INTEGER AS version, file_year::INTEGER AS file_year, action,
       count(*)::BIGINT AS n_lines, sum(coalesce(item_price, 0))::DOUBLE / 100 AS revenue
FROM r GROUP BY ALL"""
