"""Written tables: ingestion resumes without repeats, merges are idempotent, caches reuse."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tillcast.operators.ledger import LINES, RevenueLedger
from tillcast.operators.revenue import daily_revenue
from tillcast.plans import revenue_jobs as rj
from tillcast.plans import table_jobs as tbj
from tillcast.plans.forecast_jobs import serve_requests
from tillcast.sources.tables import Tables
from tillcast.sources.warehouse import Version, WarehouseTable
from tillcast.streaming.till_stream import run_daily_revenue_stream


def _src(data_root, folder="sf0.01"):
    return os.path.join(data_root, folder)


def test_ingest_twice_and_in_parts_never_repeats_a_line(spark, data_root, tmp_path):
    src = _src(data_root, "odd")
    where = str(tmp_path / "ingest")
    first = tbj.ingest_lines(spark, src, where, file_years=[2016]).count()
    full = tbj.ingest_lines(spark, src, where, file_years=[2016, 2017])
    again = tbj.ingest_lines(spark, src, where, file_years=[2017])
    n = full.count()
    assert n == again.count() > first
    assert full.select("line_id").distinct().count() == n
    raw = (Tables(spark, src).till_lines.where(F.col("item_price").isNotNull())
           .where(F.col("file_year").isin(2016, 2017)))
    assert n == raw.select("line_id").distinct().count()
    q = spark.read.parquet(f"{where}/quarantine")
    assert q.where("reason = 'null_price'").count() == q.count() > 0
    counts = spark.read.parquet(f"{where}/rejected").groupBy("reason").agg(F.sum("n_rows").alias("n")).collect()
    assert {r.reason: r.n for r in counts} == {"null_price": q.count(), "bad_sale_date": 0, "bad_sale_time": 0, "unknown_shop": 0}


def test_upsert_equals_full_roll_up_and_second_merge_changes_nothing(spark, data_root, tmp_path):
    src = _src(data_root, "odd")
    where = str(tmp_path / "upsert")
    merged = tbj.upsert_daily_revenue(spark, src, where)
    want = daily_revenue(Tables(spark, src).till_lines)
    assert_same(merged.drop("changed"), want.toPandas())
    assert merged.where("changed").count() > 0
    # The same job again, as after a stop, and the same lines under another label.
    again = tbj.upsert_daily_revenue(spark, src, where)
    assert_same(again, merged.toPandas())
    ledger = RevenueLedger(spark, where)
    second = ledger.daily(since=ledger.add(Tables(spark, src).till_lines, "all lines"))
    assert second.where("changed").count() == 0
    assert_same(second.drop("changed"), want.toPandas())
    lines = ledger.table.read(LINES, kind="lines")
    assert lines.count() == lines.select("line_id").distinct().count() == want.agg(F.sum("n_lines")).first()[0]


def test_stopped_merge_adds_nothing_and_can_be_repeated(spark, data_root, tmp_path, monkeypatch):
    lines = Tables(spark, _src(data_root, "sf0.001")).till_lines
    ledger = RevenueLedger(spark, str(tmp_path / "revenue"))
    ledger.add(lines.where("file_year < 2020"), "base")
    before = ledger.daily().toPandas()
    with monkeypatch.context() as m:  # the rows are written, but the version is never published
        m.setattr(WarehouseTable, "_commit", lambda self, version: (_ for _ in ()).throw(InterruptedError()))
        with pytest.raises(InterruptedError):
            ledger.add(lines, "rest")
    assert_same(ledger.daily(), before)
    for _ in range(2):
        ledger.add(lines, "rest")
        assert_same(ledger.daily().drop("changed"), daily_revenue(lines).toPandas())


def test_ledger_is_read_only_for_the_months_of_a_batch(spark, data_root, tmp_path):
    ledger = RevenueLedger(spark, str(tmp_path / "revenue"))
    ledger.add(Tables(spark, _src(data_root, "sf0.001")).till_lines, "all")
    some = ledger.counted([dt.date(2019, 7, 1), dt.date(2019, 8, 1)])
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [month" in plan and "2019-07-01" in plan
    files = ledger.table.read(LINES, kind="lines").inputFiles()
    assert 0 < len({r.f for r in some.select(F.input_file_name().alias("f")).distinct().collect()}) <= 2 < len(files)


def test_stopped_replacement_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    table = WarehouseTable(spark, str(tmp_path), "orders")
    one, two = (spark.range(n).withColumnRenamed("id", "n") for n in (3, 5))
    assert table.read(one.schema).count() == 0
    table.publish(one)
    with monkeypatch.context() as m:
        m.setattr(WarehouseTable, "_commit", lambda self, version: (_ for _ in ()).throw(InterruptedError()))
        with pytest.raises(InterruptedError):
            table.publish(two)
    assert table.read(one.schema).count() == 3
    table.publish(two, "append")
    table.publish(two)
    assert [table.read(one.schema, v).count() for v in (1, 2, 3)] == [3, 8, 5] and table.read(one.schema).count() == 5
    with pytest.raises(LookupError):
        table.read(one.schema, 4)
    with monkeypatch.context() as m:  # two writers start from the same version: the second one fails
        m.setattr(WarehouseTable, "versions", lambda self: [Version(2, "append", "x")])
        with pytest.raises(RuntimeError, match="published by someone else"):
            table.publish(two)
    assert table.read(one.schema).count() == 5


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_published_version_can_be_read(spark, data_root, folder):
    src = _src(data_root, folder)
    assert_same(tbj.publish_orders_table(spark, src), duck(src, tbj.PUBLISHED_VERSIONS_SQL))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_raw_table_rules_match_sql(spark, data_root, folder, tmp_path):
    src = _src(data_root, folder)
    found = {(r.table_name, r.rule): r.n_rows for r in tbj.clean_raw_tables(spark, src, str(tmp_path / folder)).collect()}
    for name, rules in tbj.RAW_TABLE_RULES.items():
        cases = " ".join(f"WHEN {r.column} IS NULL" f" THEN '{r.name}'" if r.low is None else
                         f"WHEN {r.column} NOT BETWEEN {r.low} AND {r.high} THEN '{r.name}'" for r in rules)
        path = f"'{src}/{name}.parquet'"
        want = dict(duckdb.sql(f"SELECT CASE {cases} ELSE 'clean' END, count(*) FROM (SELECT DISTINCT * FROM {path}) GROUP BY 1").fetchall())
        [(total,)] = duckdb.sql(f"SELECT count(*) FROM {path}").fetchall()
        want["repeat"] = total - sum(want.values())
        assert {k[1]: n for k, n in found.items() if k[0] == name} == {r: want.get(r, 0) for r in ["repeat", *(r.name for r in rules), "clean"]}


def test_stream_restart_gives_the_same_result(spark, data_root, tmp_path):
    lines = Tables(spark, _src(data_root, "sf0.001")).till_lines
    years = [r.y for r in lines.select(F.year("loaded_at").alias("y")).distinct().orderBy("y").collect()]
    arrive = lambda year, name: lines.where(F.year("loaded_at") == year).coalesce(1).write.parquet(str(tmp_path / "inbox" / name))
    run = lambda: run_daily_revenue_stream(spark, str(tmp_path / "inbox/*"), str(tmp_path / "state"), files_per_batch=1)
    for year in years[:4]:
        arrive(year, f"load_{year}")
    assert_same(run(), daily_revenue(lines.where(F.year("loaded_at") < years[4])).toPandas())
    for year in years[4:]:
        arrive(year, f"load_{year}")
    arrive(years[0], "sent_again")
    assert_same(run(), daily_revenue(lines).toPandas())
    # A lost checkpoint replays every batch; the lines are known by then.
    assert_same(run_daily_revenue_stream(spark, str(tmp_path / "inbox/*"), str(tmp_path / "state")), daily_revenue(lines).toPandas())


def test_cached_result_is_reused_unchanged(spark, data_root, tmp_path):
    src = _src(data_root)
    where = str(tmp_path / "cache")
    a = tbj.cached_daily_revenue_at(spark, src, where).toPandas()
    b = tbj.cached_daily_revenue_at(spark, os.path.join(data_root, "sf0.001"), where).toPandas()
    assert len(a) == len(b) > 1
    assert_same(rj.daily_revenue(spark, src), b)


def test_revenue_does_not_depend_on_partitioning(spark, data_root):
    t = Tables(spark, _src(data_root, "odd")).till_lines
    a = daily_revenue(t).toPandas()
    b = daily_revenue(t.repartition(13, "sale_time").sortWithinPartitions("loaded_at")).toPandas()
    assert_same(daily_revenue(t.repartition(3)), b)
    assert len(a) == len(b)


def test_serve_rerun_answers_each_request_once(spark, data_root, tmp_path):
    src = _src(data_root, "sf0.001")
    where = str(tmp_path / "serve")
    a = serve_requests(spark, src, where).toPandas()
    b = serve_requests(spark, src, where).toPandas()
    assert len(a) == len(b) > 0
    per = a.groupby(["request_id", "granularity"]).size().reset_index(name="n")
    expected = {"daily16": 16, "daily7": 7, "hourly": 11}
    assert all(per.n == per.granularity.map(expected))
    fitted = a.dropna(subset=["yhat"])
    assert len(fitted) > 0
    assert (fitted.yhat_lower <= fitted.yhat).all() and (fitted.yhat <= fitted.yhat_upper).all()
    rejected = spark.read.parquet(f"{where}/rejected").toPandas()
    n_requests = spark.read.parquet(f"{src}/forecast_requests.parquet").count()
    assert len(rejected) + per.request_id.nunique() == n_requests
    assert set(rejected.reason) <= {"unknown_shop", "closed_origin"}
    assert not set(rejected.request_id) & set(a.request_id)
    err = fitted.dropna(subset=["y_true"])
    assert ((err.error - (err.yhat - err.y_true)).abs() < 1e-9).all()


def test_revenue_cube_gives_daily_and_hourly_revenue(spark, data_root):
    from tillcast.operators import revenue as rev
    t = Tables(spark, _src(data_root, "odd")).till_lines
    cube = rev.revenue_cube(t)
    assert_same(rev.daily_from_cube(cube), rev.daily_revenue(t).toPandas())
    assert_same(rev.hourly_from_cube(cube), rev.hourly_revenue(t).toPandas())


def test_repeated_ingestion_adds_nothing(spark, data_root, tmp_path):
    where = str(tmp_path / "ingest")
    counts = set()
    for turn in range(3):
        n = tbj.ingest_lines(spark, f"{data_root}/sf0.001", where).count()
        counts.add((n, spark.read.parquet(f"{where}/quarantine").count()))
        if turn == 1:  # as after a write that was stopped before it was marked complete
            os.remove(f"{where}/lines/_SUCCESS")
            os.remove(f"{where}/quarantine/_SUCCESS")
    assert len(counts) == 1
