"""Delimited exports: the same lines give the same table, however they are written.  All lines are made up."""

import datetime as dt

import pytest

from tillcast.operators.exports import read_export_folder
from tillcast.plans.table_jobs import ingest_exports

PLAIN = [
    "", "﻿Date; TIME ;item_price;line_id;product_code;payment",
    "2021-03-04;13:05:00;250;1;cup-s;card", "04.03.2021;9:59;-250;2;a;b;cash", "   ",
    "date;time;item_price;line_id;product_code;payment", "31.12.2020;23:10:00;100;3;Cone;",
    "2021-02-30;12:00:00;100;4;cone;cash", "2021-03-04;24:00:00;100;5;cone;cash", "2021-03-04;12:00:00;1.5;6;cone;cash",
    "2021-03-05;12:00:00;999;1;late copy;cash", "2021-03-04;12:00:00;;7;cone;cash", "2021-03-04;12:00:00;5;x;cone;cash"]
MOVED = [
    'note;line_id;payment;"Product_Code";item_price;time;date', '"x;""y""";1;card; "cup-s" ;"250";13:05:00;2021-03-04',
    ";3;;Cone;100;23:10:00;2020-12-31"]
WANT = {(1, 10, "CUP-S", dt.date(2021, 3, 4), 13, 250, "card", 2021, False),
        (3, 10, "CONE", dt.date(2020, 12, 31), 23, 100, None, 2021, True)}


@pytest.fixture
def shops(spark):
    return spark.createDataFrame([(10, "a"), (11, "b")], "shop_id long, shop_name string")


def _lines(spark, texts, shop=10):
    return spark.createDataFrame([(i, 1, shop, 2021, t) for i, t in enumerate(texts)],
                                 "row_id long, file_id long, shop_id long, file_year int, line_text string")


def test_column_order_and_quoting_do_not_matter(spark, shops, tmp_path):
    for name, texts in (("plain", PLAIN), ("moved", MOVED)):
        got = ingest_exports(_lines(spark, texts), shops, str(tmp_path / name))
        assert {tuple(r) for r in got.collect()} == WANT


def test_rerun_repeats_neither_lines_nor_quarantine(spark, shops, tmp_path):
    where = str(tmp_path / "t")
    for _ in range(2):
        assert ingest_exports(_lines(spark, PLAIN), shops, where).count() == 2
        reasons = [r.reason for r in spark.read.parquet(f"{where}/quarantine").collect()]
        assert sorted(reasons) == ["bad_line_id", "bad_price", "bad_price", "bad_sale_date", "bad_sale_time",
                                   "wrong_field_count"]


def test_unknown_shop_and_empty_input(spark, shops, tmp_path):
    assert ingest_exports(_lines(spark, MOVED, shop=99), shops, str(tmp_path / "a")).count() == 0
    assert {r.reason for r in spark.read.parquet(str(tmp_path / "a/quarantine")).collect()} == {"unknown_shop"}
    assert ingest_exports(_lines(spark, PLAIN).limit(0), shops, str(tmp_path / "b")).count() == 0


def test_folder_gives_the_same_table(spark, shops, tmp_path):
    folder = tmp_path / "in/shop_id=10/file_year=2021"
    folder.mkdir(parents=True)
    (folder / "till.csv").write_text("\n".join(PLAIN), encoding="utf-8")
    got = ingest_exports(read_export_folder(spark, str(tmp_path / "in")), shops, str(tmp_path / "out"))
    assert {tuple(r) for r in got.collect()} == WANT
