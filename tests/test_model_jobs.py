"""Jobs that train, tune and compare models."""

import os
import threading

import pytest
from pyspark.sql import functions as F
from tillcast.plans.table_jobs import logged_runs, train_and_log


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.01")


def test_a_run_logged_again_replaces_its_first_attempt(spark, source, tmp_path):
    history = str(tmp_path / "history")
    first = train_and_log(spark, source, history, "run-a").collect()
    again = train_and_log(spark, source, history, "run-a").collect()
    assert logged_runs(spark, history).count() == len(first) == len(again)
    assert {(r.shop_id, r.mae) for r in first} == {(r.shop_id, r.mae) for r in again}
    assert all((r.status == "ok") == (r.mae is not None) for r in again) and any(r.status == "ok" for r in again)
