"""The corpus pipeline on made-up documents."""

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_the_columns_and_drop_near_copies(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, path)
        assert docs.columns == columns, name
    assert 0 < docs.count() < before
    assert docs.where("text like '%AKIA%'").count() == 0


def test_run_returns_token_ids(spark, data_root):
    found = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert found.columns == ["doc_id", "ids"] and found.where("size(ids) > 0").count() > 0
