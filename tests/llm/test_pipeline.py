"""The corpus pipeline on the small tables."""

import os

import pytest

import corpus_pipeline
from racelens.llm.shared import saved


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_the_columns_of_documents(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, path), "stage")
        assert docs.columns == columns, name
        assert 0.5 * n < docs.count() <= n, name
        n = docs.count()
    pieces = corpus_pipeline.pack(spark, docs, path)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_documents_with_null_or_repeated_ids(spark):
    """One of each group of copies stays and no benchmark item does, whatever the ids. The texts are made up."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    copied, unnamed, single = (" ".join(f"{x}{i}" for i in range(80)) for x in "abc")
    leak = spark.read.parquet(f"{path}/benchmark.parquet").first().text
    rows = [(9, copied), (7, copied), (7, copied), (None, copied), (None, unnamed), (None, unnamed), (7, single)]
    kept = corpus_pipeline.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), path)
    assert sorted(map(tuple, kept.collect()), key=lambda x: x[1]) == [(7, copied), (None, unnamed), (7, single)]
    rows = [(None, leak), (None, single), (7, leak), (7, copied)]
    kept = corpus_pipeline.benchmark_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), path)
    assert sorted(map(tuple, kept.collect()), key=lambda x: x[1]) == [(7, copied), (None, single)]


def test_no_documents(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{path}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, path), "stage")
    assert docs.count() == 0
