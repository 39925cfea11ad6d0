"""The corpus pipeline, stage by stage, on a small table."""

from __future__ import annotations

import corpus_pipeline
from searchtally.session import work_dir
from tests.conftest import data_dir


def test_stages_keep_the_columns_of_documents(spark):
    work_dir(spark)
    base = data_dir("sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base).checkpoint()
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert 0 < counts[2] < counts[1] <= counts[0] and counts[3] == counts[2]


def test_run(spark):
    packed = corpus_pipeline.run(spark, data_dir("odd"))
    assert {"doc_id", "sequence_id", "offset"} <= set(packed.columns) and packed.count() > 0
    assert packed.filter("ids is null or length(ids) <> 4 * length").count() == 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").collect() == []
