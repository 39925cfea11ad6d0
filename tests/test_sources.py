"""Sources and small sinks on files built here."""

from __future__ import annotations

import os
from searchtally.sinks.jdbc import merge_statement
from searchtally.sources.rows import from_rows
from searchtally.sources.topics import offset_spec_json, selection_options


def _write(path: str, text: str, stamp: int) -> None:
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    os.utime(path, (stamp, stamp))


def test_from_rows(spark):
    df = from_rows(spark, [(1, "张三"), (2, "李四")], "id int, name string")
    assert [tuple(r) for r in df.collect()] == [(1, "张三"), (2, "李四")]


def test_kafka_options():
    assert selection_options(topics=["weblog", "log"]) == {"subscribe": "weblog,log"}
    assert selection_options(assign={"weblog": [0, 3]}) == {"assign": '{"weblog": [0, 3]}'}
    assert selection_options(pattern=".*log") == {"subscribePattern": ".*log"}
    for bad in ({}, {"topics": ["a"], "pattern": "b"}):
        try:
            selection_options(**bad)
        except ValueError:
            continue
        raise AssertionError("exactly one selection must be given")
    assert offset_spec_json({"weblog": {0: 100, "1": -2}}) == '{"weblog": {"0": 100, "1": -2}}'


def test_merge_statements_name_no_values():
    ansi = merge_statement("serving", "serving_batch_3", "titleName", "count", "ansi")
    mysql = merge_statement("serving", "serving_batch_3", "titleName", "count", "mysql")
    assert ansi.startswith('MERGE INTO serving t USING serving_batch_3 s ON t."titleName"')
    assert "ON DUPLICATE KEY UPDATE `count` = VALUES(`count`)" in mysql
    assert "'" not in ansi and "'" not in mysql


def test_command_line_batch_job(spark, small_base, tmp_path):
    from searchtally import cli

    assert "search_term_counts" in cli.batch_jobs()
    assert "search_count_serving_job" in cli.batch_jobs()
    out = str(tmp_path / "terms")
    cli.main(["batch", "search_term_counts", small_base, out])
    written = spark.read.parquet(out)
    assert written.columns == ["titleName", "count"]
    assert written.count() > 0


def test_register_stored_archive_as_a_table(spark, small_base, tmp_path):
    from searchtally.plans.archive import archive_records
    from searchtally.sources.archive import list_tables, register_table

    path = str(tmp_path / "archive")
    archive_records(spark, small_base).write.parquet(path)
    table = register_table(spark, "stored_archive_test", path)
    assert "stored_archive_test" in {t.name for t in list_tables(spark)}
    assert spark.sql("SELECT count(*) AS n FROM stored_archive_test").first().n == table.count()
