"""Streams read everything that arrives, and values arrive as they are."""

from __future__ import annotations

import os

import pytest

from searchtally.functions.text import decode_charset
from searchtally.operators.user import map_records
from searchtally.plans import streams
from searchtally.sources import topics
from searchtally.sources.archive import register_table
from searchtally.sources.tables import stream_table
from searchtally.streaming import jobs


def messages(spark, rows):
    return spark.createDataFrame([(None, b"a b", t, p, o, None, 0) for t, p, o in rows], topics.ENVELOPE_SCHEMA)


def test_later_messages_and_new_partitions_arrive(spark, tmp_path):
    base, run = str(tmp_path / "base"), str(tmp_path / "run")
    table = f"{base}/topic_messages.parquet"
    messages(spark, [("weblog", 0, 0), ("weblog", 0, 1)]).write.parquet(table)
    assert streams.stream_topic_from_latest(spark, base, run=run).count() == 0
    messages(spark, [("weblog", 0, 2), ("weblog", 1, 0)]).write.mode("append").parquet(table)
    got = streams.stream_topic_from_latest(spark, base, run=run).collect()
    assert sorted((r.partition, r.offset) for r in got) == [(0, 2), (1, 0)]


def test_old_files_arrive(spark, tmp_path):
    base = str(tmp_path)
    out = str(tmp_path / "out")
    table = f"{base}/topic_messages.parquet"
    for offset, age in ((0, 0), (1, 40), (2, 0)):
        before = set(os.listdir(table)) if offset else set()
        messages(spark, [("weblog", 0, offset)]).coalesce(1).write.mode("append").parquet(table)
        for name in set(os.listdir(table)) - before:
            path = f"{table}/{name}"
            os.utime(path, (os.path.getmtime(path) - age * 86_400,) * 2)
        if offset != 1:
            jobs.files_stream(stream_table(spark, base, "topic_messages", topics.ENVELOPE_SCHEMA), out, str(tmp_path / "ckpt"))
    assert sorted(r.offset for r in spark.read.parquet(out).collect()) == [0, 1, 2]


def test_range_with_only_an_end(spark):
    stored = messages(spark, [("weblog", 0, o) for o in range(5)] + [("weblog", 1, 7)])
    got = topics.scan_offset_range(stored, None, {"weblog": {0: 2}}).collect()
    assert sorted((r.partition, r.offset) for r in got) == [(0, 0), (0, 1), (1, 7)]
    with pytest.raises(ValueError):
        topics.scan_offset_range(stored, None, {"weblog": {0: topics.EARLIEST}})


def test_lead_byte_before_ff(spark):
    rows = [(b"\x81\xffA",), (b"\xff",), (b"\xc4\xe3\xff\xff\xba\xc3",), (None,), (b"",)]
    got = [r[0] for r in spark.createDataFrame(rows, "raw binary").select(decode_charset("raw", "GBK")).collect()]
    assert got == ["��A", "�", "你��好", None, ""]


def test_large_and_missing_integers_reach_user_code(spark):
    rows = spark.createDataFrame([(9007199254740993,), (None,)], "n long")
    assert [r.text for r in map_records(rows, lambda r: [{"text": repr(r["n"])}], "text string").collect()] \
        == ["9007199254740993", "None"]


def test_table_of_another_path_is_refused(spark, tmp_path):
    for n in (1, 2):
        spark.range(n).write.parquet(str(tmp_path / str(n)))
    try:
        assert register_table(spark, "kept_rows", str(tmp_path / "1")).count() == 1
        assert register_table(spark, "kept_rows", str(tmp_path / "1")).count() == 1
        with pytest.raises(ValueError):
            register_table(spark, "kept_rows", str(tmp_path / "2"))
    finally:
        spark.sql("DROP TABLE IF EXISTS kept_rows")


def test_fan_out_archive_is_resolved_across_batches(spark, tmp_path):
    line = "10:00:00,u,[q],1,1,"
    for batch, url in enumerate(("old", "new")):
        lines = spark.createDataFrame([("h/weblog-2026-06-01.00001.log", batch + 1, line + url)],
                                      "file_name string, line_no long, value string")
        jobs.fan_out(lines, batch, str(tmp_path / "topic"), str(tmp_path / "archive"))
    assert [r.cliurl for r in jobs.read_archive(spark, str(tmp_path / "archive"), jobs.LINE_ORDER).collect()] == ["new"]
