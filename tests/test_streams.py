"""Streaming behaviour: update and complete emissions, restarts, replays,
offset commits and stream-equals-batch, on small files built here."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from searchtally.operators.counts import search_term_counts, title_counts
from searchtally.plans import common
from searchtally.sources import topics as topic_src
from searchtally.streaming import jobs


def _line(term: str) -> str:
    return f"10:00:00\tu1\t{term}\t1 1\twww.example.com"


def _envelopes(spark, offsets, partition=0):
    rows = [(None, bytearray(f"v{o}".encode()), "log", partition, o,
             dt.datetime(2026, 6, 1), 0) for o in offsets]
    return spark.createDataFrame(rows, topic_src.ENVELOPE_SCHEMA)


def test_offset_range_start_inclusive_end_exclusive(spark):
    env = _envelopes(spark, range(60))
    got = topic_src.scan_offset_range(env, {"log": {0: 23}}, {"log": {0: 50}})
    assert sorted(r.offset for r in got.collect()) == list(range(23, 50))
    with pytest.raises(ValueError):
        topic_src.scan_offset_range(env, {"log": {0: -1}})
    with pytest.raises(ValueError):
        topic_src.scan_offset_range(env, {"log": {0: -2}}, {"log": {0: -2}})


def test_archive_stream_compaction_keeps_the_same_archive(spark, small_base, tmp_path):
    msgs = common.messages(spark, small_base)
    src = str(tmp_path / "topic")
    for i in range(2):
        msgs.filter(F.col("offset") % 2 == i).coalesce(1).write.parquet(f"{src}/slice{i}")
        for f in os.listdir(f"{src}/slice{i}"):
            os.utime(f"{src}/slice{i}/{f}", (1_700_000_000 + i, 1_700_000_000 + i))
    out, rejects = str(tmp_path / "archive"), str(tmp_path / "rejects")
    stream = topic_src.stream_stored_topic(spark, src, max_files_per_trigger=1)
    jobs.archive_stream(jobs.weblog_text(stream), out, rejects, str(tmp_path / "ck"))
    before = sorted(map(tuple, jobs.read_archive(spark, out).collect()))
    assert jobs.compact_archive(spark, out) == 1
    after = sorted(map(tuple, jobs.read_archive(spark, out).collect()))
    assert after == before and len(before) > 0


def test_replay_of_few_lines_needs_one_state_partition(spark, tmp_path):
    from searchtally.plans import streams

    rows = [("old.log", i, bytearray(_line(f"[{i}]").encode())) for i in range(50)]
    spark.createDataFrame(rows, streams.LEGACY_LINE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "in"))
    assert streams.log_replay_backfill(spark, str(tmp_path / "in"), run=str(tmp_path / "run")).count() == 50
    assert len(list((tmp_path / "run/updates/batch_id=0").glob("*.parquet"))) == 1


def test_serving_plan_restarts_from_its_folder(spark, small_base, tmp_path):
    from searchtally.plans import streams

    run = str(tmp_path / "job")
    first = sorted(map(tuple, streams.search_count_serving_job(spark, small_base, run=run)
                       .collect()), key=repr)
    again = sorted(map(tuple, streams.search_count_serving_job(spark, small_base, run=run)
                       .collect()), key=repr)
    assert again == first


def test_topic_export_stored_as_a_folder_streams_too(spark, small_base, tmp_path):
    from searchtally.plans import streams

    base = str(tmp_path / "tables")
    common.messages(spark, small_base).repartition(3).write.parquet(f"{base}/topic_messages.parquet")
    got = sorted(map(tuple, streams.stream_to_files(spark, base).collect()))
    want = sorted(map(tuple, streams.stream_to_files(spark, small_base).collect()))
    assert got == want and len(got) > 0


def test_row_sink_receives_every_record(spark, small_base):
    from searchtally.plans import streams, topics

    got = sorted(map(tuple, streams.custom_row_sink(spark, small_base).collect()))
    want = sorted(map(tuple, topics.parsed_weblogs(spark, small_base).collect()))
    assert got == want


def test_from_latest_keeps_its_start_across_restarts(spark, small_base, tmp_path):
    from searchtally.plans import streams

    base = str(tmp_path / "tables")
    msgs = common.messages(spark, small_base).filter(F.col("topic") == "weblog")
    msgs.write.parquet(f"{base}/topic_messages.parquet")
    run = str(tmp_path / "job")
    assert streams.stream_topic_from_latest(spark, base, run=run).count() == 0
    later = msgs.withColumn("offset", F.col("offset") + 100_000)
    later.write.mode("append").parquet(f"{base}/topic_messages.parquet")
    got = streams.stream_topic_from_latest(spark, base, run=run)
    assert got.count() == msgs.count()
    assert got.agg(F.min("offset")).first()[0] >= 100_000


def test_new_run_resumes_from_earlier_commits(spark, small_base, tmp_path):
    from searchtally.plans import streams

    base, commits = str(tmp_path / "tables"), str(tmp_path / "commits")
    resumed = lambda run: streams.offset_resume_stream(spark, base, run=str(tmp_path / run), commits=commits)
    msgs = common.messages(spark, small_base).filter(F.col("topic") == "log")
    msgs.write.parquet(f"{base}/topic_messages.parquet")
    # A made-up commit before the first message of every partition.
    schema = spark.read.parquet(f"{small_base}/offset_commits.parquet").schema
    (msgs.groupBy("topic", "partition").agg(F.min("offset").alias("next_offset"))
     .withColumns({"commit_id": F.lit(1), "consumer_group": F.lit("offsetdemo"), "expires_at": F.lit(None),
                   "committed_at": F.lit("2026-01-01")})
     .select(*[F.col(c.name).cast(c.dataType) for c in schema]).write.parquet(f"{base}/offset_commits.parquet"))
    assert resumed("first").count() == msgs.count() > 0
    assert resumed("second").count() == 0
    later = msgs.withColumn("offset", F.col("offset") + 100_000)
    later.write.mode("append").parquet(f"{base}/topic_messages.parquet")
    third = resumed("third")
    assert third.count() == third.filter("offset >= 100000").count() > 0
    assert resumed("fourth").count() == 0
