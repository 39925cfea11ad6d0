"""Physical-plan properties the jobs rely on at scale: pruned and filtered
scans, partial aggregation before shuffles, and no pairwise joins."""

from __future__ import annotations

import contextlib
import io

import pytest

from searchtally.plans import archive, logs, topics


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_flagship_reads_one_column_and_counts_before_the_shuffle(spark, small_base):
    text = plan_text(logs.search_term_counts(spark, small_base))
    assert "ReadSchema: struct<value:string>" in text
    assert "partial_count" in text
    assert text.count("hashpartitioning") == 1


def test_topic_filters_reach_the_scan(spark, small_base):
    text = plan_text(topics.parsed_weblogs(spark, small_base))
    assert "EqualTo(topic,weblog)" in text


def test_distinct_offsets_are_folded_into_bitmaps_before_the_shuffle(spark, small_base):
    text = plan_text(topics.offset_gap_report(spark, small_base))
    assert "partial_bitmap_construct_agg" in text


def test_collisions_shuffle_keys_then_semi_join(spark, small_base):
    text = plan_text(logs.archive_key_collisions(spark, small_base))
    assert "LeftSemi" in text


def test_latest_record_per_key_is_pre_aggregated(spark, small_base):
    text = plan_text(archive.archive_sql_view(spark, small_base))
    assert "partial_max_by" in text


def test_streaming_count_pre_aggregates_before_the_state_store(spark, small_base, tmp_path):
    from searchtally.sources import topics as topic_src
    from searchtally.streaming import jobs

    stream = topic_src.stream_stored_topic(spark, small_base, glob="topic_messages.parquet")
    query = jobs.term_count_stream(jobs.weblog_text(stream), str(tmp_path / "out"),
                                   str(tmp_path / "ck"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        query.explain()
    text = out.getvalue()
    assert "partial_count" in text
    assert "StateStoreSave" in text
