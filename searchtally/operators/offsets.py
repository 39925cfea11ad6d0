"""Stream positions: the offset store, resuming, committing, lag and checks.

The offset store is a history of writes (commit_id, consumer_group, topic,
partition, next_offset, committed_at, expires_at).  Its current view is the
latest write per group, topic and partition.  ``next_offset`` is the first
offset not yet processed, so a resumed stream starts there, inclusive, and a
commit after a batch stores the batch's highest offset plus one.  Offsets are
64-bit throughout.

Everything here aggregates per topic partition, a set bounded by the
broker's partition count, so the results are small even over huge topics.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtally.sources.topics import LATEST

# The moment expiry is judged against when a caller gives none.
DEFAULT_NOW = dt.datetime(2026, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

STORE_KEY = ("consumer_group", "topic", "partition")


def _now_literal(now: dt.datetime | None) -> F.Column:
    moment = now or DEFAULT_NOW
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return F.lit(moment).cast("timestamp")


def latest_commits(commits: DataFrame, group: str | None = None,
                   topic: str | None = None) -> DataFrame:
    """The latest write per group, topic and partition (latest ``committed_at``,
    then highest ``commit_id``), even if it moved the offset backwards.
    Exact repeated writes do not matter."""
    if group is not None:
        commits = commits.filter(F.col("consumer_group") == group)
    if topic is not None:
        commits = commits.filter(F.col("topic") == topic)
    packed = F.struct("committed_at", "commit_id", "next_offset", "expires_at")
    latest = commits.groupBy(*STORE_KEY).agg(F.max(packed).alias("w"))
    return latest.select(*STORE_KEY, "w.next_offset", "w.committed_at", "w.expires_at")


def current_committed_offsets(commits: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """The store's current view with an ``expired`` flag: an entry expires at
    ``expires_at``; null never expires."""
    latest = latest_commits(commits)
    expired = F.col("expires_at").isNotNull() & (F.col("expires_at") <= _now_literal(now))
    return latest.withColumn("expired", expired)


def unexpired_entries(commits: DataFrame, group: str, topic: str,
                      now: dt.datetime | None = None) -> DataFrame:
    """Current, unexpired entries of one group and topic: (topic, partition, next_offset)."""
    latest = latest_commits(commits, group, topic)
    alive = F.col("expires_at").isNull() | (F.col("expires_at") > _now_literal(now))
    return latest.filter(alive).select("topic", "partition", "next_offset")


def topic_partitions(envelopes: DataFrame, topic: str) -> DataFrame:
    """The partitions of ``topic`` with their end offset (one past the highest)."""
    return (envelopes.filter(F.col("topic") == topic)
            .groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("end_offset")))


def resume_spec(commits: DataFrame, envelopes: DataFrame, group: str, topic: str,
                now: dt.datetime | None = None) -> DataFrame:
    """Where each partition of ``topic`` resumes: its stored, unexpired offset,
    else -1 (latest).  Entries of partitions the topic lacks are dropped."""
    parts = topic_partitions(envelopes, topic).select("topic", "partition")
    entries = unexpired_entries(commits, group, topic, now)
    return (parts.join(entries, ["topic", "partition"], "left")
            .select("topic", "partition",
                    F.coalesce("next_offset", F.lit(LATEST)).cast("bigint")
                    .alias("start_offset")))


def render_offset_spec(spec: DataFrame) -> str:
    """Render (topic, partition, start_offset) as the Kafka source's JSON spec.

    A spec has one entry per topic partition, as the source itself holds them.
    """
    rows = spec.select("topic", "partition", "start_offset").collect()
    out: dict[str, dict[str, int]] = {}
    for r in rows:
        out.setdefault(r["topic"], {})[str(r["partition"])] = int(r["start_offset"])
    return json.dumps(out, sort_keys=True)


def processed_positions(envelopes: DataFrame) -> DataFrame:
    """Next offset to read per topic partition after processing ``envelopes``."""
    return (envelopes.groupBy("topic", "partition")
            .agg((F.max("offset") + 1).cast("bigint").alias("next_offset")))


def merge_commits(store: DataFrame, positions: DataFrame, group: str) -> DataFrame:
    """The store's entries for ``group`` after committing ``positions``.

    Partitions with processed records get their new ``next_offset`` and no
    expiry; every other entry keeps its values.  The new offsets are absolute,
    so committing the same records again changes nothing.
    """
    before = (latest_commits(store, group)
              .select("consumer_group", "topic", "partition", "next_offset", "expires_at"))
    new = positions.select(F.lit(group).alias("consumer_group"), "topic", "partition",
                           "next_offset",
                           F.lit(None).cast("timestamp").alias("expires_at"))
    kept = before.join(new.select("topic", "partition"), ["topic", "partition"], "left_anti")
    return kept.unionByName(new).select(
        "consumer_group", "topic", "partition", "next_offset", "expires_at")


def consumer_lag(envelopes: DataFrame, commits: DataFrame, group: str, topic: str,
                 now: dt.datetime | None = None) -> DataFrame:
    """How far the group's stored position trails each partition's end."""
    ends = topic_partitions(envelopes, topic)
    entries = unexpired_entries(commits, group, topic, now)
    joined = ends.join(entries, ["topic", "partition"], "left")
    return joined.select(
        "topic", "partition", "end_offset",
        F.col("next_offset").alias("committed"),
        (F.col("end_offset") - F.col("next_offset")).alias("lag"))


def offset_gaps(envelopes: DataFrame) -> DataFrame:
    """Per topic partition: first and last offset, records, and offsets missing
    between them.

    Distinct offsets are counted exactly with bitmaps: offsets are grouped
    into buckets of 32,768 consecutive values, each task folds a bucket's
    offsets into one 4 KB bitmap before the shuffle, and the bitmaps' set bits
    are summed per partition.  A dense partition thus ships one small bitmap
    per bucket instead of every offset, and one busy partition is spread over
    many buckets and tasks.
    """
    buckets = envelopes.groupBy(
        "topic", "partition", F.bitmap_bucket_number("offset").alias("bucket")).agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi"),
        F.count(F.lit(1)).alias("n"),
        F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("bits"))
    stats = buckets.groupBy("topic", "partition").agg(
        F.min("lo").alias("first_offset"), F.max("hi").alias("last_offset"),
        F.sum("n").alias("records"),
        F.sum(F.bitmap_count("bits")).alias("distinct_offsets"))
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("distinct_offsets")
    return stats.select("topic", "partition", "first_offset", "last_offset", "records",
                        missing.alias("missing"))


def retry_duplicates(envelopes: DataFrame) -> DataFrame:
    """Messages that repeat the message at the previous offset of their
    partition byte for byte (key and value, two nulls equal), the mark of a
    producer retry.  The message's own value must not be null.

    An equi-join on (topic, partition, offset) against the same table shifted
    by one offset: the work spreads by offset, so one busy partition does not
    become one task.
    """
    cur = envelopes.select("topic", "partition", "offset", "key", "value").alias("c")
    prev = envelopes.select(
        "topic", "partition", (F.col("offset") + 1).alias("offset"),
        F.col("key").alias("prev_key"), F.col("value").alias("prev_value")).alias("p")
    joined = cur.filter(F.col("value").isNotNull()).join(
        prev, ["topic", "partition", "offset"], "inner")
    same = (F.col("key").eqNullSafe(F.col("prev_key"))
            & F.col("value").eqNullSafe(F.col("prev_value")))
    return joined.filter(same).select(
        "topic", "partition", "offset",
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"))
