"""The stored topic: gapless offsets, and publications that can be repeated."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from searchtally.plans import logs
from searchtally.sinks.topics import StoredTopic
from searchtally.sources.topics import ENVELOPE_COLUMNS


def check_offsets(topic, spark, total):
    read = topic.read(spark)
    assert tuple(read.columns) == ENVELOPE_COLUMNS
    ends = read.groupBy("partition").agg(F.min("offset").alias("a"), F.max("offset").alias("b"), F.count_distinct("offset").alias("n"),
                                         F.count("*").alias("rows")).collect()
    assert all(r.a == 0 and r.b == r.n - 1 and r.n == r["rows"] for r in ends) and sum(r.n for r in ends) == total
    return read


def test_each_message_gets_the_next_free_offset(spark, tmp_path):
    topic = StoredTopic(str(tmp_path), "weblog", partitions=3)
    assert topic.read(spark).collect() == []
    messages = spark.range(500).select(F.concat(F.lit("é"), "id").alias("value")).repartition(5)
    topic.publish(messages, "one")
    topic.publish(messages.filter("value > 'é3'"), "two")
    topic.publish(messages, "one")
    n = messages.filter("value > 'é3'").count()
    read = check_offsets(topic, spark, 500 + n)
    # Offsets that readers have seen stay those of the same messages.
    before = {(r.partition, r.offset): r.value for r in read.collect()}
    topic.publish(messages.limit(0))
    topic.publish(messages.withColumn("key", F.lit("k")))
    after = {(r.partition, r.offset): r.value for r in check_offsets(topic, spark, 1000 + n).collect()}
    assert before.items() <= after.items()


def test_a_failed_publication_is_repeated_whole(spark, tmp_path):
    topic = StoredTopic(str(tmp_path), "weblog")
    messages = spark.range(100).select(F.col("id").cast("string").alias("value"))
    topic.publish(messages, "first")
    broken = messages.withColumn("value", F.when(F.col("value") == "99", F.raise_error(F.lit("gone"))).otherwise(F.col("value")))
    with pytest.raises(Exception, match="gone"):
        topic.publish(broken, "second")
    check_offsets(topic, spark, 100)
    topic.publish(messages, "second")
    check_offsets(topic, spark, 200)


def test_records_are_published_once_for_each_name(spark, small_base, tmp_path):
    publish = lambda name: logs.publish_records(spark, small_base, root=str(tmp_path / "topic"), publication=name).count()
    n = publish("today")
    assert publish("today") == n > 0 and publish("tomorrow") == 2 * n
