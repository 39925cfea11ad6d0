"""Structured Streaming jobs built from the record operators.

Each job takes a streaming DataFrame, an output folder and a checkpoint
folder, and returns the started query.  The checkpoint records the source
position and the aggregation state, so a restarted job neither recounts nor
loses input; outputs are written per batch id so a replayed batch changes
nothing.  ``trigger`` is a processing-time interval such as ``"5 seconds"``
for a live job, or None for a bounded run over what is present at start.

Aggregation state is kept by the RocksDB state store provider (see
:func:`use_rocksdb_state`), so state with many keys spills to local disk and
is checkpointed incrementally instead of living on the JVM heap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searchtally.functions.text import utf8_text
from searchtally.operators import offsets as offset_ops
from searchtally.operators.archive import latest_per_key
from searchtally.operators.counts import search_term_counts, title_counts, word_counts
from searchtally.operators.records import (
    WEBLOG_COLUMNS,
    count_path_rejects,
    parse_weblogs,
    split_by_arity,
    with_row_key,
)
from searchtally.sinks.stream import (
    ServingTable,
    batch_path,
    committed_versions,
    per_batch_writer,
    run_until_done,
    snapshots_root,
    write_batch,
)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOG_CHECKPOINTING = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def use_rocksdb_state(spark) -> None:
    """Keep streaming aggregation state in RocksDB unless the session names a
    provider other than Spark's default: state with many keys then lives on
    local disk instead of on the JVM heap, and each batch checkpoints only a
    changelog of the keys it touched rather than a snapshot of all state.
    Both are recorded in a query's checkpoint when it first starts."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    if spark.conf.get(key) == ROCKSDB_PROVIDER:
        spark.conf.set(CHANGELOG_CHECKPOINTING, "true")


def _start(writer, trigger: str | None, wait: bool = True) -> StreamingQuery:
    if trigger:
        return run_until_done(writer.trigger(processingTime=trigger), available_now=False)
    return run_until_done(writer, available_now=True, wait=wait)


def weblog_text(envelopes: DataFrame, topic: str = "weblog") -> DataFrame:
    """One topic's messages as (partition, offset, timestamp, value text)."""
    return (envelopes.filter(F.col("topic") == topic)
            .select("partition", "offset", "timestamp", utf8_text("value").alias("value")))


def quarantine(rejects: DataFrame, out: str, checkpoint: str,
               trigger: str | None = None, wait: bool = True) -> StreamingQuery:
    """Append rejected lines to a Parquet folder; the file sink's commit log
    makes each reject land exactly once, across restarts too.  Without
    ``wait`` a bounded run returns at once and runs beside the caller's other
    queries (see :func:`searchtally.sinks.stream.await_done`)."""
    writer = (rejects.writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _start(writer, trigger, wait)


def term_count_stream(lines: DataFrame, out: str, checkpoint: str,
                      trigger: str | None = None, keep: tuple[str, ...] = ()) -> StreamingQuery:
    """Running records per raw search term, emitted in update mode.

    Each trigger emits only the terms whose totals changed, with their new
    totals; every batch's updates are stored under its batch id in ``out``.
    ``lines`` has a text column ``value`` of comma-separated fields.
    """
    use_rocksdb_state(lines.sparkSession)
    counts = search_term_counts(parse_weblogs(lines, keep=keep))
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(per_batch_writer(out)))
    return _start(writer, trigger)


def term_snapshot_stream(lines: DataFrame, out: str, checkpoint: str,
                         trigger: str | None = None) -> StreamingQuery:
    """Running records per raw search term, the whole table emitted after
    every batch (complete mode), stored under each batch id in ``out``."""
    use_rocksdb_state(lines.sparkSession)
    counts = search_term_counts(parse_weblogs(lines))
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(per_batch_writer(out)))
    return _start(writer, trigger)


def serving_stream(lines: DataFrame, serving: ServingTable | None, checkpoint: str,
                   trigger: str | None = None,
                   sink: Callable[[DataFrame, int], None] | None = None,
                   wait: bool = True) -> StreamingQuery:
    """The live search count: records, brackets stripped from the term, a
    running count per title, and each batch's changed absolute totals upserted
    into the serving table (``sink`` overrides where they go, such as a JDBC
    upsert)."""
    use_rocksdb_state(lines.sparkSession)
    counts = title_counts(parse_weblogs(lines))
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(sink or serving))
    return _start(writer, trigger, wait)


def archive_batch(batch: DataFrame, batch_id: int, out: str, rejects_out: str) -> None:
    """Archive one micro-batch of weblog messages (partition, offset,
    timestamp, value): its last record per key, with the ordering columns,
    and its rejects, each written under the batch id so that delivering the
    same batch again rewrites the same files."""
    batch.persist()
    try:
        valid, rejected = split_by_arity(batch, keep=["partition", "offset", "timestamp"])
        keyed = with_row_key(valid)
        latest = latest_per_key(keyed, "id", ["timestamp", "partition", "offset"],
                                ["timestamp", "partition", "offset", *WEBLOG_COLUMNS])
        write_batch(latest, out, batch_id)
        write_batch(rejected, rejects_out, batch_id)
    finally:
        batch.unpersist()


def archive_stream(records_text: DataFrame, out: str, rejects_out: str, checkpoint: str,
                   trigger: str | None = None) -> StreamingQuery:
    """Archive a stream of weblog messages keyed by ``userid-datetime``.

    Each batch keeps its last record per key (latest timestamp, then highest
    partition, then offset) and writes it under its batch id, rejects beside
    it (:func:`archive_batch`).  Reading the archive resolves keys across
    batches the same way (:func:`read_archive`).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        archive_batch(batch, batch_id, out, rejects_out)

    writer = records_text.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(writer, trigger)


ARCHIVE_ORDER = ("timestamp", "partition", "offset")


def _archive_rows(spark, out: str, upto: int | None = None,
                  order: tuple[str, ...] = ARCHIVE_ORDER) -> DataFrame:
    """Stored archive rows: the newest snapshot plus the batches after it."""
    snaps = committed_versions(spark, snapshots_root(out), "upto=")
    batches = spark.read.option("basePath", out).parquet(f"{out}/batch_id=*")
    if upto is not None:
        batches = batches.filter(F.col("batch_id") <= upto)
    cols = ["id", *order, *WEBLOG_COLUMNS]
    if not snaps:
        return batches.select(*cols)
    newest = max(snaps)
    snapshot = spark.read.parquet(f"{snapshots_root(out)}/upto={newest}").select(*cols)
    return snapshot.unionByName(batches.filter(F.col("batch_id") > newest).select(*cols))


def read_archive(spark, out: str, order: tuple[str, ...] = ARCHIVE_ORDER,
                 columns: Sequence[str] = WEBLOG_COLUMNS) -> DataFrame:
    """The archive written by :func:`archive_stream`: per key, the record with
    the latest timestamp, then partition, then offset, over the newest
    snapshot (:func:`compact_archive`) and all batches after it.  For one that
    :func:`fan_out` wrote, ``order`` is :data:`LINE_ORDER`.  Only ``columns`` of the
    records are read and shuffled."""
    batches = committed_versions(spark, out, "batch_id=")
    if len(batches) == 1 and not committed_versions(spark, snapshots_root(out), "upto="):
        # A batch holds each key once, so there is nothing to resolve.
        return spark.read.parquet(batch_path(out, batches[0])).select("id", *columns)
    latest = latest_per_key(_archive_rows(spark, out, order=order), "id", list(order), columns)
    return latest.select("id", *columns)


def compact_archive(spark, out: str, order: tuple[str, ...] = ARCHIVE_ORDER) -> int | None:
    """Resolve the streamed archive up to its newest committed batch into a
    snapshot that later reads start from.  Nothing is deleted."""
    ids = committed_versions(spark, out, "batch_id=")
    if not ids:
        return None
    upto = max(ids)
    resolved = latest_per_key(_archive_rows(spark, out, upto, order), "id", list(order),
                              [*order, *WEBLOG_COLUMNS])
    resolved.write.mode("overwrite").parquet(f"{snapshots_root(out)}/upto={upto}")
    return upto


def offset_tracking_stream(envelopes: DataFrame, out: str, commits_out: str, group: str,
                           checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Emit each payload with its offset and, after the batch is written,
    commit the next offset per topic partition to the offset store.

    Commits are rows of the store's history (next_offset = highest processed
    offset + 1, no expiry), written under the batch id after the batch's
    output, so a replay rewrites the same commit.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rows = batch.select(utf8_text("value").alias("context"),
                                F.col("offset").cast("string").alias("offset"))
            write_batch(rows, out, batch_id)
            positions = offset_ops.processed_positions(batch)
            commits = positions.select(
                F.lit(batch_id).cast("bigint").alias("commit_id"),
                F.lit(group).alias("consumer_group"), "topic", "partition", "next_offset",
                F.current_timestamp().alias("committed_at"),
                F.lit(None).cast("timestamp").alias("expires_at"))
            write_batch(commits, commits_out, batch_id)
        finally:
            batch.unpersist()

    writer = envelopes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(writer, trigger)


def word_count_stream(lines: DataFrame, out: str, checkpoint: str,
                      trigger: str | None = None) -> StreamingQuery:
    """Running word counts, the complete table emitted every trigger and
    stored under each batch id (read the newest with
    :func:`searchtally.sinks.stream.latest_snapshot`)."""
    use_rocksdb_state(lines.sparkSession)
    counts = word_counts(lines)
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(per_batch_writer(out)))
    return _start(writer, trigger)


def batch_word_count_stream(lines: DataFrame, out: str, checkpoint: str,
                            trigger: str | None = "5 seconds", show: int = 10) -> StreamingQuery:
    """Word counts within each micro-batch, nothing carried over: each batch
    is counted on its own, stored under its id (read them back with
    :func:`searchtally.sinks.stream.read_batches`), and its first ``show``
    counts are printed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(word_counts(batch), out, batch_id)
        if show:
            stored = batch.sparkSession.read.parquet(f"{out}/batch_id={batch_id}")
            stored.orderBy(F.col("count").desc(), "value").limit(show).show(truncate=False)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(writer, trigger)


def files_stream(records: DataFrame, out: str, checkpoint: str,
                 trigger: str | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Append a stream to a folder of files.  The file sink writes a commit
    log beside the files, so readers see each record once, across restarts."""
    writer = (records.writeStream.format(fmt).option("path", out)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _start(writer, trigger)


def count_path_quarantine(lines: DataFrame, keep: tuple[str, ...] = ("partition", "offset")
                          ) -> DataFrame:
    """Lines the count path rejects (null or fewer than six fields)."""
    return count_path_rejects(lines, keep=keep)


# Which of a key's collector lines is the last one.
LINE_ORDER = ("file_day", "file_name", "line_no")


def fan_out(lines: DataFrame, batch_id: int, topic_root: str, archive_root: str,
            topic: str = "weblog", cache: bool = False) -> None:
    """Deliver one batch of cleaned lines to both sinks: every line published
    to ``topic`` without a key, and the lines with six fields archived under
    their row key (last line per key by file day, file name, line number).

    Usable as a ``foreachBatch`` body (with ``cache`` so the batch is read
    once); each sink's output is named by the batch id, so a replay rewrites
    the same files.  ``lines`` has file_name, line_no and the cleaned value.
    """
    if cache:
        lines.persist()
    try:
        published = lines.select(F.lit(topic).alias("topic"),
                                 F.lit(None).cast("string").alias("key"), "value")
        write_batch(published, topic_root, batch_id)
        valid, _ = split_by_arity(lines, keep=["file_name", "line_no"])
        keyed = with_row_key(valid).withColumn(
            "file_day", F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})", 1))
        # The order is stored too: a key's last record may come in another batch.
        latest = latest_per_key(keyed, "id", list(LINE_ORDER), [*LINE_ORDER, *WEBLOG_COLUMNS])
        write_batch(latest, archive_root, batch_id)
    finally:
        if cache:
            lines.unpersist()


def fan_out_stream(lines: DataFrame, topic_root: str, archive_root: str, checkpoint: str,
                   trigger: str | None = None, wait: bool = True) -> StreamingQuery:
    """The collector fan-out as a stream: each micro-batch of cleaned lines
    (file_name, line_no, value) is cached once and delivered to both the topic
    and the archive under its batch id (:func:`fan_out`)."""
    def deliver(batch: DataFrame, batch_id: int) -> None:
        fan_out(batch, batch_id, topic_root, archive_root, cache=True)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(deliver)
    return _start(writer, trigger, wait)
