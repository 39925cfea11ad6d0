"""Streaming jobs over the stored tables, run to completion.

A stored topic export stands in for the broker: it is read with Spark's file
stream source, so the jobs plan, checkpoint and recover exactly as they do
over Kafka (see :func:`searchtally.sources.topics.stream_topic`).  Each
function takes (spark, base), runs its streaming queries over everything
present at start, and returns the job's final result as a DataFrame.

``run`` names the job's folder of outputs and checkpoints.  Left out, each
call gets a new folder under the working folder; passed again, the job
restarts from its checkpoints and continues where it stopped.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtally.functions.text import (
    decode_charset,
    drop_trailing_cr,
    normalize_delimiters,
    utf8_text,
)
from searchtally.operators import offsets as offset_ops
from searchtally.operators.records import WEBLOG_COLUMNS, parse_weblogs
from searchtally.operators import user as user_ops
from searchtally.operators.user import map_records
from searchtally.plans.common import SQL_CLEANED_LOG, SQL_WEBLOG_TOPIC, messages
from searchtally.plans.serving import SQL_TOPIC_TITLE_COUNTS
from searchtally.session import enable_legacy_charsets, run_dir
from searchtally.sinks.stream import (
    ServingTable,
    await_done,
    latest_snapshot,
    latest_updates,
    read_batches,
    run_until_done,
)
from searchtally.sinks import writers
from searchtally.sinks.writers import RowFileWriter, read_written_rows, row_delivery
from searchtally.sources import topics as topic_src
from searchtally.sources.logs import LOG_LINE_SCHEMA, stream_stored_lines
from searchtally.sources.tables import is_directory, read_table, stream_table, table_path
from searchtally.streaming import jobs
from searchtally.streaming.service import SearchService


def topic_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """The stored topic export under ``base`` as a message stream."""
    return stream_table(spark, base, "topic_messages", topic_src.ENVELOPE_SCHEMA,
                        max_files_per_trigger)


def _or_empty(read, spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """What ``read`` gives, or no rows if no batch has written ``folder`` yet."""
    return read() if is_directory(spark, folder) else spark.createDataFrame([], schema)


# ---------------------------------------------------------------- search counts


def search_term_count_stream(spark: SparkSession, base: str,
                             run: str | None = None) -> DataFrame:
    """The main streaming query: running records per raw term over the weblog
    topic in update mode, with unparseable messages quarantined."""
    run = run or run_dir(spark, "term-count-stream")
    lines = jobs.weblog_text(topic_stream(spark, base))
    rejects = jobs.quarantine(jobs.count_path_quarantine(lines), f"{run}/rejects",
                              f"{run}/ckpt-rejects", wait=False)
    jobs.term_count_stream(lines, f"{run}/updates", f"{run}/ckpt-counts")
    await_done(rejects)
    return _or_empty(lambda: latest_updates(spark, f"{run}/updates", "titleName")
                     .select("titleName", "count"),
                     spark, f"{run}/updates", "titleName string, count bigint")


def search_count_serving_job(spark: SparkSession, base: str,
                             run: str | None = None) -> DataFrame:
    """The whole live job: weblog topic from the earliest offset, records,
    brackets stripped, running count per title, absolute totals upserted into
    the serving table, rejects quarantined.  Returns the serving table."""
    run = run or run_dir(spark, "serving-job")
    lines = jobs.weblog_text(topic_stream(spark, base))
    rejects = jobs.quarantine(jobs.count_path_quarantine(lines), f"{run}/rejects",
                              f"{run}/ckpt-rejects", wait=False)
    serving = ServingTable(f"{run}/serving", table_path(base, "served_counts"))
    jobs.serving_stream(lines, serving, f"{run}/ckpt-serving")
    await_done(rejects)
    return serving.current(spark)


def archive_stream_ingest(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Archive the weblog topic as a stream and return the archive as read."""
    run = run or run_dir(spark, "archive-stream")
    lines = jobs.weblog_text(topic_stream(spark, base))
    jobs.archive_stream(lines, f"{run}/archive", f"{run}/rejects", f"{run}/ckpt")
    return _or_empty(lambda: jobs.read_archive(spark, f"{run}/archive"), spark, f"{run}/archive",
                     "id string, " + ", ".join(f"{c} string" for c in WEBLOG_COLUMNS))


def stream_to_files(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Append the weblog topic's records to a folder of files and read it back."""
    run = run or run_dir(spark, "stream-files")
    lines = jobs.weblog_text(topic_stream(spark, base))
    records = parse_weblogs(lines, keep=["partition", "offset"])
    jobs.files_stream(records, f"{run}/records", f"{run}/ckpt")
    return spark.read.parquet(f"{run}/records")


def search_service_job(spark: SparkSession, base: str, run: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The whole search service over both hosts' stored lines: publish, archive and
    count every line, and serve the totals.  Returns both stores by title:
    (titleName, count, archived)."""
    lines = stream_table(spark, base, "search_log", LOG_LINE_SCHEMA, max_files_per_trigger)
    service = SearchService(run or run_dir(spark, "search-service"))
    service.start([lines], trigger=None).wait()
    return service.titles(spark)


# ---------------------------------------------------------------- offsets


def _remembered_start(spark: SparkSession, run: str, compute) -> dict:
    """The start spec of the job in ``run``: computed and stored on the first
    start, read back on a restart.  As with the broker's starting offsets, a
    spec only seeds a new query; a restarted query must keep the positions it
    began with, while its checkpoint tracks what it has read since."""
    path = f"{run}/start-offsets"
    if is_directory(spark, path):
        return json.loads(spark.read.text(path).first()["value"])
    spec = compute()
    spark.createDataFrame([(spec,)], "value string").coalesce(1) \
        .write.mode("overwrite").text(path)
    return json.loads(spec)


def offset_resume_stream(spark: SparkSession, base: str, group: str = "offsetdemo",
                         topic: str = "log", now: dt.datetime | None = None,
                         run: str | None = None, commits: str | None = None) -> DataFrame:
    """Resume ``topic`` from each partition's stored, unexpired offset (latest
    without one), emit (context, offset) and commit the next offsets after
    every batch.  Returns the emitted rows.

    ``commits`` is the folder that commits are added to, by default one of this
    run's own.  A new run that is given the folder of earlier ones goes on from
    where they stopped."""
    run = run or run_dir(spark, "offset-resume")
    commits = commits or f"{run}/commits"
    stored = messages(spark, base)

    def resume() -> str:
        history = read_table(spark, base, "offset_commits")
        if is_directory(spark, commits):
            history = history.unionByName(
                spark.read.schema(history.schema).option("recursiveFileLookup", True).parquet(commits))
        return offset_ops.render_offset_spec(topic_src.resolve_latest(
            offset_ops.resume_spec(history, stored, group, topic, now), stored))

    start = _remembered_start(spark, run, resume)
    stream = topic_stream(spark, base).filter(F.col("topic") == topic)
    positioned = topic_src.from_offsets(stream, start, others=True)
    # Batch numbers start again in every run, so each has a folder for its commits.
    own = f"{commits}/{uuid.uuid5(uuid.NAMESPACE_URL, run).hex}"
    jobs.offset_tracking_stream(positioned, f"{run}/out", own, group, f"{run}/ckpt")
    return _or_empty(lambda: read_batches(spark, f"{run}/out").select("context", "offset"),
                     spark, f"{run}/out", "context string, offset string")


def stream_from_offsets(spark: SparkSession, base: str, start: dict | None = None,
                        run: str | None = None) -> DataFrame:
    """Stream the named partitions from given offsets (-2 earliest, -1 latest)."""
    run = run or run_dir(spark, "from-offsets")
    wanted = start or {"weblog": {"0": 100, "1": topic_src.EARLIEST, "2": topic_src.LATEST}}
    start = _remembered_start(spark, run, lambda: offset_ops.render_offset_spec(
        topic_src.resolve_latest(topic_src.spec_frame(spark, wanted), messages(spark, base))))
    stream = topic_src.from_offsets(topic_stream(spark, base), start)
    jobs.files_stream(stream, f"{run}/out", f"{run}/ckpt")
    return spark.read.schema(topic_src.ENVELOPE_SCHEMA).parquet(f"{run}/out")


def stream_topic_from_latest(spark: SparkSession, base: str,
                             topics: tuple[str, ...] = ("weblog",),
                             run: str | None = None) -> DataFrame:
    """Subscribe from the latest offsets: only messages past each partition's
    end at start are read, so a stored export yields what arrives later."""
    run = run or run_dir(spark, "from-latest")
    ends = (messages(spark, base).filter(F.col("topic").isin(list(topics)))
            .groupBy("topic", "partition").agg((F.max("offset") + 1).alias("start_offset")))
    start = _remembered_start(spark, run, lambda: offset_ops.render_offset_spec(ends))
    stream = topic_src.select_topics(topic_stream(spark, base), topics=list(topics))
    positioned = topic_src.from_offsets(stream, start, others=True)
    jobs.files_stream(positioned, f"{run}/out", f"{run}/ckpt")
    return spark.read.schema(topic_src.ENVELOPE_SCHEMA).parquet(f"{run}/out")


# ---------------------------------------------------------------- words


def socket_word_count_stream(spark: SparkSession, base: str, view: str = "live_word_counts",
                             run: str | None = None) -> DataFrame:
    """Running word counts over the word feed, the complete table emitted
    every trigger; the newest table is registered as the SQL view ``view``,
    so the result stays queryable without passing through the Spark driver."""
    run = run or run_dir(spark, "word-count-stream")
    msgs = topic_stream(spark, base).filter(F.col("topic") == "wordfeed")
    lines = msgs.select(utf8_text("value").alias("value"))
    jobs.word_count_stream(lines, f"{run}/snapshots", f"{run}/ckpt")
    snapshot = latest_snapshot(spark, f"{run}/snapshots")
    if snapshot is None:
        snapshot = spark.createDataFrame([], "value string, count bigint")
    snapshot.createOrReplaceTempView(view)
    return spark.table(view)


# ---------------------------------------------------------------- user hooks


def pairs_from_line(rec: dict) -> list[dict]:
    """Example user code: one (word, 1) pair per space-separated token, with
    trailing empty tokens dropped as the word counts drop them."""
    text = rec["value"]
    if text is None:
        return []
    kept = text.rstrip(" ")
    if text and not kept:
        return []
    return [{"word": w, "one": 1} for w in kept.split(" ")]


def _ship_user_code(*modules) -> None:
    """Send the user code of ``modules`` to Python workers by value, so they
    need not have this package installed."""
    for module in modules:
        cloudpickle.register_pickle_by_value(module)


def custom_record_map(spark: SparkSession, base: str) -> DataFrame:
    """User code applied per record over Arrow batches: the word feed's lines
    mapped to (word, 1) pairs, many rows out per row in."""
    _ship_user_code(sys.modules[__name__], user_ops)
    msgs = messages(spark, base).filter(F.col("topic") == "wordfeed")
    lines = msgs.select(utf8_text("value").alias("value"))
    return map_records(lines, pairs_from_line, "word string, one int")


def custom_row_sink(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Deliver every weblog record of the stream to a user-written row writer
    (open, process, close per partition and batch) and read what it wrote."""
    _ship_user_code(writers)
    run = run or run_dir(spark, "row-sink")
    lines = jobs.weblog_text(topic_stream(spark, base))
    records = parse_weblogs(lines, keep=["partition", "offset"])
    writer = RowFileWriter(writers.full_path(spark, run), records.schema)
    run_until_done(records.writeStream.option("checkpointLocation", f"{run}/ckpt")
                   .foreachBatch(row_delivery(writer, f"{run}/commits")))
    return read_written_rows(spark, run,
                             "partition int, offset bigint, "
                             + ", ".join(f"{c} string" for c in WEBLOG_COLUMNS))


# ---------------------------------------------------------------- rolled files


def stream_rolled_lines(spark: SparkSession, directory: str,
                        run: str | None = None) -> DataFrame:
    """Ingest rolled log files from ``directory`` as a stream of lines, each
    line of each file exactly once, and return what was ingested."""
    run = run or run_dir(spark, "rolled-lines")
    lines = stream_stored_lines(spark, directory)
    jobs.files_stream(lines.select("file_name", "line_no", "value"), f"{run}/out", f"{run}/ckpt")
    return spark.read.parquet(f"{run}/out")


def _cleaned(lines: DataFrame) -> DataFrame:
    return lines.withColumn("value", normalize_delimiters("value"))


# Stored bytes of rolled files for each partition of the counts' state.
BYTES_PER_STATE_PARTITION = 256 << 20


@contextmanager
def _state_sized_for(spark: SparkSession, directory: str) -> Iterator[None]:
    """Streams started within divide their state by the size of ``directory``, into at
    most as many partitions as the session's shuffles have.

    Every batch runs a task, commits a state store and writes a file for each of them,
    however few lines it has, which is most of the time that a small file takes."""
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(directory)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stored = files.getContentSummary(path).getLength()
    spark.conf.set(setting, min(int(before), stored // BYTES_PER_STATE_PARTITION + 1))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def term_count_updates_per_file(spark: SparkSession, directory: str,
                                run: str | None = None) -> DataFrame:
    """Stream rolled files one per batch; after each batch emit the running
    counts of the terms that batch changed: (batch_id, titleName, count)."""
    run = run or run_dir(spark, "updates-per-file")
    lines = _cleaned(stream_stored_lines(spark, directory, max_files_per_trigger=1))
    with _state_sized_for(spark, directory):
        jobs.term_count_stream(lines, f"{run}/updates", f"{run}/ckpt")
    return _or_empty(lambda: read_batches(spark, f"{run}/updates")
                     .select(F.col("batch_id").cast("bigint"), "titleName", "count"),
                     spark, f"{run}/updates", "batch_id bigint, titleName string, count bigint")


def term_count_snapshots_per_file(spark: SparkSession, directory: str,
                                  run: str | None = None) -> DataFrame:
    """Stream rolled files one per batch; after each batch emit the whole table
    of running term counts: (batch_id, titleName, count)."""
    run = run or run_dir(spark, "snapshots-per-file")
    lines = _cleaned(stream_stored_lines(spark, directory, max_files_per_trigger=1))
    with _state_sized_for(spark, directory):
        jobs.term_snapshot_stream(lines, f"{run}/snapshots", f"{run}/ckpt")
    return _or_empty(lambda: read_batches(spark, f"{run}/snapshots")
                     .select(F.col("batch_id").cast("bigint"), "titleName", "count"),
                     spark, f"{run}/snapshots", "batch_id bigint, titleName string, count bigint")


LEGACY_LINE_SCHEMA = "path string, line_no bigint, raw binary"


def log_replay_backfill(spark: SparkSession, directory: str, files_per_batch: int = 8,
                        run: str | None = None) -> DataFrame:
    """Replay an old collector's stored files through the streaming term count,
    a bounded number of files per batch, decoding their GBK bytes once.
    Stops once every file present at start is processed."""
    enable_legacy_charsets(spark)
    run = run or run_dir(spark, "replay")
    raw = stream_stored_lines(spark, directory, files_per_batch, schema=LEGACY_LINE_SCHEMA)
    text = raw.select(drop_trailing_cr(decode_charset("raw", "GBK")).alias("value"))
    with _state_sized_for(spark, directory):
        jobs.term_count_stream(_cleaned(text), f"{run}/updates", f"{run}/ckpt")
    return _or_empty(lambda: latest_updates(spark, f"{run}/updates", "titleName")
                     .select("titleName", "count"),
                     spark, f"{run}/updates", "titleName string, count bigint")



# ---------------------------------------------------------------- stated results

SEARCH_TERM_COUNT_STREAM_SQL = f"""
SELECT fields[3] AS titleName, count(*) AS count
FROM ({SQL_WEBLOG_TOPIC}) WHERE len(fields) >= 6 GROUP BY 1
"""

SEARCH_COUNT_SERVING_JOB_SQL = f"""
WITH b AS ({SQL_TOPIC_TITLE_COUNTS})
SELECT titleName, CAST(count AS BIGINT) AS count FROM served_counts s
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.titleName = s.titleName)
UNION ALL SELECT titleName, count FROM b
"""

SEARCH_SERVICE_JOB_SQL = f"""
WITH lines AS (SELECT *, replace(replace(fields[3], '[', ''), ']', '') AS title FROM ({SQL_CLEANED_LOG})),
counted AS (SELECT title, count(*) AS n FROM lines WHERE len(fields) >= 6 GROUP BY 1),
archive AS (
  SELECT arg_max(title, (regexp_extract(file_name, '\\d{{4}}-\\d{{2}}-\\d{{2}}'), file_name, line_no)) AS title
  FROM lines WHERE len(fields) = 6 GROUP BY fields[2] || '-' || fields[1])
SELECT title AS titleName, n AS count, (SELECT count(*) FROM archive a WHERE a.title = c.title) AS archived
FROM counted c
"""

ARCHIVE_STREAM_INGEST_SQL = f"""
SELECT id, v.datetime, v.userid, v.searchname, v.retorder, v.cliorder, v.cliurl FROM (
  SELECT fields[2] || '-' || fields[1] AS id,
         arg_max({{'datetime': fields[1], 'userid': fields[2], 'searchname': fields[3],
                  'retorder': fields[4], 'cliorder': fields[5], 'cliurl': fields[6]}},
                 ("timestamp", "partition", "offset")) AS v
  FROM ({SQL_WEBLOG_TOPIC}) WHERE len(fields) = 6 GROUP BY 1)
"""

STREAM_TO_FILES_SQL = f"""
SELECT "partition", "offset", fields[1] AS datetime, fields[2] AS userid,
       fields[3] AS searchname, fields[4] AS retorder, fields[5] AS cliorder,
       fields[6] AS cliurl
FROM ({SQL_WEBLOG_TOPIC}) WHERE len(fields) >= 6
"""

OFFSET_RESUME_STREAM_SQL = """
WITH latest AS (
  SELECT "partition", arg_max({'n': next_offset, 'e': expires_at}, (committed_at, commit_id)) AS w
  FROM offset_commits WHERE consumer_group = 'offsetdemo' AND topic = 'log' GROUP BY 1),
start AS (SELECT "partition", w.n AS start_offset FROM latest
          WHERE w.e IS NULL OR w.e > TIMESTAMPTZ '2026-07-01 00:00:00+00')
SELECT decode(m.value) AS context, CAST(m."offset" AS VARCHAR) AS "offset"
FROM topic_messages m JOIN start s ON s."partition" = m."partition"
WHERE m.topic = 'log' AND m."offset" >= s.start_offset
"""

STREAM_FROM_OFFSETS_SQL = """
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       timestampType
FROM topic_messages
WHERE topic = 'weblog' AND (("partition" = 0 AND "offset" >= 100) OR "partition" = 1)
"""

SOCKET_WORD_COUNT_STREAM_SQL = """
SELECT tok AS value, count(*) AS count
FROM (SELECT unnest(CASE WHEN v IS NULL THEN NULL
        WHEN v <> '' AND rtrim(v, ' ') = '' THEN []::VARCHAR[]
        ELSE string_split(rtrim(v, ' '), ' ') END) AS tok
      FROM (SELECT decode(value) AS v FROM topic_messages WHERE topic = 'wordfeed'))
GROUP BY 1
"""
