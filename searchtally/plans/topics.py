"""Batch jobs over the stored message topics.

Each function takes (spark, base) and returns a DataFrame; ``*_SQL``
constants state the same results in DuckDB SQL over the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtally.functions.text import strip_brackets, utf8_text
from searchtally.operators import offsets as offset_ops
from searchtally.operators.counts import batch_word_counts, top_n_per_group
from searchtally.operators.records import (
    WEBLOG_COLUMNS,
    decode_payloads,
    payload_with_offset,
    tokenize,
    with_fields,
)
from searchtally.plans.common import (
    SQL_WEBLOG_TOPIC,
    WEBLOG_TOPIC,
    messages,
    topic_records,
    topic_text,
)
from searchtally.sources import topics as topic_src

# Topic that carries free text for the word-count demos.
WORDFEED_TOPIC = "wordfeed"
# Topic the offset-tracking demo reads.
LOG_TOPIC = "log"

# The envelope columns in DuckDB, times as UTC wall-clock timestamps.
ENVELOPE_SQL_COLUMNS = ('key, value, topic, "partition", "offset", '
                        'timezone(\'UTC\', "timestamp") AS "timestamp", timestampType')

# ---------------------------------------------------------------- selection


def select_topics_by_list(spark: SparkSession, base: str,
                          topics: tuple[str, ...] = ("weblog", "log")) -> DataFrame:
    """Messages whose topic is one of ``topics`` exactly."""
    return topic_src.select_topics(messages(spark, base), topics=list(topics))


SELECT_TOPICS_BY_LIST_SQL = f"""
SELECT {ENVELOPE_SQL_COLUMNS} FROM topic_messages WHERE topic IN ('weblog', 'log')
"""


def select_assigned_partitions(spark: SparkSession, base: str,
                               assign: dict | None = None) -> DataFrame:
    """Messages of an explicit assignment of topic partitions."""
    assign = assign or {"weblog": [0, 3], "wordfeed": [0]}
    return topic_src.select_topics(messages(spark, base), assign=assign)


SELECT_ASSIGNED_PARTITIONS_SQL = f"""
SELECT {ENVELOPE_SQL_COLUMNS} FROM topic_messages
WHERE (topic = 'weblog' AND "partition" IN (0, 3)) OR (topic = 'wordfeed' AND "partition" = 0)
"""


def select_topics_by_pattern(spark: SparkSession, base: str, pattern: str = ".*log") -> DataFrame:
    """Messages of topics whose whole name matches ``pattern``."""
    return topic_src.select_topics(messages(spark, base), pattern=pattern)


SELECT_TOPICS_BY_PATTERN_SQL = f"""
SELECT {ENVELOPE_SQL_COLUMNS} FROM topic_messages WHERE regexp_full_match(topic, '.*log')
"""


def scan_offset_range(spark: SparkSession, base: str, start: dict | None = None,
                      end: dict | None = None) -> DataFrame:
    """A fixed offset range per partition, start inclusive, end exclusive.

    By default all of ``weblog``, from earliest to latest.  With only ``end``,
    its partitions are read from the earliest offset up to theirs.
    """
    msgs = messages(spark, base)
    if start is None:
        msgs = msgs.filter(F.col("topic") == WEBLOG_TOPIC)
    return topic_src.scan_offset_range(msgs, start, end)


SCAN_OFFSET_RANGE_SQL = f"""
SELECT {ENVELOPE_SQL_COLUMNS} FROM topic_messages WHERE topic = 'weblog'
"""

# ---------------------------------------------------------------- decoding


def decoded_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every message's key and payload as UTF-8 text."""
    return decode_payloads(messages(spark, base), with_key=True)


DECODED_MESSAGES_SQL = """
SELECT topic, "partition", "offset", decode(key) AS key, decode(value) AS value
FROM topic_messages
"""


def log_payloads_with_offsets(spark: SparkSession, base: str, topic: str = LOG_TOPIC) -> DataFrame:
    """Each payload of the ``log`` topic with its offset, both as text."""
    msgs = messages(spark, base).filter(F.col("topic") == topic)
    return payload_with_offset(msgs)


LOG_PAYLOADS_WITH_OFFSETS_SQL = """
SELECT decode(value) AS context, CAST("offset" AS VARCHAR) AS "offset"
FROM topic_messages WHERE topic = 'log'
"""


def parsed_weblogs(spark: SparkSession, base: str) -> DataFrame:
    """Records of the weblog topic (six or more fields) as the six fields."""
    return topic_records(spark, base)


PARSED_WEBLOGS_SQL = f"""
SELECT "partition", "offset", fields[1] AS datetime, fields[2] AS userid,
       fields[3] AS searchname, fields[4] AS retorder, fields[5] AS cliorder,
       fields[6] AS cliurl
FROM ({SQL_WEBLOG_TOPIC}) WHERE len(fields) >= 6
"""


def weblog_topic_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Weblog messages the count cannot parse: null or fewer than six fields."""
    parsed = with_fields(topic_text(spark, base, WEBLOG_TOPIC))
    bad = F.col("n_fields").isNull() | (F.col("n_fields") < len(WEBLOG_COLUMNS))
    return parsed.filter(bad).select("partition", "offset", "value", "n_fields")


WEBLOG_TOPIC_REJECTS_SQL = f"""
SELECT "partition", "offset", v AS value, CAST(len(fields) AS INTEGER) AS n_fields
FROM ({SQL_WEBLOG_TOPIC}) WHERE v IS NULL OR len(fields) < 6
"""


def cleaned_titles(spark: SparkSession, base: str) -> DataFrame:
    """Weblog records with the raw term and the term without brackets."""
    recs = topic_records(spark, base)
    return recs.select("partition", "offset", "searchname",
                       strip_brackets("searchname").alias("titleName"))


CLEANED_TITLES_SQL = f"""
SELECT "partition", "offset", fields[3] AS searchname,
       replace(replace(fields[3], '[', ''), ']', '') AS titleName
FROM ({SQL_WEBLOG_TOPIC}) WHERE len(fields) >= 6
"""


def tokenized_lines(spark: SparkSession, base: str, topic: str = WORDFEED_TOPIC) -> DataFrame:
    """One row per space-separated token of the word feed, with its position."""
    lines = topic_text(spark, base, topic)
    return tokenize(lines, keep=["partition", "offset"], with_position=True) \
        .select("partition", "offset", F.col("position").cast("int"), "value")


SQL_WORDFEED_TOKENS = (
    "SELECT \"partition\", \"offset\", toks FROM (SELECT *, "
    "CASE WHEN v IS NULL THEN NULL WHEN v <> '' AND rtrim(v, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(v, ' '), ' ') END AS toks "
    "FROM (SELECT *, decode(value) AS v FROM topic_messages WHERE topic = 'wordfeed'))")

TOKENIZED_LINES_SQL = f"""
SELECT "partition", "offset", CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position,
       unnest(toks) AS value
FROM ({SQL_WORDFEED_TOKENS})
"""

# ---------------------------------------------------------------- word counts


def topic_batch_word_counts(spark: SparkSession, base: str, topic: str = WORDFEED_TOPIC,
                            interval: str = "5 seconds", show: int = 0) -> DataFrame:
    """Token counts within each 5-second interval of the word feed, nothing
    carried over between intervals: (batch_start, value, count).

    The interval is taken from the record timestamp, the stored stand-in for
    a 5-second processing-time trigger.  With ``show`` the first ``show``
    counts of each interval are printed; the live version is
    :func:`searchtally.streaming.jobs.batch_word_count_stream`.
    """
    msgs = messages(spark, base).filter(F.col("topic") == topic)
    lines = msgs.select(F.window("timestamp", interval).start.alias("batch_start"),
                        utf8_text("value").alias("value"))
    counts = batch_word_counts(lines, "batch_start")
    if show:
        print_batch_heads(counts, show)
    return counts


TOPIC_BATCH_WORD_COUNTS_SQL = """
SELECT timezone('UTC', time_bucket(INTERVAL 5 SECOND, "timestamp")) AS batch_start, tok AS value,
       count(*) AS count
FROM (SELECT "timestamp", unnest(CASE WHEN v IS NULL THEN NULL
        WHEN v <> '' AND rtrim(v, ' ') = '' THEN []::VARCHAR[]
        ELSE string_split(rtrim(v, ' '), ' ') END) AS tok
      FROM (SELECT *, decode(value) AS v FROM topic_messages WHERE topic = 'wordfeed'))
GROUP BY 1, 2
"""


def print_batch_heads(counts: DataFrame, n: int = 10) -> None:
    """Print up to ``n`` counts of each batch, batches in time order.

    The heads are picked per batch by :func:`top_n_per_group` and reach the
    Spark driver a partition at a time.
    """
    heads = top_n_per_group(counts, "batch_start", "value", n)
    for row in heads.orderBy("batch_start", "rank").toLocalIterator():
        print(row["batch_start"], row["value"], row["count"], sep="\t")


# ---------------------------------------------------------------- checks


def offset_gap_report(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: offset range, record count and missing offsets."""
    return offset_ops.offset_gaps(messages(spark, base))


OFFSET_GAP_REPORT_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM topic_messages GROUP BY 1, 2
"""


def producer_retry_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Messages repeating the previous offset's key and value exactly."""
    return offset_ops.retry_duplicates(messages(spark, base))


PRODUCER_RETRY_DUPLICATES_SQL = """
SELECT c.topic, c."partition", c."offset", decode(c.value) AS value
FROM topic_messages c JOIN topic_messages p
  ON p.topic = c.topic AND p."partition" = c."partition" AND p."offset" = c."offset" - 1
WHERE c.value IS NOT NULL AND p.value IS NOT DISTINCT FROM c.value
  AND p.key IS NOT DISTINCT FROM c.key
"""

