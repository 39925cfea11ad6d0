"""Shared steps of the named jobs: reading the stored tables and parsing them.

Each job takes the folder that holds the tables (``base``) and returns a
DataFrame.  The reads below are lazy; Catalyst prunes each scan to the
columns and rows the job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtally.functions.text import normalize_delimiters, utf8_text
from searchtally.operators.records import WEBLOG_COLUMNS, with_fields
from searchtally.sources.tables import read_table

# The message topic the collectors publish cleaned search-click records to.
WEBLOG_TOPIC = "weblog"


def log_lines(spark: SparkSession, base: str) -> DataFrame:
    """Collector lines: (host, file_name, line_no, value)."""
    return read_table(spark, base, "search_log")


def cleaned_log_fields(spark: SparkSession, base: str) -> DataFrame:
    """Collector lines cleaned (tab and space to comma) and split into fields.

    Keeps host, file_name, line_no, the raw line as ``raw_value``, the cleaned
    line as ``value``, and ``fields`` and ``n_fields``.
    """
    lines = log_lines(spark, base)
    cleaned = lines.select("host", "file_name", "line_no", F.col("value").alias("raw_value"),
                           normalize_delimiters("value").alias("value"))
    return with_fields(cleaned)


def log_records(spark: SparkSession, base: str) -> DataFrame:
    """Records as the counting path accepts them (six or more fields)."""
    parsed = cleaned_log_fields(spark, base).filter(F.col("n_fields") >= len(WEBLOG_COLUMNS))
    return parsed.select("host", "file_name", "line_no",
                         *[F.get("fields", i).alias(c) for i, c in enumerate(WEBLOG_COLUMNS)])


def valid_log_records(spark: SparkSession, base: str) -> DataFrame:
    """Records as the archive path accepts them (exactly six fields)."""
    parsed = cleaned_log_fields(spark, base).filter(F.col("n_fields") == len(WEBLOG_COLUMNS))
    return parsed.select("host", "file_name", "line_no",
                         *[F.get("fields", i).alias(c) for i, c in enumerate(WEBLOG_COLUMNS)])


def messages(spark: SparkSession, base: str) -> DataFrame:
    """The stored message envelopes of every topic."""
    return read_table(spark, base, "topic_messages")


def topic_text(spark: SparkSession, base: str, topic: str) -> DataFrame:
    """One topic's messages as (partition, offset, timestamp, value text)."""
    msgs = messages(spark, base).filter(F.col("topic") == topic)
    return msgs.select("partition", "offset", "timestamp", utf8_text("value").alias("value"))


def topic_records(spark: SparkSession, base: str, topic: str = WEBLOG_TOPIC) -> DataFrame:
    """Records of a topic as the counting path accepts them, with partition
    and offset."""
    parsed = with_fields(topic_text(spark, base, topic))
    return (parsed.filter(F.col("n_fields") >= len(WEBLOG_COLUMNS))
            .select("partition", "offset",
                    *[F.get("fields", i).alias(c) for i, c in enumerate(WEBLOG_COLUMNS)]))


# DuckDB fragments used by the SQL statements that state the jobs' results.
# Java-style field split of a cleaned line ``v``: trailing empty fields dropped.
SQL_FIELDS = ("CASE WHEN v IS NULL THEN NULL WHEN v <> '' AND rtrim(v, ',') = '' "
              "THEN []::VARCHAR[] ELSE string_split(rtrim(v, ','), ',') END")
# Collector lines cleaned into ``v`` and split into ``fields``.
SQL_CLEANED_LOG = (
    "SELECT host, file_name, line_no, value AS raw_value, v, " + SQL_FIELDS + " AS fields "
    "FROM (SELECT *, translate(value, chr(9) || ' ', ',,') AS v FROM search_log)")
# Messages of topic 'weblog' as text ``v`` split into ``fields``.
SQL_WEBLOG_TOPIC = (
    "SELECT \"partition\", \"offset\", \"timestamp\", v, " + SQL_FIELDS + " AS fields "
    "FROM (SELECT *, decode(value) AS v FROM topic_messages WHERE topic = 'weblog')")
