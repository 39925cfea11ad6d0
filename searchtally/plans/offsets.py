"""Jobs over the offset store and the stored topics: current positions,
resume specs, commits and lag.

Each function takes (spark, base) and returns a DataFrame; ``*_SQL``
constants state the same results in DuckDB SQL over the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtally.operators import offsets as offset_ops
from searchtally.plans.common import WEBLOG_TOPIC, messages
from searchtally.sources.tables import read_table

# Consumer group of the live search count.
SEARCH_GROUP = "searchcount"

# The latest write per group, topic and partition, in DuckDB.
SQL_LATEST_COMMITS = """
SELECT consumer_group, topic, "partition", w.next_offset, w.committed_at, w.expires_at
FROM (SELECT consumer_group, topic, "partition",
             arg_max({'next_offset': next_offset, 'committed_at': committed_at,
                      'expires_at': expires_at}, (committed_at, commit_id)) AS w
      FROM offset_commits GROUP BY 1, 2, 3)
"""
SQL_NOW = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"


def offsets(spark: SparkSession, base: str) -> DataFrame:
    """The offset store's history of writes."""
    return read_table(spark, base, "offset_commits")


def current_committed_offsets(spark: SparkSession, base: str,
                              now: dt.datetime | None = None) -> DataFrame:
    """The store's current entry per group, topic and partition, and whether
    it has expired."""
    return offset_ops.current_committed_offsets(offsets(spark, base), now)


CURRENT_COMMITTED_OFFSETS_SQL = f"""
SELECT consumer_group, topic, "partition", next_offset,
       timezone('UTC', committed_at) AS committed_at, timezone('UTC', expires_at) AS expires_at,
       expires_at IS NOT NULL AND expires_at <= {SQL_NOW} AS expired
FROM ({SQL_LATEST_COMMITS})
"""


def resume_offset_spec(spark: SparkSession, base: str, group: str = SEARCH_GROUP,
                       topic: str = WEBLOG_TOPIC, now: dt.datetime | None = None) -> DataFrame:
    """Where each partition of the topic resumes: stored unexpired offset, else
    latest (-1).  ``render_offset_spec`` turns it into the stream's start spec."""
    return offset_ops.resume_spec(offsets(spark, base), messages(spark, base), group, topic, now)


RESUME_OFFSET_SPEC_SQL = f"""
SELECT p.topic, p."partition", coalesce(e.next_offset, -1) AS start_offset
FROM (SELECT DISTINCT topic, "partition" FROM topic_messages WHERE topic = 'weblog') p
LEFT JOIN (SELECT * FROM ({SQL_LATEST_COMMITS})
           WHERE consumer_group = 'searchcount' AND topic = 'weblog'
             AND (expires_at IS NULL OR expires_at > {SQL_NOW})) e
  ON e.topic = p.topic AND e."partition" = p."partition"
"""


def commit_processed_offsets(spark: SparkSession, base: str, group: str = SEARCH_GROUP,
                             topic: str = WEBLOG_TOPIC) -> DataFrame:
    """The group's store entries after committing every stored record of the
    topic as processed."""
    processed = messages(spark, base).filter(F.col("topic") == topic)
    positions = offset_ops.processed_positions(processed)
    return offset_ops.merge_commits(offsets(spark, base), positions, group)


COMMIT_PROCESSED_OFFSETS_SQL = f"""
WITH pos AS (SELECT topic, "partition", max("offset") + 1 AS next_offset
             FROM topic_messages WHERE topic = 'weblog' GROUP BY 1, 2),
     cur AS (SELECT * FROM ({SQL_LATEST_COMMITS}) WHERE consumer_group = 'searchcount')
SELECT consumer_group, topic, "partition", next_offset,
       timezone('UTC', expires_at) AS expires_at FROM cur
WHERE NOT EXISTS (SELECT 1 FROM pos WHERE pos.topic = cur.topic
                  AND pos."partition" = cur."partition")
UNION ALL
SELECT 'searchcount', topic, "partition", next_offset, CAST(NULL AS TIMESTAMP) FROM pos
"""


def consumer_lag(spark: SparkSession, base: str, group: str = SEARCH_GROUP,
                 topic: str = WEBLOG_TOPIC, now: dt.datetime | None = None) -> DataFrame:
    """How far the group's stored position trails each partition's end."""
    return offset_ops.consumer_lag(messages(spark, base), offsets(spark, base), group, topic, now)


CONSUMER_LAG_SQL = f"""
SELECT p.topic, p."partition", p.end_offset, e.next_offset AS committed,
       p.end_offset - e.next_offset AS lag
FROM (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM topic_messages
      WHERE topic = 'weblog' GROUP BY 1, 2) p
LEFT JOIN (SELECT * FROM ({SQL_LATEST_COMMITS})
           WHERE consumer_group = 'searchcount' AND topic = 'weblog'
             AND (expires_at IS NULL OR expires_at > {SQL_NOW})) e
  ON e.topic = p.topic AND e."partition" = p."partition"
"""
