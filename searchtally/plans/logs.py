"""Batch jobs over stored collector logs.

Each function takes (spark, base) where ``base`` is the folder of stored
tables, and returns the job's result as a DataFrame.  The ``*_SQL`` constants
state the same results in DuckDB SQL over the tables; the tests compare the
two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchtally.functions.text import field
from searchtally.operators import archive as archive_ops
from searchtally.operators import counts
from searchtally.operators.records import (
    WEBLOG_COLUMNS,
    join_fields,
    merge_feeds,
    to_cells,
    with_row_key,
    with_surrogate_key,
)
from searchtally.plans.common import (
    SQL_CLEANED_LOG,
    cleaned_log_fields,
    log_lines,
    log_records,
    valid_log_records,
)
from searchtally.session import enable_legacy_charsets, run_dir
from searchtally.sinks.stream import read_batches
from searchtally.sinks.tables import write_rolled_files
from searchtally.sinks.topics import StoredTopic
from searchtally.sources.logs import decode_legacy_lines
from searchtally.sources.tables import read_table
from searchtally.streaming.jobs import fan_out

# ---------------------------------------------------------------- cleaning


def normalized_log_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every collector line with each tab and ASCII space turned into a comma."""
    cleaned = cleaned_log_fields(spark, base)
    return cleaned.select("file_name", "line_no", "value")


NORMALIZED_LOG_LINES_SQL = """
SELECT file_name, line_no, translate(value, chr(9) || ' ', ',,') AS value FROM search_log
"""


def transcoded_legacy_lines(spark: SparkSession, base: str) -> DataFrame:
    """An old collector's line bytes decoded once from GBK into valid text."""
    enable_legacy_charsets(spark)
    raw = read_table(spark, base, "legacy_log_bytes")
    return decode_legacy_lines(raw, "GBK").select("path", "line_no", "value")


def merged_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Every host's lines plus the legacy collector's decoded lines in one
    feed, duplicates kept: (source, position, value).  A union: no shuffle."""
    lines = log_lines(spark, base)
    hosts = lines.select(F.col("host").alias("source"), F.col("line_no").alias("position"),
                         "value")
    legacy = transcoded_legacy_lines(spark, base).select(
        F.col("path").alias("source"), F.col("line_no").alias("position"), "value")
    return merge_feeds(hosts, legacy)


# ---------------------------------------------------------------- counting


def search_term_counts(spark: SparkSession, base: str) -> DataFrame:
    """Records per raw search term over the stored logs: (titleName, count)."""
    return counts.search_term_counts(log_records(spark, base))


SEARCH_TERM_COUNTS_SQL = f"""
SELECT fields[3] AS titleName, count(*) AS count
FROM ({SQL_CLEANED_LOG}) WHERE len(fields) >= 6 GROUP BY 1
"""


def served_title_counts(spark: SparkSession, base: str) -> DataFrame:
    """Records per cleaned title (brackets removed before grouping)."""
    return counts.title_counts(log_records(spark, base))


SERVED_TITLE_COUNTS_SQL = f"""
SELECT replace(replace(fields[3], '[', ''), ']', '') AS titleName, count(*) AS count
FROM ({SQL_CLEANED_LOG}) WHERE len(fields) >= 6 GROUP BY 1
"""


def term_counts_per_host(spark: SparkSession, base: str) -> DataFrame:
    """Records per collector host and raw search term."""
    return counts.search_term_counts(log_records(spark, base), by=["host"])


TERM_COUNTS_PER_HOST_SQL = f"""
SELECT host, fields[3] AS titleName, count(*) AS count
FROM ({SQL_CLEANED_LOG}) WHERE len(fields) >= 6 GROUP BY 1, 2
"""


def ingest_counter(spark: SparkSession, base: str) -> DataFrame:
    """The ingest counter: every line received, rejects included."""
    return counts.ingest_counter(log_lines(spark, base))


INGEST_COUNTER_SQL = """
SELECT 'incRow' AS id, 'iCol' AS qualifier, count(*) AS count FROM search_log
"""

# ---------------------------------------------------------------- validation


def valid_weblog_records(spark: SparkSession, base: str) -> DataFrame:
    """Lines with exactly six fields, as named columns with their position."""
    return valid_log_records(spark, base).drop("host")


VALID_WEBLOG_RECORDS_SQL = f"""
SELECT file_name, line_no, fields[1] AS datetime, fields[2] AS userid,
       fields[3] AS searchname, fields[4] AS retorder, fields[5] AS cliorder,
       fields[6] AS cliurl
FROM ({SQL_CLEANED_LOG}) WHERE len(fields) = 6
"""


def rejected_weblog_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines the archive cannot store (field count not six), with the original
    text and the field count."""
    parsed = cleaned_log_fields(spark, base)
    bad = ~F.coalesce(F.col("n_fields") == len(WEBLOG_COLUMNS), F.lit(False))
    return parsed.filter(bad).select("file_name", "line_no",
                                     F.col("raw_value").alias("value"), "n_fields")


REJECTED_WEBLOG_LINES_SQL = f"""
SELECT file_name, line_no, raw_value AS value, CAST(len(fields) AS INTEGER) AS n_fields
FROM ({SQL_CLEANED_LOG}) WHERE len(fields) <> 6
"""

# Reasons a collector line is not archived.
REJECT_REASONS = ("empty", "no_fields", "too_few", "too_many")


def rejected_line_report(spark: SparkSession, base: str) -> DataFrame:
    """Rejected lines counted per host and reason."""
    parsed = cleaned_log_fields(spark, base)
    n = F.col("n_fields")
    reason = (F.when(F.col("value") == "", "empty")
              .when(n == 0, "no_fields")
              .when(n < len(WEBLOG_COLUMNS), "too_few")
              .when(n > len(WEBLOG_COLUMNS), "too_many"))
    return (parsed.select("host", reason.alias("reason")).filter(F.col("reason").isNotNull())
            .groupBy("host", "reason").agg(F.count(F.lit(1)).alias("lines")))


REJECTED_LINE_REPORT_SQL = f"""
SELECT host, reason, count(*) AS lines FROM (
  SELECT host, CASE WHEN v = '' THEN 'empty' WHEN len(fields) = 0 THEN 'no_fields'
                    WHEN len(fields) < 6 THEN 'too_few' WHEN len(fields) > 6 THEN 'too_many'
               END AS reason
  FROM ({SQL_CLEANED_LOG}))
WHERE reason IS NOT NULL GROUP BY 1, 2
"""


def count_archive_disagreement(spark: SparkSession, base: str) -> DataFrame:
    """Lines the count path counts but the archive drops: seven or more
    fields, counted under a truncated term."""
    parsed = cleaned_log_fields(spark, base)
    return (parsed.filter(F.col("n_fields") > len(WEBLOG_COLUMNS))
            .select("file_name", "line_no", "n_fields", field("fields", 2).alias("titleName")))


COUNT_ARCHIVE_DISAGREEMENT_SQL = f"""
SELECT file_name, line_no, CAST(len(fields) AS INTEGER) AS n_fields, fields[3] AS titleName
FROM ({SQL_CLEANED_LOG}) WHERE len(fields) > 6
"""

# ---------------------------------------------------------------- keys and cells


def weblog_row_keys(spark: SparkSession, base: str) -> DataFrame:
    """Each valid record with its archive row key ``userid-datetime``."""
    keyed = with_row_key(valid_log_records(spark, base))
    return keyed.select("file_name", "line_no", "userid", "datetime", "id")


WEBLOG_ROW_KEYS_SQL = f"""
SELECT file_name, line_no, fields[2] AS userid, fields[1] AS datetime,
       fields[2] || '-' || fields[1] AS id
FROM ({SQL_CLEANED_LOG}) WHERE len(fields) = 6
"""


def surrogate_key_records(spark: SparkSession, base: str, prefix: str = "default",
                          kind: str = "uuid") -> DataFrame:
    """Each valid record with a generated, collision-free row key."""
    keyed = with_surrogate_key(valid_log_records(spark, base), prefix, kind)
    return keyed.select("file_name", "line_no", "id")


def records_to_cells(spark: SparkSession, base: str, family: str = "info") -> DataFrame:
    """Six archive cells per valid record, with the line position as sequence."""
    keyed = with_row_key(valid_log_records(spark, base))
    return to_cells(keyed, WEBLOG_COLUMNS, family, carry=["file_name", "line_no"])


RECORDS_TO_CELLS_SQL = f"""
SELECT fields[2] || '-' || fields[1] AS id, 'info' AS family, q.qualifier,
       fields[q.i] AS value, file_name, line_no
FROM ({SQL_CLEANED_LOG}) r,
     (VALUES (1, 'datetime'), (2, 'userid'), (3, 'searchname'), (4, 'retorder'),
             (5, 'cliorder'), (6, 'cliurl')) AS q(i, qualifier)
WHERE len(fields) = 6
"""


def archive_key_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Row keys that several valid lines map to, with how many distinct
    records among them."""
    keyed = with_row_key(valid_log_records(spark, base))
    return archive_ops.key_collisions(keyed, "id", WEBLOG_COLUMNS)


ARCHIVE_KEY_COLLISIONS_SQL = f"""
SELECT fields[2] || '-' || fields[1] AS id, count(*) AS lines,
       count(DISTINCT (fields[1], fields[2], fields[3], fields[4], fields[5], fields[6]))
         AS distinct_records
FROM ({SQL_CLEANED_LOG}) WHERE len(fields) = 6 GROUP BY 1 HAVING count(*) >= 2
"""


def publish_records(spark: SparkSession, base: str, topic: str = "weblog", root: str | None = None,
                    publication: str | None = None) -> DataFrame:
    """Publish the valid records to a stored topic under ``root`` (a new one if not
    given), as their six fields joined with commas, without a key, and return the
    topic's messages as text."""
    stored = StoredTopic(root or run_dir(spark, "topic"), topic)
    stored.publish(join_fields(valid_log_records(spark, base)), publication)
    return stored.read(spark).select("topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


PUBLISH_RECORDS_SQL = f"""
SELECT 'weblog' AS topic, CAST(NULL AS VARCHAR) AS key, array_to_string(fields, ',') AS value
FROM ({SQL_CLEANED_LOG}) WHERE len(fields) = 6
"""


# ---------------------------------------------------------------- writing back


def log_file_cleaning(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The offline cleaning pass: every line with tabs and spaces turned into
    commas, written back as one text folder per input file with lines in
    order.  Returns the cleaned lines (file_name, line_no, value)."""
    cleaned = normalized_log_lines(spark, base)
    write_rolled_files(cleaned, out or run_dir(spark, "cleaned-logs"))
    return cleaned


LOG_FILE_CLEANING_SQL = NORMALIZED_LOG_LINES_SQL


def collector_fan_out(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge both hosts' cleaned lines and deliver every line to two sinks:
    the message topic (every line, no key) and the archive (lines with six
    fields, keyed and resolved as the archive ingest does).  Returns the
    published messages as read back from the topic sink."""
    out = out or run_dir(spark, "fan-out")
    lines = cleaned_log_fields(spark, base).select("file_name", "line_no", "value")
    fan_out(lines, 0, topic_root=f"{out}/topic", archive_root=f"{out}/archive")
    return read_batches(spark, f"{out}/topic").select("topic", "key", "value")


COLLECTOR_FAN_OUT_SQL = """
SELECT 'weblog' AS topic, CAST(NULL AS VARCHAR) AS key,
       translate(value, chr(9) || ' ', ',,') AS value
FROM search_log
"""


# ---------------------------------------------------------------- collector checks


def _previous_line(lines: DataFrame, column: str, name: str) -> DataFrame:
    """Each line paired with the line before it in the same file.

    An equi-join on (file_name, line_no) against the lines shifted by one, so
    the work spreads by line and no file is sorted in a single task.
    """
    prev = lines.select("file_name", (F.col("line_no") + 1).alias("line_no"),
                        F.col(column).alias(name))
    return lines.join(prev, ["file_name", "line_no"], "inner")


def replayed_line_report(spark: SparkSession, base: str) -> DataFrame:
    """Non-empty collector lines that repeat the line before them exactly, the
    mark of a collector replaying its last line: (file_name, line_no, value)."""
    lines = log_lines(spark, base).select("file_name", "line_no", "value")
    paired = _previous_line(lines, "value", "previous")
    return (paired.filter((F.col("value") != "") & (F.col("value") == F.col("previous")))
            .select("file_name", "line_no", "value"))


REPLAYED_LINE_REPORT_SQL = """
SELECT c.file_name, c.line_no, c.value
FROM search_log c JOIN search_log p ON p.file_name = c.file_name AND p.line_no = c.line_no - 1
WHERE c.value <> '' AND c.value = p.value
"""

# Access times are HH:MM:SS, so text order is time order.
ACCESS_TIME_PATTERN = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def late_line_report(spark: SparkSession, base: str) -> DataFrame:
    """Lines whose access time is earlier than the line before them in the same
    file (late lines, or previous-day lines at the top of a file):
    (file_name, line_no, datetime, previous_datetime).  Only lines whose first
    field is a well-formed time are compared."""
    parsed = cleaned_log_fields(spark, base)
    timed = (parsed.select("file_name", "line_no", field("fields", 0).alias("datetime"))
             .filter(F.col("datetime").rlike(ACCESS_TIME_PATTERN)))
    paired = _previous_line(timed, "datetime", "previous_datetime")
    return (paired.filter(F.col("datetime") < F.col("previous_datetime"))
            .select("file_name", "line_no", "datetime", "previous_datetime"))


LATE_LINE_REPORT_SQL = f"""
WITH t AS (SELECT file_name, line_no, fields[1] AS datetime FROM ({SQL_CLEANED_LOG})
           WHERE regexp_full_match(fields[1], '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}'))
SELECT c.file_name, c.line_no, c.datetime, p.datetime AS previous_datetime
FROM t c JOIN t p ON p.file_name = c.file_name AND p.line_no = c.line_no - 1
WHERE c.datetime < p.datetime
"""


# ---------------------------------------------------------------- traffic profile


def top_user_cookies(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` user cookies with the most counted records, with their share of
    all counted records: (rank, userid, records, share).  A crawler cookie
    shows up here and distorts the term counts it feeds.

    Records per cookie are a partial-then-final count; the top-n is a per-task
    top-n and one merge.  The total is a scalar subquery summing the same
    per-cookie counts, so Spark reuses their shuffle instead of reading the
    logs again, and no join is needed.
    """
    records = log_records(spark, base)
    per_user = records.groupBy("userid").agg(F.count(F.lit(1)).alias("records"))
    total = per_user.agg(F.sum("records")).scalar()
    top = per_user.orderBy(F.col("records").desc(), F.col("userid").asc()).limit(n)
    order = Window.orderBy(F.col("records").desc(), F.col("userid").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "userid",
                      "records", (F.col("records") / total).alias("share"))


TOP_USER_COOKIES_SQL = f"""
WITH r AS (SELECT fields[2] AS userid FROM ({SQL_CLEANED_LOG}) WHERE len(fields) >= 6),
     u AS (SELECT userid, count(*) AS records FROM r GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY records DESC, userid) AS INTEGER) AS rank, userid,
       records, records / (SELECT count(*) FROM r) AS share
FROM u ORDER BY records DESC, userid LIMIT 10
"""


def records_per_hour(spark: SparkSession, base: str) -> DataFrame:
    """Counted records per hour of access time (00-23), for lines whose time
    field is well formed: (hour, records)."""
    records = log_records(spark, base).filter(F.col("datetime").rlike(ACCESS_TIME_PATTERN))
    return (records.groupBy(F.substring("datetime", 1, 2).alias("hour"))
            .agg(F.count(F.lit(1)).alias("records")))


RECORDS_PER_HOUR_SQL = f"""
SELECT substr(fields[1], 1, 2) AS hour, count(*) AS records
FROM ({SQL_CLEANED_LOG})
WHERE len(fields) >= 6 AND regexp_full_match(fields[1], '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
GROUP BY 1
"""


def daily_term_counts(spark: SparkSession, base: str) -> DataFrame:
    """Counted records per day and raw search term, the day being the date of
    the collector file the line was written to: (day, titleName, count).  The
    daily trend of each search term."""
    records = log_records(spark, base).withColumn(
        "day", F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})", 1))
    return counts.search_term_counts(records, by=["day"])


DAILY_TERM_COUNTS_SQL = f"""
SELECT regexp_extract(file_name, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS day,
       fields[3] AS titleName, count(*) AS count
FROM ({SQL_CLEANED_LOG}) WHERE len(fields) >= 6 GROUP BY 1, 2
"""


def click_rank_counts(spark: SparkSession, base: str) -> DataFrame:
    """Counted records per rank of the clicked URL in the results and click
    ordinal, as recorded: (retorder, cliorder, records).  How far down the
    results users click, and how many clicks a session makes."""
    records = log_records(spark, base)
    return records.groupBy("retorder", "cliorder").agg(F.count(F.lit(1)).alias("records"))


CLICK_RANK_COUNTS_SQL = f"""
SELECT fields[4] AS retorder, fields[5] AS cliorder, count(*) AS records
FROM ({SQL_CLEANED_LOG}) WHERE len(fields) >= 6 GROUP BY 1, 2
"""


def hot_terms_per_day(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` most counted raw search terms of each file day, ranked, ties
    by term in binary order: (day, rank, titleName, count).  A daily hot list;
    the ranking is split into slices so that a busy day is never sorted in
    one task."""
    return counts.top_n_per_group(daily_term_counts(spark, base), "day", "titleName", n)


HOT_TERMS_PER_DAY_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, titleName, count FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY count DESC, titleName) AS rank
  FROM ({DAILY_TERM_COUNTS_SQL}))
WHERE rank <= 10
"""


def cookie_day_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per user cookie and file day: counted records and distinct raw terms,
    (userid, day, records, distinct_terms).  A crawler cookie shows many
    records over many terms in a day, a person few.

    The records of a (cookie, day, term) are pre-counted first, so a crawler
    cookie holding a large share of all records is spread over its terms
    before the per-cookie count."""
    records = log_records(spark, base).withColumn(
        "day", F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})", 1))
    per_term = records.groupBy("userid", "day", "searchname").agg(F.count(F.lit(1)).alias("n"))
    return per_term.groupBy("userid", "day").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("distinct_terms"))


COOKIE_DAY_ACTIVITY_SQL = f"""
SELECT fields[2] AS userid, regexp_extract(file_name, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS day,
       count(*) AS records, count(DISTINCT fields[3]) AS distinct_terms
FROM ({SQL_CLEANED_LOG}) WHERE len(fields) >= 6 GROUP BY 1, 2
"""
