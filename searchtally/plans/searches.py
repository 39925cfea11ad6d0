"""What people search for: sessions, rising and related searches, and spellings of
one query.

All but the spellings go by the message time of the ``weblog`` topic, so a
late message counts where its time puts it.  The ``*_SQL`` constants state the same
results in DuckDB SQL.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchtally.functions.text import strip_brackets
from searchtally.operators.records import WEBLOG_COLUMNS, with_fields
from searchtally.plans.common import SQL_WEBLOG_TOPIC, WEBLOG_TOPIC, log_lines, topic_text

SESSION_GAP = "30 minutes"
SLICE = "1 hour"
DAYS_BEFORE = 7
# The characters with Unicode's White_Space property.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def searches(spark: SparkSession, base: str) -> DataFrame:
    """The topic's records as (userid, titleName, timestamp), titles without brackets."""
    parsed = with_fields(topic_text(spark, base, WEBLOG_TOPIC)).filter(F.col("n_fields") >= len(WEBLOG_COLUMNS))
    return parsed.select(F.get("fields", F.lit(1)).alias("userid"), strip_brackets(F.get("fields", F.lit(2))).alias("titleName"),
                         "timestamp", "partition", "offset")


def sessions(records: DataFrame, gap: str = SESSION_GAP, time_slice: str = SLICE) -> DataFrame:
    """Each user's records (userid, titleName, timestamp) as sessions: (userid,
    session_start, session_end, clicks, searches).

    A session ends where the user's next record comes more than ``gap`` later.  Users'
    records are put in order within slices of time, so that a crawler with a large
    share of all records keeps many tasks busy; then only the first and last times of
    a user's slices are compared.
    """
    length = F.expr(f"INTERVAL {gap}")
    seconds = F.expr(f"CAST(INTERVAL {time_slice} AS INTERVAL SECOND)").cast("bigint")
    in_slice = Window.partitionBy("userid", "slice").orderBy("timestamp")

    def starts(previous: Column, time: str) -> Column:
        return F.when(F.col(time) > previous + length, 1).otherwise(0)

    numbered = (records.withColumn("slice", F.floor(F.unix_seconds("timestamp") / seconds))
                .withColumn("starts", starts(F.lag("timestamp").over(in_slice), "timestamp"))
                .withColumn("part", F.sum("starts").over(in_slice)))
    parts = numbered.groupBy("userid", "slice", "part", "titleName").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("clicks"))
    # A slice begins a session of its own, or goes on with the last one before it.
    by_user = Window.partitionBy("userid").orderBy("slice")
    slices = (parts.groupBy("userid", "slice").agg(F.min("first").alias("slice_first"), F.max("last").alias("slice_last"),
                                                  F.max("part").alias("breaks"))
              .withColumn("begins", starts(F.lag("slice_last").over(by_user), "slice_first"))
              .withColumn("before", F.sum(F.col("begins") + F.col("breaks")).over(by_user) - F.col("breaks"))
              .select("userid", "slice", "before"))
    return (parts.join(slices, ["userid", "slice"]).groupBy("userid", (F.col("before") + F.col("part")).alias("session"))
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("clicks").alias("clicks"),
                 F.count_distinct("titleName").alias("searches")).drop("session"))


def search_sessions(spark: SparkSession, base: str, gap: str = SESSION_GAP) -> DataFrame:
    """How long and how widely people search: every user's sessions."""
    return sessions(searches(spark, base), gap)


SEARCH_SESSIONS_SQL = f"""
WITH r AS (SELECT fields[2] AS userid, replace(replace(fields[3], '[', ''), ']', '') AS title,
                  timezone('UTC', "timestamp") AS t FROM ({SQL_WEBLOG_TOPIC}) WHERE len(fields) >= 6),
s AS (SELECT *, CASE WHEN t > lag(t) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts FROM r WINDOW w AS (PARTITION BY userid ORDER BY t)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY userid ORDER BY t) AS session FROM s)
SELECT userid, min(t) AS session_start, max(t) AS session_end, count(*) AS clicks, count(DISTINCT title) AS searches
FROM n GROUP BY userid, session
"""


def rising(records: DataFrame, top: int = 10) -> DataFrame:
    """The searches of each day that rose most above their daily average of the week
    before: (day, rank, titleName, count, week_before, rise).

    Days run in UTC, and those without a search count 0.  Rises are compared as whole
    numbers, so equal ones are equal; they are ranked by title.  The first seven days
    have no full week before them and no rows.
    """
    daily = (records.groupBy("titleName", F.unix_date(F.to_date("timestamp")).alias("date")).agg(F.count("*").alias("count")))
    week = Window.partitionBy("titleName").orderBy("date").rangeBetween(-DAYS_BEFORE, -1)
    first = records.agg(F.unix_date(F.to_date(F.min("timestamp"))).alias("first_date"))
    rises = (daily.withColumn("week_before", F.coalesce(F.sum("count").over(week), F.lit(0)))
             .withColumn("rise", DAYS_BEFORE * F.col("count") - F.col("week_before"))
             .join(F.broadcast(first), F.col("date") >= F.col("first_date") + DAYS_BEFORE).filter("rise > 0"))
    best = Window.partitionBy("date").orderBy(F.desc("rise"), "titleName")
    return rises.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).select(
        F.date_from_unix_date("date").alias("day"), "rank", "titleName", "count", "week_before",
        (F.col("rise") / DAYS_BEFORE).alias("rise"))


def rising_searches(spark: SparkSession, base: str) -> DataFrame:
    """Each day's breaking topics: the ten searches that rose most."""
    return rising(searches(spark, base))


RISING_SEARCHES_SQL = f"""
WITH r AS (SELECT replace(replace(fields[3], '[', ''), ']', '') AS titleName, CAST(timezone('UTC', "timestamp") AS DATE) AS day
           FROM ({SQL_WEBLOG_TOPIC}) WHERE len(fields) >= 6),
d AS (SELECT titleName, day, count(*) AS count FROM r GROUP BY ALL),
w AS (SELECT d.*, CAST(coalesce((SELECT sum(b.count) FROM d b WHERE b.titleName = d.titleName AND b.day BETWEEN d.day - 7 AND d.day - 1), 0)
                       AS BIGINT) AS week_before FROM d),
k AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY 7 * count - week_before DESC, encode(titleName)) AS rank
      FROM w WHERE 7 * count > week_before AND day >= (SELECT min(day) + 7 FROM r))
SELECT day, CAST(rank AS INTEGER) AS rank, titleName, count, week_before, (7 * count - week_before) / 7 AS rise FROM k WHERE rank <= 10
"""


def related(records: DataFrame, top: int = 5, gap: str = SESSION_GAP, time_slice: str = SLICE) -> DataFrame:
    """For each search, those that most users go on to next: (titleName, rank, related,
    users).

    ``records`` has userid, titleName, timestamp, partition and offset.  A user goes on
    from one title to another if a record of it is the user's next one, at most ``gap``
    later; users who repeat a step count once.  Ties are ranked by title.  As for
    :func:`sessions`, records are put in order within slices of time, and each slice's
    last record is then followed by the first of the user's next slice.
    """
    seconds = F.expr(f"CAST(INTERVAL {time_slice} AS INTERVAL SECOND)").cast("bigint")
    record = F.struct("timestamp", "partition", "offset", "titleName")
    sliced = records.select("userid", F.floor(F.unix_seconds("timestamp") / seconds).alias("slice"), record.alias("record"))
    steps = sliced.withColumn("next", F.lead("record").over(Window.partitionBy("userid", "slice").orderBy("record")))
    ends = (sliced.groupBy("userid", "slice").agg(F.min("record").alias("first"), F.max("record").alias("record"))
            .withColumn("next", F.lead("first").over(Window.partitionBy("userid").orderBy("slice"))))
    pairs = steps.select("userid", "record", "next").union(ends.select("userid", "record", "next"))
    followed = pairs.filter((F.col("next.timestamp") <= F.col("record.timestamp") + F.expr(f"INTERVAL {gap}"))
                            & (F.col("next.titleName") != F.col("record.titleName")))
    users = (followed.select("userid", "record.titleName", F.col("next.titleName").alias("related")).distinct()
             .groupBy("titleName", "related").agg(F.count("*").alias("users")))
    best = Window.partitionBy("titleName").orderBy(F.desc("users"), "related")
    return users.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).select(
        "titleName", "rank", "related", "users")


def related_searches(spark: SparkSession, base: str) -> DataFrame:
    """What a search page suggests: the five searches that most users go on to."""
    return related(searches(spark, base))


RELATED_SEARCHES_SQL = f"""
WITH r AS (SELECT fields[2] AS userid, replace(replace(fields[3], '[', ''), ']', '') AS a, "timestamp" AS t, "partition" AS p, "offset" AS o
           FROM ({SQL_WEBLOG_TOPIC}) WHERE len(fields) >= 6),
n AS (SELECT userid, a, t, lead(a) OVER w AS b, lead(t) OVER w AS next_t FROM r WINDOW w AS (PARTITION BY userid ORDER BY t, p, o)),
u AS (SELECT a, b, count(DISTINCT userid) AS users FROM n WHERE b <> a AND next_t <= t + INTERVAL 30 MINUTE GROUP BY a, b),
k AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY users DESC, encode(b)) AS rank FROM u)
SELECT a AS titleName, CAST(rank AS INTEGER) AS rank, b AS related, users FROM k WHERE rank <= 5
"""


def common_form(spelling: Column | str) -> Column:
    """A spelling in Unicode's normal form NFKC and lower case, with single spaces: the
    same for full and half width, composed and decomposed accents, and any spacing."""
    spaces = re.compile(f"[{WHITE_SPACE}]+")

    @F.pandas_udf("string")
    def form(spellings: pd.Series) -> pd.Series:
        return spellings.map(lambda s: spaces.sub(" ", unicodedata.normalize("NFKC", s).lower()).strip(" "), na_action="ignore")

    return form(spelling)


def merge_spellings(spellings: DataFrame) -> DataFrame:
    """Searches with all spellings of a query together: (form, count, spellings,
    titleName), from rows with ``spelling``.

    ``titleName`` is the spelling with the most searches, of equal ones the first in
    binary order.  Spark has no function for normal forms, so spellings pass through
    Python; each does so once, after its searches are counted.
    """
    counted = spellings.groupBy("spelling").agg(F.count("*").alias("n"))
    return counted.withColumn("form", common_form("spelling")).groupBy("form").agg(
        F.sum("n").alias("count"), F.count("*").alias("spellings"),
        F.min(F.struct((-F.col("n")).alias("fewer"), "spelling"))["spelling"].alias("titleName"))


def merged_spelling_counts(spark: SparkSession, base: str) -> DataFrame:
    """Counts of the queries in the collectors' lines as they were typed, with spaces
    and commas; lines with fewer than five parts between tabs are no searches."""
    parts = F.split(F.rtrim("value", F.lit("\t")), "\t", -1)
    lines = log_lines(spark, base).select(F.inline(F.array(F.struct(parts.alias("parts")))))
    return merge_spellings(lines.filter(F.size("parts") >= 5).select(strip_brackets(F.get("parts", F.lit(2))).alias("spelling")))
