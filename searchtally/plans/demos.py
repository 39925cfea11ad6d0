"""The word-count and join demonstrations, run over stored tables.

Each function takes (spark, base) and returns a DataFrame; ``*_SQL``
constants state the same results in DuckDB SQL over the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtally.operators.counts import word_counts as count_words
from searchtally.operators.joins import join_by_key
from searchtally.operators.records import format_rows
from searchtally.sources.tables import read_table

# Label template of a joined student line: id, name, score.
STUDENT_LINE_TEMPLATE = "学号： %s名字：%s 分数：%s"


def corpus_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each space-separated token over all document texts."""
    return count_words(read_table(spark, base, "documents").select(F.col("text").alias("value")))


CORPUS_WORD_COUNTS_SQL = """
SELECT tok AS value, count(*) AS count
FROM (SELECT unnest(CASE WHEN text IS NULL THEN NULL
        WHEN text <> '' AND rtrim(text, ' ') = '' THEN []::VARCHAR[]
        ELSE string_split(rtrim(text, ' '), ' ') END) AS tok FROM documents)
GROUP BY 1
"""


def student_score_join(spark: SparkSession, base: str, show: bool = False) -> DataFrame:
    """Names joined to scores on an integer id, each pair rendered as a line.

    Customers stand in for students (id, name) and orders for scores
    (id = customer key, score = order key).  With ``show`` every joined line
    is printed, a partition at a time.
    """
    names = read_table(spark, base, "customer").select(
        F.col("c_custkey").cast("bigint").alias("id"), F.col("c_name").alias("name"))
    scores = read_table(spark, base, "orders").select(
        F.col("o_custkey").cast("bigint").alias("id"),
        F.col("o_orderkey").cast("bigint").alias("score"))
    joined = join_by_key(names, scores, "id")
    lines = format_rows(joined, STUDENT_LINE_TEMPLATE, ["id", "name", "score"])
    if show:
        print_lines(lines)
    return lines


STUDENT_SCORE_JOIN_SQL = """
SELECT CAST(c_custkey AS BIGINT) AS id, c_name AS name, CAST(o_orderkey AS BIGINT) AS score,
       '学号： ' || CAST(c_custkey AS BIGINT) || '名字：' || c_name || ' 分数：'
         || CAST(o_orderkey AS BIGINT) AS line
FROM customer JOIN orders ON c_custkey = o_custkey
"""


def print_lines(df: DataFrame, column: str = "line") -> None:
    """Print every line of ``df``.  The lines stream through the Spark driver a
    partition at a time, never all at once."""
    for row in df.select(column).toLocalIterator():
        print(row[column])
