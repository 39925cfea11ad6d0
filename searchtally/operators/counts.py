"""Counting: search terms, titles, words, ingest counters.

Every count is a ``groupBy().agg(count)``.  Spark plans it as a partial
aggregate in each task, one exchange on the grouping key, and a final merge,
so a term that holds a large share of all records is collapsed to one row per
task before the shuffle and never lands as raw rows on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchtally.operators.records import clean_titles, tokenize

# Default name of the ingest counter's row and column.
COUNTER_ROW = "incRow"
COUNTER_COLUMN = "iCol"


def search_term_counts(records: DataFrame, term: str = "searchname",
                       by: Sequence[str] = ()) -> DataFrame:
    """Records per raw search term (brackets kept, compared byte for byte),
    named as the serving table names them: (``by``..., titleName, count)."""
    return (records.groupBy(*by, F.col(term).alias("titleName"))
            .agg(F.count(F.lit(1)).alias("count")))


def title_counts(records: DataFrame, term: str = "searchname") -> DataFrame:
    """Records per cleaned title: brackets are removed before grouping, so a
    term written with and without brackets adds up."""
    titled = clean_titles(records, term, "titleName")
    return titled.groupBy("titleName").agg(F.count(F.lit(1)).alias("count"))


def word_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """Occurrences of each space-separated token: (value, count)."""
    return (tokenize(lines, column).groupBy("value")
            .agg(F.count(F.lit(1)).alias("count")))


def batch_word_counts(lines: DataFrame, batch: str, column: str = "value") -> DataFrame:
    """Token counts within each batch, nothing carried between batches:
    (``batch``, value, count)."""
    return (tokenize(lines, column, keep=[batch]).groupBy(batch, "value")
            .agg(F.count(F.lit(1)).alias("count")))


def ingest_counter(lines: DataFrame, row: str = COUNTER_ROW,
                   column: str = COUNTER_COLUMN) -> DataFrame:
    """The ingest counter cell: every line received, valid or not.

    An empty column name turns the counter off and gives no row.  The counter
    is its own one-row table, stored apart from the archive records.
    """
    counted = lines.agg(F.count(F.lit(1)).alias("count"))
    counted = counted.select(F.lit(row).alias("id"), F.lit(column).alias("qualifier"), "count")
    if not column:
        return counted.filter(F.lit(False))
    return counted


def top_n_per_group(counts: DataFrame, group: str, item: str, n: int = 10,
                    value: str = "count", spread: int = 64) -> DataFrame:
    """The ``n`` items with the highest ``value`` in each group, ranked from 1,
    ties by item in binary order: (group, rank, item, value).

    A group can hold a large share of all items, so it is ranked in two
    steps: items are first spread over ``spread`` slices by a hash of the
    item and each slice keeps only its own top ``n``; the group's final
    ranking then sorts at most ``n * spread`` rows.  No step sorts a whole
    group in one task.
    """
    order = [F.col(value).desc(), F.col(item).asc()]
    sliced = counts.withColumn("_slice", F.pmod(F.xxhash64(item), F.lit(spread)))
    in_slice = Window.partitionBy(group, "_slice").orderBy(*order)
    heads = (sliced.withColumn("_r", F.row_number().over(in_slice))
             .filter(F.col("_r") <= n).drop("_r", "_slice"))
    in_group = Window.partitionBy(group).orderBy(*order)
    ranked = heads.withColumn("rank", F.row_number().over(in_group).cast("int"))
    return ranked.filter(F.col("rank") <= n).select(group, "rank", item, value)
