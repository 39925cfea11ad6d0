"""Helpers that the operations of this package share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchtally.session import work_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and read it from there.

    Later steps then start from stored rows, whichever executors are lost.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(work_dir(df.sparkSession))
    return df.checkpoint()


def hex64(bits: Column | str) -> Column:
    """A bigint's 64 bits as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def running_total(df: DataFrame, group: str, value: str, order: list[str], name: str,
                  rows_per_bucket: int = 20_000) -> DataFrame:
    """``df`` with column ``name``: the sum of ``value`` over the rows before each
    row of its ``group``, in an order fixed by a hash of the ``order`` columns.

    Groups are dealt into buckets by that hash, so that one holding most rows is
    summed in many tasks: each bucket's total first, then rows within a bucket.
    ``df`` is read three times and should be stored; it must have no column
    named ``bucket``, ``bucket_start`` or ``order_hash``.  Null is a group too.
    """
    buckets = df.count() // rows_per_bucket + 1
    hashed = df.withColumn("order_hash", F.xxhash64(*order)).withColumn(
        "bucket", F.pmod("order_hash", F.lit(buckets)))
    up_to_here = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = hashed.groupBy(group, "bucket").agg(F.sum(value).alias("bucket_total"))
    starts = totals.select(
        F.col(group).alias("start_group"), F.col("bucket").alias("start_of"),
        (F.sum("bucket_total").over(up_to_here.partitionBy(group).orderBy("bucket"))
         - F.col("bucket_total")).alias("bucket_start"))
    inside = F.sum(value).over(up_to_here.partitionBy(group, "bucket").orderBy("order_hash", *order)) - F.col(value)
    placed = hashed.join(starts, (hashed["bucket"] == starts["start_of"])
                         & hashed[group].eqNullSafe(starts["start_group"]))
    return (placed.withColumn(name, F.col("bucket_start") + inside)
            .drop("bucket", "bucket_start", "order_hash", "start_of", "start_group"))
