"""Row writers: each row once, whatever is delivered again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from searchtally.sinks.writers import RowFileWriter, full_path, read_written_rows, row_delivery

SCHEMA = "id long, text string, at timestamp"


def rows_of(spark, n):
    return spark.range(n).select("id", F.when(F.col("id") % 3 > 0, F.concat(F.lit("é"), "id")).alias("text"),
                                 F.timestamp_seconds("id").alias("at"))


def delivery(spark, root, rows, kind=RowFileWriter):
    return row_delivery(kind(full_path(spark, root), rows.schema, rows_per_group=7), f"{root}/commits")


def test_a_repeated_batch_replaces_the_first(spark, tmp_path):
    root, rows = str(tmp_path), rows_of(spark, 100)
    deliver = delivery(spark, root, rows)
    assert read_written_rows(spark, root, SCHEMA).collect() == []
    deliver(rows.repartition(5), 0)
    deliver(rows.repartition(2), 0)
    deliver(rows.filter("id > 100"), 1)
    got = read_written_rows(spark, root, SCHEMA)
    assert got.count() == 100 and got.exceptAll(rows).isEmpty()
    deliver(rows.filter("id < 10"), 2)
    assert read_written_rows(spark, root, SCHEMA).count() == 110


class FailsLate(RowFileWriter):
    def process(self, row):
        super().process(row)
        if row.id == 99:
            raise ConnectionError("gone")


def test_rows_of_a_failed_batch_are_not_read(spark, tmp_path):
    root, rows = str(tmp_path), rows_of(spark, 100)
    with pytest.raises(Exception, match="gone"):
        delivery(spark, root, rows, FailsLate)(rows.repartition(3), 0)
    delivery(spark, root, rows)(rows.repartition(1), 0)
    assert read_written_rows(spark, root, SCHEMA).count() == 100


class Choosy(RowFileWriter):
    def open(self, partition_id, batch_id):
        return super().open(partition_id, batch_id) and partition_id == 0


def test_partitions_can_be_left_out(spark, tmp_path):
    root, rows = str(tmp_path), rows_of(spark, 100).repartitionByRange(4, "id")
    delivery(spark, root, rows, Choosy)(rows, 0)
    assert 0 < read_written_rows(spark, root, SCHEMA).count() < 100
