"""Writing tables: the archive and rolled log files.

All outputs are written by Spark tasks to shared storage, so a lost executor
only reruns its tasks; a job's folder is complete once Spark has committed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_archive(records: DataFrame, path: str, key: str = "id") -> None:
    """Write archive records, each task's rows sorted by row key so Parquet
    row-group statistics let key lookups skip most of the table."""
    records.sortWithinPartitions(key).write.mode("overwrite").parquet(path)


def write_rolled_files(lines: DataFrame, out: str, file_col: str = "file_name",
                       order_col: str = "line_no", value_col: str = "value") -> None:
    """Write lines back as text, one folder per input file, lines in order.

    Lines are range-partitioned by (file, line number) and sorted within each
    task, so a large file spreads over several tasks whose part files, read in
    name order, give the file's lines in order; no file has to fit one task.
    """
    (lines.repartitionByRange(file_col, order_col)
     .sortWithinPartitions(file_col, order_col)
     .select(file_col, value_col)
     .write.mode("overwrite").partitionBy(file_col).text(out))
