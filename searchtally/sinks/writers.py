"""User-written row writers for streams.

A writer is opened once per partition of a micro-batch, gets each row, and is closed
with the error, if any.  Each task reports what its writer left behind, and these
reports are stored as the batch's commit record.  Spark keeps the report of one
attempt of each task only, and a batch that is delivered again replaces its record.
So readers that go by the records see each row once, whatever was written twice.
"""

from __future__ import annotations

import copy
import uuid
from collections.abc import Callable, Iterator
from typing import Protocol

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from searchtally.sinks.stream import read_batches, write_batch
from searchtally.sources.tables import is_directory


class RowWriter(Protocol):
    """What :func:`row_delivery` calls in each task, on a copy of the writer."""

    def open(self, partition_id: int, batch_id: int) -> bool:
        """Get ready; with False, the partition's rows are left out."""

    def process(self, row: Row) -> None:
        """Take one row."""

    def close(self, error: Exception | None) -> list[str] | None:
        """Finish; names what was written, for the commit record."""


def row_delivery(writer: RowWriter, commits: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that delivers every row to ``writer`` and then
    stores the batch's commit record (partition, written) in the folder ``commits``."""

    def deliver(batch: DataFrame, batch_id: int) -> None:
        as_row = Row(*batch.columns)

        def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, partition = copy.copy(writer), TaskContext.get().partitionId()
            wanted = own.open(partition, batch_id)
            try:
                for part in rows:
                    if wanted:
                        for values in zip(*(column.to_pylist() for column in part.columns)):
                            own.process(as_row(*values))
            except Exception as error:
                own.close(error)
                raise
            written = own.close(None) or []
            yield pa.record_batch({"partition": pa.array([partition] * len(written), pa.int32()),
                                   "written": pa.array(written, pa.string())})

        write_batch(batch.mapInArrow(run, "partition int, written string"), commits, batch_id)

    return deliver


class RowFileWriter:
    """Writes rows to Parquet files in ``root/rows``, one for each partition.

    ``root`` must name its file system (see :func:`full_path`), so that all tasks
    write to shared storage.  Rows go out in groups, which bounds memory.
    """

    def __init__(self, root: str, schema: StructType, rows_per_group: int = 10_000):
        self.root, self.arrow_schema, self.rows_per_group = root, to_arrow_schema(schema), rows_per_group

    def open(self, partition_id: int, batch_id: int) -> bool:
        self._name = f"batch-{batch_id}-part-{partition_id:05d}-{uuid.uuid4().hex}.parquet"
        self._rows, self._writer = [], None
        return True

    def _flush(self) -> None:
        if self._writer is None:
            files, folder = pafs.FileSystem.from_uri(f"{self.root}/rows")
            files.create_dir(folder, recursive=True)
            self._file = files.open_output_stream(f"{folder}/{self._name}")
            self._writer = pq.ParquetWriter(self._file, self.arrow_schema)
        self._writer.write_table(pa.Table.from_pylist([row.asDict() for row in self._rows], schema=self.arrow_schema))
        self._rows = []

    def process(self, row: Row) -> None:
        self._rows.append(row)
        if len(self._rows) >= self.rows_per_group:
            self._flush()

    def close(self, error: Exception | None) -> list[str]:
        if self._rows and error is None:
            self._flush()
        if self._writer is None:
            return []
        self._writer.close()
        self._file.close()
        return [self._name]


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system: Spark's default one if it names none."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    full = files.makeQualified(hadoop_path).toString()
    return full.replace("file:/", "file:///", 1) if not full.startswith("file://") else full


def read_written_rows(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of all files under ``root/rows`` that the records in ``root/commits`` name."""
    if not (is_directory(spark, f"{root}/rows") and is_directory(spark, f"{root}/commits")):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(f"{root}/rows")
    committed = read_batches(spark, f"{root}/commits").select("written")
    return rows.select("*", F.col("_metadata.file_name").alias("written")).join(committed, "written", "left_semi").drop("written")
