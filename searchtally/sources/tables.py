"""Stored tables: one Parquet dataset per table name under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a stored table.  Later projections and filters are pruned and
    pushed into the Parquet scan by Catalyst."""
    return spark.read.parquet(table_path(base, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system Spark reads it from."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


# What a batch of a file stream reads at most, if its files are not counted.
BATCH_BYTES = 256 << 30


def file_stream(spark: SparkSession, max_files_per_trigger: int | None = None) -> DataStreamReader:
    """A reader for streams of files that takes every file of its folder, however
    much older than the newest one it is; by default Spark passes over files more
    than a week older.  Batches have at most ``max_files_per_trigger`` files, or
    :data:`BATCH_BYTES`, so that a long backlog is not read at once."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES)


def stream_table(spark: SparkSession, base: str, name: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read stored table ``name`` under ``base`` as a stream of its files.

    A table stored as a folder of files is streamed from that folder; a table
    stored as a single file is streamed from its parent folder, restricted to
    that file name, since the file stream source reads folders.
    """
    path = table_path(base, name)
    reader = file_stream(spark, max_files_per_trigger).schema(schema)
    if is_directory(spark, path):
        return reader.option("recursiveFileLookup", "true").parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
