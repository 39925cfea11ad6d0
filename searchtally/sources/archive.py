"""Exposing the archive to SQL."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def register_view(records: DataFrame, name: str) -> None:
    """Make ``records`` queryable from SQL as ``name`` in this session."""
    records.createOrReplaceTempView(name)


def register_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register stored Parquet records at ``path`` as an external catalog table
    (dropping the table later leaves the files), and return it.  A table of that
    name over another path is an error."""
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet")
    details = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name})
    location = details.filter("col_name = 'Location'").first()
    if location is None or _plain_path(location["data_type"]) != _plain_path(path):
        raise ValueError(f"{name} exists and does not hold {path}")
    return spark.table(name)


def _plain_path(path: str) -> str:
    return re.sub("^file:/*", "/", path).rstrip("/")


def list_tables(spark: SparkSession) -> list:
    """The tables and views of the current catalog database."""
    return spark.catalog.listTables()
