"""Distributing a small local collection, such as a lookup list or a test
fixture, as a DataFrame."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A DataFrame of ``rows`` with the DDL ``schema``.  The rows travel from
    the Spark driver, so this is for small, fixed inputs only."""
    return spark.createDataFrame(list(rows), schema)
