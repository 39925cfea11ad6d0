"""Sinks for looking at small streaming results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def console_stream(df: DataFrame, mode: str = "update", rows: int = 20,
                   checkpoint: str | None = None) -> DataStreamWriter:
    """A writer printing each micro-batch's rows (``mode``: append, update or
    complete).  Printing goes through the Spark driver, so keep it to small results
    or development."""
    writer = (df.writeStream.format("console").outputMode(mode)
              .option("numRows", rows).option("truncate", "false"))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer


def memory_stream(df: DataFrame, name: str, mode: str = "complete") -> DataStreamWriter:
    """A writer keeping the result as the in-memory table ``name``, queryable
    with SQL.  The table lives on the Spark driver, so use it for small results; a
    large result belongs in a file or table sink."""
    return df.writeStream.format("memory").queryName(name).outputMode(mode)
