"""User code hooks: record maps and row writers.

Our own operators are column expressions.  User code that cannot be one runs
here, over Arrow batches, so rows cross between the JVM and Python in
columnar chunks instead of one at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema


def map_records(df: DataFrame, fn: Callable[[dict], Iterable[dict]], schema: str) -> DataFrame:
    """Apply ``fn`` to each row; it returns zero, one or many output rows
    (dicts) matching ``schema``.  Runs per partition over Arrow batches; values
    reach ``fn`` as they are, so null is None and integers stay exact."""
    struct = df.sparkSession.createDataFrame([], schema).schema
    names, arrow_schema = struct.names, to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [row for rec in batch.to_pylist() for row in fn(rec)]
            yield pa.RecordBatch.from_pylist([{n: row.get(n) for n in names} for row in out], schema=arrow_schema)

    return df.mapInArrow(run, schema)


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply a vectorized ``fn`` to each Arrow batch of each partition."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)



def map_arrow_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch],
                      schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow record batch of each partition, without a
    conversion to pandas; for user code written against Arrow compute."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield fn(batch)

    return df.mapInArrow(run, schema)
