"""The keyed archive: records stored as cells under a ``userid-datetime`` row key.

Writes to one row key overwrite each other, so the archive holds the last
record per key; cells carry a version and the highest version wins.  All
resolution here is an aggregate over the key (``max_by`` of the record by its
ordering, or of a cell value by its version), which Spark
pre-aggregates in each task before the shuffle, so a key written many times
costs one row per task on the wire.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtally.operators.counts import COUNTER_ROW
from searchtally.operators.records import ARCHIVE_FAMILY, WEBLOG_COLUMNS


# Qualifiers that earlier writers used, and the columns they stand for.
OLD_QUALIFIERS = {"datatime": "datetime"}


def latest_per_key(records: DataFrame, key: str, order: Sequence[str],
                   columns: Sequence[str]) -> DataFrame:
    """The last record per ``key`` under the total order ``order``.

    ``order`` must make records of one key distinct (for instance a file and a
    line number, or a partition and an offset); the result is then the same
    for any partitioning or retry.
    """
    ordering = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)])
    record = F.struct(*[F.col(c) for c in columns])
    latest = records.groupBy(key).agg(F.max_by(record, ordering).alias("_latest"))
    return latest.select(key, *[F.col("_latest").getField(c).alias(c) for c in columns])


def archive_cells_in_family(cells: DataFrame, family: str = ARCHIVE_FAMILY,
                            counter_row: str = COUNTER_ROW) -> DataFrame:
    """Cells of the data family, without the ingest counter row."""
    return cells.filter((F.col("family") == family) & (F.col("row_key") != counter_row))


def cells_to_records(cells: DataFrame, columns: Sequence[str] = WEBLOG_COLUMNS,
                     family: str = ARCHIVE_FAMILY, counter_row: str = COUNTER_ROW,
                     key: str = "row_key", version: str = "version") -> DataFrame:
    """Present archive cells as records: one row per row key with a cell in
    ``family``; each mapped qualifier's column holds the value of its highest
    version, or null.  Unmapped qualifiers are ignored.

    This is a pivot written as one conditional aggregate per column, so it
    runs as a single partial-plus-final aggregation on the row key.
    """
    data = archive_cells_in_family(cells, family, counter_row)
    aggs = [F.max_by(F.col("value"), F.when(F.col("qualifier") == q, F.col(version))).alias(q)
            for q in columns]
    return data.groupBy(F.col(key).alias("id")).agg(*aggs)


def cells_to_history(cells: DataFrame, columns: Sequence[str] = WEBLOG_COLUMNS,
                     old_names: Mapping[str, str] = OLD_QUALIFIERS, family: str = ARCHIVE_FAMILY,
                     counter_row: str = COUNTER_ROW) -> DataFrame:
    """Every record that was ever written, overwritten ones included: (id, version,
    columns..., latest).

    One write gives all cells of a record the same version, so the mapped cells of a
    row key and version are one record; a column without a cell is null.  A cell under
    an old name of a column counts where the record has none under its present name.
    ``latest`` marks the highest version of each id.  Repeated cells change nothing.
    """
    names = {c: [c, *(old for old, new in old_names.items() if new == c)] for c in columns}
    data = archive_cells_in_family(cells, family, counter_row).filter(
        F.col("qualifier").isin([n for every in names.values() for n in every]))
    # Copies of a cell are equal, so the largest is the one there is.
    values = [F.coalesce(*[F.max(F.when(F.col("qualifier") == n, F.col("value"))) for n in every]).alias(c)
              for c, every in names.items()]
    records = data.groupBy(F.col("row_key").alias("id"), "version").agg(*values)
    # A maximum for each id, rather than a window, which would sort a much-written id in one task.
    newest = data.groupBy(F.col("row_key").alias("id")).agg(F.max("version").alias("newest"))
    return records.join(newest, "id").select("id", "version", *columns, (F.col("version") == F.col("newest")).alias("latest"))


def archive_row_count(cells: DataFrame, family: str = ARCHIVE_FAMILY,
                      counter_row: str = COUNTER_ROW) -> DataFrame:
    """Exact number of archive records: distinct row keys with a cell in the
    data family, the counter row excluded."""
    data = archive_cells_in_family(cells, family, counter_row)
    return data.agg(F.count_distinct("row_key").alias("count"))


def approx_archive_row_count(cells: DataFrame, family: str = ARCHIVE_FAMILY,
                             counter_row: str = COUNTER_ROW,
                             relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the archive's distinct row keys.

    Each task builds a fixed-size sketch and only the sketches are merged, so
    the cost is one scan of the key column and no shuffle of keys.  A key that
    repeats does not change the estimate.
    """
    data = archive_cells_in_family(cells, family, counter_row)
    return data.agg(F.approx_count_distinct("row_key", relative_sd)
                    .cast("double").alias("approx_count"))


def key_collisions(keyed: DataFrame, key: str = "id",
                   columns: Sequence[str] = WEBLOG_COLUMNS) -> DataFrame:
    """Row keys that two or more records map to: (id, lines, distinct_records).

    Only the keys are shuffled to find those seen twice or more; the records
    of just those keys are then kept by a semi-join (broadcast by adaptive
    execution when the colliding keys turn out small, as they normally are)
    and counted per key and record.  Full records never cross the network
    for the many keys that do not collide.
    """
    colliding = (keyed.groupBy(key).agg(F.count(F.lit(1)).alias("lines"))
                 .filter(F.col("lines") >= 2).select(key))
    records = keyed.join(colliding, key, "left_semi")
    per_record = records.groupBy(key, *columns).agg(F.count(F.lit(1)).alias("n"))
    return per_record.groupBy(key).agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("distinct_records"))


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given.

    An ordered limit plans as a per-task top-n and one merge of n rows per task.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
