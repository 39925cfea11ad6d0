"""Jobs over the archive: reading the cell export, counting and previewing
records, and ingesting collector logs into a keyed archive table.

Each function takes (spark, base) and returns a DataFrame; ``*_SQL``
constants state the same results in DuckDB SQL over the tables.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtally.operators import archive as archive_ops
from searchtally.functions.text import normalize_delimiters
from searchtally.operators.counts import COUNTER_COLUMN, COUNTER_ROW
from searchtally.operators.records import WEBLOG_COLUMNS, with_fields, with_row_key
from searchtally.plans.common import SQL_CLEANED_LOG, log_lines
from searchtally.session import run_dir
from searchtally.sinks.tables import write_archive
from searchtally.sources.archive import list_tables, register_table, register_view
from searchtally.sources.tables import read_table

# Name the archive is registered under in the SQL catalog.
ARCHIVE_TABLE = "weblog_archive"


def archive_records(spark: SparkSession, base: str) -> DataFrame:
    """The archive export as records: one row per row key, highest versions."""
    cells = read_table(spark, base, "archive_cells")
    return archive_ops.cells_to_records(cells, WEBLOG_COLUMNS)


SQL_ARCHIVE_RECORDS = """
SELECT row_key AS id,
       arg_max(value, version) FILTER (WHERE qualifier = 'datetime') AS datetime,
       arg_max(value, version) FILTER (WHERE qualifier = 'userid') AS userid,
       arg_max(value, version) FILTER (WHERE qualifier = 'searchname') AS searchname,
       arg_max(value, version) FILTER (WHERE qualifier = 'retorder') AS retorder,
       arg_max(value, version) FILTER (WHERE qualifier = 'cliorder') AS cliorder,
       arg_max(value, version) FILTER (WHERE qualifier = 'cliurl') AS cliurl
FROM archive_cells WHERE family = 'info' AND row_key <> 'incRow' GROUP BY row_key
"""


def archive_sql_view(spark: SparkSession, base: str, name: str = ARCHIVE_TABLE) -> DataFrame:
    """Register the archive records as a named SQL table and query it.

    The catalog listing is checked so the name is known to be visible to SQL.
    """
    register_view(archive_records(spark, base), name)
    if name not in {t.name for t in list_tables(spark)}:
        raise RuntimeError(f"{name} is not visible in the catalog")
    return spark.sql(f"SELECT id, {', '.join(WEBLOG_COLUMNS)} FROM {name}")


ARCHIVE_SQL_VIEW_SQL = SQL_ARCHIVE_RECORDS


def archive_history_table(spark: SparkSession, base: str, name: str | None = None,
                          location: str | None = None) -> DataFrame:
    """Store every record ever written to the archive as the catalog table ``name``, at
    ``location``, and return it; both are new ones if not given."""
    location = location or run_dir(spark, "archive-history")
    name = name or re.sub(r"\W", "_", location.rsplit("/", 1)[-1])
    archive_ops.cells_to_history(read_table(spark, base, "archive_cells")).write.parquet(location)
    table = register_table(spark, name, location)
    stored = spark.sql(f"SELECT count(*) FROM {name}").first()[0]
    if name not in {t.name for t in list_tables(spark)} or stored != spark.read.parquet(location).count():
        raise RuntimeError(f"{name} does not show the records at {location}")
    return table


ARCHIVE_HISTORY_TABLE_SQL = """
WITH records AS (
  SELECT row_key AS id, version,
         coalesce(max(value) FILTER (qualifier = 'datetime'), max(value) FILTER (qualifier = 'datatime')) AS datetime,
         max(value) FILTER (qualifier = 'userid') AS userid, max(value) FILTER (qualifier = 'searchname') AS searchname,
         max(value) FILTER (qualifier = 'retorder') AS retorder, max(value) FILTER (qualifier = 'cliorder') AS cliorder,
         max(value) FILTER (qualifier = 'cliurl') AS cliurl
  FROM archive_cells
  WHERE family = 'info' AND row_key <> 'incRow'
    AND qualifier IN ('datetime', 'datatime', 'userid', 'searchname', 'retorder', 'cliorder', 'cliurl')
  GROUP BY row_key, version)
SELECT *, version = max(version) OVER (PARTITION BY id) AS latest FROM records
"""


def archive_preview(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The first ``n`` archive records in row-key order.

    Only row keys are shuffled to find the ``n`` smallest; the cells of just
    those keys are then picked by a semi-join and pivoted into records, so
    cell values never cross the network for the rest of the archive.
    """
    cells = archive_ops.archive_cells_in_family(read_table(spark, base, "archive_cells"))
    first_keys = cells.select("row_key").distinct().orderBy("row_key").limit(n)
    picked = cells.join(first_keys, "row_key", "left_semi")
    return archive_ops.preview(archive_ops.cells_to_records(picked, WEBLOG_COLUMNS), n,
                               order_by=["id"])


ARCHIVE_PREVIEW_SQL = f"SELECT * FROM ({SQL_ARCHIVE_RECORDS}) ORDER BY id LIMIT 10"


def archive_row_count(spark: SparkSession, base: str) -> DataFrame:
    """Exact number of archive records (distinct row keys)."""
    return archive_ops.archive_row_count(read_table(spark, base, "archive_cells"))


ARCHIVE_ROW_COUNT_SQL = """
SELECT count(DISTINCT row_key) AS count FROM archive_cells
WHERE family = 'info' AND row_key <> 'incRow'
"""


def approx_archive_row_count(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based estimate of the archive's record count."""
    return archive_ops.approx_archive_row_count(read_table(spark, base, "archive_cells"))


def ingest_logs_to_archive(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Archive collected log lines and return the archive as read back.

    Lines are cleaned and split; those with exactly six fields are keyed by
    ``userid-datetime`` and the last line per key wins, ordering lines by the
    file's day, then file name, then line number.  Rejected lines go to a
    quarantine table and the count of every line read to a separate counter
    table, all under ``out`` (a new folder under the working folder if not
    given).
    """
    out = out or run_dir(spark, "archive-ingest")
    lines = log_lines(spark, base)
    cleaned = lines.select("host", "file_name", "line_no", F.col("value").alias("raw_value"),
                           normalize_delimiters("value").alias("value"))
    parsed = with_fields(cleaned)
    valid = parsed.filter(F.col("n_fields") == len(WEBLOG_COLUMNS)).select(
        "file_name", "line_no",
        F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})", 1).alias("file_day"),
        *[F.get("fields", i).alias(c) for i, c in enumerate(WEBLOG_COLUMNS)])
    keyed = with_row_key(valid)
    latest = archive_ops.latest_per_key(keyed, "id", ["file_day", "file_name", "line_no"],
                                        WEBLOG_COLUMNS)
    write_archive(latest, f"{out}/records")
    counter = spark.createDataFrame([(COUNTER_ROW, COUNTER_COLUMN, lines.count())],
                                    "id string, qualifier string, count bigint")
    counter.write.mode("overwrite").parquet(f"{out}/counter")
    rejected = parsed.filter(~F.coalesce(F.col("n_fields") == len(WEBLOG_COLUMNS),
                                         F.lit(False)))
    rejected.select("host", "file_name", "line_no", F.col("raw_value").alias("value"),
                    "n_fields").write.mode("overwrite").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/records").select("id", *WEBLOG_COLUMNS)


INGEST_LOGS_TO_ARCHIVE_SQL = f"""
SELECT id, v.datetime, v.userid, v.searchname, v.retorder, v.cliorder, v.cliurl FROM (
  SELECT fields[2] || '-' || fields[1] AS id,
         arg_max({{'datetime': fields[1], 'userid': fields[2], 'searchname': fields[3],
                  'retorder': fields[4], 'cliorder': fields[5], 'cliurl': fields[6]}},
                 (regexp_extract(file_name, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1), file_name, line_no))
           AS v
  FROM ({SQL_CLEANED_LOG}) WHERE len(fields) = 6 GROUP BY 1)
"""
