"""Loading the collectors' text log files into a typed SQL table of clicks by day.

Fields are taken as the collectors wrote them, between tabs, so queries with spaces
or commas stay whole.  All lines of a load go to one catalog table, divided by day
and log file, with two views on it: the clicks, and the lines that are none.  A load
replaces what the same files gave before and reads them once, so it can be repeated
after a failure or when a file was sent again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rank and click ordinal: two numbers that an int can hold, one space between them.
RANK_AND_ORDINAL = r"\A[0-9]{1,9} [0-9]{1,9}\z"
CLICK_FIELDS = ("datetime", "userid", "searchname", "retorder", "cliorder", "cliurl")
LINE_COLUMNS = ("datetime string, userid string, searchname string, retorder int, cliorder int, cliurl string, "
                "rejected string, day date, file_name string")
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def scan_text_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all text files in ``folder`` and below: (file_name, value), the
    name being the file's path from there.  A line ends at a line feed, a carriage
    return, or both together."""
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    return lines.select(_path_below(folder).alias("file_name"), "value")


def _path_below(folder: str) -> Column:
    # Spark gives a file's path as a URI, in which a plus sign stands for itself.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    top = f"/{folder.rstrip('/').rsplit('/', 1)[-1]}/"
    return F.substring(path, F.locate(top, path) + len(top), F.length(path))


def parse_clicks(lines: DataFrame) -> DataFrame:
    """Log lines (file_name, value) as clicks or rejects, in :data:`LINE_COLUMNS`.

    Without its trailing tabs, a click has exactly five parts between tabs; the
    fourth holds rank and click ordinal.  Parts stay as they are, brackets and
    spaces included.  ``rejected`` is any other line, and null for a click; a null
    line is an empty one.  ``day`` is the date in the file's name, or null.
    """
    value = F.coalesce("value", F.lit(""))
    # Made once per line by a one-row generator, and not again for each column.
    split = F.inline(F.array(F.struct(F.split(F.rtrim(value, F.lit("\t")), "\t", -1).alias("parts"))))
    click = (F.size("parts") == 5) & F.get("parts", F.lit(3)).rlike(RANK_AND_ORDINAL)
    part = [F.when(F.col("click"), F.get("parts", F.lit(i))) for i in range(5)]
    numbers = [F.split_part(part[3], F.lit(" "), F.lit(i)).cast("int") for i in (1, 2)]
    columns = dict(zip(CLICK_FIELDS, [*part[:3], *numbers, part[4]], strict=True))
    return lines.select("file_name", value.alias("value"), split).withColumn("click", F.coalesce(click, F.lit(False))).select(
        *[c.alias(name) for name, c in columns.items()], F.when(~F.col("click"), F.col("value")).alias("rejected"),
        F.try_to_date(F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})[^/]*$", 1), "yyyy-MM-dd").alias("day"), "file_name")


def load_clicks(spark: SparkSession, folder: str, name: str, location: str | None = None) -> DataFrame:
    """Load the text log files in ``folder`` and return the table of clicks ``name``:
    (day, datetime, userid, searchname, retorder, cliorder, cliurl, file_name).

    ``name`` and ``name_rejects`` (file_name, value) are views on the catalog table
    ``name_lines``, which the first load creates, at ``location`` if given.  Files
    that were loaded before are replaced, all others stay.
    """
    stored = f"{name}_lines"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {stored} ({LINE_COLUMNS}) USING parquet PARTITIONED BY (day, file_name)"
              + (f" LOCATION '{_quoted(location)}'" if location else ""))
    before = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "dynamic")
    try:
        parse_clicks(scan_text_logs(spark, folder)).write.mode("overwrite").insertInto(stored)
    finally:
        spark.conf.set(OVERWRITE_MODE, before)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT day, {', '.join(CLICK_FIELDS)}, file_name FROM {stored} "
              "WHERE rejected IS NULL")
    spark.sql(f"CREATE OR REPLACE VIEW {name}_rejects AS SELECT file_name, rejected AS value FROM {stored} "
              "WHERE rejected IS NOT NULL")
    return spark.table(name)


def _quoted(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")
