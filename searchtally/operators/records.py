"""Parsing, validation and keying of search-click records.

A search-click record has six positional fields: access time, user id,
``[query]``, rank of the clicked URL, click ordinal and the URL.  Collectors
clean raw lines by turning each tab and space into a comma; the counting path
then accepts any line with six or more comma fields, the archive path only
lines with exactly six.  Lines either path refuses go to a rejects frame
instead of being dropped.

Every function maps a DataFrame to a DataFrame and works unchanged on batch
and streaming input.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtally.functions.text import (
    LOG_DELIMITERS,
    field,
    field_count,
    normalize_delimiters as _normalize,
    split_fields,
    strip_brackets,
    utf8_text,
)

# The six record fields, in line order, as the archive names its columns.
WEBLOG_COLUMNS = ("datetime", "userid", "searchname", "retorder", "cliorder", "cliurl")
# Default archive column family.
ARCHIVE_FAMILY = "info"


def normalize_delimiters(lines: DataFrame, column: str = "value",
                         delimiters: str = LOG_DELIMITERS) -> DataFrame:
    """Turn each tab and each space of ``column`` into one comma, in place."""
    return lines.withColumn(column, _normalize(column, delimiters))


def decode_payloads(envelopes: DataFrame, with_key: bool = False) -> DataFrame:
    """Message key and payload as UTF-8 text (invalid bytes become U+FFFD).

    The envelope's topic, partition and offset are kept.
    """
    cols = [F.col("topic"), F.col("partition"), F.col("offset")]
    if with_key:
        cols.append(utf8_text("key").alias("key"))
    cols.append(utf8_text("value").alias("value"))
    return envelopes.select(*cols)


def payload_with_offset(envelopes: DataFrame) -> DataFrame:
    """Each payload with its offset, both as text: (context, offset)."""
    return envelopes.select(utf8_text("value").alias("context"),
                            F.col("offset").cast("string").alias("offset"))


def with_fields(lines: DataFrame, column: str = "value") -> DataFrame:
    """Add ``fields`` (the comma fields of ``column``) and ``n_fields``.

    The split is pinned by a one-row ``inline``: Catalyst would otherwise copy
    the split expression into every filter and projection that reads the
    fields and evaluate it once for each, while the generator's output is
    computed once per line.
    """
    pinned = F.inline(F.array(F.struct(split_fields(column).alias("fields"))))
    return (lines.select("*", pinned)
            .withColumn("n_fields", field_count("fields")))


def _field_columns(columns: Sequence[str]) -> list[Column]:
    return [field("fields", i).alias(name) for i, name in enumerate(columns)]


def parse_weblogs(lines: DataFrame, keep: Sequence[str] = (),
                  columns: Sequence[str] = WEBLOG_COLUMNS,
                  column: str = "value") -> DataFrame:
    """Records as the counting path accepts them: lines with at least
    ``len(columns)`` comma fields, bound to the named columns.  Extra fields
    are ignored; null lines and shorter lines are not records.
    """
    parsed = with_fields(lines, column)
    return (parsed.filter(F.col("n_fields") >= len(columns))
            .select(*keep, *_field_columns(columns)))


def count_path_rejects(lines: DataFrame, keep: Sequence[str] = (),
                       columns: Sequence[str] = WEBLOG_COLUMNS,
                       column: str = "value") -> DataFrame:
    """Lines the counting path cannot parse: null, or fewer fields than
    columns.  Together with :func:`parse_weblogs` they cover every line once."""
    parsed = with_fields(lines, column)
    bad = F.col("n_fields").isNull() | (F.col("n_fields") < len(columns))
    return parsed.filter(bad).select(*keep, column, "n_fields")


def split_by_arity(lines: DataFrame, keep: Sequence[str] = (),
                   columns: Sequence[str] = WEBLOG_COLUMNS,
                   column: str = "value", original: str | None = None
                   ) -> tuple[DataFrame, DataFrame]:
    """Split lines as the archive path does: (valid, rejected).

    Valid lines have exactly ``len(columns)`` fields and come out as the named
    columns.  Rejected lines keep ``keep``, the text in ``original`` (or
    ``column``) and ``n_fields``; a null line is rejected with a null count.
    The two frames partition the input.
    """
    parsed = with_fields(lines, column)
    ok = F.col("n_fields") == len(columns)
    valid = parsed.filter(ok).select(*keep, *_field_columns(columns))
    text = original or column
    rejected = parsed.filter(~F.coalesce(ok, F.lit(False))).select(*keep, text, "n_fields")
    return valid, rejected


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Merge several hosts' feeds into one, duplicates kept.  A union by
    column name: no shuffle, each feed's partitions pass through."""
    merged = feeds[0]
    for feed in feeds[1:]:
        merged = merged.unionByName(feed)
    return merged


def with_row_key(records: DataFrame, user: str = "userid", time: str = "datetime",
                 name: str = "id") -> DataFrame:
    """Add the archive row key ``userid-datetime``.

    Two records of one user in the same second share a key, on any day.
    """
    return records.withColumn(name, F.concat(F.col(user), F.lit("-"), F.col(time)))


SURROGATE_KINDS = ("uuid", "random", "timestamp", "nano")


def with_surrogate_key(records: DataFrame, prefix: str = "default", kind: str = "uuid",
                       name: str = "id") -> DataFrame:
    """Add a generated row key: ``prefix`` plus a suffix of the given kind.

    * ``uuid``: a random version-4 UUID, 36 lower-case characters
    * ``random``: a random signed 64-bit integer
    * ``timestamp``: the query's clock in epoch milliseconds
    * ``nano``: the query's clock in nanoseconds

    Spark evaluates the clock once per query, so the two clock kinds append the
    row's unique id to stay distinct.  The random kind scrambles the row's
    unique id with a random per-run seed through an invertible xorshift, so it
    looks random yet never repeats within a run.  None of the kinds is
    reproducible between runs.
    """
    if kind not in SURROGATE_KINDS:
        raise ValueError(f"kind must be one of {SURROGATE_KINDS}")
    if kind == "uuid":
        suffix = F.expr("uuid()")
    elif kind == "random":
        x = F.monotonically_increasing_id().bitwiseXOR(F.lit(secrets.randbits(63)))
        x = x.bitwiseXOR(F.shiftleft(x, 13))
        x = x.bitwiseXOR(F.shiftrightunsigned(x, 7))
        x = x.bitwiseXOR(F.shiftleft(x, 17))
        suffix = x.cast("string")
    else:
        unique = F.monotonically_increasing_id()
        if kind == "timestamp":
            clock = F.unix_millis(F.current_timestamp())
        else:
            clock = F.unix_micros(F.current_timestamp()) * F.lit(1000)
        suffix = F.concat(clock.cast("string"), F.lit("-"), unique.cast("string"))
    return records.withColumn(name, F.concat(F.lit(prefix), suffix))


def to_cells(records: DataFrame, columns: Sequence[str] = WEBLOG_COLUMNS,
             family: str = ARCHIVE_FAMILY, key: str = "id",
             carry: Sequence[str] = ()) -> DataFrame:
    """One archive cell per record and column: (id, family, qualifier, value).

    ``carry`` columns (such as a write sequence) are repeated on every cell.
    This is a narrow transformation: no shuffle.
    """
    cells = records.unpivot([key, *carry], list(columns), "qualifier", "value")
    return cells.select(key, F.lit(family).alias("family"), "qualifier", "value", *carry)


def clean_titles(records: DataFrame, source: str = "searchname",
                 target: str = "titleName") -> DataFrame:
    """Add ``target``: the search term with every square bracket removed."""
    return records.withColumn(target, strip_brackets(source))


def tokenize(lines: DataFrame, column: str = "value", keep: Sequence[str] = (),
             with_position: bool = False) -> DataFrame:
    """One row per token of ``column``, split on every single ASCII space.

    Trailing empty tokens are dropped, leading and inner empty tokens kept: a
    line of only spaces gives none, an empty line one empty token, null none.
    Case, punctuation, tabs and newlines stay inside tokens.
    """
    tokens = split_fields(column, " ")
    if with_position:
        return lines.select(*keep, F.posexplode(tokens).alias("position", "value"))
    return lines.select(*keep, F.explode(tokens).alias("value"))


def format_rows(df: DataFrame, template: str, columns: Sequence[str],
                name: str = "line") -> DataFrame:
    """Render each row as text with a ``printf``-style template.

    As with SQL string concatenation, a null in any rendered column gives a
    null line rather than the text ``null``.
    """
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    text = F.format_string(template, *[F.col(c) for c in columns])
    return df.withColumn(name, F.when(any_null, F.lit(None).cast("string")).otherwise(text))


def join_fields(records: DataFrame, columns: Sequence[str] = WEBLOG_COLUMNS,
                separator: str = ",", name: str = "value") -> DataFrame:
    """Join the record's fields back into one separated text line."""
    return records.select(F.concat_ws(separator, *[F.col(c) for c in columns]).alias(name))
