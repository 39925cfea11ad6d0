"""Column expressions for log text.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and Catalyst can prune and push around them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The collectors' cleaning pass turns each of these characters into a comma:
# the tab and the ASCII space.  No other white space is touched.
LOG_DELIMITERS = "\t "
FIELD_SEPARATOR = ","


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_delimiters(c: Column | str, delimiters: str = LOG_DELIMITERS,
                         replacement: str = FIELD_SEPARATOR) -> Column:
    """Replace each delimiter character by ``replacement``, one for one.

    Runs are not collapsed, so two spaces become two commas and the text keeps
    its length.  Null stays null.  Each character is replaced by a byte-level
    ``replace`` pass, which is several times cheaper than ``translate``'s
    per-code-point lookup; ``translate`` is used only when the replacement is
    itself one of the delimiters.
    """
    text = _col(c)
    if replacement in delimiters:
        return F.translate(text, delimiters, replacement * len(delimiters))
    for ch in delimiters:
        text = F.replace(text, F.lit(ch), F.lit(replacement))
    return text


def split_fields(c: Column | str, separator: str = FIELD_SEPARATOR) -> Column:
    """Split text into fields the way the collectors' line parser does.

    Trailing empty fields are dropped, leading and inner ones are kept.  So an
    empty string gives one empty field, a non-empty string made only of
    separators gives no field, and null gives null.  Quotes mean nothing.
    ``separator`` is a single character.
    """
    text = _col(c)
    trimmed = F.rtrim(text, F.lit(separator))
    return (F.when(text.isNull(), F.lit(None).cast("array<string>"))
            .when((text != "") & (trimmed == ""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, re.escape(separator), -1)))


def field_count(fields: Column | str) -> Column:
    """Number of fields, null for a null array."""
    arr = _col(fields)
    return F.when(arr.isNull(), F.lit(None).cast("int")).otherwise(F.size(arr))


def field(fields: Column | str, index: int) -> Column:
    """The field at 0-based ``index``, or null if the line is shorter."""
    return F.get(_col(fields), index)


def strip_brackets(c: Column | str) -> Column:
    """Remove every ``[`` and ``]``, wherever it occurs; nothing else changes."""
    return F.replace(F.replace(_col(c), F.lit("["), F.lit("")), F.lit("]"), F.lit(""))


def utf8_text(c: Column | str) -> Column:
    """Bytes read as UTF-8 text; invalid sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(_col(c).cast("string"))


def decode_charset(c: Column | str, charset: str) -> Column:
    """Bytes decoded once from ``charset`` into valid text.

    Non-standard charsets such as GBK need ``spark.sql.legacy.javaCharsets``;
    with ``spark.sql.legacy.codingErrorAction`` malformed bytes become U+FFFD.
    In GBK the byte 0xFF is part of no character, so it is one U+FFFD by itself
    and the bytes between such are decoded alone; the JVM would take it together
    with the byte before.
    """
    if charset.upper() != "GBK":
        return F.make_valid_utf8(F.decode(_col(c), charset))
    bytewise = F.decode(_col(c), "ISO-8859-1")
    pieces = F.transform(F.split(bytewise, "\u00ff", -1), lambda p: F.decode(F.encode(p, "ISO-8859-1"), charset))
    return F.make_valid_utf8(F.when(F.contains(bytewise, F.lit("\u00ff")), F.array_join(pieces, "\ufffd"))
                             .otherwise(F.decode(_col(c), charset)))


def drop_trailing_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return."""
    text = _col(c)
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
