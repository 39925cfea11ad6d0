"""Column expressions shared by the operators."""

from searchtally.functions.text import (
    FIELD_SEPARATOR,
    LOG_DELIMITERS,
    decode_charset,
    drop_trailing_cr,
    field,
    field_count,
    normalize_delimiters,
    split_fields,
    strip_brackets,
    utf8_text,
)

__all__ = [
    "FIELD_SEPARATOR",
    "LOG_DELIMITERS",
    "decode_charset",
    "drop_trailing_cr",
    "field",
    "field_count",
    "normalize_delimiters",
    "split_fields",
    "strip_brackets",
    "utf8_text",
]
