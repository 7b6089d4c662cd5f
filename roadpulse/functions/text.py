"""Turning message bytes and log lines into comma-separated fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def message_line(value: Column) -> Column:
    """Text of a message value.

    Bytes are read as UTF-8 with invalid sequences replaced by U+FFFD, trailing
    CR/LF characters are removed, and a null value (a tombstone) becomes ''.
    """
    text = F.make_valid_utf8(value.cast("string"))
    return F.coalesce(F.rtrim(text, F.lit("\r\n")), F.lit(""))


def strip_trailing_cr(line: Column) -> Column:
    """A log line without the carriage return that Windows-style files leave."""
    return F.regexp_replace(line, r"\r+\z", "")


def fields_keep_empty(line: Column) -> Column:
    """Split on every comma, keeping empty fields (a trailing comma adds one)."""
    return F.split(line, ",", -1)


def fields_java(line: Column) -> Column:
    """Split on commas and drop trailing empty fields, as Java's String.split does."""
    return F.split(F.rtrim(line, F.lit(",")), ",", -1)


def field(fields: Column, position: int) -> Column:
    """The 1-based ``position``-th field, or null when the line is shorter."""
    return F.get(fields, position - 1)


def message_key(line: Column) -> Column:
    """The untrimmed text before the first comma (the whole line without one)."""
    return F.substring_index(line, ",", 1)
