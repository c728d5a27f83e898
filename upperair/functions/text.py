"""Fixed-width text fields: slicing by character position, trimming and parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def field(line: Column, start: int, end: int) -> Column:
    """Characters ``start``..``end`` (1-based, inclusive) of a line; may be short."""
    return F.substring(line, start, end - start + 1)


def strip_blanks(text: Column) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.regexp_replace(text, r"^[ \t]+|[ \t]+$", "")


def blank_to_null(text: Column) -> Column:
    """Trimmed text, or NULL when nothing is left."""
    trimmed = strip_blanks(text)
    return F.when(F.length(trimmed) > 0, trimmed)


def parse_int(text: Column) -> Column:
    """An optionally signed integer, or NULL when the text is not one."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_long(text: Column) -> Column:
    """An optionally signed integer as a long, or NULL when the text is not one."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """A plain decimal number (no exponent, NaN or infinity), or NULL."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
