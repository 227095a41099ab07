"""Lenient parsing of text fields. Invalid values become null, even with ANSI mode enabled."""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, rtrim, split, when

# All characters up to and including the space (0x20), which covers tabs and control characters.
TRIM_CHARS = "".join(map(chr, range(0x21)))

INTEGER_PATTERN = r"[+-]?[0-9]+"
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def trim(text: Column) -> Column:
    """Strip ``TRIM_CHARS`` from both ends. Spark's built-in ``trim`` removes only spaces."""
    return btrim(text, lit(TRIM_CHARS))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def comma_fields(line: Column) -> Column:
    """Split a trimmed line on commas without trimming each field. Trailing commas are ignored."""
    return split(rtrim(trim(line), lit(",")), ",")


def is_finite(number: Column) -> Column:
    """Return whether a double is neither NaN nor infinite, or null for null input."""
    return number.between(-sys.float_info.max, sys.float_info.max)


def to_integer(field: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed, padded integer. Returns null if invalid or out of range."""
    return when(_matches_pattern(field, INTEGER_PATTERN), field.try_cast(data_type))


def to_number(field: Column) -> Column:
    """Parse an optionally padded decimal as a double. Returns null if invalid or not finite.

    The regex rejects values that a plain cast would accept, such as ``NaN``, ``4f`` or ``0x1p2``.
    """
    number = field.try_cast("double")
    return when(
        _matches_pattern(field, NUMBER_PATTERN) & (F.abs(number) < math.inf), number
    )


def _matches_pattern(field: Column, pattern: str) -> Column:
    return field.rlike(rf"\A[\x00-\x20]*{pattern}[\x00-\x20]*\z")
