"""Strict parsing of text fields into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed base-10 integer and nothing else (no spaces, no
# exponent, no Unicode digits); \z anchors at the very end of the text.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def strict_integer(field: Column, type_name: str = "bigint") -> Column:
    """``field`` as an integer of ``type_name`` when it is exactly an integer
    literal in range, else null.

    Spark's own cast tolerates surrounding white space, so the pattern guards
    it; ``try_cast`` turns out-of-range values into null instead of an error.
    """
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast(type_name))


def empty_to_null(field: Column) -> Column:
    return F.nullif(field, F.lit(""))


def strip_trailing_cr(line: Column) -> Column:
    """Drop one carriage return at the end of a line."""
    return F.regexp_replace(line, "\r\\z", "")
