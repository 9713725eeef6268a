"""Text normalisation for grouping keys such as names and countries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def trim_whitespace(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def _build_normalizer():
    # Built in a closure so the function travels to Python workers by value
    # and needs nothing but the standard library there.
    def normalize_batch(values):
        import unicodedata

        def one(value):
            key = unicodedata.normalize("NFC", value.strip()).lower()
            return key or None

        return values.map(one, na_action="ignore")

    return F.pandas_udf(normalize_batch, StringType())


_normalize_batch = None


def normalize_key(text: Column) -> Column:
    """Grouping key of a free-text value: surrounding white space removed,
    Unicode NFC form, lower case; an empty result is null.

    Spark has no NFC function, so this runs as an Arrow-batched pandas UDF.
    Callers apply it after aggregating on the raw text, so it sees each
    distinct spelling a handful of times rather than every row.
    """
    global _normalize_batch
    if _normalize_batch is None:
        _normalize_batch = _build_normalizer()
    return _normalize_batch(text)
