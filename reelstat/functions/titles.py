"""Release year and bare name from catalogue titles such as ``Heat (1995)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title text, optional white space, then '(' four ASCII digits ')' at the end.
_TITLE_YEAR = r"(?s)^(.*?)\s*\(([0-9]{4})\)\z"


def _trimmed(title: Column) -> Column:
    return F.regexp_replace(title, r"\s+\z", "")


def release_year(title: Column) -> Column:
    """The year in trailing parentheses as an int, else null."""
    t = _trimmed(title)
    return F.when(t.rlike(_TITLE_YEAR),
                  F.regexp_extract(t, _TITLE_YEAR, 2).cast("int"))


def title_name(title: Column) -> Column:
    """The title without its trailing ``(YYYY)`` and trailing white space."""
    t = _trimmed(title)
    return F.when(t.rlike(_TITLE_YEAR), F.regexp_extract(t, _TITLE_YEAR, 1)).otherwise(t)
