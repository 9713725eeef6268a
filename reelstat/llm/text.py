"""Text expressions that run inside Spark's own code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Separates words: a space or an ASCII control from 9 to 13.
SPACES = r"[\x20\x09-\x0D]+"


def free_name(name: str, df: DataFrame) -> str:
    """``name`` for a helper column, with underscores in front until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def word_count(text: Column) -> Column:
    """Number of words in the text; 0 for null."""
    # Around a trimmed text, each run of separators stands between two words.
    trimmed = F.trim(F.translate(text, "\t\n\x0b\x0c\r", "     "))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.lit(0)).otherwise(
        F.size(F.split(trimmed, " +"))).cast("long")
