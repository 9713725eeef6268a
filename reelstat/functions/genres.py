"""Genre lists held as one pipe-separated string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The placeholder the catalogue uses for a movie without genres.
NO_GENRE = "(none)"


def genre_list(genres: Column) -> Column:
    """Distinct, trimmed, lower-cased genres of a ``A|B|C`` string as an array;
    empty pieces and the no-genre placeholder are dropped."""
    pieces = F.transform(F.split(genres, r"\|", -1),
                         lambda g: F.lower(F.regexp_replace(g, r"^\s+|\s+\z", "")))
    kept = F.filter(pieces, lambda g: (g != F.lit("")) & (g != F.lit(NO_GENRE)))
    return F.array_distinct(kept)
