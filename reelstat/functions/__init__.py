"""Column expressions shared by the readers and the queries."""

from reelstat.functions.parsing import empty_to_null, strict_integer, strip_trailing_cr
from reelstat.functions.text import normalize_key, trim_whitespace
from reelstat.functions.titles import release_year, title_name
from reelstat.functions.genres import genre_list
from reelstat.functions.calendar import (
    arrival_delay_seconds, arrived_later_than, epoch_date, epoch_month, epoch_year,
)

__all__ = [
    "empty_to_null", "strict_integer", "strip_trailing_cr", "normalize_key",
    "trim_whitespace", "release_year", "title_name", "genre_list", "epoch_date",
    "epoch_month", "epoch_year", "arrival_delay_seconds", "arrived_later_than",
]
