"""Generic DataFrame operators, parameterised by column names."""

from reelstat.operators.aggregate import group_stats, window_stats
from reelstat.operators.ranking import (
    first_row_per_key, number_rows, top_k_per_group, top_n,
)
from reelstat.operators.sequences import previous_time, sequence_numbers, sessionize
from reelstat.operators.quality import (
    clean_null_keys, exact_duplicates, null_check, null_nan_profile, row_counts,
)
from reelstat.operators.sampling import bernoulli_sample

__all__ = [
    "group_stats", "window_stats", "first_row_per_key", "number_rows",
    "top_k_per_group", "top_n", "previous_time", "sequence_numbers", "sessionize",
    "clean_null_keys", "exact_duplicates", "null_check", "null_nan_profile", "row_counts",
    "bernoulli_sample",
]
