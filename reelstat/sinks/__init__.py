"""Writers for CSV, Parquet and ORC datasets."""

from reelstat.sinks.writers import (
    FORMATS, SAVE_MODES, dataset_path, normalize_format, normalize_mode,
    write_by_format, write_csv_single, write_orc, write_parquet,
    write_parquet_partitioned,
)

__all__ = [
    "FORMATS", "SAVE_MODES", "dataset_path", "normalize_format", "normalize_mode",
    "write_by_format", "write_csv_single", "write_orc", "write_parquet",
    "write_parquet_partitioned",
]
