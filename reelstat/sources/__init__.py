"""Readers: typed tables, delimited and columnar files, landed text lines."""

from reelstat.sources.tables import TABLE_SCHEMAS, Tables, read_table
from reelstat.sources.files import (
    load_baby_names, load_movies, load_ratings, load_users, read_csv_inferred,
    read_csv_schema, read_delimited, read_orc, read_parquet,
)
from reelstat.sources.landing import (
    landed_lines, parse_movie_lines, parse_name_csv_lines, parse_rating_lines,
    parse_user_lines,
)

__all__ = [
    "TABLE_SCHEMAS", "Tables", "read_table", "read_csv_inferred", "read_csv_schema",
    "read_delimited", "read_orc", "read_parquet", "load_baby_names", "load_movies",
    "load_ratings", "load_users", "landed_lines", "parse_movie_lines",
    "parse_name_csv_lines", "parse_rating_lines", "parse_user_lines",
]
