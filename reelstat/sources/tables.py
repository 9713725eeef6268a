"""The typed tables the jobs receive, one Parquet dataset per table.

Each table is read with its fixed schema, so no job pays for schema inference
and a file with a drifting schema fails loudly instead of silently changing
types.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Fixed schemas of the input tables, in column order.
TABLE_SCHEMAS = {
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "users": "user_id BIGINT, gender STRING, age INT, occupation INT, zip_code STRING",
    "ratings": ("user_id BIGINT, movie_id BIGINT, rating INT, rated_at BIGINT, "
                "received_at TIMESTAMP"),
    "baby_names": "name_id BIGINT, name STRING, country STRING, registered_at BIGINT",
    "landing_lines": "line_id BIGINT, file_name STRING, line_no INT, line STRING",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root`` with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).ratings``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def movies(self) -> DataFrame:
        return self.read("movies")

    @cached_property
    def users(self) -> DataFrame:
        return self.read("users")

    @cached_property
    def ratings(self) -> DataFrame:
        return self.read("ratings")

    @cached_property
    def baby_names(self) -> DataFrame:
        return self.read("baby_names")

    @cached_property
    def landing_lines(self) -> DataFrame:
        return self.read("landing_lines")
