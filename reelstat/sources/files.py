"""File readers: delimited text with or without a schema, Parquet and ORC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv_schema(spark: SparkSession, path: str, schema: StructType | str,
                    header: bool = False, sep: str = ",", **options) -> DataFrame:
    """Typed CSV scan; extra reader options (encoding, quote, mode...) pass through."""
    return (spark.read.schema(schema)
            .options(header=header, sep=sep, **options)
            .csv(path))


def read_delimited(spark: SparkSession, path: str, schema: StructType | str,
                   sep: str = "::", **options) -> DataFrame:
    """Headerless text with a (possibly multi-character) delimiter, by position.

    Quotes are ordinary characters unless the option ``quote`` names one.
    """
    return read_csv_schema(spark, path, schema, header=False, sep=sep, **{"quote": "", **options})


def read_csv_inferred(spark: SparkSession, path: str, header: bool = False,
                      sep: str = ",", **options) -> DataFrame:
    """CSV scan that infers column types from the data (one extra pass)."""
    return (spark.read.options(header=header, sep=sep, inferSchema=True, **options)
            .csv(path))


def read_parquet(spark: SparkSession, path: str,
                 schema: StructType | str | None = None) -> DataFrame:
    """Parquet scan; a given schema selects and orders columns by name."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_orc(spark: SparkSession, path: str,
             schema: StructType | str | None = None) -> DataFrame:
    """ORC scan; a given schema selects and orders columns by name."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.orc(path)


# Fixed positional schemas of the delimited text files the jobs receive.
MOVIES_TEXT_SCHEMA = "movie_id BIGINT, title STRING, genres STRING"
RATINGS_TEXT_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating INT, rated_at BIGINT"
USERS_TEXT_SCHEMA = ("user_id BIGINT, gender STRING, age INT, occupation INT, "
                     "zip_code STRING")
NAMES_TEXT_SCHEMA = "name_id BIGINT, name STRING, country STRING, registered_at BIGINT"


def load_movies(spark: SparkSession, path: str, sep: str = "::", **options) -> DataFrame:
    """Catalogue ``.dat`` files: ``id::title::genres``, no header."""
    return read_delimited(spark, path, MOVIES_TEXT_SCHEMA, sep, **options)


def load_ratings(spark: SparkSession, path: str, sep: str = "::", **options) -> DataFrame:
    """Ratings ``.dat`` files: ``user::movie::rating::time``, no header."""
    return read_delimited(spark, path, RATINGS_TEXT_SCHEMA, sep, **options)


def load_users(spark: SparkSession, path: str, sep: str = "::", **options) -> DataFrame:
    """Register ``.dat`` files; zip codes stay text so leading zeros survive."""
    return read_delimited(spark, path, USERS_TEXT_SCHEMA, sep, **options)


def load_baby_names(spark: SparkSession, path: str, sep: str = ",",
                    header: bool = True, **options) -> DataFrame:
    """Name CSV files with a header and a space after each separator.

    Fields are trimmed on both sides: without that the reader keeps the
    padding in strings and turns padded numbers into nulls.
    """
    return read_csv_schema(spark, path, NAMES_TEXT_SCHEMA, header=header, sep=sep,
                           ignoreLeadingWhiteSpace=True, ignoreTrailingWhiteSpace=True,
                           **{"quote": "", **options})
