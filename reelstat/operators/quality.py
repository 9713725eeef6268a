"""Data-quality checks and reports, returned as DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def null_check(df: DataFrame, column: str) -> DataFrame:
    """One row: ``null_count`` of ``column`` and ``passed`` when it is zero.

    The check only reports; it never stops a job or changes its data.
    """
    return (df.agg(F.count_if(F.col(column).isNull()).alias("null_count"))
            .withColumn("passed", F.col("null_count") == 0))


def null_nan_profile(df: DataFrame, table_name: str,
                     columns: list[str] | None = None) -> DataFrame:
    """One row per column: null count and, for float and double columns, NaN
    count (null for other types, whose text is never read as a number).

    All counts come from one aggregation pass, reshaped to rows with
    ``inline``.
    """
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    structs = []
    for f in fields:
        c = F.col(f"`{f.name}`")
        is_float = isinstance(f.dataType, (FloatType, DoubleType))
        nan = F.count_if(F.isnan(c)) if is_float else F.lit(None).cast("bigint")
        structs.append(F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(f.name).alias("column_name"),
            F.count_if(c.isNull()).alias("null_count"),
            nan.alias("nan_count")))
    return df.agg(F.array(*structs).alias("_p")).select(F.inline("_p"))


def clean_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop rows with a null in any key column; everything else stays,
    repeats included. (``dropna`` would also drop NaN keys.)"""
    cond = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return df.where(cond)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its number of rows."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def exact_duplicates(df: DataFrame, name: str = "copies") -> DataFrame:
    """Each distinct row that occurs more than once, with its number of
    occurrences (nulls compare equal)."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))
            .where(F.col(name) > 1))
