"""Grouped statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_stats(df: DataFrame, keys: list[str], value: str,
                prefix: str = "") -> DataFrame:
    """Min, max and unrounded mean of ``value`` per key, nulls ignored.

    Planned as a partial aggregation before the shuffle and a final one
    after it, so a hot key costs one partial row per input partition.
    """
    v = F.col(value)
    return df.groupBy(*keys).agg(
        F.min(v).alias(f"{prefix}min"),
        F.max(v).alias(f"{prefix}max"),
        F.avg(v).alias(f"{prefix}avg"),
    )


def window_stats(df: DataFrame, keys: list[str], value: str,
                 prefix: str = "group_") -> DataFrame:
    """Every row of ``df`` with its group's min, max and mean of ``value``.

    Written as an aggregate joined back on the keys rather than a window over
    the keys: a window sends a whole group to one task, while the aggregate
    is combined map-side and the join back is planned by adaptive execution
    (broadcast when the per-key table is measured small, otherwise a sort
    merge join whose skewed partitions are split). Null keys form a group of
    their own, matched with null-safe equality.
    """
    stats = group_stats(df, keys, value, prefix=prefix)
    renamed = stats.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                           f"{prefix}min", f"{prefix}max", f"{prefix}avg")
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(renamed[f"_k_{k}"])
        cond = c if cond is None else cond & c
    joined = df.join(renamed, cond, "left")
    return joined.select(*df.columns, f"{prefix}min", f"{prefix}max", f"{prefix}avg")
