"""Repeatable sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIT = float(2 ** 53)


def _uniform(seed: int, *identity: Column) -> Column:
    """A number in [0, 1) determined by the seed and the row's identity."""
    h = F.xxhash64(F.lit(seed), *identity)
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_UNIT)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    ``df`` must come straight from files. A row is identified by its values,
    its file's name and its position in the file; the draw is a hash of the
    seed and that identity. The sample therefore depends only on the data and
    the seed - not on the folder, on how files are split into tasks or on how
    many executors run them - and a re-run task draws exactly the same rows.
    Identical rows at different positions are drawn independently. Other
    frames have no positions to rely on and raise Spark's analysis error.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    draw = _uniform(seed, F.col("_metadata.file_name"), F.col("_metadata.row_index"),
                    *[F.col(f"`{name}`") for name in df.columns])
    return df.where(draw < F.lit(fraction))
