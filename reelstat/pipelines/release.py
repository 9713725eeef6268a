"""Ratings and the user register prepared for publication."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.functions.calendar import epoch_month
from reelstat.plans.people import clean_users

#: Digits of the postal area in each round of grouping.
AREA_DIGITS = (3, 2, 1, 0)


def _area(zip3: Column, digits: int) -> Column:
    return F.substring(zip3, 1, digits) if digits else F.lit(None).cast("string")


def coarse_groups(register: DataFrame, smallest: int = 5) -> DataFrame:
    """Which area each user may be released with: gender, age_band, zip3, area.

    ``register`` has one row per user with gender, age_band and zip3, the first
    three digits of the zip code. Users of equal gender, age band and area
    form a group. In each round the area is one digit shorter; groups of
    at least ``smallest`` users are released and the rest go on. Users without
    a zip code take part in the last round only. Combinations that are still
    too small then are missing from the result.

    Users are counted by combination once, and the rounds work on these
    counts: a few ten thousand rows, however many users there are.
    """
    left = register.groupBy("gender", "age_band", "zip3").agg(F.count(F.lit(1)).alias("users"))
    cells = left.withColumn("area", F.lit(None).cast("string")).withColumn("released", F.lit(False))
    for digits in AREA_DIGITS:
        # Released combinations form groups of their own, which change nothing.
        joins = ~F.col("released") & (F.col("zip3").isNotNull() if digits else F.lit(True))
        area = _area(F.col("zip3"), digits)
        sizes = F.sum(F.when(joins, F.col("users"))).over(Window.partitionBy("gender", "age_band", area))
        now = joins & (sizes >= smallest)
        cells = cells.select("gender", "age_band", "zip3", "users", F.when(now, area).otherwise(F.col("area")).alias("area"),
                             (F.col("released") | F.coalesce(now, F.lit(False))).alias("released"))
    return cells.where("released").select("gender", "age_band", "zip3", "area")


def publish_anonymous_ratings(spark: SparkSession, users: DataFrame, ratings: DataFrame, path: str,
                              smallest: int = 5) -> DataFrame:
    """Write ``<path>/users`` and ``<path>/ratings`` without anything that names a user; return the groups.

    Users appear with gender, age band and postal area, in groups of at least
    ``smallest``; others are withheld with their ratings. Ratings carry the
    month in which they were made instead of the second. Both tables use new
    ids: digests of the old ones under a random key that is made for this run
    and stored in neither table. It is part of the query plan, so event logs
    of the run must stay as private as the register. Earlier content of the
    two folders is replaced.

    The result has per group gender, age_band, area, users and rating_rows.
    """
    key = secrets.token_hex(32)
    register = clean_users(users).where("user_id IS NOT NULL").select(
        "user_id", "gender", (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"),
        F.substring("zip5", 1, 3).alias("zip3"))
    areas = coarse_groups(register, smallest).select(*[F.col(c).alias(f"of_{c}") for c in ("gender", "age_band", "zip3")], "area")
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in ("gender", "age_band", "zip3")]
    new_id = lambda old: F.substring(F.sha2(F.concat(F.lit(key), old.cast("string")), 256), 1, 32).alias("user")
    register.join(areas, same).select(new_id(F.col("user_id")), "gender", "age_band", "area").write.mode(
        "overwrite").parquet(f"{path}/users")
    released = spark.read.parquet(f"{path}/users")
    ratings.where("user_id IS NOT NULL").select(
        new_id(F.col("user_id")), "movie_id", "rating",
        F.when(F.col("rated_at").isNotNull(), epoch_month(F.col("rated_at"))).alias("rated_month")
    ).join(released.select("user"), "user", "left_semi").write.mode("overwrite").parquet(f"{path}/ratings")
    rows = spark.read.parquet(f"{path}/ratings").groupBy("user").agg(F.count(F.lit(1)).alias("rows"))
    return released.join(rows, "user", "left").groupBy("gender", "age_band", "area").agg(
        F.count(F.lit(1)).alias("users"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rating_rows"))
