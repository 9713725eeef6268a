"""The user register and the register of given names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.functions.text import normalize_key, trim_whitespace
from reelstat.operators.ranking import top_k_per_group

USER_COLUMNS = ["user_id", "gender", "age", "occupation", "zip_code"]


def normalized_gender(gender: Column) -> Column:
    """'M' or 'F' after trimming and upper-casing, else null."""
    g = F.upper(trim_whitespace(gender))
    return F.when(g.isin("M", "F"), g)


def valid_age(age: Column) -> Column:
    """Ages of 1 to 120 are plausible."""
    return age.between(1, 120)


def dedup_users(users: DataFrame) -> DataFrame:
    """Each distinct register row once (nulls compare equal)."""
    return users.select(*USER_COLUMNS).distinct()


def clean_users(users: DataFrame) -> DataFrame:
    """One row per user with normalised gender, an age of 1-120 or null, and
    a five-digit zip code (first five characters when they are digits)."""
    zip_trimmed = trim_whitespace(F.col("zip_code"))
    return dedup_users(users).select(
        "user_id",
        normalized_gender(F.col("gender")).alias("gender"),
        F.when(valid_age(F.col("age")), F.col("age")).alias("age"),
        "occupation",
        F.when(zip_trimmed.rlike(r"^[0-9]{5}"), F.substring(zip_trimmed, 1, 5))
        .alias("zip5"))


def _raw_name_counts(names: DataFrame) -> DataFrame:
    """Rows per raw (name, country) spelling. Normalising afterwards applies
    the Unicode helper once per spelling rather than once per row."""
    return names.groupBy("name", "country").agg(F.count(F.lit(1)).alias("_n"))


def name_counts_per_country(names: DataFrame) -> DataFrame:
    """Registrations and distinct names per normalised country."""
    keyed = (_raw_name_counts(names)
             .select(normalize_key(F.col("country")).alias("country_key"),
                     normalize_key(F.col("name")).alias("name_key"), "_n")
             .where(F.col("country_key").isNotNull()))
    return keyed.groupBy("country_key").agg(
        F.sum("_n").alias("registrations"),
        F.countDistinct("name_key").alias("distinct_names"))


def top_names_per_country(names: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most registered normalised names in each country."""
    counts = (_raw_name_counts(names)
              .select(normalize_key(F.col("country")).alias("country_key"),
                      normalize_key(F.col("name")).alias("name_key"), "_n")
              .where(F.col("country_key").isNotNull() & F.col("name_key").isNotNull())
              .groupBy("country_key", "name_key")
              .agg(F.sum("_n").alias("registrations")))
    ranked = top_k_per_group(counts, ["country_key"],
                             [F.col("registrations").desc(), F.col("name_key").asc()], k)
    return ranked.select("country_key", "name_key", "registrations", "rank")


def name_first_registration(names: DataFrame) -> DataFrame:
    """Per normalised name: registrations and the first and last positive
    registration time."""
    t = F.col("registered_at")
    valid_t = F.when(t > 0, t)
    per_spelling = names.groupBy("name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(valid_t).alias("_first"),
        F.max(valid_t).alias("_last"))
    return (per_spelling.select(normalize_key(F.col("name")).alias("name_key"),
                                "_n", "_first", "_last")
            .where(F.col("name_key").isNotNull())
            .groupBy("name_key")
            .agg(F.sum("_n").alias("registrations"),
                 F.min("_first").alias("first_registered_at"),
                 F.max("_last").alias("last_registered_at")))
