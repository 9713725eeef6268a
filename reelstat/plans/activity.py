"""Rating activity reports: per movie, per user, per month, per segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.calendar import (
    SECONDS_PER_DAY, arrival_delay_seconds, arrived_later_than, day_start, epoch_date,
    epoch_month,
)
from reelstat.operators.aggregate import window_stats
from reelstat.operators.ranking import first_row_per_key, top_k_per_group, top_n
from reelstat.operators.sampling import bernoulli_sample
from reelstat.operators.sequences import previous_time, sequence_numbers, sessionize
from reelstat.plans.catalogue import rated
from reelstat.plans.checks import RATING_COLUMNS, valid_rating
from reelstat.plans.people import normalized_gender, valid_age

# Ratings whose daily counts one task fans out to windows.
ROWS_PER_TASK = 500_000


def window_rating_stats(ratings: DataFrame) -> DataFrame:
    """Every ratings row with its movie's min, max and mean rating (null
    movie ids form one group)."""
    return window_stats(ratings.select(*RATING_COLUMNS), ["movie_id"], "rating",
                        prefix="movie_")


def first_rating_per_user(ratings: DataFrame) -> DataFrame:
    """Each rater's first row by rated time (nulls last), arrival time, movie
    id (nulls last) and rating (descending, nulls last); null user ids form
    one group."""
    return first_row_per_key(
        ratings.select(*RATING_COLUMNS), ["user_id"],
        [F.col("rated_at").asc_nulls_last(), F.col("received_at").asc_nulls_last(),
         F.col("movie_id").asc_nulls_last(), F.col("rating").desc_nulls_last()])


def rating_histogram_per_movie(ratings: DataFrame) -> DataFrame:
    """Per movie: rows per star value 1-5, other non-null values and nulls."""
    r = F.col("rating")
    stars = [F.count_if(r == s).alias(f"stars_{s}") for s in range(1, 6)]
    return (ratings.where(F.col("movie_id").isNotNull())
            .groupBy("movie_id")
            .agg(*stars,
                 F.count_if(r.isNotNull() & ~valid_rating(r)).alias("stars_other"),
                 F.count_if(r.isNull()).alias("stars_null")))


def monthly_rating_activity(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar month of the rated time: rows, active raters, rated
    movies and mean score."""
    return (ratings.where(F.col("rated_at").isNotNull())
            .withColumn("month", epoch_month(F.col("rated_at")))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("rating_rows"),
                 F.countDistinct("user_id").alias("active_users"),
                 F.countDistinct("movie_id").alias("rated_movies"),
                 F.avg("rating").alias("avg_rating")))


def user_activity_stats(ratings: DataFrame) -> DataFrame:
    """Per rater: rows, distinct movies, mean score, first and last time."""
    return (ratings.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("rating_rows"),
                 F.countDistinct("movie_id").alias("distinct_movies"),
                 F.avg("rating").alias("avg_rating"),
                 F.min("rated_at").alias("first_rated_at"),
                 F.max("rated_at").alias("last_rated_at")))


def rating_stats_by_gender_age(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Rating volume and mean by rater gender and ten-year age band.

    Ratings are first reduced to one row per user (count and sum), so the
    join with the register moves one row per user instead of every rating.
    """
    per_user = (ratings.where(F.col("rating").isNotNull() & F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum")))
    people = users.select(
        "user_id",
        F.coalesce(normalized_gender(F.col("gender")), F.lit("unknown")).alias("gender"),
        F.when(valid_age(F.col("age")),
               (F.floor(F.col("age") / 10) * 10).cast("int")).alias("age_band")
    ).distinct()
    return (per_user.join(people, "user_id", "inner")
            .groupBy("gender", "age_band")
            .agg(F.sum("_n").alias("rating_count"),
                 F.count(F.lit(1)).alias("rater_count"),
                 (F.sum("_sum") / F.sum("_n")).alias("avg_rating")))


def zip_prefix_activity(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Registered raters and their rating rows per three-digit postal area."""
    zip3 = F.substring(F.regexp_replace(F.col("zip_code"), r"^\s+|\s+\z", ""), 1, 3)
    areas = (users.select("user_id", zip3.alias("zip3"))
             .where(F.col("zip3").rlike(r"^[0-9]{3}\z"))
             .distinct())
    per_user = (ratings.where(F.col("user_id").isNotNull())
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("_rows")))
    return (areas.join(per_user, "user_id", "left")
            .groupBy("zip3")
            .agg(F.countDistinct("user_id").alias("users"),
                 F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rating_rows")))


def top_movies_min_ratings(ratings: DataFrame, min_ratings: int = 50,
                           n: int = 20) -> DataFrame:
    """The ``n`` best mean ratings among movies with at least ``min_ratings``
    non-null ratings; ties by count, then movie id."""
    per_movie = (rated(ratings).groupBy("movie_id")
                 .agg(F.count(F.lit(1)).alias("rating_count"),
                      F.avg("rating").alias("avg_rating"))
                 .where(F.col("rating_count") >= min_ratings))
    return top_n(per_movie, [F.col("avg_rating").desc(), F.col("rating_count").desc(),
                             F.col("movie_id").asc()], n)


def most_rated_movies(ratings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` movies with the most ratings rows (any rating)."""
    per_movie = (ratings.where(F.col("movie_id").isNotNull()).groupBy("movie_id")
                 .agg(F.count(F.lit(1)).alias("rating_rows")))
    return top_n(per_movie, [F.col("rating_rows").desc(), F.col("movie_id").asc()], n)


def distinct_raters_per_movie(ratings: DataFrame) -> DataFrame:
    """Exact number of different users per movie. The distinct count is
    planned as an aggregation on (movie, user) first, which spreads the hot
    movie over many tasks."""
    return (ratings.where(F.col("movie_id").isNotNull()).groupBy("movie_id")
            .agg(F.countDistinct("user_id").alias("raters")))


def approx_distinct_raters_per_movie(ratings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per movie: a fixed-size
    sketch per movie and partition instead of a shuffle of (movie, user)."""
    return (ratings.where(F.col("movie_id").isNotNull()).groupBy("movie_id")
            .agg(F.approx_count_distinct("user_id", rsd).alias("approx_raters")))


def exact_median_rating_per_movie(ratings: DataFrame) -> DataFrame:
    """Lower median (value at position ceil(n/2)) of each movie's ratings.

    Ratings take few distinct values, so each movie is reduced to a
    histogram of (value, count) first; the median is then found by a running
    count over that histogram. No task ever holds a movie's raw ratings,
    however hot the movie.
    """
    hist = (rated(ratings).groupBy("movie_id", "rating")
            .agg(F.count(F.lit(1)).alias("_n")))
    w_total = Window.partitionBy("movie_id")
    w_run = (Window.partitionBy("movie_id").orderBy("rating")
             .rowsBetween(Window.unboundedPreceding, 0))
    cum = (hist.withColumn("rating_count", F.sum("_n").over(w_total))
           .withColumn("_cum", F.sum("_n").over(w_run)))
    at_median = cum.where(F.col("_cum") >= F.ceil(F.col("rating_count") / 2))
    return (at_median.groupBy("movie_id", "rating_count")
            .agg(F.min("rating").alias("median_rating")))


def approx_median_rating_per_movie(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median per movie from mergeable quantile sketches (rank
    error about 1 / ``accuracy``) and the exact rating count."""
    return (rated(ratings).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("rating_count"),
                 F.percentile_approx("rating", 0.5, accuracy).alias("approx_median")))


def heavy_hitter_movies(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """Movies holding at least ``share`` of all rows with a movie id.

    Counts per movie come from a partial aggregation (a bounded combiner per
    partition); the total is a scalar subquery over those counts, so nothing
    is cross-joined or collected.
    """
    counts = (ratings.where(F.col("movie_id").isNotNull()).groupBy("movie_id")
              .agg(F.count(F.lit(1)).alias("approx_rows")))
    total = counts.agg(F.sum("approx_rows")).scalar()
    return counts.where(F.col("approx_rows") >= F.lit(share) * total)


def bayesian_average_rating(ratings: DataFrame, m: int = 50) -> DataFrame:
    """Per-movie mean shrunk toward the global mean C with prior weight m:
    ``(v * R + m * C) / (v + m)``.

    C is a scalar subquery over the per-movie sums, so it reuses the
    per-movie aggregation's shuffle instead of scanning the ratings again.
    """
    per_movie = (rated(ratings).groupBy("movie_id")
                 .agg(F.count(F.lit(1)).alias("rating_count"), F.sum("rating").alias("_sum"))
                 .withColumn("avg_rating", F.col("_sum") / F.col("rating_count")))
    c = per_movie.agg(F.sum("_sum") / F.sum("rating_count")).scalar()
    v, avg = F.col("rating_count"), F.col("avg_rating")
    return per_movie.select("movie_id", "rating_count", "avg_rating",
                            ((v * avg + F.lit(m) * c) / (v + F.lit(m))).alias("weighted_rating"))


def rating_sample_per_movie(ratings: DataFrame, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of the rows with a movie id; every row
    is drawn independently, hence independently within every movie."""
    return bernoulli_sample(ratings.where(F.col("movie_id").isNotNull()),
                            fraction, seed).select(*RATING_COLUMNS)


def user_rating_gaps(ratings: DataFrame) -> DataFrame:
    """Seconds since the same user's previous rating, for every rating."""
    gaps = previous_time(ratings.select("user_id", "rated_at"), "user_id", "rated_at",
                         name="prev_rated_at")
    return gaps.select("user_id", "rated_at", "prev_rated_at",
                       (F.col("rated_at") - F.col("prev_rated_at")).alias("gap_seconds"))


def user_sessions(ratings: DataFrame, max_gap: int = 1800) -> DataFrame:
    """Sessions of each user, split at gaps of more than ``max_gap`` seconds."""
    rows = sessionize(ratings.select("user_id", "movie_id", "rated_at"), "user_id",
                      "rated_at", max_gap, name="session_start")
    return (rows.groupBy("user_id", "session_start")
            .agg(F.max("rated_at").alias("session_end"),
                 F.count(F.lit(1)).alias("rating_rows"),
                 F.countDistinct("movie_id").alias("distinct_movies"))
            .select("user_id", "session_start", "session_end", "rating_rows",
                    "distinct_movies"))


def sliding_trending_movies(ratings: DataFrame, days: int = 7, n: int = 10) -> DataFrame:
    """Top ``n`` movies by rows in every ``days``-day window starting at each
    UTC midnight.

    Rows are first counted per (day, movie). Each movie's daily counts then
    meet in one of as many tasks as the number of rows asks for. Only there
    are they fanned out to the ``days`` windows that contain the day, summed
    and ranked with a per-window limit.
    """
    parts = ratings.count() // ROWS_PER_TASK + 1
    daily = (ratings.where(F.col("movie_id").isNotNull() & F.col("rated_at").isNotNull())
             .groupBy(day_start(F.col("rated_at")).alias("_day"), "movie_id")
             .agg(F.count(F.lit(1)).alias("_n")).repartition(parts, "movie_id"))
    offsets = F.sequence(F.lit(0), F.lit(days - 1))
    windows = (daily.select("movie_id", "_n", F.explode(offsets).alias("_k"), "_day")
               .select("movie_id", "_n",
                       (F.col("_day") - F.col("_k") * SECONDS_PER_DAY)
                       .cast("bigint").alias("window_start")))
    counts = windows.groupBy("window_start", "movie_id").agg(
        F.sum("_n").alias("rating_rows"))
    ranked = top_k_per_group(counts, ["window_start"],
                             [F.col("rating_rows").desc(), F.col("movie_id").asc()], n)
    return ranked.select("window_start", "rank", "movie_id", "rating_rows")


def late_arrival_report(ratings: DataFrame, late_after: int = 7200) -> DataFrame:
    """Per UTC day of arrival: rows, rows arriving more than ``late_after``
    seconds after their event time, and the largest delay seen. This is the
    evidence for sizing a streaming watermark; rows without an event time
    count as rows but not as late."""
    received = F.col("received_at")
    arrival_day = F.date_format(epoch_date(F.unix_seconds(received)), "yyyy-MM-dd")
    return (ratings.select(
                arrival_day.alias("arrival_day"),
                arrived_later_than(received, F.col("rated_at"), late_after).alias("_late"),
                arrival_delay_seconds(received, F.col("rated_at")).alias("_delay"))
            .groupBy("arrival_day")
            .agg(F.count(F.lit(1)).alias("rating_rows"),
                 F.count_if(F.col("_late")).alias("late_rows"),
                 F.max("_delay").alias("max_delay_seconds")))


def user_rating_sequence(ratings: DataFrame) -> DataFrame:
    """Every ratings row with its position in the user's history: 1 for the
    first rating, by rated time (unknown times last), then movie id, rating
    and arrival time (nulls last). Null user ids form one group."""
    return sequence_numbers(
        ratings.select(*RATING_COLUMNS), "user_id", "rated_at",
        [F.col("movie_id").asc_nulls_last(), F.col("rating").asc_nulls_last(),
         F.col("received_at").asc_nulls_last()], name="rating_seq")


def rater_retention(ratings: DataFrame) -> DataFrame:
    """Of the raters who began in the same UTC month, how many rate in later months.

    Each user's months are gathered as a set, which a calendar bounds, so an
    account with very many ratings costs no more than any other.
    """
    date = epoch_date(F.col("rated_at"))
    months = (ratings.where("user_id IS NOT NULL AND rated_at IS NOT NULL")
              .groupBy("user_id").agg(F.collect_set(F.year(date) * 12 + F.month(date) - 1).alias("months")))
    active = (months.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
              .groupBy("first", (F.col("month") - F.col("first")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    # Everyone rates in their first month, so its users are the cohort.
    cohort = F.max("active_users").over(Window.partitionBy("first"))
    return active.select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("first_month"),
        "months_since", cohort.alias("cohort_users"), "active_users", (F.col("active_users") / cohort).alias("active_share"))
