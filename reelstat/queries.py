"""Every query of the library as a function of ``(spark, root)``.

``root`` is a folder holding one Parquet dataset per table
(``movies.parquet``, ``ratings.parquet``, ``users.parquet``,
``baby_names.parquet``, ``landing_lines.parquet``). Each function returns a
lazy DataFrame with the query's result; queries that write datasets do so
under a fresh folder of the shared root (``spark.checkpoint.dir``) and return
what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators.quality import null_check
from reelstat.pipelines import datasets, jobs
from reelstat.pipelines.compare import compare_runs
from reelstat.pipelines.incremental import (
    LOADED_RATINGS_COLUMNS, MovieStatsTable, RatingFileLoader,
)
from reelstat.pipelines.monthly import MonthlyRatings
from reelstat.pipelines.release import publish_anonymous_ratings
from reelstat.pipelines.warehouse import RatingWarehouse
from reelstat.plans import (
    activity, bias_model, catalogue, checks, films, genres, known_history, people,
)
from reelstat.session import work_dir
from reelstat.sources import landing
from reelstat.sources.files import read_parquet
from reelstat.sources.tables import Tables
from reelstat.streaming.jobs import (
    HOURLY_SCHEMA, MOVIE_STATS_SCHEMA, hourly_counts_stream, ingest_rating_lines,
    latest_versions, movie_stats_stream, publish_hours,
)
from reelstat.streaming.sources import stream_table
from reelstat.streaming.top_movies import current_top_movies, user_top_movies_stream


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# Catalogue and per-movie statistics -------------------------------------

def movie_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Every catalogue row with min, max and mean rating; unrated movies keep nulls."""
    t = _t(spark, root)
    return catalogue.movie_rating_stats(t.movies, t.ratings)


def movie_rating_stats_sql(spark: SparkSession, root: str) -> DataFrame:
    """The per-movie statistics computed through Spark SQL."""
    t = _t(spark, root)
    return catalogue.movie_rating_stats_sql(spark, t.movies, t.ratings)


def movie_stats_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five statistics rows in movie id, title, genres order."""
    t = _t(spark, root)
    return catalogue.movie_stats_preview(t.movies, t.ratings, 5)


def user_top3_movies(spark: SparkSession, root: str) -> DataFrame:
    """Each rater's three best-rated movies with titles, ranked before the lookup."""
    t = _t(spark, root)
    return catalogue.user_top_movies(t.movies, t.ratings, 3)


def user_top_movies_sql(spark: SparkSession, root: str) -> DataFrame:
    """Each rater's top 3 computed through Spark SQL."""
    t = _t(spark, root)
    return catalogue.user_top_movies_sql(spark, t.movies, t.ratings)


def user_top_k_movies(spark: SparkSession, root: str) -> DataFrame:
    """Each rater's ten best-rated movies with titles."""
    t = _t(spark, root)
    return catalogue.user_top_movies(t.movies, t.ratings, 10)


def movies_never_rated(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue ids without any non-null rating."""
    t = _t(spark, root)
    return catalogue.movies_never_rated(t.movies, t.ratings)


def duplicate_movie_ids(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue ids listed more than once, with listings and distinct titles."""
    return catalogue.duplicate_movie_ids(_t(spark, root).movies)


def drop_null_key_movies(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue without rows whose movie id is null."""
    return catalogue.drop_null_key_movies(_t(spark, root).movies)


def movie_title_year(spark: SparkSession, root: str) -> DataFrame:
    """Each catalogue row with its bare title and release year."""
    return catalogue.movie_title_year(_t(spark, root).movies)


def movie_genres_exploded(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct (movie, normalised genre)."""
    return catalogue.movie_genres_exploded(_t(spark, root).movies)


def genre_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Ratings count, mean and rated movies per genre."""
    t = _t(spark, root)
    return genres.genre_rating_stats(t.ratings, t.movies)


def genre_year_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Rating counts by genre and release year, per genre and in total."""
    t = _t(spark, root)
    return genres.genre_year_rollup(t.ratings, t.movies)


# Checks of the fact table -----------------------------------------------

def ratings_of_unknown_movies(spark: SparkSession, root: str) -> DataFrame:
    """Ratings rows whose movie is missing from the catalogue."""
    t = _t(spark, root)
    return checks.ratings_of_unknown_movies(t.ratings, t.movies)


def ratings_of_unregistered_users(spark: SparkSession, root: str) -> DataFrame:
    """Ratings rows whose rater is missing from the register."""
    t = _t(spark, root)
    return checks.ratings_of_unregistered_users(t.ratings, t.users)


def exact_duplicate_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ratings rows delivered more than once, with their number of copies."""
    return checks.exact_duplicate_ratings(_t(spark, root).ratings)


def latest_rating_per_pair(spark: SparkSession, root: str) -> DataFrame:
    """The latest rating row of every (user, movie)."""
    return checks.latest_rating_per_pair(_t(spark, root).ratings)


def movie_rating_stats_latest(spark: SparkSession, root: str) -> DataFrame:
    """Per-movie statistics over each user's latest valid rating."""
    return checks.movie_rating_stats_latest(_t(spark, root).ratings)


def null_check_movie_id(spark: SparkSession, root: str) -> DataFrame:
    """Null movie ids in the catalogue and whether the check passes."""
    return null_check(_t(spark, root).movies, "movie_id")


def null_nan_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null and NaN counts for every column of movies, users and ratings."""
    t = _t(spark, root)
    return checks.table_null_profiles(
        {"movies": t.movies, "users": t.users, "ratings": t.ratings})


def input_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every input table."""
    t = _t(spark, root)
    names = ["movies", "ratings", "users", "baby_names", "landing_lines"]
    return checks.input_row_counts({n: t.read(n) for n in names})


# Activity reports --------------------------------------------------------

def window_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Every ratings row with its movie's min, max and mean rating."""
    return activity.window_rating_stats(_t(spark, root).ratings)


def first_rating_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Each rater's first rating row."""
    return activity.first_rating_per_user(_t(spark, root).ratings)


def rating_histogram_per_movie(spark: SparkSession, root: str) -> DataFrame:
    """Per movie, rows per star value plus invalid and missing scores."""
    return activity.rating_histogram_per_movie(_t(spark, root).ratings)


def monthly_rating_activity(spark: SparkSession, root: str) -> DataFrame:
    """Rows, active raters, rated movies and mean score per UTC month."""
    return activity.monthly_rating_activity(_t(spark, root).ratings)


def user_activity_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per rater: rows, distinct movies, mean score, first and last time."""
    return activity.user_activity_stats(_t(spark, root).ratings)


def rating_stats_by_gender_age(spark: SparkSession, root: str) -> DataFrame:
    """Rating volume and mean by gender and ten-year age band."""
    t = _t(spark, root)
    return activity.rating_stats_by_gender_age(t.ratings, t.users)


def zip_prefix_activity(spark: SparkSession, root: str) -> DataFrame:
    """Registered raters and their rating rows per three-digit postal area."""
    t = _t(spark, root)
    return activity.zip_prefix_activity(t.users, t.ratings)


def top_movies_min_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The twenty best-rated movies among those with at least fifty ratings."""
    return activity.top_movies_min_ratings(_t(spark, root).ratings, 50, 20)


def most_rated_movies(spark: SparkSession, root: str) -> DataFrame:
    """The ten movies with the most rating rows."""
    return activity.most_rated_movies(_t(spark, root).ratings, 10)


def distinct_raters_per_movie(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of different raters per movie."""
    return activity.distinct_raters_per_movie(_t(spark, root).ratings)


def approx_distinct_raters_per_movie(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of different raters per movie."""
    return activity.approx_distinct_raters_per_movie(_t(spark, root).ratings)


def exact_median_rating_per_movie(spark: SparkSession, root: str) -> DataFrame:
    """Lower median rating per movie."""
    return activity.exact_median_rating_per_movie(_t(spark, root).ratings)


def approx_median_rating_per_movie(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based median rating per movie with the exact count."""
    return activity.approx_median_rating_per_movie(_t(spark, root).ratings)


def approx_heavy_hitter_movies(spark: SparkSession, root: str) -> DataFrame:
    """Movies holding at least one percent of all rating rows."""
    return activity.heavy_hitter_movies(_t(spark, root).ratings, 0.01)


def bayesian_average_rating(spark: SparkSession, root: str) -> DataFrame:
    """Per-movie mean shrunk toward the overall mean (prior weight 50)."""
    return activity.bayesian_average_rating(_t(spark, root).ratings, 50)


def rating_sample_per_movie(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable one-percent Bernoulli sample of the rows with a movie id."""
    return activity.rating_sample_per_movie(_t(spark, root).ratings, 0.01, 42)


def user_rating_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Seconds since the same user's previous rating, for every rating."""
    return activity.user_rating_gaps(_t(spark, root).ratings)


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each user's sessions, split at gaps of more than thirty minutes."""
    return activity.user_sessions(_t(spark, root).ratings, 1800)


def sliding_trending_movies(spark: SparkSession, root: str) -> DataFrame:
    """Top ten movies in every seven-day window sliding by one day."""
    return activity.sliding_trending_movies(_t(spark, root).ratings, 7, 10)


# Users and names -----------------------------------------------------------

def clean_users(spark: SparkSession, root: str) -> DataFrame:
    """One standardised register row per user."""
    return people.clean_users(_t(spark, root).users)


def dedup_users(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct register row once."""
    return people.dedup_users(_t(spark, root).users)


def name_counts_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Registrations and distinct names per normalised country."""
    return people.name_counts_per_country(_t(spark, root).baby_names)


def top_names_per_country(spark: SparkSession, root: str) -> DataFrame:
    """The ten most registered normalised names per country."""
    return people.top_names_per_country(_t(spark, root).baby_names, 10)


def name_first_registration(spark: SparkSession, root: str) -> DataFrame:
    """Registrations and first and last registration per normalised name."""
    return people.name_first_registration(_t(spark, root).baby_names)


# Landed text ---------------------------------------------------------------

def parse_rating_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed ratings lines as typed rows."""
    return (landing.parse_rating_lines(_t(spark, root).landing_lines)
            .select("line_id", "user_id", "movie_id", "rating", "rated_at"))


def parse_movie_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed catalogue lines as typed rows."""
    return (landing.parse_movie_lines(_t(spark, root).landing_lines)
            .select("line_id", "movie_id", "title", "genres"))


def parse_user_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed register lines as typed rows, zip codes as text."""
    return (landing.parse_user_lines(_t(spark, root).landing_lines)
            .select("line_id", "user_id", "gender", "age", "occupation", "zip_code"))


def parse_name_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed name-file lines as typed, trimmed rows."""
    return landing.parse_name_csv_lines(_t(spark, root).landing_lines)


# Reading and publishing datasets ---------------------------------------------
# These write under a fresh folder of the shared root and return what they
# read back.

def _work(spark: SparkSession, name: str) -> str:
    return work_dir(spark, name)


def read_csv_inferred(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue written as CSV and read back with inferred types."""
    return datasets.csv_with_inferred_types(
        spark, _t(spark, root).movies, f"{_work(spark, 'csv_inferred')}/movies_csv")


def read_parquet_with_schema(spark: SparkSession, root: str) -> DataFrame:
    """The ratings read with a schema that selects and reorders columns."""
    return read_parquet(spark, _t(spark, root).path("ratings"),
                        "movie_id BIGINT, user_id BIGINT, rating INT")


def read_orc_with_schema(spark: SparkSession, root: str) -> DataFrame:
    """The register stored as ORC and read back with a selecting schema."""
    return datasets.orc_with_schema(spark, _t(spark, root).users,
                                    f"{_work(spark, 'orc_users')}/users_orc")


def csv_single_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue exported as one headerless CSV file and read back."""
    return datasets.csv_round_trip(spark, _t(spark, root).movies,
                                   f"{_work(spark, 'csv_round_trip')}/movies_csv")


def write_ratings_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Ratings written partitioned by year and month, read back."""
    return datasets.write_ratings_by_month(
        spark, _t(spark, root).ratings, f"{_work(spark, 'ratings_by_month')}/ratings")


def partition_pruned_month_read(spark: SparkSession, root: str) -> DataFrame:
    """July 2023 read from the partitioned ratings, other months pruned."""
    path = f"{_work(spark, 'ratings_by_month')}/ratings"
    datasets.write_ratings_by_month(spark, _t(spark, root).ratings, path)
    return datasets.read_rating_month(spark, path, 2023, "07")


def write_save_modes(spark: SparkSession, root: str) -> DataFrame:
    """Row counts after writing the catalogue in each save mode in turn."""
    return datasets.save_mode_steps(spark, _t(spark, root).movies,
                                    f"{_work(spark, 'save_modes')}/movies")


def write_by_format_router(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue sent through the format router once per request."""
    return datasets.route_by_format(spark, _t(spark, root).movies, "ori_movies",
                                    _work(spark, "format_router"))


def quarantine_invalid_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Invalid ratings rows with their reason, after writing both tables."""
    t = _t(spark, root)
    return datasets.write_classified_ratings(
        spark, t.ratings, t.movies, f"{_work(spark, 'classified')}/ratings")[1]


# Whole jobs -------------------------------------------------------------------

def ratings_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole ratings job; one row per published dataset."""
    return jobs.ratings_job(spark, root, _work(spark, "ratings_job"))


def text_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    """The ratings job over landed text; one row per published dataset."""
    return jobs.text_ratings_job(spark, _t(spark, root).landing_lines,
                                 _work(spark, "text_ratings_job"))


def names_job(spark: SparkSession, root: str) -> DataFrame:
    """The names job: the number of name rows in the landed name files."""
    return jobs.names_job(spark, _t(spark, root).landing_lines)


def run_job_by_name(spark: SparkSession, root: str) -> DataFrame:
    """The ratings and names jobs run by name; their result rows."""
    config = {"tables_root": root, "output_root": _work(spark, "run_job_by_name"),
              "header": "True"}
    return jobs.run_job(spark, " Ratings ", config).unionByName(
        jobs.run_job(spark, "NAMES", config))


class JobInterrupted(RuntimeError):
    """Raised by a progress hook to stop a job part-way."""


def ratings_job_rerun_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Stop the ratings job after three of its seven datasets, then run it
    again over the same output root."""
    out = _work(spark, "ratings_job_rerun")
    written = []

    def stop_after_three(name: str, fmt: str, path: str) -> None:
        written.append((name, fmt))
        if len(written) == 3:
            raise JobInterrupted(f"stopped after {written}")

    try:
        jobs.ratings_job(spark, root, out, progress=stop_after_three, one_by_one=True)
    except JobInterrupted:
        pass
    return jobs.ratings_job(spark, root, out)


def load_rating_batches_once(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed ratings files; the first attempt stops after writing
    the batch's rows but before recording its files, as a crash would, the
    restarted load redoes that batch, and a further load finds nothing new."""
    lines = _t(spark, root).landing_lines
    loader = RatingFileLoader(spark, _work(spark, "rating_batches"))

    def crash_once(stage: str, state={"crashed": False}) -> None:
        if stage == "data_written" and not state["crashed"]:
            state["crashed"] = True
            raise JobInterrupted("stopped before recording the batch")

    try:
        loader.load_all(lines, hook=crash_once)
    except JobInterrupted:
        pass
    loader.load_all(lines)
    loader.load_all(lines)
    return loader.table().select(*LOADED_RATINGS_COLUMNS)


def stats_incremental_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of the ratings received before 2024, then the rest merged
    in as one increment, merged twice to show the second merge is a no-op."""
    ratings = _t(spark, root).ratings
    cutoff = F.timestamp_seconds(F.lit(1704067200))
    table = MovieStatsTable(spark, _work(spark, "movie_stats_table"))
    table.merge(ratings.where(F.col("received_at") < cutoff), "received_before_2024")
    table.merge(ratings.where(F.col("received_at") >= cutoff), "received_from_2024")
    table.merge(ratings.where(F.col("received_at") >= cutoff), "received_from_2024")
    return table.table()


# Streaming --------------------------------------------------------------------

def streaming_landing_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Landed ratings lines streamed into a typed table, run twice to show the resume."""
    out = _work(spark, "landing_ingest")
    for _ in range(2):  # the second run resumes from the checkpoint
        ingest_rating_lines(stream_table(spark, root, "landing_lines"),
                            f"{out}/ratings", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/ratings").select(
        "line_id", "file_name", "line_no", "user_id", "movie_id", "rating", "rated_at")


def streaming_movie_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-movie statistics kept by a stream over the ratings, late rows ignored."""
    out = _work(spark, "stream_movie_stats")
    for _ in range(2):
        movie_stats_stream(stream_table(spark, root, "ratings"), f"{out}/stats",
                           f"{out}/checkpoint")
    return latest_versions(spark, f"{out}/stats", ["movie_id"], MOVIE_STATS_SCHEMA)


def streaming_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and mean score per UTC event hour from the ratings stream, late rows dropped."""
    out = _work(spark, "stream_hourly")
    for _ in range(2):
        hourly_counts_stream(stream_table(spark, root, "ratings"), f"{out}/hourly",
                             f"{out}/checkpoint")
    publish_hours(spark, f"{out}/hourly", f"{out}/published")
    return spark.read.schema(HOURLY_SCHEMA).parquet(f"{out}/published")


# Similarity and graph ---------------------------------------------------------


# Models -------------------------------------------------------------------------


def rating_stats_per_movie(spark: SparkSession, root: str) -> DataFrame:
    """Min, max and mean rating per rated movie, without the catalogue."""
    return catalogue.rating_stats_per_movie(_t(spark, root).ratings)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, late rows and largest delay per UTC arrival day."""
    return activity.late_arrival_report(_t(spark, root).ratings, 7200)


def user_rating_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Every rating with its position in the user's history."""
    return activity.user_rating_sequence(_t(spark, root).ratings)


def rater_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per month in which raters began, how many of them rate in each later month."""
    return activity.rater_retention(_t(spark, root).ratings)


def film_stats_across_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each catalogue id with its film and the rating statistics of all the film's ids."""
    t = _t(spark, root)
    return films.film_stats_across_ids(t.movies, t.ratings)


def movie_rating_stats_order(spark: SparkSession, root: str) -> DataFrame:
    """The ratings job's two results with the place of each row."""
    t = _t(spark, root)
    return catalogue.numbered_results(t.movies, t.ratings)


def rating_model_rmse_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the exactly solved bias model on the ratings it learnt from and on later ones."""
    return bias_model.bias_model_errors(_t(spark, root).ratings)


# Landed files and stored datasets over time --------------------------------------

def catalogue_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each movie that the landed catalogue files state, written as a table."""
    path = f"{_work(spark, 'catalogue')}/history"
    films.catalogue_history(_t(spark, root).landing_lines).write.parquet(path)
    return spark.read.parquet(path)


def landing_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file its landings, gaps and damaged lines; those are set aside in a table."""
    audited = landing.audited_lines(_t(spark, root).landing_lines)
    audited.where("damaged").select("line_id", "file_name", "line_no", "kind", "line").write.parquet(
        f"{_work(spark, 'landing_audit')}/damaged_lines")
    return landing.landing_file_audit(audited)


def backfill_changed_months(spark: SparkSession, root: str) -> DataFrame:
    """Ratings stored by month until the end of 2023, and what the delivery of all later arrivals changed."""
    ratings = _t(spark, root).ratings
    late = F.col("received_at") >= F.timestamp_seconds(F.lit(1704067200))
    stored = MonthlyRatings(spark, _work(spark, "monthly_ratings"))
    stored.store(ratings.where(~late))
    for _ in range(2):  # delivered twice, added once
        stored.add(ratings.where(late), "received from 2024")
    return stored.months()


def streaming_user_top3(spark: SparkSession, root: str) -> DataFrame:
    """Each rater's three best movies, kept by a stream over the ratings that is stopped and resumed."""
    out = _work(spark, "stream_top3")
    for _ in range(2):
        user_top_movies_stream(stream_table(spark, root, "ratings"), f"{out}/top", f"{out}/checkpoint")
    return current_top_movies(spark, f"{out}/top", _t(spark, root).movies)


def compare_job_runs(spark: SparkSession, root: str) -> DataFrame:
    """What the ratings job publishes differently with the ratings received from 2024 on."""
    t, out = _t(spark, root), _work(spark, "compared_runs")
    before = t.ratings.where(F.col("received_at") < F.timestamp_seconds(F.lit(1704067200)))
    jobs.publish_ratings_datasets(spark, t.movies, before, t.users, f"{out}/earlier")
    jobs.publish_ratings_datasets(spark, t.movies, t.ratings, t.users, f"{out}/later")
    return compare_runs(spark, f"{out}/earlier", f"{out}/later", f"{out}/differences")


def ratings_with_known_history(spark: SparkSession, root: str) -> DataFrame:
    """Every valid rating with what was known of its user and movie when it was made."""
    return known_history.ratings_with_known_history(_t(spark, root).ratings)


def rating_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The ratings as a fact table with its dimensions, and rating volumes read from them."""
    t = _t(spark, root)
    warehouse = RatingWarehouse(spark, _work(spark, "warehouse"))
    warehouse.load(t.movies, t.ratings, t.users)
    return warehouse.volume_report()


def anonymous_ratings_release(spark: SparkSession, root: str) -> DataFrame:
    """The groups of users published with their ratings, each of at least five users."""
    t = _t(spark, root)
    return publish_anonymous_ratings(spark, t.users, t.ratings, _work(spark, "release"))
