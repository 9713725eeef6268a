"""Features of ratings that hold only what was known when they were made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.operators.history import with_totals_before
from reelstat.plans.models import valid_ratings


def ratings_with_known_history(ratings: DataFrame) -> DataFrame:
    """Every valid rating with the earlier ratings of its user and of its movie.

    A rating becomes known when it has been both made and received. Counted
    are the ratings known before the second in which this one was made, so
    that a predictor trained on the result learns nothing from the future. A
    user or movie without any has 0 ratings and a null mean.
    """
    rows = valid_ratings(ratings).where("rated_at IS NOT NULL").select(
        "user_id", "movie_id", "rated_at", "rating", F.greatest("rated_at", F.unix_seconds("received_at")).alias("known_at"))
    for key, name in (("user_id", "user"), ("movie_id", "movie")):
        rows = with_totals_before(rows, key, "rated_at", "known_at", "rating", f"{name}_ratings", f"{name}_total")
    average = lambda name: F.try_divide(f"{name}_total", f"{name}_ratings").alias(f"{name}_avg")
    return rows.select("user_id", "movie_id", "rated_at", "rating", "user_ratings", average("user"), "movie_ratings", average("movie"))
