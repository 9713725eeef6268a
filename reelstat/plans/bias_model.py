"""The regularised bias model solved to its exact minimum."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.plans.models import TRAIN_BEFORE, movie_mean_baseline, valid_ratings
from reelstat.session import shared_root

log = logging.getLogger(__name__)


class ExactBiasModel:
    """mean + b(user) + c(movie) with the least squared error plus ``penalty`` times all squared biases.

    The users' biases follow from the movies', so only the movies' remain to be
    solved for. That system is positive definite; conjugate gradients, scaled
    by each movie's number of ratings, solve it in a few dozen steps whatever
    the data size. A step is two joins and two grouped sums over the distinct
    (user, movie) pairs, and only three sums reach the caller. It ends when the
    scaled residual is ``tolerance`` of what it was at the start.
    """

    def __init__(self, penalty: float = 10.0, tolerance: float = 1e-7, most_steps: int = 500):
        self.penalty = penalty
        self.tolerance = tolerance
        self.most_steps = most_steps

    def fit(self, train: DataFrame) -> "ExactBiasModel":
        shared_root(train.sparkSession)
        self.mean = train.agg(F.avg("rating")).first()[0]
        above = F.col("rating") - F.lit(self.mean).cast("double")
        pairs = train.groupBy("user_id", "movie_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum(above).alias("above")).checkpoint()
        sums = lambda key: pairs.groupBy(key).agg(
            (F.sum("n") + self.penalty).alias("weight"), F.sum("above").alias("above"))
        users = sums("user_id").checkpoint()

        def through_users(of_users: DataFrame) -> DataFrame:
            """What each movie gets back of its users' value: the sum of n * value / weight."""
            shares = of_users.join(users.select("user_id", "weight"), "user_id").select(
                "user_id", (F.col("value") / F.col("weight")).alias("share"))
            return pairs.join(shares, "user_id").groupBy("movie_id").agg(F.sum(F.col("n") * F.col("share")).alias("back"))

        rest = F.col("above") - F.col("back")
        state = (sums("movie_id").join(through_users(users.select("user_id", F.col("above").alias("value"))), "movie_id")
                 .select("movie_id", "weight", F.lit(0.0).alias("bias"), rest.alias("rest"), (rest / F.col("weight")).alias("step")))
        size = first = None
        for steps in range(self.most_steps):
            state = state.checkpoint()
            of_users = pairs.join(state.select("movie_id", "step"), "movie_id").groupBy("user_id").agg(
                F.sum(F.col("n") * F.col("step")).alias("value"))
            state = state.join(through_users(of_users), "movie_id").select(
                "*", (F.col("weight") * F.col("step") - F.col("back")).alias("image")).drop("back").checkpoint()
            total = lambda a, b: F.sum(F.col(a) * F.col(b) / F.col("weight"))
            old, cross, new, curve = state.agg(total("rest", "rest"), total("rest", "image"), total("image", "image"),
                                               F.sum(F.col("step") * F.col("image"))).first()
            first = old if first is None else first
            if not old or old <= self.tolerance ** 2 * first:
                break
            size = old / curve
            turn = max(old - 2 * size * cross + size * size * new, 0.0) / old
            rest = F.col("rest") - size * F.col("image")
            state = state.select("movie_id", "weight", (F.col("bias") + size * F.col("step")).alias("bias"), rest.alias("rest"),
                                 (rest / F.col("weight") + turn * F.col("step")).alias("step"))
        else:
            raise RuntimeError(f"the bias model did not converge in {self.most_steps} steps")
        log.info("bias model solved in %d steps", steps)
        self.movie_bias = state.select("movie_id", "bias")
        taken = pairs.join(self.movie_bias, "movie_id").groupBy("user_id").agg(F.sum(F.col("n") * F.col("bias")).alias("taken"))
        self.user_bias = users.join(taken, "user_id").select(
            "user_id", ((F.col("above") - F.col("taken")) / F.col("weight")).alias("bias"))
        return self

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``prediction``; users and movies without training rows have no bias."""
        users, movies = (t.withColumnRenamed("bias", f"_{i}") for i, t in enumerate((self.user_bias, self.movie_bias)))
        return rows.join(movies, "movie_id", "left").join(users, "user_id", "left").withColumn(
            "prediction", F.lit(self.mean).cast("double") + F.coalesce("_0", F.lit(0.0)) + F.coalesce("_1", F.lit(0.0))).drop("_0", "_1")


def bias_model_errors(ratings: DataFrame, train_before: int = TRAIN_BEFORE, model: ExactBiasModel | None = None) -> DataFrame:
    """Fit to ratings before ``train_before`` and measure the errors on them and on later ones.

    One row: training_rows, test_rows, training_rmse, rmse (on the later ones)
    and baseline_rmse, that of each movie's mean. Errors without rows to
    measure or to learn from are null.
    """
    shared_root(ratings.sparkSession)
    rows = (valid_ratings(ratings).where("rated_at IS NOT NULL")
            .select("user_id", "movie_id", "rating", (F.col("rated_at") < train_before).alias("train")).checkpoint())
    train = rows.where("train")
    scored = movie_mean_baseline(train, (model or ExactBiasModel()).fit(train).predict(rows))
    error = lambda name, where: F.sqrt(F.avg(F.when(where, F.pow(F.col(name) - F.col("rating"), F.lit(2)))))
    return scored.agg(
        F.count_if("train").alias("training_rows"), F.count_if(~F.col("train")).alias("test_rows"),
        error("prediction", F.col("train")).alias("training_rmse"), error("prediction", ~F.col("train")).alias("rmse"),
        error("baseline", ~F.col("train")).alias("baseline_rmse"))
