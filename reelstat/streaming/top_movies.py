"""Each rater's best movies, kept up to date while ratings stream in."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelstat.plans.catalogue import TOP_COLUMNS
from reelstat.streaming.jobs import finish, latest_versions, start, versioned_writer

TOP_SCHEMA = "user_id BIGINT, rating_number INT, movie_id BIGINT, rating INT"
# Nulls travel as flags, since pandas would turn integers next to them into floating point.
_USER, _PLACE = ["no_user", "user"], ["unrated", "rating", "no_movie", "movie"]
_HELD = [*_USER, *_PLACE]
# Groups of users that share one state. A checkpoint is bound to their number.
USER_GROUPS = 2048


def best_rows(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each user's first ``k`` rows: the highest rating first, then the lowest movie id, nulls last."""
    return rows.sort_values(_PLACE, ascending=[True, False, True, True], kind="stable").groupby(_USER, sort=False).head(k)


def user_top_movies_stream(ratings: DataFrame, sink_path: str, checkpoint: str, k: int = 3,
                           available_now: bool = True) -> StreamingQuery:
    """Keep each user's ``k`` best ratings as state, and write those of users who changed.

    The result is that of ranking all ratings at once, however they are split
    into batches: a rating of any age can still enter, and repeated rows each
    take a place. Tasks cut their rows to ``k`` per user before the shuffle, so
    a very active user doesn't burden one task. Many users share a state, since
    a call for each of them would take most of the time. Read it with
    :func:`current_top_movies`, also while the stream runs.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield best_rows(batch, k)

    def update(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = [pd.DataFrame(dict(zip(_HELD, state.get, strict=True))).assign(new=False)] if state.exists else []
        # Of equal rows, those held already come first, so repeats that change nothing aren't written.
        best = best_rows(pd.concat([*held, *(batch[_HELD].assign(new=True) for batch in batches)], ignore_index=True), k)
        if best["new"].any():
            state.update(tuple(best[name].tolist() for name in _HELD))
            users = best.groupby(_USER, sort=False)
            yield best.assign(number=users.cumcount() + 1)[users["new"].transform("any")][[*_USER, "number", *_PLACE]]

    kinds = "no_user BOOLEAN, user BIGINT, {}unrated BOOLEAN, rating INT, no_movie BOOLEAN, movie BIGINT"
    flagged = ratings.select(*[c for name, flag, value in (
        ("user_id", "no_user", "user"), ("rating", "unrated", "rating"), ("movie_id", "no_movie", "movie"))
        for c in (F.isnull(name).alias(flag), F.coalesce(name, F.lit(0)).alias(value))])
    group = F.pmod(F.hash(*_USER), F.lit(USER_GROUPS))
    top = flagged.mapInPandas(cut, flagged.schema).withColumn("users", group).groupBy("users").applyInPandasWithState(
        update, kinds.format("number INT, "), "no_user ARRAY<BOOLEAN>, user ARRAY<BIGINT>, unrated ARRAY<BOOLEAN>, rating ARRAY<INT>, no_movie ARRAY<BOOLEAN>, movie ARRAY<BIGINT>",
        "update", GroupStateTimeout.NoTimeout)
    value = lambda flag, name: F.when(~F.col(flag), F.col(name))
    rows = top.select(value("no_user", "user").alias("user_id"), F.col("number").alias("rating_number"),
                      value("no_movie", "movie").alias("movie_id"), value("unrated", "rating").alias("rating"))
    writer = (rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(versioned_writer(sink_path)))
    return finish(start(writer, available_now), available_now)


def current_top_movies(spark: SparkSession, sink_path: str, movies: DataFrame, snapshots: str | None = None) -> DataFrame:
    """The best movies that the stream has found so far, with their titles; unlisted movies leave a gap."""
    top = latest_versions(spark, sink_path, ["user_id", "rating_number"], TOP_SCHEMA, snapshots)
    return top.join(movies.select("movie_id", "title"), "movie_id").select(*TOP_COLUMNS)
