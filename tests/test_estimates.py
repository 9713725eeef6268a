"""Approximate queries stay within their stated error of the exact values;
sampling is repeatable; graph and similarity match direct computations."""

import math
import os
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from reelstat import queries
from reelstat.plans import activity
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def root():
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return f"{data_dir()}/{request.param}"


def test_approx_distinct_raters_within_error(spark, tables):
    root = tables
    approx = {r.movie_id: r.approx_raters for r in
              queries.approx_distinct_raters_per_movie(spark, root).collect()}
    exact = {r.movie_id: r.raters for r in
             queries.distinct_raters_per_movie(spark, root).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[m] - e) / e for m, e in exact.items() if e > 0]
    assert all(err <= 0.30 for err in errors)
    assert sum(err <= 0.12 for err in errors) >= 0.95 * len(errors)
    assert all(approx[m] > 0 for m, e in exact.items() if e > 0)


def test_approx_median_within_rank_error(spark, tables):
    root = tables
    ratings = spark.read.parquet(f"{root}/ratings.parquet").where(
        "movie_id IS NOT NULL AND rating IS NOT NULL").toPandas()
    approx = queries.approx_median_rating_per_movie(spark, root).toPandas()
    for row in approx.itertuples():
        values = ratings.loc[ratings.movie_id == row.movie_id, "rating"]
        n = len(values)
        assert row.rating_count == n
        assert (values < row.approx_median).sum() <= n / 2 + 0.01 * n
        assert (values <= row.approx_median).sum() >= n / 2 - 0.01 * n


def test_heavy_hitters_bounds(spark, tables):
    root = tables
    counts = spark.read.parquet(f"{root}/ratings.parquet").where("movie_id IS NOT NULL") \
        .groupBy("movie_id").count().toPandas()
    n = counts["count"].sum()
    got = queries.approx_heavy_hitter_movies(spark, root).toPandas()
    must = set(counts.loc[counts["count"] >= 0.01 * n, "movie_id"])
    never = set(counts.loc[counts["count"] < 0.005 * n, "movie_id"])
    assert must <= set(got.movie_id) and not (never & set(got.movie_id))
    exact = dict(zip(counts.movie_id, counts["count"]))
    assert all(abs(r.approx_rows - exact[r.movie_id]) <= 0.001 * n for r in got.itertuples())


def test_sample_is_repeatable_and_near_one_percent(spark, root):
    ratings = spark.read.parquet(f"{root}/ratings.parquet")
    a = activity.rating_sample_per_movie(ratings, 0.01, 7)
    b = activity.rating_sample_per_movie(ratings, 0.01, 7)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    n = ratings.where("movie_id IS NOT NULL").count()
    assert abs(a.count() - 0.01 * n) <= 6 * math.sqrt(0.0099 * n)
    assert a.exceptAll(ratings).count() == 0

def test_sample_does_not_depend_on_task_splits(spark, root, scratch):
    path = f"{scratch}/ratings"
    (spark.read.parquet(f"{root}/ratings.parquet").coalesce(1).write
     .option("parquet.block.size", 64 * 1024).parquet(path))
    whole = spark.read.parquet(path)
    whole_tasks = whole.rdd.getNumPartitions()
    a = sorted(map(repr, activity.rating_sample_per_movie(whole, 0.05, 3).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        split = spark.read.parquet(path)
        assert split.rdd.getNumPartitions() > whole_tasks
        b = activity.rating_sample_per_movie(split, 0.05, 3)
        assert sorted(map(repr, b.collect())) == a
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    frame = spark.createDataFrame(whole.limit(1000).collect(), whole.schema)
    with pytest.raises(AnalysisException):  # rows without a place in a file
        activity.rating_sample_per_movie(frame, 1.0, 7)


def test_sample_is_the_same_in_another_folder(spark, root, scratch):
    samples = []
    for folder in ("a", "b"):
        os.makedirs(f"{scratch}/{folder}")
        shutil.copy(f"{root}/ratings.parquet", f"{scratch}/{folder}/ratings.parquet")
        rows = activity.rating_sample_per_movie(spark.read.parquet(f"{scratch}/{folder}"), 0.01, 7).collect()
        samples.append(sorted(map(repr, rows)))
    assert samples[0] == samples[1]
