"""Queries stay exact when one user and one movie each hold a third of all
rows (made-up tables built by the test)."""

import os
import shutil
import tempfile

import numpy as np
import pandas as pd
import pytest

from reelstat import queries
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def skewed_root():
    rng = np.random.default_rng(5)
    n = 30_000
    root = tempfile.mkdtemp(prefix="reelstat-skew-")
    user = rng.integers(2, 400, n)
    movie = rng.integers(2, 300, n)
    user[: n // 3] = 1
    movie[n // 3: 2 * n // 3] = 1
    rated = 1_600_000_000 + np.sort(rng.integers(0, 40 * 86400, n))
    rating = rng.integers(0, 7, n).astype("float")
    rating[rng.random(n) < 0.01] = np.nan
    ratings = pd.DataFrame({
        "user_id": user.astype("int64"), "movie_id": movie.astype("int64"),
        "rating": pd.array(rating, dtype="Int32"), "rated_at": rated.astype("int64"),
        "received_at": pd.to_datetime(rated + rng.integers(0, 20000, n), unit="s", utc=True)
        .astype("datetime64[us, UTC]")})
    ratings.to_parquet(os.path.join(root, "ratings.parquet"), index=False)
    movies = pd.DataFrame({"movie_id": np.arange(1, 300, dtype="int64"),
                           "title": [f"Movie {i} (1999)" for i in range(1, 300)],
                           "genres": ["Drama|Comedy"] * 299})
    movies.to_parquet(os.path.join(root, "movies.parquet"), index=False)
    small = f"{data_dir()}/sf0.001"
    for name in ("users", "baby_names", "landing_lines"):
        shutil.copy(os.path.join(small, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    return root


def test_top3_under_hot_keys(spark, skewed_root):
    rated = pd.read_parquet(os.path.join(skewed_root, "ratings.parquet"))[["user_id", "movie_id", "rating"]]
    rated = rated.sort_values(["user_id", "rating", "movie_id"], ascending=[True, False, True], na_position="last")
    rated["number"] = rated.groupby("user_id").cumcount() + 1
    # Every rated movie is in the catalogue, so no row vanishes.
    want = [(user, movie, f"Movie {movie} (1999)", None if pd.isna(rating) else rating, number)
            for user, movie, rating, number in rated[rated.number <= 3].itertuples(index=False)]
    assert_same_rows(queries.user_top3_movies(spark, skewed_root),
                     ["user_id", "movie_id", "title", "rating", "rating_number"], want)
