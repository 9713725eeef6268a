"""The bias model against a direct solution of its equations. All ratings are made up for these tests."""

import numpy as np
import pytest

from reelstat.plans.bias_model import bias_model_errors


def _errors(rows, split, penalty):
    rows = np.array(rows)
    train, test = rows[rows[:, 3] < split], rows[rows[:, 3] >= split]
    users, movies = (list(np.unique(train[:, i])) for i in (0, 1))
    place = lambda r: [i for i in ([users.index(r[0])] if r[0] in users else []) + ([len(users) + movies.index(r[1])] if r[1] in movies else [])]
    x = np.zeros((len(train), len(users) + len(movies)))
    for i, r in enumerate(train):
        x[i, place(r)] = 1
    mean = train[:, 2].mean()
    bias = np.linalg.solve(x.T @ x + penalty * np.eye(x.shape[1]), x.T @ (train[:, 2] - mean))
    rmse = lambda part: np.sqrt(np.mean([(r[2] - mean - bias[place(r)].sum()) ** 2 for r in part]))
    means = {m: train[train[:, 1] == m][:, 2].mean() for m in movies}
    return len(train), len(test), rmse(train), rmse(test), np.sqrt(np.mean([(r[2] - means.get(r[1], mean)) ** 2 for r in test]))


def test_errors_are_those_of_the_exact_minimum(spark):
    rng = np.random.default_rng(3)
    rows = [(int(u), int(m), int(r), int(t)) for u, m, r, t in zip(
        rng.zipf(1.5, 900) % 40, rng.zipf(1.3, 900) % 60, rng.integers(1, 6, 900), rng.integers(0, 100, 900), strict=True)]
    rows += rows[:50]
    frame = spark.createDataFrame([*rows, (1, 1, 9, 5), (None, 1, 3, 5), (1, 1, None, 5), (1, 1, 3, None)],
                                  "user_id long, movie_id long, rating int, rated_at long")
    assert tuple(bias_model_errors(frame, 70).first()) == pytest.approx(_errors(rows, 70, 10), rel=1e-6)
    assert tuple(bias_model_errors(frame, 1000).first())[3:] == (None, None)
    assert tuple(bias_model_errors(frame, 0).first()) == (0, 950, None, None, None)
