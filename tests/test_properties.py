"""Properties: results do not depend on partitioning, and strict integer
parsing agrees with a plain Python reading of the rule."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from reelstat.functions.parsing import strict_integer
from reelstat.plans import catalogue
from tests.conftest import data_dir

INT64 = (-(2 ** 63), 2 ** 63 - 1)
INT32 = (-(2 ** 31), 2 ** 31 - 1)


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_results_do_not_depend_on_partitioning(spark):
    root = f"{data_dir()}/odd"
    movies = spark.read.parquet(f"{root}/movies.parquet")
    ratings = spark.read.parquet(f"{root}/ratings.parquet")
    shuffled = ratings.repartition(13, "rated_at")
    one = ratings.coalesce(1)
    for fn in (catalogue.movie_rating_stats,
               lambda m, r: catalogue.user_top_movies(m, r, 3)):
        expected = _rows(fn(movies, ratings))
        assert _rows(fn(movies, shuffled)) == expected
        assert _rows(fn(movies.repartition(5), one)) == expected


def _expected(text, bounds):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if bounds[0] <= value <= bounds[1] else None


FIELD = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+- x\r\t٣", max_size=6),
    st.integers(min_value=-(2 ** 64), max_value=2 ** 64).map(str),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(FIELD, min_size=1, max_size=60))
def test_strict_integer_matches_the_rule(spark, fields):
    df = spark.createDataFrame([(i, f) for i, f in enumerate(fields)], "i INT, s STRING")
    from pyspark.sql import functions as F
    got = {r.i: (r.b, r.n) for r in df.select(
        "i", strict_integer(F.col("s"), "bigint").alias("b"),
        strict_integer(F.col("s"), "int").alias("n")).collect()}
    for i, f in enumerate(fields):
        assert got[i] == (_expected(f, INT64), _expected(f, INT32)), f
