"""Landed-text parsing and dataset round trips on hand-made inputs."""

import os

import pytest
from pyspark.errors import AnalysisException

from reelstat.pipelines import datasets
from reelstat.sinks.writers import normalize_format, normalize_mode, write_by_format
from reelstat.sources import landing

LINES = "line_id BIGINT, file_name STRING, line_no INT, line STRING"


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINES)


def test_rating_lines_parse_by_position(spark):
    # Made-up landed lines, including malformed ones on purpose.
    lines = _lines(spark, [
        (1, "ratings_1.dat", 1, "1::10::5::978300760"),
        (2, "ratings_1.dat", 2, "2::11::4"),                      # short
        (3, "ratings_1.dat", 3, "3::12::3::978300761::extra"),    # extra field
        (4, "ratings_1.dat", 4, "x4::13::2::978300762"),          # non-numeric id
        (5, "ratings_1.dat", 5, " 5::14::1::978300763"),          # padded id
        (6, "ratings_1.dat", 6, "6::15::4::978300764\r"),         # carriage return
        (7, "ratings_1.dat", 7, ""),                              # empty line
        (8, "ratings_1.dat", 8, "7::16::99999999999::1"),         # rating out of int range
        (9, "movies_1.dat", 1, "1::Heat (1995)::Action"),
    ])
    got = {r.line_id: (r.user_id, r.movie_id, r.rating, r.rated_at)
           for r in landing.parse_rating_lines(lines).collect()}
    assert got == {1: (1, 10, 5, 978300760), 2: (2, 11, 4, None),
                   3: (3, 12, 3, 978300761), 4: (None, 13, 2, 978300762),
                   5: (None, 14, 1, 978300763), 6: (6, 15, 4, 978300764),
                   8: (7, 16, None, 1)}


def test_movie_and_user_lines_keep_text(spark):
    lines = _lines(spark, [
        (1, "movies_1.dat", 1, 'Title::"Quoted" \\ (2001)::Drama|'),
        (2, "movies_1.dat", 2, "2::Part::One (1999)::Comedy"),
        (3, "users_1.dat", 1, "7::F::25::3::01234-5678"),
        (4, "users_1.dat", 2, "8::::::"),
    ])
    movies = {r.line_id: (r.movie_id, r.title, r.genres)
              for r in landing.parse_movie_lines(lines).collect()}
    assert movies == {1: (None, '"Quoted" \\ (2001)', "Drama|"), 2: (2, "Part", "One (1999)")}
    users = {r.line_id: tuple(r)[3:] for r in landing.parse_user_lines(lines).collect()}
    assert users == {3: (7, "F", 25, 3, "01234-5678"), 4: (8, None, None, None, None)}


def test_name_lines_skip_header_and_trim(spark):
    # Made-up name file with the padding style of the landed files.
    lines = _lines(spark, [
        (1, "names_1.csv", 1, "ID, Name, Country, Timestamp"),
        (2, "names_1.csv", 2, "1, Anna, India, 1600000000"),
        (3, "names_1.csv", 3, ""),
        (4, "names_1.csv", 4, "2,  José , INDIA , 1600000001 "),
    ])
    got = [tuple(r) for r in landing.parse_name_csv_lines(lines).orderBy("line_id").collect()]
    assert got == [(2, 1, "Anna", "India", 1600000000), (4, 2, "José", "INDIA", 1600000001)]


def test_csv_round_trip_is_lossless(spark, scratch):
    rows = [(1, None, "a"), (2, "", "b"), (3, " lead", "trail "), (4, 'a,"b" c', "x\\y"),
            (5, "Ñandú — 東京", None), (None, "Heat, The (1995)", "Crime|Drama"),
            (5, "Ñandú — 東京", None), (6, "two\nlines", "a\r\nb\rc"), (7, "\\N", "\\\\N"),
            (8, "\n", "\\N\n")]
    df = spark.createDataFrame(rows, "movie_id BIGINT, title STRING, genres STRING")
    path = os.path.join(scratch, "movies")
    back = datasets.csv_round_trip(spark, df, path)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    data_files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(data_files) == 1
    with open(os.path.join(path, data_files[0]), encoding="utf-8") as fh:
        assert not fh.readline().startswith("movie_id")


def test_save_modes(spark, scratch):
    df = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")],
                               "movie_id BIGINT, title STRING, genres STRING")
    steps = datasets.save_mode_steps(spark, df, os.path.join(scratch, "m"),
                                     ["Overwrite", "APPEND", "ignore", "error", "overwrite"])
    got = [(r.failed, r.row_count) for r in steps.orderBy("step").collect()]
    assert got == [(False, 2), (False, 4), (False, 4), (True, 4), (False, 2)]
    with pytest.raises(ValueError):
        normalize_mode("upsert")


def test_format_router(spark, scratch):
    df = spark.createDataFrame([(1, "a", None)], "movie_id BIGINT, title STRING, genres STRING")
    got = {r.requested: (r.rejected, r.path, r.row_count) for r in
           datasets.route_by_format(spark, df, "ori_movies", scratch).collect()}
    assert got["Csv"] == (False, "df_csv/ori_movies", 1)
    assert got["PARQUET"] == (False, "df_parquet/ori_movies", 1)
    assert got["cvs"] == (True, None, None)
    assert not os.path.exists(os.path.join(scratch, "df_cvs"))
    assert normalize_format(" ORC ") == "orc"
    write_by_format(df, "again", scratch, "csv")
    write_by_format(df, "again", scratch, "csv", mode="append")
    assert spark.read.csv(os.path.join(scratch, "df_csv", "again")).count() == 2


def test_partitioned_write_and_pruned_read(spark, scratch):
    df = spark.createDataFrame(
        [(1, 1, 5, 1688169600, None), (1, 2, 4, 1690847999, None),
         (2, 3, 3, 1690848000, None), (3, 4, 2, None, None), (4, 5, 1, 1, None)],
        "user_id BIGINT, movie_id BIGINT, rating INT, rated_at BIGINT, received_at TIMESTAMP")
    path = os.path.join(scratch, "by_month")
    back = datasets.write_ratings_by_month(spark, df, path)
    assert sorted(os.listdir(os.path.join(path, "rated_year=2023"))) == \
        ["rated_month=07", "rated_month=08"]
    assert {(r.rated_year, r.rated_month) for r in back.collect()} == \
        {(2023, "07"), (2023, "08"), (None, None), (1970, "01")}
    july = datasets.read_rating_month(spark, path, 2023, "07")
    assert sorted(r.movie_id for r in july.collect()) == [1, 2]
    plan = july._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(rated_year" in plan
    datasets.write_ratings_by_month(spark, df.where("movie_id = 1"), path)
    assert spark.read.parquet(path).count() == 1


def test_orc_and_parquet_schema_reads(spark, scratch):
    users = spark.createDataFrame([(1, "M", 30, 1, "01234"), (1, "M", 30, 1, "01234"),
                                   (2, None, None, None, "")],
                                  "user_id BIGINT, gender STRING, age INT, occupation INT, "
                                  "zip_code STRING")
    back = datasets.orc_with_schema(spark, users, os.path.join(scratch, "users_orc"))
    assert back.columns == ["user_id", "zip_code", "age"]
    assert sorted(map(tuple, back.collect()), key=str) == \
        sorted([(1, "01234", 30), (1, "01234", 30), (2, "", None)], key=str)
    with pytest.raises(AnalysisException):
        spark.read.parquet(os.path.join(scratch, "missing")).count()


def test_inferred_types_come_with_the_values_that_were_written(spark, scratch):
    from reelstat.pipelines.datasets import csv_with_inferred_types
    rows = [(1, 'a "quoted", text', 1.5, "01"), (2, "two\nlines\r\nor more", None, "\\N"), (3, None, -2.0, " padded "), (4, "", 1e300, "\\\\N")]
    df = spark.createDataFrame(rows, "id int, text string, amount double, code string")
    got = csv_with_inferred_types(spark, df, scratch)
    assert got.dtypes == [("id", "int"), ("text", "string"), ("amount", "double"), ("code", "string")]
    assert sorted(map(tuple, got.collect())) == rows


def test_each_rating_is_written_to_one_side(spark, scratch):
    from reelstat.pipelines.datasets import write_classified_ratings
    rows = [(1, 1, 5, 9), (1, 2, 5, 9), (1, 1, 6, 9), (None, 1, 5, 9), (1, 1, 5, None), (1, 1, 5, 9)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long").selectExpr("*", "timestamp_seconds(9) AS received_at")
    movies = spark.createDataFrame([(1,), (1,), (None,)], "movie_id long")
    valid, rejected = write_classified_ratings(spark, ratings, movies, scratch)
    assert [tuple(r)[:4] for r in valid.collect()] == [(1, 1, 5, 9)] * 2
    assert sorted(r.reason for r in rejected.collect()) == ["null_time", "null_user", "rating_out_of_range", "unknown_movie"]
    assert write_classified_ratings(spark, ratings.limit(0), movies, f"{scratch}/none")[1].count() == 0
