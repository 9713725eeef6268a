"""Name keys, register cleanup and quality reports on hand-made rows."""

import os
import unicodedata

from reelstat.operators.quality import null_check, null_nan_profile
from reelstat.plans import people
from reelstat.sources import files

NAMES = "name_id BIGINT, name STRING, country STRING, registered_at BIGINT"


def test_name_keys_ignore_padding_case_and_unicode_form(spark):
    # Made-up registrations; one spelling uses a decomposed accent.
    decomposed = unicodedata.normalize("NFD", "José")
    rows = [(1, "José", "India", 100), (2, f" {decomposed} ", "INDIA ", 50),
            (3, "jose", " india", 0), (4, None, "India", 70), (5, "Ann", None, 80),
            (6, "  ", "India", 90), (7, "ann", "Peru", -5)]
    names = spark.createDataFrame(rows, NAMES)
    counts = {r.country_key: (r.registrations, r.distinct_names)
              for r in people.name_counts_per_country(names).collect()}
    assert counts == {"india": (5, 2), "peru": (1, 1)}
    first = {r.name_key: tuple(r)[1:] for r in people.name_first_registration(names).collect()}
    assert first == {"josé": (2, 50, 100), "jose": (1, None, None), "ann": (2, 80, 80)}
    top = [(r.country_key, r.name_key, r.registrations, r.rank)
           for r in people.top_names_per_country(names, 1).collect()]
    assert sorted(top) == [("india", "josé", 2, 1), ("peru", "ann", 1, 1)]


def test_clean_users(spark):
    users = spark.createDataFrame(
        [(1, " m", 0, 3, " 01234-5678"), (1, " m", 0, 3, " 01234-5678"),
         (2, "X", 999, None, "1234"), (3, "F", 35, 7, None)],
        "user_id BIGINT, gender STRING, age INT, occupation INT, zip_code STRING")
    got = {r.user_id: tuple(r)[1:] for r in people.clean_users(users).collect()}
    assert got == {1: ("M", None, 3, "01234"), 2: (None, None, None, None),
                   3: ("F", 35, 7, None)}


def test_null_and_nan_are_counted_apart(spark):
    df = spark.createDataFrame([(1.0, "NaN"), (float("nan"), None), (None, "x")],
                               "value DOUBLE, label STRING")
    got = {r.column_name: (r.null_count, r.nan_count)
           for r in null_nan_profile(df, "t").collect()}
    assert got == {"value": (1, 1), "label": (1, None)}
    check = null_check(df, "value").first()
    assert (check.null_count, check.passed) == (1, False)


def test_reader_options_pass_through(spark, scratch):
    # Made-up catalogue file in Latin-1 with a title starting with a quote.
    path = os.path.join(scratch, "movies.dat")
    with open(path, "wb") as fh:
        fh.write('1::Café "Noir" (1999)::Drama\n2::"Quoted::Comedy\n'.encode("latin-1"))
    rows = files.load_movies(spark, path, encoding="ISO-8859-1", quote="").collect()
    assert [(r.movie_id, r.title) for r in rows] == [(1, 'Café "Noir" (1999)'),
                                                     (2, '"Quoted')]


def test_name_csv_is_trimmed_on_both_sides(spark, scratch):
    # Made-up name file with the comma-and-space layout and a trailing space.
    path = os.path.join(scratch, "names.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("ID, Name, Country, Timestamp\n1, Anna, India, 1600000000\n"
                 "2, Ravi, India, 1600000001 ")
    rows = files.load_baby_names(spark, path).collect()
    assert [tuple(r) for r in rows] == [(1, "Anna", "India", 1600000000),
                                        (2, "Ravi", "India", 1600000001)]
