"""Whole jobs, restarts and incremental loaders."""

import os

import pytest
from pyspark.sql import functions as F

from reelstat import queries
from reelstat.pipelines import jobs
from reelstat.pipelines.incremental import MovieStatsTable, RatingFileLoader
from reelstat.plans.catalogue import movie_rating_stats, user_top_movies
from reelstat.sources.tables import Tables
from tests.conftest import data_dir


class Stop(RuntimeError):
    pass


@pytest.fixture(scope="module")
def root():
    return f"{data_dir()}/sf0.001"


def _contents(spark, out):
    result = {}
    for name, fmt in jobs.RATINGS_JOB_OUTPUTS:
        path = os.path.join(out, f"df_{fmt}", name)
        df = spark.read.csv(path) if fmt == "csv" else spark.read.format(fmt).load(path)
        result[(name, fmt)] = sorted(map(repr, df.collect()))
    return result


def test_ratings_job_publishes_seven_datasets_and_reruns_cleanly(spark, root, scratch):
    first = {(r.dataset, r.format): r.row_count
             for r in jobs.ratings_job(spark, root, scratch).collect()}
    t = Tables(spark, root)
    assert first[("ori_ratings", "parquet")] == t.ratings.count()
    assert first[("ori_movies", "csv")] == t.movies.count()
    assert first[("movies_stats", "parquet")] == movie_rating_stats(t.movies, t.ratings).count()
    assert first[("user_top_movies", "parquet")] == user_top_movies(t.movies, t.ratings).count()
    before = _contents(spark, scratch)
    jobs.ratings_job(spark, root, scratch).collect()
    assert _contents(spark, scratch) == before
    assert len([f for f in os.listdir(os.path.join(scratch, "df_csv", "ori_movies"))
                if f.startswith("part-")]) == 1


def test_rerun_after_stop_equals_clean_run(spark, root, scratch):
    seen = []

    def stop(name, fmt, path):
        seen.append(name)
        if len(seen) == 4:
            raise Stop()

    with pytest.raises(Stop):
        jobs.ratings_job(spark, root, scratch, progress=stop, one_by_one=True)
    written = [os.path.exists(os.path.join(scratch, f"df_{fmt}", name, "_SUCCESS"))
               for name, fmt in jobs.RATINGS_JOB_OUTPUTS]
    assert written == [True] * 4 + [False] * 3
    rerun = sorted(map(tuple, jobs.ratings_job(spark, root, scratch).collect()))
    clean_out = os.path.join(scratch, "clean")
    clean = sorted(map(tuple, jobs.ratings_job(spark, root, clean_out).collect()))
    assert rerun == clean
    assert _contents(spark, scratch) == _contents(spark, clean_out)


def test_jobs_run_from_text_files(spark, scratch):
    # Made-up lines for this test.
    files = {"movies": ['1::"A" (1999)::Drama', "2::B::Crime|Drama"], "users": ["7::F::30::1::01234"],
             "ratings": ["7::1::5::100", "7::2::3::101", "8::1::2::102"],
             "names": ["ID, Name, Country, Timestamp", "1, Ana, Peru, 5", '2, "Bo, Chad, 6 ']}
    config = {"output_root": f"{scratch}/out"}
    for name, lines in files.items():
        config[f"{name}_path"] = f"{scratch}/{name}.txt"
        with open(config[f"{name}_path"], "w") as out:
            out.write("\n".join(lines))
    got = {r.dataset: r.row_count for r in jobs.run_job(spark, "ratings", config).collect()}
    assert got == {"ori_movies": 2, "ori_ratings": 3, "ori_users": 1, "movies_stats": 2, "user_top_movies": 3}
    stats = spark.read.parquet(f"{scratch}/out/df_parquet/movies_stats").collect()
    assert sorted(map(tuple, stats)) == [(1, '"A" (1999)', "Drama", 2, 5, 3.5), (2, "B", "Crime|Drama", 3, 3, 3.0)]
    assert jobs.run_job(spark, "names", config).first().row_count == 2
    with pytest.raises(ValueError):
        jobs.run_job(spark, "ratings", {"output_root": scratch, "movies_path": "x"})


def test_text_job_counts_parsed_inputs(spark, root, scratch):
    got = {(r.dataset, r.format): r.row_count for r in
           jobs.text_ratings_job(spark, Tables(spark, root).landing_lines, scratch).collect()}
    parsed = queries.parse_rating_lines(spark, root).count()
    assert got[("ori_ratings", "parquet")] == parsed
    assert len(got) == 7


def test_file_loader_loads_each_file_once_across_restarts(spark, scratch):
    # Made-up landed files; b.dat lands twice, the second time under new line ids.
    rows = [(1, "ratings_a.dat", 1, "1::1::5::10"), (2, "ratings_a.dat", 2, "2::1::4::11"),
            (3, "ratings_b.dat", 1, "3::2::3::12"), (4, "ratings_b.dat", 2, ""),
            (5, "movies_a.dat", 1, "1::A::x"), (6, "ratings_c.dat", 1, "4::3::2::13"),
            (7, "ratings_b.dat", 1, "3::2::3::12"), (8, "ratings_b.dat", 2, "")]
    lines = spark.createDataFrame(
        rows, "line_id BIGINT, file_name STRING, line_no INT, line STRING")
    loader = RatingFileLoader(spark, scratch)

    def crash(stage):
        raise Stop()

    with pytest.raises(Stop):
        loader.load_batch(lines, max_files=2, hook=crash)
    assert loader.table().count() == 0  # a batch that was never recorded is not part of the table
    assert loader.load_all(lines, max_files=2) == 3
    assert loader.load_all(lines) == 0
    got = sorted((r.file_name, r.line_no, r.user_id) for r in loader.table().collect())
    assert got == [("ratings_a.dat", 1, 1), ("ratings_a.dat", 2, 2),
                   ("ratings_b.dat", 1, 3), ("ratings_c.dat", 1, 4)]
    later = lines.unionByName(spark.createDataFrame(
        [(9, "ratings_a.dat", 1, "1::1::5::10"), (10, "ratings_d.dat", 1, "5::4::1::14")],
        lines.schema))
    # Of the lines before, only the second landing of b came after the last file that was loaded.
    assert sorted(r.line_id for r in loader.new_lines(later).collect()) == [7, 8, 9, 10]
    assert loader.load_all(later) == 1
    assert loader.table().count() == 5


def test_stats_merge_equals_full_computation_and_is_idempotent(spark, root, scratch):
    ratings = Tables(spark, root).ratings
    table = MovieStatsTable(spark, scratch)
    cutoff = F.timestamp_seconds(F.lit(1704067200))
    table.merge(ratings.where(F.col("received_at") < cutoff), "old")
    with pytest.raises(Stop):
        table.merge(ratings.where(F.col("received_at") >= cutoff), "new",
                    hook=lambda stage: (_ for _ in ()).throw(Stop()))
    assert table.merge(ratings.where(F.col("received_at") >= cutoff), "new")
    assert not table.merge(ratings.where(F.col("received_at") >= cutoff), "new")
    full = MovieStatsTable(spark, os.path.join(scratch, "full"))
    full.merge(ratings, "all")
    assert sorted(map(tuple, table.table().collect())) == \
        sorted(map(tuple, full.table().collect()))


def test_missing_input_raises_and_session_stays_usable(spark, scratch):
    from pyspark.errors import AnalysisException
    with pytest.raises(AnalysisException):
        jobs.run_job(spark, "ratings", {"tables_root": os.path.join(scratch, "absent"),
                                        "output_root": os.path.join(scratch, "out")})
    assert spark.range(3).count() == 3


def test_command_line_runs_a_job(spark, root, scratch, capsys):
    from reelstat.__main__ import main
    assert main(["names", "--tables-root", root, "--output-root", scratch]) == 0
    assert "job=names" in capsys.readouterr().out
