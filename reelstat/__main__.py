"""Run a job by name: ``python -m reelstat <job> --tables-root DIR --output-root DIR``.

Works under ``spark-submit`` as well; the session takes its settings from
the submission (master, memory, ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from reelstat.pipelines.config import parse_bool
from reelstat.pipelines.jobs import JOBS, run_job


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelstat", description=__doc__.splitlines()[0])
    parser.add_argument("job", help=f"one of {sorted(JOBS)} (case ignored)")
    parser.add_argument("--tables-root", help="folder with one Parquet dataset per table")
    for name in ("movies", "ratings", "users", "names"):
        parser.add_argument(f"--{name}-path", help=f"text files of {name}, instead of tables")
    parser.add_argument("--output-root", required=True, help="where datasets are published")
    parser.add_argument("--delimiter", help="separator in text files")
    parser.add_argument("--header", type=parse_bool, help="whether text files have a header line")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"reelstat-{args.job.strip().lower()}").getOrCreate()
    result = run_job(spark, args.job, {k: v for k, v in vars(args).items() if k != "job"})
    for row in result.collect():
        print(", ".join(f"{k}={v}" for k, v in row.asDict().items()))
    return 0


if __name__ == "__main__":
    sys.exit(main())
