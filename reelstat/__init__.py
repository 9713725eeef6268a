"""reelstat: batch and streaming analytics for movie-ratings data on Apache Spark.

The library loads a movie catalogue, a large fact table of ratings, a user
register, a register of given names and raw landed text lines, checks them,
and computes per-movie statistics, per-user rankings, activity reports,
similarity and ranking models. Every operator is a function from DataFrames
to DataFrames built from Spark's own expressions, so Catalyst plans and
optimises the work and it scales with the cluster.

Modules:

* ``sources``   - typed table readers, file readers and landed-text parsers
* ``sinks``     - writers: CSV, Parquet, ORC, partitioned, format router
* ``functions`` - column expressions: strict integer parsing, text
                  normalisation, titles, genres, calendar helpers
* ``operators`` - generic DataFrame operators: grouped statistics, top-k per
                  group, bucketed ordered scans, quality checks, sampling
* ``plans``     - the analytical queries over movies, ratings, users, names
* ``streaming`` - Structured Streaming ingest and aggregations
* ``pipelines`` - whole jobs, typed configuration, incremental loaders
* ``queries``   - every query as a function of (spark, table folder)
"""

__version__ = "0.1.0"
