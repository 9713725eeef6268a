"""Streaming jobs: landed-line ingest and continuously maintained statistics.

All jobs keep their progress (source offsets, aggregation state, sink
commits) in a checkpoint folder, so a stopped job restarted with the same
checkpoint continues exactly where it stopped. Run with
``trigger(availableNow=True)`` they process everything available and stop,
which suits scheduled runs; with a processing-time trigger they run
continuously.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstat.functions.calendar import arrived_later_than
from reelstat.sources.landing import parse_rating_lines

log = logging.getLogger(__name__)

LATE_AFTER_SECONDS = 2 * 3600
INGESTED_COLUMNS = ["line_id", "file_name", "line_no", "user_id", "movie_id", "rating",
                    "rated_at"]


def start(writer, available_now: bool) -> StreamingQuery:
    """Start a stream, to end with what is available or to go on."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def finish(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    """Wait for a stream that ends by itself and raise its error, if it has one."""
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def ingest_rating_lines(lines: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Parse streamed ratings lines into typed rows appended to a Parquet
    table. The file sink records each committed micro-batch, so a restarted
    stream writes every line exactly once."""
    rows = parse_rating_lines(lines).select(*INGESTED_COLUMNS)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    return finish(start(writer, available_now), available_now)


def on_time_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with an event time that arrived at most two hours after it."""
    late = arrived_later_than(F.col("received_at"), F.col("rated_at"), LATE_AFTER_SECONDS)
    return ratings.where(F.col("rated_at").isNotNull() & ~late)


def versioned_writer(path: str):
    """A micro-batch sink that stores each batch's updated rows under its
    batch id; rewriting a batch id replaces it, so retries are idempotent."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}"))
    return write


def _snapshot_log(spark: SparkSession, snapshots: str) -> int | None:
    """Batch id covered by the newest recorded snapshot, if any."""
    try:
        last = (spark.read.schema("upto BIGINT").parquet(f"{snapshots}/_log")
                .agg(F.max("upto")).first()[0])
    except AnalysisException:
        return None
    return None if last is None else int(last)


def latest_versions(spark: SparkSession, path: str, keys: list[str], schema: str,
                    snapshots: str | None = None, keep_batch: bool = False) -> DataFrame:
    """The latest row per key from a versioned sink.

    With ``snapshots`` (see :func:`compact_versions`) only the newest
    snapshot and the batches written after it are read - the filter on the
    ``batch_id`` partition column prunes older batch folders - so the cost
    of reading stays bounded however long the stream has run.
    """
    full = schema + ", batch_id BIGINT"
    data = spark.read.schema(full).parquet(path)
    upto = _snapshot_log(spark, snapshots) if snapshots else None
    if upto is not None:
        snap = spark.read.schema(full).parquet(f"{snapshots}/upto={upto}")
        data = snap.unionByName(data.where(F.col("batch_id") > upto))
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    latest = data.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")
    return latest if keep_batch else latest.drop("batch_id")


def compact_versions(spark: SparkSession, path: str, keys: list[str], schema: str,
                     snapshots: str) -> int | None:
    """Write the latest row per key of a versioned sink as a snapshot folder
    ``<snapshots>/upto=<batch>`` and record it in ``<snapshots>/_log``
    afterwards; readers given ``snapshots`` then skip every batch it covers.
    A compaction stopped before its record is simply redone. Returns the
    batch id covered, or None when the sink is empty."""
    upto = (spark.read.schema(schema + ", batch_id BIGINT").parquet(path)
            .agg(F.max("batch_id")).first()[0])
    if upto is None or upto == _snapshot_log(spark, snapshots):
        return upto
    latest = latest_versions(spark, path, keys, schema, snapshots, keep_batch=True)
    latest.where(F.col("batch_id") <= upto).write.mode("overwrite").parquet(
        f"{snapshots}/upto={upto}")
    (spark.createDataFrame([(int(upto),)], "upto BIGINT")
     .write.mode("append").parquet(f"{snapshots}/_log"))
    return int(upto)


MOVIE_STATS_SCHEMA = ("movie_id BIGINT, rating_count BIGINT, min_rating INT, "
                      "max_rating INT, avg_rating DOUBLE")


def movie_stats_stream(ratings: DataFrame, sink_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Per-movie statistics kept in streaming state; each micro-batch emits
    the movies it changed (update mode) to a versioned sink. Late rows and
    rows without movie, rating or time are ignored."""
    stats = (on_time_ratings(ratings)
             .where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
             .groupBy("movie_id")
             .agg(F.count(F.lit(1)).alias("rating_count"),
                  F.min("rating").alias("min_rating"),
                  F.max("rating").alias("max_rating"),
                  F.avg("rating").alias("avg_rating")))
    writer = (stats.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(versioned_writer(sink_path)))
    return finish(start(writer, available_now), available_now)


HOURLY_SCHEMA = "window_start BIGINT, rating_rows BIGINT, avg_rating DOUBLE"


def hourly_counts_stream(ratings: DataFrame, sink_path: str, checkpoint: str,
                         available_now: bool = True,
                         final_only: bool = False) -> StreamingQuery:
    """Rating rows and mean score per UTC hour of event time.

    Rows arriving more than two hours after their event time are dropped,
    and no others: whether a row is late is told by its own two times, not by
    the order in which files are read. State is one small row per hour.

    By default each micro-batch emits the hours it changed to a versioned
    sink (read it with :func:`latest_versions`), so every hour is visible as
    soon as it has rows, including the last hours of a finite stream;
    :func:`publish_hours` hands each hour on once. With
    ``final_only`` the stream runs in append mode into a Parquet table: each
    hour is written exactly once, when a watermark of two hours passes its
    end. That fits live streams that arrive nearly in event order; rows read
    after their hour was written are lost, so don't replay old files with it.
    """
    events = (on_time_ratings(ratings)
              .withColumn("event_time", F.timestamp_seconds(F.col("rated_at"))))
    if final_only:
        events = events.withWatermark("event_time", "2 hours")
    hourly = (events.groupBy(F.window("event_time", "1 hour"))
              .agg(F.count(F.lit(1)).alias("rating_rows"), F.avg("rating").alias("avg_rating"))
              .select(F.unix_seconds(F.col("window.start")).alias("window_start"),
                      "rating_rows", "avg_rating"))
    if final_only:
        writer = (hourly.writeStream.outputMode("append").format("parquet")
                  .option("path", sink_path).option("checkpointLocation", checkpoint))
    else:
        writer = (hourly.writeStream.outputMode("update")
                  .option("checkpointLocation", checkpoint)
                  .foreachBatch(versioned_writer(sink_path)))
    return finish(start(writer, available_now), available_now)


def publish_hours(spark: SparkSession, sink_path: str, table: str,
                  received_until: int | None = None) -> None:
    """Append the final hours of :func:`hourly_counts_stream` to ``table``, each once.

    ``received_until`` is the time (epoch seconds) up to which the stream has
    read all arrivals. An hour is final two hours after its end, since ratings
    that arrive within two hours still count. Leave it out after the last run of
    a finite stream, when all hours are final.
    Hours that the table already has are never written again.
    """
    hours = latest_versions(spark, sink_path, ["window_start"], HOURLY_SCHEMA)
    if received_until is not None:
        hours = hours.where(F.col("window_start") + 3600 + LATE_AFTER_SECONDS <= received_until)
    try:
        published = spark.read.schema(HOURLY_SCHEMA).parquet(table).select("window_start")
    except AnalysisException:  # nothing published yet
        published = None
    if published is not None:
        hours = hours.join(published, "window_start", "left_anti")
    hours.write.mode("append").parquet(table)
