"""Streaming reads of the table datasets."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelstat.sources.tables import TABLE_SCHEMAS, table_path


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``root`` as a stream of its files.

    New files added to the dataset folder are picked up by later
    micro-batches. A table stored as a single local file is streamed from
    its folder with a file-name filter, since a stream source lists a folder.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return (reader.option("pathGlobFilter", os.path.basename(local))
                .parquet(os.path.dirname(local)))
    return reader.parquet(path)
