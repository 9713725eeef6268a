"""Dataset writers.

Every writer takes an explicit save mode. Spark's file commit protocol
stages task output and moves it into place only when the whole job commits,
so a reader never sees a half-written dataset and a failed or stopped write
can simply be run again with ``overwrite``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Output formats the router accepts, and the folder prefix of each.
FORMATS = ("csv", "parquet", "orc")

# Save modes and their accepted spellings.
SAVE_MODES = {
    "overwrite": "overwrite",
    "append": "append",
    "ignore": "ignore",
    "error": "error",
    "errorifexists": "error",
}

# CSV options that make a text round trip lossless: nothing is trimmed,
# quotes are doubled (RFC 4180) rather than backslash-escaped, an empty
# string is written as "" and a null as the conventional \N marker (Spark's
# reader cannot tell a quoted empty field from an unquoted one, so null needs
# a marker of its own; a text that looks like the marker gets one more
# backslash). Rows end in a line feed, and quoted texts may hold line breaks.
NULL_MARKER = "\\N"
LOSSLESS_CSV = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "encoding": "UTF-8",
    "lineSep": "\n",
}
LOSSLESS_CSV_READ = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "multiLine": True,
}


def _map_texts(df: DataFrame, change) -> DataFrame:
    names = [f.name for f in df.schema if f.dataType.typeName() == "string"]
    return df.withColumns({name: change(F.col(f"`{name}`")) for name in names}) if names else df


def _escape_marker(text: Column) -> Column:
    return F.when(text.rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), text)).otherwise(text)


def _unescape_marker(text: Column) -> Column:
    return F.when(text.rlike(r"\A\\{2,}N\z"), F.substring(text, 2, 2**31 - 1)).otherwise(text)


def normalize_mode(mode: str) -> str:
    key = mode.strip().lower()
    if key not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {sorted(SAVE_MODES)}")
    return SAVE_MODES[key]


def normalize_format(fmt: str) -> str:
    """Lower-case format name; unknown formats are rejected, not defaulted."""
    key = fmt.strip().lower()
    if key not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {list(FORMATS)}")
    return key


def write_csv_single(df: DataFrame, path: str, header: bool = False,
                     mode: str = "overwrite", **options) -> None:
    """Write one comma-separated data file into the folder ``path``.

    The rows are computed in parallel and then shuffled to a single writer
    task (``repartition(1)``; ``coalesce(1)`` would also pull the upstream
    work into that one task). One file means one writer, so use it for
    tables of bounded size (exports, catalogues); large tables belong in
    Parquet.
    """
    opts = dict(LOSSLESS_CSV)
    opts.update(options)
    (_map_texts(df, _escape_marker).repartition(1).write.mode(normalize_mode(mode))
       .options(header=header, **opts).csv(path))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(normalize_mode(mode)).parquet(path)


def write_orc(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(normalize_mode(mode)).orc(path)


def write_parquet_partitioned(df: DataFrame, path: str, partition_by: list[str],
                              mode: str = "overwrite", keep_others: bool = False) -> None:
    """Parquet with one folder level per partition column, in the given order.

    A rebalance on the partition columns groups each partition's rows into
    few tasks, so each folder gets a few large files rather than one file per
    input task; adaptive execution splits a partition that is too big and
    merges small ones. With ``keep_others`` an overwrite replaces only the
    partitions that ``df`` has rows for; the files of all others stay.
    """
    if not partition_by:
        raise ValueError("partition_by needs at least one column")
    (df.hint("rebalance", *partition_by)
       .write.mode(normalize_mode(mode))
       .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
       .partitionBy(*partition_by).parquet(path))


def dataset_path(root: str, name: str, fmt: str) -> str:
    """``<root>/df_<format>/<name>``, the layout the jobs publish."""
    return f"{root.rstrip('/')}/df_{normalize_format(fmt)}/{name}"


def write_by_format(df: DataFrame, name: str, root: str, fmt: str = "parquet",
                    mode: str = "overwrite") -> str:
    """Write dataset ``name`` under ``root`` in the folder of its format and
    return its path. Format names ignore case and surrounding spaces; CSV is
    written as one headerless file."""
    fmt = normalize_format(fmt)
    path = dataset_path(root, name, fmt)
    if fmt == "csv":
        write_csv_single(df, path, header=False, mode=mode)
    elif fmt == "orc":
        write_orc(df, path, mode=mode)
    else:
        write_parquet(df, path, mode=mode)
    return path


def read_by_format(spark, path: str, fmt: str, schema=None) -> DataFrame:
    """Read back a dataset written by :func:`write_by_format`."""
    fmt = normalize_format(fmt)
    reader = spark.read if schema is None else spark.read.schema(schema)
    if fmt == "csv":
        return read_csv_lossless(spark, path, schema)
    return reader.format(fmt).load(path)


def read_csv_lossless(spark, path: str, schema=None, header: bool = False, infer: bool = False) -> DataFrame:
    """Read CSV written by :func:`write_csv_single` with the same conventions.

    Without a schema all columns are texts, or with ``infer`` of the types that
    their values have.
    """
    reader = spark.read.option("inferSchema", infer) if schema is None else spark.read.schema(schema)
    return _map_texts(reader.options(header=header, **LOSSLESS_CSV_READ).csv(path), _unescape_marker)


def count_rows(df: DataFrame) -> int:
    return df.agg(F.count(F.lit(1))).first()[0]
