"""Parsers for raw text lines landed from the source systems.

Landed files arrive as rows of ``(line_id, file_name, line_no, line)``. The
file name prefix says what a file holds:

* ``ratings_*``, ``movies_*``, ``users_*``: ``::``-delimited, no header,
  fields by position;
* ``names_*``: comma-and-space separated with a header line.

Parsing is done with column expressions (split, pattern checks, ``try_cast``),
so it runs inside whole-stage code generation and a bad field nulls only
itself, never the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.functions.parsing import empty_to_null, strict_integer, strip_trailing_cr

DELIMITER = "::"


def landed_lines(lines: DataFrame, prefix: str) -> DataFrame:
    """Non-empty lines of the files whose name starts with ``prefix``, with a
    trailing carriage return removed (column ``text``). The prefix filter is
    pushed down to the Parquet scan."""
    return (lines.where(F.col("file_name").startswith(prefix))
            .withColumn("text", strip_trailing_cr(F.col("line")))
            .where(F.col("text") != ""))


def _fields(text: Column, sep: str) -> Column:
    return F.split(text, sep, -1)


def _field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based); missing and empty fields are null."""
    return empty_to_null(F.get(fields, i))


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """``user::movie::rating::time`` lines to typed ratings rows."""
    f = _fields(F.col("text"), DELIMITER)
    return (landed_lines(lines, "ratings_")
            .select("line_id", "file_name", "line_no",
                    strict_integer(_field(f, 0), "bigint").alias("user_id"),
                    strict_integer(_field(f, 1), "bigint").alias("movie_id"),
                    strict_integer(_field(f, 2), "int").alias("rating"),
                    strict_integer(_field(f, 3), "bigint").alias("rated_at")))


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """``id::title::genres`` lines to typed catalogue rows; a title holding
    ``::`` is cut there, as a positional reader does."""
    f = _fields(F.col("text"), DELIMITER)
    return (landed_lines(lines, "movies_")
            .select("line_id", "file_name", "line_no",
                    strict_integer(_field(f, 0), "bigint").alias("movie_id"),
                    _field(f, 1).alias("title"),
                    _field(f, 2).alias("genres")))


def parse_user_lines(lines: DataFrame) -> DataFrame:
    """``id::gender::age::occupation::zip`` lines to typed register rows;
    zip codes stay text so leading zeros survive."""
    f = _fields(F.col("text"), DELIMITER)
    return (landed_lines(lines, "users_")
            .select("line_id", "file_name", "line_no",
                    strict_integer(_field(f, 0), "bigint").alias("user_id"),
                    _field(f, 1).alias("gender"),
                    strict_integer(_field(f, 2), "int").alias("age"),
                    strict_integer(_field(f, 3), "int").alias("occupation"),
                    _field(f, 4).alias("zip_code")))


def _literal_pattern(sep: str) -> str:
    """A regular expression matching ``sep`` literally."""
    return "\\Q" + sep.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def _trim_spaces_cr(field: Column) -> Column:
    return F.regexp_replace(field, r"^[ \r]+|[ \r]+\z", "")


def name_data_lines(lines: DataFrame, header: bool = True) -> DataFrame:
    """Data lines of the name files: with ``header`` the first line of each
    file is its header; empty lines are skipped."""
    data = landed_lines(lines, "names_")
    return data.where(F.col("line_no") != 1) if header else data


def parse_name_csv_lines(lines: DataFrame, sep: str = ",",
                         header: bool = True) -> DataFrame:
    """``ID, Name, Country, Timestamp`` lines to typed name rows; every field
    is trimmed of the padding spaces around the separators before
    conversion."""
    f = F.split(F.col("text"), _literal_pattern(sep), -1)

    def field(i: int) -> Column:
        return empty_to_null(_trim_spaces_cr(F.get(f, i)))

    return (name_data_lines(lines, header)
            .select("line_id",
                    strict_integer(field(0), "bigint").alias("name_id"),
                    field(1).alias("name"),
                    field(2).alias("country"),
                    strict_integer(field(3), "bigint").alias("registered_at")))


# Kinds of landed files by the first word of their name: the number of fields, and the
# type of those that hold integers.
FILE_KINDS = {
    "movies": (3, {0: "bigint"}),
    "ratings": (4, {0: "bigint", 1: "bigint", 2: "int", 3: "bigint"}),
    "users": (5, {0: "bigint", 2: "int", 3: "int"}),
    "names": (4, {0: "bigint", 3: "bigint"}),
}


def file_kind(file_name: Column) -> Column:
    """The kind that a file's name starts with, else null."""
    kind = F.substring_index(file_name, "_", 1)
    return F.when(kind.isin(list(FILE_KINDS)) & file_name.contains("_"), kind)


def is_damaged(kind: Column, line: Column) -> Column:
    """Whether a line has too few or too many fields for its kind, or text where an integer belongs.

    Fields are split and trimmed as the parsers do it; an empty field is no damage.
    """
    text = strip_trailing_cr(line)
    damaged = F.lit(None).cast("boolean")
    for name, (count, integers) in FILE_KINDS.items():
        fields = F.split(text, "," if name == "names" else DELIMITER, -1)
        bad = F.size(fields) != count
        for i, type_name in integers.items():
            field = F.get(fields, i)
            field = empty_to_null(_trim_spaces_cr(field) if name == "names" else field)
            bad |= field.isNotNull() & strict_integer(field, type_name).isNull()
        damaged = F.when(kind == name, bad).otherwise(damaged)
    return damaged


def audited_lines(lines: DataFrame) -> DataFrame:
    """Lines of the known kinds of files with their kind, whether they hold data, and whether
    that is damaged. Empty lines and the header of name files hold none."""
    kind = file_kind(F.col("file_name"))
    data = (F.col("line") != "") & ~((F.col("kind") == "names") & (F.col("line_no") == 1))
    return lines.withColumn("kind", kind).where("kind IS NOT NULL").withColumn("data", data).withColumn(
        "damaged", F.col("data") & is_damaged(F.col("kind"), F.col("line")))


def landing_file_audit(audited: DataFrame) -> DataFrame:
    """Per landed file: landings, missing line numbers, data lines and damaged ones.

    ``audited`` comes from :func:`audited_lines`. Lines are counted per line
    number first, so a file with a large share of all lines is spread over many
    tasks.
    """
    per_line = audited.groupBy("file_name", "kind", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.count_if("data").alias("data"), F.count_if("damaged").alias("damaged"))
    return per_line.groupBy("file_name", "kind").agg(
        F.max("copies").alias("landings"), (F.max("line_no") - F.count_if(F.col("line_no") > 0)).alias("missing_lines"),
        F.sum("data").alias("data_lines"), F.sum("damaged").alias("damaged_lines"))
