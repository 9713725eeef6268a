"""A content-addressed archive of WARC records.

Payload bytes are stored once, under their SHA-256 digest. The exact header
of every record is kept apart, with the digest of its payload, and joins put
the records together again byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads of fewer bytes are not worth a reference to another record.
LEAST_REVISIT = 100
_NEW_LINE = "\r\n"


def payload_digest(payload: Column) -> Column:
    """SHA-256 as lower-case hexadecimal text; null counts as no bytes."""
    return F.sha2(F.coalesce(payload, F.lit(b"")), 256)


def write_archive(records: DataFrame, path: str) -> None:
    """Store records with the columns header and payload (both binary) under ``path``.

    All other columns are kept with the header, but for digest and
    payload_bytes, which the archive fills itself. Equal payloads are stored
    once; a null payload is stored as none and comes back null. Repeated
    records are kept as often as they come.
    """
    kept = records.drop("payload_bytes").withColumn(
        "digest", F.when(F.col("payload").isNotNull(), payload_digest(F.col("payload"))))
    _store(kept.drop("payload"), kept.where("digest is not null").select("digest", "payload"), path)


def _store(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    headers.write.parquet(f"{path}/headers")
    # A copy is dropped within each task first, so that a frequent payload is sent on once from each.
    payloads.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{path}/payloads")


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Stored payloads: digest, payload and payload_bytes.

    Each is digested again; one that doesn't match its digest raises an error.
    """
    stored = spark.read.parquet(f"{path}/payloads")
    right = payload_digest(F.col("payload")) == F.col("digest")
    return stored.select("digest", F.when(right, F.col("payload")).otherwise(F.raise_error(F.concat(
        F.lit("payload differs from its digest "), "digest"))).alias("payload")).withColumn(
        "payload_bytes", F.octet_length("payload").cast("long"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records as they were written, with digest and payload_bytes.

    A record whose payload is missing from the archive raises an error.
    """
    records = spark.read.parquet(f"{path}/headers").join(read_payloads(spark, path), "digest", "left")
    lost = F.col("digest").isNotNull() & F.col("payload_bytes").isNull()
    error = F.raise_error(F.concat(F.lit("no payload is stored for digest "), "digest"))
    return records.withColumns({name: F.when(lost, error).otherwise(F.col(name)) for name in ("payload", "payload_bytes")})


def record_bytes(header: Column, payload: Column) -> Column:
    """A WARC record: header, empty line, payload and two line ends."""
    return F.concat(header, F.coalesce(payload, F.lit(b"")), F.lit((2 * _NEW_LINE).encode()))


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC files, in any file system that Spark reaches."""
    # The writer ends each row with a line end, the second of the two after a payload.
    row = F.concat("header", F.coalesce("payload", F.lit(b"")), F.lit(_NEW_LINE.encode()))
    records.select(row.cast("string").alias("value")).write.option(
        "lineSep", _NEW_LINE).option("compression", "gzip").text(path)


def header_field(header: Column, name: str) -> Column:
    """A field's value from a record's header, or null."""
    found = F.regexp_extract(F.decode(header, "UTF-8"), rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1)
    return F.when(found != "", found)


def _with_header(pages: DataFrame, date: str) -> DataFrame:
    """Add the record's header to rows with id, url, digest and length."""
    firsts = pages.where(F.col("length") >= LEAST_REVISIT).groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    named = pages.join(firsts.drop("n"), "digest", "left")
    revisit = F.col("first").isNotNull() & (F.col("id") > F.col("first"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(_NEW_LINE))
    header = F.concat(
        F.lit(f"WARC/1.1{_NEW_LINE}"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")))
               ).otherwise(F.lit("")),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.col("length").cast("string")), F.lit(_NEW_LINE))
    return named.withColumn("header", F.encode(header, "UTF-8"))


def _pages(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    own = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                       F.coalesce(F.encode(html_col, "UTF-8"), F.lit(b"")).alias("payload"))
    return own.select("*", payload_digest(F.col("payload")).alias("digest"), F.octet_length("payload").alias("length"))


def page_records(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id",
                 url_col: str = "url", html_col: str = "html") -> DataFrame:
    """A WARC record per page: id, header and payload, the page in UTF-8.

    Of pages with equal payloads of 100 bytes or more, the one with the
    smallest id is a response and the others are revisits that refer to it by
    its id. All other pages are responses. Null pages count as empty, null
    urls as an empty target. Line breaks in a url are dropped.
    """
    return _with_header(_pages(pages, id_col, url_col, html_col), date).select(F.col("id").alias(id_col), "header", "payload")


def archive_pages(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id",
                  url_col: str = "url", html_col: str = "html") -> None:
    """Store the records of :func:`page_records` under ``path``.

    The payloads go straight to their store; only their digests and lengths
    take part in the search for revisits.
    """
    own = _pages(pages, id_col, url_col, html_col)
    headers = _with_header(own.drop("payload"), date).select(F.col("id").alias(id_col), "header", "digest")
    _store(headers, own.select("digest", "payload"), path)
