"""A content-addressed archive of web records.

Payload bytes are stored once, under their SHA-256 digest; the exact record headers lie in a table
of their own and name the digest.  Joining both gives back every record, and each payload is
checked against its digest on the way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A repeated payload of fewer bytes is recorded in full: a revisit would save nothing.
MIN_REVISIT_BYTES = 1000


def _line(name: str, value: Column) -> Column:
    """A header line; null without a value.  Line ends in a value are escaped."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n"))


def record_header(captured_at: str) -> Column:
    """The WARC/1.1 header of a row of ``id``, ``url``, ``bytes``, ``sha1`` and ``refers_to``."""
    revisit = F.col("refers_to").isNotNull()
    lines = [
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("id").cast("string"), F.lit(">"))),
        _line("WARC-Date", F.lit(captured_at)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n")),
        _line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("bytes"))),
        F.lit("\r\n"),
    ]
    return F.concat_ws("", *lines)


def write_archive(
    pages: DataFrame, folder: str, id_column: str = "page_id", url: str = "url", payload: str = "html", captured_at: str = "1970-01-01T00:00:00Z"
) -> None:
    """Write the ``headers`` and ``payloads`` tables of a new archive under ``folder``.

    Of records with equal payloads of at least ``MIN_REVISIT_BYTES`` the one with the largest id is
    the response and the others revisit it.  A null payload is empty; a null url has no header line.
    """
    body = F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_column).alias("id"), F.col(url).alias("url"), body.alias("payload"))
    rows = rows.select("*", F.unhex(F.sha2("payload", 256)).alias("digest"))
    once = rows.groupBy("digest").agg(F.first("payload").alias("payload"))
    once.write.option("compression", "zstd").parquet(f"{folder}/payloads")
    small = rows.select("id", "url", "digest", F.octet_length("payload").cast("long").alias("bytes"), F.sha1("payload").alias("sha1"))
    latest = small.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.max("id").alias("response_id"), F.count("*").alias("n"))
    headed = small.join(latest.where("n > 1"), "digest", "left")
    headed = headed.withColumn("refers_to", F.when(F.col("id") != F.col("response_id"), F.col("response_id")))
    headed.select("id", "digest", record_header(captured_at).alias("header")).write.parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """``id``, exact ``header`` and full ``payload`` of every record, revisits included.

    A payload whose bytes no longer match their digest stops the read.
    """
    payloads = spark.read.parquet(f"{folder}/payloads")
    intact = F.unhex(F.sha2("payload", 256)) == F.col("digest")
    payloads = payloads.select("digest", F.when(intact, F.col("payload")).otherwise(F.raise_error(F.lit("damaged payload"))).alias("payload"))
    return spark.read.parquet(f"{folder}/headers").join(payloads, "digest").select("id", "header", "payload")


def header_value(header: Column, name: str) -> Column:
    """The value of a header line, or null."""
    found = F.regexp_extract(header, rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(found != "", found)


def record_bytes(header: Column, payload: Column) -> Column:
    """One record as it stands in a WARC file; a revisit carries no payload."""
    body = F.when(header_value(header, "WARC-Type") == "revisit", F.lit(b"")).otherwise(payload)
    return F.concat(F.encode(header, "UTF-8"), body, F.lit(b"\r\n\r\n"))
