"""Content-addressed WARC archive.

Crawls fetch the same payload again and again.  The archive keeps two tables:
``payloads`` holds each distinct payload once under its SHA-256 digest, and
``records`` holds the exact header of every WARC record with the digest of its
payload.  Reading joins them back into the original records and verifies every
stored payload against its digest.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_REVISIT_BYTES = 100
_SAME_PAYLOAD = ("http://netpreserve.org/warc/1.1/revisit/"
                 "identical-payload-digest")
_RECORDS = "page_id bigint, header string, payload_digest string"
_PAYLOADS = "payload_digest string, payload binary"


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing for NULL; line breaks are percent-encoded."""
    value = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"),
                      F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")),
                      F.lit(""))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, folder: str,
                  least_revisit: int = LEAST_REVISIT_BYTES,
                  date: datetime | None = None) -> None:
    """Archive ``pages(page_id, url, html)``, one WARC record per row.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one
    with the smallest id is a ``response`` and the others are ``revisit``
    records that refer to it; smaller payloads are always responses.  A NULL
    html is an empty payload; a NULL url leaves its header line out.  Rows that
    repeat a ``page_id`` give a record each, of the same type.  ``date`` is when
    the pages were captured, by default now.
    """
    date = (date or datetime.now(timezone.utc)).astimezone(timezone.utc)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = pages.select(F.col("page_id").cast("bigint"), "url",
                         payload.alias("payload")).withColumn(
        "payload_digest", F.sha2("payload", 256))
    keyed.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]).write.parquet(f"{folder}/payloads")
    narrow = keyed.select("page_id", "url", "payload_digest",
                          F.octet_length("payload").alias("size"))
    first = narrow.where(F.col("size") >= least_revisit).groupBy(
        "payload_digest").agg(F.min("page_id").alias("first_id"))
    revisit = F.col("page_id") > F.col("first_id")
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_id(F.col("page_id"))),
        _line("WARC-Date", F.lit(date.strftime("%Y-%m-%dT%H:%M:%SZ"))),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Profile", F.when(revisit, _SAME_PAYLOAD)),
        _line("WARC-Refers-To", F.when(revisit, _record_id(F.col("first_id")))),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"),
                                              "payload_digest")),
        _line("Content-Type", F.lit("text/html; charset=utf-8")),
        _line("Content-Length", F.col("size").cast("string")))
    narrow.join(first, "payload_digest", "left").select(
        "page_id", header.alias("header"), "payload_digest"
    ).write.parquet(f"{folder}/records")


def _field(name: str, pattern: str) -> Column:
    value = F.regexp_extract("header", rf"\r\n{name}: {pattern}\r\n", 1)
    return F.when(value != "", value)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archive, with header fields and full payloads.

    Returns ``page_id, record_type, refers_to, payload_digest, payload_bytes,
    header, payload``.  A payload that does not match its digest, or a record
    whose payload is missing, fails the read.
    """
    stored = spark.read.schema(_PAYLOADS).parquet(f"{folder}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("payload_digest"),
                   F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "payload_digest")))
    payloads = stored.select("payload_digest", sound.alias("payload")).select(
        "payload_digest", "payload",
        F.octet_length("payload").cast("bigint").alias("stored_bytes"))
    records = spark.read.schema(_RECORDS).parquet(f"{folder}/records").select(
        _field("WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("bigint")
        .alias("page_id"), _field("WARC-Type", r"(\w+)").alias("record_type"),
        _field("WARC-Refers-To", r"<urn:page:(-?\d+)>").cast("bigint")
        .alias("refers_to"),
        _field("WARC-Payload-Digest", r"sha256:(\w+)").alias("payload_digest"),
        "header")
    present = F.when(F.col("stored_bytes").isNotNull(), F.col("stored_bytes")
                     ).otherwise(F.raise_error(F.concat(
                         F.lit("missing payload "), "payload_digest")))
    return records.join(payloads, "payload_digest", "left").select(
        "page_id", "record_type", "refers_to", "payload_digest",
        present.alias("payload_bytes"), "header", "payload")


def record_bytes(records: DataFrame) -> DataFrame:
    """``(page_id, record)``: the original WARC record, byte for byte.

    A revisit record is rebuilt with its full payload.
    """
    return records.select("page_id", F.concat(
        F.col("header").cast("binary"), F.lit("\r\n").cast("binary"),
        F.col("payload"), F.lit("\r\n\r\n").cast("binary")).alias("record"))
