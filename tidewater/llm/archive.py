"""A content-addressed archive of web records (WARC 1.1).

Every payload is stored once, under its SHA-256 digest, however many records share it. The records' headers are kept
byte for byte in a table of their own, and joins give back the original records.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.operators.generic import lookup

#: Payloads of fewer bytes are written again rather than referred to.
SHORTEST = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"


class Archive(NamedTuple):
    """The folders of an archive: ``headers`` (``header``, ``payload_digest``) and ``payloads`` (``payload_digest``, ``payload``)."""
    headers: str
    payloads: str


def _digest(payload: Column) -> Column:
    return F.sha2(payload, 256)


def _lines(*lines: Column) -> Column:
    """Header lines, each with its line end; null ones are left out."""
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))


def _field(name: str, value: Column) -> Column:
    """A header line; line ends inside the value become blanks, so that it can't open a line of its own."""
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "))


def page_records(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", shortest: int = SHORTEST) -> DataFrame:
    """A WARC record for each page, as ``header`` and ``payload`` (the ``html`` in UTF-8; null counts as empty).

    Of the pages with equal payloads of at least ``shortest`` bytes, the one with the smallest ``page_id`` is a response, the
    others revisit it: their header names it, and their record has no payload of its own. Smaller payloads are all
    responses. A page without id is a response too, unless it has an equal with one. ``date`` is the time of fetch in every
    header. Adds ``payload_digest`` and ``carries``, whether the record is the first of its payload.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), payload.alias("payload"),
                        _digest(payload).alias("payload_digest"))
    # Only digests are grouped, and only repeated ones are kept and looked up.
    repeated = stored(rows.groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
                      .where("n > 1").drop("n"), "repeated-payloads")
    rows = rows.join(lookup(repeated), "payload_digest", "left")
    first = F.col("first").isNull() | F.col("first").eqNullSafe(F.col("page_id"))
    size = F.octet_length("payload")
    revisit = ~first & (size >= shortest)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"),
                    F.lit("\r\n\r\n"))
    header = _lines(
        F.lit("WARC/1.1"), _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.concat(F.lit(f"<{_PAGE}"), F.coalesce(F.col("page_id").cast("string"), F.uuid()), F.lit(">"))),
        _field("WARC-Date", F.lit(date)), _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        F.when(revisit, _field("WARC-Refers-To", F.concat(F.lit(f"<{_PAGE}"), F.col("first").cast("string"), F.lit(">")))),
        F.when(revisit, _field("WARC-Profile", F.lit(PROFILE))), _field("Content-Type", F.lit("application/http;msgtype=response")),
        _field("Content-Length", (F.octet_length(http) + F.when(revisit, 0).otherwise(size)).cast("string")))
    return rows.select("page_id", F.concat(header, http).cast("binary").alias("header"), "payload", "payload_digest",
                       first.alias("carries"))


def write_archive(records: DataFrame, folder: str) -> Archive:
    """Archive records of ``header``, ``payload`` and ``payload_digest`` in a new ``folder``.

    With a column ``carries``, only the payloads of rows where it is true are looked at; every payload needs one.
    """
    archive = Archive(f"{folder}/headers", f"{folder}/payloads")
    records.select("header", "payload_digest").write.parquet(archive.headers)
    carriers = records.where("carries") if "carries" in records.columns else records
    carriers.select("payload_digest", "payload").dropDuplicates(["payload_digest"]).write.parquet(archive.payloads)
    return archive


def read_payloads(spark: SparkSession, archive: Archive) -> DataFrame:
    """The stored payloads with their size, each checked against its digest; a damaged one raises an error."""
    payloads = spark.read.schema("payload_digest string, payload binary").parquet(archive.payloads)
    sound = F.when(_digest(F.col("payload")) == F.col("payload_digest"), F.octet_length("payload").cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "payload_digest")).cast("bigint"))
    return payloads.withColumn("payload_bytes", sound)


def read_headers(spark: SparkSession, archive: Archive) -> DataFrame:
    """Every record's header with the fields that tell pages apart: ``page_id``, ``record_type`` and ``refers_to``."""
    headers = spark.read.schema("header binary, payload_digest string").parquet(archive.headers)
    text = F.split_part(F.col("header").cast("string"), F.lit("\r\n\r\n"), F.lit(1))

    def field(name: str, value: str) -> Column:
        return F.nullif(F.regexp_extract(text, rf"(?m)^{name}: {value}\r?$", 1), F.lit(""))

    return headers.select("header", "payload_digest", field("WARC-Record-ID", rf"<{_PAGE}(-?\d+)>").cast("bigint").alias("page_id"),
                          field("WARC-Type", r"(\w+)").alias("record_type"),
                          field("WARC-Refers-To", rf"<{_PAGE}(-?\d+)>").cast("bigint").alias("refers_to"))


def restore_records(spark: SparkSession, archive: Archive) -> DataFrame:
    """The original records: ``read_headers`` with the ``payload`` of each, and ``record``, its bytes in a WARC file.

    A revisit's record ends with its header; its payload is that of the record it refers to.
    """
    own = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return (read_headers(spark, archive).join(read_payloads(spark, archive), "payload_digest")
            .withColumn("record", F.concat("header", own, F.lit(b"\r\n\r\n"))))


def archived_pages(spark: SparkSession, archive: Archive) -> DataFrame:
    """What the archive holds of each page: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    Payloads are read and checked once each; only their sizes are joined with the headers.
    """
    sizes = stored(read_payloads(spark, archive).select("payload_digest", "payload_bytes"), "payload-sizes")
    return read_headers(spark, archive).join(lookup(sizes), "payload_digest").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
