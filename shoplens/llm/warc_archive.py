"""A content-addressed archive of WARC records.

The archive is two tables. ``payloads`` holds each distinct payload once, zstd-compressed, under
its SHA-256 digest. ``headers`` holds one row per record: the record's exact header block, the
HTTP header that opens its content, and the digest of its payload. A join rebuilds the records.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

#: Equal payloads from this many bytes on are written as revisits of one response.
REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class WarcArchive:
    headers: str
    payloads: str


@F.pandas_udf(BinaryType())
def compressed(payloads: pd.Series) -> pd.Series:
    pack = zstandard.ZstdCompressor(level=3, write_content_size=True)
    return payloads.map(pack.compress)


@F.pandas_udf(BinaryType())
def decompressed(payloads: pd.Series) -> pd.Series:
    return payloads.map(zstandard.ZstdDecompressor().decompress)


def _record_uri(key: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))


def _fields(*lines: Column) -> Column:
    """Header lines with their line ends; null lines are left out."""
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(name + ": "), value)


def write_archive(
    pages: DataFrame, path: str, captured: str, key: str = "page_id", url: str = "url", body: str = "html"
) -> WarcArchive:
    """Write one record per row of ``pages``; its payload is ``body`` in UTF-8 (null: empty).

    Of the records whose payloads are equal and have ``REVISIT_BYTES`` or more, the one with the
    largest key is the response and the others revisit it. All other records are responses.
    ``captured`` is the capture time that the records state. A null URL gives a record without a
    target. A row without a key revisits like any other, but is never revisited while another
    has a key. Rows that repeat the response's key are responses too. Other columns are ignored.
    """
    archive = WarcArchive(f"{path}/headers", f"{path}/payloads")
    payload = F.coalesce(F.col(body).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), payload.alias("payload"))
    digest = F.sha2("payload", 256)
    rows.select(digest.alias("digest"), compressed("payload").alias("payload")).dropDuplicates(["digest"]).write.option(
        "compression", "uncompressed"
    ).parquet(archive.payloads)

    facts = rows.select("key", "url", digest.alias("digest"), F.sha1("payload").alias("sha1"), F.length("payload").alias("bytes"))
    # Only large payloads that repeat have a response to refer to.
    responses = facts.filter(F.col("bytes") >= REVISIT_BYTES).groupBy("digest").agg(F.max("key").alias("response"), F.count("*").alias("n"))
    facts = facts.join(responses.filter("n > 1").drop("n"), "digest", "left")
    revisits = F.col("response").isNotNull() & ~F.col("key").eqNullSafe(F.col("response"))
    http = _fields(
        F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"), _line("Content-Length", F.col("bytes").cast("string"))
    )
    block = F.length(http) + F.when(revisits, 0).otherwise(F.col("bytes"))
    target = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = _fields(
        F.lit("WARC/1.1"),
        _line("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_uri(F.col("key"))),
        _line("WARC-Date", F.lit(captured)),
        _line("WARC-Target-URI", target),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisits, _line("WARC-Refers-To", _record_uri(F.col("response")))),
        F.when(revisits, _line("WARC-Profile", F.lit(REVISIT_PROFILE))),
        F.lit("Content-Type: application/http; msgtype=response"),
        _line("Content-Length", block.cast("string")),
    )
    facts.select("key", header.alias("header"), http.alias("http"), "digest").write.option("compression", "zstd").parquet(archive.headers)
    return archive


def header_field(header: Column, name: str) -> Column:
    """A field's value in a header block; null where the block has no such field."""
    return F.nullif(F.regexp_extract(header, rf"\r\n{name}: ([^\r]*)\r\n", 1), F.lit(""))


def read_archive(spark: SparkSession, archive: WarcArchive) -> DataFrame:
    """The archive's records: key, header, http (the HTTP header) and payload (whole, of revisits too).

    Each payload is checked against its digest; a damaged one fails the query.
    """
    stored = spark.read.parquet(archive.payloads).select("digest", decompressed("payload").alias("payload"))
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
    damaged = F.raise_error(F.concat(F.lit("Damaged payload "), "digest")).cast("binary")
    stored = stored.select("digest", F.coalesce(intact, damaged).alias("payload"))
    return spark.read.parquet(archive.headers).join(stored, "digest").select("key", "header", "http", "payload")


def record_bytes(records: DataFrame) -> DataFrame:
    """``records`` with the column record: the record as a WARC file has it."""
    revisit = header_field(F.col("header"), "WARC-Type") == "revisit"
    payload = F.when(revisit, F.lit("").cast("binary")).otherwise(F.col("payload"))
    return records.withColumn("record", F.concat(F.col("header").cast("binary"), F.col("http").cast("binary"), payload, F.lit("\r\n\r\n").cast("binary")))
