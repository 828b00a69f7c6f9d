"""Deduplicated web archives: repeated payloads become revisit records.

Headers alone (id, url, digest, length) are shuffled by payload digest to find,
for every payload, the record that keeps it; the others are joined to it and
become revisits, which name it instead of repeating the payload. Records are
then written with fresh headers as gzipped WARC 1.1 files of bounded size by
Spark's own writer, so a lost task leaves no half archive. Reading goes by each record's
length and checks every payload against its digest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from orderlens.session import run_dir, stored

ARCHIVE_BYTES = 32 * 1024 * 1024
# Copies of a row are numbered in blocks, so that no array grows with their number.
COPY_BLOCK = 10_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CRLF = "\r\n"
ID_PREFIX = "urn:capture:"
# Digits of base 32 as Spark's conv() writes them, and as WARC digests do.
CONV_DIGITS, BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

RECORD = StructType([
    StructField("record_id", StringType()), StructField("url", StringType()), StructField("record_type", StringType()),
    StructField("payload_bytes", LongType()), StructField("payload_digest", StringType()),
    StructField("refers_to", StringType()), StructField("payload", BinaryType())])


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in bare upper-case base 32: 40 bits, ten hex digits, make eight characters."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), CONV_DIGITS, BASE32_DIGITS)


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``headers`` with record_type and, for revisits, refers_to and refers_to_url.

    ``headers`` has id, url, digest and payload_bytes. Of records with equal
    payloads of at least ``min_bytes`` bytes the one with the largest id is the
    response, of several with that id the one with the largest url; all smaller
    payloads are responses. A null id is never referred to; where a payload has no
    other, all its records are responses.
    """
    originals = (headers.where((F.col("payload_bytes") >= min_bytes) & F.col("id").isNotNull())
                 .groupBy("digest").agg(F.max(F.struct("id", "url")).alias("original")))
    is_original = F.col("id").eqNullSafe(F.col("original.id")) & F.col("url").eqNullSafe(F.col("original.url"))
    revisit = ~is_original & F.col("original").isNotNull() & (F.col("payload_bytes") >= min_bytes)
    return (headers.join(originals, "digest", "left").withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(revisit, F.col("original.id")))
            .withColumn("refers_to_url", F.when(revisit, F.col("original.url"))).drop("original"))


def _record(page: Column, digest: Column, url: Column, copy: Column) -> Column:
    """A record's name: no two records of a run share it, however often a page's row repeats."""
    place = F.coalesce(F.substring(F.sha1(url), 1, 12), F.lit("-"))
    return F.concat_ws(":", F.concat_ws(".", digest, place, copy.cast("string")), page.cast("string"))


def _line(name: str, value: Column) -> Column:
    """A header line, or null for a null value; line breaks and tabs in it are removed, as in urls."""
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n\t]", ""))


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", payload: str = "html",
                   min_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one record per row of ``pages`` to WARC files below ``path``.

    The payload is the text in UTF-8, empty for null. Rows equal in id, url and
    payload become one response and revisits to it. Files hold about
    ``archive_bytes`` bytes before compression, more only if a single record does.
    """
    body = F.coalesce(F.col(f"`{payload}`"), F.lit(""))
    taken = pages.select(F.col(f"`{page_id}`").alias("id"), F.col(f"`{url}`").alias("url"), body.alias("payload"),
                         base32_sha1(body).alias("digest"), F.octet_length(body).cast("long").alias("payload_bytes"))
    headers = stored(taken.drop("payload"), "warc_headers")
    total = headers.agg(F.sum(F.col("payload_bytes") + 600)).first()[0] or 0
    page = [F.col(c) for c in ("id", "digest", "url")]
    first = _record(*page, F.lit(1))
    once = headers.groupBy("id", "url", "digest", "payload_bytes").agg(F.count(F.lit(1)).alias("copies"))
    kinds = resolve_revisits(once, min_bytes).select(first.alias("record"), "copies", "record_type", "refers_to", "refers_to_url")
    records = (taken.withColumn("record", first).repartition(int(total // archive_bytes) + 1, "record")
               .dropDuplicates(["record"]).join(kinds, "record")
               .withColumn("from_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies", F.lit(COPY_BLOCK).cast("long"))))
               .withColumn("copy", F.explode(F.sequence("from_copy", F.least("copies", F.col("from_copy") + COPY_BLOCK - 1)))))
    # Further copies of a response refer to it; those of a revisit refer to where it does.
    again = (F.col("copy") > 1) & F.col("id").isNotNull() & (F.col("payload_bytes") >= min_bytes) & (F.col("record_type") == "response")
    records = (records.withColumn("refers_to_url", F.when(again, F.col("url")).otherwise(F.col("refers_to_url")))
               .withColumn("refers_to", F.when(again, F.col("id")).otherwise(F.col("refers_to")))
               .withColumn("record_type", F.when(again, "revisit").otherwise(F.col("record_type")))
               .withColumn("record", _record(*page, F.col("copy"))))
    original = _record(F.col("refers_to"), F.col("digest"), F.col("refers_to_url"), F.lit(1))

    http = F.concat_ws(CRLF, F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"),
                       _line("Content-Length", F.col("payload_bytes").cast("string")), F.lit(CRLF))
    revisit = F.col("record_type") == "revisit"
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    head = F.concat_ws(
        CRLF, F.lit("WARC/1.1"), _line("WARC-Type", F.col("record_type")),
        F.concat(F.lit(f"WARC-Record-ID: <{ID_PREFIX}"), F.col("record"), F.lit(">")),
        _line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{ID_PREFIX}"), original, F.lit(">"))),
        _line("WARC-Refers-To-Target-URI", F.col("refers_to_url")),
        F.lit("Content-Type: application/http; msgtype=response"),
        _line("Content-Length", F.octet_length(block).cast("string")), F.lit(CRLF))
    records.select(F.concat(head, block).alias("value")).write.text(path, compression="gzip", lineSep=CRLF * 2)


def _headers(data: bytes) -> dict[str, str]:
    lines = data.decode("utf-8", "replace").split(CRLF)[1:]
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}


def _page(record_id: str | None) -> str | None:
    """The page id in a record id; null for a page without one."""
    _, colon, page = (record_id or "").strip("<>").removeprefix(ID_PREFIX).partition(":")
    return page if colon else None


def parse_archive(data: bytes, with_payload: bool = True) -> Iterator[tuple]:
    """Records of one archive in the order of ``RECORD``; record ids are those of the pages."""
    at = 0
    while at < len(data):
        start = data.index(b"\r\n\r\n", at) + 4
        head = _headers(data[at:start - 4])
        end = start + int(head["content-length"])
        body = data.index(b"\r\n\r\n", start, end) + 4
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        payload = None
        if head["warc-type"] == "response":
            payload = data[body:end]
            if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"payload of {head['warc-record-id']} does not match its digest")
        yield (_page(head["warc-record-id"]), head.get("warc-target-uri"), head["warc-type"],
               int(_headers(data[start:body - 4])["content-length"]), digest, _page(head.get("warc-refers-to")),
               payload if with_payload else None)
        at = end + 4


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of the archives below ``path``, with the columns of ``RECORD``.

    A revisit has the length and digest of the payload it refers to, and no payload.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                yield pd.DataFrame(parse_archive(gzip.decompress(data), with_payload), columns=RECORD.fieldNames())

    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
            .mapInPandas(parse, RECORD))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated archives, and report their records as read back."""
    path = f"{run_dir(spark, 'page_archive')}/warc"
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return read_archives(spark, path, with_payload=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "url")
