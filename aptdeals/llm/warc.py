"""Web archives in which a payload is stored once and later captures refer to it.

Writing: record headers are grouped by payload digest, every capture is joined
to the first one with the same payload, and captures after it become `revisit`
records without a payload. Spark writes the archives as text whose line
separator is the blank line that ends a WARC record. Reading: archives are
parsed record by record, and revisits are joined to the responses they name.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aptdeals.llm.tables import doc_text, written
from aptdeals.session import fresh_folder

#: Payloads below this many bytes are stored every time.
MIN_SHARED_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string"
_END = "\r\n"


def _record_id(page_id):
    digest = F.md5(F.concat(F.lit("page "), page_id.cast("string")))
    parts = [F.substring(digest, start, n) for start, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _field(name: str, value):
    """A header line, or nothing when the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_END)), F.lit(""))


def archive_records(pages: DataFrame) -> DataFrame:
    """The text of one WARC record per row of `pages` (page_id, url, html)."""
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace(F.col("url").cast("string"), r"[\s\p{Cntrl}]", "%20").alias("uri"),
        doc_text("html").alias("payload"),
    )
    rows = rows.withColumns({"size": F.octet_length("payload"), "digest": F.sha2(F.encode("payload", "UTF-8"), 256)})
    first = (
        rows.where(F.col("size") >= MIN_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("captures"))
        .where("captures > 1")
        .select("digest", "first_id")
    )
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}"),
        _field("Content-Length", F.col("size")),
        F.lit(_END),
    )
    block_size = F.octet_length(http) + F.when(revisit, F.lit(0)).otherwise(F.col("size"))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    header = F.concat(
        F.lit(f"WARC/1.1{_END}"),
        _field("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _field("WARC-Record-ID", F.coalesce(_record_id(F.col("page_id")), F.lit("<urn:page:none>"))),
        _field("WARC-Date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", F.col("uri")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _field("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        _field("WARC-Refers-To", F.when(revisit, _record_id(F.col("first_id")))),
        _field("Page-Id", F.col("page_id")),
        _field("Refers-To-Page-Id", F.when(revisit, F.col("first_id"))),
        _field("Content-Type", F.lit("application/http;msgtype=response")),
        _field("Content-Length", block_size),
        F.lit(_END),
    )
    payload = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    return rows.join(first, "digest", "left").select(F.concat(header, http, payload).alias("record"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Writes `pages` as gzipped WARC files into the new folder `folder`.

    Of equal payloads of at least 100 bytes the smallest page_id is stored as
    a response and the others as revisits of it; smaller payloads are stored
    every time. A null html is an empty payload. A page_id that repeats with
    its payload gives a response each time. An archive holds a partition of the
    join by digest, which adaptive execution keeps near its advisory size. A file
    is one gzip stream; tools that seek to single records need it compressed
    again with a member for each record."""
    archive_records(pages).write.option("lineSep", _END * 2).option("compression", "gzip").text(folder)


def parse_archive(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, payload) of each record of an open archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        yield fields, block[block.index(b"\r\n\r\n") + 4 :]


def _read_files(batches):
    for batch in batches:
        for content in batch["content"]:
            rows = []
            for fields, payload in parse_archive(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))):
                stored = fields["warc-type"] == "response"
                rows.append(
                    (
                        int(fields["page-id"]) if "page-id" in fields else None,
                        fields["warc-type"],
                        int(fields["refers-to-page-id"]) if "refers-to-page-id" in fields else None,
                        len(payload) if stored else None,
                        hashlib.sha256(payload).hexdigest() if stored else fields["warc-payload-digest"].removeprefix("sha256:"),
                    )
                )
            columns = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"]
            frame = pd.DataFrame(rows, columns=columns)
            yield frame.astype({c: "Int64" for c in ("page_id", "refers_to", "payload_bytes")})


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in `folder`: page_id, payload_bytes,
    payload_digest, record_type, refers_to. A revisit takes size and digest
    from the response it refers to."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    records = written(files.mapInPandas(_read_files, RECORD_SCHEMA), "archive-records")
    originals = (
        records.where("record_type = 'response'")
        .groupBy(F.col("page_id").alias("refers_to"), "payload_digest")
        .agg(F.max("payload_bytes").alias("original_bytes"))
    )
    return records.join(originals, ["refers_to", "payload_digest"], "left").select(
        "page_id",
        F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


def archived(pages: DataFrame) -> DataFrame:
    """Writes `pages` to a new folder of archives and reads them back."""
    folder = fresh_folder(pages.sparkSession, "archives")
    write_archives(pages, folder)
    return read_archives(pages.sparkSession, folder)
