"""WARC archives without repeated payloads.

Only headers travel to find pages with equal payloads: the payload's digest and the page. The first page of each group
is written as a response record with its payload, the others as revisit records that refer to it. Archives are written
by Spark's text writer, whose line separator is the end of a record, so their commit survives lost tasks and executors.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.storage import new_folder

#: Shorter payloads are always stored: a revisit record would save nothing.
LEAST_BYTES = 100
#: About as large as an archive file gets, since readers take a file as a whole.
ARCHIVE_BYTES = 32 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELDS = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
           "refers_to long, payload binary")


def _field(name: str, value: Column | str) -> Column:
    """A header line; none where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n")),
                      F.lit(""))


def _record_id(page_id: Column, digest: Column) -> Column:
    """A record's identifier, the same whenever the page is written."""
    name = F.md5(F.concat_ws(" ", page_id.cast("string"), digest))
    return F.regexp_replace(name, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>")


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record for every page (page_id, url, html) to uncompressed WARC files in a new folder.

    The payload is the html in UTF-8; null is empty. Of pages with equal payloads of at least ``LEAST_BYTES``, the one
    with the smallest page_id is the response; rows that repeat that page_id are responses, too. Null page_ids count
    as larger than any other.
    """
    spark, html = pages.sparkSession, F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", F.regexp_replace("url", r"[\x00-\x20\x7f]+", "%20").alias("url"), html.alias("html"))
    described = pages.withColumns({"digest": F.sha2("html", 256), "bytes": F.octet_length("html")})
    originals = (described.where(F.col("bytes") >= LEAST_BYTES).groupBy("digest")
                 .agg(F.min("page_id").alias("original"), F.min_by("url", "page_id").alias("original_url"),
                      F.count("*").alias("pages"))
                 .where("pages > 1 and original is not null").drop("pages"))
    # Stored, its true size is known: Spark sends a small table to all tasks and the payloads need not move.
    originals.write.parquet(index := new_folder(spark, "archive-originals"))
    mean = described.agg(F.avg("bytes")).first()[0] or 0

    joined = described.join(spark.read.parquet(index), "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    payload = F.when(revisit, "").otherwise(F.col("html"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_id(F.col("page_id"), F.col("digest"))),
        _field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                          "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _field("WARC-Page-ID", F.col("page_id").cast("string")),
        _field("WARC-Profile", F.when(revisit, _PROFILE)),
        _field("WARC-Refers-To", F.when(revisit, _record_id(F.col("original"), F.col("digest")))),
        _field("WARC-Refers-To-Target-URI", F.when(revisit, F.col("original_url"))),
        _field("WARC-Refers-To-Page-ID", F.when(revisit, F.col("original").cast("string"))),
        _field("Content-Type", "application/http; msgtype=response"),
        _field("Content-Length", (F.octet_length(http) + F.octet_length(payload)).cast("string")),
        F.lit("\r\n"), http, payload)
    (joined.select(record.alias("value")).write.option("lineSep", "\r\n\r\n")
     .option("maxRecordsPerFile", int(ARCHIVE_BYTES // (mean + 1000)) + 1).text(folder))


def records(content: bytes) -> Iterator[dict]:
    """The page records of an archive file, gzipped or not; payloads are found by their stated length."""
    if content.startswith(b"\x1f\x8b"):
        content = gzip.decompress(content)
    at = content.find(b"WARC/")
    while at >= 0:
        body = content.index(b"\r\n\r\n", at) + 4
        lines = content[at : body - 4].decode().split("\r\n")[1:]
        fields = {name.lower(): value for name, value in (line.split(": ", 1) for line in lines)}
        end = body + int(fields["content-length"])
        kind = fields["warc-type"]
        if kind in ("response", "revisit"):
            payload = content[content.index(b"\r\n\r\n", body) + 4 : end] if kind == "response" else None
            number = {k: int(v) for k, v in fields.items() if k in ("warc-page-id", "warc-refers-to-page-id")}
            yield {"page_id": number.get("warc-page-id"), "url": fields.get("warc-target-uri"), "record_type": kind,
                   "payload_bytes": None if payload is None else len(payload),
                   "payload_digest": (fields["warc-payload-digest"].removeprefix("sha256:") if payload is None
                                      else hashlib.sha256(payload).hexdigest()),
                   "refers_to": number.get("warc-refers-to-page-id"), "payload": payload}
        at = content.find(b"WARC/", end)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all archive files in a folder.

    Columns: page_id, url, record_type, payload_bytes and payload_digest (of the payload as stored; a revisit has no
    bytes and the digest in its header), refers_to and, if asked for, the payload.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                part: list[dict] = []
                for record in records(content.as_py()):
                    part.append(record if payloads else record | {"payload": None})
                    if len(part) == 256:
                        yield pa.RecordBatch.from_pylist(part, kind)
                        part = []
                yield pa.RecordBatch.from_pylist(part, kind)

    kind = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                      ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
                      ("payload", pa.binary())])
    files = spark.read.format("binaryFile").load(folder).select("content")
    found = files.mapInArrow(parse, _FIELDS)
    return found if payloads else found.drop("payload")


def resolve_revisits(archived: DataFrame) -> DataFrame:
    """The records with the size of the payload that each revisit refers to, found by its digest."""
    stored = (archived.where("record_type = 'response'").groupBy("payload_digest")
              .agg(F.max("payload_bytes").alias("stored_bytes")))
    return (archived.join(stored, "payload_digest", "left")
            .withColumn("payload_bytes", F.coalesce("payload_bytes", "stored_bytes")).drop("stored_bytes"))


def archives_from_folder(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Archive the folder's pages (by default in a new folder in the shared one) and report what the archives hold."""
    archive = archive or new_folder(spark, "archive")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archive)
    return resolve_revisits(read_archives(spark, archive, payloads=False)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
