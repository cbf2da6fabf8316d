"""Write web pages to dictionary-compressed WARC archives with deduplicated payloads, and read them back."""

import datetime
import re
import struct
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, sha2, unhex

from tagatlas.llm.batches import (
    SLICE_BYTES,
    arrow_schema,
    clean_text,
    limit_arrow_batch_size,
    materialize_with_cleanup,
    rebatch_texts,
)
from tagatlas.llm.warc_format import (
    SKIPPABLE_HEADER,
    SKIPPABLE_MAGIC,
    build_archives,
    format_header,
    format_record,
    parse_record,
    payload_digest,
    read_archive,
    split_header,
)
from tagatlas.storage import files

ARCHIVE_BYTES = 32 << 20
COMPRESSION_LEVEL = 3
PARALLEL_RENAMES = 32
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FALLBACK_URL = "about:blank"
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to bigint, payload_bytes bigint,"
    " payload_digest string, payload binary, archive string, offset bigint, length bigint"
)

_INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
# Spark's text writer appends a line feed to every row. This wraps that byte in a skippable frame so readers ignore it.
_LINE_FEED_FRAME = struct.pack(SKIPPABLE_HEADER, SKIPPABLE_MAGIC, 1)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime.datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = COMPRESSION_LEVEL,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``.warc.zst`` files in a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as
    a response record and the others as revisit records. Rows that tie for that id are all responses, and
    null ids sort lowest. A null ``html`` becomes an empty payload, a null or empty ``url`` becomes
    ``about:blank``, and spaces and control characters in URLs are percent-encoded. Other columns are
    ignored, and empty input produces a directory with no records.

    Each archive has its own dictionary, trained on its own records. Spark's writer commits the files,
    so failed or duplicate task attempts leave no output behind. Only digests are aggregated; the pages
    themselves are shuffled only if the table of duplicate payloads is too large to broadcast.
    """
    limit_arrow_batch_size(pages.sparkSession)
    date = (
        (captured_at or datetime.datetime.now())
        .astimezone(datetime.timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(
        pages["page_id"].cast("bigint").alias("page_id"),
        clean_text(pages["url"]).alias("url"),
        clean_text(pages["html"]).alias("text"),
    ).withColumn("content", unhex(sha2("text", 256)))
    duplicate_payloads = materialize_with_cleanup(
        pages.filter(octet_length("text") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )

    def compress_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(date=date, **page)
            for batch in rebatch_texts(batches)
            for page in batch.to_pylist()
        )
        for archive in build_archives(records, archive_bytes, level):
            yield pa.record_batch(
                {"archive": pa.array([archive + _LINE_FEED_FRAME], pa.binary())}
            )

    archives = (
        pages.join(duplicate_payloads, "content", "left")
        .select("page_id", "url", "text", "original")
        .mapInArrow(compress_pages, "archive binary")
    )
    writer = archives.select(col("archive").cast("string")).write
    writer.option("maxRecordsPerFile", 1).text(
        output_dir, compression="none", lineSep="\n"
    )
    _rename_archives(pages.sparkSession, output_dir)


def read_warc(spark: SparkSession, input_dir: str, payloads: bool = True) -> DataFrame:
    """Read the archives in a directory into one ``RECORD_SCHEMA`` row per response or revisit record.

    ``payload_bytes`` and ``payload_digest`` describe the full payload even for a revisit, whose own
    ``payload`` is null. Every stored payload is verified against its digest, then omitted if ``payloads``
    is false. ``archive``, ``offset`` and ``length`` locate the record's frame. Each task holds one
    archive in memory at a time, and a corrupt archive fails the job.
    """
    schema = arrow_schema(RECORD_SCHEMA)

    def decompress_archives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for offset, length, record in read_archive(
                    memoryview(content.as_buffer())
                ):
                    if page := _parse_page_record(record, payloads):
                        rows.append(
                            {
                                **page,
                                "archive": path,
                                "offset": offset,
                                "length": length,
                            }
                        )
                    batch_bytes += len(record)
                    if batch_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        spark.read.format("binaryFile")
        .load(input_dir)
        .select("path", "content")
        .mapInArrow(decompress_archives, RECORD_SCHEMA)
    )


def _rename_archives(spark: SparkSession, output_dir: str) -> None:
    """Rename the part files to use the ``.warc.zst`` extension that other tools expect."""

    def rename_file(name: str) -> None:
        files.rename(spark, output_dir, name, name.removesuffix(".txt") + ".warc.zst")

    with ThreadPoolExecutor(PARALLEL_RENAMES) as pool:
        list(pool.map(rename_file, files.names_in(spark, output_dir, "part-")))


def _format_page_record(
    page_id: int | None, url: str, text: str, original: dict | None, date: str
) -> bytes:
    payload = text.encode()
    digest = payload_digest(payload)
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page_id,
    }
    if original is None or original["page_id"] == page_id:
        return format_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], digest, date
        ),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return format_record(fields | revisit_fields, http_header)


def _record_id(page_id: int | None, url: str, digest: str, date: str) -> str:
    """Build a deterministic record id, so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {digest} {page_id} {url}').urn}>"


def _target_uri(url: str) -> str:
    return _INVALID_URL_CHARS.sub(lambda match: quote(match[0]), url) or FALLBACK_URL


def _parse_page_record(record: bytes, keep_payload: bool) -> dict | None:
    fields, block = parse_record(record)
    if fields["warc-type"] not in ("response", "revisit"):
        return None
    http_fields, payload = split_header(block)
    is_response = fields["warc-type"] == "response"
    declared_digest = fields.get("warc-payload-digest", "")
    digest = (
        payload_digest(payload)
        if is_response
        else declared_digest.removeprefix("sha1:")
    )
    if declared_digest.startswith("sha1:") and declared_digest != f"sha1:{digest}":
        raise ValueError(
            f"The payload of record {fields['warc-record-id']} does not match its digest."
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id,
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": refers_to,
        "payload_bytes": (
            len(payload) if is_response else int(http_fields.get("content-length", 0))
        ),
        "payload_digest": digest,
        "payload": payload if is_response and keep_payload else None,
    }
