"""Write web pages to WARC archives with payload deduplication, and read and verify archives."""

import string
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from fridayrank.llm.arrays import iter_text_slices
from fridayrank.llm.tasks import Batches
from fridayrank.llm.warc_format import (
    MAX_RECORD_BYTES,
    Record,
    compute_digest,
    format_record,
    compress_gzip_member,
    read_records,
)
from fridayrank.operators.joins import join_skewed
from fridayrank.storage.files import Files

# Archive size limit. Each task holds one archive in memory at a time when writing or reading.
ARCHIVE_BYTES = 32 << 20

# Opens a file URI as a readable, seekable stream.
FileOpener = Callable[[str], BinaryIO]

# WARC extension headers for the page ID and, on revisit records, the original page's ID.
PAGE_ID_HEADER = "WARC-Page-ID"
REFERS_TO_PAGE_ID_HEADER = "WARC-Refers-To-Page-ID"

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BATCH_BYTES = 4 << 20
_RECORD_OVERHEAD_BYTES = 1024


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one WARC record per row to ``*.warc.gz`` files in a new directory.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is written as a
    response record and the rest as revisit records that refer to it. Rows with that same ID or a
    null ID are also written as responses.

    Missing URLs are replaced with a URN, and characters that are invalid in a header are
    percent-encoded. Files are limited to ``archive_bytes`` unless a single record is larger.
    """
    payload = coalesce(col(html_col).cast("binary"), lit(b""))
    hashed_df = pages.select(
        col(id_col).cast("long").alias("id"),
        col(url_col).alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    originals_df = (
        hashed_df.where(
            col("id").isNotNull() & (length("payload") >= min_revisit_bytes)
        )
        .groupBy("content")
        .agg(F.min(struct("id", "url")).alias("original"), count("*").alias("pages"))
        .where(col("pages") > 1)
        .drop("pages")
    )
    stamp = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    archives_df = join_skewed(hashed_df, originals_df, "content", "left").mapInArrow(
        partial(_build_archives, stamp, archive_bytes), "archive binary"
    )
    # Spark's text writer supports any file system, commits only successful tasks and writes bytes
    # unchanged. It always appends a line separator, so use that as each archive's final zero byte.
    writer = archives_df.select(col("archive").cast("string")).write.options(
        maxRecordsPerFile=1
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    files = Files(pages.sparkSession, output_dir)
    for name in files.names(output_dir):
        files.publish(
            f"{output_dir}/{name}", f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
        )


def _build_archives(stamp: str, archive_bytes: int, batches: Batches) -> Batches:
    """Yield one row per archive, omitting the final zero byte that the text writer appends."""

    def to_record_batch(archive: bytearray) -> pa.RecordBatch:
        # A gzip member ends with the most significant byte of its uncompressed size. If that is
        # nonzero, append an empty member so that the archive ends with a zero byte.
        archive += compress_gzip_member(b"") if archive[-1] else b""
        return pa.record_batch(
            {"archive": pa.array([memoryview(archive)[:-1]], pa.binary())}
        )

    archive = bytearray()
    for member in _iter_gzip_members(stamp, batches):
        if archive and len(archive) + len(member) > archive_bytes:
            yield to_record_batch(archive)
            archive = bytearray()
        archive += member
    if archive:
        yield to_record_batch(archive)


def _iter_gzip_members(stamp: str, batches: Batches) -> Iterator[bytes]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["payload"]):
            for page in batch[row_slice].to_pylist():
                yield compress_gzip_member(_format_page_record(stamp, **page))


def _format_page_record(
    stamp: str,
    id: int | None,
    url: str | None,
    payload: bytes,
    content: bytes,
    original: dict | None,
) -> bytes:
    def build_record_id(page_id: int | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{stamp} {page_id} {content.hex()}').urn}>"

    def build_target_uri(page_id: int | None, page_url: str | None) -> str:
        return quote(page_url or f"urn:page:{page_id}", safe=string.punctuation)

    http_header_bytes = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(id),
        "WARC-Date": stamp,
        "WARC-Target-URI": build_target_uri(id, url),
        "WARC-Payload-Digest": compute_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if id is not None:
        headers[PAGE_ID_HEADER] = id
    if id is None or original is None or original["id"] == id:
        return format_record(headers, http_header_bytes + payload)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": build_record_id(original["id"]),
        "WARC-Refers-To-Target-URI": build_target_uri(original["id"], original["url"]),
        "WARC-Refers-To-Date": stamp,
        REFERS_TO_PAGE_ID_HEADER: original["id"],
    }
    return format_record(headers, http_header_bytes)


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    max_record_bytes: int = MAX_RECORD_BYTES,
    open_file: FileOpener | None = None,
) -> DataFrame:
    """Read the ``*.warc.gz`` files at ``path`` into one ``RECORD_SCHEMA`` row per record.

    Each file is read sequentially by one task. ``offset`` is the start of the record's gzip member.
    ``error`` is null if the record is framed correctly and its digests match. Corrupt data and
    members that decompress to more than ``max_record_bytes`` produce an error row, and subsequent
    records are still read. Empty files produce no rows.

    By default, Spark loads each file into memory using the session's file systems and credentials.
    To stream archives that are too large for that, pass ``open_file``, e.g. ``open_with_pyarrow``.
    """
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    return files_df.select("path", *([] if open_file else ["content"])).mapInArrow(
        partial(_read_files, open_file, max_record_bytes),
        from_arrow_schema(RECORD_SCHEMA),
    )


def open_with_pyarrow(uri: str) -> BinaryIO:
    """Open a file with PyArrow's file systems, which ignore the Spark session's configuration."""
    filesystem, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return filesystem.open_input_file(path)


def _read_files(
    open_file: FileOpener | None, max_record_bytes: int, batches: Batches
) -> Batches:
    rows, buffered_bytes = [], 0
    for path, stream in _open_streams(open_file, batches):
        with stream:
            for record in read_records(stream, max_record_bytes):
                rows.append(_record_to_row(path, record))
                buffered_bytes += len(record.payload or b"") + _RECORD_OVERHEAD_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _open_streams(
    open_file: FileOpener | None, batches: Batches
) -> Iterator[tuple[str, BinaryIO]]:
    for batch in batches:
        for row_index, path in enumerate(batch["path"].to_pylist()):
            if open_file:
                yield path, open_file(path)
            else:
                yield path, pa.BufferReader(batch["content"][row_index].as_buffer())


def _record_to_row(path: str, record: Record) -> dict:
    return {
        **vars(record),
        "path": path,
        "record_type": record.headers.get("warc-type"),
        "url": record.headers.get("warc-target-uri"),
    }
