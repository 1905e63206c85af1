"""Serialize and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

READ_BYTES = 1 << 16
# Members that exceed this decompressed size are reported as errors instead of loaded into memory.
MAX_RECORD_BYTES = 1 << 30

_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class Record:
    """A parsed WARC record. If the data at ``offset`` is invalid, ``error`` gives the reason.

    Header names are lowercased.
    """

    offset: int
    headers: Mapping[str, str] = field(default_factory=dict)
    http_headers: Mapping[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def compute_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def compress_gzip_member(data: bytes) -> bytes:
    return zlib.compress(data, wbits=_GZIP_WBITS)


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block's digest and length to the given headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def read_records(
    stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record]:
    """Read an archive sequentially, keeping one record in memory at a time.

    A corrupt gzip member yields one record with ``error`` set, and reading resumes at the next
    member that decompresses successfully.
    """
    offset, buffer, is_recovering = 0, b"", False
    while buffer := buffer or stream.read(READ_BYTES):
        try:
            data, compressed_size, buffer = _inflate_member(
                stream, buffer, max_record_bytes
            )
        except zlib.error as error:
            if not is_recovering:
                yield Record(offset, error=f"damaged gzip member: {error}")
            (offset, buffer), is_recovering = (
                _find_next_member(stream, offset + 1),
                True,
            )
            continue
        yield from _parse_member(data, offset)
        offset = offset + compressed_size
        is_recovering = False


def _inflate_member(
    stream: BinaryIO, buffer: bytes, max_bytes: int
) -> tuple[bytes, int, bytes]:
    """Decompress one gzip member and return its content, compressed size and unconsumed bytes."""
    inflater = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    output_size = 0
    input_size = 0
    while not inflater.eof:
        chunk = buffer or stream.read(READ_BYTES)
        buffer = b""
        if not chunk:
            raise zlib.error("the file ends inside it")
        parts.append(inflater.decompress(chunk, max_bytes + 1 - output_size))
        output_size = output_size + len(parts[-1])
        input_size = input_size + len(chunk)
        if output_size > max_bytes:
            raise zlib.error(f"it holds more than {max_bytes} bytes")
    return b"".join(parts), input_size - len(inflater.unused_data), inflater.unused_data


def _find_next_member(stream: BinaryIO, offset: int) -> tuple[int, bytes]:
    """Scan from ``offset`` for a gzip header and return its offset and the bytes read from it."""
    stream.seek(offset)
    window = b""
    while chunk := stream.read(READ_BYTES):
        overlap = window[1 - len(_GZIP_MAGIC) :]
        offset = offset + len(window) - len(overlap)
        window = overlap + chunk
        if (magic_index := window.find(_GZIP_MAGIC)) >= 0:
            return offset + magic_index, window[magic_index:]
    return offset, b""


def _parse_member(data: bytes, offset: int) -> Iterator[Record]:
    """Frame records by their Content-Length, so that a block may hold any bytes."""
    start = 0
    while start < len(data):
        header_end = data.find(_BLANK_LINE, start)
        if header_end < 0 or not data.startswith(b"WARC/", start):
            yield Record(offset, error="not a WARC record")
            return
        headers = _parse_headers(data[start:header_end])
        length = headers.get("content-length", "")
        block_start = header_end + len(_BLANK_LINE)
        is_valid_length = length.isascii() and length.isdigit() and len(length) < 19
        if not is_valid_length or not data.startswith(
            _BLANK_LINE, block_start + int(length)
        ):
            yield Record(
                offset, headers, error="Content-Length does not frame the block"
            )
            return
        yield _build_verified_record(
            offset, headers, data[block_start : block_start + int(length)]
        )
        start = block_start + int(length) + len(_BLANK_LINE)


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    """Parse the header fields after the start line, unfolding continuation lines."""
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _build_verified_record(
    offset: int, headers: dict[str, str], block: bytes
) -> Record:
    http_headers, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        http_header_bytes, _, payload = block.partition(_BLANK_LINE)
        http_headers = _parse_headers(http_header_bytes)
    # Revisit and truncated records lack the full payload, so its digest can't be verified.
    has_full_payload = (
        headers.get("warc-type") != "revisit" and "warc-truncated" not in headers
    )
    error = _get_digest_error("block", headers, block)
    if has_full_payload and not error:
        error = _get_digest_error("payload", headers, payload)
    return Record(offset, headers, http_headers, payload, error)


def _get_digest_error(part: str, headers: Mapping[str, str], data: bytes) -> str | None:
    """Verify the declared Base32 or hex digest, if any, and return an error message or None."""
    declared_digest = headers.get(f"warc-{part}-digest")
    if declared_digest is None:
        return None
    label, _, value = declared_digest.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return f"unknown {part} digest algorithm {label}"
    digest = hashlib.new(algorithm, data).digest()
    encoded_digests = (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )
    return (
        None
        if value.upper().rstrip("=") in encoded_digests
        else f"{part} digest mismatch"
    )
