"""Serialization and parsing of WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_MAX_LINE_BYTES = 1 << 24
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:[^\n]*\bchunked[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")


class FramingError(ValueError):
    """Raised for malformed input. The message is the fault code."""


def http_headers(content_type: str) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nTransfer-Encoding: chunked\r\n\r\n".encode()


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def http_payload(block: bytes) -> bytes:
    """Return an HTTP response body, decoding any chunked encoding. Chunk extensions and trailers are ignored."""
    separator = _END_OF_HEADERS.search(block)
    if not separator or not block.startswith(b"HTTP/"):
        raise FramingError("bad_http")
    if not _CHUNKED.search(block, 0, separator.start()):
        return block[separator.end() :]
    chunks, offset = [], separator.end()
    while size_line := _CHUNK_SIZE.match(block, offset):
        chunk_end = size_line.end() + int(size_line[1], 16)
        if chunk_end == size_line.end():
            return b"".join(chunks)
        if not (terminator := _LINE_END.match(block, chunk_end)):
            break
        chunks.append(block[size_line.end() : chunk_end])
        offset = terminator.end()
    raise FramingError("bad_chunks")


def has_digest_mismatch(
    expected_digest: str | None, payload: bytes, block: bytes
) -> bool:
    """Return whether the payload fails verification against an "algorithm:value" digest in hex or base32.

    Some crawlers hash the body with its chunked encoding intact, so that is accepted too. Unsupported digest
    formats are never reported as mismatches.
    """
    algorithm, _, expected = (
        (expected_digest or "").lower().replace("-", "").rstrip("=").partition(":")
    )
    if algorithm not in _DIGEST_ALGORITHMS:
        return False

    def digest_differs(content: bytes) -> bool:
        digest = hashlib.new(algorithm, content, usedforsecurity=False).digest()
        encoded_digests = (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        )
        return any(
            len(actual) == len(expected) and actual != expected
            for actual in encoded_digests
        )

    return digest_differs(payload) and digest_differs(
        _END_OF_HEADERS.split(block, maxsplit=1)[-1]
    )


def compressed_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one record as a standalone gzip member, omitting header fields whose value is None."""
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header.encode(),
        len(block),
        block,
    )
    return zlib.compress(record, 1, wbits=31)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while (
        line := stream.readline(_MAX_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields


def parse_int64(text: str | None) -> int | None:
    """Parse a signed 64-bit integer, returning None if the value is missing, invalid or out of range."""
    number = int(text) if text and re.fullmatch(r"-?[0-9]{1,19}", text) else None
    return number if number is not None and -(2**63) <= number < 2**63 else None


def _read_block(stream: BinaryIO, length: int) -> bytes:
    # Cap each read so that a corrupt length cannot trigger a huge allocation.
    parts = []
    while length and (part := stream.read(min(length, _MAX_LINE_BYTES))):
        parts.append(part)
        length -= len(part)
    return b"".join(parts)


def read_records(
    stream: BinaryIO,
) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    """Yield each record's header fields (keyed by lowercase name), block and fault code, if any.

    After a malformed record, parsing resumes at the next WARC version line. A decompression error stops
    reading and yields a final `bad_compression` entry.
    """
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            if line.startswith(b"WARC/"):
                fields = _read_fields(stream)
                length = parse_int64(fields.get("content-length"))
                if length is None or length < 0:
                    yield fields, b"", "bad_header"
                else:
                    block = _read_block(stream, length)
                    yield fields, block, None if len(block) == length else "truncated"
    except (EOFError, zlib.error, gzip.BadGzipFile):
        yield {}, b"", "bad_compression"
