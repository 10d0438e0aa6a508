"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping

_LINE_END = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_READ_BYTES = 16 * 1024 * 1024
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_CHUNK_END_PATTERN = re.compile(rb"\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")


class CorruptRecordError(ValueError):
    """Raised when a record or archive is malformed. The message describes the problem."""


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one record, omitting header ``fields`` whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return b"".join([header.encode(), block, _LINE_END, _LINE_END])


def split_archive(content: bytes) -> Iterator[tuple[str, dict[str, str], bytes]]:
    """Yield (header text, parsed fields, block) for each record in a plain or gzipped file."""
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for version_line in stream:
            if version_line.isspace():
                continue
            if not version_line.startswith(b"WARC/"):
                raise CorruptRecordError("not a record")
            lines = []
            while (line := stream.readline()).strip():
                lines.append(line)
            header = b"".join(lines).decode(errors="replace")
            fields = parse_fields(header)
            yield header, fields, _read_exactly(
                stream, parse_int_field(fields, "content-length")
            )
    except (EOFError, OSError, zlib.error) as error:
        raise CorruptRecordError("broken compression") from error


def parse_fields(header: str) -> dict[str, str]:
    """Parse a WARC or HTTP header's ``Name: value`` lines into a dict keyed by lowercase name."""
    lines = (
        line.partition(":")
        for line in _HEADER_FOLD_PATTERN.sub(" ", header).split("\n")
    )
    return {name.lower(): value.strip() for name, colon, value in lines if colon}


def parse_int_field(fields: Mapping[str, str], name: str) -> int | None:
    """Parse an integer field. Return None if it is missing, invalid or could overflow 64 bits."""
    value = fields.get(name, "")
    return int(value) if value.isdecimal() and len(value) <= 18 else None


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with ``Transfer-Encoding: chunked``."""
    chunks = [
        payload[pos : pos + chunk_bytes] for pos in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def split_response(block: bytes) -> tuple[bytes, bytes]:
    """Return an HTTP message's raw body and its payload with any chunked encoding removed."""
    header, *rest = _BLANK_LINE_PATTERN.split(block, maxsplit=1)
    if not rest:
        raise CorruptRecordError("no end of the HTTP header")
    encoding = parse_fields(header.decode("latin-1")).get("transfer-encoding", "")
    return rest[0], (
        _decode_chunked(rest[0]) if encoding.lower().endswith("chunked") else rest[0]
    )


def matches_digest(data: bytes, labelled_digest: str) -> bool:
    """Check ``data`` against ``algorithm:value``, in hex or base32. Unknown algorithms pass."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, data).digest()
    if expected == digest.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body. Chunk extensions and trailer fields are skipped."""
    chunks, pos = [], 0
    while header := _CHUNK_HEADER_PATTERN.match(body, pos):
        size = int(header[1], 16)
        if size == 0:
            return b"".join(chunks)
        end = min(header.end() + size, len(body))
        if not (terminator := _CHUNK_END_PATTERN.match(body, end)):
            break
        chunks.append(body[header.end() : end])
        pos = terminator.end()
    raise CorruptRecordError("broken chunk framing")


def _read_exactly(stream: io.BufferedIOBase, length: int | None) -> bytes:
    """Read exactly ``length`` bytes, in chunks so a corrupt length cannot over-allocate memory."""
    if length is None:
        raise CorruptRecordError("no content length")
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise CorruptRecordError("truncated record")
    return b"".join(chunks)
