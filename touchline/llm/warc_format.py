"""Serialise and parse individual WARC records (ISO 28500)."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

GZIP_WBITS = 31

_RECORD_END = b"\r\n\r\n"
_CHUNK_BYTES = _MAX_HEAD_BYTES = 2**20


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of a payload in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, omitting ``None`` fields and percent-encoding characters that could break a header line."""
    headers = {name: value for name, value in fields.items() if value is not None} | {
        "Content-Length": len(block)
    }
    lines = [
        f"{name}: {quote(str(value), safe=punctuation)}"
        for name, value in headers.items()
    ]
    return b"".join(
        ("\r\n".join(["WARC/1.1", *lines]).encode(), _RECORD_END, block, _RECORD_END)
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's header fields, keyed by lower-case name, and its payload (the block without HTTP headers)."""
    header, _, rest = record.partition(_RECORD_END)
    fields = _fields(header)
    block = rest[: int(fields["content-length"])]
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, block.partition(_RECORD_END)[2] if is_http else block


def iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """For each record in an uncompressed stream, yield its header fields and the record as a separate gzip member."""
    while header := _read_header(stream):
        fields = _fields(header)
        compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record has no valid Content-Length")
        parts = [compressor.compress(header)]
        remaining = int(fields["content-length"])
        while remaining:
            if not (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
                raise EOFError("the archive ends inside a record")
            parts.append(compressor.compress(chunk))
            remaining -= len(chunk)
        yield fields, b"".join(
            (*parts, compressor.compress(_RECORD_END), compressor.flush())
        )


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next header and its closing blank line, normalising line endings to CRLF. Return empty bytes at EOF."""
    header = bytearray()
    while line := stream.readline(_MAX_HEAD_BYTES):
        line = line.rstrip(b"\r\n")
        if header or line:
            header += line + b"\r\n"
            if not header.startswith(b"WARC/") or len(header) > _MAX_HEAD_BYTES:
                raise ValueError("expected the header of a WARC record")
            if not line:
                return bytes(header)
    if header:
        raise EOFError("the archive ends inside a header")
    return b""


def _fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}
