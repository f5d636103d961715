"""Serialization and parsing of WARC 1.1 (ISO 28500) records."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP = 16 + zlib.MAX_WBITS
_HEADER_END = b"\r\n\r\n"
_READ_BYTES = 1 << 13


class Record(NamedTuple):
    """A record's header ``fields`` (value lists keyed by lowercase name) and content ``block``."""

    fields: dict[str, list[str]]
    block: bytes

    def field(self, name: str) -> str | None:
        """Return the first value of a header field, or ``None`` if it is missing."""
        return self.fields.get(name, [None])[0]


def digest(payload: bytes) -> str:
    """Return the payload's base32 SHA-1 digest with the ``sha1:`` prefix used in WARC files."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_fields(fields: Mapping[str, object]) -> bytes:
    """Serialize fields as header lines, skipping ``None`` values."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return "".join(lines).encode()


def parse_fields(lines: bytes) -> dict[str, list[str]]:
    """Parse header lines into lists by lowercase name, allowing folded lines and repeated names."""
    fields: dict[str, list[str]] = {}
    unfolded = (
        lines.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    for line in unfolded.split("\r\n"):
        name, colon, value = line.partition(":")
        if colon:
            fields.setdefault(name.lower(), []).append(value.strip())
    return fields


def gzip_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member."""
    header = format_fields({**fields, "Content-Length": len(block)})
    record = b"WARC/1.1\r\n" + header + b"\r\n" + block + _HEADER_END
    # Size the compressor's buffers to the record to avoid most of the setup cost for small records.
    window_bits = min(max(len(record).bit_length(), 9), zlib.MAX_WBITS)
    compressor = zlib.compressobj(1, zlib.DEFLATED, 16 + window_bits, window_bits - 7)
    return compressor.compress(record) + compressor.flush()


def read_records(content: bytes | memoryview) -> Iterator[Record]:
    """Yield the records of a plain or gzipped file, raising ``ValueError`` on corrupt data."""
    buffer = bytearray()
    fields = None
    start = 0
    end = 0
    for chunk in _decompress_gzip(memoryview(content).cast("B")):
        buffer += chunk
        while True:
            if fields is None and (header_end := buffer.find(_HEADER_END)) >= 0:
                fields = parse_fields(buffer[:header_end])
                start = header_end + len(_HEADER_END)
                length = fields.get("content-length", [""])[0]
                if not buffer.startswith(b"WARC/") or not length.isdecimal():
                    raise ValueError("a record does not start with a WARC header")
                end = start + int(length)
            if fields is None or len(buffer) < end + len(_HEADER_END):
                break
            yield Record(fields, bytes(buffer[start:end]))
            del buffer[: end + len(_HEADER_END)]
            fields = None
    if buffer.strip():
        raise ValueError("the file ends inside a record")


def _decompress_gzip(content: memoryview) -> Iterator[bytes]:
    is_gzipped = content[:2] == _GZIP_MAGIC
    decompressor = None
    for start in range(0, len(content), _READ_BYTES):
        chunk = content[start : start + _READ_BYTES]
        while is_gzipped and chunk:
            decompressor = decompressor or zlib.decompressobj(_GZIP)
            try:
                yield decompressor.decompress(chunk)
            except zlib.error as error:
                raise ValueError("a gzip member is corrupt") from error
            chunk = decompressor.unused_data
            decompressor = None if decompressor.eof else decompressor
        yield chunk
    if decompressor:
        raise ValueError("the file ends inside a gzip member")
