"""Reader for legacy ARC web archives, versions 1 and 2, uncompressed or gzipped."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

# Record header fields between the URL and the length, by ARC version.
_MIDDLE_FIELDS = {
    1: rb"(?P<ip>\S+) (?P<date>\d{4,17}) (?P<mime>.+)",
    2: rb"(?P<ip>\S+) (?P<date>\d{4,17}) (?P<mime>.+) (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) \S+ \S+",
}
# Old crawlers left unescaped spaces in URLs, so the URL is matched greedily.
_HEADER_PATTERNS = {
    version: re.compile(rb"(?P<url>.+) " + fields + rb" (?P<length>\d{1,10})\r?\n")
    for version, fields in _MIDDLE_FIELDS.items()
}
_FILEDESC_PREFIX = b"filedesc:"
_MAX_LINE_BYTES = 1 << 20
_BYTES_PER_READ = 8 << 20
_HTTP_HEADERS_END = re.compile(rb"\r?\n\r?\n")


class CorruptArchiveError(ValueError):
    """Raised when the rest of a file cannot be parsed as records."""


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record. ``offset`` is the header's byte offset in the uncompressed file, and ``date`` is ISO 8601."""

    offset: int
    version: int
    url: str
    ip: str
    date: str
    mime: str
    content: bytes

    @property
    def describes_file(self) -> bool:
        return self.url.startswith(_FILEDESC_PREFIX.decode())


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """Split content into HTTP headers (with the closing blank line) and payload. Non-HTTP content is all payload."""
    separator = (
        _HTTP_HEADERS_END.search(content) if content.startswith(b"HTTP/") else None
    )
    return (
        (content[: separator.end()], content[separator.end() :])
        if separator
        else (b"", content)
    )


def open_decompressed(source: BinaryIO) -> BinaryIO:
    """Wrap ``source`` in a buffered reader, decompressing it if it starts with the gzip magic bytes."""
    buffered = io.BufferedReader(source, 1 << 20)
    return (
        gzip.GzipFile(fileobj=buffered)
        if buffered.peek(2).startswith(b"\x1f\x8b")
        else buffered
    )


def read_in_chunks(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so that a corrupt length cannot trigger a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BYTES_PER_READ))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _to_iso_date(digits: str) -> str:
    """Convert to ISO 8601. Old crawlers didn't always write 14 digits; missing ones default to the period's start."""
    padded = digits + "00000101000000"[len(digits) :]
    return (
        datetime(
            int(padded[:4]), *(int(padded[i : i + 2]) for i in range(4, 14, 2))
        ).isoformat()
        + "Z"
    )


def _decode_field(field: bytes) -> str:
    try:
        return field.decode()
    except UnicodeDecodeError:
        return field.decode("latin-1")


def _parse_record(
    stream: BinaryIO, header: bytes, offset: int, version: int | None
) -> ArcRecord:
    """Parse ``header`` and read its content. A filedesc record sets the ARC version for itself and later records."""
    declared_length = header.rsplit(b" ", 1)[-1].strip()
    if not declared_length.isdigit() or len(declared_length) > 10:
        raise ValueError("the header line declares no length")
    content = read_in_chunks(stream, int(declared_length))
    if len(content) < int(declared_length):
        raise ValueError(
            f"{int(declared_length)} bytes are declared, but {len(content)} are left"
        )
    if header.startswith(_FILEDESC_PREFIX):
        version = int(content.split(b" ", 1)[0])
    if version not in _HEADER_PATTERNS:
        raise ValueError("the file names no known ARC version")
    if not (header_match := _HEADER_PATTERNS[version].fullmatch(header)):
        raise ValueError(f"not a header line of version {version}")
    url, ip, date, mime = map(
        _decode_field, header_match.group("url", "ip", "date", "mime")
    )
    return ArcRecord(offset, version, url, ip, _to_iso_date(date), mime, content)


def read_records(source: BinaryIO) -> Iterator[ArcRecord]:
    """Stream a file's records one at a time. Declared lengths are trusted, so content may safely resemble a header."""
    stream = open_decompressed(source)
    offset = 0
    version = None
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            if not line.isspace():
                record = _parse_record(stream, line, offset, version)
                offset, version = offset + len(record.content), record.version
                yield record
            offset += len(line)
    except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
        raise CorruptArchiveError(f"at byte {offset}: {error}") from error
