"""Parser for ARC files, the web crawl archive format that preceded WARC."""

import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

from kerbside.llm.members import CorruptRange, iter_recoverable_streams

# Fields of a record's header line, by format version.
HEADER_FIELDS = {
    1: ("url", "address", "date", "content_type", "length"),
    2: (
        "url",
        "address",
        "date",
        "content_type",
        "status",
        "checksum",
        "location",
        "offset",
        "file",
        "length",
    ),
}
VERSION_BLOCK_PREFIX = "filedesc:"

_HTTP_HEADER_END_RE = re.compile(rb"\r?\n\r?\n")
_DATE_RE = re.compile(r"[0-9]{12}(?:[0-9]{2})?")
_LENGTH_RE = re.compile(r"[0-9]{1,18}")
_READ_CHUNK_BYTES = 1 << 24
_INVALID_HEADER_REASON = "lines that are no record header"


class Capture(NamedTuple):
    """An ARC record at ``offset`` in the decompressed file. ``http_head`` is empty unless it is an HTTP response."""

    offset: int
    url: str
    address: str
    moment: datetime
    content_type: str
    http_head: bytes
    payload: bytes
    truncated: bool


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the blank line) and payload. Non-HTTP data is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header_end = (
        match.end() if (match := _HTTP_HEADER_END_RE.search(block)) else len(block)
    )
    return block[:header_end], block[header_end:]


def read_arc(content: bytes | None) -> Iterator[Capture | CorruptRange]:
    """The records of a file, its version blocks included, and every stretch of it that gave no whole record.

    Each version block sets the version from there on. A record is as long as its header declares, whatever
    it contains, and is marked as truncated if it is cut short. After damage, reading goes on with the next
    sound gzip member or the next header line. Offsets count unpacked bytes, but those of a bad member
    count packed ones.
    """
    version, position = None, 0
    for stream in iter_recoverable_streams(content):
        if isinstance(stream, CorruptRange):
            yield stream
            continue
        corrupt_start = None
        while line := stream.readline():
            offset, position = position, position + len(line)
            if not (header := _parse_any_header(line, version)):
                corrupt_start = (
                    offset if corrupt_start is None and line.strip() else corrupt_start
                )
                continue
            if corrupt_start is not None:
                yield CorruptRange(
                    corrupt_start, offset - corrupt_start, _INVALID_HEADER_REASON
                )
            block, corrupt_start = read_block(stream, header["length"]), None
            position += len(block)
            if header["url"].startswith(VERSION_BLOCK_PREFIX):
                version = next(
                    (
                        candidate
                        for candidate in HEADER_FIELDS
                        if block.startswith(b"%d " % candidate)
                    ),
                    None,
                )
            yield _build_capture(offset, header, block)
            if len(block) < header["length"]:
                yield CorruptRange(
                    offset, position - offset, "a record that is cut short"
                )
        if corrupt_start is not None:
            yield CorruptRange(
                corrupt_start, position - corrupt_start, _INVALID_HEADER_REASON
            )


def read_captures(content: bytes | None) -> Iterator[Capture]:
    return (item for item in read_arc(content) if isinstance(item, Capture))


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so that a corrupt declared length cannot cause a huge allocation."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _build_capture(offset: int, header: dict, block: bytes) -> Capture:
    http_head, payload = (
        split_http_response(block)
        if header["url"].lower().startswith("http")
        else (b"", block)
    )
    fields = (header[name] for name in ("url", "address", "date", "content_type"))
    return Capture(offset, *fields, http_head, payload, len(block) < header["length"])


def _parse_any_header(line: bytes, version: int | None) -> dict | None:
    """All versions are tried, the longer first, for a version block and while there has been none."""
    text = line.decode(errors="replace").rstrip("\r\n")
    versions = (
        [version]
        if version and not text.startswith(VERSION_BLOCK_PREFIX)
        else sorted(HEADER_FIELDS, reverse=True)
    )
    return (
        next(
            filter(None, (_parse_header(text, candidate) for candidate in versions)),
            None,
        )
        if text
        else None
    )


def _parse_header(line: str, version: int) -> dict | None:
    """Parse a header line, splitting from the right because old crawlers left spaces in URLs."""
    field_names = HEADER_FIELDS[version]
    values = line.rsplit(" ", len(field_names) - 1)
    header = dict(zip(field_names, values))
    if (
        len(values) < len(field_names)
        or not _DATE_RE.fullmatch(header["date"])
        or not _LENGTH_RE.fullmatch(header["length"])
    ):
        return None
    digits = header["date"].ljust(14, "0")
    try:
        timestamp = datetime.fromisoformat(f"{digits[:8]}T{digits[8:]}")
    except ValueError:
        return None
    return header | {"date": timestamp, "length": int(header["length"])}
