"""Multi-member gzip reader that recovers from corrupt members.

Archives compress each record as a separate member. On such files the standard ``gzip`` reader spends
more time on per-member overhead than on decompression, and it fails at the first corrupt byte.
"""

import io
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import groupby
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_DEFLATE_MAGIC = _GZIP_MAGIC + b"\x08"
# Deflate's maximum compression ratio is about 1000:1, so one chunk decompresses to at most 8 MB.
_CHUNK_BYTES = 1 << 13
_BUFFER_BYTES = 1 << 16
# Members that decompress to more than this are not buffered during verification, but decompressed a second time.
_MAX_BUFFERED_BYTES = 1 << 24


class CorruptRange(NamedTuple):
    """A byte range of a file that did not produce a complete record."""

    offset: int
    length: int
    problem: str


def iter_recoverable_streams(
    content: bytes | None,
) -> Iterator[BinaryIO | CorruptRange]:
    """Yield a file's readable streams, decompressed if gzipped, interleaved with its corrupt ranges.

    Members with a bad checksum yield no data. A member truncated by the end of the file yields its partial data.
    """
    if not content or not content.startswith(_GZIP_MAGIC):
        yield io.BytesIO(content or b"")
        return
    for item_type, items in groupby(_inflate(content), type):
        yield from (
            items
            if item_type is CorruptRange
            else [io.BufferedReader(_ChunkReader(items), _BUFFER_BYTES)]
        )


def _inflate(content: bytes) -> Iterator[bytes | CorruptRange]:
    """Yield non-empty decompressed chunks and corrupt ranges, skipping zero padding between members."""
    offset = 0
    while offset < len(content):
        if not content[offset]:
            offset += 1
            continue
        try:
            chunks, end = _verify_member(content, offset)
        except (EOFError, zlib.error) as error:
            end = _find_next_valid_member(content, offset)
            if end == len(content) and isinstance(error, EOFError):
                with suppress(EOFError):
                    yield from (
                        chunk
                        for chunk, _ in _iter_member_chunks(content, offset)
                        if chunk
                    )
            yield CorruptRange(offset, end - offset, f"damaged gzip member: {error}")
        else:
            yield from filter(None, chunks)
        offset = end


def _iter_member_chunks(content: bytes, offset: int) -> Iterator[tuple[bytes, int]]:
    """Yield each decompressed chunk of the member at ``offset``, with the input offset reached so far."""
    decompressor = zlib.decompressobj(wbits=31)
    view = memoryview(content)
    while not decompressor.eof:
        if not (compressed := view[offset : offset + _CHUNK_BYTES]):
            raise EOFError("the file ends inside it")
        chunk = decompressor.decompress(compressed)
        offset += len(compressed) - len(decompressor.unused_data)
        yield chunk, offset


def _verify_member(content: bytes, offset: int) -> tuple[Iterable[bytes], int]:
    """Verify the checksum of the member at ``offset``, then return its chunks and end offset."""
    buffered, size = [], 0
    for chunk, end in _iter_member_chunks(content, offset):
        size += len(chunk)
        if size <= _MAX_BUFFERED_BYTES:
            buffered.append(chunk)
    return (
        buffered
        if size <= _MAX_BUFFERED_BYTES
        else (chunk for chunk, _ in _iter_member_chunks(content, offset))
    ), end


def _find_next_valid_member(content: bytes, offset: int) -> int:
    while (offset := content.find(_GZIP_DEFLATE_MAGIC, offset + 1)) >= 0:
        with suppress(EOFError, zlib.error):
            _verify_member(content, offset)
            return offset
    return len(content)


class _ChunkReader(io.RawIOBase):
    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = chunks
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._pieces, b""))
        count = min(len(buffer), len(remaining))
        buffer[:count], self._rest = remaining[:count], remaining[count:]
        return count
