"""Convert ARC files to WARC 1.1 with payload deduplication, and read WARC files."""

import hashlib
import logging
import string
import uuid
from collections.abc import Iterator
from itertools import product
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.llm.arc import (
    VERSION_BLOCK_PREFIX,
    Capture,
    read_arc,
    read_block,
    read_captures,
    split_http_response,
)
from kerbside.llm.archives import (
    compress_gzip_member,
    to_record_batches,
    write_archives,
)
from kerbside.llm.members import CorruptRange, iter_recoverable_streams
from kerbside.llm.skew import salted_join
from kerbside.llm.steps import Batches, persist_result, map_batches, scratch

log = logging.getLogger(__name__)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
HTTP_RESPONSE = "application/http;msgtype=response"
MIN_REVISIT_BYTES = 1000

_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
# RFC 4648 Base32 alphabet. The standard library's Base32 codec is slower than hashing a page.
_BASE32 = string.ascii_uppercase + "234567"
_BASE32_PAIRS = ["".join(pair) for pair in product(_BASE32, repeat=2)]
_BASE32_AS_DIGITS = str.maketrans(
    _BASE32, (string.digits + string.ascii_uppercase)[:32]
)
_MEMBER_SCHEMA = pa.schema({"member": pa.binary()})
_INDEX_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("path", "record_id", "url", "date", "http_head"), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_key": pa.binary(),
        "damage": pa.struct(
            {"offset": pa.int64(), "length": pa.int64(), "problem": pa.string()}
        ),
    }
)
# Maps read_warc output columns to WARC header fields.
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("path", *_HEADER_COLUMNS, "http_head"), pa.string()),
        "payload": pa.binary(),
    }
)


def convert_arc(
    archives: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert ARC v1 or v2 files, given as ``path`` and ``content``, to ``.warc.gz`` files in a new folder.

    Version blocks become ``warcinfo`` records, HTTP responses become ``response`` records, and everything
    else becomes a ``resource``. Each record gets the capture timestamp, SHA-1 digests, and an id derived
    from its file path and offset, so reruns produce the same records.

    Complete responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the one
    with the highest ``precedence`` keeps the payload, and the others become ``revisit`` records that refer
    to it. The default prefers the earliest capture; a custom expression may use ``url``, ``date`` and
    ``http_head``. Ties go to the greatest record id. Deduplication shuffles digests rather than payloads,
    and each file is then converted in a single pass.

    Corruption affects only the records it overlaps (see ``read_arc``). Returns a report with the ``path``,
    ``offset``, ``length`` and ``problem`` of each corrupt range, and logs a warning if there are any.

    Null or empty content yields no records, and there is no record size limit. A null path is treated as
    an empty string. Duplicate input files are each converted and produce the same record ids. Other
    columns are ignored, and empty input produces a folder with no records.
    """
    archives = archives.select(F.coalesce("path", F.lit("")).alias("path"), "content")
    if precedence is None:
        precedence = -F.regexp_replace("date", r"\D", "").cast("long")
    with scratch(archives.sparkSession) as workspace:
        index = map_batches(archives, _index_batches, from_arrow_schema(_INDEX_SCHEMA))
        index = index.where(
            (F.col("payload_bytes") >= min_revisit_bytes) | F.col("damage").isNotNull()
        )
        is_valid = F.col("damage").isNull()
        index = workspace.store(
            index.withColumn("precedence", F.when(is_valid, precedence)).drop(
                "http_head"
            )
        )
        report, index = persist_result(
            index.where(~is_valid).select("path", "damage.*")
        ), index.where(is_valid).drop("damage")
        original = F.max(F.struct("precedence", "record_id", "url", "date")).alias(
            "original"
        )
        originals = (
            index.groupBy("payload_key")
            .agg(original, F.count("*").alias("size"))
            .where("size > 1")
        )
        duplicates = salted_join(
            index, workspace.store(originals), "payload_key", ["record_id"]
        )
        revisit = F.struct(
            F.col("record_id").alias("copy"),
            "original.record_id",
            "original.url",
            "original.date",
        )
        revisits = duplicates.where("record_id != original.record_id").groupBy("path")
        revisits = workspace.store(
            revisits.agg(F.collect_list(revisit).alias("revisits"))
        )
        members = map_batches(
            archives.join(revisits, "path", "left"),
            _convert_batches,
            from_arrow_schema(_MEMBER_SCHEMA),
        )
        write_archives(members, folder, ".warc.gz")
    if corrupt_count := report.count():
        log.warning(
            "%d damaged places were passed over in the conversion to %s",
            corrupt_count,
            folder,
        )
    return report


def read_warc(archives: DataFrame) -> DataFrame:
    """Parse gzipped or uncompressed WARC files, given as ``path`` and ``content``, into one row per record.

    The columns are ``path``, ``record_id``, ``record_type``, ``url``, ``date``, ``refers_to``,
    ``payload_digest`` in hexadecimal, ``http_head`` and ``payload``. A record that is truncated or
    does not match its SHA-1 block digest fails the job. Null or empty content yields no records.
    """
    return map_batches(
        archives.select("path", "content"),
        _read_warc_batches,
        from_arrow_schema(_RECORD_SCHEMA),
    )


def list_captures(records: DataFrame, label: Column) -> DataFrame:
    """List the captures in the output of ``read_warc``, resolving each revisit to its original record.

    ``label`` is an expression that identifies a record, such as its ``url``. Returns ``label``, the
    ``payload_bytes`` and ``payload_digest`` of the full payload, ``record_type`` and, for revisits, the
    original's label as ``refers_to``. If the original is missing, ``payload_bytes`` and ``refers_to``
    are null. Payloads are not shuffled.
    """
    has_payload = F.col("record_type") != "revisit"
    with scratch(records.sparkSession) as workspace:
        captures = workspace.store(
            records.where(
                F.col("record_type").isin("response", "resource", "revisit")
            ).select(
                label.alias("label"),
                "record_id",
                "record_type",
                "payload_digest",
                F.coalesce(
                    F.when(~has_payload, F.col("refers_to")), "record_id", F.lit("")
                ).alias("holder"),
                F.length("payload").cast("long").alias("stored_bytes"),
            )
        )
        originals = captures.groupBy("holder").agg(
            F.count("*").alias("size"),
            F.max(F.when(has_payload, F.col("label"))).alias("holder_label"),
            F.max(F.when(has_payload, F.col("stored_bytes"))).alias("holder_bytes"),
        )
        return persist_result(
            salted_join(
                captures, workspace.store(originals), "holder", ["record_id"]
            ).select(
                "label",
                F.when(has_payload, F.col("stored_bytes"))
                .otherwise(F.col("holder_bytes"))
                .alias("payload_bytes"),
                "payload_digest",
                "record_type",
                F.when(~has_payload, F.col("holder_label")).alias("refers_to"),
            )
        )


def _iter_files(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield batch.slice(row_index, 1).to_pylist()[0]


def _make_record_id(path: str, capture: Capture) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{capture.offset}').urn}>"


def _format_target_uri(capture: Capture) -> str:
    return quote(capture.url, safe=_URI_SAFE_CHARS)


def _format_warc_date(capture: Capture) -> str:
    return f"{capture.moment.isoformat()}Z"


def _compute_sha1_digest(data: bytes) -> str:
    bits = int.from_bytes(hashlib.sha1(data).digest(), "big")
    return "sha1:" + "".join(
        [_BASE32_PAIRS[bits >> shift & 1023] for shift in range(150, -1, -10)]
    )


def _index_batches(batches: Batches) -> Batches:
    """Index complete responses and corrupt ranges. Payloads are keyed by SHA-256, as SHA-1 has known collisions."""

    def iter_index_rows(path: str, content: bytes | None) -> Iterator[tuple]:
        for entry in read_arc(content):
            if isinstance(entry, CorruptRange):
                yield path, *[None] * (len(_INDEX_SCHEMA) - 2), entry._asdict()
            elif entry.http_head and not entry.truncated:
                metadata = (
                    _make_record_id(path, entry),
                    _format_target_uri(entry),
                    _format_warc_date(entry),
                    entry.http_head.decode("latin-1"),
                )
                yield path, *metadata, len(entry.payload), hashlib.sha256(
                    entry.payload
                ).digest(), None

    return to_record_batches(
        (row for file in _iter_files(batches) for row in iter_index_rows(**file)),
        _INDEX_SCHEMA,
    )


def _convert_batches(batches: Batches) -> Batches:
    def iter_gzip_members() -> Iterator[tuple[bytes]]:
        for file in _iter_files(batches):
            originals = {revisit["copy"]: revisit for revisit in file["revisits"] or ()}
            warcinfo_id = None
            for capture in read_captures(file["content"]):
                record_id = _make_record_id(file["path"], capture)
                if capture.url.startswith(VERSION_BLOCK_PREFIX):
                    warcinfo_id = record_id
                yield (
                    compress_gzip_member(
                        _serialize_record(
                            capture, record_id, warcinfo_id, originals.get(record_id)
                        )
                    ),
                )

    return to_record_batches(iter_gzip_members(), _MEMBER_SCHEMA)


def _serialize_record(
    capture: Capture, record_id: str, warcinfo_id: str | None, original: dict | None
) -> bytes:
    block = capture.http_head if original else capture.http_head + capture.payload
    fields = {
        "WARC-Type": "response" if capture.http_head else "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": _format_warc_date(capture),
        "Content-Type": (
            HTTP_RESPONSE
            if capture.http_head
            else capture.content_type.replace("\r", "")
        ),
        "WARC-Block-Digest": _compute_sha1_digest(block),
        "WARC-Truncated": "unspecified" if capture.truncated else None,
    }
    if record_id == warcinfo_id:
        fields["WARC-Type"] = "warcinfo"
    else:
        fields |= {
            "WARC-Warcinfo-ID": warcinfo_id,
            "WARC-Target-URI": _format_target_uri(capture),
            "WARC-IP-Address": (
                None
                if capture.address in ("", "-", "0.0.0.0")
                else quote(capture.address, ":")
            ),
            "WARC-Payload-Digest": _compute_sha1_digest(capture.payload),
        }
    if original:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def _digest_to_hex(digest: str | None) -> str | None:
    """Convert an ``algorithm:value`` digest to hex. WARC writers encode the value as Base32 or Base16."""
    if digest is None:
        return None
    algorithm, _, value = digest.rpartition(":")
    if algorithm == "sha1" and len(value) == 32:
        return f"{int(value.upper().translate(_BASE32_AS_DIGITS), 32):040x}"
    return value.lower()


def _read_warc_batches(batches: Batches) -> Batches:
    return to_record_batches(
        (row for file in _iter_files(batches) for row in _parse_warc_file(**file)),
        _RECORD_SCHEMA,
    )


def _parse_warc_file(path: str | None, content: bytes | None) -> Iterator[tuple]:
    for part in iter_recoverable_streams(content):
        if isinstance(part, CorruptRange):
            raise ValueError(f"{path}: {part.problem}")
        yield from _parse_warc_stream(path, part)


def _parse_warc_stream(path: str | None, stream: BinaryIO) -> Iterator[tuple]:
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{path}: no WARC record begins with {line[:40]!r}")
        fields = {}
        while header_line := stream.readline().decode(errors="replace").strip():
            name, _, value = header_line.partition(":")
            fields[name.lower()] = value.strip()
        block = read_block(stream, length := int(fields["content-length"]))
        expected_digest = fields.get("warc-block-digest", "")
        digest_mismatch = (
            expected_digest.startswith("sha1:")
            and _digest_to_hex(expected_digest) != hashlib.sha1(block).hexdigest()
        )
        if digest_mismatch or len(block) < length:
            raise ValueError(
                f"{path}: record {fields.get('warc-record-id')} is damaged"
            )
        fields["warc-payload-digest"] = _digest_to_hex(
            fields.get("warc-payload-digest")
        )
        is_http = fields.get("content-type", "").startswith("application/http")
        http_head, payload = split_http_response(block) if is_http else (b"", block)
        yield path, *map(fields.get, _HEADER_COLUMNS.values()), http_head.decode(
            "latin-1"
        ), payload
