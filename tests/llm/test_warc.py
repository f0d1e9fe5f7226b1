"""Tests for ARC parsing and WARC conversion. All archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import random
import re
import zlib
from datetime import datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from kerbside.llm.arc import read_arc, read_captures
from kerbside.llm.archives import compress_gzip_member, read_archives
from kerbside.llm.members import CorruptRange, iter_recoverable_streams
from kerbside.llm.warc import convert_arc, list_captures, read_warc

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
LARGE = bytes(range(250)) * 4


def record(version: int, url: str, block: bytes, date: str = "19991231235958") -> bytes:
    v2_fields = " 200 abc - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} text/html{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def build_arc_file(version: int, *records: tuple) -> bytes:
    version_block = record(
        version, "filedesc://old.arc", b"%d 0 tests\nURL IP-address\n" % version
    )
    return version_block + b"".join(record(version, *fields) for fields in records)


def unpack_archive(content: bytes) -> list:
    return [
        part[:2] if isinstance(part, CorruptRange) else part.read()
        for part in iter_recoverable_streams(content)
    ]


def convert_and_read_archives(
    spark, output_dir, archives: list[tuple], **kwargs
) -> list:
    archives_df = spark.createDataFrame(
        archives, "path string, content binary"
    ).withColumn("revisits", F.lit(1))
    convert_arc(archives_df, str(output_dir), **kwargs)
    return read_warc(read_archives(spark, str(output_dir))).collect()


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_arc_parser_uses_declared_lengths_and_versions(pack):
    embedded_record = record(1, "http://inner.example/", b"not a record")
    content = build_arc_file(
        1,
        ("http://a.example/a b", HTTP_HEADER + embedded_record),
        ("dns:a.example", b"HTTP/ is no head", "200102030405"),
    )
    content += b"no header here\n" + record(
        1, "http://bad.example/", b"", "19991399000000"
    )
    content += build_arc_file(2, ("http://b.example/", b""))
    captures = list(read_captures(pack(content)))
    assert [
        (capture.url, capture.http_head, capture.payload)
        for capture in captures
        if not capture.url.startswith("filedesc")
    ] == [
        ("http://a.example/a b", HTTP_HEADER, embedded_record),
        ("dns:a.example", b"", b"HTTP/ is no head"),
        ("http://b.example/", b"", b""),
    ]
    assert captures[2].moment == datetime(2001, 2, 3, 4, 5)
    assert all(
        content[capture.offset :].startswith(capture.url.encode())
        for capture in captures
    )
    [(offset, length, _)] = [
        entry for entry in read_arc(pack(content)) if isinstance(entry, CorruptRange)
    ]
    assert (
        content[offset : offset + length].startswith(b"no header")
        and offset + length == captures[3].offset
    )


def test_recovers_readable_records_from_corrupt_file():
    content = build_arc_file(1, ("http://a.example/", HTTP_HEADER + LARGE))
    assert [capture.truncated for capture in read_captures(content[:-100])] == [
        False,
        True,
    ]
    assert len(list(read_captures(gzip.compress(content) + b"\x1f\x8bbroken"))) == 2


def test_gzip_members_of_any_size_are_read_as_one_stream():
    payloads = [
        random.Random(size).randbytes(size) for size in (0, 1, 8169, 8192, 300_000)
    ] + [b"\n" * 20_000_000]
    assert unpack_archive(b"\0\0".join(map(gzip.compress, payloads)) + b"\0") == [
        b"".join(payloads)
    ]


def test_skips_corrupt_member_and_recovers_member_truncated_at_eof():
    valid = gzip.compress(b"good\n")
    large = gzip.compress(LARGE)
    assert unpack_archive(valid + large[:-8] + bytes(8) + valid) == [
        b"good\n",
        (len(valid), len(large)),
        b"good\n",
    ]
    assert unpack_archive(valid + large[:20] + valid) == [
        b"good\n",
        (len(valid), 20),
        b"good\n",
    ]
    assert unpack_archive(valid + large[:-3]) == [
        b"good\n" + LARGE,
        (len(valid), len(large) - 3),
    ]


@pytest.mark.parametrize("damaged", [0, 11], ids=["version block", "response"])
def test_corrupt_member_drops_one_record_and_is_reported(spark, tmp_path, damaged):
    urls = [f"http://a/{i}" for i in range(1, 1001)]
    members = [
        gzip.compress(arc_record)
        for arc_record in (
            build_arc_file(2),
            *(record(2, url, HTTP_HEADER + url.encode()) for url in urls),
        )
    ]
    content = bytearray(b"".join(members))
    offset = sum(map(len, members[:damaged]))
    content[offset + 30] ^= 1

    report_df = convert_arc(
        spark.createDataFrame([("old", content)], "path string, content binary"),
        f"{tmp_path}/new",
    )

    records = (
        read_warc(read_archives(spark, f"{tmp_path}/new"))
        .filter("record_type = 'response'")
        .collect()
    )
    assert [row.payload.decode() for row in records] == [
        url for url in urls if url != f"http://a/{damaged}"
    ]
    assert [row[:3] for row in report_df.collect()] == [
        ("old", offset, len(members[damaged]))
    ]


def test_digests_are_written_and_read_as_standard_base32(spark, tmp_path):
    payloads = [b"%d" % i for i in range(300)]
    arc_bytes = build_arc_file(
        1, *(("http://a/", HTTP_HEADER + payload) for payload in payloads)
    )
    records = convert_and_read_archives(
        spark, tmp_path / "warc", [("one.arc", arc_bytes)]
    )
    warc_bytes = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "warc").glob("*.warc.gz")
    )
    digests = [hashlib.sha1(payload).digest() for payload in payloads]
    assert re.findall(rb"WARC-Payload-Digest: sha1:(\w+)", warc_bytes) == list(
        map(base64.b32encode, digests)
    )
    assert [row.payload_digest for row in records if row.url] == [
        digest.hex() for digest in digests
    ]


def test_round_trip_with_record_types_timestamps_digests_and_revisits(spark, tmp_path):
    late_capture = ("http://a/late", HTTP_HEADER + LARGE, "20010101000000")
    v1_arc = build_arc_file(
        1, late_capture, ("http://a/1 x", HTTP_HEADER + LARGE[1:]), ("ftp://a/", LARGE)
    )
    v2_arc = build_arc_file(
        2,
        ("http://b/early", HTTP_HEADER + LARGE),
        ("http://b/1", HTTP_HEADER + LARGE[1:]),
        ("http://b/empty", HTTP_HEADER),
    )
    archives = [("one.arc", v1_arc), ("two.arc.gz", gzip.compress(v2_arc))]
    records = convert_and_read_archives(spark, tmp_path / "warc", archives)

    by_url = {row.url: row for row in records}
    assert {
        url: (row.record_type, row.payload) for url, row in by_url.items() if url
    } == {
        "http://a/late": ("revisit", b""),
        "http://a/1%20x": ("response", LARGE[1:]),
        "ftp://a/": ("resource", LARGE),
        "http://b/early": ("response", LARGE),
        "http://b/1": ("response", LARGE[1:]),
        "http://b/empty": ("response", b""),
    }
    revisit = by_url["http://a/late"]
    assert (revisit.refers_to, revisit.date) == (
        by_url["http://b/early"].record_id,
        "2001-01-01T00:00:00Z",
    )
    assert (revisit.payload_digest, revisit.http_head) == (
        hashlib.sha1(LARGE).hexdigest(),
        HTTP_HEADER.decode(),
    )
    assert [row.record_type for row in records].count("warcinfo") == 2
    ids = {row.record_id for row in records}
    assert len(ids) == 8 and ids == {
        row.record_id
        for row in convert_and_read_archives(spark, tmp_path / "again", archives[::-1])
    }


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    arc_bytes = build_arc_file(
        1, ("http://a/", HTTP_HEADER + LARGE * 17_000), ("http://b/", HTTP_HEADER)
    )
    convert_and_read_archives(spark, tmp_path / "warc", [("one.arc", arc_bytes)])
    content = b"".join(
        path.read_bytes() for path in (tmp_path / "warc").glob("*.warc.gz")
    )
    records = []
    while content:
        decompressor = zlib.decompressobj(31)
        records.append(decompressor.decompress(content))
        content = decompressor.unused_data
    assert [data[:10] + data[-4:] for data in records if data] == [
        b"WARC/1.1\r\n\r\n\r\n"
    ] * 3


def test_precedence_selects_exactly_one_response_despite_ties(spark, tmp_path):
    archives = [
        (f"{n}.arc", build_arc_file(1, *((f"http://a/{n}", HTTP_HEADER + LARGE),) * 5))
        for n in range(6)
    ]
    records = convert_and_read_archives(
        spark, tmp_path / "warc", archives, precedence=F.col("url")
    )
    [response] = [row for row in records if row.record_type == "response"]
    assert response.url == "http://a/5"
    assert [row.refers_to for row in records if row.record_type == "revisit"] == [
        response.record_id
    ] * 29


def test_revisits_resolve_to_original_payload_when_present(spark, tmp_path):
    arc_bytes = build_arc_file(
        1,
        ("http://a/", HTTP_HEADER + LARGE),
        ("http://b/", HTTP_HEADER + LARGE, "20200101000000"),
        ("dns:a", b"x"),
    )
    convert_and_read_archives(spark, tmp_path / "warc", [("one.arc", arc_bytes)])
    records_df = read_warc(read_archives(spark, str(tmp_path / "warc")))

    def collect_captures(df) -> list[tuple]:
        return sorted(
            list_captures(df, F.col("url"))
            .select("label", "payload_bytes", "refers_to")
            .collect()
        )

    assert collect_captures(records_df) == [
        ("dns:a", 1, None),
        ("http://a/", 1000, None),
        ("http://b/", 1000, "http://a/"),
    ]
    assert collect_captures(records_df.filter("url = 'http://b/'")) == [
        ("http://b/", None, None)
    ]


def test_handles_nulls_duplicate_files_and_empty_input(spark, tmp_path):
    content = build_arc_file(1, ("http://a/", HTTP_HEADER + LARGE))
    records = convert_and_read_archives(
        spark,
        tmp_path / "odd",
        [(None, content), (None, content), ("null", None), ("empty", b"")],
    )
    assert (
        sorted(row.record_type for row in records)
        == ["response"] * 2 + ["warcinfo"] * 2
    )
    assert convert_and_read_archives(spark, tmp_path / "none", []) == []


def test_raises_on_block_digest_mismatch(spark):
    digest = hashlib.sha1(b"a").hexdigest().encode()
    corrupt_record = (
        b"WARC/1.1\r\nWARC-Block-Digest: sha1:%s\r\nContent-Length: 1\r\n\r\nb\r\n\r\n"
        % digest
    )
    with pytest.raises(PythonException, match="damaged"):
        read_warc(
            spark.createDataFrame(
                [("x", compress_gzip_member(corrupt_record))],
                "path string, content binary",
            )
        ).collect()
