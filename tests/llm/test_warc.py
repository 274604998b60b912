"""Tests for Zstandard WARC archives, using synthetic pages and some deliberately corrupted archives."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from random import Random

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from orderwake.llm import warc
from orderwake.llm.warc_format import read_records
from tests.llm.corpora import generate_text, table, with_conflicting_columns
from tests.support.rows import collected

WARC_HEADER = b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:x:1>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\n"


def record(block=b"hello", more=b""):
    return (
        WARC_HEADER
        + more
        + b"Content-Length: %d\r\n\r\n" % len(block)
        + block
        + b"\r\n\r\n"
    )


def make_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


def read(*frames, **options):
    return list(read_records(io.BytesIO(b"".join(frames)), **options))


@pytest.mark.parametrize(
    "store", [bytes, zstandard.compress], ids=["plain", "compressed"]
)
def test_decompresses_all_frames_with_leading_dictionary(store):
    blocks = [generate_text(Random(n), 50).encode() for n in range(200)] + [
        b"",
        Random(0).randbytes(50_000),
    ]
    dictionary = zstandard.train_dictionary(4096, list(map(record, blocks)))
    frames = [
        zstandard.ZstdCompressor(dict_data=dictionary).compress(record(block))
        for block in blocks
    ]
    dictionary_frame = make_skippable_frame(0x184D2A5D, store(dictionary.as_bytes()))
    extension_frame = make_skippable_frame(0x184D2A51, b"x" * 9000)

    records = read(dictionary_frame, frames[0], extension_frame, *frames[1:])
    assert [row["payload"] for row in records] == blocks
    assert [row["offset"] for row in records[:2]] == [
        len(dictionary_frame),
        len(dictionary_frame + frames[0] + extension_frame),
    ]
    assert "damaged frame" in read(*frames)[0]["error"]


def test_parses_folded_and_repeated_headers_and_base32_digests():
    digest_header = b"WARC-Block-Digest: sha1:" + base64.b32encode(
        hashlib.sha1(b"hello").digest()
    )
    (parsed_record,) = read(
        zstandard.compress(
            record(
                more=b"Note: one\r\n\ttwo\r\nNOTE: three\r\n" + digest_header + b"\r\n"
            )
        )
    )
    assert parsed_record["headers"]["note"] == "one two, three"


@pytest.mark.parametrize(
    ("content", "error"),
    [
        (record().replace(b"WARC/1.0", b"WARC/9.9"), "no WARC header"),
        (record().replace(b"WARC-Date", b"Date"), "no warc-date field"),
        (record(more=b"no colon\r\n"), "no field"),
        (record().replace(b"Length: 5", b"Length: 4"), "content-length"),
        (record().replace(b"Length: 5", b"Length: five"), "content-length"),
        (record() + record(), "content-length"),
        (record()[:-4] + b"\n\n\n\n", "blank line"),
        (record(more=b"WARC-Block-Digest: sha256:00\r\n"), "warc-block-digest"),
        (record(more=b"WARC-Payload-Digest: sha1:AAAA\r\n"), "warc-payload-digest"),
    ],
)
def test_reports_invalid_record_and_continues_reading(content, error):
    invalid_record, valid_record = read(
        zstandard.compress(content), zstandard.compress(record())
    )
    assert error in invalid_record["error"] and valid_record["payload"] == b"hello"


@pytest.mark.parametrize(
    "damage",
    [
        zstandard.compress(record())[:-3],
        zstandard.ZstdCompressor(write_checksum=True).compress(record())[:-4]
        + b"\0\0\0\0",
        zstandard.compress(record(b"x" * 2000)),
        make_skippable_frame(0x184D2A5D, b"a dictionary in the middle"),
        make_skippable_frame(0x184D2A50, b"cut short")[:-1],
        b"not a frame",
        b"end",
    ],
)
def test_reports_corrupt_frame_with_offset(damage):
    valid_record, invalid_record = read(
        first_frame := zstandard.compress(record()), damage, max_record_bytes=1000
    )
    assert (
        valid_record["payload"] == b"hello"
        and invalid_record["offset"] == len(first_frame)
        and "damaged frame" in invalid_record["error"]
    )


@pytest.mark.parametrize(
    "whole_file_bytes", [0, warc.WHOLE_FILE_BYTES], ids=["streamed", "fetched"]
)
def test_round_trip_preserves_pages(spark, tmp_path, whole_file_bytes):
    bodies = [generate_text(Random(n), 100) for n in range(400)]
    output_dir = tmp_path / "with space"
    rows = [
        {"page_id": n, "url": f"http://x.example/é {n}\r\nA: b", "html": html}
        for n, html in enumerate(bodies)
    ]
    rows += [rows[0], rows[1] | {"page_id": None}, rows[2] | {"page_id": -5}]
    warc.write_warc(
        with_conflicting_columns(table(spark, rows, "pages")),
        str(output_dir),
        archive_bytes=60_000,
    )
    archives = list(output_dir.glob("*.warc.zst"))
    assert (
        sum(path.read_bytes().startswith(b"\x5d\x2a\x4d\x18") for path in archives) > 4
    )

    records = collected(
        warc.read_warc(spark, str(output_dir), whole_file_bytes=whole_file_bytes)
    )
    assert sorted(row["payload"].decode() for row in records) == sorted(
        [*bodies, *bodies[:2], ""]
    )
    (revisit_headers,) = [dict(row["headers"]) for row in records if not row["payload"]]
    assert revisit_headers["warc-refers-to"].startswith("<urn:page:-5:")
    assert (
        revisit_headers["warc-target-uri"] == "http://x.example/%C3%A9%202%0D%0AA:%20b"
    )


def test_corrupt_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(zstandard.compress(record()) + b"garbage!")
    assert [
        row["payload"]
        for row in collected(warc.read_warc(spark, str(tmp_path), strict=False))
    ] == [b"hello", None]
    with pytest.raises(PythonException, match="cut.warc.zst at byte"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_write_fails_if_output_dir_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        warc.write_warc(table(spark, [], "pages"), str(tmp_path))
