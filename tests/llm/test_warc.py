"""Tests for WARC archives: exact round trips and file layout."""

import hashlib
import struct

import pytest
import zstandard

from tablewright.llm import index_records, read_warc, write_warc
from tablewright.llm.warc_format import read_frames
from tests.llm.corpora import random_text, with_conflicting_columns
from tests.support import row_multiset, failing

PAGES_SCHEMA = "page_id long, url string, html string"


def page(number: int) -> tuple:
    html = f"<html><nav>{random_text(150, 'menu')}</nav><p>{random_text(20, number)}</p></html>"
    return number, f"https://example.org/{number}", html


def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, frame, tmp_path, both_plans
):
    duplicate_html = "é" * 50
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"
    responses = [
        *map(page, range(100, 160)),
        *(
            (1, "u", duplicate_html),
            (1, "u", duplicate_html),
            (2, None, None),
            (3, "a b\r\nX: é", ""),
        ),
        *(
            (4, "u", "x" * 99),
            (5, "u", "x" * 99),
            (-6, "u", warc_like_html),
            (7, "u", random_text(500_000, 1)),
        ),
    ]
    revisits = [(page_id, "v", duplicate_html) for page_id in (*range(10, 50), None)]
    output_dir = str(tmp_path / "archives")
    write_warc(
        with_conflicting_columns(frame(PAGES_SCHEMA, *revisits, *responses)), output_dir
    )

    records = read_warc(spark, output_dir)
    expected_responses = [
        (page_id, (html or "").encode(), None) for page_id, _, html in responses
    ]
    expected_revisits = [
        (page_id, duplicate_html.encode(), 1) for page_id, _, _ in revisits
    ]
    assert row_multiset(records.select("page_id", "payload")) == row_multiset(
        (page_id, b"" if refers_to else payload)
        for page_id, payload, refers_to in expected_responses + expected_revisits
    )
    index = index_records(records).select(
        "page_id", "payload_bytes", "payload_digest", "refers_to"
    )
    assert row_multiset(index) == row_multiset(
        (page_id, len(payload), hashlib.sha256(payload).hexdigest(), refers_to)
        for page_id, payload, refers_to in expected_responses + expected_revisits
    )


def test_record_decompresses_independently_with_embedded_dictionary(
    spark, frame, tmp_path
):
    output_dir = tmp_path / "archives"
    pages = frame(PAGES_SCHEMA, *map(page, range(300))).coalesce(1)
    write_warc(pages, str(output_dir), dictionary_bytes=4096, archive_bytes=30_000)
    record = read_warc(spark, str(output_dir)).filter("page_id = 250").first()
    archive = (output_dir / record.file.rpartition("/")[2]).read_bytes()
    magic, size = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    compressed = archive[record.offset : record.offset + record.length]
    content = zstandard.ZstdDecompressor(dictionary).decompress(compressed)

    assert magic == 0x184D2A5D and len(list(output_dir.glob("*.warc.zst"))) > 1
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert content.endswith(page(250)[2].encode() + b"\r\n\r\n")
    assert len(compressed) < len(zstandard.compress(content)) / 2
    with pytest.raises(ValueError, match="ends inside"):
        list(read_frames(memoryview(archive[:-20])))


def test_empty_input_writes_no_records(spark, frame, tmp_path):
    write_warc(frame(PAGES_SCHEMA), str(tmp_path / "archives"))
    assert index_records(read_warc(spark, str(tmp_path / "archives"))).collect() == []


def test_write_cleans_up_on_failure_and_rejects_existing_directory(frame, tmp_path):
    with pytest.raises(Exception, match="lost task"):
        write_warc(failing(frame(PAGES_SCHEMA, page(1))), str(tmp_path / "archives"))
    with pytest.raises(FileExistsError):
        write_warc(frame(PAGES_SCHEMA, page(1)), str(tmp_path))
    assert list(tmp_path.iterdir()) == []
