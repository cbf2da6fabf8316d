"""Tests for WARC archives: round trips, revisit records and the file format. All pages are synthetic test data."""

import base64
import hashlib
import io
import struct

import pytest
import zstandard

from tagatlas.llm.queries import warc_round_trip
from tagatlas.llm.warc import read_warc, write_warc
from tagatlas.llm.warc_format import (
    build_archives,
    format_record,
    parse_record,
    read_archive,
)
from tests.llm.corpora import sort_records, random_text, read_stored_rows, table

SCHEMA = "page_id bigint, url string, html string"
PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (7, "http://b.example/é x\r\nWARC-Type: forged", "<p>same</p>"),
    (None, "http://c.example/", "<p>same</p>"),
    (2, None, None),
    (3, "", ""),
    (4, "http://d.example/", "twice"),
    (4, "http://d.example/", "twice"),
    (5, "http://e.example/", "\r\n\r\nWARC/1.1\r\n\x00😀"),
    (6, "http://f.example/", random_text("long", 400_000)),
]


def payload_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_payloads_are_deduplicated_and_round_trip(spark, tmp_path):
    write_warc(table(spark, SCHEMA, PAGES), str(tmp_path / "out"))
    records = read_warc(spark, str(tmp_path / "out")).collect()
    revisit_targets = {1: 7, None: 7, 2: 3}
    actual = [
        (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
        for r in records
    ]
    assert sort_records(actual) == sort_records(
        (
            page_id,
            *payload_length_and_digest(html),
            "revisit" if page_id in revisit_targets else "response",
            revisit_targets.get(page_id),
        )
        for page_id, _, html in PAGES
    )
    records_by_id = {record.page_id: record for record in records}
    for page_id, _, html in PAGES:
        assert records_by_id[page_id].payload == (
            None if page_id in revisit_targets else html.encode()
        )
    assert (records_by_id[2].url, records_by_id[7].url) == (
        "about:blank",
        "http://b.example/é%20x%0D%0AWARC-Type:%20forged",
    )

    archives = (
        memoryview(path.read_bytes()) for path in (tmp_path / "out").glob("*.warc.zst")
    )
    record_headers = [
        parse_record(record)[0]
        for archive in archives
        for _, _, record in read_archive(archive)
    ]
    assert {headers.get("warc-refers-to") for headers in record_headers} == {
        None,
        records_by_id[7].record_id,
        records_by_id[3].record_id,
    }


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    write_warc(
        table(spark, SCHEMA, PAGES[:5]), str(tmp_path / "out"), min_revisit_bytes=1
    )
    revisits_df = read_warc(spark, str(tmp_path / "out")).filter(
        "record_type = 'revisit'"
    )
    assert {record.page_id for record in revisits_df.collect()} == {1, None}


def test_zstandard_library_reads_whole_archive_and_individual_records(
    spark, data_dir, tmp_path
):
    pages = read_stored_rows(data_dir, "pages", "page_id", "url", "html")
    write_warc(table(spark, SCHEMA, pages), str(tmp_path / "out"), archive_bytes=50_000)
    records = read_warc(spark, str(tmp_path / "out")).collect()
    paths = list((tmp_path / "out").glob("*.warc.zst"))
    assert len(paths) > 3
    assert sort_records(
        (r.page_id, r.url, r.payload.decode()) for r in records
    ) == sort_records(pages)
    for path in paths:
        content = path.read_bytes()
        magic, size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
        byte_ranges = sorted(
            (r.offset, r.length) for r in records if r.archive.endswith(path.name)
        )
        frames = [content[offset : offset + length] for offset, length in byte_ranges]
        assert magic == 0x184D2A5D
        assert {zstandard.get_frame_parameters(frame).dict_id for frame in frames} == {
            dictionary.dict_id()
        }
        decompressed = decompressor.stream_reader(
            io.BytesIO(content), read_across_frames=True
        ).read()
        assert decompressed == b"".join(map(decompressor.decompress, frames))


def test_compression_dictionary_reduces_total_archive_size(data_dir):
    records = [
        format_record({}, html.encode())
        for (html,) in read_stored_rows(data_dir, "pages", "html")
    ]
    (archive,) = build_archives(iter(records), 1 << 30, level=3)
    assert len(archive) < 0.95 * sum(
        len(zstandard.compress(record, 3)) for record in records
    )


def test_truncated_or_corrupt_archive_raises():
    (archive,) = build_archives(iter([format_record({}, b"")]), 1 << 20, level=3)
    with pytest.raises(ValueError, match="middle of a frame"):
        list(read_archive(memoryview(archive[:-2])))
    archive[-1] ^= 1
    with pytest.raises(zstandard.ZstdError):
        list(read_archive(memoryview(archive)))


def test_warc_round_trip_returns_all_pages(spark, small_dir):
    pages = read_stored_rows(small_dir, "pages", "page_id", "html")
    expected = [
        (page_id, *payload_length_and_digest(html), "response", None)
        for page_id, html in pages
    ]
    assert sort_records(warc_round_trip(spark, small_dir).collect()) == sort_records(
        expected
    )
