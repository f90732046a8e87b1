"""Tests for WARC round trips and deliberately corrupted archives. All pages are synthetic."""

import gzip
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadwright.errors import LoadError
from loadwright.files import Location
from loadwright.llm.warc.framing import (
    RECORD_BOUNDARY,
    extract_http_payload,
    encode_http_response,
    parse_records,
    encode_record,
)
from loadwright.llm.warc.reader import read_warc, resolve_revisits
from loadwright.llm.warc.writer import RecordEncoder, write_warc
from tests.support import make_df, sort_rows, collect_sorted_rows

TRICKY_BYTES = st.lists(
    st.sampled_from([b"\r\n", b"WARC/1.", b"0", b"\0\xff", RECORD_BOUNDARY])
).map(b"".join)
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"4;note=x\r\nWi\xffi\r\nA\r\n0123\r\n6789\r\n0\r\nTrailer: yes\r\n\r\n"
)


def make_segmented_records(record_id, message=CHUNKED_RESPONSE, total=None):
    first_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "Content-Type": "application/http",
    }
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Segment-Origin-ID": record_id,
    }
    last_headers = continuation_headers | {
        "WARC-Segment-Total-Length": total or len(message)
    }
    segments = [
        (first_headers, message[:20]),
        (continuation_headers, message[20:60]),
        (last_headers, message[60:]),
    ]
    return [
        encode_record(headers | {"WARC-Segment-Number": number}, block)
        for number, (headers, block) in enumerate(segments, 1)
    ]


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


@settings(deadline=None)
@given(st.lists(TRICKY_BYTES, min_size=1, max_size=4), st.integers(1, 20))
def test_framing_round_trips_payloads_containing_delimiters(blocks, chunk_bytes):
    fragments = b"".join(encode_record({}, block) for block in blocks).split(
        RECORD_BOUNDARY
    )
    assert [(block, fault) for _, block, fault in parse_records(fragments)] == [
        (block, None) for block in blocks
    ]
    assert [
        extract_http_payload(b"".join(encode_http_response(block, chunk_bytes)))
        for block in blocks
    ] == blocks


def test_pages_round_trip_when_segments_span_archives(spark, tmp_path):
    shared_html = "é" * 50
    nested_warc = "quoted:\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0" * 9
    html_bodies = [
        shared_html,
        shared_html,
        "x" * 99,
        "x" * 99,
        None,
        "",
        nested_warc,
        "😀 long " * 20_000,
    ]
    rows = [
        (n, "http://a.test/x y\r\nPage-ID: 7" if n % 2 else None, html, "")
        for n, html in enumerate(html_bodies)
    ]
    pages_df = make_df(
        spark,
        "page_id long, url string, html string, digest string",
        [*rows, (None, "u", shared_html, "")],
    )
    archive_dir = Location(spark, tmp_path / "archives")
    write_warc(
        pages_df,
        archive_dir,
        RecordEncoder(segment_bytes=300, chunk_bytes=70),
        records_per_archive=100,
    )

    captures_df = resolve_revisits(read_warc(spark, archive_dir.path), "page_id")
    expected = [
        (str(n), "response", (html or "").encode(), None, None)
        for n, html in enumerate(html_bodies)
        if n != 1
    ]
    expected += [(page_id, "revisit", b"", None, "0") for page_id in ("1", None)]
    assert collect_sorted_rows(
        captures_df, "page_id", "record_type", "payload", "fault", "original.page_id"
    ) == sort_rows(expected)

    archives = list((tmp_path / "archives").glob("part-*.warc.gz"))
    members = [
        member
        for archive in archives
        for member in iter_gzip_members(archive.read_bytes())
    ]
    assert len(archives) > 5
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )
    with pytest.raises(LoadError, match="could not publish"):
        write_warc(pages_df.limit(1), archive_dir)


def test_reassembles_out_of_order_segments_and_reports_corrupt_records(spark, tmp_path):
    valid_segments = make_segmented_records("good")
    corrupt_records = [
        *make_segmented_records("gap")[::2],
        *make_segmented_records("open")[:2],
        *make_segmented_records("short", total=999),
        *make_segmented_records("twice"),
    ]
    corrupt_records += [
        make_segmented_records("twice", CHUNKED_RESPONSE.upper())[1],
        *make_segmented_records("chunks", CHUNKED_RESPONSE.replace(b"A\r\n", b"B\r\n")),
    ]
    corrupt_records += [
        b"WARC/1.0\r\nWARC-Record-ID: lengthless\r\n\r\n\r\n\r\n",
        make_segmented_records("headless")[2],
    ]
    corrupt_records += [
        encode_record({"WARC-Record-ID": "overlong"}, b"abc").replace(b"abc", b"abcde")
    ]
    info_record = encode_record({"WARC-Record-ID": "info"}, b"a: b")
    truncated_record = encode_record({"WARC-Record-ID": "cut"}, b"x" * 50)[:-20]
    (tmp_path / "one.warc").write_bytes(
        b"".join(
            [
                info_record,
                valid_segments[2],
                valid_segments[1],
                *corrupt_records,
                truncated_record,
            ]
        )
    )
    (tmp_path / "two.warc.gz").write_bytes(
        gzip.compress(valid_segments[1] + valid_segments[0])
    )

    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path)), "record_id", "payload", "fault"
    ) == [
        (None, None, "missing_segment"),
        ("chunks", None, "bad_chunking"),
        ("cut", None, "truncated"),
        ("gap", None, "missing_segment"),
        ("good", b"Wi\xffi0123\r\n6789", None),
        ("info", b"a: b", None),
        ("lengthless", None, "bad_header"),
        ("open", None, "missing_segment"),
        ("overlong", None, "bad_length"),
        ("short", None, "wrong_total_length"),
        ("twice", None, "conflicting_segments"),
    ]
