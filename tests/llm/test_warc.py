"""Pages round-trip through WARC archives, and corrupt records are reported."""

import gzip
import zlib
from datetime import datetime
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from flatledger.llm.warc import index_captures, read_archives, write_archives
from flatledger.llm.warc_format import BLANK_LINE, extract_http_payload, parse_records
from tests.llm.texts import generate_text, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
FRAMING_BYTES = [b"\r", b"\n", b"\r\n", b"x", b"WARC/1.1"]


def raw_record(block, **fields):
    lines = [f"{name.replace('_', '-')}: {value}" for name, value in fields.items()]
    header = "\r\n".join(["WARC/1.0", *lines, f"Content-Length: {len(block)}"])
    return header.encode() + BLANK_LINE + block + BLANK_LINE


def segments(record_id, blocks, total_length):
    first_fields = {
        "WARC_Type": "response",
        "WARC_Record_ID": record_id,
        "Content_Type": "application/http",
    }
    continuation_fields = {
        "WARC_Type": "continuation",
        "WARC_Segment_Origin_ID": record_id,
    }
    segment_fields = [
        first_fields,
        *[continuation_fields] * (len(blocks) - 2),
        continuation_fields | {"WARC_Segment_Total_Length": total_length},
    ]
    return [
        raw_record(block, **fields, WARC_Segment_Number=number)
        for number, (block, fields) in enumerate(
            zip(blocks, segment_fields, strict=True), 1
        )
    ]


def test_pages_round_trip_with_revisit_records(either, tmp_path):
    # Synthetic page whose content mimics WARC record framing.
    warc_like_html = (
        "é\x00\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n" * 9 + "\r\n"
    )
    shared_html = "é" * 50
    small_html = "s" * 99
    long_html = generate_text(1, 30_000)
    html_by_id = {
        7: shared_html,
        3: shared_html,
        None: shared_html,
        4: small_html,
        5: small_html,
        6: None,
        8: warc_like_html,
        9: long_html,
    }
    rows = [
        (page_id, f"http://a.example/{page_id} \r\nx: y", html)
        for page_id, html in html_by_id.items()
    ]
    rows += [rows[1], rows[3], (10, None, "")]
    pages = (
        either.createDataFrame(rows, PAGES_SCHEMA)
        .withColumn("digest", lit(1))
        .coalesce(2)
    )
    write_archives(
        pages, str(tmp_path / "a"), datetime(2025, 1, 2), 100, 211, records_per_file=500
    )

    records = read_archives(either, str(tmp_path / "a")).cache()
    responses = records.filter("record_type = 'response'")
    expected = [
        (page_id, (html_by_id.get(page_id) or "").encode())
        for page_id in (3, 4, 4, 5, 6, 8, 9, 10)
    ]
    assert collect_sorted_rows(responses, "page_id", "payload") == sorted(
        expected, key=repr
    )
    assert len(set(collect_sorted_rows(records, "record_id"))) == len(rows)
    assert {("about:blank",), ("http://a.example/9%20%0D%0Ax:%20y",)} < set(
        collect_sorted_rows(records, "url")
    )

    def make_index_entry(page_id, payload, record_type="response", refers_to=None):
        return (
            page_id,
            len(payload),
            sha256(payload).hexdigest(),
            record_type,
            refers_to,
            None,
        )

    expected_index = [make_index_entry(*response) for response in expected]
    expected_index += [
        make_index_entry(page_id, shared_html.encode(), "revisit", 3)
        for page_id in (3, 7, None)
    ]
    assert collect_sorted_rows(index_captures(records).drop("segments")) == sorted(
        expected_index, key=repr
    )

    archives = list((tmp_path / "a").glob("*.warc.gz"))
    first_member = zlib.decompressobj(31).decompress(archives[0].read_bytes())
    assert len(archives) > 2
    assert first_member.startswith(b"WARC/1.1\r\n") and first_member.endswith(
        BLANK_LINE
    )
    assert (
        sum(
            gzip.decompress(path.read_bytes()).count(b"continuation")
            for path in archives
        )
        > 1_000
    )


def test_reassembles_external_segments_across_files_and_reports_corruption(
    spark, tmp_path
):
    # Synthetic archives with deliberately corrupted records.
    block = (
        CHUNKED_RESPONSE_HEADER
        + b"4;note=1\r\nWiki\r\nA\r\npedia\r\n\r\n!\r\n0\r\nExpires: never\r\n\r\n"
    )
    parts = [block[:30], block[30:55], block[55:]]
    complete = segments("<good>", parts, len(block))
    incomplete = segments("<holed>", parts, len(block))
    response_fields = {"WARC_Type": "response", "Content_Type": "application/http"}
    (tmp_path / "one.warc").write_bytes(
        b"".join(
            [
                complete[2],
                complete[0],
                incomplete[0],
                incomplete[2],
                *segments("<short>", parts, 999),
            ]
        )
        + segments("<headless>", parts, len(block))[2]
        + raw_record(
            CHUNKED_RESPONSE_HEADER + b"9\r\nabc",
            WARC_Record_ID="<torn>",
            **response_fields,
        )
        + raw_record(
            b"x", WARC_Record_ID="<altered>", WARC_Payload_Digest="sha256:" + "0" * 64
        )
        + raw_record(
            b"", WARC_Record_ID="<orphan>", WARC_Type="revisit", WARC_Refers_To="<gone>"
        )
    )
    truncated = raw_record(b"0123456789", WARC_Record_ID="<cut>")[:-6]
    (tmp_path / "two.warc.gz").write_bytes(
        gzip.compress(b"junk\r\n\r\n" + complete[1] * 2 + truncated)
    )

    records = read_archives(spark, str(tmp_path)).cache()
    assert {row.record_id: (row.payload, row.fault) for row in records.collect()} == {
        "<good>": (b"Wikipedia\r\n\r\n!", None),
        "<holed>": (None, "missing or conflicting segment"),
        "<headless>": (None, "missing or conflicting segment"),
        "<short>": (None, "wrong total length"),
        "<torn>": (None, "broken HTTP framing"),
        "<altered>": (None, "wrong digest"),
        "<orphan>": (b"", None),
        "<cut>": (None, "wrong content length"),
        None: (None, "no record"),
    }
    revisits = index_captures(records).filter("record_type = 'revisit'")
    assert collect_sorted_rows(revisits, "fault") == [("missing response",)]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAMING_BYTES)).map(b"".join)))
def test_blocks_are_delimited_only_by_content_length(blocks):
    parts = b"".join(map(raw_record, blocks)).split(BLANK_LINE)
    # A line reader omits the trailing empty part after the last separator.
    for input_parts in (parts, parts if parts[-1] else parts[:-1]):
        parsed = [(block, fault) for _, block, fault in parse_records(input_parts)]
        assert parsed == [(block, None) for block in blocks]


@pytest.mark.parametrize(
    "block, payload",
    [
        (b"HTTP/1.1 200 OK\r\n\r\n3\r\nabc", b"3\r\nabc"),
        (CHUNKED_RESPONSE_HEADER + b"0\r\n\r\n", b""),
        (CHUNKED_RESPONSE_HEADER + b"3\r\nabc\r\n", None),
        (CHUNKED_RESPONSE_HEADER + b"2\r\nabc\r\n0\r\n\r\n", None),
        (b"HTTP/1.1 200 OK", None),
    ],
)
def test_extract_http_payload_validates_framing(block, payload):
    assert extract_http_payload(block) == payload
