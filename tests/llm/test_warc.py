"""Tests for WARC reading and writing. The pages and deliberately corrupted records are synthetic."""

import gzip
import io
import zlib
from datetime import UTC, datetime
from pathlib import Path

from stayspark.llm import jobs
from stayspark.llm.warc_captures import assemble_captures, resolve_revisits
from stayspark.llm.warc_files import parse_records, read_records, write_captures
from tests.comparison import assert_matches_definition, sample_data_dir
from tests.llm.corpus import collect_records, table, write_tables

RECORD_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 9\r\n\r\n\r\n\r"
)
PAYLOADS = [
    *(None, "", "\ufeff\x00é😀\r\n", RECORD_LIKE_PAYLOAD, "long " * 1_000_000),
    *["x" * 999] * 2,
    *["é" * 500] * 3,
    *[RECORD_LIKE_PAYLOAD * 50] * 200,
]
URLS = (None, "", "http://site.test/a b?c#d", "http://site.test/\r\nWARC-Type: request")
PAGES = [(page_id, URLS[page_id % 4], html) for page_id, html in enumerate(PAYLOADS)]


def record(
    record_type: str, record_id: str, block: bytes, *extra_headers: str
) -> bytes:
    content_type = (
        "text/plain" if record_type in ("metadata", "warcinfo") else "application/http"
    )
    lines = [
        "WARC/1.0",
        f"warc-type:{record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *extra_headers,
    ]
    lines += [f"Content-Type: {content_type}", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_sample_pages_match_definition(spark):
    data_dir = sample_data_dir("sf0.01")
    assert_matches_definition(
        jobs.archived_pages(spark, data_dir), "archived_pages", data_dir
    )


def test_edge_case_pages_match_definition(spark, tmp_path):
    data_dir = write_tables(tmp_path, pages=PAGES)
    assert_matches_definition(
        jobs.archived_pages(spark, data_dir), "archived_pages", data_dir
    )


def test_round_trip_preserves_payload_bytes(spark, root):
    pages = [(None, None, "é" * 500), *PAGES, PAGES[-1]]
    captured_at = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    write_captures(table(spark, "pages", pages).repartition(3), root, captured_at)
    captures = collect_records(
        resolve_revisits(assemble_captures(read_records(spark, root)))
    )
    expected_payloads = sorted((html or "").encode() for _, _, html in pages)
    assert sorted(capture["payload"] for capture in captures) == expected_payloads
    assert {
        (
            capture["captured_at"],
            capture["response"]["status"],
            len(capture["requests"]),
            len(capture["metadata"]),
        )
        for capture in captures
    } == {(captured_at, 200, 1, 1)}

    gzip_members = []
    for file in Path(root).glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            gzip_members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert [
        len(list(parse_records(io.BytesIO(member)))) for member in gzip_members
    ] == [1] * 3 * len(pages)
    assert b"".join(gzip_members).count(("é" * 500).encode()) == 1


def test_record_larger_than_16_mb_round_trips(spark, root):
    write_captures(
        table(spark, "pages", [(1, "u", "x" * 17_000_000), (2, "u", "y")]), root
    )
    captures_df = assemble_captures(read_records(spark, root)).select("payload_bytes")
    assert sorted(captures_df.collect()) == [(1,), (17_000_000,)]


def test_assembles_records_linked_across_files_in_both_directions(spark, tmp_path):
    body = bytes(range(256)) + b"\r\n\r\n\xff"
    response = b"HTTP/1.1 404 Gone\r\n\r\n" + body
    metadata = record(
        "metadata", "m1", b"via: one\r\nvia: two\r\n", "WARC-Concurrent-To:", " <a>"
    )
    gzip_records = [
        record("warcinfo", "i", b"software: test"),
        record(
            "response",
            "a",
            response,
            "WARC-Concurrent-To: <q>",
            "WARC-Concurrent-To: <m2>",
        ),
        record(
            "revisit", "b", b"HTTP/1.1 304 Same\r\n\r\n", "WARC-Refers-To: <elsewhere>"
        ),
    ]
    plain_records = [
        metadata,
        metadata,
        b"noise\n",
        record("request", "q", b"GET / HTTP/1.1\r\n\r\n"),
    ]
    plain_records += [record("metadata", "m2", b""), record("request", "lost", b"")]
    plain_records += [record("response", "c", response)[:-9]]
    (tmp_path / "1.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    (tmp_path / "2.warc").write_bytes(b"".join(plain_records))

    captures_df = resolve_revisits(
        assemble_captures(read_records(spark, str(tmp_path)))
    )
    complete, revisit, truncated = collect_records(captures_df, "record_id")
    assert (complete["payload"], complete["response"]["status"]) == (body, 404)
    assert complete["requests"] == [{"record_id": "<q>", "http_head": "GET / HTTP/1.1"}]
    metadata_values = [
        [field["value"] for field in entry["fields"]] for entry in complete["metadata"]
    ]
    assert metadata_values == [["one", "two"], []]
    assert (revisit["payload"], revisit["requests"]) == (None, [])
    assert complete["response"]["complete"] and not truncated["response"]["complete"]


def test_empty_input_produces_no_captures(spark, tmp_path):
    assert jobs.archived_pages(spark, write_tables(tmp_path)).count() == 0
