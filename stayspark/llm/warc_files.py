"""Read and write web archive records (WARC 1.1, ISO 28500).

All I/O uses Spark's built-in data sources, so files can be on any storage that Spark supports.
"""

import gzip
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stayspark.functions.text import stable_id
from stayspark.llm.batches import MAX_SLICE_BYTES, Batches, slice_batches
from stayspark.llm.frames import attach, materialize, text_or_empty
from stayspark.sources.folder import HadoopDirectory

MIN_REVISIT_BYTES = 1000
COMPRESSION_LEVEL = 5

_BLANK_LINE = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "complete": pa.bool_(),
    }
)


def write_captures(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write each page as a request, a response and a metadata record to a new directory.

    Each task writes one ``.warc.gz`` file with one gzip member per record, so readers can seek to
    any record. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with
    the largest ``page_id`` stores the payload, and the others get revisit records.

    The payload is the full ``html`` in UTF-8, or empty if null. A null ``url`` becomes
    ``about:blank``, and line breaks in URLs are percent-encoded. Null ids sort lowest. Duplicate
    rows are written again with the same record ids, and other ties are broken by the larger URL.
    Other columns are ignored, and empty input produces an empty archive.
    """
    date = lit(
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    url = coalesce("url", lit("about:blank"))
    captures = pages.select(
        "page_id",
        regexp_replace(regexp_replace(url, "\r", "%0D"), "\n", "%0A").alias("url"),
        text_or_empty("html").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    originals = (
        captures.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(count("*").alias("pages"), F.max(struct("page_id", "url")).alias("last"))
        .where("pages > 1")
        .select("digest", "last.*")
        .select("digest", _record_id("response"), "url")
        .toDF("digest", "original", "original_url")
    )
    entry_bytes = octet_length("original_url") + 160
    captures = attach(
        captures, materialize(originals), ("digest",), entry_bytes=entry_bytes
    )
    captures_with_ids = captures.withColumn("response_id", _record_id("response"))
    _write_archives(
        captures_with_ids.select(explode(_build_capture_records(date)).alias("record")),
        path,
    )


def _write_archives(records: DataFrame, path: str) -> None:
    """Write records as gzip members through the text sink, since Spark has no binary sink.

    The text sink writes bytes unchanged and appends a configurable line separator. A gzip member
    ends with the most significant byte of its uncompressed size, so a NUL separator completes it.
    """

    def gzip_without_trailing_zero(record: bytes) -> bytes:
        member = gzip.compress(record, COMPRESSION_LEVEL, mtime=0)
        return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]

    def compress_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "record"):
            members = map(gzip_without_trailing_zero, batch["record"].to_pylist())
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    members = records.select(col("record").cast("binary")).mapInArrow(
        compress_batches, "member binary"
    )
    members.select(col("member").cast("string")).write.text(path, "none", lineSep="\0")
    output_dir = HadoopDirectory(records.sparkSession, path)
    for name in output_dir.sizes("part-*.txt"):
        output_dir.rename(name, name.replace(".txt", ".warc.gz"))


def _record_id(record_type: str) -> Column:
    page_id = concat_ws("", "page_id")
    return concat(
        lit("<urn:uuid:"), stable_id(record_type, page_id, "url", "digest"), lit(">")
    )


def _build_capture_records(date: Column) -> Column:
    """Build an array of a capture's request, response (or revisit) and metadata records."""
    is_revisit = coalesce(col("original") != col("response_id"), lit(False))
    common_fields = {"WARC-Date": date, "WARC-Target-URI": col("url")}
    companion_fields = {**common_fields, "WARC-Concurrent-To": col("response_id")}
    host, target = (
        regexp_extract("url", r"://([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    request = _format_record(
        {
            "WARC-Type": lit("request"),
            "WARC-Record-ID": _record_id("request"),
            **companion_fields,
            "Content-Type": lit("application/http;msgtype=request"),
        },
        concat(lit("GET /"), target, lit(" HTTP/1.1\r\n"), _fields({"Host": host})),
    )
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length("payload"),
    }
    response = _format_record(
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": col("response_id"),
            **common_fields,
            "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, col("original")),
            "WARC-Refers-To-Target-URI": when(is_revisit, col("original_url")),
            "Content-Type": lit("application/http;msgtype=response"),
        },
        concat_ws(
            "",
            lit("HTTP/1.1 200 OK\r\n"),
            _fields(http_fields),
            when(~is_revisit, col("payload")),
        ),
    )
    metadata = _format_record(
        {
            "WARC-Type": lit("metadata"),
            "WARC-Record-ID": _record_id("metadata"),
            **companion_fields,
            "Content-Type": lit("application/warc-fields"),
        },
        _fields({"page-id": col("page_id")}),
    )
    return array(request, response, metadata)


def _format_record(fields: dict[str, Column], block: Column) -> Column:
    header = _fields({**fields, "Content-Length": octet_length(block)})
    return concat(lit("WARC/1.1\r\n"), header, block, lit(_BLANK_LINE))


def _fields(fields: dict[str, Column]) -> Column:
    """Format the non-null fields as header lines, followed by a blank line."""
    lines = (
        concat(lit(f"{name}: "), value, lit("\r\n")) for name, value in fields.items()
    )
    return concat_ws("", *lines, lit("\r\n"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read archives into one row per record, with the size and SHA-1 of the payload as read.

    ``*.gz`` archives, compressed as a whole or per record, are streamed and can be any size.
    ``*.warc`` archives are loaded into memory one at a time. HTTP blocks are split into
    ``http_head`` and ``payload``; any other block is all payload. Bytes between records are
    skipped. Records that are truncated or have no content length get ``complete`` set to false.
    """
    # The text source splits the stream on blank lines and leaves all other bytes unchanged.
    gzip_chunks = spark.read.text(
        path, lineSep=_BLANK_LINE, pathGlobFilter="*.gz"
    ).select("_metadata.file_path", concat("value", lit(_BLANK_LINE)).cast("binary"))
    uncompressed_files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.warc"
    )
    chunks = uncompressed_files.select("path", "content").union(gzip_chunks)
    return chunks.mapInArrow(_parse_archives, from_arrow_schema(_RECORD_SCHEMA))


def _parse_archives(batches: Batches) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in slice_batches(batches, "content")
        for chunk in zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        )
    )
    records, buffered_bytes = [], 0
    for archive, archive_chunks in groupby(chunks, itemgetter(0)):
        for record in parse_records(
            io.BufferedReader(_ChunkStream(map(itemgetter(1), archive_chunks)))
        ):
            records.append({**record, "archive": archive})
            buffered_bytes += record["payload_bytes"] + 512
            if buffered_bytes > 4 * MAX_SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of an uncompressed archive, delimiting blocks by Content-Length alone."""
    for line in stream:
        if not line.startswith(b"WARC/"):
            continue
        pairs = _read_fields(stream)
        fields = dict(pairs)
        length = fields.get("content-length", "")
        block = _read_block(stream, int(length)) if length.isdecimal() else b""
        http_head, payload = None, block
        if fields.get("content-type", "").startswith("application/http"):
            http_head, _, payload = block.partition(_BLANK_LINE.encode())
            http_head = http_head.decode(errors="replace")
        yield {
            "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id"),
            "concurrent_to": [
                value for name, value in pairs if name == "warc-concurrent-to"
            ],
            "refers_to": fields.get("warc-refers-to"),
            "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "http_head": http_head,
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": sha1(payload).hexdigest(),
            "complete": length.isdecimal() and len(block) == int(length),
        }


def _read_fields(stream: BinaryIO) -> list[tuple[str, str]]:
    """Read (lowercase name, value) pairs up to a blank line. Indented lines continue a value."""
    pairs = []
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if pairs and line[0] in " \t":
            pairs[-1] = (pairs[-1][0], f"{pairs[-1][1]} {line.strip()}".strip())
        else:
            name, _, value = line.partition(":")
            pairs.append((name.lower(), value.strip()))
    return pairs


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read a block in chunks, so a corrupt length cannot allocate more memory than the file size."""
    parts = []
    while length and (part := stream.read(min(length, MAX_SLICE_BYTES))):
        parts.append(part)
        length -= len(part)
    return b"".join(parts)


class _ChunkStream(io.RawIOBase):
    """A readable stream over an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._chunks, self._rest = chunks, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._chunks, b""))
        size = min(len(remaining), len(buffer))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size
