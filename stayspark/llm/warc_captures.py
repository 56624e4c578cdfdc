"""Assemble WARC records into one nested row per capture.

A crawler writes the request, response and metadata as separate records, in any order and not
always to the same file. They are linked only by their ``WARC-Concurrent-To`` identifiers.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    try_to_timestamp,
    when,
    zip_with,
)

from stayspark.llm.frames import materialize
from stayspark.operators.joins import lookup, semi_join_batch, union_all

_PAYLOAD_COLUMNS = ("payload", "payload_bytes", "payload_digest")


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit from ``read_records``, with its companion records.

    ``requests`` and ``metadata`` list the records linked to the capture as concurrent, in either
    direction, sorted by id; they are empty if there are none. Companions without a capture are
    dropped. Duplicate captures are preserved, while companions are deduplicated.

    The records are materialized, so a query that does not use ``payload`` never shuffles it.
    """
    is_capture = col("record_type").isin("response", "revisit")
    metadata_text = when(
        expr("record_type = 'metadata'"), make_valid_utf8(expr("string(payload)"))
    )
    records = materialize(records.withColumn("note", metadata_text))
    captures = records.filter(is_capture)
    companions = records.filter("record_type IN ('request', 'metadata')").select(
        "record_id",
        "concurrent_to",
        struct("record_id", "record_type", "http_head", "note").alias("companion"),
    )

    inbound_links = companions.select(
        explode("concurrent_to").alias("capture_id"), "companion"
    )
    outbound_links = captures.selectExpr(
        "record_id AS capture_id", "explode(concurrent_to) AS record_id"
    )
    outbound_links = outbound_links.join(companions, "record_id").select(
        "capture_id", "companion"
    )
    companions_by_capture = (
        inbound_links.union(outbound_links)
        .groupBy(col("capture_id").alias("record_id"))
        .agg(sort_array(collect_set("companion")).alias("companions"))
    )

    def select_companions(
        record_type: str, extract_content: Callable[[Column], Column]
    ) -> Column:
        matching = F.filter(
            "companions", lambda record: record["record_type"] == record_type
        )
        entries = transform(
            matching,
            lambda record: struct(
                record["record_id"].alias("record_id"), extract_content(record)
            ),
        )
        return coalesce(entries, array())

    status = regexp_extract("http_head", r"^HTTP/\S+ (\d{3})", 1).try_cast("int")
    return captures.join(companions_by_capture, "record_id", "left").select(
        "record_id",
        "record_type",
        "url",
        try_to_timestamp("date").alias("captured_at"),
        struct(status.alias("status"), "http_head", "archive", "complete").alias(
            "response"
        ),
        select_companions(
            "request", lambda record: record["http_head"].alias("http_head")
        ).alias("requests"),
        select_companions(
            "metadata", lambda record: _fields(record["note"]).alias("fields")
        ).alias("metadata"),
        "refers_to",
        *_PAYLOAD_COLUMNS,
    )


def _fields(metadata_text: Column) -> Column:
    """Parse a metadata record's lines into ``name`` and ``value`` structs. Names may repeat."""
    pattern = lit(r"(?m)^([^:\s]+):[ \t]*([^\r\n]*)")
    names, values = (
        regexp_extract_all(metadata_text, pattern, group) for group in (1, 2)
    )
    return zip_with(
        names,
        values,
        lambda name, value: struct(name.alias("name"), value.alias("value")),
    )


def metadata_field(metadata: Column, name: str) -> Column:
    """Return the first value of a field in a capture's ``metadata``, or null if it is absent."""
    matching = F.filter(
        flatten(metadata["fields"]), lambda field: field["name"] == name
    )
    return get(matching, 0)["value"]


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Look up each revisit's payload and ``original_metadata`` from the response it refers to.

    These are null for a revisit whose response is not among the captures.
    """
    responses = captures.filter("record_type = 'response'")
    revisits = captures.filter("record_type = 'revisit'").drop(*_PAYLOAD_COLUMNS)
    originals = responses.filter("record_id IS NOT NULL").selectExpr(
        "record_id AS refers_to", "metadata AS original_metadata", *_PAYLOAD_COLUMNS
    )
    originals = semi_join_batch(originals, revisits, ["refers_to"]).dropDuplicates(
        ["refers_to"]
    )
    return union_all([responses, lookup(revisits, originals, ["refers_to"])])
