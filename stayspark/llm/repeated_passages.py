"""Exact substring deduplication using sharded suffix arrays.

A single suffix array over a large corpus does not fit in memory, and comparing all shard pairs
takes quadratic time. The work is instead partitioned by *anchor*, a hash shared by equal windows:

1. Count the anchors. Text with a unique anchor cannot be a duplicate and is never sorted.
2. Pack the remaining text into shards. Each shard's suffix array and longest common prefix (LCP)
   array identify its local duplicates, so a shard emits each distinct window only once.
3. Partition each suffix array into sorted runs by anchor, salting skewed anchors. Merge the runs
   from all shards by binary search to find cross-shard duplicates.

Hashes are used only for partitioning. Window equality is always checked on the raw bytes.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    lit,
    make_valid_utf8,
    sort_array,
    when,
)

from stayspark.llm.batches import (
    Batches,
    lengths_to_offsets,
    slice_batches,
    find_run_starts,
)
from stayspark.llm.frames import ROW_KEY, select_keyed_texts, materialize
from stayspark.llm.shards import Segment, pack_shards
from stayspark.llm.suffix_arrays import MAX_BYTES, merge_runs
from stayspark.operators.joins import lookup

MIN_BYTES = 100
SHARD_BYTES = 2**19
BUCKET_RUNS = 4096

_MAX_DOC_ID = 2**63 - 1
_SPAN_SCHEMA = "doc_id long, variant int, start long, end long"
_SPAN_COLUMNS = [*ROW_KEY, "start", "end"]


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    bucket_runs: int = BUCKET_RUNS,
) -> DataFrame:
    """Remove all but the first occurrence of every substring of ``min_bytes`` UTF-8 bytes.

    Occurrences are ordered by document id, then by position. Substrings never cross document
    boundaries and are matched against the original input, not the text left after removal.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the merged ``removed`` byte ranges, the
    ``kept`` bytes, and their decoded ``text``, with partial characters replaced by U+FFFD. Null
    text is treated as empty, and text length is unlimited. Null ids sort last. Rows with the same
    id and text count as one document; other ties are broken by text hash. Other columns are ignored.

    ``shard_bytes`` and ``bucket_runs`` limit per-task memory and do not affect the result.
    """
    if not 1 <= min_bytes <= shard_bytes <= MAX_BYTES:
        raise ValueError(f"Expected 1 <= min_bytes <= shard_bytes <= {MAX_BYTES}")
    keyed_df = select_keyed_texts(documents).select(
        col("doc_id").alias("given_id"),
        coalesce("doc_id", lit(_MAX_DOC_ID)).alias("doc_id"),
        "variant",
        col("text").cast("binary"),
    )
    texts = keyed_df.drop("given_id")
    candidates = materialize(
        _find_candidate_spans(texts, min_bytes, shard_bytes, bucket_runs)
    )
    segments = materialize(
        _extract_candidate_segments(texts.join(candidates, list(ROW_KEY)))
    )
    runs = _sort_shards(segments, min_bytes, shard_bytes)
    duplicates = materialize(
        _merge_shards(runs, min_bytes).groupBy(*ROW_KEY).agg(_collect_spans())
    )
    return _remove_spans(
        keyed_df.join(duplicates, list(ROW_KEY), "left").select(
            "given_id", "text", "spans"
        )
    )


def _collect_spans() -> Column:
    """Aggregate a document's spans into a flat ``[start, end, ...]`` array, ordered by start."""
    return flatten(sort_array(collect_list(array("start", "end")))).alias("spans")


def _find_candidate_spans(
    texts: DataFrame, width: int, shard_bytes: int, bucket_runs: int
) -> DataFrame:
    """Return each document's ``spans`` with non-unique anchors and ``splits`` for skewed anchors."""

    def compute_anchors(batches: Batches) -> Iterator[pa.RecordBatch]:
        segments = (Segment(*key, 0, text) for *key, text in _iter_rows(batches))
        for shard in pack_shards(segments, width, shard_bytes):
            first_windows, last_windows, anchors = shard.pieces()
            yield pa.record_batch(
                {**shard.spans(first_windows, last_windows), "anchor": anchors}
            )

    pieces = texts.mapInArrow(compute_anchors, f"{_SPAN_SCHEMA}, anchor long")
    duplicate_anchors = pieces.groupBy("anchor").count().filter("count > 1")
    num_splits = ceil(col("count") / bucket_runs)
    return (
        lookup(pieces, duplicate_anchors, ["anchor"], "inner")
        .groupBy(*ROW_KEY)
        .agg(
            _collect_spans(),
            collect_set(when(num_splits > 1, array("anchor", num_splits))).alias(
                "splits"
            ),
        )
    )


def _extract_candidate_segments(candidates: DataFrame) -> DataFrame:
    """Return each candidate segment's ``text`` and ``start``, with its document's ``splits``."""

    def extract_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
        previous_key = None
        for batch in slice_batches(batches, "text"):
            row_indices, starts, segment_texts = [], [], []
            for row_index, (*key, text, spans) in enumerate(
                _iter_rows([batch.drop_columns("splits")])
            ):
                for start, end in _merge_spans(spans) if key != previous_key else ():
                    row_indices.append(row_index)
                    starts.append(start)
                    segment_texts.append(text[start:end])
                previous_key = key
            yield (
                batch.select([*ROW_KEY, "splits"])
                .take(pa.array(row_indices, pa.int64()))
                .append_column("start", pa.array(starts, pa.int64()))
                .append_column("text", pa.array(segment_texts, pa.binary()))
            )

    return (
        candidates.repartition(*ROW_KEY)
        .sortWithinPartitions(*ROW_KEY)
        .mapInArrow(
            extract_segments,
            "doc_id long, variant int, splits array<array<long>>, start long, text binary",
        )
    )


def _sort_shards(segments: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    """Return each shard's sorted runs, plus its local duplicate spans as rows with null ``bytes``."""

    def iter_segments(batches: Batches, splits: dict[int, int]) -> Iterator[Segment]:
        for *key, doc_splits, start, text in _iter_rows(batches):
            splits.update(doc_splits)
            yield Segment(*key, start, text)

    def build_sorted_runs(batches: Batches) -> Iterator[pa.RecordBatch]:
        splits: dict[int, int] = {}
        for shard in pack_shards(iter_segments(batches, splits), width, shard_bytes):
            windows, duplicates = shard.sort_windows()
            nulls = pa.nulls(len(duplicates["start"]), pa.binary())
            buckets = duplicates["doc_id"] ^ duplicates["start"]
            yield pa.record_batch(
                {**duplicates, "bucket": buckets, "bytes": nulls, "order": nulls}
            )
            yield from map(pa.record_batch, shard.runs(windows, splits))

    return segments.mapInArrow(
        build_sorted_runs, f"{_SPAN_SCHEMA}, bucket long, bytes binary, order binary"
    )


def _merge_shards(runs: DataFrame, width: int) -> DataFrame:
    """Return the cross-shard duplicate spans along with those already found within shards."""

    def merge_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        pending_bucket = []
        for batch in slice_batches(batches, "bytes"):
            batch = pa.concat_batches([*pending_bucket, batch])
            is_first = _is_first_occurrence(batch)
            yield batch.select(_SPAN_COLUMNS).filter(~is_first)
            batch = batch.filter(is_first)
            last_bucket_start = find_run_starts(batch["bucket"].to_numpy()).max(
                initial=0
            )
            yield _find_repeats_in_buckets(batch[:last_bucket_start], width)
            pending_bucket = [batch[last_bucket_start:]]
        yield from (
            _find_repeats_in_buckets(bucket, width) for bucket in pending_bucket
        )

    sorted_runs = runs.repartition("bucket").sortWithinPartitions(
        "bucket", *ROW_KEY, "start"
    )
    return sorted_runs.mapInArrow(merge_partition, _SPAN_SCHEMA)


def _is_first_occurrence(runs: pa.RecordBatch) -> np.ndarray:
    """Flag each run's first occurrence. Later copies are full duplicates and need no buffering."""
    bytes_codes, order_codes = (
        pc.dictionary_encode(runs[name])
        .indices.fill_null(-1)
        .to_numpy()
        .astype(np.int64)
        for name in ("bytes", "order")
    )
    is_first = np.zeros(len(runs), bool)
    is_first[np.unique(bytes_codes * len(runs) + order_codes, return_index=True)[1]] = (
        True
    )
    return is_first & (bytes_codes >= 0)


def _find_repeats_in_buckets(runs: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return one span per run with duplicates. One is enough because a run's windows all overlap."""
    (data, sizes), (offsets, counts) = _flatten_binary(runs["bytes"]), _flatten_binary(
        runs["order"]
    )
    run_ids = np.repeat(np.arange(len(runs)), counts)
    starts = lengths_to_offsets(sizes)[run_ids] + offsets
    is_duplicate = merge_runs(data, starts, run_ids, runs["bucket"].to_numpy(), width)
    run_ids = run_ids[is_duplicate]
    offsets = offsets[is_duplicate].astype(np.int64)
    run_starts = find_run_starts(run_ids)
    matched_runs = runs.select(_SPAN_COLUMNS).take(run_ids[run_starts])
    return pa.record_batch(
        {
            **{name: matched_runs[name] for name in ROW_KEY},
            "start": matched_runs["start"].to_numpy()
            + np.minimum.reduceat(offsets, run_starts),
            "end": matched_runs["start"].to_numpy()
            + np.maximum.reduceat(offsets, run_starts)
            + width,
        }
    )


def _flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary column and the length of each value."""
    joined = b"".join(values.to_numpy(zero_copy_only=False))
    return np.frombuffer(joined, np.uint8), pc.binary_length(values).to_numpy()


def _remove_spans(df: DataFrame) -> DataFrame:
    removed_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def remove_ranges(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
        bounds = [0, *(bound for span in ranges for bound in span), len(text)]
        return b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    def deduplicate_texts(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            removed_ranges = [
                _merge_spans(spans or []) for spans in batch["spans"].to_pylist()
            ]
            remaining_bytes = map(
                remove_ranges, batch["text"].to_pylist(), removed_ranges
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["given_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "removed": pa.array(removed_ranges, removed_type),
                    "kept": pa.array(remaining_bytes, pa.binary()),
                }
            )

    return df.mapInArrow(
        deduplicate_texts,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    ).withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _merge_spans(spans: list[int]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans from the flat, sorted output of ``_collect_spans``."""
    merged = []
    for start, end in zip(spans[::2], spans[1::2]):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _iter_rows(batches: Batches) -> Iterable[tuple]:
    for batch in slice_batches(batches, "text"):
        yield from zip(*(column.to_pylist() for column in batch.columns))
