"""Detect benchmark contamination in documents using approximate substring matching.

An item has leaked if a span of a document is within word-level edit distance ``k`` of it, where
``k`` is a fixed fraction of the item's length. By the pigeonhole principle, such a span contains
one of any ``k + 1`` disjoint segments of the item unchanged. Tasks therefore look up exact segment
matches and compute the distance only around those candidates, using the bit-parallel algorithm of
Myers (1999). No match within the distance threshold is missed, and documents are never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    isnotnull,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from stayspark.llm.batches import Batches, slice_batches
from stayspark.llm.frames import (
    ROW_KEY,
    attach,
    select_keyed_texts,
    materialize,
    text_or_empty,
    exclude_rows,
)
from stayspark.llm.hashing import RollingHasher
from stayspark.llm.words import TokenizedTexts, plain_words
from stayspark.operators.joins import union_all

MAX_ERROR_RATE = 0.25
BLOCK_BYTES = 4 * 2**20

_PREFILTER_BITS = 22
_LEAK_SCHEMA = "doc_id long, variant int, item_id long, item_words long, distance long"


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = MAX_ERROR_RATE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``ROW_KEY``, ``item_id``, ``item_words`` and ``distance`` per document-item match.

    Words are alphanumeric runs, compared case-insensitively. The full text is searched. Texts that
    are null or have no words never match, on either side. Duplicate rows each match, IDs may be
    null, and other columns are ignored.

    The benchmark is broadcast in blocks of about ``block_bytes``, with one document scan per block.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = benchmark.select(col("item_id").cast("long"), text_or_empty().alias("text"))
    (total_bytes,) = items.agg(F.sum(octet_length("text") + 8)).first()
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), num_blocks)
    texts = select_keyed_texts(documents)
    return union_all(
        _match_benchmark_items(texts, items.filter(block_id == block), error_rate)
        for block in range(num_blocks)
    )


def flag_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each document's ``contaminated`` flag, matched item IDs and minimum edit distance."""
    matches = leaks.groupBy(*ROW_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.min("distance").alias("min_distance"),
    )
    keys = select_keyed_texts(documents).select(*ROW_KEY)
    return attach(
        keys, materialize(matches), ROW_KEY, entry_bytes=64 + 8 * size("item_ids")
    ).select(
        "doc_id",
        isnotnull("min_distance").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        "min_distance",
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents matched by ``find_leaks`` and return the rest unchanged."""
    return exclude_rows(documents, find_leaks(documents, benchmark))


def _match_benchmark_items(
    texts: DataFrame, items: DataFrame, error_rate: float
) -> DataFrame:
    items_bc = texts.sparkSession.sparkContext.broadcast(items.toArrow())

    def search_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        hasher = RollingHasher()
        item_ids = items_bc.value["item_id"].combine_chunks()
        index = PieceIndex(
            plain_words(items_bc.value["text"].to_pylist(), hasher), error_rate
        )
        for batch in slice_batches(batches, "text"):
            matches = list(
                index.matches(plain_words(batch["text"].to_pylist(), hasher))
            )
            row_indices, item_indices, lengths, distances = (
                np.array(matches, np.int64).reshape(-1, 4).T
            )
            yield pa.record_batch(
                {
                    **{name: batch[name].take(row_indices) for name in ROW_KEY},
                    "item_id": item_ids.take(item_indices),
                    "item_words": lengths,
                    "distance": distances,
                }
            )

    leaks = materialize(texts.mapInArrow(search_partition, _LEAK_SCHEMA))
    items_bc.destroy()
    return leaks


class PieceIndex:
    """Inverted index of benchmark item segments, keyed by the hash of their words."""

    def __init__(self, items: TokenizedTexts, error_rate: float) -> None:
        self._items = items
        self._hasher = RollingHasher()
        self._lengths = np.diff(items.offsets).tolist()
        self._budgets = [int(length * error_rate) for length in self._lengths]
        segments = [
            (item_idx, start, end)
            for item_idx, (length, max_edits) in enumerate(
                zip(self._lengths, self._budgets)
            )
            for start, end in pairwise(
                length * i // (max_edits + 1) for i in range(max_edits + 2)
            )
            if length
        ]
        item_indices, starts, ends = np.array(segments, np.int64).reshape(-1, 3).T
        item_offsets = items.offsets[item_indices]
        hashes = self._hasher.spans(
            items.hashes, item_offsets + starts, item_offsets + ends
        )
        self._widths = np.unique(ends - starts).tolist()
        # Most windows match no segment; this prefilter rejects them with a single lookup.
        self._sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self._sieve[hashes >> (64 - _PREFILTER_BITS)] = True
        self._pieces = defaultdict(list)
        for segment_hash, (item_idx, start, _) in zip(hashes.tolist(), segments):
            self._pieces[segment_hash].append((item_idx, start))

    def matches(self, texts: TokenizedTexts) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, item length, minimum distance) within the edit limit."""
        for (text_idx, item_idx), starts in self._hits(texts).items():
            length, max_edits = self._lengths[item_idx], self._budgets[item_idx]
            pattern = self._items.hashes[self._items.offsets[item_idx] :][
                :length
            ].tolist()
            words = texts.hashes[texts.offsets[text_idx] : texts.offsets[text_idx + 1]]
            distance = min(
                infix_distance(pattern, words[max(start, 0) : end].tolist())
                for start, end in _merge_candidate_spans(
                    sorted(starts), max_edits, length + max_edits
                )
            )
            if distance <= max_edits:
                yield text_idx, item_idx, length, distance

    def _hits(self, texts: TokenizedTexts) -> dict[tuple[int, int], set[int]]:
        """Return the candidate start positions per (text, item) pair implied by segment matches."""
        candidate_starts = defaultdict(set)
        for width in self._widths:
            hashes = self._hasher.windows(texts.hashes, width)
            positions = np.flatnonzero(self._sieve[hashes >> (64 - _PREFILTER_BITS)])
            text_indices = np.searchsorted(texts.offsets, positions, "right") - 1
            word_offsets = positions - texts.offsets[text_indices]
            for window_hash, text_idx, offset in zip(
                hashes[positions].tolist(), text_indices.tolist(), word_offsets.tolist()
            ):
                for item_idx, start in self._pieces.get(window_hash, ()):
                    candidate_starts[text_idx, item_idx].add(offset - start)
        return candidate_starts


def _merge_candidate_spans(
    positions: Sequence[int], before: int, after: int
) -> Iterator[tuple[int, int]]:
    """Yield the spans around ascending positions, merging those that overlap."""
    start = positions[0] - before
    end = positions[0] + after
    for position in positions[1:]:
        if position - before > end:
            yield start, end
            start = position - before
        end = position + after
    yield start, end


def infix_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of a text.

    Each column of the distance matrix is encoded as two bit vectors marking its positive and
    negative vertical deltas. A single addition propagates them to the next column.
    """
    symbol_masks: dict[int, int] = {}
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vertical_pos, vertical_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_or_neg = symbol_masks.get(symbol, 0) | vertical_neg
        diagonal_zero = (
            ((match_or_neg & vertical_pos) + vertical_pos) ^ vertical_pos
        ) | match_or_neg
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        if horizontal_pos & last_row_mask:
            distance += 1
        elif horizontal_neg & last_row_mask:
            distance -= 1
            min_distance = min(min_distance, distance)
        horizontal_pos <<= 1
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos)
        ) & full_mask
        vertical_neg = horizontal_pos & diagonal_zero & full_mask
    return min_distance
