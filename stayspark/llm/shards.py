"""Pack document segments into shards for suffix-array deduplication."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stayspark.llm.batches import lengths_to_offsets, find_run_starts
from stayspark.llm.hashing import RollingHasher
from stayspark.llm.suffix_arrays import (
    MAX_BYTES,
    POSITION_BITS,
    build_lcp_array,
    build_suffix_array,
)

# Cap the windows per piece so that each window's offset fits in one byte.
_PIECE_WINDOWS = 256
_RUNS_PER_BATCH = 2**15

Columns = dict[str, np.ndarray | pa.Array]


class Segment(NamedTuple):
    """A contiguous slice of a document's bytes, beginning at offset ``start``."""

    doc_id: int
    variant: int
    start: int
    data: bytes


def pack_shards(
    segments: Iterable[Segment], width: int, shard_bytes: int
) -> Iterator["Shard"]:
    """Yield shards of at most ``shard_bytes``, splitting long segments so each window appears once."""
    hasher, chunks, size = RollingHasher(), [], 0
    for doc_id, variant, start, data in segments:
        for offset in range(0, len(data) - width + 1, shard_bytes - width + 1):
            chunk = data[offset : offset + shard_bytes]
            if size + len(chunk) > shard_bytes:
                yield Shard(chunks, width, hasher)
                chunks, size = [], 0
            chunks.append(Segment(doc_id, variant, start + offset, chunk))
            size += len(chunk)
    if chunks:
        yield Shard(chunks, width, hasher)


class Shard:
    """A buffer of concatenated segments, each at least ``width`` bytes long.

    A *window* is ``width`` consecutive bytes within one segment. Segments may be passed in any
    order. They are sorted by document and start offset, so that when two windows are equal, the one
    at the lower position is the earlier occurrence.
    """

    def __init__(
        self, segments: Sequence[Segment], width: int, hasher: RollingHasher
    ) -> None:
        doc_ids, variants, starts, chunks = zip(*sorted(segments))
        self._width, self._hasher = width, hasher
        self._bytes = b"".join(chunks)
        self._data = np.frombuffer(self._bytes, np.uint8)
        self._offsets = lengths_to_offsets([len(chunk) for chunk in chunks])
        self._doc_ids = np.array(doc_ids, np.int64)
        self._variants = np.array(variants, np.int32)
        self._shifts = np.array(starts, np.int64) - self._offsets[:-1]
        counts = np.full(2 * len(chunks), width - 1)
        counts[::2] = np.diff(self._offsets) - width + 1
        self._is_window = np.repeat(np.tile([True, False], len(chunks)), counts)

    def spans(self, first_windows: np.ndarray, last_windows: np.ndarray) -> Columns:
        """Map each inclusive range of window positions to its document key and byte range."""
        segment_ids = np.searchsorted(self._offsets, first_windows, "right") - 1
        return {
            "doc_id": self._doc_ids[segment_ids],
            "variant": self._variants[segment_ids],
            "start": first_windows + self._shifts[segment_ids],
            "end": last_windows + self._shifts[segment_ids] + self._width,
        }

    def pieces(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first window, last window and anchor of each piece.

        A *piece* is a range of consecutive windows with the same anchor. A window's anchor is its
        minimizer, the lowest n-gram hash in it, so equal windows have equal anchors. Each new
        occurrence of that n-gram starts a piece, so no piece contains duplicate windows.
        """
        num_ngrams = min(self._width - self._width // 3, _PIECE_WINDOWS)
        hashes = self._hasher.windows(self._data, self._width - num_ngrams + 1).view(
            np.int64
        )
        anchors, num_covered = hashes, 1
        while num_covered < num_ngrams:
            step = min(num_covered, num_ngrams - num_covered)
            anchors = np.minimum(anchors[:-step], anchors[step:])
            num_covered = num_covered + step
        is_window = self._is_window[: len(anchors)]
        is_boundary = anchors == hashes[num_ngrams - 1 :]
        is_boundary[find_run_starts(anchors, is_window)] = True
        is_boundary[self._offsets[:-1]] = True
        boundaries = np.flatnonzero(is_boundary)
        is_valid = is_window[boundaries]
        last_windows = np.append(boundaries[1:], len(anchors)) - 1
        return (
            boundaries[is_valid],
            last_windows[is_valid],
            anchors[boundaries[is_valid]],
        )

    def sort_windows(self) -> tuple[np.ndarray, Columns]:
        """Return each distinct window's first position, in suffix order, and the duplicate spans."""
        suffix_array = build_suffix_array(self._data)
        group_starts = np.flatnonzero(
            build_lcp_array(self._data, suffix_array, self._width) < self._width
        )
        earliest = np.minimum.reduceat(
            np.where(self._is_window[suffix_array], suffix_array, len(suffix_array)),
            group_starts,
        )
        earliest = earliest[earliest < len(suffix_array)]
        is_duplicate = self._is_window.copy()
        is_duplicate[earliest] = False
        duplicates = np.flatnonzero(is_duplicate)
        segment_ids = np.searchsorted(self._offsets, duplicates, "right")
        bounds = np.append(
            find_run_starts(duplicates - np.arange(len(duplicates)), segment_ids),
            len(duplicates),
        )
        return earliest, self.spans(duplicates[bounds[:-1]], duplicates[bounds[1:] - 1])

    def runs(self, windows: np.ndarray, splits: Mapping[int, int]) -> Iterator[Columns]:
        """Partition sorted windows into runs, so equal windows across shards share a ``bucket``.

        A run holds windows from one piece: their ``bytes`` and their offsets in suffix ``order``.
        Anchors in ``splits`` are salted by window hash across the given number of buckets.
        """
        piece_starts, _, anchors = self.pieces()
        num_splits = np.array(
            [splits.get(anchor, 1) for anchor in anchors.tolist()], np.uint64
        )
        piece_ids = np.repeat(
            np.arange(len(piece_starts)), np.diff(piece_starts, append=len(self._data))
        )[windows]
        hashes = self._hasher.windows(self._data, self._width)[windows]
        salts = (hashes % np.minimum(num_splits, MAX_BYTES)[piece_ids]).view(np.int64)
        keys = np.sort(
            (piece_ids << POSITION_BITS | salts) << POSITION_BITS
            | np.arange(len(windows))
        )
        windows = windows[keys & MAX_BYTES]
        run_keys = keys >> POSITION_BITS

        run_starts = find_run_starts(run_keys)
        bounds = np.append(run_starts, len(windows)).astype(np.int32)
        first_windows = np.minimum.reduceat(windows, run_starts)
        last_windows = np.maximum.reduceat(windows, run_starts)
        buckets = anchors[run_keys[run_starts] >> POSITION_BITS] ^ (
            run_keys[run_starts] & MAX_BYTES
        )
        offsets = (windows - np.repeat(first_windows, np.diff(bounds))).astype(np.uint8)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(offsets)]
        suffix_orders = pa.Array.from_buffers(pa.binary(), len(run_starts), buffers)
        for batch_start in range(0, len(run_starts), _RUNS_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + _RUNS_PER_BATCH)
            ranges = zip(
                first_windows[batch_slice].tolist(),
                (last_windows[batch_slice] + self._width).tolist(),
            )
            yield {
                **self.spans(first_windows[batch_slice], last_windows[batch_slice]),
                "bucket": buckets[batch_slice],
                "bytes": pa.array(
                    [self._bytes[start:end] for start, end in ranges], pa.binary()
                ),
                "order": suffix_orders[batch_slice],
            }
