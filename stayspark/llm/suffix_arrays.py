"""Build per-shard suffix and longest common prefix (LCP) arrays, and merge sorted suffix runs."""

import numpy as np

from stayspark.llm.batches import find_run_starts

# Two ranks and a position, each this many bits wide, are packed into one 64-bit sort key.
POSITION_BITS = 21
MAX_BYTES = 2**POSITION_BITS - 1

_INITIAL_DEPTH = 5
_LANE_LENGTH = 64


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the suffix array of ``data``, which must not exceed ``MAX_BYTES`` bytes.

    Uses the prefix doubling of Larsson and Sadakane (2007). Suffixes that share their first
    ``depth`` bytes form a group, ranked by its first slot. Sorting a group by the ranks ``depth``
    bytes ahead doubles the depth. Singleton groups are skipped in later rounds.
    """
    size = len(data)
    if size > MAX_BYTES:
        raise ValueError(f"A shard holds at most {MAX_BYTES} bytes")
    suffix_array = np.empty(size, np.int64)
    # Ranks start at 1 so that the empty suffix sorts first.
    ranks = np.zeros(size + 1, np.int32)
    slots = np.arange(size)
    keys = _pack_leading_bytes(data) << POSITION_BITS | slots.view(np.uint64)
    depth = _INITIAL_DEPTH
    while len(slots):
        keys.sort()
        suffixes = (keys & MAX_BYTES).view(np.int64)
        group_starts = find_run_starts(keys >> POSITION_BITS)
        group_sizes = np.diff(group_starts, append=len(slots))
        group_ranks = np.repeat(slots[group_starts] + 1, group_sizes)
        suffix_array[slots], ranks[suffixes] = suffixes, group_ranks

        unsorted = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        group_ranks = group_ranks[unsorted]
        next_ranks = ranks.take(suffixes + depth, mode="clip")
        keys = (group_ranks << POSITION_BITS | next_ranks) << POSITION_BITS | suffixes
        depth = 2 * depth
    return suffix_array


def _pack_leading_bytes(data: np.ndarray) -> np.ndarray:
    """Pack each suffix's leading bytes into an integer, with their count in the low three bits."""
    padded = np.concatenate([data, np.zeros(_INITIAL_DEPTH, np.uint8)])
    keys = np.zeros(len(data), np.uint64)
    for offset in range(_INITIAL_DEPTH):
        keys <<= 8
        keys |= padded[offset : offset + len(data)]
    return keys << 3 | np.minimum(np.arange(len(data), 0, -1), _INITIAL_DEPTH).view(
        np.uint64
    )


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, up to ``max_lcp``.

    Following Kasai et al. (2001), the LCP drops by at most one from one text position to the next,
    so each comparison resumes where the previous one stopped. The text is split into lanes that
    are processed together with vectorized operations, comparing eight bytes at a time.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    limits = np.minimum(size - np.maximum(np.arange(size), predecessors), max_lcp)
    words64 = sliding_windows(
        np.concatenate([data, np.zeros(8, np.uint8)]), np.dtype("<u8")
    )
    lcp_by_position = np.empty(size, np.int64)
    lane_lcp = np.zeros(-(-size // _LANE_LENGTH), np.int64)
    for step in range(min(_LANE_LENGTH, size)):
        suffixes = np.arange(step, size, _LANE_LENGTH)
        prev_suffixes = predecessors[suffixes]
        lane_limits = limits[suffixes]
        lane_lcp = np.clip(lane_lcp[: len(suffixes)] - 1, 0, lane_limits)
        lanes = np.flatnonzero(lane_lcp < lane_limits)
        while len(lanes):
            offsets = lane_lcp[lanes]
            diff_bits = (
                words64[suffixes[lanes] + offsets]
                ^ words64[prev_suffixes[lanes] + offsets]
            )
            equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
            lane_lcp[lanes] = np.minimum(offsets + equal_bytes, lane_limits[lanes])
            lanes = lanes[(diff_bits == 0) & (lane_lcp[lanes] < lane_limits[lanes])]
        lcp_by_position[suffixes] = lane_lcp
    return lcp_by_position[suffix_array]


def sliding_windows(data: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Return a strided view whose element ``i`` is the ``dtype`` value at byte offset ``i``."""
    return np.ndarray(max(len(data) - dtype.itemsize + 1, 0), dtype, data, strides=1)


def merge_runs(
    data: np.ndarray,
    starts: np.ndarray,
    run_ids: np.ndarray,
    buckets: np.ndarray,
    width: int,
) -> np.ndarray:
    """Merge each bucket's runs and return a mask of the windows that also occur in an earlier run.

    ``starts`` holds the offsets of ``width``-byte windows, grouped by run. Windows within a run are
    distinct and sorted. ``buckets`` has one entry per run, with equal values adjacent. Adjacent
    runs are merged pairwise, bottom-up: a binary search in the earlier run finds either a duplicate
    or the insertion point. Keys are prefixed with the pair id, so one search covers all pairs.
    """
    key_type = np.dtype([("pair", ">u4"), ("window", f"V{width}")])
    windows = sliding_windows(data, key_type["window"])

    def build_keys(indices: np.ndarray, level: int) -> np.ndarray:
        keys = np.empty(len(indices), key_type)
        keys["pair"] = (first_run + (index_in_bucket >> (level + 1)))[run_ids[indices]]
        keys["window"] = windows[starts[indices]]
        return keys.view(f"S{key_type.itemsize}")

    bucket_starts = find_run_starts(buckets)
    sizes = np.diff(bucket_starts, append=len(buckets))
    first_run = np.repeat(bucket_starts, sizes)
    bucket_size = np.repeat(sizes, sizes)
    index_in_bucket = np.arange(len(buckets)) - first_run
    is_duplicate = np.zeros(len(starts), bool)
    merged = np.arange(len(starts))
    for level in range(int(sizes.max(initial=1) - 1).bit_length()):
        merged = merged[(bucket_size > 2**level)[run_ids[merged]]]
        is_right = ((index_in_bucket >> level) % 2 == 1)[run_ids[merged]]
        left, right = merged[~is_right], merged[is_right]
        left_keys = build_keys(left, level)
        right_keys = build_keys(right, level)
        insertion_points = np.searchsorted(left_keys, right_keys)
        is_match = left_keys.take(insertion_points, mode="clip") == right_keys
        is_duplicate[right[is_match]] = True
        merged = np.insert(left, insertion_points[~is_match], right[~is_match])
    return is_duplicate
