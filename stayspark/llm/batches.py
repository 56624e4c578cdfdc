"""Split a task's Arrow batches into chunks that numpy can process with low memory use."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SLICE_BYTES = 2**19
ROW_BYTES = 64

Batches = Iterable[pa.RecordBatch]


def slice_batches(
    batches: Batches, column: str, target_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices with about ``target_bytes`` of text each. Rows are never split."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_BYTES
        )
        starts = find_run_starts((np.cumsum(sizes) - sizes) // target_bytes)
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def iter_sorted_groups(batches: Batches, key: Sequence[str]) -> Iterator[pa.Table]:
    """Yield one table per group. Batches must be sorted by the integer ``key`` columns."""
    slices, current_key = [], None
    for batch in batches:
        key_columns = [batch[name].to_numpy() for name in key]
        for start, end in pairwise(
            [*find_run_starts(*key_columns).tolist(), len(batch)]
        ):
            group_key = [column[start] for column in key_columns]
            if slices and group_key != current_key:
                yield pa.Table.from_batches(slices)
                slices = []
            slices.append(batch.slice(start, end - start))
            current_key = group_key
    if slices:
        yield pa.Table.from_batches(slices)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any of the equal-length arrays changes value, including index 0."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
