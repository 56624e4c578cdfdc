"""Vectorized 64-bit rolling hashes over spans of a sequence.

Each span's polynomial hash is computed as the difference of two prefix sums, normalized to
position 0. Identical spans therefore have the same hash regardless of their offset.
"""

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that each input bit affects all 64 output bits."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


class RollingHasher:
    """Polynomial rolling hasher. Reuse one instance per task, as it caches powers of the base."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.empty(0, np.uint64)

    def spans(
        self, sequence: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the hash of ``sequence[start:end]`` for each pair of bounds."""
        sums = self._prefix_sums(sequence)
        return mix64((sums[ends] - sums[starts]) * self._inverses[starts])

    def windows(self, sequence: np.ndarray, window_size: int) -> np.ndarray:
        """Return the hash of each sliding window of ``window_size`` elements, in order."""
        sums = self._prefix_sums(sequence)
        num_windows = max(len(sums) - window_size, 0)
        return mix64(
            (sums[window_size:] - sums[:num_windows]) * self._inverses[:num_windows]
        )

    def _prefix_sums(self, sequence: np.ndarray) -> np.ndarray:
        size = len(sequence) + 1
        if len(self._powers) < size:
            self._powers, self._inverses = (
                np.cumprod(np.full(size + size // 4, factor, np.uint64))
                for factor in (_BASE, _BASE_INVERSE)
            )
        sums = np.zeros(size, np.uint64)
        sums[1:] = sequence
        # Add 1 so that trailing zeros in a span affect its hash.
        sums += 1
        sums *= self._powers[:size]
        return np.cumsum(sums, out=sums)
