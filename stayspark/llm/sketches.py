"""Shingling, bottom-k sketches and in-memory Jaccard comparison for near-duplicate detection."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from stayspark.llm.batches import lengths_to_offsets, find_run_starts
from stayspark.llm.hashing import RollingHasher
from stayspark.llm.words import spaced_words


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection."""

    percent: int = 80  # Minimum Jaccard similarity between shingle sets
    shingle_words: int = 5
    sketch_size: int = 96
    miss_chance: float = (
        1e-9  # Sketch false-negative probability for a pair at the threshold
    )

    def tolerance(self) -> int:
        """Return how many mismatches two near-duplicates may have in the sketch of their union.

        That sketch is a uniform sample of the union, so the binomial tail bounds the count.
        """
        size = self.sketch_size
        mismatch_prob = 1 - self.percent / 100
        tail_prob = 0.0
        for count in range(size, 0, -1):
            tail_prob += (
                math.comb(size, count)
                * mismatch_prob**count
                * (1 - mismatch_prob) ** (size - count)
            )
            if tail_prob > self.miss_chance:
                return count
        return 0


def iter_shingle_sets(
    texts: Sequence[bytes], width: int, hasher: RollingHasher
) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order. The first k form its sketch.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    words = spaced_words(texts, hasher)
    starts = words.offsets[:-1]
    ends = words.offsets[1:]
    shingles = hasher.windows(words.hashes, width).view(np.int64)
    text_hashes = hasher.spans(words.hashes, starts, ends).view(np.int64)
    for text_index, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
        if end - start >= width:
            hashes = np.sort(shingles[start : end - width + 1])
            yield hashes[find_run_starts(hashes)]
        else:
            yield text_hashes[text_index : text_index + (end > start)]


class Tile:
    """A block of non-empty shingle sets small enough to compare in memory."""

    def __init__(
        self,
        shingle_sets: Sequence[np.ndarray],
        config: SimilarityConfig,
        tolerance: int,
    ) -> None:
        self._percent = config.percent
        self._tolerance = tolerance
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        # Encode shingles as dense ids in ascending order, with one extra id to pad short sketches.
        unique_hashes, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self._sets = np.split(shingle_ids, lengths_to_offsets(self._sizes)[1:-1])
        self._sketches = np.full(
            (len(shingle_sets), config.sketch_size), len(unique_hashes)
        )
        for sketch, shingles in zip(self._sketches, self._sets):
            sketch[: len(shingles)] = shingles[: len(sketch)]
        self._rank_in_probe = np.zeros(len(unique_hashes) + 1, np.int32)

    def groups(self, num_probes: int, first_target: int) -> np.ndarray:
        """Match each of the first ``num_probes`` sets against later sets from ``first_target`` on.

        Returns a connected-component label for each set. Sets already in the same component are
        not compared, so a cluster of near-duplicates takes linear time.
        """
        labels = np.arange(len(self._sets))
        for probe in range(num_probes):
            targets = np.arange(max(probe + 1, first_target), len(labels))
            targets = targets[labels[targets] != labels[probe]]
            if len(targets) and len(matches := self._near(probe, targets)):
                labels[np.isin(labels, labels[matches])] = labels[probe]
        return labels

    def _near(self, probe: int, targets: np.ndarray) -> np.ndarray:
        probe_set = self._sets[probe]
        self._rank_in_probe[probe_set] = np.arange(1, len(probe_set) + 1)
        for predicate in (self._sizes_allow, self._sketches_allow, self._sets_confirm):
            if len(targets):
                targets = targets[predicate(len(probe_set), targets)]
        self._rank_in_probe[probe_set] = 0
        return targets

    def _sizes_allow(self, probe_size: int, targets: np.ndarray) -> np.ndarray:
        target_sizes = self._sizes[targets]
        return 100 * np.minimum(target_sizes, probe_size) >= self._percent * np.maximum(
            target_sizes, probe_size
        )

    def _sketches_allow(self, probe_size: int, targets: np.ndarray) -> np.ndarray:
        """Prefilter by estimated similarity: the fraction of the union's bottom-k in both sets."""
        sketch_size = self._sketches.shape[1]
        ranks = self._rank_in_probe[self._sketches[targets]]
        is_shared = (ranks > 0) & (ranks <= sketch_size)
        ranks += np.arange(1, sketch_size + 1, dtype=np.int32) - is_shared.cumsum(
            axis=1, dtype=np.int32
        )
        match_counts = (is_shared & (ranks <= sketch_size)).sum(axis=1)
        sample_sizes = np.minimum(
            probe_size + self._sizes[targets] - is_shared.sum(axis=1), sketch_size
        )
        return sample_sizes - match_counts <= self._tolerance

    def _sets_confirm(self, probe_size: int, targets: np.ndarray) -> np.ndarray:
        target_sizes = self._sizes[targets]
        in_probe = (
            self._rank_in_probe[
                np.concatenate([self._sets[i] for i in targets.tolist()])
            ]
            > 0
        )
        intersection_sizes = np.add.reduceat(
            in_probe, lengths_to_offsets(target_sizes)[:-1], dtype=np.int64
        )
        return 100 * intersection_sizes >= self._percent * (
            probe_size + target_sizes - intersection_sizes
        )
