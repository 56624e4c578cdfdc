"""Per-label subword counts, computed as the first step of classifier training."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayspark.llm.batches import Batches, slice_batches, find_run_starts
from stayspark.llm.words import SubwordHasher


def count_subwords(
    examples: DataFrame, hasher: SubwordHasher, once_per_text: bool
) -> DataFrame:
    """Return the ``count`` of subwords in ``text`` for each integer ``label`` and hash ``bucket``."""

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts_by_label = defaultdict(lambda: np.zeros(hasher.blank + 1, np.int64))
        for batch in slice_batches(batches, "text"):
            labels = batch["label"].to_numpy()
            for label in np.unique(labels).tolist():
                texts = batch["text"].filter(labels == label).to_pylist()
                buckets_by_length, offsets = hasher.of(texts)
                text_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
                for buckets in buckets_by_length:
                    if once_per_text:
                        pairs = np.sort(text_ids << 32 | buckets)
                        buckets = pairs[find_run_starts(pairs)].astype(np.uint32)
                    np.add.at(counts_by_label[label], buckets, 1)
        for label, counts in counts_by_label.items():
            nonzero_buckets = np.flatnonzero(counts[:-1])
            yield pa.record_batch(
                {
                    "label": np.full(len(nonzero_buckets), label),
                    "bucket": nonzero_buckets,
                    "count": counts[nonzero_buckets],
                }
            )

    return (
        examples.select("label", "text")
        .mapInArrow(count_partition, "label long, bucket long, count long")
        .groupBy("label", "bucket")
        .agg(F.sum("count").alias("count"))
    )
