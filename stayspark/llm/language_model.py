"""Character n-gram model that scores the likelihood of a text in each language."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from stayspark.llm.frames import sample_for_training
from stayspark.llm.subword_counts import count_subwords
from stayspark.llm.words import SubwordHasher

UNDETERMINED = "und"
SUBWORDS = SubwordHasher(shortest=2, longest=3, bits=16, with_digits=False)
MAX_EXAMPLES = 20_000
MAX_LANGUAGES = 256

# Fraction of each language's probability mass that is spread uniformly to cover unseen n-grams.
_SMOOTHING = 0.05
# Each letter appears in five overlapping n-grams, which are not independent observations.
_OVERLAP = 5


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios per language and subword, relative to a uniform distribution.

    The uniform distribution represents the last language, ``UNDETERMINED``. It scores highest for
    texts made of n-grams that the known languages do not use.
    """

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def log_likelihoods(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a text-by-language log-likelihood matrix and a mask of texts that have letters."""
        buckets_by_length, offsets = SUBWORDS.of(texts)
        totals = np.zeros((len(self.languages), len(texts)))
        has_letters = np.zeros(len(texts), bool)
        for buckets in buckets_by_length:
            has_letters |= np.logical_or.reduceat(
                buckets != SUBWORDS.blank, offsets[:-1]
            )
            buckets = buckets.astype(np.intp)
            for total, log_ratios in zip(totals, self.log_ratios):
                total += np.add.reduceat(log_ratios.take(buckets), offsets[:-1])
        return totals.T / _OVERLAP, has_letters


def train_language_model(
    documents: DataFrame, max_examples: int = MAX_EXAMPLES
) -> LanguageModel:
    """Train on the full text of at most ``max_examples`` documents, using ``lang`` as the label.

    Rows without a text or a language are ignored. Only aggregated counts are collected to the
    driver. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` distinct labels, which likely
    indicates bad input.
    """
    labelled = documents.filter(col("lang") != UNDETERMINED).select(
        "doc_id", "lang", "text"
    )
    sample = sample_for_training(labelled, "doc_id", max_examples)
    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"Found {len(languages)} languages; at most {MAX_LANGUAGES} are supported"
        )
    label = array_position(lit([*languages, UNDETERMINED]), col("lang")) - 1
    examples = sample.filter("text IS NOT NULL").withColumn("label", label)
    observed = count_subwords(examples, SUBWORDS, once_per_text=False).toArrow()

    counts = np.zeros((len(languages), SUBWORDS.blank + 1), np.float32)
    counts[observed["label"].to_numpy(), observed["bucket"].to_numpy()] = observed[
        "count"
    ].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_ratios = np.log((1 - _SMOOTHING) * frequencies * SUBWORDS.blank + _SMOOTHING)
    log_ratios[:, SUBWORDS.blank] = 0
    return LanguageModel((*languages, UNDETERMINED), log_ratios)
