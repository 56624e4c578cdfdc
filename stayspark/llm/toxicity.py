"""Toxicity scoring with a fastText-style bag of subword embeddings (Joulin et al., 2017).

Every character n-gram of every word has an embedding. A text is represented by the mean of those
embeddings, which a linear softmax layer maps to a toxicity probability. Embeddings and softmax are
trained jointly. An unseen misspelling of an insult still shares most n-grams with the original.

A toxic text may differ from a non-toxic one in one word of sixty. To keep the other words from
diluting that signal, n-grams less associated with the label get more weight decay. None is dropped.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
)

from stayspark.llm.adam import sigmoid
from stayspark.llm.batches import Batches, lengths_to_offsets, slice_batches
from stayspark.llm.frames import materialize, text_or_empty, sample_for_training
from stayspark.llm.lbfgs import minimise
from stayspark.llm.subword_counts import count_subwords
from stayspark.llm.words import SubwordHasher

SUBWORDS = SubwordHasher(shortest=3, longest=8, bits=22, with_digits=True)

# Smoothing: zero vectors included in every mean, so very short texts cannot get extreme scores.
_BLANK_SUBWORDS = 400
# A softmax over two classes depends only on the difference of their logits.
_CONTRAST = np.array([-1, 1], np.float32)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Word counts are collected for at most ``max_examples`` texts.

    The ``weight_decay`` of a subword grows as its chi-square falls below ``telling_chi_square``.
    """

    max_examples: int = 12_000
    telling_chi_square: float = 12.0
    dimensions: int = 8
    steps: int = 400
    weight_decay: float = 1e-4
    seed: int = 0


class _SubwordFrequencyMatrix:
    """Sparse matrix of examples by ``buckets``, holding subword frequencies as percentages.

    It is factored into text-word and word-bucket matrices, so each word's subwords are stored once.
    """

    def __init__(self, examples: pa.Table, buckets: np.ndarray) -> None:
        words = pc.list_flatten(examples["words"]).combine_chunks().dictionary_encode()
        self._n_texts = len(examples)
        self._n_buckets = len(buckets)
        bucket_to_row = np.zeros(SUBWORDS.blank, np.int32)
        bucket_to_row[buckets] = np.arange(len(buckets))
        self._sizes = np.zeros(len(words.dictionary), np.int32)
        self._blocks = []
        start = 0
        for batch in slice_batches(
            [pa.record_batch({"word": words.dictionary})], "word"
        ):
            by_length, offsets = SUBWORDS.of(batch["word"].to_pylist())
            subwords = np.stack(list(by_length), axis=1)
            word_slice = slice(start, start + len(batch))
            is_valid = subwords != SUBWORDS.blank
            self._sizes[word_slice] = np.add.reduceat(
                is_valid.sum(axis=1), offsets[:-1]
            )
            self._blocks.append(
                (
                    word_slice,
                    lengths_to_offsets(self._sizes[word_slice]),
                    bucket_to_row[subwords[is_valid]],
                )
            )
            start = word_slice.stop

        lengths = pc.list_value_length(examples["counts"]).to_numpy()
        self._texts = np.repeat(np.arange(len(examples), dtype=np.int32), lengths)
        self._words = words.indices.to_numpy()
        counts = pc.list_flatten(examples["counts"]).to_numpy().astype(np.float32)
        totals = np.bincount(self._texts, counts * self._sizes[self._words]).astype(
            np.float32
        )
        self._shares = counts * (100 / (totals + _BLANK_SUBWORDS))[self._texts]

    def per_text(self, bucket_values: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one value per bucket."""
        word_values = np.zeros(len(self._sizes), np.float32)
        for word_slice, offsets, rows in self._blocks:
            word_values[word_slice] = np.add.reduceat(
                bucket_values.take(rows), offsets[:-1]
            )
        text_values = np.zeros(self._n_texts, np.float32)
        np.add.at(
            text_values, self._texts, word_values.take(self._words) * self._shares
        )
        return text_values

    def per_bucket(self, text_values: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one value per text."""
        word_values = np.zeros(len(self._sizes), np.float32)
        np.add.at(
            word_values, self._words, text_values.take(self._texts) * self._shares
        )
        bucket_values = np.zeros(self._n_buckets, np.float32)
        for word_slice, _, rows in self._blocks:
            np.add.at(
                bucket_values,
                rows,
                np.repeat(word_values[word_slice], self._sizes[word_slice]),
            )
        return bucket_values


@dataclass(frozen=True)
class ToxicityModel:
    """An embedding for each of the ``buckets``, and a softmax layer over non-toxic and toxic."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def log_odds(self) -> tuple[np.ndarray, float]:
        """Return each embedding's contribution to the log odds of toxicity, and the bias."""
        return self.embeddings @ (self.output @ _CONTRAST), float(self.bias @ _CONTRAST)


def train_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the full texts for a sample of ``labels`` (``doc_id``, ``toxic``).

    Null labels and labels without a document are ignored. Duplicate ids are collapsed to their
    maximum label and text. With no training examples, every text scores just below 0.5.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(
        F.max(col("toxic").cast("boolean").cast("int")).alias("label")
    )
    sample = broadcast(sample_for_training(valid_labels, "doc_id", config.max_examples))
    examples = documents.select("doc_id", text_or_empty().alias("text")).join(
        sample, "doc_id"
    )
    examples = materialize(
        examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )
    buckets, decays = _compute_subword_decays(examples, config)
    word_counts = _collect_word_counts(examples)
    return _fit(
        buckets,
        decays,
        _SubwordFrequencyMatrix(word_counts, buckets),
        word_counts["label"].to_numpy(),
        config,
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, based only on its full text.

    Null texts and texts without words get the model's prior. Ids may be null or duplicated.
    """
    model_buckets, (weights, prior) = model.buckets, model.log_odds()

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        bucket_weights = np.zeros(SUBWORDS.blank + 1, np.float32)
        bucket_weights[model_buckets] = weights
        for batch in slice_batches(batches, "text"):
            by_length, offsets = SUBWORDS.of(batch["text"].to_pylist())
            sums, totals = np.zeros((2, len(batch)))
            for buckets in by_length:
                sums += np.add.reduceat(
                    bucket_weights.take(buckets), offsets[:-1], dtype=float
                )
                totals += np.add.reduceat(
                    buckets != SUBWORDS.blank, offsets[:-1], dtype=np.int32
                )
            probabilities = sigmoid(100 * sums / (totals + _BLANK_SUBWORDS) + prior)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": probabilities.round(9)}
            )

    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(score_batches, "doc_id long, score double")


def _compute_subword_decays(
    examples: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return all buckets in the examples and their chi-square-based weight decay multipliers."""
    n_total, n_toxic = examples.agg(count("*"), count_if(col("label") == 1)).first()
    doc_frequencies = (
        count_subwords(examples, SUBWORDS, once_per_text=True)
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("all"),
            F.sum(col("count") * col("label")).alias("toxic"),
        )
    )
    toxic_rate = n_toxic / max(n_total, 1)
    deviation = col("toxic") - col("all") * toxic_rate
    variance = (
        col("all") * (1 - col("all") / max(n_total, 1)) * toxic_rate * (1 - toxic_rate)
    )
    chi_square = coalesce(try_divide(deviation**2, variance), lit(0.0))
    penalty = min(config.telling_chi_square, n_total / 4) / (1 + chi_square)
    decays = doc_frequencies.select("bucket", (1 + penalty**4).alias("decay"))
    decays = decays.toArrow().sort_by("bucket")
    return decays["bucket"].to_numpy(), decays["decay"].to_numpy().astype(np.float32)


def _collect_word_counts(examples: DataFrame) -> pa.Table:
    """Collect each example's ``label``, distinct ``words`` and their ``counts``, sorted by id."""

    def count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            bags = [
                Counter(words) for words in SUBWORDS.words(batch["text"].to_pylist())
            ]
            words = pa.array([list(bag) for bag in bags], pa.list_(pa.string()))
            counts = pa.array(
                [list(bag.values()) for bag in bags], pa.list_(pa.int32())
            )
            keys = batch.select(["doc_id", "label"])
            yield keys.append_column("words", words).append_column("counts", counts)

    schema = "doc_id long, label int, words array<string>, counts array<int>"
    return examples.mapInArrow(count_words, schema).toArrow().sort_by("doc_id")


def _fit(
    buckets: np.ndarray,
    decays: np.ndarray,
    features: _SubwordFrequencyMatrix,
    labels: np.ndarray,
    config: TrainingConfig,
) -> ToxicityModel:
    """Minimise cross entropy plus weight decay jointly over the embeddings and the softmax layer.

    With two classes, the optimal embeddings are all parallel to the softmax weight direction, and
    the decay penalty is split equally between embeddings and softmax. The problem reduces to convex
    optimisation of the bias and the per-bucket log-odds weights, from which both are recovered.
    """
    scales = 1 / np.sqrt(decays)
    decay = config.weight_decay / 2**0.5
    n_examples = max(len(labels), 1)

    def weight_norm(params: np.ndarray) -> float:
        return (float(params[1:] @ params[1:]) + 1e-12) ** 0.5

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features.per_text(scales * params[1:]).astype(float) + params[0]
        loss = (np.logaddexp(0, log_odds) - labels * log_odds).sum() / n_examples
        errors = ((sigmoid(log_odds) - labels) / n_examples).astype(np.float32)
        norm = weight_norm(params)
        gradient = scales * features.per_bucket(errors) + decay / norm * params[1:]
        return loss + decay * norm, np.append(errors.sum(), gradient)

    initial_params = np.append(np.float32(-0.01), np.zeros_like(scales))
    best_params = minimise(objective, initial_params, config.steps)
    direction = np.random.default_rng(config.seed).normal(size=config.dimensions)
    direction = (direction / np.linalg.norm(direction)).astype(np.float32)
    gain = (2**0.5 * weight_norm(best_params)) ** 0.5
    embeddings = np.outer(scales * best_params[1:] / gain, direction)
    output = np.outer(gain * direction, _CONTRAST / 2)
    return ToxicityModel(buckets, embeddings, output, best_params[0] * _CONTRAST / 2)
