"""Tests for utilities shared by the text operators: sampling, join strategies, hashing and the CLI."""

from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from stayspark.llm import frames
from stayspark.llm.__main__ import main
from stayspark.llm.expressions import cumulative_sums
from stayspark.llm.hashing import RollingHasher
from stayspark.llm.words import plain_words, spaced_words
from tests.comparison import sample_data_dir
from tests.rows import make_df, settings


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        frames.sample_for_training(spark.range(0, 5000, 1, n), "id", 70) for n in (1, 7)
    ]
    first, second = (sorted(sample.collect()) for sample in samples)
    assert first == second and len(first) == 70


def test_pipeline_output_is_unchanged_without_broadcast_joins(spark, monkeypatch):
    def run_pipeline() -> list:
        return sorted(corpus_pipeline.run(spark, sample_data_dir("sf0.001")).collect())

    broadcast_result = run_pipeline()
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert run_pipeline() == broadcast_result


def test_cumulative_sums_handles_arrays_of_any_length(spark):
    arrays = [list(range(3, 3 + length)) for length in (1, 0, 2, 9, 10, 500)]
    sums_df = make_df(spark, numbers=arrays).select(cumulative_sums(col("numbers")))
    assert [row[0] for row in sums_df.collect()] == [
        list(accumulate(array)) for array in arrays
    ]


def test_span_hashes_match_iff_substrings_are_equal():
    data = np.random.default_rng(0).integers(2, size=300).astype(np.uint8)
    starts, ends = np.triu_indices(len(data) + 1)
    substrings = [data[start:end].tobytes() for start, end in zip(starts, ends)]
    hashes = RollingHasher().spans(data, starts, ends).tolist()
    assert len(set(zip(substrings, hashes))) == len(set(substrings)) == len(set(hashes))


@pytest.mark.parametrize(
    ("split", "texts"),
    [
        (spaced_words, [b"", b" A-b\x0b\n c\xc2\xa0d e", b"\t", b"a-B c\xc2\xa0d E "]),
        (plain_words, ["", "«Straße»,4x中", "?!", "STRASSE 4X 中"]),
    ],
)
def test_tokenization_ignores_separators_and_case(split, texts):
    words = split(texts, RollingHasher())
    assert words.offsets.tolist() == [0, 0, 3, 3, 6]
    assert words.hashes[:3].tolist() == words.hashes[3:].tolist()


def test_job_runs_from_cli(spark, root):
    main(
        [
            "quality_rule_ablations",
            "--data",
            sample_data_dir("sf0.001"),
            "--output",
            root,
        ]
    )
    assert spark.read.parquet(root).count() == 27
