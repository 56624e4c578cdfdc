"""Tests for suffix arrays and passage deduplication, against naive sorting and a set of all windows."""

import hashlib
import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayspark.llm import jobs
from stayspark.llm.repeated_passages import remove_repeats
from stayspark.llm.suffix_arrays import build_lcp_array, build_suffix_array
from tests.comparison import sample_data_dir
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_text,
    collect_records,
    read_sample_column,
    table,
)


def assert_equals_brute_force(spark, texts: dict, width: int, **limits: int) -> None:
    actual = collect_records(remove_repeats(documents(spark, texts), width, **limits))
    assert {
        row["doc_id"]: (
            [(span["start"], span["end"]) for span in row["removed"]],
            row["kept"],
        )
        for row in actual
    } == brute_force.remove_repeated_passages(texts, width)


@settings(database=None, deadline=None)
@given(st.text("\x00a\xff", max_size=60), st.integers(1, 9), st.integers(1, 200))
def test_suffix_and_lcp_arrays_match_naive_sort(text, copies, max_lcp):
    data = (text * copies).encode("latin-1")
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8))
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    suffix_pairs = pairwise([b"", *(data[start:] for start in suffix_array)])
    expected = [min(len(commonprefix(pair)), max_lcp) for pair in suffix_pairs]
    assert (
        build_lcp_array(np.frombuffer(data, np.uint8), suffix_array, max_lcp).tolist()
        == expected
    )


@pytest.mark.parametrize("width", [1, 7, 14])
def test_dense_repeats_are_detected_across_small_shards(spark, width):
    rng = random.Random(width)
    texts = (
        "".join(rng.choices("a\x00é", (5, 5, 1), k=rng.randrange(150)))
        for _ in range(60)
    )
    assert_equals_brute_force(
        spark, dict(enumerate(texts)), width, shard_bytes=64, bucket_runs=3
    )


@pytest.mark.parametrize("width", [100, 500])
@pytest.mark.parametrize(
    "limits", [{}, {"shard_bytes": 900, "bucket_runs": 8}], ids=str
)
def test_near_duplicates_and_frequent_passage_match_brute_force(spark, width, limits):
    rng = random.Random(3)
    passage = generate_text(rng, 80, "de")
    original = generate_text(rng, 300)
    texts = [
        f"{generate_text(rng, 20)} {passage} {generate_text(rng, 20)}"
        for _ in range(150)
    ]
    texts += [apply_random_edits(rng, original, rng.randrange(9)) for _ in range(40)]
    texts += ["a" * 3000, "ab" * 800, passage[:70], passage[70:], None, ""]
    rng.shuffle(texts)
    assert_equals_brute_force(spark, dict(enumerate(texts, -20)), width, **limits)


@pytest.fixture
def one_task_reads_all_files(spark):
    """Configure Spark to stage one file per shuffle partition and read them sequentially in one task."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.minPartitionNum": "1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.mark.usefixtures("one_task_reads_all_files")
@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 10_000}], ids=str)
def test_first_occurrence_is_kept_when_shard_spans_staged_files(spark, limits):
    rng = random.Random(6)
    passages = [generate_text(rng, 30) for _ in range(10)]
    texts = {
        n: f"{generate_text(rng, 10)} {passages[n // 12]} {generate_text(rng, 10)}"
        for n in range(120)
    }
    assert_equals_brute_force(spark, texts, 100, **limits)


def test_sample_documents_match_brute_force(spark):
    texts = read_sample_column("sf0.001", "documents", "text")
    expected = [
        (
            n,
            size := len(texts[n].encode()),
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes),
        )
        for n, (spans, retained_bytes) in brute_force.remove_repeated_passages(
            texts, 100
        ).items()
    ]
    actual = sorted(jobs.passage_repeats(spark, sample_data_dir("sf0.001")).collect())
    assert actual == [(*counts, digest.hexdigest()) for *counts, digest in expected]


def test_handles_edge_case_rows(spark):
    passage = generate_text(random.Random(4), 30)
    filler = generate_text(random.Random(5), 200_000)
    rows = [
        (None, passage),
        (1, passage),
        (1, passage),
        (2, f"{filler}:{passage}"),
        (3, None),
    ]
    docs_df = table(spark, "documents", rows)
    actual = collect_records(remove_repeats(docs_df), "doc_id")
    assert [row["text"] for row in actual] == ["", passage, passage, f"{filler}:", ""]
    assert remove_repeats(docs_df.limit(0)).count() == 0
