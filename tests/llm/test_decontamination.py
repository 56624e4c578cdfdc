"""Tests for benchmark decontamination against a brute-force edit distance reference."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayspark.llm import jobs
from stayspark.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    infix_distance,
)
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
from tests.rows import collect_as_dict


@settings(database=None, deadline=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_distance_matches_brute_force(pattern, text):
    expected = brute_force.infix_distance(pattern, text)
    assert infix_distance(pattern.encode(), text.encode()) == expected


@pytest.mark.parametrize(
    ("error_rate", "block_bytes"), [(0.25, 2**20), (0.5, 700), (0, 2**20)]
)
def test_find_leaks_matches_brute_force_at_error_rate(spark, error_rate, block_bytes):
    rng = random.Random(1)
    items = {
        item_id: generate_text(rng, length)
        for item_id, length in enumerate((1, 4, 9, 20, 33, 70))
    }
    texts = {}
    for doc_id in range(80):
        item = items[rng.randrange(2, 6)]
        leak = apply_random_edits(rng, item, rng.randrange(len(item.split()) // 2))
        texts[doc_id] = (
            f"{generate_text(rng, rng.randrange(9))} {leak} {generate_text(rng, rng.randrange(3))}"
        )

    expected = set()
    for doc_id, text in texts.items():
        for item_id, item in items.items():
            distance = brute_force.infix_distance(item.split(), text.split())
            if distance <= error_rate * len(item.split()):
                expected.add((doc_id, item_id, distance))
    benchmark = table(spark, "benchmark", list(items.items()))
    leaks = find_leaks(documents(spark, texts), benchmark, error_rate, block_bytes)
    assert sorted(leaks.select("doc_id", "item_id", "distance").collect()) == sorted(
        expected
    )
    assert expected


def test_flags_only_sample_documents_containing_benchmark_items(spark):
    items = [
        item.lower()
        for item in read_sample_column("sf0.01", "benchmark", "text").values()
    ]
    texts = read_sample_column("sf0.01", "documents", "text")
    flags = collect_as_dict(
        jobs.benchmark_leaks(spark, sample_data_dir("sf0.01")), "doc_id", "contaminated"
    )
    assert flags == {
        doc_id: any(item in text.lower() for item in items)
        for doc_id, text in texts.items()
    }


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = "Wie groß ist die größte Straße der Stadt?"
    items = [(1, item), (1, item), (None, "这是一道编造的测试题"), (2, None), (3, "?!")]
    uppercase_row = (
        None,
        f"{generate_text(random.Random(2), 200_000)} “{item.upper().replace(' ', '\n')}”",
    )
    split_item_rows = [(1, "Wie groß ist die"), (2, "größte Straße der Stadt?")]
    rows = [
        uppercase_row,
        *split_item_rows,
        (3, None),
        (4, ""),
        (5, "他说这是一道编的测试题吗"),
        (6, item),
        (6, item),
    ]
    texts = table(spark, "documents", rows).coalesce(1)
    benchmark = table(spark, "benchmark", items)

    flags = collect_records(
        flag_contaminated(texts, find_leaks(texts, benchmark)), "doc_id"
    )
    assert [row["doc_id"] for row in flags if row["contaminated"]] == [None, 5, 6, 6]
    assert sorted(
        row["doc_id"] for row in collect_records(drop_contaminated(texts, benchmark))
    ) == [1, 2, 3, 4]
    assert drop_contaminated(texts, benchmark.limit(0)).count() == len(rows)
    assert drop_contaminated(texts.limit(0), benchmark).count() == 0
