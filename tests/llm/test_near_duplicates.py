"""Tests for near-duplicate grouping, checked against exact pairwise similarity."""

import random

import pytest

from stayspark.llm import jobs, near_duplicates
from stayspark.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from stayspark.llm.sketches import SimilarityConfig
from tests.comparison import assert_matches_definition, sample_data_dir
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_text,
    collect_records,
    table,
)


def make_near_duplicate_texts() -> dict[int, str | None]:
    """Generate loose and tight clusters, an edit chain, a shared passage and threshold-boundary pairs."""
    rng = random.Random(1)
    loose_base, tight_base, passage, chain_text = (
        generate_text(rng, length) for length in (150, 600, 120, 100)
    )
    texts = [apply_random_edits(rng, loose_base, rng.randint(1, 4)) for _ in range(150)]
    texts += [apply_random_edits(rng, tight_base, rng.randrange(3)) for _ in range(40)]
    texts += [f"{generate_text(rng, rng.randrange(40))} {passage}" for _ in range(80)]
    texts += [chain_text := apply_random_edits(rng, chain_text, 1) for _ in range(25)]
    for num_shingles in (20, 100, 2000):
        for percent in (79, 80, 84, 85):
            words = generate_text(rng, num_shingles + 4).split()
            texts += [
                " ".join(words),
                " ".join(words[: num_shingles * percent // 100 + 4]),
            ]
    texts += [
        None,
        "",
        " ",
        "a b",
        "A\tB\n",
        "a b c",
        "É",
        "é",
        "a a a a a",
        "a " * 50,
        "a a a a",
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, -5))


@pytest.mark.parametrize(
    ("percent", "block_bytes"), [(85, 2**21), (85, 30_000), (80, 9000)]
)
def test_components_match_brute_force(spark, percent, block_bytes):
    texts = make_near_duplicate_texts()
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(percent), block_bytes
    )
    actual = {
        row["doc_id"]: (row["n_shingles"], row["component_id"])
        for row in collect_records(groups_df)
    }
    assert actual == brute_force.connected_components(texts, percent)


def test_sample_documents_match_definition(spark):
    data_dir = sample_data_dir("sf0.01")
    actual_df = jobs.near_duplicate_components(spark, data_dir)
    assert_matches_definition(actual_df, "near_duplicate_components", data_dir)


def test_tile_input_size_is_linear_for_near_duplicates_and_boilerplate(
    spark, monkeypatch
):
    rng, member_counts = random.Random(2), []
    original = generate_text(rng, 400)
    boilerplate = generate_text(rng, 300)
    texts = [f"{original} {generate_text(rng, 2)}" for _ in range(600)]
    texts += [f"{boilerplate} {generate_text(rng, 100)}" for _ in range(600)]
    link_tiles = near_duplicates._link_tiles

    def link_tiles_spy(members, config):
        member_counts.append(members.count())
        return link_tiles(members, config)

    monkeypatch.setattr(near_duplicates, "_link_tiles", link_tiles_spy)
    groups_df = find_near_duplicate_groups(
        documents(spark, dict(enumerate(texts))), block_bytes=100_000
    )
    assert groups_df.filter("kept").count() == 601
    assert sum(member_counts) < 2 * 600


def test_handles_edge_case_rows(spark):
    rng = random.Random(3)
    text = generate_text(rng, 30)
    other_text = generate_text(rng, 30)
    long_text = generate_text(rng, 150_000)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (1, other_text),
        (2, other_text),
        (3, None),
        (4, None),
    ]
    docs_df = table(
        spark,
        "documents",
        [*rows, (5, f"{text} {long_text}"), (6, f"{other_text} {long_text}")],
    )
    groups = collect_records(find_near_duplicate_groups(docs_df), "doc_id")
    assert [row["component_id"] for row in groups] == [None, 1, 1, 1, 1, 3, 4, 5, 5]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row["doc_id"] for row in collect_records(deduplicated_df, "doc_id")] == [
        None,
        1,
        3,
        4,
        5,
    ]
    assert drop_near_duplicates(docs_df.limit(0)).count() == 0
