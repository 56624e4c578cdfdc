"""Tests for source mixing: targets against a brute-force reference, and sampling statistics."""

import random
from collections import Counter, defaultdict

import pytest

from stayspark.llm import jobs
from stayspark.llm.mixing import MixConfig, apply_mix, assign_cyclic_weights, plan_mix
from tests.comparison import sample_data_dir
from tests.llm import brute_force
from tests.llm.corpus import collect_records, read_sample_column, table, write_tables


def assert_meets_targets(rows: list[dict], texts: dict) -> None:
    assert {row["doc_id"]: row["size"] for row in rows} == {
        doc_id: len(brute_force.words(text)) for doc_id, text in texts.items()
    }
    rows_by_source = defaultdict(list)
    for row in rows:
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in brute_force.compute_mix_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(row["source_size"] == sizes[source] for row in source_rows)
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )


def test_sample_sources_meet_targets(spark):
    rows = collect_records(jobs.source_mix(spark, sample_data_dir("sf0.01")))
    assert_meets_targets(rows, read_sample_column("sf0.01", "documents", "text"))


def test_excess_quota_of_small_sources_is_redistributed_to_large_source(
    spark, tmp_path
):
    rng = random.Random(1)
    sources = (
        ["hot"] * 900 + ["B"] * 200 + [None] * 260 + ["a", "", "é", "\uffff", "😀"] * 9
    )
    rows = [
        (n, "w\t" * rng.randrange(80), None, source) for n, source in enumerate(sources)
    ]
    rows += [
        (-1, None, None, "wordless"),
        (-2, " ", None, "hot"),
        (-3, "w " * 9000, None, "hot"),
    ]
    actual = collect_records(
        jobs.source_mix(spark, write_tables(tmp_path, documents=rows))
    )
    assert_meets_targets(actual, {row[0]: row[1] for row in rows})


def test_sampling_rates_match_inclusion_probabilities(spark):
    docs_df = table(
        spark, "documents", [(n, "w " * (1, 2, 4)[n % 3]) for n in range(9000)]
    )
    config = MixConfig(volume=0.6, priority=lambda size: size)
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df, [1]), config)
    for size, inclusion_prob, avg_copies in (
        plan_df.groupBy("size").avg("inclusion", "copies").collect()
    ):
        assert inclusion_prob == pytest.approx(0.2 * size)
        assert avg_copies == pytest.approx(inclusion_prob, abs=0.03)

    repartitioned_plan_df = plan_mix(
        docs_df.repartition(5), assign_cyclic_weights(docs_df, [1]), config
    )
    assert (
        plan_df.select("doc_id", "copies")
        .exceptAll(repartitioned_plan_df.select("doc_id", "copies"))
        .isEmpty()
    )


def test_handles_edge_case_rows_and_unweighted_sources(spark):
    duplicate_row = (1, "a b", None, "x")
    long_row = (None, "w " * 300_000, None, "x")
    excluded_rows = [(2, None, None, "x"), (3, "c", None, "y")]
    docs_df = table(
        spark, "documents", [duplicate_row, duplicate_row, long_row, *excluded_rows]
    )
    weights_df = spark.createDataFrame(
        [("x", 0.5), ("absent", 1.0)], "source string, weight double"
    )
    mixed_df = apply_mix(docs_df, plan_mix(docs_df, weights_df, MixConfig(volume=5)))
    assert mixed_df.columns == docs_df.columns
    copies = Counter((row["doc_id"], row["copy"]) for row in collect_records(mixed_df))
    assert copies == {(1, 0): 2, (1, 1): 2, (None, 0): 1, (None, 1): 1}


def test_empty_input_produces_empty_mix(spark, tmp_path):
    assert jobs.source_mix(spark, write_tables(tmp_path)).count() == 0
