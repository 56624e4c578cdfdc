"""Tests for the corpus pipeline and its stages. The texts and the credential are synthetic."""

import random
from collections import Counter
from pathlib import Path

import corpus_pipeline
from stayspark.llm.frames import materialize
from stayspark.shared_folder import get_checkpoint_dir
from tests.llm.corpus import (
    SCHEMAS,
    apply_random_edits,
    generate_text,
    collect_records,
    table,
    write_tables,
)

RNG = random.Random(1)
BENCHMARK_ITEM = generate_text(RNG, 30)
LANGUAGES = ["en", "de"] * 15
CLEAN_DOCS = [
    (n, generate_text(RNG, 200, lang), lang, f"s{n % 3}", 0)
    for n, lang in enumerate(LANGUAGES)
]
DEFECTIVE_DOCS = [
    (100, None),
    (101, "1 2 3", "en", "s0"),
    (102, CLEAN_DOCS[0][1].upper(), "en", "s0"),
    (103, apply_random_edits(RNG, CLEAN_DOCS[2][1], 2), "en", "s0"),
    CLEAN_DOCS[4],
    (
        104,
        f"{generate_text(RNG, 90)} {apply_random_edits(RNG, BENCHMARK_ITEM, 3)}",
        None,
        "s0",
    ),
    (105, f"{generate_text(RNG, 90)} password=made-up-for-a-test", "en", None, 0),
    (None, generate_text(RNG, 100_000), "en", "s1"),
]


def test_each_stage_handles_its_defects_and_preserves_clean_documents(spark, tmp_path):
    data_dir = write_tables(tmp_path, benchmark=[(1, BENCHMARK_ITEM)])
    docs_df, dropped_ids = table(spark, "documents", CLEAN_DOCS + DEFECTIVE_DOCS), {}
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, apply_stage in filter_stages:
        ids_before = Counter(row["doc_id"] for row in collect_records(docs_df))
        docs_df = materialize(apply_stage(spark, docs_df, data_dir))
        assert docs_df.toArrow().schema == SCHEMAS["documents"]
        dropped_ids[name] = sorted(
            (
                ids_before - Counter(row["doc_id"] for row in collect_records(docs_df))
            ).elements()
        )
    assert list(dropped_ids.values()) == [[100, 101], [4, 102, 103], [104], []]

    docs_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert [docs_by_id[row[0]] for row in CLEAN_DOCS] == CLEAN_DOCS
    assert docs_by_id[105].text.endswith("password=[SECRET]") and docs_by_id[
        105
    ].n_chars == len(docs_by_id[105].text)
    mixed_rows = mix_stage(spark, docs_df, data_dir).collect()
    assert {row[:5] for row in mixed_rows} <= set(docs_by_id.values())
    assert set(Counter(row.doc_id for row in mixed_rows).values()) == {1, 2}


def test_run_upsamples_retained_words_to_150_percent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        documents=CLEAN_DOCS + DEFECTIVE_DOCS[:6],
        benchmark=[(1, BENCHMARK_ITEM)],
    )
    assert (
        abs(corpus_pipeline.run(spark, data_dir).count() - 1.5 * len(CLEAN_DOCS)) <= 1
    )


def test_run_leaves_one_staged_table_per_stage(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, documents=CLEAN_DOCS, benchmark=[(1, BENCHMARK_ITEM)]
    )
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_paths = set(checkpoint_dir.glob("staged-*"))
    assert corpus_pipeline.run(spark, data_dir).count() >= len(CLEAN_DOCS)
    assert len(set(checkpoint_dir.glob("staged-*")) - existing_paths) == len(
        corpus_pipeline.STAGES
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).count() == 0
