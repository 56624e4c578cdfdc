"""Tests for the quality ledger, policies and rule ablations. The low-quality texts are synthetic."""

import random

from stayspark.llm import jobs, quality_rules
from stayspark.llm.quality_rules import (
    BASE_POLICY,
    POLICIES,
    PROSE_ONLY_POLICY,
    QualityPolicy,
    apply_policy,
)
from tests.comparison import assert_matches_definition, sample_data_dir
from tests.llm.corpus import (
    documents,
    generate_text,
    collect_records,
    table,
    write_tables,
)
from tests.rows import collect_as_dict

VALID_TEXT = generate_text(random.Random(1), 40) + "."
TEXTS_BY_FAILED_RULE = {
    "": VALID_TEXT,
    "few_words": "just a few words.",
    "repeated_windows": f"{VALID_TEXT} {VALID_TEXT}",
    "many_symbols": VALID_TEXT.replace(" ", "# "),
    "repeated_lines": VALID_TEXT + "\nagain" * 5,
    "odd_word_length": " ".join(word * 5 for word in VALID_TEXT.split()),
    "shouting": VALID_TEXT.upper(),
    "few_letters": " ".join(map(str, range(100, 140))),
}


def test_sample_documents_match_definition(spark):
    data_dir = sample_data_dir("sf0.01")
    assert_matches_definition(
        jobs.quality_verdicts(spark, data_dir), "quality_verdicts", data_dir
    )


def test_edge_case_texts_match_definition(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b\n",
        "\r\n",
        "\x0b",
        "É😀 ",
        "\u00a0",
        "<#>\t",
        "\n\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(200)]
    texts += [
        None,
        "",
        " \n ",
        "a " * 8,
        "a " * 9,
        f"{generate_text(rng, 60_000)} {VALID_TEXT} {VALID_TEXT}",
    ]
    data_dir = write_tables(tmp_path, documents=list(enumerate(texts)))
    assert_matches_definition(
        jobs.quality_verdicts(spark, data_dir), "quality_verdicts", data_dir
    )


def test_each_rule_flags_only_its_target_defect(spark, root):
    ledger_df = quality_rules.write_ledger(
        documents(spark, dict(enumerate(TEXTS_BY_FAILED_RULE.values()))), root
    )
    assert collect_as_dict(apply_policy(ledger_df), "doc_id", "failed_rules") == dict(
        enumerate(TEXTS_BY_FAILED_RULE)
    )
    stored_df = spark.read.parquet(root)
    assert [
        apply_policy(stored_df, p).filter("kept").count()
        for p in (BASE_POLICY, PROSE_ONLY_POLICY)
    ] == [6, 1]


def test_ablations_match_applying_each_modified_policy(spark, root):
    ledger_df = quality_rules.write_ledger(
        jobs.read(spark, sample_data_dir("sf0.01"), "documents"), root
    )
    rows = collect_records(ledger_df)
    for ablation in collect_records(quality_rules.compute_ablations(ledger_df)):
        rules = set(POLICIES[ablation["policy_version"] - 1].rules)
        for name, active_rules in {
            "kept": rules,
            "toggled": rules ^ {ablation["rule"]},
        }.items():
            mask = QualityPolicy(0, tuple(active_rules)).mask
            word_counts = [
                row["n_words"] for row in rows if not row["failed_bits"] & mask
            ]
            assert (ablation[f"{name}_documents"], ablation[f"{name}_words"]) == (
                len(word_counts),
                sum(word_counts),
            )


def test_handles_null_ids_duplicate_rows_and_empty_input(spark, root):
    docs_df = table(spark, "documents", [(None, VALID_TEXT), (1, None), (1, None)])
    verdicts = collect_records(
        apply_policy(quality_rules.write_ledger(docs_df, f"{root}/1")), "doc_id"
    )
    assert [(row["doc_id"], row["kept"]) for row in verdicts] == [
        (None, True),
        *[(1, False)] * 2,
    ]
    empty_ledger_df = quality_rules.write_ledger(docs_df.limit(0), f"{root}/2")
    assert (
        empty_ledger_df.count()
        == quality_rules.compute_ablations(empty_ledger_df).count()
        == 0
    )
