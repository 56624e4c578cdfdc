"""Tests for the secret ledger. All credentials in this file are synthetic and grant no access."""

import hashlib
import random

from pyspark.sql.functions import col, inline

from stayspark.llm import jobs
from stayspark.llm.secret_ledger import (
    BASE_RULES,
    RULES,
    SecretRule,
    SecretLedger,
    redacted,
)
from tests.comparison import sample_data_dir
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    collect_records,
    read_sample_column,
    table,
    write_tables,
)
from tests.rows import collect_as_dict

HEX = "0123456789abcdef"


def assert_equals_brute_force(rows: list[dict], texts: dict) -> None:
    assert len(rows) == len(texts)
    for row in rows:
        spans = brute_force.find_base_secrets(texts[row["doc_id"]])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row["spans"] == serialized_spans
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        for rule in BASE_RULES:
            assert row[f"n_{rule.kind}"] == sum(
                kind == rule.kind for kind, _, _ in spans
            )


def test_sample_documents_match_brute_force(spark):
    rows = collect_records(jobs.secret_findings(spark, sample_data_dir("sf0.01")))
    assert_equals_brute_force(rows, read_sample_column("sf0.01", "documents", "text"))


def test_fuzzed_texts_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token=",
        "API_Key: '",
        "secret",
        "to\u212aen=",
        " = ",
        "AKIA",
        "MADEUP7",
        HEX[:9],
    ]
    fragments += [HEX, " ", "😀", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)]
    texts += [None, "", f"é{HEX} " * 20_000, HEX * 50_000]
    data_dir = write_tables(tmp_path, documents=list(enumerate(texts)))
    rows = collect_records(jobs.secret_findings(spark, data_dir))
    assert_equals_brute_force(rows, dict(enumerate(texts)))


def test_scans_only_new_text_rule_pairs_and_reports_findings_for_every_path(
    spark, root
):
    def make_history_df(*rows: tuple):
        return spark.createDataFrame(rows, "path string, revision string, text string")

    initial_rows = [
        ("a", "a1", f"id {HEX}"),
        ("a", "a2", "pin 1234"),
        ("copy", "c1", f"id {HEX}"),
    ]
    history_df = make_history_df(
        *initial_rows, ("a", "a3", f"id {HEX}"), ("b", "b1", "pin 123456")
    )
    ledger = SecretLedger(spark, root)
    assert ledger.update(make_history_df(*initial_rows)) == 2 * len(RULES)
    assert ledger.update(history_df) == len(RULES)
    assert ledger.update(history_df) == 0

    for min_digits, pin_revisions in {4: {"a2", "b1"}, 6: {"b1"}}.items():
        extended_ledger = SecretLedger(
            spark, root, (*RULES, SecretRule("pin", r"pin (\d+)", 1, min_digits))
        )
        assert extended_ledger.update(history_df) == 3
        findings_df = extended_ledger.with_spans(history_df).select(
            "revision", inline("spans")
        )
        expected = dict.fromkeys(("a1", "c1", "a3"), "hex") | dict.fromkeys(
            pin_revisions, "pin"
        )
        assert collect_as_dict(findings_df, "revision", "kind") == expected
    assert ledger.entries().count() == 3 * 3


def test_redacts_every_secret_kind(spark, root):
    private_key = (
        "{0}BEGIN TEST PRIVATE KEY{0}\nbWFkZSB1cA==\n{0}END TEST PRIVATE KEY{0}".format(
            "-" * 5
        )
    )
    cases = {
        f'😀 token = "x{HEX}y" and {HEX}': '😀 token = "[SECRET]" and [SECRET]',
        f"{HEX}AKIA{'MADEUP7' * 2}.": "[SECRET].",
        f"a {private_key} b": "a [SECRET] b",
        "(eyJmadeup000.eyJmadeup000.madeup000)": "([SECRET])",
        "Bearer made-up-for-this-test-only!": "Bearer [SECRET]!",
        "db://user:madeup@host.test/ http://host.test:80/@x": (
            "db://user:[SECRET]@host.test/ http://host.test:80/@x"
        ),
        "password: short": "password: short",
        None: None,
    }
    scanned_df = SecretLedger(spark, root).scan(
        documents(spark, dict(enumerate(cases)))
    )
    redacted_df = scanned_df.withColumn("text", redacted(col("text"), col("spans")))
    assert collect_as_dict(redacted_df, "doc_id", "text") == dict(
        enumerate(cases.values())
    )


def test_handles_null_ids_duplicate_rows_and_empty_input(spark, root):
    docs_df = table(spark, "documents", [(None, HEX), (1, HEX), (1, HEX), (2, None)])
    ledger = SecretLedger(spark, root)
    assert ledger.scan(docs_df.limit(0)).count() == 0
    scanned_df = ledger.scan(docs_df)
    assert sorted(scanned_df.columns) == sorted(docs_df.columns)
    assert [len(row["spans"]) for row in collect_records(scanned_df, "doc_id")] == [
        1,
        1,
        1,
        0,
    ]


def test_assignment_span_starts_at_name_and_min_length_applies_to_value(
    spark, tmp_path
):
    expected = {
        f"😀 Token = '{HEX}'": "assign:2:27,hex:11:27",
        "password=elevenchars": "",
        "\x00e\u0301\r\nmy_apikey:twelve_chars": "assign:8:27",
        f"{HEX}api_key=twelve_chars": "hex:0:17,assign:16:36",
    }
    data_dir = write_tables(tmp_path, documents=list(enumerate(expected)))
    findings_df = jobs.secret_findings(spark, data_dir)
    assert collect_as_dict(findings_df, "doc_id", "spans") == dict(
        enumerate(expected.values())
    )
