"""Tests for the toxicity classifier. The insults and their misspellings are synthetic."""

import random
import string
import zlib

import numpy as np
import pytest

from stayspark.llm import jobs
from stayspark.llm.toxicity import (
    SUBWORDS,
    TrainingConfig,
    score_toxicity,
    train_toxicity,
)
from tests.comparison import sample_data_dir
from tests.llm.corpus import (
    documents,
    generate_text,
    collect_records,
    read_sample_column,
    table,
    write_tables,
)
from tests.rows import collect_as_dict

INSULTS = ("blorkwaddle", "snivvelpox", "grumbacious")


def make_corpus() -> tuple[dict, dict]:
    rng = random.Random(1)
    labels = {doc_id: int(doc_id % 4 == 0) for doc_id in range(300)}
    insults_by_doc = {
        doc_id: rng.choices(INSULTS, k=2 * label) for doc_id, label in labels.items()
    }
    return {
        doc_id: " ".join([generate_text(rng, 60), *insults])
        for doc_id, insults in insults_by_doc.items()
    }, labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_corpus()
    labels_df = table(
        spark, "labels", [*labels.items(), (0, 1), (1, None), (None, 1), (999, 1)]
    )
    return train_toxicity(
        documents(spark, texts), labels_df, TrainingConfig(max_examples=250)
    )


def test_held_out_recall_and_precision_exceed_thresholds(spark):
    labels = read_sample_column("sf0.1", "labels", "toxic")
    scores_df = jobs.toxicity_scores(spark, sample_data_dir("sf0.1"))
    predictions = collect_as_dict(scores_df.filter("held_out"), "doc_id", "predicted")
    outcomes = [
        (labels[doc_id], predictions[doc_id])
        for doc_id in predictions.keys() & labels.keys()
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.9
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.95


def test_detects_unseen_misspellings(spark, model):
    benign_text = generate_text(random.Random(2), 50)
    texts = {
        1: benign_text,
        2: f"{benign_text} BLORKWADLE, snivelpoxx! grumbaci0us blorrkwaddles",
    }
    scores = collect_as_dict(
        score_toxicity(documents(spark, texts), model), "doc_id", "score"
    )
    assert scores[1] < 0.1 and scores[2] > 0.5


def test_learns_rare_insults_in_large_vocabulary(spark):
    rng = random.Random(4)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(100)]
    common, rare = insults[:40], insults[40:]
    suffixes = common * 8 + rare * 4 + [""] * 2000
    train_texts = {
        n: f"{generate_text(rng, 20)} {suffix}" for n, suffix in enumerate(suffixes)
    }
    labels_df = table(
        spark, "labels", [(n, int(bool(suffix))) for n, suffix in enumerate(suffixes)]
    )
    model = train_toxicity(documents(spark, train_texts), labels_df)

    suffixes = ["", *rare, *(insult + insult[-1] for insult in rare)]
    test_texts = {
        n: f"{generate_text(rng, 20)} {suffix}" for n, suffix in enumerate(suffixes)
    }
    scores = collect_as_dict(
        score_toxicity(documents(spark, test_texts), model), "doc_id", "score"
    )
    assert scores.pop(0) < 0.5 < min(scores.values())

    train_buckets = np.concatenate(list(SUBWORDS.of(list(train_texts.values()))[0]))
    assert np.array_equal(
        model.buckets, np.unique(train_buckets[train_buckets != SUBWORDS.blank])
    )
    assert model.embeddings.any(axis=1).all()


def test_held_out_labels_and_other_columns_do_not_leak_into_scores(
    spark, tmp_path_factory
):
    texts, labels = make_corpus()

    def compute_scores(flip: bool) -> list[dict]:
        label_rows = [
            (n, labels[n] ^ (flip and zlib.crc32(b"%d" % n) % 5 == 0)) for n in labels
        ]
        doc_rows = [(n, text, f"{flip}{n}", f"{flip}") for n, text in texts.items()]
        data_dir = write_tables(
            tmp_path_factory.mktemp("data"), documents=doc_rows, labels=label_rows
        )
        return collect_records(jobs.toxicity_scores(spark, data_dir), "doc_id")

    assert compute_scores(flip=False) == compute_scores(flip=True)


def test_scores_edge_case_texts(spark, model):
    text_with_toxic_suffix = (
        generate_text(random.Random(3), 150_000) + " blorkwaddle" * 6000
    )
    docs_df = table(
        spark,
        "documents",
        [(None, None), (1, ""), (1, ""), (2, "?!"), (3, text_with_toxic_suffix)],
    )
    *empty_scores, toxic_score = (
        row["score"]
        for row in collect_records(score_toxicity(docs_df, model), "doc_id")
    )
    assert (
        len(empty_scores) == 4
        and len(set(empty_scores)) == 1
        and 0 <= empty_scores[0] < 0.5 < toxic_score <= 1
    )
    assert score_toxicity(docs_df.limit(0), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 0)]], ids=["no labels", "one class"])
def test_predicts_non_toxic_without_positive_examples(spark, labels):
    docs_df = documents(spark, {1: "some words", 2: None})
    model = train_toxicity(docs_df, table(spark, "labels", labels))
    assert all(
        row["score"] < 0.5 for row in collect_records(score_toxicity(docs_df, model))
    )
