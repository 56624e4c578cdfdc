"""Tests for language identification, using synthetic languages and URLs."""

import random

import pytest

from stayspark.llm import jobs
from stayspark.llm.language_id import drop_unidentified, identify_languages
from stayspark.llm.language_model import train_language_model
from tests.comparison import sample_data_dir
from tests.llm.corpus import (
    SYLLABLES,
    generate_text,
    collect_records,
    read_sample_column,
    table,
)
from tests.rows import collect_as_dict

# An ambiguous word that is equally frequent in all three languages.
SHARED_WORD = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        (f"{generate_text(rng, 60, lang)} {SHARED_WORD}", lang)
        for lang in SYLLABLES
        for _ in range(20)
    ]
    return train_language_model(
        table(spark, "documents", [(doc_id, *row) for doc_id, row in enumerate(texts)])
    )


def languages(spark, model, rows) -> dict:
    texts = spark.createDataFrame(
        rows, "doc_id string, text string, url string, tag string"
    )
    predictions = identify_languages(texts, model, address="url", declared="tag")
    return collect_as_dict(
        predictions.filter("doc_id IS NOT NULL"), "doc_id", "language"
    )


def site(url: str, language: str, tag: str | None = None) -> list[tuple]:
    rng = random.Random(2)
    return [(None, generate_text(rng, 30, language), url, tag) for _ in range(30)]


def test_identifies_language_of_held_out_documents(spark):
    documents = jobs.read(spark, sample_data_dir("sf0.01"), "documents")
    model = train_language_model(documents.filter("doc_id % 2 = 0"), max_examples=200)
    predictions = collect_records(
        identify_languages(documents.filter("doc_id % 2 = 1").drop("lang"), model)
    )
    labels = read_sample_column("sf0.01", "documents", "lang")
    assert sum(
        row["language"] == labels[row["doc_id"]] for row in predictions
    ) >= 0.99 * len(predictions)
    assert all(row["kept"] for row in predictions)


def test_each_metadata_signal_resolves_ambiguous_text(spark, model):
    site_rows = (
        site("https://a.one.test/", "de") + site("b.two.test", "fr") + site("src", "en")
    )
    ambiguous_rows = [
        ("host", SHARED_WORD, "HTTP://user@A.one.test:80/x", None),
        ("domain", SHARED_WORD, "http://new.two.test/", None),
        ("source", SHARED_WORD, "src", None),
        ("suffix", SHARED_WORD, "http://made-up.de/", None),
        ("markup", SHARED_WORD, None, " FR-ca"),
    ]
    expected = {
        "host": "de",
        "domain": "fr",
        "source": "en",
        "suffix": "de",
        "markup": "fr",
    }
    assert languages(spark, model, site_rows + ambiguous_rows) == expected


def test_long_text_overrides_metadata_signals(spark, model):
    outlier_row = (
        "stray",
        generate_text(random.Random(3), 40, "fr"),
        "http://made-up.de/",
        "de",
    )
    assert languages(spark, model, [*site("made-up.de", "de", "de"), outlier_row]) == {
        "stray": "fr"
    }


def test_downweights_language_tag_shared_by_all_documents(spark, model):
    english_tagged_rows = site("one.test", "de", "en") * 3 + site(
        "two.test", "en", "en"
    )
    assert languages(
        spark, model, [*english_tagged_rows, ("x", SHARED_WORD, "made-up.at", "en")]
    ) == {"x": "de"}


def test_drops_unidentified_texts_and_preserves_valid_rows(spark, model):
    valid_row = (1, generate_text(random.Random(4), 9), None, None, None)
    long_row = (None, generate_text(random.Random(5), 200_000, "de"), "en", "s", 1)
    unidentifiable_rows = [
        (2, None),
        (3, ""),
        (4, "12 + 34!"),
        (5, "придуманный текст для теста"),
        (1, " "),
    ]
    documents = table(
        spark, "documents", [valid_row, valid_row, long_row, *unidentifiable_rows]
    )
    identified = drop_unidentified(documents, model)
    assert identified.columns == documents.columns
    assert [row[:5] for row in identified.orderBy("doc_id").collect()] == [
        long_row,
        valid_row,
        valid_row,
    ]
    assert drop_unidentified(documents.limit(0), model).count() == 0


def test_model_without_labels_rejects_only_texts_without_letters(spark):
    documents = table(spark, "documents", [(1, "some words"), (2, "123")])
    predictions = identify_languages(documents, train_language_model(documents))
    assert collect_as_dict(predictions, "doc_id", "kept") == {1: True, 2: False}


def test_job_processes_documents_and_pages(spark):
    predictions = jobs.text_languages(spark, sample_data_dir("sf0.001"))
    page_languages = collect_as_dict(
        predictions.filter("doc_id IS NULL"), "page_id", "language"
    )
    html_by_page = read_sample_column("sf0.001", "pages", "html")
    assert all(
        f'lang="{page_languages[page_id]}"' in html
        for page_id, html in html_by_page.items()
    )
    assert predictions.filter("page_id IS NULL AND kept").count() == 200
