"""Jobs that run each text operator over a full table, given a SparkSession and a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text). Each job requires only the
tables it reads.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from stayspark.llm import quality_rules
from stayspark.llm.decontamination import find_leaks, flag_contaminated
from stayspark.llm.extraction.main_text import extract_main_text, train_extractor
from stayspark.llm.language_id import identify_languages
from stayspark.llm.language_model import train_language_model
from stayspark.llm.mixing import assign_cyclic_weights, plan_mix
from stayspark.llm.near_duplicates import find_near_duplicate_groups
from stayspark.llm.repeated_passages import remove_repeats
from stayspark.llm.secret_ledger import BASE_RULES, SecretLedger
from stayspark.llm.sketches import SimilarityConfig
from stayspark.llm.toxicity import score_toxicity, train_toxicity
from stayspark.llm.warc_captures import (
    assemble_captures,
    metadata_field,
    resolve_revisits,
)
from stayspark.llm.warc_files import read_records, write_captures
from stayspark.operators.joins import union_all
from stayspark.shared_folder import new_scratch_path

SOURCE_WEIGHTS = (3, 1, 2)
NUM_FOLDS = 5


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing boilerplate."""
    pages = read(spark, data_dir, "pages")
    return extract_main_text(pages, train_extractor(pages))


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and page; each row has ``doc_id`` or ``page_id``.

    Pages use their URL and declared language as hints, and documents use their source.
    ``lang`` is used only as the training label.
    """
    documents = read(spark, data_dir, "documents")
    texts = union_all(
        [
            documents.selectExpr("doc_id", "text", "source AS url"),
            page_texts(spark, data_dir).drop("n_chars"),
        ]
    )
    model = train_language_model(documents)
    return identify_languages(
        texts, model, ("doc_id", "page_id"), "url", "declared_language"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, excluding a 20% ``held_out`` split from training."""
    documents = read(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0
    model = train_toxicity(documents, read(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for every document and evaluate the base and standard policies."""
    ledger = _build_quality_ledger(spark, data_dir).withColumn(
        "base_failed", ~quality_rules.BASE_POLICY.keeps()
    )
    return quality_rules.apply_policy(ledger, quality_rules.STANDARD_POLICY).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "failed_bits", "failed_rules", "policy_version"),
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data each quality policy would retain with one rule added or removed."""
    return quality_rules.compute_ablations(_build_quality_ledger(spark, data_dir))


def _build_quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = read(spark, data_dir, "documents")
    return quality_rules.write_ledger(
        documents, new_scratch_path(spark, "quality-ledger")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each capture's metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    write_captures(read(spark, data_dir, "pages"), archive_dir)
    captures = resolve_revisits(assemble_captures(read_records(spark, archive_dir)))

    def extract_page_id(metadata_column: str) -> Column:
        return metadata_field(col(metadata_column), "page-id").cast("long")

    return captures.select(
        extract_page_id("metadata").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("original_metadata").alias("refers_to"),
        "url",
        size("requests").alias("n_requests"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, as exact or fuzzy matches."""
    documents = read(spark, data_dir, "documents")
    return flag_contaminated(
        documents, find_leaks(documents, read(spark, data_dir, "benchmark"))
    )


def passage_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte passages, keeping the first occurrence, and summarize each result."""
    return remove_repeats(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents with at least 85% similarity on five-word shingles."""
    return find_near_duplicate_groups(
        read(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size."""
    documents = read(spark, data_dir, "documents")
    return plan_mix(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """List the secrets in every document, scanning incrementally if given an existing ledger."""
    ledger = SecretLedger(spark, ledger_dir or new_scratch_path(spark, "secret-ledger"))
    findings = ledger.scan(read(spark, data_dir, "documents").select("doc_id", "text"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return concat_ws(":", span["kind"], span["start"], span["end"])

        return array_join(transform(spans, format_span), ",")

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


JOBS = (
    page_texts,
    text_languages,
    toxicity_scores,
    quality_verdicts,
    quality_rule_ablations,
    archived_pages,
    benchmark_leaks,
    passage_repeats,
    near_duplicate_components,
    source_mix,
    secret_findings,
)
