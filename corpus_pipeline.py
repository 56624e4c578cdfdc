"""Five-stage pipeline that builds a training mix from raw documents.

Each stage consumes the full output of the previous one. All stages accept nulls in any column,
empty or very long texts and duplicate rows, and return empty output for empty input. Columns
outside the ``documents`` schema are dropped to avoid name collisions. See the operators for details.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stayspark.llm.decontamination import drop_contaminated
from stayspark.llm.frames import materialize
from stayspark.llm.jobs import SOURCE_WEIGHTS, read
from stayspark.llm.language_id import drop_unidentified
from stayspark.llm.language_model import train_language_model
from stayspark.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from stayspark.llm.near_duplicates import drop_near_duplicates
from stayspark.llm.secret_ledger import SecretLedger, redacted
from stayspark.shared_folder import new_scratch_path, scratch_space

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that have no letters or match no language of a model trained on ``lang``."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle similarity, keeping the lowest ID."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or edited item from the benchmark in ``sf_dir``."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for redacted texts."""
    scanned = SecretLedger(spark, new_scratch_path(spark, "secret-ledger")).scan(
        docs.select(*DOCUMENT_COLUMNS)
    )
    return (
        scanned.withColumn("text", redacted(col("text"), col("spans")))
        .withColumn("n_chars", expr("IF(size(spans) > 0, length(text), n_chars)"))
        .select(*DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, numbering each document's repeats in ``copy``."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each to Parquet.

    A stage's intermediate tables are deleted once its output is written.
    """
    docs = read(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        with scratch_space(spark):
            docs = materialize(apply_stage(spark, docs, sf_dir), keep=True)
    return docs
