"""DataFrame utilities shared by the text operators."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from stayspark.operators.joins import lookup
from stayspark.shared_folder import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BROADCAST_BYTES = 32 * 2**20
# Composite key of id and text hash, which distinguishes rows even with null or duplicate ids.
ROW_KEY = ("doc_id", "variant")

_MATERIALIZE_CONF = {
    # Upstream shuffle files are not read again once a DataFrame is checkpointed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches use off-heap memory, and tasks process them in small slices anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def variant() -> Column:
    """Hash the ``text`` column to produce the second part of ``ROW_KEY``."""
    return F.hash(text_or_empty())


def select_keyed_texts(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select only ``ROW_KEY``, a non-null ``text`` and any ``extra_columns``."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        variant().alias("variant"),
        text_or_empty().alias("text"),
        *extra_columns,
    )


def exclude_rows(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join documents against ``excluded_df`` on ``ROW_KEY``, keeping all document columns."""
    keys = materialize(excluded_df.select(*ROW_KEY))
    keys = broadcast_if_small(keys.toDF("_unwanted_id", "_unwanted_variant"))
    same_id = col("doc_id").eqNullSafe(keys["_unwanted_id"])
    return documents.join(
        keys, same_id & (variant() == keys["_unwanted_variant"]), "left_anti"
    )


def attach(
    df: DataFrame,
    lookup_df: DataFrame,
    on: tuple[str, ...],
    how: str = "left",
    entry_bytes: Column | int = 64,
) -> DataFrame:
    """Join ``df`` to a materialized lookup table that has at most one row per join key.

    Small lookup tables are broadcast to avoid shuffling ``df``.
    """
    return lookup(df, broadcast_if_small(lookup_df, entry_bytes), on, how)


def is_broadcastable(df: DataFrame, row_bytes: Column | int = 64) -> bool:
    """Return whether a materialized DataFrame's estimated size is at most ``BROADCAST_BYTES``."""
    (total_bytes,) = df.agg(F.sum(lit(row_bytes))).first()
    return (total_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Add a broadcast hint if ``df`` is small; otherwise return it unchanged for a shuffle join."""
    return broadcast(df) if is_broadcastable(df, row_bytes) else df


def materialize(df: DataFrame, keep: bool = False) -> DataFrame:
    """Checkpoint ``df`` to shared storage to truncate its lineage, using little disk and memory."""
    with _settings(df.sparkSession, _MATERIALIZE_CONF):
        return stage(df, keep)


@contextmanager
def _settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def sample_for_training(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Deterministically sample at most ``limit`` rows by taking the lowest key hashes.

    Only the key column is scanned to find the threshold. The sample is then applied as a filter,
    so it stays distributed.
    """
    row_count = df.count()
    if row_count <= limit:
        return df
    key_hash = uniform_hash(col(key))
    fraction = min(1.0, (2 * limit + 100) / row_count)
    candidates = (
        df.select(key_hash.alias("lot")).filter(col("lot") < fraction).orderBy("lot")
    )
    (threshold,) = candidates.limit(limit + 1).agg(F.max("lot")).first()
    return df.filter(key_hash < lit(threshold))


def uniform_hash(*columns: Column) -> Column:
    """Hash columns to a deterministic pseudorandom value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2**52
