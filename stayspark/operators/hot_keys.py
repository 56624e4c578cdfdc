"""Detect and salt skewed keys by sampling instead of counting every key.

A bounded sample is selected by hash, and each key gets one salt per occurrence in the sample. Most
keys are never sampled, while a key with a third of the rows gets a third of the salts. Sampling
affects only partitioning, never results. It is deterministic in the row values, so a retried task
sends every row to the same partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from stayspark.operators.joins import lookup

PARTS_PER_PARTITION = 8


def get_sample_size(spark: SparkSession) -> int:
    """Return the maximum sample size, which scales with shuffle partitions, not data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions")) * PARTS_PER_PARTITION - 1


def draw(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Sample the rows with the lowest hashes, up to the limit from ``get_sample_size``.

    Pass ``row_count`` to get a full sample even if the table is small relative to the parallelism.
    """
    sample_size = get_sample_size(df.sparkSession)
    # Prefilter to a fraction of the rows so that the final merge is smaller than a typical task.
    downsample_factor = (
        sample_size if row_count is None else max(row_count // (2 * sample_size), 2)
    )
    threshold = -(2**63) + 2**64 // downsample_factor
    row_hash = xxhash64(*df.columns)
    return (
        df.filter(row_hash < threshold)
        .orderBy(row_hash, *df.columns)
        .limit(sample_size)
    )


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Run a ``lookup`` that salts hot keys before the shuffle instead of splitting them after it.

    Rows with a sampled key are salted by ``salt_by``, a column that varies within the key, and the
    matching lookup row is replicated for each salt. ``df`` is scanned twice, so it should be cheap
    to compute.
    """
    sample = draw(df.select(*on, salt_by))
    salt_counts = broadcast(sample.groupBy(*on).agg(count("*").alias("_salts")))
    num_salts = coalesce("_salts", lit(1))

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return lookup(side_df, salt_counts, on).withColumn("_salt", salt).drop("_salts")

    salted = with_salt(df, pmod(xxhash64(salt_by), num_salts))
    replicated = with_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return lookup(salted, replicated, [*on, "_salt"], how).drop("_salt")
