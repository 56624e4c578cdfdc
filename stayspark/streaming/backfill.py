"""Backfill a streaming query from historical tables."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from stayspark.model.table import Table
from stayspark.sources.files import read_table, table_path
from stayspark.sources.folder import HadoopDirectory
from stayspark.streaming.runtime import AVAILABLE_NOW_TRIGGER, Streams

MIN_BATCHES = 3
TARGET_FILE_BYTES = 128 * 2**20
FILES_PER_BATCH = 1024


def backfill(
    streams: Streams,
    data_dir: str,
    start_query: Callable[[Streams], StreamingQuery],
    arrival_cols: Mapping[Table, str],
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Replay whole tables into the inbox, unmodified and ordered by their arrival columns.

    The number of batches depends on data volume. Rows are range-partitioned into files by arrival
    column, with the primary key as a tiebreaker, and file modification times follow that order.
    This preserves arrival order however many files the source reads per micro-batch.

    After each batch, the query resumes from its checkpoint until it has caught up. The tables are
    partitioned once and each batch is published by an atomic rename, so reruns are safe.
    """
    spark = streams.warehouse.spark
    file_counts = {
        table: math.ceil(
            HadoopDirectory(spark, table_path(data_dir, table)).size() / file_bytes
        )
        for table in arrival_cols
    }
    num_batches = max(
        MIN_BATCHES, math.ceil(sum(file_counts.values()) / FILES_PER_BATCH)
    )
    inbox = HadoopDirectory(spark, streams.inbox)
    staging_dir = f"backfill-{uuid5(NAMESPACE_URL, data_dir.rstrip('/')).hex}"
    if not inbox.exists(staging_dir):
        temp_dir = f"draft-{uuid4().hex}"
        for table, column in arrival_cols.items():
            df = read_table(spark, data_dir, table)
            order_by = [column, *table.primary_key]
            batched = _partition_into_batches(
                df,
                order_by,
                num_batches,
                math.ceil(file_counts[table] / num_batches) or 1,
            )
            batched.write.partitionBy("delivery").parquet(
                f"{streams.inbox}/{temp_dir}/{table.name}"
            )
        inbox.rename(temp_dir, staging_dir)

    for batch_id in range(num_batches):
        for table in arrival_cols:
            batch_dir = f"{staging_dir}/{table.name}/delivery={batch_id}"
            if inbox.exists(batch_dir):
                inbox.date_in_order(f"{batch_dir}/part-*")
                inbox.rename(batch_dir, f"{table.name}/{staging_dir}-{batch_id}")
        start_query(replace(streams, trigger=AVAILABLE_NOW_TRIGGER)).awaitTermination()


def _partition_into_batches(
    df: DataFrame, order_by: Sequence[str], num_batches: int, files_per_batch: int
) -> DataFrame:
    """Create one range partition per output file and add its batch ID as ``delivery``."""
    partitioned = df.repartitionByRange(num_batches * files_per_batch, *order_by)
    return partitioned.withColumn(
        "delivery", floor(spark_partition_id() / files_per_batch)
    )
