"""Build the outputs common to all loads: new rows, quarantine entries and audit records."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    min_by,
    when,
)

from stayspark.model.audit import LOAD_RECORDS
from stayspark.model.table import Table
from stayspark.operators import screening
from stayspark.operators.conform import apply_defaults, assign_keys
from stayspark.sources.quarantine import (
    build_quarantine_append,
    build_quarantine_entries,
)
from stayspark.sources.warehouse import Append, Warehouse


def build_insert_rows(outcomes_df: DataFrame, table: Table) -> DataFrame:
    """Return the rows to insert, with surrogate keys and defaults for columns the source lacks."""
    keyed_df = assign_keys(screening.inserted(outcomes_df), table)
    return apply_defaults(keyed_df, table, col("landed_at"))


def outcome_counts() -> list[Column]:
    """Return aggregate expressions for a load's row counts and its first rejection reason."""
    first_violation = min_by("reason", when(screening.is_rejected(), col("landing_id")))
    return [
        count("*").alias("total_rows"),
        count_if(screening.is_rejected()).alias("bad_rows"),
        count_if(col("outcome") == screening.INSERTED).alias("inserted_rows"),
        count_if(col("outcome") == screening.SKIPPED).alias("skipped_rows"),
        first_violation.alias("first_violation"),
    ]


def load_records(counts_df: DataFrame, source: Table) -> Append:
    """Build a load's audit append from ``outcome_counts`` results plus an ``outcome`` column."""
    now = current_timestamp()
    records_df = counts_df.withColumns(
        {
            "load_id": lit(str(uuid4())),
            "source_table": lit(source.name),
            "loaded_at": now,
        }
    )
    return Append(LOAD_RECORDS, apply_defaults(records_df, LOAD_RECORDS, now))


def quarantine_rejected_rows(
    warehouse: Warehouse, source: Table, landing_df: DataFrame, outcomes_df: DataFrame
) -> Append:
    """Build the append that quarantines rejected rows with their raw values."""
    rejected_df = outcomes_df.filter(screening.is_rejected()).select(
        "landing_id", "outcome", "reason"
    )
    return build_quarantine_append(
        warehouse,
        build_quarantine_entries(landing_df.join(rejected_df, "landing_id"), source),
    )


def build_audit_changes(
    warehouse: Warehouse, source: Table, landing_df: DataFrame, outcomes_df: DataFrame
) -> list[Append]:
    """Build the quarantine and audit appends for a load that commits its valid rows."""
    counts_df = outcomes_df.agg(*outcome_counts()).withColumn(
        "outcome", lit("committed")
    )
    return [
        quarantine_rejected_rows(warehouse, source, landing_df, outcomes_df),
        load_records(counts_df, source),
    ]
