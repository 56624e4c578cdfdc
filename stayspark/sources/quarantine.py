"""Quarantine rejected rows in the audit layer with their full payload and rejection reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from stayspark.model.audit import REJECTED_ROWS
from stayspark.model.table import Table
from stayspark.operators.joins import union_all
from stayspark.sources.warehouse import Append, Warehouse

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def as_json(struct_col: Column) -> Column:
    """Serialize a struct to JSON, preserving null fields and full timestamp precision."""
    return to_json(struct_col, JSON_OPTIONS)


def build_quarantine_entries(rejected: DataFrame, source: Table) -> DataFrame:
    """Build quarantine entries from ``source`` rows with ``outcome`` and ``reason`` columns."""
    return rejected.select(
        lit(source.name).alias("source_table"),
        col(source.id_column).cast("string").alias("row_key"),
        "outcome",
        "reason",
        as_json(struct(*source.columns)).alias("sent_row"),
    )


def build_quarantine_append(warehouse: Warehouse, *entries: DataFrame) -> Append:
    """Build an ``Append`` of quarantine entries. A row rejected again keeps its first entry."""
    return warehouse.append_unseen(REJECTED_ROWS, union_all(entries))
