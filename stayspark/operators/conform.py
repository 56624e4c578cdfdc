"""Conform DataFrames to a table's declared columns, types, defaults and keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from stayspark.functions.landing import default_value
from stayspark.functions.text import stable_id
from stayspark.model.table import Table


def generated_columns(table: Table) -> dict[str, str]:
    """Return the SQL expression for each generated column. Values that fail to cast become null."""
    return {
        field.name: f"try_cast({field.generated} AS {field.sql_type})"
        for field in table.fields
        if field.generated
    }


def with_generated_columns(df: DataFrame, table: Table) -> DataFrame:
    """Add or recompute the table's generated columns."""
    return df.withColumns(
        {name: expr(sql) for name, sql in generated_columns(table).items()}
    )


def conform(df: DataFrame, table: Table, *extra_columns: Column) -> DataFrame:
    """Select and cast columns to match the table schema, recomputing generated columns."""
    generated = generated_columns(table)
    casts = {f.name: f"CAST({f.name} AS {f.sql_type})" for f in table.fields}
    columns = (
        expr(f"{generated.get(name, sql)} AS {name}") for name, sql in casts.items()
    )
    return df.select(*columns, *extra_columns)


def apply_defaults(df: DataFrame, table: Table, now: Column) -> DataFrame:
    """Add missing columns with their default values. Explicit nulls are preserved."""
    missing_fields = (
        field for field in table.given_fields if field.name not in df.columns
    )
    return df.withColumns(
        {field.name: default_value(field, now) for field in missing_fields}
    )


def assign_keys(df: DataFrame, table: Table) -> DataFrame:
    """Assign each row a deterministic surrogate key derived from its business key."""
    if not table.business_key:
        raise ValueError(
            f"{table.name} has no business key, so its rows must bring their own ids"
        )
    return df.withColumn(table.id_column, stable_id(table.name, *table.business_key))
