"""Publish the core layer, and compute column profiles and control totals for published tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, substring_index

from stayspark.model.table import TEXT, TOTAL_MONEY, Table
from stayspark.operators.joins import union_all
from stayspark.sources.files import read_table, verify_tables
from stayspark.sources.warehouse import Replace, Warehouse


def build_copy_changes(
    warehouse: Warehouse, data_dir: str, *tables: Table
) -> list[Replace]:
    """Build the changes that copy stored tables as is, adding only their generated columns."""
    verify_tables(warehouse.spark, data_dir, *tables)
    return [
        Replace(table, read_table(warehouse.spark, data_dir, table)) for table in tables
    ]


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Profile each column in one scan: ordinal, type, and row, null and empty-string counts."""
    profile_exprs = (
        f"""named_struct(
            'column_name', '{field.name}',
            'ordinal', {ordinal},
            'data_type', '{field.dataType.simpleString()}',
            'row_count', count(*),
            'null_count', count(*) - count({field.name}),
            'empty_count', {f"count_if({field.name} = '')" if field.dataType == TEXT else "0L"})"""
        for ordinal, field in enumerate(df.schema, start=1)
    )
    return df.selectExpr(f"array({', '.join(profile_exprs)}) AS profiles").selectExpr(
        f"'{table_name}' AS table_name", "inline(profiles)"
    )


def control_totals(
    warehouse: Warehouse, column_by_table: Mapping[str, str | None]
) -> DataFrame:
    """Return each published table's row count and the sum of its control column, if any."""
    control_values = union_all(
        warehouse.read(name).selectExpr(
            f"'{name}' AS name",
            "1 AS row",
            f"CAST({column or 'NULL'} AS DECIMAL(18,2)) AS value",
        )
        for name, column in column_by_table.items()
    )
    table_names = warehouse.spark.range(1, numPartitions=1).select(
        explode(lit(list(column_by_table))).alias("name")
    )
    return (
        union_all([table_names, control_values])
        .groupBy("name")
        .agg(count("row").alias("row_count"), F.sum("value").alias("total"))
        .select(
            substring_index("name", ".", 1).alias("layer"),
            substring_index("name", ".", -1).alias("table_name"),
            "row_count",
            col("total").cast(TOTAL_MONEY).alias("control_total"),
        )
    )
