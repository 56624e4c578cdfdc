"""Read a job's input tables from data directories or warehouses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayspark.model.table import Table
from stayspark.sources.files import read_table
from stayspark.sources.warehouse import Warehouse

# One or more warehouse roots in search order. The last may be a data directory instead.
type Places = str | Sequence[str | None]


def read_input(spark: SparkSession, places: Places, table: Table) -> DataFrame:
    """Read the current version of a table from the first location that contains it."""
    places = [places] if isinstance(places, str) else list(filter(None, places))
    for location in places:
        warehouse = Warehouse(spark, location)
        if warehouse.has(table):
            return warehouse.read(table).select(
                *(field.name for field in table.given_fields)
            )
    return read_table(spark, places[-1], table)


def read_inputs(spark: SparkSession, places: Places, *tables: Table) -> list[DataFrame]:
    """Read multiple tables, each from the first location that contains it."""
    return [read_input(spark, places, table) for table in tables]
