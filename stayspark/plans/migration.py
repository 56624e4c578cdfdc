"""Migrate stored tables into a warehouse, enforcing every constraint."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from stayspark.concurrency import run_concurrently
from stayspark.loads.insert import append_validated
from stayspark.model import core
from stayspark.model.table import Table
from stayspark.operators.joins import union_all
from stayspark.sources.files import read_table
from stayspark.sources.warehouse import Warehouse

# Guests and hotel inventory do not reference each other, so they are inserted concurrently.
_PARENT_CHAINS = ((core.HOTELS, core.ROOM_TYPES, core.ROOMS), (core.GUESTS,))


def migrate(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Insert all stored rows, parent tables first, and count them by table, outcome and reason.

    Invalid rows are quarantined, along with the rows that depend on them. Rows whose ID is already
    in the warehouse are skipped, so a migration can be rerun after corrections.
    """
    insert = partial(_insert_tables_in_order, warehouse, data_dir)
    outcome_dfs = run_concurrently(
        warehouse.spark, (partial(insert, *chain) for chain in _PARENT_CHAINS)
    )
    outcome_dfs.append(insert(core.BOOKINGS, core.PAYMENTS))
    return (
        union_all(outcome_dfs)
        .groupBy("table_name", "outcome", "reason")
        .agg(count("*").alias("row_count"))
    )


def _insert_tables_in_order(
    warehouse: Warehouse, data_dir: str, *tables: Table
) -> DataFrame:
    outcome_dfs = []
    for table in tables:
        new_rows = warehouse.unseen(table, read_table(warehouse.spark, data_dir, table))
        outcomes = append_validated(warehouse, table, new_rows, strict=False)
        outcome_dfs.append(
            outcomes.select(lit(table.name).alias("table_name"), "outcome", "reason")
        )
    return union_all(outcome_dfs)
