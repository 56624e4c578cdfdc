"""Integrity audit of warehouse tables, regardless of which jobs wrote them."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit

from stayspark.concurrency import run_concurrently
from stayspark.model import core
from stayspark.model.audit import STATUS_HISTORY
from stayspark.model.table import Table
from stayspark.operators import constraints
from stayspark.operators.joins import lookup, union_all
from stayspark.shared_folder import stage
from stayspark.sources.warehouse import Replace, Warehouse

SUMMARY_TABLE = "audit.warehouse_checks"
VIOLATIONS_TABLE = "audit.warehouse_violations"

_AUDITED_TABLES = (*core.TABLES, STATUS_HISTORY)
# The other required history columns are populated by the library, not read from input data.
_REQUIRED_HISTORY_COLUMNS = ("booking_id", "new_status", "changed_at")


def audit_warehouse(warehouse: Warehouse) -> bool:
    """Publish all violations and the per-check ``SUMMARY_TABLE``; return whether all checks passed.

    Validates the primary key and required columns of every audited table, plus the rules and
    booking foreign key of the status history. Audited tables are not modified.
    """
    checks = (partial(_find_violations, warehouse, table) for table in _AUDITED_TABLES)
    violations = stage(union_all(run_concurrently(warehouse.spark, checks)))
    failure_counts = violations.groupBy("table_name", "check_name").agg(
        count("*").alias("failed_rows")
    )
    row_counts = union_all(
        warehouse.read(table)
        .agg(count("*").alias("checked_rows"))
        .select(
            lit(table.name).alias("table_name"),
            explode(lit(_list_check_names(table))).alias("check_name"),
            "checked_rows",
        )
        for table in _AUDITED_TABLES
    )
    summary = row_counts.join(
        failure_counts, ["table_name", "check_name"], "left"
    ).fillna(0)
    warehouse.commit(
        Replace(VIOLATIONS_TABLE, violations), Replace(SUMMARY_TABLE, summary)
    )
    return violations.isEmpty()


def _row_checks(table: Table) -> constraints.ViolationConditions:
    if table is STATUS_HISTORY:
        required_cols, rules = _REQUIRED_HISTORY_COLUMNS, table.rules
    else:
        required_cols, rules = [
            field.name for field in table.given_fields if not field.nullable
        ], {}
    null_checks = {f"required:{name}": f"{name} IS NULL" for name in required_cols}
    return null_checks | {name: f"NOT ({rule})" for name, rule in rules.items()}


def _list_check_names(table: Table) -> list[str]:
    history_checks = ["booking_exists"] if table is STATUS_HISTORY else []
    return ["primary_key", *_row_checks(table), *history_checks]


def _find_violations(warehouse: Warehouse, table: Table) -> DataFrame:
    df = warehouse.read(table)
    keys = df.select(col(table.id_column).alias("row_key"))
    invalid_keys = (
        keys.groupBy("row_key").count().filter("count > 1 OR row_key IS NULL")
    )
    violations = [
        lookup(keys, stage(invalid_keys), ["row_key"], "left_semi").withColumn(
            "check_name", lit("primary_key")
        ),
        constraints.explode_violations(df, _row_checks(table), "check_name").selectExpr(
            f"{table.id_column} AS row_key", "check_name"
        ),
    ]
    if table is STATUS_HISTORY:
        (fk,) = table.foreign_keys
        bookings = warehouse.read(core.BOOKINGS).select(fk.column)
        orphans = constraints.check_foreign_key(df, table, fk, bookings)
        violations.append(
            orphans.selectExpr("row_key", "'booking_exists' AS check_name")
        )
    return union_all(violations).select(
        lit(table.name).alias("table_name"), "check_name", "row_key"
    )
