"""Apply row updates to core tables.

All updates to a row are merged into one proposed row, which is validated like an insert and
accepted or rejected atomically. Processed updates are logged, so replaying a batch is idempotent.
The latest assignment to each column is tracked, so a late-arriving update only sets columns that
no newer update has set.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from stayspark.concurrency import run_concurrently
from stayspark.functions.landing import (
    format_value,
    is_unparseable,
    last_assignment,
    parse_value,
)
from stayspark.history.changes import build_history_entries
from stayspark.loads import update_checks
from stayspark.model import core
from stayspark.model.audit import STATUS_HISTORY, UPDATE_LOG, WINNING_ASSIGNMENTS
from stayspark.model.raw import ROW_UPDATES
from stayspark.model.table import TEXT, Table
from stayspark.operators import screening
from stayspark.operators.constraints import (
    describe_violations,
    row_violation_conditions,
)
from stayspark.operators.joins import lookup, bloom_prefilter, union_all
from stayspark.shared_folder import checkpoint, stage
from stayspark.sources.quarantine import (
    build_quarantine_append,
    build_quarantine_entries,
)
from stayspark.sources.warehouse import Append, TableChange, Merge, Warehouse

UPDATED = "updated"

# Columns that routine updates may set. Corrections may set any of ``core.BUSINESS_COLUMNS``.
UPDATABLE_COLUMNS = {
    core.HOTELS: ("is_active",),
    core.ROOM_TYPES: ("base_nightly_rate",),
    core.ROOMS: ("is_active",),
    core.GUESTS: ("email", "phone_number", "city", "marketing_consent"),
    core.BOOKINGS: (
        "booking_status",
        "check_in_date",
        "check_out_date",
        "agreed_nightly_rate",
        "cancelled_at",
        "cancellation_reason",
    ),
    core.PAYMENTS: ("payment_status", "processed_at"),
}


@dataclass(frozen=True)
class UpdatePolicy:
    """Rules for applying updates. Assignments to columns not in ``assignable`` are ignored."""

    assignable: Mapping[Table, Sequence[str]]
    # If true, any update to a guest must leave them with a unique email address. Otherwise the
    # address is checked only when it changes, like any other unique key.
    settle_shared_emails: bool = False


DEFAULT_POLICY = UpdatePolicy(UPDATABLE_COLUMNS, settle_shared_emails=True)
CORRECTION_POLICY = UpdatePolicy(core.BUSINESS_COLUMNS)


def get_pending_updates(
    warehouse: Warehouse, updates: DataFrame, *tables: Table
) -> DataFrame:
    """Return deduplicated, unprocessed updates, optionally filtered to the given tables."""
    if tables:
        updates = updates.filter(
            col("table_name").isin(*(table.name for table in tables))
        )
    return warehouse.unseen(UPDATE_LOG, updates).distinct()


def versioned_assignment(column: str) -> Column:
    """Return a column's assignment as a (time, ID, value) struct, so ``max`` picks the latest."""
    assignment = last_assignment(column)
    versioned_value = struct(
        "issued_at", "update_id", assignment["new_value"].alias("text")
    )
    return when(assignment.isNotNull(), versioned_value)


def build_proposed_rows(
    warehouse: Warehouse, updates: DataFrame, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Aggregate updates per row and return the affected stored rows with their proposed values.

    ``won`` holds the latest assignment per column, or null if a newer one was already applied.
    ``updated_at`` is refreshed even if no value changes, but never precedes an applied update.
    ``before`` holds the pre-update values.
    """
    key = table.id_column
    table_updates_df = updates.filter(
        col("table_name") == table.name
    ).withColumnRenamed("row_id", key)
    latest_assignments = struct(
        *(F.max(versioned_assignment(name)).alias(name) for name in columns)
    )
    applied_df = warehouse.matching(WINNING_ASSIGNMENTS[table], table_updates_df).toDF(
        key, "applied_at", "applied"
    )
    newer_exprs = (
        f"IF(latest.{c} < applied.{c}, NULL, latest.{c}) AS {c}" for c in columns
    )
    merged_exprs = (
        f"greatest(applied.{c}, latest.{c}) AS {c}" if c in columns else f"applied.{c}"
        for c in core.BUSINESS_COLUMNS[table]
    )
    assignments_df = (
        table_updates_df.groupBy(key)
        .agg(F.max("issued_at").alias("issued_at"), latest_assignments.alias("latest"))
        .join(applied_df, key, "left")
        .selectExpr(
            key,
            "greatest(issued_at, applied_at) AS issued_at",
            f"struct({', '.join(newer_exprs)}) AS won",
            f"struct({', '.join(merged_exprs)}) AS winning",
        )
    )
    proposed_values = {
        name: when(isnull(f"won.{name}"), col(name)).otherwise(
            parse_value(f"won.{name}.text", table[name], col("issued_at"))
        )
        for name in columns
    }
    return (
        bloom_prefilter(
            warehouse.read_for(table, table_updates_df), table_updates_df, [key]
        )
        .withColumn("before", struct(*core.BUSINESS_COLUMNS[table]))
        .join(assignments_df, key)
        .withColumns({**proposed_values, "updated_at": col("issued_at")})
    )


def screen_updates(
    warehouse: Warehouse,
    updates: DataFrame,
    table: Table,
    permissions: UpdatePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Mark each proposed row as ``invalid``, rejected by ``update_checks``, or ``updated``."""
    columns = permissions.assignable[table]
    non_text_columns = (name for name in columns if table[name].dtype != TEXT)
    parse_errors = {
        f"unreadable {name}": is_unparseable(f"won.{name}.text", name)
        for name in non_text_columns
    }
    violations = describe_violations(
        {**parse_errors, **row_violation_conditions(table, table.given_fields)}
    )
    df = screening.init_outcomes(
        build_proposed_rows(warehouse, updates, table, columns)
    )
    df = screening.reject(df, "invalid", violations)
    if checks := update_checks.get_update_checks(
        table, columns, permissions.settle_shared_emails
    ):
        df = stage(df)
        valid_df = screening.filter_pending(df)
        checked_dfs = (check(warehouse, table, valid_df) for check in checks)
        df = screening.with_rejections(df, table.id_column, *checked_dfs)
    return screening.finalize_outcomes(df, UPDATED)


def filter_accepted(outcomes_df: DataFrame) -> DataFrame:
    """Return the proposed rows accepted to replace their stored versions."""
    return outcomes_df.filter(col("outcome") == UPDATED)


def build_row_changes(table: Table, proposed_df: DataFrame) -> list[TableChange]:
    """Build the merges that persist proposed rows and their latest column assignments."""
    return [Merge(table, proposed_df), Merge(WINNING_ASSIGNMENTS[table], proposed_df)]


def log_updates(warehouse: Warehouse, processed_df: DataFrame) -> list[TableChange]:
    """Build the appends that log updates with their ``outcome`` and quarantine rejected ones."""
    quarantine_df = build_quarantine_entries(
        processed_df.filter(col("outcome") != UPDATED), ROW_UPDATES
    )
    return [
        Append(UPDATE_LOG, processed_df),
        build_quarantine_append(warehouse, quarantine_df),
    ]


def build_update_changes(
    warehouse: Warehouse,
    updates: DataFrame,
    outcomes_by_table: Mapping[Table, DataFrame],
) -> list[TableChange]:
    """Build the row, status history, update log and quarantine changes from per-table outcomes."""
    changes = [
        change
        for table in outcomes_by_table
        for change in build_row_changes(
            table, filter_accepted(outcomes_by_table[table])
        )
    ]
    if core.BOOKINGS in outcomes_by_table:
        statuses_df = filter_accepted(outcomes_by_table[core.BOOKINGS]).selectExpr(
            "booking_id",
            "before.booking_status AS previous_status",
            "booking_status",
            "winning.booking_status.issued_at AS changed_at",
            "winning.booking_status.update_id",
        )
        history_df = build_history_entries(statuses_df, "update", "update_id")
        changes.append(warehouse.append_unseen(STATUS_HISTORY, history_df))

    outcomes_df = union_all(
        df.select(lit(table.name), table.id_column, "outcome", "reason").toDF(
            "table_name", "row_id", "outcome", "reason"
        )
        for table, df in outcomes_by_table.items()
    )
    processed_df = lookup(updates, outcomes_df, ["table_name", "row_id"])
    processed_df = screening.reject(
        processed_df, "unresolved", when(isnull("outcome"), "no such row")
    )
    return [*changes, *log_updates(warehouse, checkpoint(processed_df))]


def apply_updates(
    warehouse: Warehouse,
    updates: DataFrame,
    *tables: Table,
    permissions: UpdatePolicy = DEFAULT_POLICY,
) -> None:
    """Apply updates to the given tables in a single commit.

    If ``tables`` is omitted, process all updates and quarantine those for unknown tables.
    """
    pending_df, tables = (
        checkpoint(get_pending_updates(warehouse, updates, *tables)),
        tables or core.TABLES,
    )
    validation_tasks = (
        partial(screen_updates, warehouse, pending_df, table, permissions)
        for table in tables
    )
    outcomes_by_table = dict(
        zip(tables, run_concurrently(warehouse.spark, validation_tasks))
    )
    warehouse.commit(*build_update_changes(warehouse, pending_df, outcomes_by_table))


def with_update_outcome(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read a table with the ``outcome`` of each row's latest update, or ``untouched`` if none."""
    return _with_outcome(warehouse, table, warehouse.read(table))


def _with_outcome(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    outcomes_df = (
        warehouse.read(UPDATE_LOG)
        .filter(col("table_name") == table.name)
        .groupBy(col("row_id").alias(table.id_column))
        .agg(max_by("outcome", "update_id").alias("outcome"))
    )
    return df.join(outcomes_df, table.id_column, "left").fillna(
        {"outcome": "untouched"}
    )


def get_current_values(
    warehouse: Warehouse, updates: DataFrame, table: Table
) -> DataFrame:
    """Return current values as strings for ``updated_at`` and each column an update targeted."""
    report_columns = [*core.BUSINESS_COLUMNS[table], "updated_at"]
    targeted_columns = array_append(
        coalesce("assignments.column_name", array()), "updated_at"
    )
    table_updates_df = updates.filter(col("table_name") == table.name)
    key = table.id_column
    targets_df = (
        table_updates_df.select(
            "table_name", "row_id", explode(targeted_columns).alias("column_name")
        )
        .filter(col("column_name").isin(report_columns))
        .distinct()
    )
    formatted_values = (
        when(col("column_name") == name, format_value(table[name]))
        for name in report_columns
    )
    candidates_df = bloom_prefilter(
        warehouse.read(table), table_updates_df.select(col("row_id").alias(key)), [key]
    )
    return targets_df.join(
        _with_outcome(warehouse, table, candidates_df), col("row_id") == col(key)
    ).select(
        *targets_df.columns, "outcome", coalesce(*formatted_values).alias("final_value")
    )
