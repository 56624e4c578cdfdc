"""Cross-row and cross-table constraint checks for proposed updates.

Each row is checked against both the stored and proposed versions of other rows, so the table stays
consistent whichever updates are rejected. Each check therefore receives all valid proposed rows and
returns them with their screening outcomes. ``before`` holds a row's pre-update values.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, when

from stayspark.functions.bookings import stays_overlap
from stayspark.functions.text import ascii_lower
from stayspark.loads.parents import is_orphan, lookup_parents
from stayspark.model import core
from stayspark.model.table import Table
from stayspark.model.vocabulary import RELEASED_STATUSES
from stayspark.operators import screening
from stayspark.operators.constraints import describe_violations, foreign_key_columns
from stayspark.sources.warehouse import Warehouse

Check = Callable[[Warehouse, Table, DataFrame], DataFrame]


def get_update_checks(
    table: Table, columns: Sequence[str], settle_shared_emails: bool = False
) -> list[Check]:
    """Return the checks required to update the given columns, in order of precedence."""
    fk_columns = {
        column for fk in table.foreign_keys for column in foreign_key_columns(fk)
    }
    check_applies = {
        _check_changed_business_key: not set(table.business_key).isdisjoint(columns),
        _check_unique_email if settle_shared_emails else _check_changed_email: table
        is core.GUESTS,
        _check_room_availability: table is core.BOOKINGS,
        _check_changed_foreign_keys: not fk_columns.isdisjoint(columns),
    }
    return [check for check in check_applies if check_applies[check]]


def _has_changed(table: Table, columns: Sequence[str]) -> str:
    mutable_columns = (name for name in columns if name in core.BUSINESS_COLUMNS[table])
    return (
        " OR ".join(
            f"{name} IS DISTINCT FROM before.{name}" for name in mutable_columns
        )
        or "false"
    )


def _reject_duplicate_keys(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    key: Column,
    key_changed: Column,
    key_name: str,
) -> DataFrame:
    flagged_df = screening.flag_duplicate_keys(
        rows, warehouse.read(table), key, table.id_column
    )
    reason = when(col("_is_shared") & key_changed, f"another row has this {key_name}")
    return screening.reject(flagged_df, "duplicate_key", reason)


def _check_changed_business_key(
    warehouse: Warehouse, table: Table, rows: DataFrame
) -> DataFrame:
    key = table.business_key
    key_changed = expr(_has_changed(table, key))
    return _reject_duplicate_keys(
        warehouse, table, rows, struct(*key), key_changed, key[-1]
    )


def _check_changed_email(
    warehouse: Warehouse, table: Table, rows: DataFrame
) -> DataFrame:
    key = ascii_lower("email")
    key_changed = ~key.eqNullSafe(ascii_lower("before.email"))
    return _reject_duplicate_keys(warehouse, table, rows, key, key_changed, "email")


def _check_unique_email(
    warehouse: Warehouse, table: Table, rows: DataFrame
) -> DataFrame:
    return screening.refuse_shared_emails(rows, warehouse.read(table))


def _check_room_availability(
    warehouse: Warehouse, table: Table, rows: DataFrame
) -> DataFrame:
    overlaps_itself = (
        expr(
            "before.room_id = room_id AND before.check_out_date > before.check_in_date"
        )
        & ~col("before.booking_status").isin(*RELEASED_STATUSES)
        & stays_overlap(col("before"), struct("check_in_date", "check_out_date"))
    )
    return screening.refuse_overlaps(rows, warehouse.read(table), overlaps_itself)


def _check_changed_foreign_keys(
    warehouse: Warehouse, table: Table, rows: DataFrame
) -> DataFrame:
    orphan_conditions = {
        f"no parent for {fk.column}": (
            f"{is_orphan(fk)} AND ({_has_changed(table, foreign_key_columns(fk))})"
        )
        for fk in table.foreign_keys
    }
    flagged_df = lookup_parents(warehouse, rows, table.foreign_keys)
    return screening.reject(
        flagged_df, "missing_parent", describe_violations(orphan_conditions)
    )
