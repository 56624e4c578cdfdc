"""Insert any DataFrame into a table, enforcing database-style constraints."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    sha2,
    struct,
    when,
)

from stayspark.history.changes import build_initial_entries
from stayspark.loads.parents import is_orphan, lookup_parents
from stayspark.model import core
from stayspark.model.audit import STATUS_HISTORY
from stayspark.model.table import ForeignKey, Table
from stayspark.operators import constraints, screening
from stayspark.operators.conform import apply_defaults, assign_keys
from stayspark.operators.joins import union_all
from stayspark.operators.overlaps import ROOM_SPAN_COLUMNS
from stayspark.shared_folder import stage
from stayspark.sources.quarantine import as_json, build_quarantine_append
from stayspark.sources.warehouse import Append, Warehouse

# The rejection bitmap uses one bit per row, so this many rows need about 2**20 64-bit words.
MAX_BITMAP_BROADCAST_ROWS = 2**26


class ConstraintViolation(ValueError):
    """Raised when a strict insert rejects a row. Nothing is written."""


def append_validated(
    warehouse: Warehouse,
    table: Table,
    batch: DataFrame,
    strict: bool = True,
    skip_known: bool = False,
    now: Column | None = None,
) -> DataFrame:
    """Insert rows into a table, and return each with its ``outcome`` and ``reason``.

    Missing columns are filled with defaults and generated ids. Then required values, rules, unique
    keys, foreign keys and double bookings are checked; if incoming rows conflict with each other,
    all of them are rejected. New bookings get their initial history row in the same commit.

    If ``strict``, any rejected row raises ``ConstraintViolation``; otherwise it is quarantined.
    With ``skip_known``, a row is skipped if its business key is stored or appeared earlier.

    The batch is staged once. Each check reads only its own key columns and returns only its
    rejections. These are joined only to the affected rows, so most of the batch is written without
    being shuffled for that join.
    """
    rows = stage(
        _cast_and_validate(batch, table, current_timestamp() if now is None else now)
    )
    broadcast_bitmap = rows.count() <= MAX_BITMAP_BROADCAST_ROWS
    pending = screening.filter_pending(rows)
    rejections = []
    for columns, check in _iter_cross_row_checks(warehouse, table, skip_known):
        check_input = pending.select("_position", *columns, "outcome", "reason")
        rejections.append(
            screening.stage_first_rejections("_position", check(check_input))
        )
        flagged = _flag_rejected_rows(rows, union_all(rejections), broadcast_bitmap)
        pending = (
            screening.filter_pending(flagged)
            .filter("NOT _is_refused")
            .drop("_is_refused")
        )
    accepted = pending.withColumn("outcome", lit(screening.INSERTED))
    excluded = _get_rejected_rows(flagged, union_all(rejections)).select(*rows.columns)
    source_columns = {
        c: f"_sent_{c}" if f"_sent_{c}" in rows.columns else c for c in batch.columns
    }
    raw_row = struct(
        *(col(source).alias(name) for name, source in source_columns.items())
    )
    _commit(
        warehouse,
        table,
        accepted,
        excluded.filter(screening.is_rejected()),
        raw_row,
        strict,
    )
    outcomes = accepted.unionByName(excluded)
    return outcomes.select(
        *(field.name for field in table.given_fields), "outcome", "reason"
    )


def _cast_and_validate(batch: DataFrame, table: Table, now: Column) -> DataFrame:
    """Cast rows, fill in defaults and keys, and mark those failing row-level checks ``invalid``.

    The original values of each cast column are kept in a column prefixed with ``_sent_``.
    """
    unknown_columns = set(batch.columns) - {field.name for field in table.given_fields}
    if unknown_columns:
        raise ValueError(f"{table.name} takes no values for {sorted(unknown_columns)}")
    cast_columns = [
        name
        for name, source_type in batch.dtypes
        if source_type != table[name].sql_type
    ]
    rows = batch.select(
        *(col(name).try_cast(table[name].dtype).alias(name) for name in batch.columns),
        *(col(name).alias(f"_sent_{name}") for name in cast_columns),
        monotonically_increasing_id().alias("_position"),
    )
    if table.id_column not in batch.columns:
        rows = assign_keys(apply_defaults(rows, table, now), table)
    cast_failures = {
        f"unreadable {c}": f"_sent_{c} IS NOT NULL AND {c} IS NULL"
        for c in cast_columns
    }
    violations = {
        **cast_failures,
        **constraints.row_violation_conditions(table, table.given_fields),
    }
    with_defaults = screening.init_outcomes(apply_defaults(rows, table, now))
    return screening.reject(
        with_defaults, "invalid", constraints.describe_violations(violations)
    )


def _iter_cross_row_checks(
    warehouse: Warehouse, table: Table, skip_known: bool
) -> Iterator[tuple[Sequence[str], Callable[[DataFrame], DataFrame]]]:
    """Yield the cross-row checks in execution order, each with its required columns."""
    stored = warehouse.read(table)
    if foreign_keys := [fk for fk in table.foreign_keys if fk.parent != table.name]:
        yield [fk.column for fk in foreign_keys], partial(
            _reject_orphans, warehouse, foreign_keys
        )
    if skip_known:
        skip_check = partial(
            screening.skip_known, stored=stored, table=table, order_by="_position"
        )
        yield table.business_key or table.primary_key, skip_check
    for key in filter(
        None, (() if skip_known else table.business_key, table.primary_key)
    ):
        yield key, partial(screening.refuse_repeated, stored=stored, key=key)

    # Table-specific checks run last, since they depend on which rows pass the earlier checks.
    if table is core.GUESTS:
        yield ["guest_id", "email"], partial(
            screening.refuse_shared_emails, stored=stored
        )
    elif table is core.BOOKINGS:
        yield ["booking_status", *ROOM_SPAN_COLUMNS], partial(
            screening.refuse_overlaps, stored=stored
        )
    elif table is core.PAYMENTS:
        yield ["payment_id", core.RELATED_PAYMENT_FK.column], partial(
            _reject_dangling_references, warehouse
        )


def _reject_orphans(
    warehouse: Warehouse, links: list[ForeignKey], rows: DataFrame
) -> DataFrame:
    reason = constraints.describe_violations(
        {f"no parent for {fk.column}": is_orphan(fk) for fk in links}
    )
    return screening.reject(
        lookup_parents(warehouse, rows, links), "unresolved", reason
    )


def _reject_dangling_references(warehouse: Warehouse, payments: DataFrame) -> DataFrame:
    fk = core.RELATED_PAYMENT_FK
    with_parents = stage(lookup_parents(warehouse, payments, [fk]))
    unresolved_reference = when(expr(is_orphan(fk)), col(fk.column))
    return screening.reject_dangling_references(
        with_parents, "payment_id", unresolved_reference
    )


def _flag_rejected_rows(
    rows: DataFrame, rejections: DataFrame, broadcast: bool
) -> DataFrame:
    """Add ``_is_refused`` by joining a bitmap with one word per 64 consecutive row positions."""
    word_index = "shiftright(_position, 6)"
    bit_mask = "shiftleft(1L, int(_position & 63))"
    bitmap = rejections.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bit_mask}) AS _marks")
    )
    bitmap = F.broadcast(bitmap) if broadcast else bitmap
    joined = rows.join(bitmap, expr(f"_word = {word_index}"), "left")
    return joined.select(
        *rows.columns, expr(f"(nvl(_marks, 0) & {bit_mask}) <> 0 AS _is_refused")
    )


def _get_rejected_rows(flagged: DataFrame, rejections: DataFrame) -> DataFrame:
    """Return the rows that are invalid or failed a cross-row check, with outcome and reason."""
    joined = flagged.filter("outcome IS NOT NULL OR _is_refused").join(
        rejections, "_position", "left"
    )
    return joined.withColumns({c: coalesce(c, f"_{c}") for c in ("outcome", "reason")})


def _commit(
    warehouse: Warehouse,
    table: Table,
    accepted: DataFrame,
    rejected: DataFrame,
    raw_row: Column,
    strict: bool,
) -> None:
    changes = [Append(table, accepted)]
    if table is core.BOOKINGS:
        changes.append(Append(STATUS_HISTORY, build_initial_entries(accepted)))
    if strict:
        count, first_reason = rejected.agg(
            F.count("*"), min_by("reason", "_position")
        ).first()
        if count:
            raise ConstraintViolation(
                f"{count} bad rows for {table.name}, first: {first_reason}"
            )
    else:
        entries = rejected.withColumn("sent_row", as_json(raw_row)).select(
            lit(table.name).alias("source_table"),
            sha2("sent_row", 256).alias("row_key"),
            "outcome",
            "reason",
            "sent_row",
        )
        changes.append(build_quarantine_append(warehouse, stage(entries.distinct())))
    warehouse.commit(*changes)
