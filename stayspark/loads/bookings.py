"""Load bookings incrementally or as a full refresh."""

from dataclasses import replace

from pyspark.sql import DataFrame

from stayspark.derived import ledger
from stayspark.history.changes import build_initial_entries
from stayspark.loads.keys import unresolved_booking_keys, lookup_booking_foreign_keys
from stayspark.loads.landing import validation_errors, read_feed
from stayspark.loads.records import build_audit_changes, build_insert_rows
from stayspark.model.audit import STATUS_HISTORY
from stayspark.model.core import BOOKINGS, GUESTS, HOTELS, PAYMENTS, ROOMS
from stayspark.model.raw import BOOKING_FEED
from stayspark.model.vocabulary import BOOKING_PREFIX
from stayspark.operators import screening
from stayspark.shared_folder import stage
from stayspark.sources.files import empty_table
from stayspark.sources.warehouse import Append, TableChange, Replace, JobStep, Warehouse

PARENT_TABLES = (HOTELS, ROOMS, GUESTS)


def validate_rows(
    warehouse: Warehouse, landing: DataFrame, stored: DataFrame
) -> DataFrame:
    """Mark landing bookings as ``unresolved``, ``invalid`` or, if already ``stored``, ``skipped``.

    The caller is responsible for resolving overlapping room bookings.
    """
    typed = read_feed(landing, BOOKING_FEED)
    rows = screening.init_outcomes(
        lookup_booking_foreign_keys(typed, *map(warehouse.read, PARENT_TABLES))
    )
    rows = screening.reject(rows, "unresolved", unresolved_booking_keys())
    rows = stage(screening.reject(rows, "invalid", validation_errors(BOOKING_FEED)))
    return stage(screening.skip_known(rows, stored, BOOKINGS))


def build_insert_changes(
    warehouse: Warehouse, landing: DataFrame, outcomes: DataFrame
) -> list[TableChange]:
    """Build the changes that append accepted bookings, their initial history and audit records."""
    bookings = build_insert_rows(outcomes, BOOKINGS)
    return [
        Append(BOOKINGS, bookings),
        warehouse.append_unseen(STATUS_HISTORY, build_initial_entries(bookings)),
        *build_audit_changes(warehouse, BOOKING_FEED.source, landing, outcomes),
    ]


def load_bookings(
    warehouse: Warehouse, landing: DataFrame, step: JobStep | None = None
) -> DataFrame:
    """Insert valid landing bookings, quarantine rejected ones, and return every row's outcome.

    If landing bookings overlap each other, all of them are rejected.
    """
    outcomes = _validate_bookings(warehouse, landing, warehouse.read(BOOKINGS))
    warehouse.commit(*build_insert_changes(warehouse, landing, outcomes), step=step)
    return outcomes


def refresh_facts(
    warehouse: Warehouse,
    landing: DataFrame,
    terms: ledger.PaymentTerms = ledger.DEFAULT_PAYMENT_TERMS,
) -> None:
    """Overwrite all bookings with the valid landing rows, rebuilding status history and payments."""
    outcomes = _validate_bookings(
        warehouse, landing, empty_table(warehouse.spark, BOOKINGS)
    )
    bookings = build_insert_rows(outcomes, BOOKINGS)
    # Strip only the leading prefix, so payment references stay as unique as booking references.
    payments = ledger.build_full_ledger(
        bookings, replace(terms, strip=f"^{BOOKING_PREFIX}")
    )
    warehouse.commit(
        Replace(BOOKINGS, bookings),
        Replace(PAYMENTS, payments),
        Replace(STATUS_HISTORY, build_initial_entries(bookings)),
        *build_audit_changes(warehouse, BOOKING_FEED.source, landing, outcomes),
    )


def _validate_bookings(
    warehouse: Warehouse, landing: DataFrame, stored: DataFrame
) -> DataFrame:
    rows = validate_rows(warehouse, landing, stored)
    return screening.finalize_outcomes(screening.refuse_overlaps(rows, stored))
