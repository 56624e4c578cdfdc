"""Test that load and update jobs write the expected warehouse state and are idempotent."""

import json
from decimal import Decimal

import pytest

from stayspark.derived import jobs as derived
from stayspark.history import jobs as history
from stayspark.loads import jobs as loads
from stayspark.model import core, raw
from stayspark.model.analytics import DAILY_PERFORMANCE
from stayspark.model.audit import LOAD_RECORDS, REJECTED_ROWS, STATUS_HISTORY
from stayspark.model.core import BOOKINGS, GUESTS, HOTELS, PAYMENTS, ROOM_TYPES, ROOMS
from stayspark.plans import jobs as plans
from stayspark.quality import integrity
from stayspark.quality import jobs as quality
from stayspark.reports import grids
from stayspark.sources.warehouse import Warehouse
from tests.rows import (
    START,
    at,
    collect_as_dict,
    snapshot_tables,
    day,
    lines,
    update,
    write_data_dir,
)


def stay(reference: str, start: int, end: int, **overrides) -> dict:
    dates = {"check_in_date": day(start), "check_out_date": day(end)}
    return {"booking_reference": f"BKG-{reference}", **dates, **overrides}


def payment(
    reference: str, batch_id: int, link: str | None = None, **overrides
) -> dict:
    references = {"payment_reference": reference, "related_payment_reference": link}
    return {"batch_id": batch_id, **references, **overrides}


CANCELLED = {"booking_status": "cancelled", "cancelled_at": START}

TABLES = {
    **{table: [{}] for table in core.TABLES},
    BOOKINGS: [stay("1", 0, 2), stay("2", 0, 1, booking_id="B2", **CANCELLED)],
    raw.CATALOG: [
        {"record_kind": "room_type", "property_code": "H-2"},
        {"record_kind": "property", "property_code": "H-2", "timezone_name": ""},
        {"record_kind": "room_type", "property_code": "H-9"},
        {"record_kind": None},
    ],
    raw.GUESTS: [
        {"guest_reference": "GST-2"},
        {"guest_reference": "GST-3", "email": "nobody"},
    ],
    raw.BOOKINGS: [
        stay("3", 2, 4),
        stay("BKG-3", 2, 3, **CANCELLED),
        stay("4", 1, 2),
        stay("5", 8, 9, guest_reference="GST-2"),
    ],
    raw.PAYMENTS: [
        payment("PAY-A", 1, link="PAY-B"),
        payment("PAY-B", 1, link="PAY-1"),
        payment("PAY-C", 2),
        payment("PAY-D", 2, amount="1,50"),
        payment("PAY-E", 3, link="PAY-D"),
    ],
    raw.STATUS_LOG: [{"booking_status": "pending"}, {"booking_status": None}, {}],
    raw.ROW_UPDATES: [
        update(BOOKINGS, "B1", hour=2, check_in_date=day(1), check_out_date=day(3)),
        update(BOOKINGS, "B1", hour=1, check_in_date="never"),
        update(BOOKINGS, "B2", hour=3, booking_status="no_show"),
        update(BOOKINGS, "B9"),
        update(GUESTS, "G1", email="nobody"),
        update(ROOMS, "R1", hour=4, is_active=True),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("loads"), TABLES)


@pytest.fixture
def run_twice(spark, data_dir, root):
    """Run a job twice, assert idempotency (ignoring load records), and return the warehouse."""

    def run(job) -> Warehouse:
        job(spark, data_dir, root)
        after_first_run = Warehouse(spark, root)
        job(spark, data_dir, root)
        assert snapshot_tables(Warehouse(spark, root)) == snapshot_tables(
            after_first_run
        )
        return after_first_run

    return run


def read_rejection_reasons(warehouse: Warehouse) -> dict:
    return collect_as_dict(warehouse.read(REJECTED_ROWS), "row_key", "reason")


def read_related_payment_references(warehouse: Warehouse) -> dict:
    """Map each payment reference to its related payment's reference, or None if it has none."""
    payments = warehouse.read(PAYMENTS)
    references = collect_as_dict(payments, "payment_id", "payment_reference") | {
        None: None
    }
    related_ids = collect_as_dict(payments, "payment_reference", "related_payment_id")
    return {
        reference: references[related_id]
        for reference, related_id in related_ids.items()
    }


def test_master_data_load_preserves_referential_integrity(run_twice):
    warehouse = run_twice(loads.load_master_data)
    tables = {table: warehouse.read(table) for table in (HOTELS, ROOM_TYPES, ROOMS)}
    assert [df.count() for df in tables.values()] == [2, 2, 24]
    assert integrity.find_foreign_key_violations(tables).isEmpty()
    assert (
        collect_as_dict(tables[HOTELS], "property_code", "timezone_name")["H-2"]
        == "Europe/Amsterdam"
    )
    assert read_rejection_reasons(warehouse) == {
        "3": "no single match for property_code",
        "4": "unknown record_kind",
    }


def test_invalid_guests_are_quarantined_unchanged_and_load_is_recorded(run_twice):
    warehouse = run_twice(loads.load_guests)
    assert set(
        collect_as_dict(warehouse.read(GUESTS), "guest_reference", "guest_id")
    ) == {"GST-1", "GST-2"}
    (rejected_row,) = warehouse.read(REJECTED_ROWS).collect()
    assert rejected_row.reason == "breaks guest_email_format"
    assert (
        json.loads(rejected_row.sent_row).items()
        >= {"email": "nobody", "phone_number": None}.items()
    )
    load_records = warehouse.read(LOAD_RECORDS).drop("load_id", "batch_id", "loaded_at")
    assert lines(load_records) == [
        "raw_guests, committed, 2, 1, 1, 0, breaks guest_email_format"
    ]


def test_each_loaded_booking_gets_initial_history_entry(run_twice):
    warehouse = run_twice(loads.load_bookings)
    history_df = warehouse.read(STATUS_HISTORY).join(
        warehouse.read(BOOKINGS), "booking_id", "left"
    )
    assert sorted(
        lines(history_df.select("booking_reference", "previous_status", "new_status"))
    ) == [
        "BKG-3, None, checked_out",
        "BKG-BKG-3, None, cancelled",
    ]
    assert read_rejection_reasons(warehouse) == {
        "3": "the room is wanted twice",
        "4": "no single match for guest_reference",
    }


def test_payment_load_resolves_existing_and_forward_references(run_twice):
    warehouse = run_twice(loads.load_payments)
    assert read_related_payment_references(warehouse) == {
        "PAY-1": None,
        "PAY-A": "PAY-B",
        "PAY-B": "PAY-1",
        "PAY-C": None,
    }
    assert read_rejection_reasons(warehouse) == {
        "4": "unreadable amount",
        "5": "its links lead to no single accepted row",
    }


def test_failed_batch_writes_no_payments_and_records_first_violation(run_twice):
    warehouse = run_twice(loads.append_batches_strict)
    assert read_related_payment_references(warehouse) == {
        "PAY-1": None,
        "PAY-A": "PAY-B",
        "PAY-B": "PAY-1",
    }
    assert collect_as_dict(
        warehouse.read(LOAD_RECORDS), "batch_id", "first_violation"
    ) == {
        1: None,
        2: "unreadable amount",
        3: "no single match for related_payment_reference",
    }


def test_full_refresh_replaces_facts_and_preserves_master_data(spark, data_dir, root):
    history.status_history(spark, data_dir, root)
    loads.refresh_facts(spark, data_dir, root)
    warehouse = Warehouse(spark, root)
    assert read_related_payment_references(warehouse) == {
        **{
            f"PAY-{payment_type}-{n}": None
            for payment_type in ("DEPOSIT", "BALANCE")
            for n in (3, 4)
        },
        "PAY-DEPOSIT-BKG-3": None,
        "PAY-REFUND-BKG-3": "PAY-DEPOSIT-BKG-3",
    }
    statuses = collect_as_dict(warehouse.read(BOOKINGS), "booking_id", "booking_status")
    assert (
        collect_as_dict(warehouse.read(STATUS_HISTORY), "booking_id", "new_status")
        == statuses
    )
    assert "B1" not in statuses and warehouse.read(GUESTS).count() == 1


def test_instalments_are_inserted_once(run_twice):
    payments = run_twice(derived.payment_schedule).read(PAYMENTS)
    amounts = collect_as_dict(payments, "payment_reference", "amount")
    assert amounts == {"PAY-1": 25, "PAY-DEPOSIT-1": 50, "PAY-BALANCE-1": 150}


def test_refund_is_inserted_once_and_references_its_deposit(run_twice):
    warehouse = run_twice(derived.cancellation_ledger)
    assert read_related_payment_references(warehouse) == {
        "PAY-1": None,
        "PAY-DEPOSIT-2": None,
        "PAY-REFUND-2": "PAY-DEPOSIT-2",
    }


def test_insert_if_absent_stages_full_row_once_per_new_key(run_twice):
    staged_df = run_twice(loads.insert_if_absent).read("raw.staged_guests")
    assert collect_as_dict(staged_df, "guest_reference", "email") == {
        "GST-2": None,
        "GST-3": "nobody",
    }


def test_booking_updates_write_history_only_on_status_change(run_twice):
    warehouse = run_twice(loads.apply_booking_updates)
    timestamps = collect_as_dict(warehouse.read(BOOKINGS), "booking_id", "updated_at")
    assert timestamps == {"B1": at(hours=2), "B2": at(hours=3)}
    changes = warehouse.read(STATUS_HISTORY).select(
        "booking_id", "previous_status", "new_status"
    )
    assert lines(changes) == ["B2, cancelled, no_show"]
    assert read_rejection_reasons(warehouse) == {"4": "no such row"}


def test_rejected_update_is_quarantined_and_not_applied(run_twice):
    warehouse = run_twice(loads.apply_guest_updates)
    assert collect_as_dict(warehouse.read(GUESTS), "email", "updated_at") == {
        None: START
    }
    assert read_rejection_reasons(warehouse) == {"5": "breaks guest_email_format"}


def test_noop_update_still_sets_updated_at(run_twice):
    rooms = run_twice(loads.apply_master_updates).read(ROOMS)
    assert collect_as_dict(rooms, "created_at", "updated_at") == {START: at(hours=4)}


def test_incremental_daily_performance_matches_full_recompute(run_twice):
    warehouse = run_twice(plans.incremental_daily_performance)
    published_df = warehouse.read(DAILY_PERFORMANCE)
    grid_df = grids.build_hotel_day_grid(
        *map(warehouse.read, (BOOKINGS, ROOMS, HOTELS))
    )
    assert sorted(published_df.collect()) == sorted(
        grids.daily_property_performance(grid_df).collect()
    )
    adr_by_day = collect_as_dict(
        published_df.filter("occupied_room_nights > 0"), "date_day", "adr"
    )
    assert adr_by_day == {day(1): Decimal(100), day(2): Decimal(100)}


def test_replayed_batch_does_not_duplicate_status_changes(run_twice):
    history_df = run_twice(history.capture_status_changes).read(STATUS_HISTORY)
    assert sorted(lines(history_df.select("operation"))) == ["insert"] * 4 + ["update"]


def test_history_is_rebuilt_and_invalid_log_rows_are_quarantined(run_twice):
    warehouse = run_twice(history.status_history)
    history_df = warehouse.read(STATUS_HISTORY)
    assert collect_as_dict(history_df, "source_id", "previous_status") == {
        1: None,
        3: "pending",
    }
    assert read_rejection_reasons(warehouse) == {"2": "unknown status"}


def test_quality_report_with_must_pass_raises_only_on_failed_checks(
    spark, data_dir, root, tmp_path
):
    with pytest.raises(quality.ChecksFailed):
        quality.quality_report(spark, data_dir, root, must_pass=True)
    assert Warehouse(spark, root).read("audit.quality_report").count() == 3
    reconciled_tables = {BOOKINGS: [{}], PAYMENTS: [{"amount": Decimal(100)}]}
    quality.quality_report(
        spark,
        write_data_dir(tmp_path / "paid", reconciled_tables),
        root,
        must_pass=True,
    )
