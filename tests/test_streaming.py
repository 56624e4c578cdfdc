"""Tests for streaming queries with late data, duplicates and replayed micro-batches."""

from decimal import Decimal
from functools import partial
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from stayspark.catalog import get_jobs
from stayspark.model import core, raw
from stayspark.model.analytics import DAILY_CASH, DAILY_OCCUPANCY
from stayspark.model.audit import (
    OVERDUE_REFUNDS,
    REJECTED_ROWS,
    SETTLEMENTS,
    STATUS_HISTORY,
    UPDATE_LOG,
)
from stayspark.model.core import BOOKINGS, PAYMENTS
from stayspark.model.raw import ROW_UPDATES, STATUS_LOG
from stayspark.sources.files import table_path
from stayspark.sources.folder import HadoopDirectory
from stayspark.sources.warehouse import MAX_FOLDERS_PER_BUCKET, Warehouse
from stayspark.streaming import (
    cash,
    history,
    ingest,
    jobs,
    occupancy,
    payment_updates,
    refund_alerts,
)
from stayspark.streaming.backfill import backfill
from stayspark.streaming.cash import stream_daily_cash
from stayspark.streaming.history import stream_status_history
from stayspark.streaming.ingest import stream_validated_ingest
from stayspark.streaming.occupancy import stream_daily_occupancy
from stayspark.streaming.payment_updates import (
    stream_payment_updates,
    with_update_counts,
)
from stayspark.streaming.reconciliation import stream_payment_reconciliation
from stayspark.streaming.refund_alerts import stream_overdue_refunds
from stayspark.streaming.runtime import Streams
from tests.comparison import assert_matches_definition, sample_data_dir
from tests.odd_data import generate_edge_case_tables
from tests.rows import (
    arrow_table,
    at,
    collect_as_dict,
    day,
    make_table_df,
    lines,
    update,
    write_data_dir,
)

ONE_FILE_PER_TRIGGER = {"maxFilesPerTrigger": "1"}


class FailsAfterCommit(Warehouse):
    """Warehouse that fails after committing, before Spark checkpoints the micro-batch."""

    def commit(self, *changes, step=None):
        super().commit(*changes, step=step)
        raise InterruptedError("stopped after the commit")


def write_to_inbox(inbox: str, tables: dict) -> None:
    for table, rows in tables.items():
        batch_dir = Path(inbox, table.name, uuid4().hex)
        batch_dir.mkdir(parents=True)
        pq.write_table(arrow_table(table, rows), batch_dir / "rows.parquet")


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Write input rows, fail the query mid-batch, restart it, and return the warehouse."""
    data_dir = write_data_dir(tmp_path / "data", {table: [{}] for table in core.TABLES})
    warehouse.attach(data_dir, *core.TABLES)
    inbox = str(tmp_path / "inbox")

    def run_with_restart(start_query, tables) -> Warehouse:
        write_to_inbox(inbox, tables)
        with pytest.raises(StreamingQueryException, match="stopped after the commit"):
            start_query(
                Streams(FailsAfterCommit(spark, warehouse.root), inbox)
            ).awaitTermination()
        restarted = Warehouse(spark, warehouse.root)
        start_query(Streams(restarted, inbox)).awaitTermination()
        return restarted

    return run_with_restart


def read_quarantine_outcomes(warehouse: Warehouse) -> dict:
    return collect_as_dict(warehouse.read(REJECTED_ROWS), "row_key", "outcome")


def write(number: int, hour: float, status: str | None, booking_id: str = "B1") -> dict:
    """Build a status log row whose sequence number determines its arrival order."""
    return {
        "change_seq": number,
        "booking_id": booking_id,
        "booking_status": status,
        "changed_at": at(hours=hour),
        "received_at": at(days=100 + number),
    }


def test_history_keeps_state_across_batches_and_quarantines_stale_rows(deliver):
    first_batch = [write(1, 1, "pending"), write(2, 5, "confirmed")]
    deliver(stream_status_history, {STATUS_LOG: first_batch})
    second_batch = [write(3, 2, "cancelled"), write(4, 6, "confirmed")]
    second_batch += [write(5, 7, "unheard of"), write(6, 7, "no_show")]
    warehouse = deliver(
        stream_status_history, {STATUS_LOG: [first_batch[-1], *second_batch]}
    )

    prev_statuses = collect_as_dict(
        warehouse.read(STATUS_HISTORY), "source_id", "previous_status"
    )
    assert prev_statuses == {1: None, 2: "pending", 6: "confirmed"}
    assert read_quarantine_outcomes(warehouse) == {"3": "stale", "5": "invalid"}


def test_ingest_detects_overlaps_and_duplicate_references_across_batches(deliver):
    def make_request(
        number: int, reference: str, check_in: int, check_out: int
    ) -> dict:
        dates = {"check_in_date": day(check_in), "check_out_date": day(check_out)}
        return {"landing_id": number, "booking_reference": f"BKG-{reference}", **dates}

    first_batch = [make_request(1, "A", 1, 3), make_request(2, "B", 2, 5)]
    deliver(stream_validated_ingest, {raw.BOOKINGS: first_batch})
    second_batch = [
        make_request(3, "B", 8, 9),
        make_request(4, "C", 4, 6),
        make_request(5, "D", 2, 3),
    ]
    warehouse = deliver(stream_validated_ingest, {raw.BOOKINGS: second_batch})

    joined_df = warehouse.read(BOOKINGS).join(
        warehouse.read(STATUS_HISTORY), "booking_id", "full"
    )
    source_ids = collect_as_dict(joined_df, "booking_reference", "source_id")
    assert source_ids == {"BKG-1": None, "BKG-A": 1, "BKG-C": 4}
    assert read_quarantine_outcomes(warehouse) == {"2": "overlap", "5": "overlap"}


def test_late_payment_update_does_not_overwrite_newer_values(deliver):
    newer = {"update_id": 1, **update(PAYMENTS, "Y1", hour=9, payment_status="voided")}
    deliver(stream_payment_updates, {ROW_UPDATES: [newer]})
    late = update(
        PAYMENTS, "Y1", hour=2, payment_status="failed", processed_at=at(hours=1)
    )
    malformed = update(
        PAYMENTS, "Y1", hour=20, payment_status="failed", processed_at="noon"
    )
    second_batch = [newer, {"update_id": 2, **late}, {"update_id": 3, **malformed}]
    warehouse = deliver(stream_payment_updates, {ROW_UPDATES: second_batch})

    (payment,) = with_update_counts(warehouse).toArrow().to_pylist()
    assert (payment["payment_status"], payment["processed_at"]) == (
        "voided",
        at(hours=1),
    )
    assert payment["updated_at"] == at(hours=9)
    assert (payment["accepted_updates"], payment["rejected_updates"]) == (2, 1)
    assert read_quarantine_outcomes(warehouse) == {"3": "invalid"}


def test_daily_cash_deduplicates_by_reference_and_includes_late_rows(deliver):
    payment = {"payment_reference": "A", "processed_at": at(hours=23), "amount": "10"}
    warehouse = deliver(
        stream_daily_cash, {raw.PAYMENTS: [payment, {**payment, "amount": "77"}]}
    )
    assert lines(warehouse.read(DAILY_CASH)) == [
        "2024-01-02, EUR, 1, 10.00, 0.00, 10.00"
    ]

    refund = {
        **payment,
        "payment_reference": "B",
        "payment_status": "refunded",
        "amount": "4",
    }
    second_batch = [{**payment, "landing_id": 3}, {**refund, "landing_id": 4}]
    warehouse = deliver(stream_daily_cash, {raw.PAYMENTS: second_batch})
    assert lines(warehouse.read(DAILY_CASH)) == [
        "2024-01-02, EUR, 2, 10.00, 4.00, 6.00"
    ]


def test_occupancy_is_retracted_only_by_newer_status(deliver):
    def run_batch(*rows: dict) -> list[str]:
        return lines(
            deliver(stream_daily_occupancy, {STATUS_LOG: rows}).read(DAILY_OCCUPANCY)
        )

    expected = ["P1, 2024-01-30, 1, 100.00"]
    assert (
        run_batch(write(1, 5, "checked_out"), write(2, 5, "checked_out", "B9"))
        == expected
    )
    assert run_batch(write(3, 1, "cancelled")) == expected
    assert run_batch(write(4, 6, "checked_in")) == []


def test_settlements_include_payments_arriving_before_and_after_booking(deliver):
    def run_batch(tables: dict) -> list[str]:
        return lines(deliver(stream_payment_reconciliation, tables).read(SETTLEMENTS))

    assert run_batch({PAYMENTS: [{}]}) == []
    assert run_batch({BOOKINGS: [{}]}) == ["B1, 100.00, 1, 25.00, underpaid"]
    balance = {"payment_id": "Y2", "amount": Decimal(75)}
    assert run_batch({PAYMENTS: [balance]}) == ["B1, 100.00, 2, 100.00, settled"]


def test_alerts_are_raised_at_deadline_and_retracted_by_late_rows(deliver):
    def run_batch(tables: dict) -> set[str]:
        alerts_df = deliver(stream_overdue_refunds, tables).read(OVERDUE_REFUNDS)
        return set(collect_as_dict(alerts_df, "booking_id", "due_at"))

    def make_refund(booking_id: str, hour: float) -> dict:
        refund_fields = {"payment_type": "refund", "payment_status": "refunded"}
        return {
            "booking_id": booking_id,
            "processed_at": at(hours=hour),
            **refund_fields,
        }

    cancellations = [write(n, 0, "cancelled", f"B{n}") for n in range(1, 6)]
    assert (
        run_batch({STATUS_LOG: cancellations, PAYMENTS: [make_refund("B5", 3)]})
        == set()
    )
    assert run_batch({STATUS_LOG: [write(6, 168, None, "B9")]}) == {
        "B1",
        "B2",
        "B3",
        "B4",
    }
    reinstated = [
        write(7, 168, "confirmed", "B1"),
        write(8, 168.001, "confirmed", "B2"),
    ]
    refunds = [make_refund("B3", 168), make_refund("B4", 168.001)]
    assert run_batch({STATUS_LOG: reinstated, PAYMENTS: refunds}) == {"B2", "B4"}


def test_backfill_runs_in_multiple_batches_and_is_idempotent(spark, root):
    first_run = jobs.stream_daily_cash(
        spark, sample_data_dir("sf0.001"), root
    ).collect()
    second_run = jobs.stream_daily_cash(
        spark, sample_data_dir("sf0.001"), root
    ).collect()
    assert sorted(second_run) == sorted(first_run)
    assert Warehouse(spark, root).last_step("daily_cash") == 2


def test_backfills_from_different_directories_accumulate(spark, root, tmp_path):
    for name in ("A", "B"):
        rows = [{"payment_reference": name, "processed_at": at(hours=1)}]
        data_dir = write_data_dir(tmp_path / name, {raw.PAYMENTS: rows})
        daily_cash_df = jobs.stream_daily_cash(spark, data_dir, root)
    assert daily_cash_df.first().payments == 2


def test_concurrent_queries_share_warehouse_without_data_loss(warehouse, tmp_path):
    streams = Streams(
        warehouse, str(tmp_path / "inbox"), {"processingTime": "1 second"}
    )
    write_to_inbox(
        streams.inbox,
        {STATUS_LOG: [write(1, 0, None)], ROW_UPDATES: [update(PAYMENTS, "Y9")]},
    )
    queries = [stream_status_history(streams), stream_payment_updates(streams)]
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    outcomes = collect_as_dict(warehouse.read(REJECTED_ROWS), "source_table", "outcome")
    assert outcomes == {STATUS_LOG.name: "invalid", ROW_UPDATES.name: "unresolved"}


@pytest.mark.parametrize("name", get_jobs("streaming"))
def test_one_file_per_trigger_produces_same_result(
    spark, root, tmp_path, monkeypatch, name
):
    data_dir = write_data_dir(
        tmp_path / "data", generate_edge_case_tables(seed=2), files=2
    )
    monkeypatch.setattr(
        jobs, "Streams", partial(Streams, source_options=ONE_FILE_PER_TRIGGER)
    )

    def backfill_with_small_files(streams, data_dir, start_query, arrival):
        sizes = (
            HadoopDirectory(spark, table_path(data_dir, table)).size()
            for table in arrival
        )
        backfill(streams, data_dir, start_query, arrival, file_bytes=max(sizes) // 4)

    monkeypatch.setattr(jobs, "backfill", backfill_with_small_files)
    assert_matches_definition(
        getattr(jobs, name)(spark, data_dir, root), name, data_dir
    )
    assert len(list(Path(root).glob("streams/*/commits/[0-9]*"))) >= 6


def stay(number: int) -> dict:
    keys = {"booking_id": f"B{number}", "booking_reference": f"BKG-{number}"}
    return {
        **keys,
        "room_id": f"R{number}",
        "room_number": str(number),
        "landing_id": number,
    }


def charge(number: int) -> dict:
    keys = {"payment_id": f"Y{number}", "payment_reference": f"PAY-{number}"}
    return {**keys, "processed_at": at(days=number), "landing_id": number}


def check_out(number: int) -> dict:
    return write(number, 0, "checked_out", f"B{number}")


def void(number: int) -> dict:
    return {
        "update_id": number,
        **update(PAYMENTS, f"Y{number}", payment_status="voided"),
    }


def old_cancellation(number: int) -> dict:
    return write(number, 999 * (number == 1), "cancelled", f"B{number}")


def alerts_from_log(warehouse, log):
    events_df = log.selectExpr("*", "timestamp(NULL) AS refunded_at")
    return refund_alerts.alert_changes(warehouse, events_df)


@pytest.mark.parametrize(
    ("changes_for", "source", "row", "pruned"),
    [
        (cash.cash_changes, raw.PAYMENTS, charge, [cash.COUNTED_PAYMENTS, DAILY_CASH]),
        (history.history_changes, STATUS_LOG, check_out, [history.LATEST_WRITES]),
        (
            occupancy.occupancy_changes,
            STATUS_LOG,
            check_out,
            [occupancy.COUNTED_STAYS, BOOKINGS],
        ),
        (payment_updates.payment_changes, ROW_UPDATES, void, [PAYMENTS, UPDATE_LOG]),
        (alerts_from_log, STATUS_LOG, old_cancellation, [OVERDUE_REFUNDS]),
        (
            ingest.ingest_changes,
            raw.BOOKINGS,
            stay,
            [ingest.USED_REFERENCES, ingest.HELD_ROOMS, BOOKINGS, STATUS_HISTORY],
        ),
    ],
    ids=["cash", "history", "occupancy", "payment updates", "alerts", "ingest"],
)
def test_single_row_batch_scans_and_rewrites_at_most_one_bucket(
    spark, root, tmp_path, monkeypatch, changes_for, source, row, pruned
):
    row_ids = range(300)
    stays = list(map(stay, row_ids))
    charges = list(map(charge, row_ids))
    tables = {
        core.HOTELS: [{}],
        core.GUESTS: [{}],
        core.ROOMS: stays,
        PAYMENTS: charges,
    }
    data_dir = write_data_dir(
        tmp_path / "data", tables | {BOOKINGS: [] if row is stay else stays}
    )
    warehouse = Warehouse(spark, root).attach(data_dir, *core.TABLES)
    warehouse.commit(
        *changes_for(
            warehouse, make_table_df(spark, source, list(map(row, row_ids[1:])))
        )
    )
    Warehouse(spark, root, bucket_bytes=900).maintain(*pruned)

    warehouse, read_parquet, scanned = (
        Warehouse(spark, root),
        DataFrameReader.parquet,
        set(),
    )
    files_before = {table: set(warehouse.read(table).inputFiles()) for table in pruned}
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda self, *paths: scanned.update(paths) or read_parquet(self, *paths),
    )
    warehouse.commit(*changes_for(warehouse, make_table_df(spark, source, [row(0)])))
    for table, files in files_before.items():
        assert (
            len(files) > 1 >= sum(f"/{table.name}/" in path for path in scanned)
        ), table.name
        assert len(files - set(warehouse.read(table).inputFiles())) <= 1, table.name


def test_directory_count_stays_bounded_after_many_small_batches(warehouse, tmp_path):
    streams = Streams(
        warehouse, str(tmp_path / "in"), source_options=ONE_FILE_PER_TRIGGER
    )
    for number in range(20):
        write_to_inbox(streams.inbox, {raw.PAYMENTS: [charge(number)]})
    stream_daily_cash(streams).awaitTermination()
    assert warehouse.last_step("daily_cash") == 19
    for df in map(warehouse.read, warehouse.table_names()):
        assert df.count() == 20
        assert (
            len({Path(file).parent for file in df.inputFiles()})
            <= MAX_FOLDERS_PER_BUCKET
        )
