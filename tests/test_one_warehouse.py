"""Test that jobs run in sequence on one warehouse produce the same results as a full recompute."""

import pytest

from stayspark.definitions import load_sql_definition
from stayspark.history import jobs as history
from stayspark.loads import jobs as loads
from stayspark.model import core, raw
from stayspark.model.analytics import DAILY_PERFORMANCE
from stayspark.model.audit import LOAD_RECORDS, STATUS_HISTORY
from stayspark.plans import deliveries
from stayspark.plans import jobs as plans
from stayspark.quality import jobs as quality
from stayspark.quality.warehouse_audit import VIOLATIONS_TABLE
from stayspark.reports import jobs as reports
from stayspark.sources.inputs import read_input
from stayspark.sources.warehouse import Append, Warehouse
from stayspark.streaming import jobs as streams
from tests.comparison import assert_matches_definition, connect, sample_data_dir
from tests.rows import at, collect_as_dict, make_table_df, lines, write_data_dir


def export_core_tables(spark, root: str, data_dir: str, output_dir) -> str:
    """Export the current core tables to a Parquet directory that the SQL definitions can query."""
    for table in core.TABLES:
        read_input(spark, [root, data_dir], table).write.parquet(
            f"{output_dir}/{table.name}.parquet"
        )
    return str(output_dir)


def test_reports_reflect_loads_and_updates(spark, root, tmp_path):
    data_dir = sample_data_dir("sf0.001")
    reports.daily_property_performance(spark, data_dir, root)
    loads.load_bookings(spark, data_dir, root)
    loads.apply_booking_updates(spark, data_dir, root)
    assert plans.incremental_daily_performance(spark, data_dir, root).count() > 0
    assert plans.incremental_daily_performance(spark, data_dir, root).count() == 0

    snapshot_dir = export_core_tables(spark, root, data_dir, tmp_path / "current")
    results = {
        "daily_property_performance": Warehouse(spark, root).read(DAILY_PERFORMANCE),
        "kpi_rollup": reports.kpi_rollup(spark, data_dir, root),
        "quality_report": quality.quality_report(spark, data_dir, root),
        "portfolio_kpis": reports.portfolio_kpis(spark, root),
        "executive_snapshot": reports.executive_snapshot(spark, [root, data_dir]),
    }
    for name, result in results.items():
        assert_matches_definition(result, name, snapshot_dir)


def test_rerun_on_same_directory_loads_only_new_rows(spark, root, tmp_path):
    first_guest = {"guest_reference": "GST-FIRST"}
    for raw_guests in ([first_guest], [first_guest, {"guest_reference": "GST-LATER"}]):
        data_dir = write_data_dir(tmp_path / "data", {raw.GUESTS: raw_guests})
        plans.run_warehouse_end_to_end(spark, data_dir, root)
    warehouse = Warehouse(spark, root)
    assert warehouse.read(core.GUESTS).count() == 2
    load_records = warehouse.read(LOAD_RECORDS).filter("source_table = 'raw_guests'")
    assert lines(load_records.select("total_rows", "inserted_rows")) == ["1, 1", "1, 1"]


def test_metrics_at_each_stage_match_full_recompute(spark, root, tmp_path, monkeypatch):
    data_dir = sample_data_dir("sf0.001")
    original_refresh = deliveries.refresh_reports
    snapshots = []

    def refresh_or_interrupt(warehouse):
        snapshots.append(
            export_core_tables(spark, root, data_dir, tmp_path / str(len(snapshots)))
        )
        if len(snapshots) == 3:
            raise InterruptedError
        original_refresh(warehouse)

    monkeypatch.setattr(deliveries, "refresh_reports", refresh_or_interrupt)
    with pytest.raises(InterruptedError):
        plans.report_across_deliveries(spark, data_dir, root)
    stages = sorted(plans.report_across_deliveries(spark, data_dir, root).collect())
    del snapshots[2]
    assert (
        stages[0].total_bookings < stages[1].total_bookings < stages[3].total_bookings
    )
    for stage, snapshot in zip(stages, snapshots, strict=True):
        reference_sql = f"""
            SELECT {", ".join(stage.__fields__[1:8])}, completed_booking_payment_reconciliation,
                   cancelled_booking_refund_exists, active_room_stay_overlap
            FROM ({load_sql_definition("executive_snapshot")}), ({load_sql_definition("portfolio_kpis")}),
                 (PIVOT ({load_sql_definition("quality_report")}) ON test_name USING max(failed_rows))"""
        assert [stage[1:]] == connect(snapshot).execute(reference_sql).fetchall()
    # An update corrects a misspelt stored status, so the history keeps it as previous_status.
    failed_checks = quality.audit_warehouse(spark, data_dir, root).filter(
        "failed_rows > 0"
    )
    assert collect_as_dict(failed_checks, "check_name", "failed_rows") == {
        "status_history_values": 1
    }


def test_stream_resumes_from_rebuilt_history(spark, root, tmp_path):
    statuses = ["pending", "confirmed", "confirmed", "confirmed", "cancelled"]
    log = [
        {
            "booking_status": status,
            "changed_at": at(hours=hour),
            "received_at": at(hours=hour),
        }
        for hour, status in enumerate(statuses)
    ]
    history.status_history(
        spark, write_data_dir(tmp_path / "old", {raw.STATUS_LOG: log[:3]}), root
    )
    full_log_dir = write_data_dir(tmp_path / "new", {raw.STATUS_LOG: log})
    history_df = streams.stream_status_history(spark, full_log_dir, root)
    previous_statuses = collect_as_dict(history_df, "change_seq", "previous_status")
    assert previous_statuses == {1: None, 2: "pending", 5: "confirmed"}


def test_audit_reports_violations_from_unvalidated_writes(spark, warehouse, tmp_path):
    data_dir = write_data_dir(
        tmp_path / "data", {core.BOOKINGS: [{}], raw.STATUS_LOG: [{}]}
    )
    history.status_history(spark, data_dir, warehouse.root)
    quality.audit_warehouse(spark, data_dir, warehouse.root, must_pass=True)

    warehouse = Warehouse(spark, warehouse.root)
    invalid_history = (
        warehouse.read(STATUS_HISTORY).replace("B1", "B9").fillna("checked_out")
    )
    invalid_guests = make_table_df(spark, core.GUESTS, [{"last_name": None}])
    warehouse.commit(
        Append(STATUS_HISTORY, invalid_history), Append(core.GUESTS, invalid_guests)
    )
    with pytest.raises(quality.ChecksFailed):
        quality.audit_warehouse(spark, data_dir, warehouse.root, must_pass=True)
    violations = (
        Warehouse(spark, warehouse.root)
        .read(VIOLATIONS_TABLE)
        .groupBy("check_name")
        .count()
    )
    assert collect_as_dict(violations, "check_name", "count") == {
        "primary_key": 2,
        "booking_exists": 1,
        "status_history_change": 1,
        "required:last_name": 1,
    }
