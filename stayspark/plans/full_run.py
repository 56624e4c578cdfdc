"""End-to-end warehouse pipeline: ingest, load, validate and report."""

from collections.abc import Mapping
from dataclasses import replace
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from stayspark.loads.bookings import load_bookings
from stayspark.loads.guests import load_guests
from stayspark.loads.master_data import load_master_data
from stayspark.loads.payments import load_payments
from stayspark.model import core, raw
from stayspark.model.analytics import DAILY_PERFORMANCE, DATE_DIMENSION
from stayspark.model.calendar import REPORTING_CALENDAR, Calendar
from stayspark.model.table import Table
from stayspark.plans.publish import control_totals, build_copy_changes
from stayspark.quality import checks
from stayspark.reports import cash, demand, grids, occupancy
from stayspark.reports.calendar import date_dimension
from stayspark.reports.daily_model import rebuild_daily_model
from stayspark.reports.guests import guest_lifetime_metrics, guest_segments
from stayspark.sources.files import empty_table, read_table, table_path
from stayspark.sources.folder import HadoopDirectory
from stayspark.sources.warehouse import Append, Replace, JobStep, Warehouse

# Tables in the run summary, mapped to the column summed as a control total (None: row count only).
CONTROL_TOTAL_COLUMNS = {
    **{table.full_name: None for table in core.TABLES},
    core.BOOKINGS.full_name: "agreed_nightly_rate",
    core.PAYMENTS.full_name: "amount",
    DATE_DIMENSION.full_name: None,
    DAILY_PERFORMANCE.full_name: "gross_room_revenue",
    "analytics.monthly_revenue_occupancy": None,
    "analytics.cancellation_by_lead_time": None,
    "analytics.guest_segments": None,
    "analytics.room_type_channel_performance": None,
    "analytics.executive_snapshot": "gross_room_revenue",
    checks.QUALITY_REPORT: "failed_rows",
}

# Parent tables are loaded before their child tables.
_LOADERS = {
    raw.CATALOG: load_master_data,
    raw.GUESTS: load_guests,
    raw.BOOKINGS: load_bookings,
    raw.PAYMENTS: load_payments,
}
# The rows of each landing table that have been ingested but not yet loaded.
_PENDING_TABLES = {
    table: replace(table, name=f"waiting_{table.name}") for table in _LOADERS
}


def compute_delivery_id(spark: SparkSession, data_dir: str) -> str:
    """Return a fingerprint of a directory's landing files that changes when any of them does."""
    fingerprints = (
        HadoopDirectory(spark, table_path(data_dir, table)).fingerprint()
        for table in _LOADERS
    )
    return sha256(" ".join(fingerprints).encode()).hexdigest()[:16]


def run_warehouse(
    warehouse: Warehouse,
    data_dir: str,
    run_id: str,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Run all stages on a data directory and return the totals for ``CONTROL_TOTAL_COLUMNS``.

    Each stage is one commit. Rerunning with the same ``run_id`` resumes after the last completed
    stage, while a new ID ingests any new landing rows.
    """
    if missing_tables := [table for table in core.TABLES if not warehouse.has(table)]:
        warehouse.commit(*build_copy_changes(warehouse, data_dir, *missing_tables))
    landing_dfs = {
        table: read_table(warehouse.spark, data_dir, table) for table in _LOADERS
    }
    load_delivery(warehouse, landing_dfs, run_id)
    refresh_reports(warehouse, calendar)
    return control_totals(warehouse, CONTROL_TOTAL_COLUMNS)


def load_delivery(
    warehouse: Warehouse, landing_dfs: Mapping[Table, DataFrame], run_id: str
) -> None:
    """Append new landing rows to the raw layer and load them from there, once per ``run_id``.

    A resumed run therefore sees the same rows it started with, and rows left pending by an
    interrupted run are loaded by the next one.
    """
    ingest_step, *load_steps, cleanup_step = (
        JobStep(f"run {run_id}", index) for index in range(len(_LOADERS) + 2)
    )
    if not warehouse.is_done(ingest_step):
        new_rows = {
            table: warehouse.unseen(table, df) for table, df in landing_dfs.items()
        }
        appends = (
            Append(target, new_rows[table])
            for table in new_rows
            for target in (table, _PENDING_TABLES[table])
        )
        warehouse.commit(*appends, step=ingest_step)
    for step, (table, load) in zip(load_steps, _LOADERS.items()):
        if not warehouse.is_done(step):
            load(warehouse, warehouse.read(_PENDING_TABLES[table]), step)
    truncations = (
        Replace(table, empty_table(warehouse.spark, table))
        for table in _PENDING_TABLES.values()
    )
    warehouse.commit(*truncations, step=cleanup_step)


def refresh_reports(
    warehouse: Warehouse, calendar: Calendar = REPORTING_CALENDAR
) -> None:
    """Publish the date dimension, daily model, checks and five reports, unless up to date."""
    if warehouse.is_current(checks.QUALITY_REPORT, *core.TABLES):
        return
    hotels, room_types, rooms, guests, bookings, payments = map(
        warehouse.read, core.TABLES
    )
    monthly_grid = grids.build_hotel_month_grid(bookings, rooms, hotels, calendar)
    reports = {
        DATE_DIMENSION: date_dimension(warehouse.spark, calendar),
        "analytics.monthly_revenue_occupancy": occupancy.monthly_revenue_occupancy(
            monthly_grid
        ),
        "analytics.cancellation_by_lead_time": demand.cancellation_by_lead_time(
            bookings
        ),
        "analytics.guest_segments": guest_segments(
            guest_lifetime_metrics(guests, bookings)
        ),
        "analytics.room_type_channel_performance": demand.room_type_channel_performance(
            bookings, hotels, rooms, room_types
        ),
        "analytics.executive_snapshot": cash.executive_snapshot(bookings, payments),
        checks.QUALITY_REPORT: checks.quality_report(bookings, payments),
    }
    overwrites = (
        Replace(table, df, follows=core.TABLES) for table, df in reports.items()
    )
    warehouse.commit(rebuild_daily_model(warehouse, calendar), *overwrites)
