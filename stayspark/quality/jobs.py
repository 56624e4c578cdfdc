"""Data quality jobs that run against a data directory or a warehouse.

Jobs that publish results take a warehouse ``root``, whose tables take precedence over those in the
data directory. If no root is given, they create a new warehouse.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayspark.loads.keys import lookup_room_ids
from stayspark.loads.landing import read_feed
from stayspark.model import core, raw
from stayspark.model.core import BOOKINGS, GUESTS, HOTELS, PAYMENTS, ROOMS
from stayspark.model.table import Table
from stayspark.model.vocabulary import ACTIVE_STATUSES
from stayspark.operators.overlaps import ROOM_SPAN_COLUMNS
from stayspark.quality import (
    anomalies,
    checks,
    identity,
    integrity,
    lookalikes,
    payments,
    stays,
    warehouse_audit,
)
from stayspark.shared_folder import stage
from stayspark.sources.inputs import Places, read_input, read_inputs
from stayspark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_CORE_AND_LOG_TABLES = (*core.TABLES, raw.STATUS_LOG)


class ChecksFailed(RuntimeError):
    """Raised when a mandatory check has failures."""


def _read_tables(
    spark: SparkSession, data_dir: Places, *tables: Table
) -> integrity.Tables:
    return {table: read_input(spark, data_dir, table) for table in tables}


def _report_check_result(
    warehouse: Warehouse, report_table: str, all_passed: bool, must_pass: bool
) -> DataFrame:
    """Log the outcome and return the published report, or raise on failure if ``must_pass``."""
    failure_message = f"Checks failed; see {report_table} in {warehouse.root}"
    if all_passed:
        log.info("All checks of %s pass", report_table)
    elif must_pass:
        raise ChecksFailed(failure_message)
    else:
        log.warning(failure_message)
    return warehouse.read(report_table)


def check_required(spark: SparkSession, data_dir: Places) -> DataFrame:
    """List the required values missing from the landing tables."""
    return integrity.find_missing_landing_values(
        _read_tables(spark, data_dir, *raw.LANDING_TABLES)
    )


def check_rules(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish core and status log rows that violate a format, allowed-value or range rule."""
    violations = integrity.find_rule_violations(
        _read_tables(spark, [root, data_dir], *_CORE_AND_LOG_TABLES)
    )
    return Warehouse(spark, root).publish("audit.rule_violations", violations)


def check_unique(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish core rows that have a duplicate business key."""
    violations = integrity.find_duplicate_business_keys(
        _read_tables(spark, [root, data_dir], *core.TABLES)
    )
    return Warehouse(spark, root).publish("audit.key_violations", violations)


def check_references(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish core and status log rows that violate a foreign key."""
    violations = integrity.find_foreign_key_violations(
        _read_tables(spark, [root, data_dir], *_CORE_AND_LOG_TABLES)
    )
    return Warehouse(spark, root).publish("audit.reference_violations", violations)


def check_unique_email(spark: SparkSession, data_dir: Places) -> DataFrame:
    """List guests who share an email address, ignoring case."""
    return integrity.find_duplicate_emails(read_input(spark, data_dir, GUESTS))


def check_stay_exclusion(spark: SparkSession, data_dir: Places) -> DataFrame:
    """List landing bookings that overlap a stored or incoming booking for the same room."""
    landing, hotels, rooms, stored = read_inputs(
        spark, data_dir, raw.BOOKINGS, HOTELS, ROOMS, BOOKINGS
    )
    active_landing = landing.filter(col("booking_status").isin(*ACTIVE_STATUSES))
    incoming = lookup_room_ids(
        read_feed(active_landing, raw.BOOKING_FEED), hotels, rooms
    ).select("landing_id", "booking_reference", "booking_status", *ROOM_SPAN_COLUMNS)
    return stays.check_stay_exclusion(stored, stage(incoming.dropna())).select(
        "landing_id", "room_id", "stored_conflicts", "incoming_conflicts"
    )


def payment_reconciliation(spark: SparkSession, data_dir: Places) -> DataFrame:
    """List completed stays whose captured amount differs from their revenue."""
    return checks.payment_reconciliation(
        *read_inputs(spark, data_dir, BOOKINGS, PAYMENTS)
    )


def missing_refunds(spark: SparkSession, data_dir: Places) -> DataFrame:
    """List cancelled bookings that have no completed refund."""
    return checks.missing_refunds(*read_inputs(spark, data_dir, BOOKINGS, PAYMENTS))


def overlapping_stays(spark: SparkSession, data_dir: Places) -> DataFrame:
    """List pairs of overlapping bookings for the same room."""
    return checks.overlapping_stays(read_input(spark, data_dir, BOOKINGS))


def quality_report(
    spark: SparkSession, data_dir: str, root: str | None = None, must_pass: bool = False
) -> DataFrame:
    """Publish failure counts for the reconciliation, refund and overlap checks.

    If any check fails, log a warning, or raise ``ChecksFailed`` when ``must_pass`` is set.
    """
    warehouse = Warehouse(spark, root)
    tables = read_inputs(spark, [root, data_dir], BOOKINGS, PAYMENTS)
    all_passed = checks.run_checks(warehouse, *tables)
    return _report_check_result(warehouse, checks.QUALITY_REPORT, all_passed, must_pass)


def audit_warehouse(
    spark: SparkSession, data_dir: str, root: str | None = None, must_pass: bool = False
) -> DataFrame:
    """Validate keys and required values in the core tables, and the status history rules.

    If any check fails, log a warning, or raise ``ChecksFailed`` when ``must_pass`` is set.
    """
    warehouse = Warehouse(spark, root).attach(data_dir, *core.TABLES)
    all_passed = warehouse_audit.audit_warehouse(warehouse)
    return _report_check_result(
        warehouse, warehouse_audit.SUMMARY_TABLE, all_passed, must_pass
    )


def quality_hotspots(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Count reconciliation, refund and overlap failures by hotel and channel."""
    return checks.quality_hotspots(*read_inputs(spark, data_dir, BOOKINGS, PAYMENTS))


def refund_link_audit(spark: SparkSession, data_dir: Places) -> DataFrame:
    """List refunds that have no matching charge or exceed the charged amount."""
    return payments.refund_link_audit(read_input(spark, data_dir, PAYMENTS))


def duplicate_charges(spark: SparkSession, data_dir: Places) -> DataFrame:
    """List charges that duplicate an earlier charge within ten minutes."""
    return payments.duplicate_charges(read_input(spark, data_dir, PAYMENTS))


def payment_chain_roots(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Resolve each retry and refund to its root payment, flagging dangling and cyclic chains."""
    return payments.payment_chain_roots(read_input(spark, data_dir, PAYMENTS))


def first_come_stay_admission(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Resolve double bookings on a first-come, first-served basis."""
    return stays.first_come_stay_admission(read_input(spark, data_dir, BOOKINGS))


def duplicate_guest_clusters(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Cluster profiles that share contact details and aggregate stays and revenue per cluster."""
    return identity.duplicate_guest_clusters(
        *read_inputs(spark, data_dir, GUESTS, BOOKINGS)
    )


def fuzzy_guest_matching(spark: SparkSession, data_dir: Places) -> DataFrame:
    """List merge candidates: profiles whose names differ by at most one typo."""
    return lookalikes.fuzzy_guest_matching(read_input(spark, data_dir, GUESTS))


def payment_anomaly_scores(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Rank bookings for review, with the most anomalous payment patterns first."""
    return anomalies.payment_anomaly_scores(
        *read_inputs(spark, data_dir, PAYMENTS, BOOKINGS)
    )
