"""Load two deliveries with a batch of updates between them, refreshing reports after each stage."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from stayspark.loads.updates import apply_updates
from stayspark.model import core, raw
from stayspark.model.analytics import DAILY_PERFORMANCE
from stayspark.model.audit import STAGE_METRICS
from stayspark.operators.joins import union_all
from stayspark.plans.full_run import load_delivery, refresh_reports
from stayspark.quality.checks import QUALITY_REPORT
from stayspark.reports.occupancy import portfolio_kpis
from stayspark.sources.files import read_table
from stayspark.sources.warehouse import Append, JobStep, Warehouse

_UPDATED_TABLES = (core.HOTELS, core.ROOM_TYPES, core.ROOMS, core.GUESTS, core.BOOKINGS)
_CHECKS = {
    "completed_booking_payment_reconciliation": "unreconciled",
    "cancelled_booking_refund_exists": "unrefunded",
    "active_room_stay_overlap": "overlapping_pairs",
}


def report_across_deliveries(
    warehouse: Warehouse, data_dir: str, cut_off: datetime
) -> DataFrame:
    """Record headline metrics after each of four stages, resuming after the last recorded stage.

    The stages attach the stored tables, load the rows that landed before ``cut_off``, apply all
    updates except payment updates, and load the rows that landed at or after ``cut_off``.
    """
    spark = warehouse.spark

    def load_batch(condition: Column, run_prefix: str) -> None:
        landing_dfs = {
            table: read_table(spark, data_dir, table).filter(condition)
            for table in raw.LANDING_TABLES
        }
        load_delivery(warehouse, landing_dfs, f"{run_prefix} {cut_off.isoformat()}")

    updates = read_table(spark, data_dir, raw.ROW_UPDATES)
    is_before_cutoff = col("landed_at") < lit(cut_off)
    stages = (
        lambda: warehouse.attach(data_dir, *core.TABLES),
        lambda: load_batch(is_before_cutoff, "before"),
        lambda: apply_updates(warehouse, updates, *_UPDATED_TABLES),
        lambda: load_batch(~is_before_cutoff, "from"),
    )
    for stage_index, run_stage in enumerate(stages):
        step = JobStep(STAGE_METRICS.name, stage_index)
        if not warehouse.is_done(step):
            run_stage()
            refresh_reports(warehouse)
            metrics = get_headline_metrics(warehouse).withColumn(
                "stage", lit(stage_index)
            )
            warehouse.commit(Append(STAGE_METRICS, metrics), step=step)
    return warehouse.read(STAGE_METRICS)


def get_headline_metrics(warehouse: Warehouse) -> DataFrame:
    """Return one row of metrics from the published snapshot, daily model and quality report."""
    failure_counts = (
        when(col("test_name") == check, col("failed_rows")).alias(name)
        for check, name in _CHECKS.items()
    )
    metric_dfs = [
        warehouse.read("analytics.executive_snapshot"),
        portfolio_kpis(warehouse.read(DAILY_PERFORMANCE)),
        warehouse.read(QUALITY_REPORT).select(*failure_counts),
    ]
    return union_all(metric_dfs).agg(
        *(F.max(name).alias(name) for name in STAGE_METRICS.columns[1:])
    )
