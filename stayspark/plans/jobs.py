"""Job entry points that run the multi-layer pipelines on a data directory.

Jobs that write take a warehouse ``root``; if it is omitted, they create a new warehouse.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stayspark.model import core
from stayspark.model.analytics import DAILY_SOURCES
from stayspark.model.raw import ROW_UPDATES
from stayspark.operators.joins import union_all
from stayspark.plans import deliveries, full_run, migration, publish, restatement, views
from stayspark.sources.files import read_table
from stayspark.sources.inputs import Places, read_input
from stayspark.sources.warehouse import Warehouse

SECOND_DELIVERY_CUTOFF = datetime(2026, 2, 15, tzinfo=UTC)


def run_warehouse_end_to_end(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load all landing data, then publish the daily model, the checks and the five main reports.

    A run is identified by ``run_id``, which defaults to a digest of its landing files. An
    interrupted run resumes where it stopped.
    """
    run_id = run_id or full_run.compute_delivery_id(spark, data_dir)
    return full_run.run_warehouse(Warehouse(spark, root), data_dir, run_id)


def publish_layered_tables(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the stored tables as the core layer, then read them back and profile every column."""
    warehouse = Warehouse(spark, root)
    warehouse.commit(*publish.build_copy_changes(warehouse, data_dir, *core.TABLES))
    return union_all(
        publish.column_profile(warehouse.read(t), t.name) for t in core.TABLES
    )


def migrate_validated_core(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build a core layer from only the stored rows that satisfy every constraint."""
    return migration.migrate(Warehouse(spark, root), data_dir)


def weekday_performance_from_views(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Register the SQL views and query each hotel's performance by day of week."""
    views.register_views(spark, partial(read_input, spark, data_dir))
    return views.weekday_performance(spark)


def incremental_daily_performance(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Propagate booking updates to the published daily model and return the days that changed."""
    warehouse = Warehouse(spark, root).attach(data_dir, *DAILY_SOURCES)
    return restatement.correct_bookings(
        warehouse, read_table(spark, data_dir, ROW_UPDATES)
    )


def report_across_deliveries(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cut_off: datetime = SECOND_DELIVERY_CUTOFF,
) -> DataFrame:
    """Load two deliveries with updates between them, and return the headline metrics per stage."""
    return deliveries.report_across_deliveries(
        Warehouse(spark, root), data_dir, cut_off
    )
