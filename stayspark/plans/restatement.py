"""Incrementally update the published daily model with booking corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stayspark.functions.bookings import is_completed
from stayspark.loads import updates
from stayspark.model.analytics import DAILY_PERFORMANCE, DAILY_SOURCES
from stayspark.model.calendar import REPORTING_CALENDAR, Calendar
from stayspark.model.core import BOOKINGS, BUSINESS_COLUMNS
from stayspark.model.table import DAILY_MONEY
from stayspark.operators import nights
from stayspark.reports import grids
from stayspark.reports.daily_model import rebuild_daily_model
from stayspark.shared_folder import checkpoint, stage
from stayspark.sources.warehouse import Merge, Warehouse

_DAILY_GRAIN = ["property_id", "date_day"]


def compute_sales_deltas(updated_bookings: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute occupancy and revenue deltas per hotel and day: new values minus old values."""
    after = updated_bookings.selectExpr(*BUSINESS_COLUMNS[BOOKINGS], "1 AS sign")
    before = updated_bookings.selectExpr("before.*", "-1 AS sign")
    stays = nights.within(after.unionByName(before).filter(is_completed()), calendar)
    return (
        grids.nightly_totals(stays, col("sign"))
        .toDF(*_DAILY_GRAIN, "occupied_shift", "revenue_shift")
        .filter("occupied_shift <> 0 OR revenue_shift <> 0")
    )


def correct_bookings(
    warehouse: Warehouse,
    row_updates: DataFrame,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Apply booking updates and restate the affected hotel days in one commit.

    The warehouse tracks which source versions the daily model was built from. If other jobs have
    changed the sources since, the model is rebuilt first. Returns the days whose metrics differ
    from those previously published, with the before and after values.
    """
    if not warehouse.has(DAILY_PERFORMANCE):
        warehouse.commit(rebuild_daily_model(warehouse, calendar))
    published_df = warehouse.read(DAILY_PERFORMANCE)
    was_current = warehouse.is_current(DAILY_PERFORMANCE, *DAILY_SOURCES)
    if not was_current:
        warehouse.commit(rebuild_daily_model(warehouse, calendar))

    pending_updates = checkpoint(
        updates.get_pending_updates(warehouse, row_updates, BOOKINGS)
    )
    outcomes = updates.screen_updates(warehouse, pending_updates, BOOKINGS)
    deltas = stage(compute_sales_deltas(updates.filter_accepted(outcomes), calendar))
    updated_metrics = {
        "occupied_room_nights": expr("occupied_room_nights + occupied_shift"),
        "gross_room_revenue": expr("gross_room_revenue + revenue_shift").cast(
            DAILY_MONEY
        ),
    }
    daily_df = warehouse.read_for(DAILY_PERFORMANCE, deltas)
    restated_df = (
        daily_df.join(deltas, _DAILY_GRAIN)
        .withColumns(updated_metrics)
        .withColumns(grids.rates())
    )
    warehouse.commit(
        Merge(DAILY_PERFORMANCE, restated_df, follows=DAILY_SOURCES),
        *updates.build_update_changes(warehouse, pending_updates, {BOOKINGS: outcomes}),
    )
    return _diff_daily_metrics(
        published_df, restated_df if was_current else warehouse.read(DAILY_PERFORMANCE)
    )


def _diff_daily_metrics(before: DataFrame, after: DataFrame) -> DataFrame:
    def select_metrics(daily_df: DataFrame, suffix: str) -> DataFrame:
        return daily_df.select(*_DAILY_GRAIN, *grids.SALES_MEASURES).toDF(
            *_DAILY_GRAIN, f"occupied_{suffix}", f"revenue_{suffix}"
        )

    return (
        select_metrics(after, "after")
        .join(select_metrics(before, "before"), _DAILY_GRAIN, "left")
        .fillna(0)
        .filter("occupied_before <> occupied_after OR revenue_before <> revenue_after")
        .select(
            *_DAILY_GRAIN,
            "occupied_before",
            "occupied_after",
            "revenue_before",
            "revenue_after",
        )
    )
