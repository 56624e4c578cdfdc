"""Occupancy, average daily rate (ADR) and revenue per available room (RevPAR) from the grids.

Rates are always ratios of sums. Averaging daily ratios would weight all days equally, regardless
of volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    date_format,
    desc,
    get,
    inline,
    lag,
    lit,
    month,
    size,
    struct,
    year,
)

from stayspark.functions.money import percentage
from stayspark.model.table import TOTAL_MONEY
from stayspark.reports.grids import rates

# Each drill-down level adds one grouping column to the previous level.
LOCATION_LEVELS = ("portfolio", "country", "city", "property")
LOCATION_COLUMNS = ("country_code", "city", "property_id")


def aggregate_performance(grouped_grid: GroupedData) -> DataFrame:
    """Sum revenue and room nights per group, then derive occupancy, ADR and RevPAR."""
    return grouped_grid.agg(
        F.sum("gross_room_revenue").cast(TOTAL_MONEY).alias("total_room_revenue"),
        F.sum("occupied_room_nights").alias("occupied_room_nights"),
        F.sum("available_room_nights").alias("available_room_nights"),
    ).withColumns(rates("total_room_revenue"))


def monthly_revenue_occupancy(monthly_grid: DataFrame) -> DataFrame:
    """Compute monthly KPIs across all hotels, in chronological order."""
    return aggregate_performance(monthly_grid.groupBy("month_start")).orderBy(
        "month_start"
    )


def portfolio_kpis(grid: DataFrame) -> DataFrame:
    """Aggregate the entire grid into a single row of KPIs."""
    return aggregate_performance(grid.groupBy())


def property_performance(grid: DataFrame) -> DataFrame:
    """Compute KPIs per hotel, ordered by revenue descending."""
    grouped_by_hotel = grid.groupBy(
        "property_id", "property_code", "property_name", "city"
    )
    return aggregate_performance(grouped_by_hotel).orderBy(
        desc("total_room_revenue"), "property_id"
    )


def monthly_seasonality(monthly_grid: DataFrame) -> DataFrame:
    """Compute KPIs by month of year, across all hotels and years."""
    grouped_by_month = monthly_grid.groupBy(
        month("month_start").cast("smallint").alias("calendar_month"),
        date_format("month_start", "MMMM").alias("month_name"),
    )
    return aggregate_performance(grouped_by_month).orderBy("calendar_month")


def room_type_monthly_performance(room_type_grid: DataFrame) -> DataFrame:
    """Compute KPIs per room type and month."""
    return room_type_grid.select(
        "room_type_id",
        "month_start",
        "property_id",
        "room_type_name",
        col("gross_room_revenue").alias("total_room_revenue"),
        "occupied_room_nights",
        "available_room_nights",
    ).withColumns(rates("total_room_revenue"))


def kpi_rollup(monthly_grid: DataFrame) -> DataFrame:
    """Compute quarterly, yearly and overall KPIs at every location level in a single pass."""
    grid_with_periods = monthly_grid.selectExpr(
        "*",
        "CAST(year(month_start) AS STRING) AS year",
        "concat(year(month_start), '-Q', quarter(month_start)) AS quarter",
    )
    grouping_sets = [
        [*LOCATION_COLUMNS[:depth], *period]
        for depth in range(len(LOCATION_LEVELS))
        for period in ([], ["year"], ["quarter"])
    ]
    group_keys = [*LOCATION_COLUMNS, "year", "quarter"]
    rollup = aggregate_performance(
        grid_with_periods.groupingSets(grouping_sets, *group_keys)
    )

    # Location columns are non-nullable, so a null means the column is not in the grouping set.
    depth = size(array_compact(array(*LOCATION_COLUMNS)))
    return rollup.select(
        get(lit(list(LOCATION_LEVELS)), depth).alias("place_level"),
        *LOCATION_COLUMNS,
        coalesce("quarter", "year", lit("ALL")).alias("period"),
        *rollup.columns[len(group_keys) :],
    )


def year_over_year_performance(monthly_grid: DataFrame) -> DataFrame:
    """Compare each hotel's monthly results with the prior year and add year-to-date revenue."""
    hotel_window = Window.partitionBy("property_id").orderBy("month_start")
    ytd_window = Window.partitionBy("property_id", year("month_start")).orderBy(
        "month_start"
    )
    revenue = col("gross_room_revenue")
    prior_revenue = lag(revenue, 12).over(hotel_window)
    return monthly_grid.select(
        "property_id",
        "month_start",
        revenue.alias("room_revenue"),
        "occupied_room_nights",
        prior_revenue.alias("prior_revenue"),
        lag("occupied_room_nights", 12)
        .over(hotel_window)
        .alias("prior_occupied_room_nights"),
        percentage(revenue - prior_revenue, prior_revenue).alias("revenue_growth_pct"),
        F.sum(revenue).over(ytd_window).cast(TOTAL_MONEY).alias("ytd_revenue"),
    )


def rolling_property_performance(
    daily_grid: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute each hotel's occupancy, ADR and RevPAR over each trailing window, using one sort."""
    hotel_window = Window.partitionBy("property_id").orderBy("date_day")
    measures = ("gross_room_revenue", "occupied_room_nights", "available_room_nights")
    windows = {
        days: hotel_window.rowsBetween(1 - days, Window.currentRow)
        for days in window_days
    }
    rolling_sums = (
        struct(
            lit(days).alias("window_days"),
            count("*").over(window).cast("int").alias("days_counted"),
            *(F.sum(measure).over(window).alias(measure) for measure in measures),
        )
        for days, window in windows.items()
    )
    return (
        daily_grid.select("property_id", "date_day", array(*rolling_sums).alias("sums"))
        .select("property_id", "date_day", inline("sums"))
        .withColumns(rates())
        .drop(*measures)
    )
