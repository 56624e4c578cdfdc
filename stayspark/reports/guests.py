"""Guest retention and lifetime value reports, based on completed stays only."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    expr,
    first,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    struct,
    trunc,
)

from stayspark.functions.bands import Bands
from stayspark.functions.bookings import is_completed, stay_revenue
from stayspark.functions.dates import calendar_months_between
from stayspark.functions.money import percentage, ratio, total
from stayspark.model.table import TOTAL_MONEY
from stayspark.operators import ordered

# Minimum number of completed stays for each segment, in ascending order.
SEGMENTS = {
    "No completed stay": 0,
    "One-time guest": 1,
    "Repeat guest": 2,
    "Loyal guest": 5,
}

# 2^14 registers per sketch keep the typical error of a distinct count below 1%.
SKETCH_PRECISION = 14


def of_known_guests(rows: DataFrame, guests: DataFrame) -> DataFrame:
    """Filter to rows whose ``guest_id`` exists in ``guests``."""
    return rows.join(guests.select("guest_id"), "guest_id", "left_semi")


def stay_totals(bookings: DataFrame) -> DataFrame:
    """Aggregate completed stays per guest: count, revenue, and first and latest check-in dates."""
    return (
        bookings.filter(is_completed())
        .groupBy("guest_id")
        .agg(
            count("*").alias("completed_stays"),
            total(stay_revenue()).alias("lifetime_room_revenue"),
            F.min("check_in_date").alias("first_stay_date"),
            F.max("check_in_date").alias("most_recent_stay_date"),
        )
    )


def guest_lifetime_metrics(guests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return ``stay_totals`` for every guest, including those with no completed stays."""
    return (
        guests.select("guest_id", "guest_reference", "city")
        .join(stay_totals(bookings), "guest_id", "left")
        .fillna(0, subset=["completed_stays", "lifetime_room_revenue"])
    )


def guest_segments(
    guest_metrics: DataFrame, segments: Mapping[str, int] = SEGMENTS
) -> DataFrame:
    """Compute guest count and lifetime value per non-empty segment, from least to most loyal."""
    segment_index = Bands(tuple(segments.values())).index(col("completed_stays"))
    global_window = Window.partitionBy()
    return (
        guest_metrics.groupBy(segment_index.alias("number"))
        .agg(
            count("*").alias("guests"), total("lifetime_room_revenue").alias("revenue")
        )
        .withColumn("all_guests", F.sum("guests").over(global_window))
        .orderBy("number")
        .select(
            get(lit(list(segments)), col("number")).alias("guest_segment"),
            "guests",
            percentage("guests", "all_guests").alias("guest_share_pct"),
            ratio("revenue", "guests").alias("avg_customer_lifetime_value"),
            col("revenue").alias("total_lifetime_room_revenue"),
        )
    )


def guest_cohort_retention(bookings: DataFrame, guests: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for guest cohorts defined by month of first stay."""
    monthly_guest_revenue = (
        bookings.filter(is_completed())
        .groupBy("guest_id", trunc("check_in_date", "month").alias("month_start"))
        .agg(F.sum(stay_revenue()).alias("revenue"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        of_known_guests(monthly_guest_revenue, guests)
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("guest_id"))
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month_start").alias(
                "months_since"
            ),
        )
        .agg(count("*").alias("active_guests"), total("revenue").alias("room_revenue"))
        .withColumn("cohort_guests", first("active_guests").over(cohort_window))
        .select(
            "cohort_month",
            "months_since",
            "cohort_guests",
            "active_guests",
            percentage("active_guests", "cohort_guests").alias("retention_pct"),
            "room_revenue",
            F.sum("room_revenue")
            .over(cohort_window)
            .cast(TOTAL_MONEY)
            .alias("cumulative_revenue"),
        )
    )


def guest_return_gaps(bookings: DataFrame, guests: DataFrame) -> DataFrame:
    """Number each guest's stays, adding days since the previous stay and cumulative revenue."""
    stays = bookings.filter(is_completed()).select(
        "booking_id",
        "guest_id",
        "check_in_date",
        struct("check_out_date", "property_id").alias("stay"),
        stay_revenue().alias("revenue"),
    )
    sequenced_stays = ordered.with_running_measures(
        stays,
        ["guest_id"],
        ["check_in_date", "booking_id"],
        parents=guests.select("guest_id"),
        stay_number=ordered.running_row_number(),
        before=ordered.running_lag("stay"),
        revenue_to_date=ordered.total("revenue"),
    )
    return sequenced_stays.select(
        "booking_id",
        "guest_id",
        "stay_number",
        datediff("check_in_date", "before.check_out_date").alias("days_since_previous"),
        (col("stay.property_id") == col("before.property_id")).alias("same_property"),
        col("revenue_to_date").cast(TOTAL_MONEY),
    )


def top_guests_by_property(
    bookings: DataFrame, guests: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each hotel's top guests by revenue, with their share of its total guest revenue.

    The rank filter directly follows the window function, so each task keeps only ``top_n`` rows
    per hotel before the shuffle.
    """
    guest_totals = (
        bookings.filter(is_completed())
        .groupBy("property_id", "guest_id")
        .agg(
            count("*").alias("completed_stays"),
            total(stay_revenue()).alias("room_revenue"),
        )
        .join(guests.select("guest_id", "guest_reference"), "guest_id")
    )
    hotel_totals = guest_totals.groupBy("property_id").agg(
        F.sum("room_revenue").alias("hotel_revenue")
    )
    rank_window = Window.partitionBy("property_id").orderBy(
        desc("room_revenue"), "guest_id"
    )
    return (
        guest_totals.withColumn("guest_rank", row_number().over(rank_window))
        .filter(col("guest_rank") <= top_n)
        .join(hotel_totals, "property_id")
        .select(
            "property_id",
            "guest_rank",
            "guest_id",
            "guest_reference",
            "completed_stays",
            "room_revenue",
            percentage("room_revenue", "hotel_revenue").alias("revenue_share_pct"),
        )
    )


def guest_revenue_deciles(guest_totals: DataFrame) -> DataFrame:
    """Summarize the output of ``stay_totals`` by revenue decile, with the highest in decile 1."""
    guest_revenue = guest_totals.selectExpr(
        "guest_id",
        "lifetime_room_revenue AS revenue",
        "-lifetime_room_revenue AS descending",
    )
    ranked_guests = ordered.with_running_measures(
        guest_revenue,
        [],
        ["descending", "guest_id"],
        place=ordered.running_row_number(),
    )
    deciles = (
        ranked_guests.withColumn("spenders", guest_revenue.agg(count("*")).scalar())
        .groupBy(expr("CAST(10 * (place - 1) div spenders + 1 AS INT)").alias("decile"))
        .agg(
            count("*").alias("guests"),
            F.min("revenue").alias("min_revenue"),
            F.max("revenue").alias("max_revenue"),
            total("revenue").alias("total_revenue"),
        )
    )
    overall_revenue = F.sum("total_revenue").over(Window.partitionBy())
    cumulative_revenue = F.sum("total_revenue").over(Window.orderBy("decile"))
    return deciles.withColumns(
        {
            "revenue_share_pct": percentage("total_revenue", overall_revenue),
            "cumulative_share_pct": percentage(cumulative_revenue, overall_revenue),
        }
    )


def guest_sketches(bookings: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of guest IDs per hotel and check-in month."""
    return (
        bookings.filter(is_completed())
        .groupBy("property_id", trunc("check_in_date", "month").alias("month_start"))
        .agg(
            count("*").alias("completed_stays"),
            hll_sketch_agg("guest_id", SKETCH_PRECISION).alias("guest_sketch"),
        )
    )


def approx_active_guests(sketches: DataFrame) -> DataFrame:
    """Estimate distinct guests from sketches per hotel (or ``ALL``) and month, year or ``ALL``."""
    sketches_with_periods = sketches.selectExpr(
        "*", "left(CAST(month_start AS STRING), 7) AS month", "left(month, 4) AS year"
    )
    grouping_sets = [
        [*location, *period]
        for location in ([], ["property_id"])
        for period in ([], ["year"], ["month"])
    ]
    return (
        sketches_with_periods.groupingSets(
            grouping_sets, "property_id", "year", "month"
        )
        .agg(
            F.sum("completed_stays").alias("completed_stays"),
            hll_sketch_estimate(hll_union_agg("guest_sketch")).alias("approx_guests"),
        )
        .selectExpr(
            "coalesce(property_id, 'ALL') AS property_id",
            "coalesce(month, year, 'ALL') AS period",
            "completed_stays",
            "approx_guests",
        )
    )
