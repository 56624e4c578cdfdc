"""Table schemas for the analytics layer, used by reports and dashboards."""

from stayspark.model.core import BOOKINGS, HOTELS, ROOMS
from stayspark.model.table import (
    BIGINT,
    BOOLEAN,
    DAILY_MONEY,
    DATE,
    SMALLINT,
    TOTAL_MONEY,
    Field,
    Table,
)

DATE_DIMENSION = Table(
    "analytics",
    "date_dimension",
    fields=(
        Field("date_day", DATE),
        Field("calendar_year", SMALLINT),
        Field("calendar_quarter", SMALLINT),
        Field("calendar_month", SMALLINT),
        Field("month_name"),
        Field("week_of_year", SMALLINT),
        Field("day_of_week", SMALLINT),
        Field("is_weekend", BOOLEAN),
    ),
)

DAILY_PERFORMANCE = Table(
    "analytics",
    "daily_property_performance",
    fields=(
        Field("date_day", DATE),
        Field("property_id"),
        Field("property_code"),
        Field("property_name"),
        Field("city"),
        Field("available_room_nights", BIGINT),
        Field("occupied_room_nights", BIGINT),
        Field("gross_room_revenue", DAILY_MONEY),
        Field("occupancy_rate_pct", TOTAL_MONEY, nullable=True),
        Field("adr", TOTAL_MONEY, nullable=True),
        Field("revpar", TOTAL_MONEY, nullable=True),
    ),
    key_width=2,
)
DAILY_SOURCES = (BOOKINGS, ROOMS, HOTELS)

DAILY_OCCUPANCY = Table(
    "analytics",
    "daily_occupancy",
    fields=(
        Field("property_id"),
        Field("date_day", DATE),
        Field("occupied_room_nights", BIGINT),
        Field("gross_room_revenue", DAILY_MONEY),
    ),
    key_width=2,
)

DAILY_CASH = Table(
    "analytics",
    "daily_cash",
    fields=(
        Field("cash_date", DATE),
        Field("currency_code"),
        Field("payments", BIGINT),
        Field("captured_amount", TOTAL_MONEY),
        Field("refunded_amount", TOTAL_MONEY),
        Field("net_cash", TOTAL_MONEY),
    ),
    key_width=2,
    bucket_by="cash_date",
)
