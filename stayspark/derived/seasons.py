"""Seasonal pricing and deterministic splits, based on the check-in season."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, get, lit, regexp_substr, zeroifnull

from stayspark.functions.text import hash_bucket
from stayspark.model.table import MONEY, TOTAL_MONEY
from stayspark.model.vocabulary import BOOKING_PREFIX
from stayspark.operators.joins import lookup


@dataclass(frozen=True)
class Season:
    """A set of months that share a list price multiplier and hash split thresholds."""

    name: str
    months: tuple[int, ...]
    rate_factor: Decimal
    cut_offs: tuple[int, ...]


# Default seasons. Each month belongs to exactly one.
SEASONS = (
    Season("peak", (6, 7, 8), Decimal("1.18"), (82, 94)),
    Season("shoulder", (4, 5, 9, 10), Decimal("1.00"), (68, 88)),
    Season("low", (1, 2, 3, 11, 12), Decimal("0.82"), (55, 82)),
)
SPLIT_LABELS = ("a", "b", "c")


def _lookup_season_value(
    seasons: Sequence[Season], get_value: Callable[[Season], object]
) -> Column:
    value_by_month = {
        month: get_value(season) for season in seasons for month in season.months
    }
    values = lit([value_by_month[month] for month in range(1, 13)])
    return element_at(values, F.month("check_in_date"))


def with_list_price(
    bookings: DataFrame, rooms: DataFrame, room_types: DataFrame
) -> DataFrame:
    """Add the ``base_nightly_rate`` of each booking's room, dropping unmatched bookings."""
    prices = rooms.join(room_types, "room_type_id").select(
        "room_id", "base_nightly_rate"
    )
    return lookup(bookings, prices, ["room_id"], "inner")


def reference_surcharge(steps: int = 15) -> Column:
    """Return a surcharge rate in 1% increments, using the booking number modulo ``steps``."""
    digits = regexp_substr(
        "booking_reference", lit(rf"(?<=\A{BOOKING_PREFIX})[0-9]{{1,18}}\z")
    )
    return zeroifnull(digits.cast("bigint") % steps) * lit(Decimal("0.01"))


def seasonal_rates(
    priced_bookings: DataFrame, adjustment: Column, seasons: Sequence[Season] = SEASONS
) -> DataFrame:
    """Apply the season factor and ``adjustment`` to the list price; compare with the agreed rate."""
    factor = _lookup_season_value(seasons, lambda season: season.rate_factor).cast(
        MONEY
    )
    adjustment = adjustment.cast(MONEY)
    rate = F.round(col("base_nightly_rate") * (factor + adjustment), 2).cast(
        TOTAL_MONEY
    )
    return priced_bookings.select(
        "booking_id",
        factor.alias("season_factor"),
        adjustment.alias("adjustment"),
        rate.alias("seasonal_rate"),
        (col("agreed_nightly_rate") - rate).cast(TOTAL_MONEY).alias("rate_gap"),
    )


def hash_split(
    stays: DataFrame,
    key: str,
    seasons: Sequence[Season] = SEASONS,
    labels: Sequence[str] = SPLIT_LABELS,
) -> DataFrame:
    """Assign split labels by hashing ``key``, so each label is independent of other rows."""
    thresholds = _lookup_season_value(seasons, lambda season: list(season.cut_offs))
    label_index = sum(
        (col("score") >= thresholds[i]).cast("int") for i in range(len(labels) - 1)
    )
    return stays.withColumn("score", hash_bucket(key)).select(
        key,
        _lookup_season_value(seasons, lambda season: season.name).alias("stratum"),
        "score",
        get(lit(list(labels)), label_index).alias("split_label"),
    )
