"""Exact decimal arithmetic for amounts and ratios."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, nullifzero, when, zeroifnull

from stayspark.model.table import MONEY, TOTAL_MONEY


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def ratio(
    numerator: Column | str, denominator: Column | str, places: int = 2
) -> Column:
    """Divide and round once, half away from zero. Return null if the denominator is 0.

    Spark's decimal ``/`` and ``avg`` already round, so rounding again can round up a value just
    below a tie. Integer division avoids this double rounding by truncating after one guard digit.
    """
    scale = places + 1
    scaled = _to_column(numerator).cast("decimal(28,2)") * 10**scale
    truncated = call_function("div", scaled, nullifzero(denominator))
    return (truncated * lit(Decimal(1).scaleb(-scale))).cast(f"decimal(18,{places})")


def percentage(part: Column | str, whole: Column | str) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded like ``ratio``."""
    return ratio(_to_column(part) * 100, whole)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount``, optionally filtered by ``where``. Return 0 if there is nothing to sum."""
    filtered_amount = amount if where is None else when(where, _to_column(amount))
    return coalesce_zero(F.sum(filtered_amount))


def coalesce_zero(amount: Column | str) -> Column:
    """Replace null with 0 and cast to the decimal type used for report totals."""
    return zeroifnull(amount).cast(TOTAL_MONEY)


def share_of(amount: Column, share: Decimal) -> Column:
    """Return ``amount * share`` rounded to cents, half away from zero, or null on overflow."""
    return F.round(amount * lit(share), 2).try_cast(MONEY)
