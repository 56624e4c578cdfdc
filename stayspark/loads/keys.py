"""Resolve source business keys to the surrogate keys used in the core layer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from stayspark.functions.text import stable_id
from stayspark.model.core import GUESTS, HOTELS, ROOMS
from stayspark.model.table import Table
from stayspark.operators.constraints import describe_violations
from stayspark.operators.joins import lookup, bloom_prefilter


def holders(stored: DataFrame, table: Table) -> DataFrame:
    """Return the minimum ID and the row count (``holders``) for each stored business key."""
    return stored.groupBy(*table.business_key).agg(
        F.min(table.id_column).alias(table.id_column), count("*").alias("holders")
    )


def has_key(key: Sequence[str]) -> Column:
    """Return a condition that is true when no key column is null or empty."""
    return expr(" AND ".join(f"{column} <> ''" for column in key))


def lookup_id(df: DataFrame, stored: DataFrame, table: Table) -> DataFrame:
    """Add the stored ID for each row's business key, or null if there is no unique match."""
    keyed_df = stored.filter(has_key(table.business_key))
    unique_keys_df = holders(keyed_df, table).filter("holders = 1").drop("holders")
    return lookup(df, unique_keys_df, table.business_key)


def lookup_room_ids(
    df: DataFrame, hotels_df: DataFrame, rooms_df: DataFrame
) -> DataFrame:
    """Add ``property_id`` and ``room_id`` to rows with ``property_code`` and ``room_number``."""
    return lookup_id(lookup_id(df, hotels_df, HOTELS), rooms_df, ROOMS)


def lookup_booking_foreign_keys(
    df: DataFrame, hotels_df: DataFrame, rooms_df: DataFrame, guests_df: DataFrame
) -> DataFrame:
    """Add the IDs of the hotel, room and guest referenced by each landing booking."""
    candidate_guests_df = bloom_prefilter(guests_df, df, GUESTS.business_key)
    return lookup_id(
        lookup_room_ids(df, hotels_df, rooms_df), candidate_guests_df, GUESTS
    )


def unresolved_booking_keys() -> Column:
    """Describe any keys that ``lookup_booking_foreign_keys`` could not resolve."""
    return describe_violations(
        {
            "no single match for property_code": "property_id IS NULL",
            "no single match for room_number": "property_id IS NOT NULL AND room_id IS NULL",
            "no single match for guest_reference": "guest_id IS NULL",
        }
    )


def resolve_surrogate_keys(df: DataFrame, stored: DataFrame, table: Table) -> DataFrame:
    """Return the stored ID for each distinct business key, generating one if none exists."""
    (key,) = table.business_key
    keys_df = df.filter(has_key([key])).select(key).distinct()
    stored_id = col(table.id_column)
    return keys_df.join(
        holders(bloom_prefilter(stored, df, [key]), table), key, "left"
    ).select(
        lit(table.name).alias("table_name"),
        col(key).alias("business_key"),
        stored_id.isNull().alias("is_new"),
        stored_id.alias("stored_id"),
        coalesce(stored_id, stable_id(table.name, key)).alias("row_id"),
    )
