"""Identity resolution: cluster guest profiles that belong to the same person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    count,
    explode,
    length,
    lit,
    nullif,
    regexp_replace,
    trim,
    when,
)

from stayspark.functions.money import coalesce_zero
from stayspark.functions.text import ascii_lower
from stayspark.operators.graphs import components_by_shared_token
from stayspark.operators.hot_keys import salted_lookup
from stayspark.reports.guests import stay_totals
from stayspark.shared_folder import checkpoint

# Shorter numbers are extensions or placeholders and cannot identify a guest.
MIN_PHONE_DIGITS = 7


def normalized_contacts() -> Column:
    """Return an array of a guest's normalized email and phone. Unusable entries are null."""
    email = nullif(ascii_lower(trim("email")), lit(""))
    digits = regexp_replace("phone_number", "[^0-9]", "")
    phone = when(length(digits) >= MIN_PHONE_DIGITS, digits)
    return array(concat(lit("email "), email), concat(lit("phone "), phone))


def cluster_members(guests: DataFrame) -> DataFrame:
    """Return ``guest_id`` and ``cluster_id`` for profiles linked to others by email or phone."""
    tokens = (
        guests.select("guest_id", explode(normalized_contacts()))
        .toDF("node", "token")
        .dropna()
    )
    return checkpoint(components_by_shared_token(tokens).toDF("guest_id", "cluster_id"))


def duplicate_guest_clusters(guests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Assign each guest to a cluster of profiles linked by email or phone, with cluster totals.

    Most guests are singleton clusters, which skip the cluster-level aggregation.
    """
    members = cluster_members(guests)
    guest_totals = stay_totals(bookings)
    cluster_totals = (
        members.join(guest_totals, "guest_id", "left")
        .groupBy("cluster_id")
        .agg(
            count("*").alias("size"),
            F.sum("completed_stays").alias("stays"),
            F.sum("lifetime_room_revenue").alias("revenue"),
        )
    )
    return (
        guests.join(guest_totals, "guest_id", "left")
        .join(
            salted_lookup(members, cluster_totals, ["cluster_id"], "guest_id"),
            "guest_id",
            "left",
        )
        .select(
            "guest_id",
            coalesce("cluster_id", "guest_id").alias("cluster_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
            coalesce("stays", "completed_stays", lit(0)).alias("cluster_stays"),
            coalesce_zero(coalesce("revenue", "lifetime_room_revenue")).alias(
                "cluster_revenue"
            ),
        )
    )
