"""Merge duplicate guest profiles, so guest reports count each person once."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    trim,
    when,
)

from stayspark.model.audit import MERGED_GUESTS
from stayspark.model.core import BOOKINGS, GUESTS
from stayspark.operators.hot_keys import salted_lookup
from stayspark.operators.joins import lookup, union_all
from stayspark.shared_folder import stage
from stayspark.sources.warehouse import Merge, Warehouse

# Columns in which the surviving profile takes the cluster's latest non-blank value.
DETAIL_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "phone_number",
    "city",
    "country_code",
    "marketing_consent",
)


def merge_guests(
    warehouse: Warehouse, clusters: DataFrame, now: Column | None = None
) -> None:
    """Merge profiles that share a ``cluster_id`` into the oldest and reassign their bookings to it.

    Guests, bookings and the merge audit table are updated in one commit, so no booking ever
    references a deleted profile. Only rows that actually change get a new ``updated_at``.
    """
    now = lit(datetime.now(UTC)) if now is None else now
    profiles = stage(warehouse.read_for(GUESTS, clusters).join(clusters, "guest_id"))
    survivors = stage(_build_surviving_profiles(profiles))
    survivor_ids = survivors.selectExpr("cluster_id", "guest_id AS survivor_id")
    duplicates = salted_lookup(profiles, survivor_ids, ["cluster_id"], "guest_id")
    duplicates = stage(duplicates.filter("guest_id <> survivor_id"))
    id_mapping = duplicates.select("guest_id", "survivor_id")

    reassigned_bookings = stage(
        lookup(warehouse.read(BOOKINGS), id_mapping, ["guest_id"], "inner")
    )
    booking_counts = reassigned_bookings.groupBy("guest_id").agg(
        count("*").alias("moved_bookings")
    )
    new_merges = duplicates.join(booking_counts, "guest_id", "left").fillna(
        0, "moved_bookings"
    )
    # Repoint earlier merge records whose survivor is now being merged itself.
    survivor_mapping = id_mapping.toDF("survivor_id", "next_id")
    prior_merges = lookup(
        warehouse.read(MERGED_GUESTS), survivor_mapping, ["survivor_id"], "inner"
    )
    updated_survivors = survivors.filter("has_changed").withColumn("updated_at", now)
    warehouse.commit(
        Merge(
            GUESTS,
            union_all([updated_survivors, duplicates]),
            drop_when=isnotnull("survivor_id"),
        ),
        Merge(
            BOOKINGS,
            reassigned_bookings.withColumns(
                {"guest_id": col("survivor_id"), "updated_at": now}
            ),
        ),
        Merge(
            MERGED_GUESTS,
            union_all(
                [new_merges, prior_merges.withColumn("survivor_id", col("next_id"))]
            ),
        ),
    )


def _build_surviving_profiles(profiles: DataFrame) -> DataFrame:
    """Return the oldest profile of each cluster, with the cluster's latest non-blank details."""

    def get_latest_value(name: str) -> Column:
        has_value = trim(col(name).cast("string")) != ""
        return max_by(name, when(has_value, struct("updated_at", "guest_id")))

    oldest = min_by(struct(*GUESTS.columns), struct("created_at", "guest_id"))
    details = {name: coalesce(f"latest.{name}", name) for name in DETAIL_COLUMNS}
    return (
        profiles.groupBy("cluster_id")
        .agg(
            oldest.alias("first"),
            struct(*(get_latest_value(c).alias(c) for c in DETAIL_COLUMNS)).alias(
                "latest"
            ),
        )
        .select("cluster_id", "first.*", "latest")
        .withColumn(
            "has_changed",
            expr(" OR ".join(_is_changed(name) for name in DETAIL_COLUMNS)),
        )
        .withColumns(details)
    )


def _is_changed(name: str) -> str:
    return f"(latest.{name} IS NOT NULL AND latest.{name} IS DISTINCT FROM {name})"


def summarize_guests(warehouse: Warehouse) -> DataFrame:
    """Return all guests with their counts of source ``profiles``, total and reassigned bookings."""
    merge_counts = (
        warehouse.read(MERGED_GUESTS)
        .groupBy(col("survivor_id").alias("guest_id"))
        .agg(
            (count("*") + 1).alias("profiles"),
            F.sum("moved_bookings").alias("moved_bookings"),
        )
    )
    booking_counts = (
        warehouse.read(BOOKINGS)
        .groupBy("guest_id")
        .agg(count("*").alias("total_bookings"))
    )
    default_counts = {"profiles": 1, "total_bookings": 0, "moved_bookings": 0}
    return (
        warehouse.read(GUESTS)
        .join(merge_counts, "guest_id", "left")
        .join(booking_counts, "guest_id", "left")
        .select("guest_id", "guest_reference", *DETAIL_COLUMNS, *default_counts)
        .fillna(default_counts)
    )
