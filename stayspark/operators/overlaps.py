"""Detect and resolve overlapping stays in the same room.

A self-join on room is quadratic in the number of stays in a hot room. Except for the one that has
to list pairs, these operators first aggregate the stays to distinct date spans. The row count per
room is then bounded by the calendar, regardless of how many bookings it has.

All operators expect stays of at least one night.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    least,
    lit,
    struct,
    when,
)

from stayspark.functions.bookings import stay_nights
from stayspark.operators import hot_keys
from stayspark.operators.joins import lookup, bloom_prefilter
from stayspark.operators.nights import explode_nights
from stayspark.shared_folder import checkpoint, stage

SPAN_COLUMNS = ("check_in_date", "check_out_date")
ROOM_SPAN_COLUMNS = ("room_id", *SPAN_COLUMNS)
PAIRS_PER_SALT = 1_000_000

_ROOM_NIGHT_KEY = ("room_id", "date_day")


def count_overlaps(
    stays: DataFrame,
    key: Sequence[str],
    stay_id: str | None = None,
    **conditions: Column,
) -> DataFrame:
    """For each key and distinct span, count the overlapping stays, including the span's own.

    Each keyword argument names a count column and gives the condition for counting a stay.
    ``copies`` is the number of stays with exactly that span.

    A sweep line over check-ins and check-outs avoids generating pairs: a span's overlap count is
    the number of stays that begin before its end, minus those that have ended by its start.

    If ``stay_id`` names a unique ID column, most stays are shuffled once instead of twice. The
    input is then scanned three times, so it should be cheap to read.
    """
    events = _count_stays_per_span(
        stays, key, stay_id, copies=lit(True), **conditions
    ).selectExpr(
        "*", "stack(2, check_in_date, true, check_out_date, false) AS (day, arrives)"
    )
    cumulative_window = (
        Window.partitionBy(*key)
        .orderBy("day", "arrives")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def build_signed_count(name: str) -> Column:
        arrival_count = expr(f"sum(IF(arrives, {name}, 0))").over(cumulative_window)
        departure_count = expr(f"sum(IF(arrives, 0, {name}))").over(cumulative_window)
        return (
            when(col("arrives"), -departure_count).otherwise(arrival_count).alias(name)
        )

    return (
        events.select(
            *key, *SPAN_COLUMNS, "copies", *map(build_signed_count, conditions)
        )
        .groupBy(*key, *SPAN_COLUMNS, "copies")
        .agg(*(F.sum(name).alias(name) for name in conditions))
    )


def _count_stays_per_span(
    stays: DataFrame, key: Sequence[str], stay_id: str | None, **conditions: Column
) -> DataFrame:
    """Count the stays matching each condition per span, with the result partitioned by key.

    Hot keys must be pre-aggregated to spans before their rows are shuffled to a single task. They
    are detected by sampling on ``stay_id``; without it, all keys are treated as hot.
    """

    def sum_by_span(df: DataFrame) -> DataFrame:
        return df.groupBy(*key, *SPAN_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in conditions)
        )

    indicators = (
        when(condition, 1).otherwise(0).alias(name)
        for name, condition in conditions.items()
    )
    flagged_stays = stays.select(*key, *SPAN_COLUMNS, *indicators)
    if stay_id is None:
        return sum_by_span(flagged_stays).repartition(*key)
    hot_keys_df = broadcast(hot_keys.draw(stays.select(*key, stay_id)).select(*key))
    hot_key_counts = sum_by_span(lookup(flagged_stays, hot_keys_df, key, "left_semi"))
    return sum_by_span(
        hot_key_counts.union(
            lookup(flagged_stays, hot_keys_df, key, "left_anti")
        ).repartition(*key)
    )


def find_overlapping_spans(stays: DataFrame, stay_id: str | None = None) -> DataFrame:
    """Return the room spans in which a stay overlaps other stays, counted in ``rivals``."""
    overlap_counts = count_overlaps(stays, ["room_id"], stay_id, rivals=lit(True))
    return overlap_counts.withColumn("rivals", col("rivals") - 1).filter("rivals > 0")


def filter_overlap_candidates(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the stored stays that overlap the overall date range of their room's incoming stays.

    New bookings are mostly in the future, so this prunes nearly all of a large table's history.
    """
    date_bounds = incoming.groupBy("room_id").agg(
        F.min("check_in_date").alias("_from"), F.max("check_out_date").alias("_until")
    )
    return (
        lookup(
            bloom_prefilter(stored, incoming, ["room_id"]),
            date_bounds,
            ["room_id"],
            "inner",
        )
        .filter("check_in_date < _until AND check_out_date > _from")
        .drop("_from", "_until")
    )


def overlapping_pairs(
    stays: DataFrame, pairs_per_salt: int = PAIRS_PER_SALT
) -> DataFrame:
    """Return each pair of overlapping stays once, with the overlap's start date and night count.

    Two stays overlap exactly when one checks in on a night of the other, so joining the conflicting
    stays on room and that date matches only overlapping pairs. Adaptive query execution cannot
    predict the join's output size, so arrivals on a hot date are salted by their overlap count.
    """
    spans = stage(find_overlapping_spans(stays))
    conflicting_stays = lookup(stays, spans, ROOM_SPAN_COLUMNS, "left_semi").selectExpr(
        *ROOM_SPAN_COLUMNS, "struct(check_in_date, booking_id, check_out_date) AS stay"
    )
    num_salts = least(
        ceil(expr("sum(copies * rivals)") / pairs_per_salt), F.sum("copies")
    )
    salt_counts = (
        spans.groupBy("room_id", "check_in_date")
        .agg(num_salts)
        .toDF(*_ROOM_NIGHT_KEY, "salts")
    )
    num_partitions = int(stays.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_repartition(df: DataFrame, alias: str, salt_sql: str) -> DataFrame:
        return (
            lookup(df, salt_counts, _ROOM_NIGHT_KEY, "inner")
            .selectExpr(*_ROOM_NIGHT_KEY, f"{salt_sql} AS salt", f"stay AS {alias}")
            .repartition(num_partitions, *_ROOM_NIGHT_KEY, "salt")
        )

    nights = salt_and_repartition(
        explode_nights(conflicting_stays), "earlier", "explode(sequence(0, salts - 1))"
    )
    arrivals = conflicting_stays.withColumnRenamed("check_in_date", "date_day")
    return (
        salt_and_repartition(arrivals, "later", "pmod(xxhash64(stay), salts)")
        .join(nights, [*_ROOM_NIGHT_KEY, "salt"])
        .filter("earlier < later")
        .selectExpr(
            "least(earlier.booking_id, later.booking_id) AS booking_id_a",
            "greatest(earlier.booking_id, later.booking_id) AS booking_id_b",
            "room_id",
            "date_day AS overlap_start",
            "datediff(least(earlier.check_out_date, later.check_out_date), date_day)"
            " AS overlap_nights",
        )
    )


def admit_non_overlapping(stays: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Allocate rooms greedily in order: a stay is ``admitted`` unless it overlaps an admitted one.

    For a rejected stay, ``blocker`` is the struct of ``order_by`` values of the first admitted stay
    that it overlaps. ``order_by`` must be unique.

    Stays with the same room and span are deduplicated to the first request. A request that ranks
    first on all of its nights is admitted immediately, and all that overlap it are rejected. This
    resolves nearly all conflicts in parallel, per night. Only requests that depend on a chain of
    earlier decisions are processed sequentially.
    """
    priority = struct(*order_by)
    conflicting_stays = lookup(
        stays, find_overlapping_spans(stays), ROOM_SPAN_COLUMNS, "left_semi"
    )
    requests = checkpoint(
        conflicting_stays.groupBy(*ROOM_SPAN_COLUMNS).agg(F.min(priority).alias("turn"))
    )
    admitted = checkpoint(_filter_first_on_all_nights(requests))
    pending = checkpoint(
        lookup(
            requests,
            _find_first_blockers(requests, admitted),
            ROOM_SPAN_COLUMNS,
            "left_anti",
        )
    )
    if not pending.isEmpty():
        admitted = admitted.union(checkpoint(_admit_sequentially(pending)))

    is_rejected = coalesce(col("_holder") != priority, lit(False))
    return (
        lookup(stays, _find_first_blockers(requests, admitted), ROOM_SPAN_COLUMNS)
        .withColumns(
            {"admitted": ~is_rejected, "blocker": when(is_rejected, col("_holder"))}
        )
        .drop("_holder")
    )


def _explode_request_nights(requests: DataFrame, alias: str) -> DataFrame:
    return explode_nights(
        requests.select(*ROOM_SPAN_COLUMNS, struct("turn", *SPAN_COLUMNS).alias(alias))
    )


def _filter_first_on_all_nights(requests: DataFrame) -> DataFrame:
    first_per_night = (
        _explode_request_nights(requests, "claim")
        .groupBy(*_ROOM_NIGHT_KEY)
        .agg(F.min("claim").alias("claim"))
    )
    first_rank_counts = (
        first_per_night.groupBy("room_id", "claim")
        .count()
        .select("room_id", "claim.*", "count")
    )
    return first_rank_counts.filter(col("count") == stay_nights()).select(
        *requests.columns
    )


def _find_first_blockers(requests: DataFrame, admitted: DataFrame) -> DataFrame:
    """Return the priority of each request's first overlapping admitted request as ``_holder``.

    An admitted request matches itself. Requests with no match are omitted.
    """
    return (
        lookup(
            _explode_request_nights(requests, "claim"),
            _explode_request_nights(admitted, "holder"),
            _ROOM_NIGHT_KEY,
            "inner",
        )
        .groupBy(
            "room_id", *(col("claim")[column].alias(column) for column in SPAN_COLUMNS)
        )
        .agg(F.min("holder.turn").alias("_holder"))
    )


def _admit_sequentially(requests: DataFrame) -> DataFrame:
    """Stream each room's requests in priority order, keeping only its occupied nights as state."""

    def filter_batches(batches: Iterator) -> Iterator:
        current_room, occupied_nights = None, set()
        for batch in batches:
            is_admitted = []
            span_bounds = (
                batch[column].cast("int32").to_pylist() for column in SPAN_COLUMNS
            )
            for room, nights in zip(
                batch["room_id"].to_pylist(), map(range, *span_bounds)
            ):
                if room != current_room:
                    current_room, occupied_nights = room, set()
                is_admitted.append(occupied_nights.isdisjoint(nights))
                if is_admitted[-1]:
                    occupied_nights.update(nights)
            yield batch.filter(is_admitted)

    sorted_requests = requests.repartition("room_id").sortWithinPartitions(
        "room_id", "turn"
    )
    return sorted_requests.mapInArrow(filter_batches, requests.schema)
