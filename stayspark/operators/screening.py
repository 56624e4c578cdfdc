"""Validation checks that assign an outcome to each incoming row.

Rows under validation have an ``outcome`` and a ``reason``, both null while the row is pending.
No check drops a row. The first failing check sets the outcome, and later checks neither modify
that row nor count it as a conflict for other rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, when

from stayspark.functions.bookings import holds_room
from stayspark.functions.text import ascii_lower
from stayspark.model.table import Table
from stayspark.operators import overlaps
from stayspark.operators.graphs import find_roots
from stayspark.operators.joins import first_per_key, lookup, bloom_prefilter, union_all
from stayspark.shared_folder import checkpoint, stage

INSERTED = "inserted"
SKIPPED = "skipped"


def init_outcomes(rows: DataFrame) -> DataFrame:
    """Mark all rows as pending by adding null ``outcome`` and ``reason`` columns."""
    return rows.selectExpr(
        "*", "CAST(NULL AS STRING) AS outcome", "CAST(NULL AS STRING) AS reason"
    )


def filter_pending(rows: DataFrame) -> DataFrame:
    """Return the rows that have not failed a check so far."""
    return rows.filter("outcome IS NULL")


def reject(rows: DataFrame, outcome: str, reason: Column) -> DataFrame:
    """Set the outcome of pending rows for which ``reason`` is neither null nor empty."""
    # As a separate column, a long reason expression goes through codegen only once and stays small
    # enough for the JIT.
    reject_condition = "outcome IS NULL AND _reason <> ''"
    outcome_columns = {
        "outcome": expr(f"IF({reject_condition}, '{outcome}', outcome)"),
        "reason": expr(f"IF({reject_condition}, _reason, reason)"),
    }
    return (
        rows.withColumn("_reason", reason).withColumns(outcome_columns).drop("_reason")
    )


def stage_first_rejections(key: str, *check_results: DataFrame) -> DataFrame:
    """Stage the first ``_outcome`` and ``_reason`` per key, in ``check_results`` order."""
    rejections = union_all(
        df.filter("outcome IS NOT NULL").selectExpr(
            key, "outcome AS _outcome", "reason AS _reason", f"{rank} AS _rank"
        )
        for rank, df in enumerate(check_results)
    )
    return stage(first_per_key(rejections, [key], ["_rank"]))


def with_rejections(rows: DataFrame, key: str, *check_results: DataFrame) -> DataFrame:
    """Apply the first outcome per key in ``check_results`` to the pending rows.

    This lets checks select only the columns they need, and only rejections are joined back.
    """
    joined_df = rows.join(stage_first_rejections(key, *check_results), key, "left")
    outcome_columns = {
        name: coalesce(name, f"_{name}") for name in ("outcome", "reason")
    }
    return joined_df.withColumns(outcome_columns).select(*rows.columns)


def finalize_outcomes(rows: DataFrame, outcome: str = INSERTED) -> DataFrame:
    """Accept the pending rows, and checkpoint so that every write sees the same outcomes."""
    return checkpoint(rows.withColumn("outcome", coalesce("outcome", lit(outcome))))


def inserted(outcomes: DataFrame) -> DataFrame:
    """Return the rows accepted for insertion."""
    return outcomes.filter(col("outcome") == INSERTED)


def is_rejected() -> Column:
    """Return a predicate for rejected rows. Skipping an existing row is not a rejection."""
    return ~col("outcome").isin(INSERTED, SKIPPED)


def skip_known(
    rows: DataFrame,
    stored: DataFrame,
    table: Table,
    order_by: str = "landing_id",
    narrow: bool = True,
) -> DataFrame:
    """Skip rows whose business key is already stored or appears in an earlier pending row.

    ``narrow`` applies a Bloom filter to the stored keys. Disable it when the input covers most of
    them anyway, as it would only add overhead.
    """
    key = table.business_key or table.primary_key
    stored_keys = stored.selectExpr(*key, "true AS _is_stored")
    pending_keys = filter_pending(rows).selectExpr(
        *key, f"{order_by} AS _first", "false AS _is_stored"
    )
    all_keys = union_all(
        [
            pending_keys,
            bloom_prefilter(stored_keys, rows, key) if narrow else stored_keys,
        ]
    )
    duplicate_keys = (
        all_keys.groupBy(*key)
        .agg(
            F.min("_first").alias("_first"),
            F.max("_is_stored").alias("_is_stored"),
            count("*").alias("_claims"),
        )
        .filter("_claims > 1")
    )
    is_duplicate = col(order_by) > col("_first")
    reason = when(col("_is_stored"), "stored already").when(is_duplicate, "sent before")
    return reject(lookup(rows, duplicate_keys, key), SKIPPED, reason).select(
        *rows.columns
    )


def refuse_repeated(
    rows: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Reject all rows whose key is already stored or appears in another pending row."""
    all_keys = (
        filter_pending(rows)
        .select(*key)
        .union(bloom_prefilter(stored.select(*key), rows, key))
    )
    duplicate_keys = (
        all_keys.groupBy(*key).agg(count("*").alias("_claims")).filter("_claims > 1")
    )
    reason = when(col("_claims") > 1, f"{', '.join(key)} is not unique")
    return reject(lookup(rows, stage(duplicate_keys), key), "duplicate", reason).select(
        *rows.columns
    )


def flag_duplicate_keys(
    rows: DataFrame, stored: DataFrame, key: Column, id_column: str
) -> DataFrame:
    """Set ``_is_shared`` if a stored or pending row with another ID has the same non-null key."""
    keyed_df = rows.withColumn("_key", key)
    pending_keys = filter_pending(keyed_df).select("_key", id_column).dropna()
    stored_keys = stored.select(key.alias("_key"), id_column).dropna()
    duplicate_keys = (
        pending_keys.union(bloom_prefilter(stored_keys, pending_keys, ["_key"]))
        .groupBy("_key")
        .agg((F.min(id_column) != F.max(id_column)).alias("_is_shared"))
        .filter("_is_shared")
    )
    return lookup(keyed_df, duplicate_keys, ["_key"])


def refuse_shared_emails(guests: DataFrame, stored: DataFrame) -> DataFrame:
    """Reject all guests who share an email, ignoring case, with another stored or pending guest."""
    flagged_df = flag_duplicate_keys(guests, stored, ascii_lower("email"), "guest_id")
    reason = when(col("_is_shared"), "another guest has this email")
    return reject(flagged_df, "email_conflict", reason).select(*guests.columns)


def refuse_overlaps(
    bookings: DataFrame, stored: DataFrame, overlaps_itself: Column | None = None
) -> DataFrame:
    """Reject all bookings that overlap a stored or pending booking holding the same room.

    For updates, ``overlaps_itself`` flags a booking that overlaps its own stored version, which is
    not a conflict.
    """
    pending_stays = (
        filter_pending(bookings)
        .filter(holds_room())
        .select(*overlaps.ROOM_SPAN_COLUMNS)
    )
    stored_stays = overlaps.filter_overlap_candidates(
        stored.filter(holds_room()).select(*overlaps.ROOM_SPAN_COLUMNS), pending_stays
    )
    bookings_with_counts = lookup(
        bookings,
        overlaps.find_overlapping_spans(pending_stays.union(stored_stays)),
        overlaps.ROOM_SPAN_COLUMNS,
    )
    allowed_overlaps = 0 if overlaps_itself is None else overlaps_itself.cast("int")
    reason = when(
        holds_room() & (col("rivals") > allowed_overlaps), "the room is wanted twice"
    )
    return reject(bookings_with_counts, "overlap", reason).select(*bookings.columns)


def reject_later_overlaps(bookings: DataFrame, stored: DataFrame) -> DataFrame:
    """Like ``refuse_overlaps``, but resolve conflicts within the batch in ``landing_id`` order."""
    pending_stays = (
        filter_pending(bookings)
        .filter(holds_room())
        .select(*overlaps.ROOM_SPAN_COLUMNS, "landing_id")
    )
    stored_stays = overlaps.filter_overlap_candidates(
        stored.filter(holds_room()).select(*overlaps.ROOM_SPAN_COLUMNS), pending_stays
    )
    overlap_counts = overlaps.count_overlaps(
        union_all([pending_stays, stored_stays]),
        ["room_id"],
        stored=isnull("landing_id"),
    )
    candidates = checkpoint(
        lookup(
            pending_stays,
            overlap_counts.filter("stored > 0"),
            overlaps.ROOM_SPAN_COLUMNS,
            "left_anti",
        )
    )
    admission_flags = overlaps.admit_non_overlapping(candidates, ["landing_id"]).select(
        "landing_id", "admitted"
    )
    reason = when(holds_room() & ~col("admitted").eqNullSafe(True), "the room is taken")
    outcomes = reject(
        bookings.join(admission_flags, "landing_id", "left"), "overlap", reason
    )
    return outcomes.select(*bookings.columns)


def reject_dangling_references(
    rows: DataFrame, key: str, unresolved_parent: Column
) -> DataFrame:
    """Reject rows whose chain of unresolved references ends outside the pending rows.

    ``unresolved_parent`` is the ``key`` that a row references, or null if it is already stored.
    Rejections cascade through chains of any length, while references in a cycle count as resolved.
    """
    candidates = filter_pending(rows).select(
        col(key).alias("node"), unresolved_parent.alias("parent")
    )
    valid_roots = candidates.filter("parent IS NULL").selectExpr("node AS end")
    edges = candidates.dropna()
    valid_roots = bloom_prefilter(
        valid_roots, edges.selectExpr("parent AS end"), ["end"]
    )
    orphans = stage(
        lookup(find_roots(edges), valid_roots, ["end"], "left_anti").select("node")
    )
    flagged_df = lookup(
        rows, orphans.selectExpr(f"node AS {key}", "true AS _is_loose"), [key]
    )
    reason = when(col("_is_loose"), "its links lead to no single accepted row")
    return reject(flagged_df, "dangling", reason).select(*rows.columns)
