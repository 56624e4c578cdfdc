"""Load payments with row-level rejection or as atomic batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, when

from stayspark.functions.text import stable_id
from stayspark.loads import records
from stayspark.loads.keys import holders, lookup_id
from stayspark.loads.landing import validation_errors, read_feed
from stayspark.model.core import BOOKINGS, PAYMENTS
from stayspark.model.raw import PAYMENT_FEED
from stayspark.operators import screening
from stayspark.operators.joins import lookup, bloom_prefilter
from stayspark.shared_folder import checkpoint, stage
from stayspark.sources.warehouse import Append, JobStep, Warehouse

RELATED_REFERENCE_COLUMN = "related_payment_reference"


def load_payments(
    warehouse: Warehouse, landing: DataFrame, step: JobStep | None = None
) -> DataFrame:
    """Insert new, valid landing payments, quarantine rejected rows and return all outcomes.

    A payment may reference a stored payment or another payment inserted by this load. Payments
    with any other reference are rejected as ``dangling``.
    """
    stored = warehouse.read(PAYMENTS)
    df = _validate_payments(landing, warehouse.read(BOOKINGS), stored)
    df = checkpoint(screening.skip_known(df, stored, PAYMENTS))
    outcomes_df = screening.finalize_outcomes(
        screening.reject_dangling_references(
            df, "payment_reference", _unresolved_reference()
        )
    )
    warehouse.commit(
        _build_payments_append(outcomes_df),
        *records.build_audit_changes(
            warehouse, PAYMENT_FEED.source, landing, outcomes_df
        ),
        step=step,
    )
    return outcomes_df


def append_batches_strict(warehouse: Warehouse, landing: DataFrame) -> DataFrame:
    """Append only batches with no rejected rows and return a summary of every batch.

    A payment may reference a stored payment or a row in the same batch.
    """
    stored = warehouse.read(PAYMENTS)
    df = _validate_payments(landing, warehouse.read(BOOKINGS), stored)
    batch_keys_df = df.selectExpr(
        "batch_id",
        f"payment_reference AS {RELATED_REFERENCE_COLUMN}",
        "true AS in_batch",
    )
    is_dangling = _unresolved_reference().isNotNull() & isnull("in_batch")
    df = screening.reject(
        lookup(df, batch_keys_df.distinct(), ["batch_id", RELATED_REFERENCE_COLUMN]),
        "dangling",
        when(is_dangling, f"no single match for {RELATED_REFERENCE_COLUMN}"),
    )
    failed_batches_df = (
        df.filter("outcome IS NOT NULL")
        .selectExpr("batch_id", "true AS failed")
        .distinct()
    )
    df = stage(lookup(df, failed_batches_df, ["batch_id"]))

    accepted_df = df.filter("failed IS NULL")
    outcomes_df = screening.finalize_outcomes(
        screening.skip_known(accepted_df, stored, PAYMENTS)
    )
    batch_summary_df = checkpoint(
        outcomes_df.union(df.filter("failed"))
        .groupBy("batch_id")
        .agg(*records.outcome_counts())
        .withColumn("outcome", expr("IF(bad_rows > 0, 'failed', 'committed')"))
    )
    warehouse.commit(
        _build_payments_append(outcomes_df),
        records.load_records(batch_summary_df, PAYMENT_FEED.source),
    )
    return batch_summary_df


def _validate_payments(
    landing: DataFrame, bookings_df: DataFrame, stored: DataFrame
) -> DataFrame:
    """Look up bookings and related stored payments, and mark ``unresolved`` or ``invalid`` rows."""
    parsed_df = read_feed(landing, PAYMENT_FEED)
    references_df = landing.selectExpr(
        f"{RELATED_REFERENCE_COLUMN} AS payment_reference"
    )
    related_df = holders(
        bloom_prefilter(stored, references_df, PAYMENTS.business_key), PAYMENTS
    )
    df = lookup_id(
        parsed_df,
        bloom_prefilter(bookings_df, landing, BOOKINGS.business_key),
        BOOKINGS,
    )
    df = screening.init_outcomes(
        lookup(
            df,
            related_df.toDF(RELATED_REFERENCE_COLUMN, "related_payment_id", "holders"),
            [RELATED_REFERENCE_COLUMN],
        )
    )
    unresolved_reason = when(
        isnull("booking_id"), "no single match for booking_reference"
    )
    df = screening.reject(df, "unresolved", unresolved_reason)
    return stage(screening.reject(df, "invalid", validation_errors(PAYMENT_FEED)))


def _unresolved_reference() -> Column:
    """Return the related payment reference, or null if it matches exactly one stored payment."""
    return when(~col("holders").eqNullSafe(1), col(RELATED_REFERENCE_COLUMN))


def _build_payments_append(outcomes_df: DataFrame) -> Append:
    related_id = coalesce(
        "related_payment_id", stable_id(PAYMENTS.name, RELATED_REFERENCE_COLUMN)
    )
    payments_df = records.build_insert_rows(outcomes_df, PAYMENTS).withColumn(
        "related_payment_id", related_id
    )
    return Append(PAYMENTS, payments_df)
