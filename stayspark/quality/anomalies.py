"""Payment anomaly detection per booking, independent of fixed validation rules."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    floor,
    greatest,
    lit,
    log,
    log2,
    struct,
    when,
    xxhash64,
)

from stayspark.functions.bookings import is_active, is_completed, stay_revenue
from stayspark.functions.payments import is_captured, is_failed, is_refunded
from stayspark.operators import ordered
from stayspark.reports.cash import cash_totals
from stayspark.shared_folder import checkpoint


def payment_signals(payments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Compute each booking's peer group (``peers``) and signals. Higher values are more anomalous."""

    def count_captures(payment_type: str) -> Column:
        return count_if(is_captured() & (col("payment_type") == payment_type))

    def count_repeats(count: Column) -> Column:
        return greatest(count - 1, lit(0))

    counts = {
        "payments": F.count("*"),
        "failed_attempts": count_if(is_failed()),
        "refunds": count_if(is_refunded()),
        "fees": count_captures("fee"),
        "repeated_charges": count_repeats(count_captures("deposit"))
        + count_repeats(count_captures("balance")),
        "unfinished_payments": count_if(~(is_captured() | is_refunded() | is_failed())),
        "amounts_not_positive": count_if(col("amount") <= 0),
    }
    currency_hash = xxhash64("currency_code")
    payment_stats = payments.groupBy("booking_id").agg(
        *(count.alias(name) for name, count in counts.items()),
        *cash_totals(),
        when(F.min(currency_hash) == F.max(currency_hash), F.min(currency_hash)).alias(
            "only_currency"
        ),
    )

    def percent_of_revenue(amount: Column) -> Column:
        return floor(100 * greatest(amount, lit(0)) / greatest(stay_revenue(), lit(1)))

    net_cash = col("net_cash")
    signals = {
        **{name: col(name) for name in counts},
        "other_currency": (col("payments") > 0)
        & ~col("only_currency").eqNullSafe(currency_hash),
        "overpaid_pct": percent_of_revenue(
            net_cash - when(is_active(), stay_revenue()).otherwise(0)
        ),
        "underpaid_pct": percent_of_revenue(
            when(is_completed(), stay_revenue() - net_cash)
        ),
        "over_refunded_pct": percent_of_revenue(-net_cash),
    }
    peer_group = when(is_completed() | ~is_active(), col("booking_status")).otherwise(
        "open"
    )
    booking_stats = bookings.join(payment_stats, "booking_id", "left").fillna(
        0, [*counts, "net_cash"]
    )
    return booking_stats.select(
        "booking_id",
        peer_group.alias("peers"),
        *(signal.cast("bigint").alias(name) for name, signal in signals.items()),
    )


def payment_anomaly_scores(payments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Score and rank every booking, with or without payments, and report its strongest signal.

    Signal values are bucketed on a log scale. A signal's surprisal is the negative log of the
    fraction of the peer group (bookings with the same outcome) in the same bucket or a higher one.
    The score is the sum of the surprisals. Because it is based on relative frequencies, it needs
    no thresholds and is robust to a single extreme outlier.
    """
    signals = checkpoint(payment_signals(payments, bookings))
    bucket_keys = ["peers", "signal", "magnitude"]
    signal_values = signals.unpivot(
        ["booking_id", "peers"], None, "signal", "value"
    ).withColumn("magnitude", ceil(log2(col("value") + 1) * 2))

    # Safe to broadcast: bounded by four peer groups, a dozen signals and 128 magnitude buckets.
    signal_window = Window.partitionBy("peers", "signal")
    tail_count = F.sum("count").over(signal_window.orderBy(desc("magnitude")))
    surprisal = log(F.sum("count").over(signal_window) / tail_count).cast(
        "decimal(12,6)"
    )
    surprisals = (
        signal_values.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, surprisal.alias("surprise"))
    )

    top_signal = F.max(when(col("surprise") > 0, struct("surprise", "signal")))[
        "signal"
    ]
    scores = checkpoint(
        signal_values.join(broadcast(surprisals), bucket_keys)
        .groupBy("booking_id")
        .agg((-F.sum("surprise")).alias("descending"), top_signal.alias("main_signal"))
    )
    ranked = ordered.with_running_measures(
        scores,
        [],
        ["descending", "booking_id"],
        anomaly_rank=ordered.running_row_number(),
    )
    return ranked.selectExpr(
        "booking_id",
        "anomaly_rank",
        "CAST(-descending AS DOUBLE) AS anomaly_score",
        "main_signal",
    ).join(signals, "booking_id")
