"""Payment ledger audits: refunds, duplicate charges and payment chains."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, floor, isnotnull, struct, zeroifnull

from stayspark.functions.dates import MICROS_PER_SECOND, micros_between
from stayspark.functions.money import total
from stayspark.functions.payments import is_completed_refund, is_room_charge
from stayspark.operators import ordered
from stayspark.operators.graphs import find_roots
from stayspark.operators.hot_keys import salted_lookup
from stayspark.operators.joins import lookup, union_all
from stayspark.shared_folder import checkpoint


def refund_link_audit(payments: DataFrame) -> DataFrame:
    """Return completed refunds with a missing or mismatched charge, and the first failed check."""
    refunds = payments.filter(is_completed_refund())
    join_keys = ["related_payment_id"]
    charges = payments.select(
        col("payment_id").alias("related_payment_id"),
        struct("booking_id", "payment_status", "currency_code", "amount").alias(
            "charge"
        ),
    )
    refunded_charges = (
        refunds.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(total("amount").alias("refunded_total"))
        .join(charges, join_keys, "left")
    )
    failure_reason = expr("""CASE WHEN related_payment_id IS NULL THEN 'unlinked'
                WHEN charge IS NULL THEN 'unknown_charge'
                WHEN charge.booking_id <> booking_id THEN 'other_booking'
                WHEN charge.payment_status <> 'captured' THEN 'not_captured'
                WHEN charge.currency_code <> currency_code THEN 'other_currency'
                WHEN refunded_total > charge.amount THEN 'over_refunded' END""")
    return (
        lookup(refunds, refunded_charges, join_keys)
        .select(
            "payment_id",
            "booking_id",
            failure_reason.alias("problem"),
            "amount",
            col("charge.amount").alias("charge_amount"),
            "refunded_total",
        )
        .filter("problem IS NOT NULL")
    )


def duplicate_charges(payments: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Return deposits and balances captured shortly after an identical charge on the same booking."""
    partition_cols = ["booking_id", "payment_type", "currency_code", "amount"]
    order_cols = ["processed_at", "payment_id"]
    charges = payments.filter(is_room_charge() & isnotnull("processed_at")).select(
        *partition_cols, *order_cols, struct(*order_cols).alias("charge")
    )
    gap_micros = micros_between("earlier.processed_at", "processed_at")
    return (
        ordered.with_running_measures(
            charges, partition_cols, order_cols, earlier=ordered.running_lag("charge")
        )
        .filter(gap_micros <= within_seconds * MICROS_PER_SECOND)
        .select(
            "payment_id",
            "booking_id",
            "amount",
            col("earlier.payment_id").alias("earlier_payment_id"),
            floor(gap_micros / MICROS_PER_SECOND).alias("gap_seconds"),
        )
    )


def payment_chain_roots(payments: DataFrame) -> DataFrame:
    """Resolve each payment to the root of its chain of retries and refunds.

    A chain is ``rooted`` if it ends at a payment with no parent, ``dangling`` if it references a
    missing payment, and ``cyclic`` if it leads to a cycle. Only payments with a parent are traversed.
    """
    nodes = payments.selectExpr("payment_id AS node", "related_payment_id AS parent")
    edges = nodes.filter("parent IS NOT NULL")
    root_nodes = nodes.filter("parent IS NULL")
    paths = checkpoint(find_roots(edges))
    root_flags = root_nodes.selectExpr("node AS end", "true AS is_rooted")
    resolved = checkpoint(
        salted_lookup(paths, root_flags, ["end"], "node").selectExpr(
            "node",
            "IF(is_rooted, 'rooted', 'dangling') AS chain_state",
            "IF(is_rooted, end, last_node) AS root",
            "CAST(IF(is_rooted, steps, steps - 1) AS INT) AS depth",
        )
    )
    root_rows = root_nodes.selectExpr("node", "'rooted'", "node", "0").toDF(
        *resolved.columns
    )
    descendant_counts = (
        resolved.filter("depth > 0")
        .groupBy("root")
        .agg(count("*").alias("descendants"))
    )
    acyclic = salted_lookup(
        resolved.union(root_rows), descendant_counts, ["root"], "node"
    ).withColumn("chain_size", zeroifnull("descendants") + 1)
    cyclic = edges.join(resolved, "node", "left_anti").selectExpr(
        "node", "'cyclic' AS chain_state"
    )
    return union_all([acyclic, cyclic]).selectExpr(
        "node AS payment_id",
        "chain_state",
        "root AS root_payment_id",
        "depth",
        "chain_size",
    )
