"""Parse raw landing strings into typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, struct, when

from stayspark.functions.landing import is_unparseable, parse_value
from stayspark.model.raw import Feed
from stayspark.model.table import TEXT
from stayspark.operators.constraints import (
    describe_violations,
    row_violation_conditions,
)


def read_feed(landing_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's columns to their declared types, applying defaults to missing values.

    No rows are dropped. Unparseable values become null and are listed in ``unreadable_columns``.
    """
    non_text_columns = sorted(
        field.name for field in feed.fields if field.dtype != TEXT
    )
    parsed_df = landing_df.select(
        "landing_id",
        "batch_id",
        "landed_at",
        *(parse_value(f.name, f, col("landed_at")).alias(f.name) for f in feed.fields),
        struct(*non_text_columns).alias("_sent"),
    )
    parse_errors = {
        name: is_unparseable(f"_sent.{name}", name) for name in non_text_columns
    }
    return parsed_df.withColumn(
        "unreadable_columns", describe_violations(parse_errors, ",")
    ).drop("_sent")


def validation_errors(feed: Feed) -> Column:
    """Return the validation error message for a ``read_feed`` row, empty if the row is valid."""
    parse_errors = concat(lit("unreadable "), "unreadable_columns")
    constraint_errors = describe_violations(
        row_violation_conditions(feed.target, feed.fields)
    )
    return when(col("unreadable_columns") != "", parse_errors).otherwise(
        constraint_errors
    )
