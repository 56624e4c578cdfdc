"""Stage the first landing row for each new business key, unvalidated, for a later load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, min_by, struct

from stayspark.loads.keys import has_key
from stayspark.model.raw import Feed
from stayspark.model.table import BIGINT, Field, Table
from stayspark.operators.joins import semi_join_batch
from stayspark.sources.warehouse import Append, Warehouse


def staging_table(feed: Feed) -> Table:
    """Return a feed's staging table: the source fields plus a count of skipped duplicates."""
    fields = (*feed.source.fields, Field("skipped_copies", BIGINT))
    return Table("raw", f"staged_{feed.target.name}", fields)


def stage_new_keys(warehouse: Warehouse, feed: Feed, landing_df: DataFrame) -> Append:
    """Build the append that stages keys not already in the core or staging table."""
    key_columns = list(feed.target.business_key)
    table = staging_table(feed)
    existing_keys_df = (
        warehouse.read(feed.target)
        .select(*key_columns)
        .union(warehouse.read(table).select(*key_columns))
    )
    new_rows_df = (
        landing_df.filter(has_key(key_columns))
        .groupBy(*key_columns)
        .agg(
            min_by(struct(*landing_df.columns), "landing_id").alias("first"),
            (count("*") - 1).alias("skipped_copies"),
        )
        .join(
            semi_join_batch(existing_keys_df, landing_df, key_columns).distinct(),
            key_columns,
            "left_anti",
        )
    )
    return Append(table, new_rows_df.select("first.*", "skipped_copies"))
