"""Validation of declared key constraints and rules across a set of tables."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, lower

from stayspark.concurrency import run_concurrently
from stayspark.functions.landing import is_missing
from stayspark.model import core, raw
from stayspark.model.table import Field, ForeignKey, Table
from stayspark.operators import constraints
from stayspark.operators.joins import union_all

Tables = Mapping[Table, DataFrame]


def _deduplicate_violations(violations: DataFrame, table: Table) -> DataFrame:
    """Deduplicate violations for raw tables, which can contain exact duplicate rows."""
    return violations.distinct() if table.layer == "raw" else violations


def _run_checks_concurrently(
    tables: Tables, checks: Iterable[Callable[[], DataFrame]]
) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    return union_all(run_concurrently(spark, checks))


def find_rule_violations(tables: Tables) -> DataFrame:
    """Return rows that violate their table's rules, once per violated rule."""
    return union_all(
        _deduplicate_violations(constraints.check_rules(df, table), table)
        for table, df in tables.items()
        if table.rules
    )


def find_duplicate_business_keys(tables: Tables) -> DataFrame:
    """Return all rows whose business key is not unique within their table."""
    checks = (
        partial(constraints.check_unique, df, table) for table, df in tables.items()
    )
    return _run_checks_concurrently(tables, checks)


def find_foreign_key_violations(tables: Tables) -> DataFrame:
    """Return rows whose parent is missing or, for hotel-scoped keys, belongs to another hotel."""

    def check_foreign_key(table: Table, fk: ForeignKey) -> DataFrame:
        parent = core.TABLES_BY_NAME[fk.parent]
        parent_keys = constraints.parent_keys(tables[parent], parent, fk)
        return _deduplicate_violations(
            constraints.check_foreign_key(tables[table], table, fk, parent_keys), table
        )

    checks = (
        partial(check_foreign_key, table, fk)
        for table in tables
        for fk in table.foreign_keys
    )
    return _run_checks_concurrently(tables, checks)


def find_duplicate_emails(guests: DataFrame) -> DataFrame:
    """Return all guests whose email address is not unique, ignoring case."""
    emails = guests.select("guest_id", "email", lower("email").alias("email_key"))
    return constraints.find_duplicate_keys(emails, ["email_key"])


def find_missing_landing_values(tables: Tables) -> DataFrame:
    """Return one row per missing required value in the landing tables."""
    return union_all(
        constraints.explode_violations(
            df, _required_value_checks(table), "column_name"
        ).select(lit(table.name).alias("table_name"), "landing_id", "column_name")
        for table, df in tables.items()
    )


def _required_value_checks(landing_table: Table) -> constraints.ViolationConditions:
    """Build missing-value conditions, scoped to the record kinds that require each column."""
    feeds = [feed for feed in raw.FEEDS if feed.source is landing_table]
    conditions = (
        {"record_kind": is_missing(Field("record_kind"))} if len(feeds) > 1 else {}
    )
    for feed in feeds:
        for field in feed.fields:
            if field.nullable:
                continue
            is_always_required = all(field in other.fields for other in feeds)
            kind_filter = (
                "true" if is_always_required else f"record_kind = '{feed.record_kind}'"
            )
            conditions[field.name] = f"{kind_filter} AND {is_missing(field)}"
    return conditions
