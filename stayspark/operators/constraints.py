"""Validate not-null, check, unique and foreign key constraints.

Every check reports violations by ``table_name``, ``rule_name`` and ``row_key``. Cross-row checks
shuffle only keys, after partial aggregation. The few violating keys are then staged so that Spark
has accurate size statistics and can retrieve the matching rows with a broadcast join.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit

from stayspark.model.table import Field, ForeignKey, Table
from stayspark.operators.conform import generated_columns
from stayspark.operators.joins import lookup
from stayspark.shared_folder import stage

# Maps each violation label to the SQL predicate that detects it.
ViolationConditions = Mapping[str, str]


def _violation_labels_sql(conditions: ViolationConditions) -> str:
    labels = (
        f"IF({condition}, '{label}', NULL)" for label, condition in conditions.items()
    )
    return ", ".join(labels) or "CAST(NULL AS STRING)"


def describe_violations(
    conditions: ViolationConditions, separator: str = "; "
) -> Column:
    """Concatenate each row's violation labels. Valid rows get an empty string."""
    return expr(f"concat_ws('{separator}', {_violation_labels_sql(conditions)})")


def explode_violations(
    rows: DataFrame, conditions: ViolationConditions, label_column: str
) -> DataFrame:
    """Explode each row into one row per violation, in a single scan."""
    return rows.selectExpr(
        "*", f"explode(array({_violation_labels_sql(conditions)})) AS {label_column}"
    ).filter(f"{label_column} IS NOT NULL")


def row_violation_conditions(
    table: Table, fields: Iterable[Field]
) -> ViolationConditions:
    """Return conditions for nulls in required ``fields``, rule violations and overflows."""
    null_checks = {
        f"missing {f.name}": f"{f.name} IS NULL" for f in fields if not f.nullable
    }
    rule_checks = {
        f"breaks {name}": f"NOT ({rule})" for name, rule in table.rules.items()
    }
    overflow_checks = {
        f"{name} out of range": f"{sql} IS NULL AND ({table[name].generated}) IS NOT NULL"
        for name, sql in generated_columns(table).items()
    }
    return {**null_checks, **rule_checks, **overflow_checks}


def check_required(rows: DataFrame, table: Table) -> DataFrame:
    """Return one violation per null in a required column, using the column as the rule name."""
    null_checks = {
        f.name: f"{f.name} IS NULL" for f in table.given_fields if not f.nullable
    }
    return _format_violations(
        explode_violations(rows, null_checks, "rule_name"), table, col("rule_name")
    )


def check_rules(rows: DataFrame, table: Table) -> DataFrame:
    """Return one violation per row and failed check constraint."""
    rule_checks = {name: f"NOT ({rule})" for name, rule in table.rules.items()}
    return _format_violations(
        explode_violations(rows, rule_checks, "rule_name"), table, col("rule_name")
    )


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows with duplicate keys and their count in ``copies``. Ignores keys with nulls."""
    non_null_rows = rows.dropna(subset=list(key))
    duplicate_keys = (
        non_null_rows.groupBy(*key).agg(count("*").alias("copies")).filter("copies > 1")
    )
    return lookup(non_null_rows, stage(duplicate_keys), key, "inner")


def check_unique(
    rows: DataFrame, table: Table, key: Sequence[str] | None = None
) -> DataFrame:
    """Return one violation per row with a duplicate ``key`` (the business key by default)."""
    key = key or table.business_key or table.primary_key
    return _format_violations(
        find_duplicate_keys(rows, key), table, lit(",".join(key)), "copies"
    )


def foreign_key_columns(fk: ForeignKey) -> list[str]:
    """Return the child columns that must match the parent row."""
    return [fk.column, "property_id"] if fk.same_hotel else [fk.column]


def parent_keys(parent_df: DataFrame, parent_table: Table, fk: ForeignKey) -> DataFrame:
    """Select the valid values of a foreign key, aliased to the child's column names."""
    return parent_df.select(
        col(parent_table.id_column).alias(fk.column), *foreign_key_columns(fk)[1:]
    )


def check_foreign_key(
    rows: DataFrame, table: Table, fk: ForeignKey, valid_keys: DataFrame
) -> DataFrame:
    """Return one violation per row whose non-null foreign key is not among the ``parent_keys``."""
    columns = foreign_key_columns(fk)
    missing_keys = (
        rows.select(*columns).dropna().distinct().join(valid_keys, columns, "left_anti")
    )
    orphans = lookup(
        rows.dropna(subset=columns), stage(missing_keys), columns, "left_semi"
    )
    return _format_violations(
        orphans, table, lit(fk.column), col(fk.column).alias("missing_id")
    )


def _format_violations(
    rows: DataFrame, table: Table, rule_name: Column, *details: Column | str
) -> DataFrame:
    return rows.select(
        lit(table.name).alias("table_name"),
        rule_name.alias("rule_name"),
        col(table.id_column).cast("string").alias("row_key"),
        *details,
    )
