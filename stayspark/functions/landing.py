"""Parse and format the string values in landing rows and updates.

Values are not trimmed or case-normalized. Null is an explicit null, an empty string means the
source omitted the value, and any string that does not match the patterns below is unparseable.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, to_csv, when

from stayspark.model.table import (
    BOOLEAN,
    DATE,
    TIMESTAMP,
    MONEY,
    NOW,
    SMALLINT,
    TEXT,
    Field,
    matches,
)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_OFFSET_PATTERN = r"(Z|[+-][0-9]{2}:[0-5][0-9])"

# The only accepted format for each type. Spark's casts alone are much more permissive.
TYPE_PATTERNS = {
    DATE: _DATE_PATTERN,
    TIMESTAMP: f"{_DATE_PATTERN}T{_TIME_PATTERN}{_OFFSET_PATTERN}",
    BOOLEAN: r"true|false",
    SMALLINT: r"-?[0-9]+",
    MONEY: r"-?[0-9]+(\.[0-9]+)?",
}


def default_value(field: Field, now: Column) -> Column:
    """Return the default for an omitted field, or null if it has no default."""
    return now if field.default is NOW else lit(field.default).cast(field.sql_type)


def parse_value(raw_column: str, field: Field, now: Column) -> Column:
    """Parse ``raw_column`` as the field's type; the default if empty, null if unparseable."""
    value_sql = raw_column
    if field.dtype != TEXT:
        cast_sql = f"try_cast({raw_column} AS {field.sql_type})"
        value_sql = (
            f"IF({matches(raw_column, TYPE_PATTERNS[field.dtype])}, {cast_sql}, NULL)"
        )
    return when(expr(f"{raw_column} = ''"), default_value(field, now)).otherwise(
        expr(value_sql)
    )


def format_value(field: Field) -> Column:
    """Format a column as a landing string. Timestamps are truncated to seconds and use UTC."""
    if field.dtype != TIMESTAMP:
        return col(field.name).cast("string")
    csv_options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssX"}
    return when(isnotnull(field.name), to_csv(struct(field.name), csv_options))


def is_unparseable(raw_column: str, parsed_column: str) -> str:
    """Return a SQL predicate for non-empty strings that ``parse_value`` failed to parse."""
    return f"{raw_column} <> '' AND {parsed_column} IS NULL"


def is_missing(field: Field) -> str:
    """Return a SQL predicate for a landing value that is null, or omitted with no default."""
    if field.default is None:
        return f"coalesce({field.name}, '') = ''"
    return f"{field.name} IS NULL"


def last_assignment(column: str) -> Column:
    """Return the last entry for ``column`` in an update's ``assignments``, or null if absent."""
    return expr(
        f"try_element_at(filter(assignments, a -> a.column_name = '{column}'), -1)"
    )
