"""Types and helpers for declaring table schemas and constraints.

Parquet does not enforce defaults, keys or check constraints, so each table declares them once.
Reads, loads, updates and audits all use that definition.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(12, 2)
DAILY_MONEY = DecimalType(14, 2)
TOTAL_MONEY = DecimalType(18, 2)

# Sentinel default that resolves to the row's arrival timestamp.
NOW = object()


@dataclass(frozen=True)
class Field:
    """A column definition. ``generated`` holds the SQL expression for a generated column."""

    name: str
    dtype: DataType = TEXT
    nullable: bool = False
    default: object = None
    generated: str | None = None

    @property
    def sql_type(self) -> str:
        """The Spark SQL type name."""
        return self.dtype.simpleString()


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``column`` to the primary key of the ``parent`` table.

    If ``same_hotel`` is set, the parent row must also have the same ``property_id``.
    """

    column: str
    parent: str
    same_hotel: bool = False


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition in the raw, core, analytics or audit layer.

    The first ``key_width`` fields form the primary key. ``rules`` maps check constraint names to
    SQL predicates; a row violates a constraint when the predicate is false, not when it is null.
    Files are sorted by ``sort_by`` so that filters on those columns can skip most pages using
    Parquet statistics. Large tables are bucketed by ``bucket_by``, which must be immutable.
    """

    layer: str
    name: str
    fields: tuple[Field, ...]
    key_width: int = 1
    business_key: tuple[str, ...] = ()
    rules: Mapping[str, str] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    sort_by: tuple[str, ...] = ()
    bucket_by: str | None = None

    @property
    def full_name(self) -> str:
        """The qualified table name in the warehouse, such as ``core.bookings``."""
        return f"{self.layer}.{self.name}"

    @property
    def columns(self) -> list[str]:
        """All column names, in order."""
        return [column.name for column in self.fields]

    @property
    def primary_key(self) -> list[str]:
        """The primary key column names."""
        return self.columns[: self.key_width]

    @property
    def id_column(self) -> str:
        """The primary key column name. Requires a single-column primary key."""
        (name,) = self.primary_key
        return name

    @property
    def bucket_column(self) -> str:
        """The bucketing column, which defaults to the last primary key column."""
        return self.bucket_by or self.primary_key[-1]

    @property
    def given_fields(self) -> tuple[Field, ...]:
        """The input fields, excluding generated columns."""
        return tuple(column for column in self.fields if not column.generated)

    def __getitem__(self, name: str) -> Field:
        return {column.name: column for column in self.fields}[name]


def schema_of(fields: Iterable[Field]) -> StructType:
    """Build a Spark schema. All fields are nullable so that audits can detect missing values."""
    return StructType([StructField(column.name, column.dtype) for column in fields])


def matches(column: str, pattern: str) -> str:
    """Return a SQL predicate for a full regex match. A trailing newline does not match."""
    return rf"{column} RLIKE r'\A(?:{pattern})\z'"


def one_of(column: str, values: Iterable[str]) -> str:
    """Return a SQL ``IN`` predicate for the given values."""
    return f"{column} IN ({', '.join(map(repr, values))})"
