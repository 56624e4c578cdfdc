"""Parquet readers with explicit schemas and schema validation."""

from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampType,
)

from stayspark.concurrency import run_concurrently
from stayspark.model.table import Field, Table, schema_of
from stayspark.sources.folder import HadoopDirectory

# An extreme value for each type, chosen to fall outside the min/max statistics of valid files.
_SENTINEL_DEFAULTS = {
    StringType: "'\U0010ffff'",
    ShortType: "-32767S",
    IntegerType: "-2147483647",
    LongType: "-9223372036854775807L",
    DecimalType: "-9999999999.99",
    DateType: "DATE '9999-12-30'",
    TimestampType: "TIMESTAMP '9999-12-30 00:00:00Z'",
}


class SchemaMismatchError(ValueError):
    """Raised when files do not match their table's declared columns and types."""


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of a table's ``<name>.parquet`` file or directory in ``data_dir``."""
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema, avoiding a schema inference job.

    Spark reads missing columns as null, so one file's footer is checked for all expected columns.
    """
    path = table_path(data_dir, table)
    df = spark.read.schema(schema_of(table.given_fields)).parquet(path)
    columns = HadoopDirectory(spark, path).parquet_columns()
    if columns and (
        missing := [f.name for f in table.given_fields if f.name not in columns]
    ):
        raise SchemaMismatchError(f"{path} lacks {missing}")
    return df


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``."""
    return [read_table(spark, data_dir, table) for table in tables]


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's declared schema."""
    return empty_dataframe(spark, schema_of(table.fields))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame, built so that the optimizer can eliminate joins against it."""
    nulls = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(1).selectExpr(*nulls).filter("false")


def verify_files(spark: SparkSession, path: str, fields: Sequence[Field]) -> None:
    """Raise ``SchemaMismatchError`` unless every file has exactly these columns and types."""
    _verify_merged_schema(spark, path, fields)
    if HadoopDirectory(spark, path).is_directory():
        for (file,) in _find_files_possibly_missing_columns(
            spark, path, fields
        ).toLocalIterator():
            _verify_merged_schema(spark, unquote(file), fields)


def verify_tables(spark: SparkSession, data_dir: str, *tables: Table) -> None:
    """Raise ``SchemaMismatchError`` unless the tables in ``data_dir`` match their schemas."""
    checks = (
        partial(verify_files, spark, table_path(data_dir, t), t.given_fields)
        for t in tables
    )
    run_concurrently(spark, checks)


def _verify_merged_schema(
    spark: SparkSession, path: str, fields: Sequence[Field]
) -> None:
    schema = spark.read.option("mergeSchema", "true").parquet(path).schema
    actual = {f"{field.name} {field.dataType.simpleString()}" for field in schema}
    expected = {f"{field.name} {field.sql_type}" for field in fields}
    if actual != expected:
        raise SchemaMismatchError(
            f"{path} lacks {sorted(expected - actual)} and has {sorted(actual - expected)} instead"
        )


def _find_files_possibly_missing_columns(
    spark: SparkSession, path: str, fields: Sequence[Field]
) -> DataFrame:
    """Run a distributed scan for files that may lack a column, which a merged schema would hide.

    Spark fills a missing column with its default value. With a sentinel as the default, filtering
    on it skips valid files using footer statistics. Types without a sentinel are checked for nulls.
    """
    schema, predicates = StructType(), []
    for field in fields:
        sentinel = _SENTINEL_DEFAULTS.get(type(field.dtype))
        schema.add(
            field.name,
            field.dtype,
            metadata={"EXISTS_DEFAULT": sentinel} if sentinel else None,
        )
        predicates.append(
            f"{field.name} = {sentinel}" if sentinel else f"{field.name} IS NULL"
        )
    candidates = spark.read.schema(schema).parquet(path).filter(" OR ".join(predicates))
    return candidates.select("_metadata.file_path").distinct()
