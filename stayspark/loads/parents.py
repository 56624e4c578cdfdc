"""Parent row lookups for referential integrity checks."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stayspark.model import core
from stayspark.model.table import ForeignKey
from stayspark.operators import constraints
from stayspark.operators.joins import lookup, bloom_prefilter
from stayspark.sources.warehouse import Warehouse


def lookup_parents(
    warehouse: Warehouse, df: DataFrame, foreign_keys: Iterable[ForeignKey]
) -> DataFrame:
    """Add a ``_found_<column>`` flag per foreign key: true if the parent exists, otherwise null."""
    flagged_df = df
    for fk in foreign_keys:
        parent = core.TABLES_BY_NAME[fk.parent]
        columns = constraints.foreign_key_columns(fk)
        parent_keys_df = constraints.parent_keys(warehouse.read(parent), parent, fk)
        candidate_keys_df = bloom_prefilter(parent_keys_df, df, columns).distinct()
        flagged_df = lookup(
            flagged_df,
            candidate_keys_df.withColumn(f"_found_{fk.column}", lit(True)),
            columns,
        )
    return flagged_df


def is_orphan(fk: ForeignKey) -> str:
    """Return a SQL condition for a non-null foreign key that ``lookup_parents`` did not match."""
    return f"{fk.column} IS NOT NULL AND _found_{fk.column} IS NULL"
