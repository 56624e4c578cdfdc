"""Gap-free reference numbers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stayspark.functions.text import numbered_reference
from stayspark.operators import ordered


def assign_references(
    df: DataFrame, order_by: Sequence[str], prefix: str, width: int
) -> DataFrame:
    """Add a global row number as ``sequence`` and its formatted reference as ``new_reference``.

    ``order_by`` must define a total order.
    """
    numbered = ordered.with_running_measures(
        df, [], order_by, sequence=ordered.running_row_number()
    )
    reference = numbered_reference(prefix, col("sequence"), width)
    return numbered.withColumn("new_reference", reference)
