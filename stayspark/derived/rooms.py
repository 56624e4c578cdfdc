"""Generate each hotel's room inventory from its room types."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, lit, row_number, sequence

ROOM_NUMBER_BASE = 100


def expand_room_inventory(
    room_types: DataFrame, rooms_per_type: int = 12, rooms_per_floor: int = 10
) -> DataFrame:
    """Explode each room type into rooms, numbered from 101 per hotel and filling floors in order.

    The window ranks only room types, whose count per hotel is bounded by the ``floor_number`` range.
    """
    property_window = Window.partitionBy("property_id").orderBy(
        "room_type_code", "room_type_id"
    )
    start_index = (row_number().over(property_window) - 1) * rooms_per_type
    room_indices = sequence("first", col("first") + rooms_per_type - 1, lit(1))
    return (
        room_types.withColumn("first", start_index)
        .withColumn("index", explode(room_indices))
        .selectExpr(
            "property_id",
            f"CAST({ROOM_NUMBER_BASE} + index + 1 AS STRING) AS room_number",
            "room_type_id",
            f"CAST(index div {rooms_per_floor} + 1 AS SMALLINT) AS floor_number",
        )
    )
