"""Incremental daily occupancy aggregates, updated as check-outs are logged or reversed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from stayspark.functions.bookings import is_completed
from stayspark.history.changes import has_known_status
from stayspark.history.reports import last_write
from stayspark.model.analytics import DAILY_OCCUPANCY
from stayspark.model.core import BOOKINGS
from stayspark.model.raw import STATUS_LOG
from stayspark.model.table import Table
from stayspark.reports.grids import nightly_totals
from stayspark.shared_folder import checkpoint
from stayspark.sources.warehouse import TableChange, Merge, Warehouse
from stayspark.streaming.runtime import Streams, build_totals_merge

_STAY_COLUMNS = (
    "booking_id",
    "property_id",
    "check_in_date",
    "check_out_date",
    "agreed_nightly_rate",
)

# Snapshot of each stay as it was aggregated, so a retraction subtracts exactly what was added.
COUNTED_STAYS = Table(
    "audit", "counted_stays", tuple(BOOKINGS[name] for name in _STAY_COLUMNS)
)


def stream_daily_occupancy(streams: Streams) -> StreamingQuery:
    """Maintain daily occupancy for bookings whose latest logged status is ``checked_out``."""
    streams.warehouse.maintain(BOOKINGS)
    latest_statuses = (
        streams.read(STATUS_LOG)
        .filter(has_known_status())
        .groupBy("booking_id")
        .agg(last_write()["booking_status"].alias("booking_status"))
    )
    return streams.start("daily_occupancy", latest_statuses, occupancy_changes)


def occupancy_changes(warehouse: Warehouse, statuses: DataFrame) -> list[TableChange]:
    """Build table changes from one row per booking whose latest status may have changed."""
    statuses = checkpoint(statuses)
    counted_stays = warehouse.read_for(COUNTED_STAYS, statuses).join(
        statuses, "booking_id"
    )
    stays = warehouse.read_for(BOOKINGS, statuses.filter(is_completed())).select(
        *_STAY_COLUMNS
    )
    completed = stays.join(statuses.filter(is_completed()), "booking_id")
    additions = completed.join(counted_stays, "booking_id", "left_anti").withColumn(
        "sign", lit(1)
    )
    retractions = counted_stays.filter(~is_completed()).withColumn("sign", lit(-1))
    stay_changes = checkpoint(additions.unionByName(retractions))

    deltas = nightly_totals(stay_changes, col("sign"))
    return [
        Merge(COUNTED_STAYS, stay_changes, drop_when=col("sign") < 0),
        build_totals_merge(
            warehouse, DAILY_OCCUPANCY, deltas, col("occupied_room_nights") == 0
        ),
    ]
