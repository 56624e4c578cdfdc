"""Jobs that compute derived data from a data directory.

Jobs that write take a warehouse ``root`` and create a new warehouse if it is omitted.
"""

from pyspark.sql import DataFrame, SparkSession

from stayspark.derived import ledger, numbering, rooms, seasons
from stayspark.model.core import BOOKINGS, PAYMENTS, ROOM_TYPES, ROOMS
from stayspark.model.vocabulary import BOOKING_PREFIX
from stayspark.operators.conform import assign_keys, with_generated_columns
from stayspark.operators.screening import inserted
from stayspark.sources.inputs import Places, read_input, read_inputs
from stayspark.sources.warehouse import Append, Warehouse


def derive_stay_measures(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Compute each booking's length of stay and room revenue at its agreed rate."""
    return with_generated_columns(
        read_input(spark, data_dir, BOOKINGS), BOOKINGS
    ).select("booking_id", "stay_nights", "room_revenue_amount", "currency_code")


def expand_room_inventory(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Generate twelve numbered rooms per room type, with ten rooms per floor."""
    return rooms.expand_room_inventory(read_input(spark, data_dir, ROOM_TYPES))


def assign_references(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Assign consecutive references to all bookings, ordered by hotel, room and check-in date."""
    order_by = ["property_id", "room_id", "check_in_date", "booking_id"]
    bookings = read_input(spark, data_dir, BOOKINGS).select(*order_by)
    return numbering.assign_references(
        bookings, order_by, BOOKING_PREFIX, width=7
    ).selectExpr("booking_id", "sequence AS booking_sequence", "new_reference")


def seasonal_rates(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Compare each booking's agreed rate with the seasonally adjusted list price."""
    priced = seasons.with_list_price(
        *read_inputs(spark, data_dir, BOOKINGS, ROOMS, ROOM_TYPES)
    )
    return seasons.seasonal_rates(priced, seasons.reference_surcharge())


def hash_split(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Split bookings deterministically into three groups, using per-season proportions."""
    return seasons.hash_split(read_input(spark, data_dir, BOOKINGS), "booking_id")


def payment_schedule(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Insert missing deposits and balances for completed stays; return each instalment's outcome."""
    warehouse = Warehouse(spark, root).attach(data_dir, BOOKINGS, PAYMENTS)
    schedule = ledger.build_payment_schedule(
        warehouse.read(BOOKINGS), warehouse.read(PAYMENTS)
    )
    warehouse.commit(Append(PAYMENTS, assign_keys(inserted(schedule), PAYMENTS)))
    return schedule.select(
        "booking_id",
        "payment_type",
        "payment_reference",
        "payment_method",
        "payment_status",
        "amount",
        "processed_at",
        "outcome",
    )


def cancellation_ledger(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Insert missing deposits and refunds for cancelled bookings and return the new rows."""
    warehouse = Warehouse(spark, root).attach(data_dir, BOOKINGS, PAYMENTS)
    new_payments = ledger.build_cancellation_ledger(
        warehouse.read(BOOKINGS), warehouse.read(PAYMENTS)
    )
    warehouse.commit(Append(PAYMENTS, new_payments))
    return new_payments.select(
        "payment_reference",
        "booking_id",
        "payment_type",
        "payment_status",
        "amount",
        "processed_at",
        "related_payment_reference",
    )
