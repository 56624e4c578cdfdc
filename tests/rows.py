"""Helpers for building small test tables. All names, addresses and numbers are synthetic."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stayspark.model import core, raw
from stayspark.model.audit import LOAD_RECORDS
from stayspark.model.table import Table, schema_of
from stayspark.sources.warehouse import Warehouse

Rows = Sequence[Mapping[str, object]]

BASE_DATE = date(2024, 1, 30)
START = datetime(2024, 1, 1, tzinfo=UTC)


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``BASE_DATE``."""
    return BASE_DATE + timedelta(days=offset)


def at(**elapsed: float) -> datetime:
    """Return ``START`` plus the elapsed time, given as ``timedelta`` keyword arguments."""
    return START + timedelta(**elapsed)


# Valid defaults for columns that a test does not set.
_DEFAULT_VALUES = {
    "property_id": "P1",
    "property_code": "H-1",
    "property_name": "Test Hotel",
    "city": "Testville",
    "country_code": "NL",
    "timezone_name": "Europe/Amsterdam",
    "currency_code": "EUR",
    "is_active": True,
    "room_type_id": "T1",
    "room_type_code": "STD",
    "room_type_name": "Standard",
    "base_nightly_rate": Decimal("100.00"),
    "max_occupancy": 2,
    "is_sellable": True,
    "room_id": "R1",
    "room_number": "101",
    "guest_id": "G1",
    "guest_reference": "GST-1",
    "first_name": "Test",
    "last_name": "Guest",
    "marketing_consent": False,
    "booking_id": "B1",
    "booking_reference": "BKG-1",
    "booked_at": START,
    "check_in_date": day(0),
    "check_out_date": day(1),
    "booking_status": "checked_out",
    "booking_channel": "direct",
    "adults_count": 1,
    "children_count": 0,
    "agreed_nightly_rate": Decimal("100.00"),
    "payment_id": "Y1",
    "payment_reference": "PAY-1",
    "payment_type": "deposit",
    "payment_method": "cash",
    "payment_status": "captured",
    "amount": Decimal("25.00"),
    "batch_id": 1,
    **dict.fromkeys(("created_at", "updated_at", "landed_at"), START),
    **dict.fromkeys(("changed_at", "received_at", "issued_at"), START),
}


def as_text(value: object) -> str | None:
    """Serialize a value to the landing text format."""
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, datetime):
        return value.isoformat(timespec="seconds")
    return None if value is None else str(value)


def update(table: Table, row_id: str, hour: float = 0, **values: object) -> dict:
    """Build a row update issued ``hour`` hours after ``START``."""
    assignments = [
        {"column_name": k, "new_value": as_text(v)} for k, v in values.items()
    ]
    return {
        "table_name": table.name,
        "row_id": row_id,
        "issued_at": at(hours=hour),
        "assignments": assignments,
    }


def arrow_table(table: Table, rows: Rows) -> pa.Table:
    """Build an Arrow table with defaults filled in. Raw row IDs default to a 1-based sequence."""
    records = []
    for row_number, row in enumerate(rows, start=1):
        values = {table.id_column: row_number, **_DEFAULT_VALUES, **row}
        if table in raw.LANDING_TABLES:
            values |= {
                f.name: as_text(values.get(f.name)) for f in table.fields if f.nullable
            }
        records.append(values)
    return pa.Table.from_pylist(records, to_arrow_schema(schema_of(table.given_fields)))


def make_table_df(spark: SparkSession, table: Table, rows: Rows) -> DataFrame:
    """Build a DataFrame for ``table`` using the defaults applied by ``arrow_table``."""
    return spark.createDataFrame(arrow_table(table, rows))


def make_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Build a DataFrame from columns passed as keyword arguments."""
    return spark.createDataFrame(pa.table(columns))


def write_data_dir(data_dir: Path, tables: Mapping[Table, Rows], files: int = 1) -> str:
    """Write all core and raw tables as Parquet. Tables not in ``tables`` are written empty.

    If ``files`` > 1, each table is a directory with rows distributed round-robin across files.
    """
    for table in (*core.TABLES, *raw.TABLES):
        rows = arrow_table(table, tables.get(table, []))
        path = data_dir / f"{table.name}.parquet"
        for part in range(files):
            file = path / f"{part}.parquet" if files > 1 else path
            file.parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                rows.take(pa.array(range(part, len(rows), files), pa.int64())), file
            )
    return str(data_dir)


def collect_as_dict(df: DataFrame, key: str, value: str) -> dict:
    """Collect two columns into a dictionary, asserting that the keys are unique."""
    pairs = [(row[key], row[value]) for row in df.toArrow().to_pylist()]
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def lines(df: DataFrame) -> list[str]:
    """Collect rows as comma-separated strings, preserving their order."""
    return [", ".join(map(str, row)) for row in df.collect()]


def snapshot_tables(warehouse: Warehouse) -> dict[str, list[str]]:
    """Snapshot all warehouse tables except the load records, which every run appends to."""
    names = set(warehouse.table_names()) - {LOAD_RECORDS.full_name}
    return {name: sorted(lines(warehouse.read(name))) for name in names}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
