"""Test that micro-batches avoid full-table shuffles and rewrites. All data is synthetic."""

from collections import Counter
from pathlib import Path

import pytest

from stayspark.model import core, raw
from stayspark.sources import warehouse as storage
from stayspark.sources.warehouse import Merge, Warehouse
from stayspark.streaming.backfill import backfill
from stayspark.streaming.ingest import stream_validated_ingest, trace_outcomes
from stayspark.streaming.payment_updates import stream_payment_updates
from stayspark.streaming.runtime import Streams
from tests.rows import collect_as_dict, make_table_df, update, write_data_dir
from tests.traffic import traffic

STORED_ROW_COUNT = 10_000


@pytest.mark.parametrize("is_split", [False, True])
def test_scattered_updates_do_not_shuffle_target_table(spark, root, tmp_path, is_split):
    statuses = {f"Y{n}": "captured" for n in range(STORED_ROW_COUNT)}
    voided = dict.fromkeys(list(statuses)[::50], "voided")
    tables = {
        core.PAYMENTS: [{"payment_id": key} for key in statuses],
        raw.ROW_UPDATES: [
            update(core.PAYMENTS, key, payment_status="voided") for key in voided
        ],
    }
    data_dir = write_data_dir(tmp_path / "data", tables)
    warehouse = Warehouse(spark, root, bucket_bytes=20_000).attach(
        data_dir, core.PAYMENTS
    )
    if is_split:
        warehouse.maintain(core.PAYMENTS)
    streams = Streams(warehouse, str(tmp_path / "in"))
    with traffic(spark, tmp_path) as metrics:
        backfill(
            streams, data_dir, stream_payment_updates, {raw.ROW_UPDATES: "update_id"}
        )
    payments = warehouse.read(core.PAYMENTS)
    assert (
        collect_as_dict(payments, "payment_id", "payment_status") == statuses | voided
    )
    assert 0 < metrics["shuffled"] < STORED_ROW_COUNT


def test_repeated_merges_respect_files_per_bucket_limit(spark, root, monkeypatch):
    monkeypatch.setattr(storage, "FILES_PER_BUCKET", 3)
    cities = {f"G{n}": "Testville" for n in range(200)}
    warehouse = Warehouse(spark, root, bucket_bytes=1000)
    warehouse.publish(
        core.GUESTS,
        make_table_df(spark, core.GUESTS, [{"guest_id": key} for key in cities]),
    )
    warehouse.maintain(core.GUESTS)
    warehouse = Warehouse(spark, root)
    for offset, city in enumerate("ABCDE"):
        updated_guests = [
            {"guest_id": key, "city": city} for key in list(cities)[offset::6]
        ]
        cities |= {guest["guest_id"]: city for guest in updated_guests}
        warehouse.commit(
            Merge(core.GUESTS, make_table_df(spark, core.GUESTS, updated_guests))
        )
        file_counts = Counter(
            Path(file).parent for file in warehouse.read(core.GUESTS).inputFiles()
        )
        assert len(file_counts) > 1 and max(file_counts.values()) <= 3
    assert collect_as_dict(warehouse.read(core.GUESTS), "guest_id", "city") == cities


def test_append_does_not_copy_or_shuffle_attached_bookings(spark, root, tmp_path):
    stored_rows = [
        {
            "booking_id": f"B{n}",
            "booking_reference": f"BKG-{n}",
            "booking_status": "cancelled",
        }
        for n in range(STORED_ROW_COUNT)
    ]
    incoming_rows = [{"booking_reference": "BKG-NEW"}]
    parent_tables = dict.fromkeys((core.HOTELS, core.ROOMS, core.GUESTS), [{}])
    tables = parent_tables | {core.BOOKINGS: stored_rows, raw.BOOKINGS: incoming_rows}
    data_dir = write_data_dir(tmp_path / "data", tables)
    warehouse = Warehouse(spark, root, bucket_bytes=60_000).attach(
        data_dir, *core.TABLES
    )
    attached_files = set(warehouse.read(core.BOOKINGS).inputFiles())
    streams = Streams(warehouse, str(tmp_path / "in"))
    backfill(streams, data_dir, stream_validated_ingest, {raw.BOOKINGS: "landing_id"})
    assert attached_files < set(warehouse.read(core.BOOKINGS).inputFiles())

    with traffic(spark, tmp_path) as metrics:
        outcomes = trace_outcomes(
            warehouse, make_table_df(spark, raw.BOOKINGS, incoming_rows)
        )
        assert collect_as_dict(outcomes, "landing_id", "outcome") == {1: "inserted"}
    assert 0 < metrics["shuffled"] < STORED_ROW_COUNT / 10
