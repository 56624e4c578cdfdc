"""Test cross-batch and arbitrary-column updates, guest deduplication and room reassignment."""

import random
from decimal import Decimal

import pytest

from stayspark.definitions import load_sql_definition
from stayspark.loads import jobs, updates
from stayspark.model.audit import MERGED_GUESTS, REJECTED_ROWS
from stayspark.model.core import BOOKINGS, GUESTS, HOTELS, PAYMENTS, ROOM_TYPES, ROOMS
from stayspark.model.raw import ROW_UPDATES
from stayspark.sources.warehouse import Warehouse
from tests.comparison import assert_matches_definition, connect, sample_data_dir
from tests.odd_data import generate_edge_case_tables, with_edge_case_corrections
from tests.rows import (
    at,
    snapshot_tables,
    day,
    make_table_df,
    lines,
    update,
    write_data_dir,
)

TIMESTAMP_TEXT = "2024-01-02T02:04:05Z"


def test_late_arriving_update_preserves_newer_value_and_timestamp(warehouse, tmp_path):
    warehouse.attach(write_data_dir(tmp_path / "data", {BOOKINGS: [{}]}), BOOKINGS)
    newer = update(BOOKINGS, "B1", hour=9, agreed_nightly_rate=200)
    older = update(
        BOOKINGS, "B1", hour=2, agreed_nightly_rate=50, check_out_date=day(3)
    )
    for batch in ([newer], [newer, older]):
        updates.apply_updates(
            warehouse, make_table_df(warehouse.spark, ROW_UPDATES, batch), BOOKINGS
        )
    (booking,) = warehouse.read(BOOKINGS).toArrow().to_pylist()
    assert (booking["room_revenue_amount"], booking["updated_at"]) == (
        Decimal(600),
        at(hours=9),
    )


@pytest.mark.parametrize("seed", [2, 3])
def test_random_unique_and_foreign_key_corrections_match_sql_definition(
    spark, tmp_path, seed
):
    data_dir = write_data_dir(
        tmp_path / "data",
        with_edge_case_corrections(generate_edge_case_tables(seed), seed),
    )
    result_df = jobs.apply_any_column_updates(spark, data_dir)
    assert_matches_definition(result_df, "apply_any_column_updates", data_dir)
    outcomes = set(result_df.toArrow()["outcome"].to_pylist())
    assert outcomes == {
        "invalid",
        "duplicate_key",
        "overlap",
        "missing_parent",
        "updated",
    }


def test_corrections_enforce_unique_overlap_and_foreign_key_constraints(
    spark, root, tmp_path
):
    def make_booking(number: int) -> dict:
        ids = {"booking_id": f"B{number}", "booking_reference": f"BKG-{number}"}
        return {**ids, "check_in_date": day(number), "check_out_date": day(number + 1)}

    cases = [
        (update(BOOKINGS, "B1", room_id="R2"), "updated", "R2"),
        (update(BOOKINGS, "B2", room_id="R2"), "overlap", "R1"),
        (update(BOOKINGS, "B3", room_id="R3"), "missing_parent", "R1"),
        (update(BOOKINGS, "B4", room_id="R3", property_id="P2"), "updated", "R3"),
        (update(BOOKINGS, "B5", booking_reference="BKG-1"), "duplicate_key", "BKG-5"),
        (
            update(BOOKINGS, "B6", booked_at="2024-01-02T03:04:05+01:00"),
            "updated",
            TIMESTAMP_TEXT,
        ),
        (update(BOOKINGS, "B7", adults_count="two"), "invalid", "1"),
        (
            update(GUESTS, "G1", last_name="Corrected", guest_id="G9"),
            "updated",
            "Corrected",
        ),
        (update(GUESTS, "G3", email="A@test.example"), "duplicate_key", None),
        (update(ROOMS, "R2", room_number="101"), "duplicate_key", "102"),
        (update(ROOMS, "R3", room_number="102", property_id="P1"), "updated", "102"),
        (
            update(PAYMENTS, "Y1", amount="7.005", related_payment_id="Y1"),
            "updated",
            "7.01",
        ),
    ]
    shared_email = {"email": "a@test.example"}
    other_hotel = {"property_id": "P2"}
    tables = {
        HOTELS: [{}, {"property_code": "H-2", **other_hotel}],
        ROOMS: [
            {},
            {"room_id": "R2", "room_number": "102"},
            {"room_id": "R3", **other_hotel},
        ],
        GUESTS: [shared_email, {"guest_id": "G2", **shared_email}, {"guest_id": "G3"}],
        BOOKINGS: [
            *map(make_booking, range(1, 8)),
            {**make_booking(2), "booking_id": "B0", "room_id": "R2"},
        ],
        PAYMENTS: [{}],
        ROW_UPDATES: [
            *(change for change, _, _ in cases),
            {"table_name": "spa", "row_id": "S1"},
        ],
    }
    result_df = jobs.apply_any_column_updates(
        spark, write_data_dir(tmp_path / "data", tables), root
    )
    actual = {(row.row_id, row.column_name): row[3:] for row in result_df.collect()}
    for change, *expected in cases:
        assert actual[
            change["row_id"], change["assignments"][0]["column_name"]
        ] == tuple(expected)
    assert len(actual) == 2 * len(cases) + 2
    assert Warehouse(spark, root).read(REJECTED_ROWS).count() == 7


def test_corrections_match_booking_updates_for_nightly_rate(spark):
    data_dir = sample_data_dir("sf0.01")
    result_df = jobs.apply_any_column_updates(spark, data_dir)
    rates = result_df.filter("column_name = 'agreed_nightly_rate'").collect()
    expected_sql = f"""SELECT booking_id, outcome, agreed_nightly_rate::TEXT
                  FROM ({load_sql_definition("apply_booking_updates")})"""
    expected = set(connect(data_dir).execute(expected_sql).fetchall())
    assert (
        rates
        and {(row.row_id, row.outcome, row.final_value) for row in rates} <= expected
    )


def test_guest_merge_preserves_bookings_and_is_idempotent(spark, root, odd_data):
    first_result = sorted(lines(jobs.merge_duplicate_guests(spark, odd_data, root)))
    warehouse = Warehouse(spark, root)
    bookings_df = warehouse.read(BOOKINGS)
    merged_guests_df = warehouse.read(MERGED_GUESTS)
    assert (
        bookings_df.count()
        == spark.read.parquet(f"{odd_data}/bookings.parquet").count()
    )
    assert (
        merged_guests_df.count() > 0
        and bookings_df.join(merged_guests_df, "guest_id").isEmpty()
    )
    assert (
        sorted(lines(jobs.merge_duplicate_guests(spark, odd_data, root)))
        == first_result
    )
    assert snapshot_tables(Warehouse(spark, root)) == snapshot_tables(warehouse)


def make_high_occupancy_tables() -> dict:
    rng = random.Random(3)
    arrivals = [rng.randrange(12) for _ in range(150)]
    return {
        ROOM_TYPES: [{}, {"room_type_id": "T2", "max_occupancy": 4}],
        ROOMS: [
            {"room_id": f"R{n}", "room_type_id": f"T{n % 3}", "is_active": n != 1}
            for n in range(20)
        ],
        BOOKINGS: [
            {
                "booking_id": f"B{i}",
                "room_id": f"R{rng.randrange(4)}",
                "booking_status": rng.choice(
                    ["confirmed", "pending", "checked_in", "cancelled"]
                ),
                "check_in_date": day(arrival),
                "check_out_date": day(arrival + rng.choice([1, 1, 2, 5])),
                "adults_count": rng.choice([1, 1, 3, 5]),
            }
            for i, arrival in enumerate(arrivals)
        ],
    }


@pytest.mark.parametrize("data", ["crowded", "sf0.1"])
def test_displaced_stays_are_relocated_when_rooms_are_available(
    spark, root, tmp_path, data
):
    is_high_occupancy = data == "crowded"
    data_dir = (
        write_data_dir(tmp_path / "data", make_high_occupancy_tables())
        if is_high_occupancy
        else sample_data_dir(data)
    )
    relocations_df = jobs.relocate_displaced_stays(spark, data_dir, root)
    connection = connect(data_dir)
    connection.register("moves", relocations_df.toArrow())
    connection.register("published", Warehouse(spark, root).read(BOOKINGS).toArrow())
    expected_sql = f"""
        SELECT booking_id,
               CASE WHEN NOT EXISTS (FROM rooms r WHERE r.room_id = b.room_id
                                     AND r.property_id = b.property_id AND r.is_active)
                    THEN 'room_unavailable' WHEN NOT admitted THEN 'double_booked' END AS reason,
               b.room_id
        FROM bookings b JOIN ({load_sql_definition("first_come_stay_admission")}) USING (booking_id)
        WHERE booking_status IN ('pending', 'confirmed') AND reason IS NOT NULL"""
    assert sorted(row[:3] for row in relocations_df.collect()) == sorted(
        connection.sql(expected_sql).fetchall()
    )

    available_rooms_sql = """
        SELECT new_room_id, b.room_id = coalesce(new_room_id, old_room_id), (
            SELECT list(r.room_id) FROM rooms r JOIN room_types t USING (room_type_id)
            WHERE r.property_id = b.property_id AND r.is_active
              AND t.max_occupancy >= b.adults_count + b.children_count
              AND NOT EXISTS (
                  FROM published o
                  WHERE o.room_id = r.room_id AND o.booking_id <> b.booking_id
                    AND o.booking_status NOT IN ('cancelled', 'no_show')
                    AND greatest(o.check_in_date, b.check_in_date)
                        < least(o.check_out_date, b.check_out_date))
              AND NOT EXISTS (
                  FROM bookings o
                  WHERE o.room_id = r.room_id AND o.booking_status NOT IN ('cancelled', 'no_show')
                    AND greatest(o.check_in_date, b.check_in_date)
                        < least(o.check_out_date, b.check_out_date)))
        FROM moves JOIN published b USING (booking_id)"""
    outcomes = connection.sql(available_rooms_sql).fetchall()
    assert all(
        is_stored and room in (available or [None])
        for room, is_stored, available in outcomes
    )
    assert len({room is None for room, _, _ in outcomes}) == 2

    rerun_df = jobs.relocate_displaced_stays(spark, data_dir, root)
    assert sorted(lines(rerun_df)) == sorted(lines(relocations_df))
