"""Test that inserts of typed rows reject constraint violations and accept valid edge cases.

All guests and addresses are synthetic.
"""

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from stayspark.loads.insert import ConstraintViolation, append_validated
from stayspark.model import core
from stayspark.model.audit import REJECTED_ROWS, STATUS_HISTORY
from stayspark.model.core import BOOKINGS, GUESTS, HOTELS, PAYMENTS, ROOM_TYPES, ROOMS
from stayspark.operators.constraints import check_required, check_rules, check_unique
from stayspark.plans.jobs import migrate_validated_core
from stayspark.quality import checks, integrity
from stayspark.sources.files import read_table
from stayspark.sources.warehouse import Warehouse
from tests.comparison import sample_data_dir
from tests.rows import (
    START,
    at,
    collect_as_dict,
    day,
    make_table_df,
    make_df,
    lines,
    write_data_dir,
)

# One synthetic violation per validation rule.
DEFECTS = {
    HOTELS: {
        "property_code_format": {"property_code": "h 1"},
        "country_code_format": {"country_code": "NL\n"},
        "currency_code_format": {"currency_code": "EURO"},
    },
    ROOM_TYPES: {
        "base_nightly_rate": {"base_nightly_rate": Decimal("-0.01")},
        "max_occupancy": {"max_occupancy": 21},
    },
    GUESTS: {
        "guest_reference_format": {"guest_reference": "GST-"},
        "guest_country_code_format": {"country_code": "ÑL"},
        "guest_email_format": {"email": "someone@example"},
    },
    BOOKINGS: {
        "booking_reference_format": {"booking_reference": " BKG-1"},
        "booking_status": {"booking_status": "Confirmed"},
        "booking_channel": {"booking_channel": "phone"},
        "booking_dates": {"check_out_date": day(0)},
        "guest_counts": {"children_count": 11},
        "currency_code_format": {"currency_code": "eur"},
        "agreed_nightly_rate": {"agreed_nightly_rate": Decimal(-1)},
        "cancellation_details": {"booking_status": "no_show"},
    },
    PAYMENTS: {
        "payment_reference_format": {"payment_reference": "PAY_1"},
        "payment_type": {"payment_type": "tip"},
        "payment_method": {"payment_method": ""},
        "payment_status": {"payment_status": "captured "},
        "payment_amount": {"amount": Decimal(0)},
        "payment_currency_code": {"currency_code": "E"},
    },
    STATUS_HISTORY: {
        "status_history_values": {"new_status": "lost"},
        "status_history_change": {
            "previous_status": "pending",
            "new_status": "pending",
        },
    },
}


def make_tables_with_defects() -> dict:
    """Build one valid row followed by invalid rows for each core table."""
    defects = {**DEFECTS, ROOMS: {"orphan": {"property_id": "property_code_format"}}}
    return {
        table: [
            {},
            *({table.id_column: name, **row} for name, row in defects[table].items()),
        ]
        for table in core.TABLES
    }


@pytest.fixture
def hotel(warehouse, tmp_path):
    """Return a warehouse seeded with one valid row per core table, plus a second hotel."""
    tables = {table: [{}] for table in core.TABLES}
    tables[HOTELS] = [{}, {"property_id": "P2", "property_code": "H-2"}]
    tables[GUESTS] = [{"email": "taken@test.example"}]
    return warehouse.attach(write_data_dir(tmp_path / "data", tables), *core.TABLES)


@pytest.mark.parametrize("table", DEFECTS, ids=lambda table: table.name)
def test_each_rule_flags_only_its_own_violation(spark, table):
    rows = [
        {table.id_column: rule, **defect} for rule, defect in DEFECTS[table].items()
    ]
    violations_df = check_rules(
        make_table_df(spark, table, [*rows, {table.id_column: "sound"}]), table
    )
    assert collect_as_dict(violations_df, "row_key", "rule_name") == {
        rule: rule for rule in table.rules
    }


def test_not_null_check_flags_only_required_columns(spark):
    df = make_table_df(spark, GUESTS, [{"last_name": None, "city": None}])
    assert lines(check_required(df, GUESTS)) == ["guests, last_name, G1"]


def test_uniqueness_check_supports_primary_and_business_keys(spark):
    df = make_table_df(
        spark,
        ROOMS,
        [{}, {"room_number": "102"}, {"room_id": "R2", "property_id": "P2"}],
    )
    assert check_unique(df, ROOMS).isEmpty()
    assert (
        lines(check_unique(df, ROOMS, ROOMS.primary_key))
        == ["rooms, room_id, R1, 2"] * 2
    )


def test_insert_fills_defaults_and_generates_missing_id(spark, hotel):
    batch_df = make_df(
        spark, property_id=["P1"], room_type_id=["T1"], room_number=[102]
    )
    append_validated(hotel, ROOMS, batch_df, now=lit(at(hours=5)))
    (room,) = hotel.read(ROOMS).where("room_number = '102'").toArrow().to_pylist()
    assert (
        len(room["room_id"]) == 36
        and room["is_active"]
        and room["floor_number"] is None
    )
    assert room["created_at"] == room["updated_at"] == at(hours=5)


def test_strict_insert_writes_nothing_if_any_row_is_invalid(spark, hotel):
    rows = [{"property_code": "H-3"}, {"property_code": "H-4", "is_active": None}]
    batch_df = make_table_df(spark, HOTELS, rows)
    with pytest.raises(ConstraintViolation, match="missing is_active"):
        append_validated(hotel, HOTELS, batch_df.drop("property_id"))
    assert hotel.read(HOTELS).count() == 2


def test_insert_rejects_generated_columns(spark, hotel):
    with pytest.raises(ValueError, match="stay_nights"):
        append_validated(hotel, BOOKINGS, make_df(spark, stay_nights=[1]))


def test_booking_insert_enforces_all_constraint_types(spark, hotel):
    def make_stay(check_in: int, check_out: int, **overrides) -> dict:
        return {
            "check_in_date": day(check_in),
            "check_out_date": day(check_out),
            **overrides,
        }

    cases = {
        "BKG-1": ("duplicate", make_stay(20, 21)),
        "BKG-BACK-TO-BACK": ("inserted", make_stay(1, 3)),
        "BKG-FREE-PARTY": (
            "inserted",
            make_stay(3, 4, agreed_nightly_rate=Decimal(0), adults_count=9),
        ),
        "BKG-CANCELLED": (
            "inserted",
            make_stay(0, 1, booking_status="cancelled", cancelled_at=START),
        ),
        "BKG-TAKEN": ("overlap", make_stay(-1, 1)),
        "BKG-RIVAL-A": ("overlap", make_stay(5, 9)),
        "BKG-RIVAL-B": ("overlap", make_stay(6, 7)),
        "BKG-NO-GUEST": ("unresolved", make_stay(1, 3, guest_id="G9")),
        "BKG-OTHER-HOTEL": ("unresolved", make_stay(10, 11, property_id="P2")),
        "BKG-TOO-DEAR": (
            "invalid",
            make_stay(12, 14, agreed_nightly_rate=Decimal("9999999999.99")),
        ),
    }
    rows = [
        {"booking_reference": reference, **values}
        for reference, (_, values) in cases.items()
    ]
    batch_df = make_table_df(spark, BOOKINGS, rows).drop("booking_id")
    outcomes_df = append_validated(hotel, BOOKINGS, batch_df, strict=False)

    expected = {reference: outcome for reference, (outcome, _) in cases.items()}
    assert collect_as_dict(outcomes_df, "booking_reference", "outcome") == expected
    assert hotel.read(REJECTED_ROWS).count() == 7
    history_df = hotel.read(STATUS_HISTORY).join(hotel.read(BOOKINGS), "booking_id")
    assert collect_as_dict(history_df, "booking_reference", "room_revenue_amount") == {
        "BKG-BACK-TO-BACK": 200,
        "BKG-FREE-PARTY": 0,
        "BKG-CANCELLED": 100,
    }


def test_insert_skips_existing_guests_and_enforces_unique_emails(spark, hotel):
    emails = {
        1: None,
        2: None,
        3: None,
        4: "TAKEN@test.example",
        5: "Mixed.Case@test.example",
    }
    rows = [
        {"guest_reference": f"GST-{n}", "email": email} for n, email in emails.items()
    ]
    batch_df = make_table_df(spark, GUESTS, [*rows, rows[-1]]).drop("guest_id")
    outcomes_df = append_validated(
        hotel, GUESTS, batch_df, strict=False, skip_known=True
    )
    assert sorted(lines(outcomes_df.select("guest_reference", "outcome"))) == [
        "GST-1, skipped",
        "GST-2, inserted",
        "GST-3, inserted",
        "GST-4, email_conflict",
        "GST-5, inserted",
        "GST-5, skipped",
    ]


def test_payments_can_reference_same_batch_rows_unless_rejected(spark, hotel):
    related_ids = {"A": "Y1", "B": "A", "C": "nowhere", "D": "C"}
    rows = [
        {
            "payment_id": key,
            "payment_reference": f"PAY-{key}",
            "related_payment_id": related_id,
        }
        for key, related_id in related_ids.items()
    ]
    outcomes_df = append_validated(
        hotel, PAYMENTS, make_table_df(spark, PAYMENTS, rows), strict=False
    )
    outcomes = collect_as_dict(outcomes_df, "payment_id", "outcome")
    assert outcomes == {
        "A": "inserted",
        "B": "inserted",
        "C": "dangling",
        "D": "dangling",
    }


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_migration_reconciles_row_counts_and_passes_integrity_checks(
    spark, root, tmp_path, data
):
    data_dir = (
        write_data_dir(tmp_path, make_tables_with_defects())
        if data == "odd"
        else sample_data_dir(data)
    )
    counts = migrate_validated_core(spark, data_dir, root).toPandas()
    warehouse = Warehouse(spark, root)
    tables = {table: warehouse.read(table) for table in core.TABLES}
    rejected_counts_df = warehouse.read(REJECTED_ROWS).groupBy("source_table").count()
    rejected_counts = collect_as_dict(rejected_counts_df, "source_table", "count")
    for table, df in tables.items():
        table_counts = counts[counts.table_name == table.name]
        inserted_count = table_counts.row_count[
            table_counts.outcome == "inserted"
        ].sum()
        assert 0 < inserted_count == df.count()
        source_count = read_table(spark, data_dir, table).count()
        assert (
            inserted_count + rejected_counts[table.name]
            == table_counts.row_count.sum()
            == source_count
        )

    assert integrity.find_rule_violations(tables).isEmpty()
    assert integrity.find_duplicate_business_keys(tables).isEmpty()
    assert integrity.find_foreign_key_violations(tables).isEmpty()
    assert integrity.find_duplicate_emails(tables[GUESTS]).isEmpty()
    assert checks.overlapping_stays(tables[BOOKINGS]).isEmpty()
