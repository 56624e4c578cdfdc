"""Generate random tables from small domains to force key collisions, timestamp ties and overlapping stays.

All data is synthetic, including the deliberately corrupted text. The tables satisfy only the
constraints that real input guarantees: primary keys are unique and required columns are non-null.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from stayspark.model import core, raw
from stayspark.model import vocabulary as words
from stayspark.model.table import Table
from tests.rows import Rows, as_text

# Dates near the calendar boundaries, a leap day and daylight saving time transitions.
ANCHOR_DATES = [
    date(2022, 12, 28),
    date(2023, 9, 28),
    date(2024, 2, 26),
    date(2024, 3, 28),
]
ANCHOR_DATES += [date(2024, 10, 24), date(2025, 12, 27)]

BAD_DATES = [
    "2024-02-30",
    "2024-2-3",
    "0000-01-01",
    "2024-03-01 ",
    "2024-03-01\n",
    "٢٠٢٤-03-01",
]
BAD_TIMESTAMPS = [
    "2024-03-01T24:00:00Z",
    "2024-03-01 10:00:00Z",
    "2024-03-01T10:00:00",
    "soon",
]
BAD_TIMESTAMPS += [
    "2024-03-01T10:00:60Z",
    "2024-03-01T10:00:00.5Z",
    "2024-03-01T10:00:00+25:00",
]
EDGE_CASE_COUNTS = ["0", "11", "-0", "007", "32768", "+1", "1.0", " 1", "9" * 40]
EDGE_CASE_AMOUNTS = [
    "0.004",
    "0.005",
    "-0.005",
    "12.",
    ".5",
    "1e3",
    "129,50",
    "9999999999.99",
]
EDGE_CASE_AMOUNTS += ["9999999999.995", "10.00" + "4" + "9" * 50, "-3"]
EDGE_CASE_EMAILS = [
    "",
    " a1@test.example",
    "a1@test.example\n",
    "K1@test.example",
    "É@test.example",
]

HOTELS = 7
TYPES = 14
ROOMS = 40
GUESTS = 90
BOOKINGS = 320
PAYMENTS = 700


class _RandomValueGenerator(random.Random):
    """Generator of mostly valid random values with occasional edge cases."""

    def mostly(
        self, default: object, *edge_cases: object, odd_share: float = 0.08
    ) -> object:
        return self.choice(edge_cases) if self.random() < odd_share else default

    def sent(self, default: object, *edge_cases: object) -> object:
        return self.mostly(
            default, None, "", *edge_cases, odd_share=0.02 + 0.005 * len(edge_cases)
        )

    def key(self, prefix: str, count: int, hot_share: float = 0.0) -> str:
        """Return one of ``count`` keys or, rarely, the next key in sequence, which matches no row."""
        return f"{prefix}{0 if self.random() < hot_share else self.randint(0, count)}"

    def day(self) -> date:
        return self.choice(ANCHOR_DATES) + timedelta(days=self.randrange(9))

    def instant(self) -> datetime:
        midnight = datetime.combine(self.choice(ANCHOR_DATES), datetime.min.time(), UTC)
        return midnight + timedelta(
            days=self.choice([0, 3, 4, 7]),
            hours=self.choice([0, 0, 22, 23]),
            seconds=self.choice([0, 0, 600]),
            microseconds=self.mostly(0, 1),
        )

    def stay(self) -> dict:
        check_in = self.day()
        nights = self.mostly(self.randint(1, 3), 0, -2, 40, 70)
        return {
            "check_in_date": check_in,
            "check_out_date": check_in + timedelta(days=nights),
        }

    def money(self) -> Decimal:
        default = self.choice(["133.30", "100.00", "25.00", "80.01"])
        return Decimal(self.mostly(default, "0.00", "0.01", "-45.50", "999999999.99"))

    def status(self) -> str:
        default = self.choice(
            [*words.BOOKING_STATUSES, "checked_out", "checked_out", "cancelled"]
        )
        return self.mostly(default, "Cancelled", "checked_out ", "", odd_share=0.04)

    def ending(self) -> dict:
        status = self.status()
        has_cancelled_at = self.mostly(status in words.RELEASED_STATUSES, True, False)
        return {
            "booking_status": status,
            "cancelled_at": self.instant() if has_cancelled_at else None,
        }

    def email(self) -> str | None:
        default = f"{self.choice('aAkK')}{self.randrange(120)}@test.example"
        return self.mostly(default, None, None, *EDGE_CASE_EMAILS, odd_share=0.2)

    def currency(self) -> str:
        return self.mostly("EUR", "USD", "USD", "eur", "EUR\n")

    def payment(self) -> dict:
        payment_type = self.mostly(
            self.choice(words.PAYMENT_TYPES), "tip", odd_share=0.02
        )
        settled_status = "refunded" if payment_type == "refund" else "captured"
        return {
            "payment_type": payment_type,
            "payment_status": self.mostly(
                settled_status, *words.PAYMENT_STATUSES, "lost", odd_share=0.2
            ),
            "payment_method": self.mostly("cash", "voucher", "voucher", "shells"),
            "amount": self.money(),
            "currency_code": self.currency(),
            "processed_at": self.mostly(self.instant(), None),
        }


def generate_edge_case_tables(seed: int) -> dict[Table, Rows]:
    """Generate rows for every input table."""
    rng = _RandomValueGenerator(seed)
    return {
        **_generate_master_data(rng),
        **_generate_facts(rng),
        **_generate_changes(rng),
        **_generate_landing_tables(rng),
    }


def with_edge_case_corrections(
    tables: dict[Table, Rows], seed: int
) -> dict[Table, Rows]:
    """Return the tables with row updates replaced by updates to any column, mostly using other rows' values."""
    rng = _RandomValueGenerator(seed)
    edge_cases = [
        None,
        "",
        "",
        "nobody",
        "true",
        "3",
        "12.345",
        "GST-NEW",
        "BKG-NEW",
        "PAY-NEW",
    ]

    def generate_assignment(table: Table) -> dict:
        fk_columns = [fk.column for fk in table.foreign_keys]
        column = rng.choice(
            [*table.columns, *table.business_key, *fk_columns, "colour"]
        )
        value = rng.mostly(
            rng.choice(tables[table]).get(column, ""), *edge_cases, odd_share=0.25
        )
        return {"column_name": column, "new_value": as_text(value)}

    corrections = [
        {
            "table_name": table.name,
            "row_id": rng.choice(tables[table])[table.id_column],
            "issued_at": rng.instant(),
            "assignments": [
                generate_assignment(table) for _ in range(rng.choice([0, 1, 1, 2]))
            ],
        }
        for table in core.TABLES
        for _ in range(len(tables[table]) + 10)
    ]
    updates = [
        {"update_id": n, **correction} for n, correction in enumerate(corrections)
    ]
    return {**tables, raw.ROW_UPDATES: updates + rng.sample(updates, 60)}


def _generate_master_data(rng: _RandomValueGenerator) -> dict[Table, Rows]:
    codes = ["H0", "H1", "H2", "H3", "H3", "bad code", ""]
    hotels = [
        {
            "property_id": f"P{n}",
            "property_code": code,
            "city": rng.choice(["Aa", "Bb"]),
            "country_code": rng.choice(["NL", "NL", "BE", "NL\n"]),
        }
        for n, code in enumerate(codes)
    ]
    room_types = [
        {
            "room_type_id": f"T{n}",
            "property_id": rng.key("P", HOTELS),
            "room_type_code": rng.choice(["A", "B", "a", "É"]),
            "room_type_name": rng.choice(["Twin", "Suite"]),
            "base_nightly_rate": rng.money(),
            "max_occupancy": rng.mostly(2, 0, 21),
        }
        for n in range(TYPES)
    ]
    rooms = [
        {
            "room_id": f"R{n}",
            "property_id": rng.mostly(f"P{n % 4}", "P5", "P7"),
            "room_type_id": rng.key("T", TYPES),
            "room_number": rng.mostly(str(101 + n // 4), "101", "0102", ""),
            "is_active": n % 4 != 2 and rng.random() < 0.9,
        }
        for n in range(ROOMS)
    ]
    guests = [
        {
            "guest_id": f"G{n}",
            "guest_reference": rng.mostly(f"GST-{n}", "GST-1", "gst-2", ""),
            "first_name": rng.choice(["Annelore", "Anelore", "Ånnelore ", "", "李"]),
            "email": rng.email(),
            "phone_number": rng.choice(
                [None, "12-34", f"+0 (555) 01{rng.randrange(60):02d}"]
            ),
            "city": rng.choice([None, "", "Aa", "Bb"]),
            "country_code": rng.mostly("NL", None, "Nl"),
        }
        for n in range(GUESTS)
    ]
    return dict(zip(core.TABLES, (hotels, room_types, rooms, guests)))


def _generate_facts(rng: _RandomValueGenerator) -> dict[Table, Rows]:
    bookings = [
        {
            "booking_id": f"B{n}",
            "booking_reference": rng.mostly(
                f"BKG-{n}",
                "BKG-7",
                "BKG-BKG-7",
                "bkg-8",
                "BKG-",
                "BKG-9\n",
                "BKG-" + "1" * 19,
            ),
            "property_id": rng.key("P", HOTELS),
            "guest_id": rng.key("G", GUESTS, hot_share=0.33),
            "room_id": rng.key("R", ROOMS, hot_share=0.33),
            "booked_at": rng.instant(),
            "booking_channel": rng.mostly(
                rng.choice(words.BOOKING_CHANNELS), "OTA", ""
            ),
            "adults_count": rng.mostly(2, 0, 11, odd_share=0.02),
            "currency_code": rng.currency(),
            "agreed_nightly_rate": rng.money(),
            "updated_at": rng.instant(),
            **rng.stay(),
            **rng.ending(),
        }
        for n in range(BOOKINGS)
    ]
    payments = [
        {
            "payment_id": f"Y{n}",
            "booking_id": rng.key("B", BOOKINGS, hot_share=0.33),
            "payment_reference": rng.key(
                "PAY-" + rng.choice(["", "DEPOSIT-", "REFUND-"]), 400
            ),
            "related_payment_id": (
                f"Y{n + 1}"
                if n < 40
                else rng.choice([None, None, f"Y{n}", rng.key("Y", 730)])
            ),
            "created_at": rng.instant(),
            **rng.payment(),
        }
        for n in range(PAYMENTS)
    ]
    return {core.BOOKINGS: bookings, core.PAYMENTS: payments}


def _generate_changes(rng: _RandomValueGenerator) -> dict[Table, Rows]:
    status_log = []
    for n in range(1200):
        changed_at = rng.instant()
        status_log.append(
            {
                "change_seq": n,
                "booking_id": rng.key("B", BOOKINGS, hot_share=0.33),
                "booking_status": rng.mostly(rng.status(), None),
                "changed_at": changed_at,
                "received_at": rng.mostly(changed_at, rng.instant(), odd_share=0.1),
            }
        )
    updates = [
        {"update_id": n, "issued_at": rng.instant(), **_generate_update(rng)}
        for n in range(900)
    ]
    return {
        raw.STATUS_LOG: status_log + rng.sample(status_log, 100),
        raw.ROW_UPDATES: updates + rng.sample(updates, 60),
    }


def _generate_update(rng: _RandomValueGenerator) -> dict:
    flag = rng.choice([True, False, "", "TRUE", None])
    amount = rng.sent(rng.money(), *EDGE_CASE_AMOUNTS)
    booking_values = rng.choice(
        [rng.stay(), rng.ending(), {"agreed_nightly_rate": amount}]
    )
    guest_values = rng.choice(
        [{"email": rng.email()}, {"marketing_consent": flag, "city": ""}]
    )
    payment_values = {
        "payment_status": rng.sent(rng.choice(words.PAYMENT_STATUSES), "lost"),
        "processed_at": rng.choice([rng.instant(), rng.instant(), None, "", "soon"]),
    }
    booking_update = (
        "bookings",
        rng.key("B", BOOKINGS, hot_share=0.33),
        booking_values,
    )
    table_name, row_id, values = rng.choice(
        [
            booking_update,
            booking_update,
            ("guests", rng.key("G", GUESTS), guest_values),
            (
                "payments",
                rng.mostly(rng.key("Y", 60, hot_share=0.33), "nobody"),
                payment_values,
            ),
            rng.choice(
                [
                    ("hotel_properties", rng.key("P", HOTELS), {"is_active": flag}),
                    ("rooms", rng.key("R", ROOMS), {"is_active": flag}),
                    ("room_types", rng.key("T", TYPES), {"base_nightly_rate": amount}),
                    ("BOOKINGS", "B1", booking_values),
                ]
            ),
        ]
    )
    entries = [
        {"column_name": name, "new_value": as_text(value)}
        for name, value in values.items()
    ]
    superseded_entry = {
        "column_name": entries[0]["column_name"],
        "new_value": "overruled",
    }
    noise = [
        None,
        {"column_name": None, "new_value": "x"},
        {"column_name": "room_id"},
        superseded_entry,
    ]
    assignments = rng.mostly(
        entries, None, [], entries[1:], noise + entries, odd_share=0.3
    )
    return {"table_name": table_name, "row_id": row_id, "assignments": assignments}


def _generate_landing_tables(rng: _RandomValueGenerator) -> dict[Table, Rows]:
    edge_cases_by_column = {
        "check_in_date": BAD_DATES,
        "check_out_date": BAD_DATES,
        "booked_at": BAD_TIMESTAMPS,
        "cancelled_at": BAD_TIMESTAMPS,
        "processed_at": [*BAD_TIMESTAMPS, "2024-03-31T23:30:00-05:00"],
        "adults_count": EDGE_CASE_COUNTS,
        "max_occupancy": EDGE_CASE_COUNTS,
        "agreed_nightly_rate": EDGE_CASE_AMOUNTS,
        "base_nightly_rate": EDGE_CASE_AMOUNTS,
        "amount": EDGE_CASE_AMOUNTS,
    }

    def make_landing_row(row_index: int, **values: object) -> dict:
        row = {
            name: rng.sent(value, *edge_cases_by_column.get(name, []))
            for name, value in values.items()
        }
        return {"batch_id": row_index // 3, "landed_at": rng.instant(), **row}

    catalog = [
        make_landing_row(
            n,
            record_kind=rng.choice(["property", "room_type", "room_type", "spa"]),
            property_code=rng.mostly(rng.key("H", 12), "bad code"),
            property_name="Inn",
            country_code=rng.mostly("NL", "nl"),
            timezone_name="UTC",
            currency_code=rng.currency(),
            room_type_code=rng.choice("ABCab"),
            room_type_name="Twin",
            base_nightly_rate=rng.money(),
            max_occupancy=2,
        )
        for n in range(120)
    ]
    guests = [
        make_landing_row(
            n,
            guest_reference=rng.key("GST-", 300),
            first_name="New",
            email=rng.email(),
            country_code="NL",
            marketing_consent=rng.mostly(True, "yes", ""),
        )
        for n in range(200)
    ]
    bookings = [
        make_landing_row(
            n,
            booking_reference=rng.key(rng.mostly("BKG-", "BKG-BKG-"), 1200),
            property_code=rng.mostly(rng.key("H", 2), "H3", "H8"),
            room_number=rng.randint(101, 111),
            guest_reference=rng.key("GST-", GUESTS + 10),
            booked_at=rng.instant(),
            adults_count=2,
            children_count=0,
            currency_code=rng.currency(),
            agreed_nightly_rate=rng.money(),
            **rng.stay(),
            **rng.ending(),
        )
        for n in range(1500)
    ]
    payments = [
        make_landing_row(
            n,
            payment_reference=rng.mostly(
                f"PAY-N{n}", f"PAY-N{n - 4}", rng.key("PAY-", 400)
            ),
            booking_reference=rng.key("BKG-", BOOKINGS + 20),
            related_payment_reference=rng.choice(
                [
                    None,
                    None,
                    f"PAY-N{n + rng.randint(-2, 2)}",
                    rng.mostly(None, f"PAY-{n % 400}"),
                ]
            ),
            **rng.payment(),
        )
        for n in range(900)
    ]
    return dict(zip(raw.LANDING_TABLES, (catalog, guests, bookings, payments)))
