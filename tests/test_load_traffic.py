"""Test that loads and quality checks avoid unnecessary shuffles. All data is synthetic."""

import pytest

from stayspark.loads.payments import load_payments
from stayspark.model import raw
from stayspark.model.core import BOOKINGS, PAYMENTS
from stayspark.operators import joins
from stayspark.quality.checks import quality_report
from tests.rows import (
    START,
    collect_as_dict,
    day,
    make_table_df,
    make_df,
    lines,
    write_data_dir,
)
from tests.traffic import traffic

STORED_ROW_COUNT = 5_000


@pytest.mark.parametrize("words", [1, 8, joins.FILTER_WORDS])
@pytest.mark.parametrize("batch_type", ["bigint", "int"])
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, monkeypatch, words, batch_type
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    stored_df = make_df(spark, key=[None, *range(500)] * 2)
    keys_df = make_df(spark, key=[None, *range(0, 900, 5)] * 2)
    batch_df = keys_df.selectExpr(f"CAST(key AS {batch_type}) AS key")
    matched_df = joins.semi_join_batch(stored_df, batch_df, ["key"])
    assert matched_df.exceptAll(
        joins.bloom_prefilter(stored_df, batch_df, ["key"])
    ).isEmpty()
    unmatched_df = joins.union_all(joins.anti_join_parts(stored_df, batch_df, ["key"]))
    assert sorted(lines(unmatched_df)) == sorted(
        lines(stored_df.join(batch_df, "key", "left_anti"))
    )


def test_load_does_not_shuffle_stored_tables(spark, warehouse, tmp_path):
    stored_rows = [
        {
            "booking_id": f"B{n}",
            "booking_reference": f"BKG-{n}",
            "payment_reference": f"PAY-{n}",
        }
        for n in range(STORED_ROW_COUNT)
    ]
    data_dir = write_data_dir(
        tmp_path / "data", {BOOKINGS: stored_rows, PAYMENTS: stored_rows}
    )
    warehouse.attach(data_dir, BOOKINGS, PAYMENTS)
    incoming_rows = [
        {"payment_reference": ref, "processed_at": START}
        for ref in ("PAY-7", "PAY-NEW")
    ]
    with traffic(spark, tmp_path) as metrics:
        outcomes = load_payments(
            warehouse, make_table_df(spark, raw.PAYMENTS, incoming_rows)
        )
    assert collect_as_dict(outcomes, "landing_id", "outcome") == {
        1: "skipped",
        2: "inserted",
    }
    assert 0 < metrics["shuffled"] < STORED_ROW_COUNT / 10


def test_overlap_check_shuffles_cold_keys_once_and_preaggregates_hot_key(
    spark, tmp_path
):
    cold_key_stays = [
        {"room_id": f"R{n // 2}", "check_in_date": day(n), "check_out_date": day(n + 1)}
        for n in range(STORED_ROW_COUNT)
    ]
    stays = [
        {"booking_id": f"B{n}", "booking_status": "confirmed", **stay}
        for n, stay in enumerate(
            cold_key_stays + [{"room_id": "busy"}] * STORED_ROW_COUNT
        )
    ]
    with traffic(spark, tmp_path) as metrics:
        report = quality_report(
            make_table_df(spark, BOOKINGS, stays), make_table_df(spark, PAYMENTS, [{}])
        )
        failures = collect_as_dict(report, "test_name", "failed_rows")
    assert (
        failures["active_room_stay_overlap"]
        == STORED_ROW_COUNT * (STORED_ROW_COUNT - 1) // 2
    )
    assert 0 < metrics["shuffled"] < 1.5 * STORED_ROW_COUNT
