"""Tests that updates shuffle only the affected rows, not whole tables. All data is synthetic."""

from stayspark.loads.jobs import apply_any_column_updates
from stayspark.model.core import BOOKINGS, PAYMENTS
from stayspark.model.raw import ROW_UPDATES
from tests.rows import collect_as_dict, update, write_data_dir
from tests.traffic import traffic

STORED_ROW_COUNT = 5_000


def test_foreign_key_update_does_not_shuffle_target_or_parent_table(
    spark, root, tmp_path
):
    existing_rows = [
        {"booking_id": f"B{n}", "payment_id": f"Y{n}"} for n in range(STORED_ROW_COUNT)
    ]
    updates = [update(PAYMENTS, "Y7", booking_id="B8")]
    tables = {BOOKINGS: existing_rows, PAYMENTS: existing_rows, ROW_UPDATES: updates}
    with traffic(spark, tmp_path) as metrics:
        result_df = apply_any_column_updates(
            spark, write_data_dir(tmp_path / "data", tables), root
        )
        final_values = collect_as_dict(result_df, "column_name", "final_value")
    assert final_values == {"booking_id": "B8", "updated_at": "2024-01-01T00:00:00Z"}
    assert 0 < metrics["shuffled"] < STORED_ROW_COUNT / 10
