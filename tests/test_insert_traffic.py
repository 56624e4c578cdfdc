"""Test that a bulk insert shuffles rows only for constraint checks. All rows are synthetic."""

from stayspark.loads.insert import append_validated
from stayspark.model.core import HOTELS
from tests.rows import collect_as_dict, make_table_df
from tests.traffic import traffic

INPUT_ROW_COUNT = 5_000


def test_insert_with_many_rejects_shuffles_at_most_once_per_unique_key(
    spark, warehouse, tmp_path
):
    hotels = [
        {"property_id": f"P{n}", "property_code": f"H-{n}"}
        for n in range(INPUT_ROW_COUNT)
    ]
    hotels += [{"property_id": "P7", "property_code": "H-NEW"}]
    hotels += [{"property_id": "twin", "property_code": "H-1"}] * (
        INPUT_ROW_COUNT // 20
    )
    with traffic(spark, tmp_path, broadcast_bytes=2000) as metrics:
        outcomes_df = append_validated(
            warehouse, HOTELS, make_table_df(spark, HOTELS, hotels), strict=False
        )
        outcome_counts = collect_as_dict(
            outcomes_df.groupBy("outcome").count(), "outcome", "count"
        )
    assert outcome_counts == {
        "inserted": INPUT_ROW_COUNT - 2,
        "duplicate": INPUT_ROW_COUNT // 20 + 3,
    }
    assert warehouse.read(HOTELS).count() == INPUT_ROW_COUNT - 2
    assert 0 < metrics["shuffled"] < 2.5 * INPUT_ROW_COUNT
