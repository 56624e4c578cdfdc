"""Test that the end-to-end pipeline recovers from an interruption at every stage."""

import pytest

from stayspark.model import raw
from stayspark.model.audit import LOAD_RECORDS, REJECTED_ROWS, STATUS_HISTORY
from stayspark.plans.jobs import run_warehouse_end_to_end
from stayspark.sources import warehouse as warehouse_module
from stayspark.sources.files import read_table
from stayspark.sources.warehouse import Warehouse
from tests.comparison import assert_matches_definition, sample_data_dir
from tests.rows import collect_as_dict

STAGES = 8


def test_run_resumed_at_every_stage_matches_uninterrupted_run(spark, root, monkeypatch):
    data_dir = sample_data_dir("sf0.001")
    original_publish = warehouse_module.publish_manifest
    interrupted_versions = set()

    def fail_first_publish_per_version(directory, manifest):
        if manifest.version not in interrupted_versions:
            interrupted_versions.add(manifest.version)
            raise InterruptedError
        original_publish(directory, manifest)

    monkeypatch.setattr(
        warehouse_module, "publish_manifest", fail_first_publish_per_version
    )
    for _ in range(STAGES):
        with pytest.raises(InterruptedError):
            run_warehouse_end_to_end(spark, data_dir, root)
    run_warehouse_end_to_end(spark, data_dir, root)
    summary_df = run_warehouse_end_to_end(spark, data_dir, root)
    assert_matches_definition(summary_df, "run_warehouse_end_to_end", data_dir)

    warehouse = Warehouse(spark, root)
    for table in raw.LANDING_TABLES:
        source_df = read_table(spark, data_dir, table)
        assert sorted(warehouse.read(table).collect()) == sorted(source_df.collect())
    load_records_df = warehouse.read(LOAD_RECORDS)
    rejected_counts_df = warehouse.read(REJECTED_ROWS).groupBy("source_table").count()
    bad_row_counts = collect_as_dict(load_records_df, "source_table", "bad_rows")
    assert (
        collect_as_dict(rejected_counts_df, "source_table", "count") == bad_row_counts
    )
    inserted_counts = collect_as_dict(load_records_df, "source_table", "inserted_rows")
    assert warehouse.read(STATUS_HISTORY).count() == inserted_counts[raw.BOOKINGS.name]
