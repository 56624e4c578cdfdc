"""Tests that warehouse commits are atomic, idempotent and preserve the input data."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error

from stayspark.model import core
from stayspark.model.core import BOOKINGS, GUESTS, ROOMS
from stayspark.plans.jobs import publish_layered_tables
from stayspark.reports.jobs import portfolio_kpis
from stayspark.shared_folder import get_checkpoint_dir
from stayspark.sources.files import SchemaMismatchError, read_table
from stayspark.sources.manifest import ConcurrentWriteError
from stayspark.sources.warehouse import Append, Merge, Replace, JobStep, Warehouse
from tests.rows import arrow_table, collect_as_dict, make_table_df, write_data_dir


def make_guests_df(spark, **cities: str):
    return make_table_df(
        spark, GUESTS, [{"guest_id": key, "city": city} for key, city in cities.items()]
    )


def read_guest_cities(warehouse: Warehouse) -> dict:
    reopened = Warehouse(warehouse.spark, warehouse.root)
    return collect_as_dict(reopened.read("core.guests"), "guest_id", "city")


def test_publishing_core_tables_is_lossless_and_idempotent(spark, odd_data, root):
    publish_layered_tables(spark, odd_data, root)
    profile = publish_layered_tables(spark, odd_data, root).collect()

    expected = []
    for table in core.TABLES:
        source = read_table(spark, odd_data, table).toArrow().sort_by(table.id_column)
        published = (
            Warehouse(spark, root)
            .read(table.full_name)
            .toArrow()
            .sort_by(table.id_column)
        )
        assert published.select(source.column_names) == source
        for position, field in enumerate(table.fields, start=1):
            values = published.column(position - 1).to_pylist()
            counts = (len(values), values.count(None), values.count(""))
            expected.append((table.name, field.name, position, field.sql_type, *counts))
    assert sorted(profile) == sorted(expected)


@pytest.mark.parametrize(
    "spoil",
    [
        lambda rooms: rooms.drop_columns("is_active"),
        lambda rooms: rooms.set_column(3, "room_number", [[101]]),
        lambda rooms: rooms.append_column("view", [["sea"]]),
    ],
    ids=["missing column", "other type", "unknown column"],
)
def test_rejects_files_with_mismatched_schema(spark, warehouse, tmp_path, spoil):
    data_dir = write_data_dir(tmp_path / "data", {})
    pq.write_table(spoil(arrow_table(ROOMS, [{}])), f"{data_dir}/rooms.parquet")
    with pytest.raises(SchemaMismatchError):
        warehouse.attach(data_dir, ROOMS)
    with pytest.raises(SchemaMismatchError):
        publish_layered_tables(spark, data_dir, warehouse.root)
    assert Warehouse(spark, warehouse.root).table_names() == []


@pytest.mark.parametrize(
    ("table", "column"),
    [
        *(
            (BOOKINGS, name)
            for name in ("agreed_nightly_rate", "cancelled_at", "check_in_date")
        ),
        *((ROOMS, name) for name in ("is_active", "floor_number", "room_number")),
    ],
)
def test_schema_error_identifies_file_and_missing_column(
    spark, root, tmp_path, table, column
):
    data_dir = write_data_dir(tmp_path / "my data", {table: [{}] * 3}, files=3)
    publish_layered_tables(spark, data_dir)
    invalid_file = f"{data_dir}/{table.name}.parquet/1.parquet"
    pq.write_table(arrow_table(table, [{}]).drop_columns(column), invalid_file)
    with pytest.raises(SchemaMismatchError, match=f"/1.parquet lacks ..{column}"):
        publish_layered_tables(spark, data_dir, root)
    assert Warehouse(spark, root).table_names() == []


def test_report_raises_on_missing_column(spark, tmp_path):
    data_dir = write_data_dir(tmp_path / "data", {})
    bookings_without_rate = arrow_table(BOOKINGS, [{}]).drop_columns(
        "agreed_nightly_rate"
    )
    pq.write_table(bookings_without_rate, f"{data_dir}/bookings.parquet")
    with pytest.raises(SchemaMismatchError, match="agreed_nightly_rate"):
        portfolio_kpis(spark, data_dir)


def test_small_merge_into_large_table_rewrites_one_bucket(spark, root):
    warehouse = Warehouse(spark, root, bucket_bytes=2000)
    initial_cities = {f"G{number}": "old" for number in range(2000)}
    warehouse.commit(Append(GUESTS, make_guests_df(spark, **initial_cities)))
    warehouse.maintain(GUESTS)
    files_before = set(warehouse.read(GUESTS).inputFiles())

    warehouse = Warehouse(spark, root)
    warehouse.commit(Merge(GUESTS, make_guests_df(spark, G7="new")))
    assert (
        len(files_before) >= 4
        and len(files_before - set(warehouse.read(GUESTS).inputFiles())) == 1
    )
    assert (
        len(warehouse.read_for(GUESTS, make_guests_df(spark, G7="")).inputFiles()) == 1
    )
    assert read_guest_cities(warehouse) == initial_cities | {"G7": "new"}


def test_derived_table_is_current_until_source_data_changes(spark, warehouse):
    guests_df = make_guests_df(spark, G1="a")
    warehouse.commit(
        Append(GUESTS, guests_df),
        Replace("analytics.copy", guests_df, follows=(GUESTS,)),
    )
    warehouse.compact(GUESTS)
    assert warehouse.is_current("analytics.copy", GUESTS)
    warehouse.commit(Append(GUESTS, make_guests_df(spark, G2="b")))
    assert not warehouse.is_current("analytics.copy", GUESTS)


def test_failed_commit_leaves_tables_unchanged(spark, warehouse):
    warehouse.commit(Replace(GUESTS, make_guests_df(spark, G1="old")))
    failing_df = make_table_df(spark, ROOMS, [{}]).withColumn(
        "room_id", raise_error("disk full")
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.commit(
            Replace(GUESTS, make_guests_df(spark, G1="new")), Append(ROOMS, failing_df)
        )
    assert read_guest_cities(warehouse) == {"G1": "old"}


def test_commit_is_idempotent_per_job_step(spark, warehouse):
    warehouse.commit(
        Append(GUESTS, make_guests_df(spark, G1="a")), step=JobStep("load", 0)
    )
    reopened = Warehouse(spark, warehouse.root)
    reopened.commit(
        Append(GUESTS, make_guests_df(spark, G1="a")), step=JobStep("load", 0)
    )
    reopened.commit(
        Append(GUESTS, make_guests_df(spark, G2="b")), step=JobStep("load", 1)
    )
    assert read_guest_cities(warehouse) == {"G1": "a", "G2": "b"}


def test_merges_into_attached_table_persist_after_compaction(
    spark, warehouse, tmp_path
):
    existing_rows = [{"guest_id": f"G{n}", "city": "stored"} for n in (1, 2, 3)]
    data_dir = write_data_dir(tmp_path / "data", {GUESTS: existing_rows})
    snapshot_df = warehouse.attach(data_dir, GUESTS).read(GUESTS)

    is_deleted = col("city") == "gone"
    warehouse.commit(
        Merge(
            GUESTS, make_guests_df(spark, G1="first", G2="gone", G4="gone"), is_deleted
        )
    )
    warehouse.commit(
        Merge(
            GUESTS, make_guests_df(spark, G1="second", G4="back", G5=None), is_deleted
        )
    )
    expected = {"G1": "second", "G3": "stored", "G4": "back", "G5": None}
    assert read_guest_cities(warehouse) == expected

    warehouse.compact("core.guests")
    assert len({Path(file).parent for file in warehouse.read(GUESTS).inputFiles()}) == 1
    warehouse.commit(Merge(GUESTS, make_guests_df(spark, G3="third")))
    assert read_guest_cities(warehouse) == expected | {"G3": "third"}
    assert set(collect_as_dict(snapshot_df, "guest_id", "city").values()) == {"stored"}


def test_stale_writer_raises_concurrent_write_error(spark, warehouse):
    Warehouse(spark, warehouse.root).commit(
        Append(GUESTS, make_guests_df(spark, G1="winner"))
    )
    with pytest.raises(ConcurrentWriteError):
        warehouse.commit(Append(GUESTS, make_guests_df(spark, G1="loser")))
    assert read_guest_cities(warehouse) == {"G1": "winner"}


def test_default_warehouse_root_is_under_checkpoint_dir(spark):
    assert Warehouse(spark).root.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
