"""Test the query plan properties that determine scalability on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame

from stayspark.catalog import get_jobs
from stayspark.loads.keys import lookup_id
from stayspark.model.core import GUESTS
from stayspark.operators.joins import semi_join_batch
from stayspark.reports import jobs as reports
from stayspark.sources.warehouse import Warehouse
from tests.comparison import sample_data_dir
from tests.rows import make_table_df, settings

# These jobs write nothing, so the query plan of the result covers all of their work.
READ_ONLY_JOBS = {
    name: job
    for area in ("reports", "quality", "history", "derived")
    for name, job in get_jobs(area).items()
    if "root" not in job.__annotations__
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_jobs_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, plan_of, name
):
    plan = plan_of(READ_ONLY_JOBS[name](spark, sample_data_dir("sf0.001")))
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )


def test_monthly_report_pushes_down_filters_and_prunes_columns(spark, plan_of):
    plan = plan_of(
        reports.monthly_revenue_occupancy(spark, sample_data_dir("sf0.001")),
        "formatted",
    )
    ((filters, columns),) = re.findall(
        r"bookings.parquet]\nPushedFilters: (.*)\n(.*)", plan
    )
    assert "EqualTo(booking_status,checked_out)" in filters
    assert "LessThan(check_in_date,2026-01-01)" in filters
    assert len(re.findall(r"[<,]\w+:", columns)) == 5


def test_top_guests_applies_window_group_limit_before_shuffle(spark, plan_of):
    plan = plan_of(reports.top_guests_by_property(spark, sample_data_dir("sf0.001")))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_semi_join_broadcasts_small_batch_without_shuffling_large_table(spark, plan_of):
    large_df = spark.range(10**12).selectExpr("string(id) AS guest_id")
    plan = plan_of(
        semi_join_batch(large_df, make_table_df(spark, GUESTS, [{}]), ["guest_id"])
    )
    assert (
        "BroadcastHashJoin" in plan and "Exchange" not in plan.partition("Range (")[0]
    )


def test_skew_join_splits_hot_key_when_joined_to_aggregate(spark, plan_of):
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "string(IF(id % 2 = 0, 0, id)) AS guest_reference",
        "sha2(string(id), 256) AS payload",
    )
    guests = spark.range(5_000).selectExpr(
        "string(id) AS guest_reference", "id AS guest_id"
    )
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with settings(spark, low_threshold_conf):
        resolved_df = lookup_id(skewed_df, guests, GUESTS).selectExpr(
            "count(guest_id)", "max(payload)"
        )
        assert resolved_df.collect()[0][0] == 102_500
    assert "skew=true" in plan_of(resolved_df)


def test_key_lookup_prunes_partitions_of_large_table(spark, plan_of, root):
    warehouse = Warehouse(spark, root, bucket_bytes=1000)
    warehouse.publish(
        GUESTS,
        make_table_df(spark, GUESTS, [{"guest_id": f"G{n}"} for n in range(200)]),
    )
    warehouse.maintain(GUESTS)
    plan = plan_of(
        warehouse.matching(GUESTS, make_table_df(spark, GUESTS, [{}])), "formatted"
    )
    assert re.search(r"PartitionFilters: .*bucket#\d+ = \d+", plan)
