"""Test the generic operators against brute-force results on skewed data with one hot key."""

import random
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lag,
    last,
    row_number,
    spark_partition_id,
)

from stayspark.model.core import BOOKINGS
from stayspark.operators import graphs, ordered, overlaps
from stayspark.operators.hot_keys import salted_lookup
from stayspark.operators.joins import insert_if_absent
from tests.rows import collect_as_dict, day, make_table_df, make_df, settings


@pytest.mark.parametrize("group_by", [["key"], []], ids=["per key", "whole table"])
@pytest.mark.parametrize("partitions", ["1", "8"])
def test_running_measures_match_window_functions(spark, group_by, partitions):
    rng, row_count = random.Random(5), 4000
    df = make_df(
        spark,
        id=range(row_count),
        key=[
            rng.choice(["hot", None, str(rng.randrange(300))]) for _ in range(row_count)
        ],
        time=[rng.choice([None, 1, 1, rng.randrange(50)]) for _ in range(row_count)],
        amount=[rng.randint(-9, 9) for _ in range(row_count)],
        rare=[
            rng.randrange(100) if rng.random() < 0.004 else None
            for _ in range(row_count)
        ],
    )
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        actual = ordered.with_running_measures(
            df,
            group_by,
            ["time", "id"],
            position=ordered.running_row_number(),
            total=ordered.total("amount"),
            previous=ordered.running_lag("rare"),
            latest=ordered.latest("rare"),
            greatest=ordered.preceding_max("rare"),
        ).collect()

    window = Window.partitionBy(*group_by).orderBy("time", "id")
    expected = df.select(
        "*",
        row_number().over(window),
        F.sum("amount").over(window),
        lag("rare").over(window),
        last("rare", ignorenulls=True).over(window),
        F.max("rare").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert sorted(actual) == sorted(expected.collect())


def test_single_large_group_is_split_across_partitions(spark):
    df = spark.range(100_000).selectExpr(
        "id", "string(id div 1000000) AS key", "1 AS same_time"
    )
    numbered_df = ordered.with_running_measures(
        df, ["key"], ["same_time", "id"], n=ordered.running_row_number()
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        counts_df = numbered_df.groupBy(spark_partition_id()).agg(
            count_if(expr("n = id + 1"))
        )
        partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 30_000


def test_salted_lookup_matches_left_join_and_distributes_hot_key(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "id", "IF(id % 2 = 0, 0, nullif(id, 7)) AS key"
    )
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS value")
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = salted_lookup(skewed_df, lookup_df, ["key"], "id")
        values = collect_as_dict(joined_df, "id", "value")
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert values == collect_as_dict(
        skewed_df.join(lookup_df, "key", "left"), "id", "value"
    )
    assert max(partition_sizes) < 15_000


@pytest.fixture(scope="module")
def stays() -> list[dict]:
    rng = random.Random(8)
    arrivals = [rng.randrange(90) for _ in range(300)]
    return [
        {
            "booking_id": f"B{index:03d}",
            "room_id": rng.choice(["hot", f"R{rng.randrange(12)}"]),
            "check_in_date": day(arrival),
            "check_out_date": day(arrival + rng.choice([1, 1, 2, 2, 3, 5, 45])),
        }
        for index, arrival in enumerate(arrivals)
    ]


def clash(left: dict, right: dict) -> bool:
    start = max(left["check_in_date"], right["check_in_date"])
    end = min(left["check_out_date"], right["check_out_date"])
    return left["room_id"] == right["room_id"] and start < end


def test_overlap_pairs_and_counts_match_brute_force(spark, stays):
    bookings = make_table_df(spark, BOOKINGS, stays)
    pairs = (
        overlaps.overlapping_pairs(bookings)
        .select("booking_id_a", "booking_id_b")
        .collect()
    )
    assert sorted(pairs) == [
        (a["booking_id"], b["booking_id"])
        for a, b in combinations(stays, 2)
        if clash(a, b)
    ]

    counts_df = bookings.join(
        overlaps.find_overlapping_spans(bookings),
        list(overlaps.ROOM_SPAN_COLUMNS),
        "left",
    ).fillna(0)
    assert collect_as_dict(counts_df, "booking_id", "rivals") == {
        stay["booking_id"]: sum(clash(stay, other) for other in stays) - 1
        for stay in stays
    }


def test_admit_non_overlapping_matches_sequential_greedy_selection(spark, stays):
    admitted, expected_blockers = [], {}
    for stay in stays:
        blocker_id = next(
            (other["booking_id"] for other in admitted if clash(stay, other)), None
        )
        expected_blockers[stay["booking_id"]] = blocker_id and {
            "booking_id": blocker_id
        }
        if not blocker_id:
            admitted.append(stay)
    result_df = overlaps.admit_non_overlapping(
        make_table_df(spark, BOOKINGS, stays[::-1]), ["booking_id"]
    )
    assert collect_as_dict(result_df, "booking_id", "blocker") == expected_blockers


def test_find_roots_resolves_long_chains_and_excludes_cycles(spark):
    chain = {node: node - 1 for node in range(1, 700)}
    cyclic_graph = {node: node + 1 for node in range(1000, 1050)} | {
        1050: 1020,
        2000: 2000,
    }
    edges = chain | cyclic_graph
    roots_df = graphs.find_roots(
        make_df(spark, node=list(edges), parent=list(edges.values()))
    )
    assert sorted(roots_df.collect()) == [(node, 0, 1, node) for node in chain]


def test_connected_components_span_long_chains_and_high_frequency_tokens(spark):
    chain = random.Random(2).sample(range(1000, 2000), 120)
    node_tokens = [
        (node, index + offset) for index, node in enumerate(chain) for offset in (0, 1)
    ]
    node_tokens += [(node, -1) for node in range(5, 400)] + [(3, -2), (3, -2)]
    nodes, tokens = zip(*node_tokens)
    components = graphs.components_by_shared_token(
        make_df(spark, node=nodes, token=tokens)
    )
    expected = dict.fromkeys(chain, min(chain)) | dict.fromkeys(range(5, 400), 5)
    assert collect_as_dict(components, "node", "group") == expected


def test_insert_if_absent_keeps_first_row_per_new_composite_key(spark):
    existing_df = make_df(spark, hotel=["A", "A"], room=["1", "1"])
    batch_df = make_df(
        spark, hotel=["A", "B", "B", "A"], room=["1", "1", "1", "01"], n=[1, 3, 2, 4]
    )
    inserted_df = insert_if_absent(existing_df, batch_df, ["hotel", "room"], ["n"])
    assert sorted(inserted_df.collect()) == [("A", "01", 4), ("B", "1", 2)]


def test_admit_non_overlapping_resolves_long_overlap_chain_in_one_room(spark):
    chain_df = spark.range(40_000).selectExpr(
        "id",
        "'hot' AS room_id",
        "date_from_unix_date(int(id)) AS check_in_date",
        "date_from_unix_date(int(id + 2)) AS check_out_date",
    )
    result_df = overlaps.admit_non_overlapping(chain_df, ["id"]).withColumn(
        "blocker", col("blocker.id")
    )
    assert collect_as_dict(result_df, "id", "blocker") == {
        n: n - 1 if n % 2 else None for n in range(40_000)
    }


def test_overlapping_pairs_for_hot_key_are_split_across_partitions(spark):
    skewed_df = make_table_df(
        spark, BOOKINGS, [{"booking_id": f"B{n}"} for n in range(2000)]
    )
    pairs = overlaps.overlapping_pairs(skewed_df, pairs_per_salt=20_000)
    partition_sizes = [
        size for _, size in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 2000 * 1999 // 2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )
