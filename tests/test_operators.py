"""Tests that compare the operators with reference implementations on skewed data."""

import random
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from orderloom.operators.graphs import find_connected_components, resolve_chains
from orderloom.operators.ids import with_surrogate_ids
from orderloom.operators.joins import LEFT_SIDED_JOINS, salted_join, many_to_many_join
from orderloom.operators.marks import build_row_bitmaps, with_bitmap_flags
from orderloom.operators.running import (
    RunningAggregate,
    with_running_aggregates,
    with_row_numbers,
)
from tests.compare import assert_rows, collect_rows

pytestmark = pytest.mark.usefixtures("nothing_is_small", "sixteen_tasks")


@pytest.fixture
def sixteen_tasks(setting):
    setting("spark.sql.shuffle.partitions", 16)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0 and another third have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key"
    )


def largest_task_share(df):
    partition_sizes = Counter(df.select(spark_partition_id()).toArrow()[0].to_pylist())
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", LEFT_SIDED_JOINS)
def test_salted_join_matches_plain_join_and_balances_partitions(spark, skewed, how):
    right_df = spark.range(600).selectExpr(
        "nullif(id % 300, 7) AS key", "id AS partner"
    )
    joined_df = salted_join(skewed, right_df, "key", how, spread_by="id")
    assert collect_rows(joined_df) == collect_rows(skewed.join(right_df, "key", how))
    assert (
        largest_task_share(joined_df)
        < 0.25
        < largest_task_share(skewed.join(right_df, "key", how))
    )


def test_many_to_many_join_distributes_hot_keys_on_either_side(spark):
    left_df = spark.range(9000).selectExpr(
        "id AS left_id", "IF(id < 6000, 0, id % 1000) AS key"
    )
    right_df = spark.range(9000).selectExpr(
        "id AS right_id", "IF(id < 6000, 1, id % 1000) AS key"
    )
    # Null join keys never match, so they must not mask the hot keys, however frequent they are.
    null_keys_df = spark.range(-5000, 0).selectExpr("id", "NULL")
    left_df = left_df.union(null_keys_df)
    right_df = right_df.union(null_keys_df)
    joined_df = many_to_many_join(
        left_df, right_df, "key", left_id="left_id", right_id="right_id"
    )
    assert collect_rows(joined_df) == collect_rows(left_df.join(right_df, "key"))
    assert largest_task_share(joined_df) < 0.2


def test_running_aggregates_match_window_functions_when_groups_span_partitions(skewed):
    df = skewed.dropna().withColumn(
        "value", expr("IF(id % 7 < 2 OR id < 9000, NULL, hash(id) % 100)")
    )
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result_df = with_running_aggregates(
        df,
        ["key"],
        ["id"],
        total=RunningAggregate.sum(col("value")),
        top=RunningAggregate.max(col("value")),
    )
    assert collect_rows(result_df) == collect_rows(
        df.select("*", F.sum("value").over(window), F.max("value").over(window))
    )


def test_global_row_numbers_have_no_gaps(spark):
    numbered_df = with_row_numbers(
        spark.range(0, 9000, 3).orderBy(F.hash("id")), [], ["id"], "number"
    )
    assert_rows(numbered_df, [(3 * i, i + 1) for i in range(3000)])


def test_surrogate_ids_are_unique_and_stable_across_task_retries(skewed):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    flaky_df = skewed.repartition(2).mapInArrow(fail_once, skewed.schema)
    id_pairs = collect_rows(
        with_surrogate_ids(flaky_df, "fresh", 2**40, ["id"]).select("id", "fresh")
    )
    assert id_pairs == collect_rows(
        with_surrogate_ids(skewed, "fresh", 2**40, ["id"]).select("id", "fresh")
    )
    surrogate_ids = {id_ for _, id_ in id_pairs}
    assert (
        len(surrogate_ids) == 30_000
        and 2**40 < min(surrogate_ids)
        and max(surrogate_ids) < 2**40 + 45_000
    )


def test_bitmaps_flag_exactly_the_matching_rows(spark):
    feed_df = spark.range(-200, 200).selectExpr(
        "explode(array('a', 'b')) AS file_name", "id AS row_no"
    )
    conditions = {
        "some": "row_no % 7 = 0 AND file_name = 'a'",
        "edges": "row_no IN (-1, 63, 64)",
        "none": "false",
    }
    flagged_df = with_bitmap_flags(
        feed_df,
        {
            name: build_row_bitmaps(feed_df.filter(condition))
            for name, condition in conditions.items()
        },
    )
    assert collect_rows(flagged_df) == collect_rows(
        feed_df.selectExpr("*", *conditions.values())
    )


@pytest.mark.parametrize("final_links", [0, 100])
def test_connected_components_match_reference_implementation(
    spark, setting, final_links
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", True)
    rng = random.Random(3)
    path = rng.sample(range(-150, 150), 300)
    edges = [
        *zip(path, path[1:]),
        *((2**62, leaf) for leaf in range(1000, 1500)),
        (5000, 5000),
        (None, 1),
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(180)
    ]

    components = {}
    for a, b in edges:
        if a is not None and a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    result_df = find_connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), final_links
    )
    assert_rows(
        result_df,
        [
            (node, min(component), len(component))
            for node, component in components.items()
        ],
    )


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", True)
    chain = [(node, node + 1) for node in range(130)]
    cycle_with_tail = [(200, 201), (201, 202), (202, 203), (203, 200), (204, 200)]
    resolved_df = resolve_chains(
        spark.createDataFrame(chain + cycle_with_tail, "a int, b int")
    )
    unresolved_rows = [(node, None, None) for node, _ in cycle_with_tail]
    assert_rows(
        resolved_df, [(node, 130, 130 - node) for node, _ in chain] + unresolved_rows
    )
