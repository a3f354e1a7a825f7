"""Tests for the shuffle volume, write volume and memory usage of the jobs. All data is synthetic."""

import os
from itertools import product
from pathlib import Path
from string import ascii_lowercase
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderloom.maintenance.replay import replay_missing_parents
from orderloom.maintenance.withdrawal import withdraw
from orderloom.matching.places import generate_candidate_addresses
from orderloom.operators.joins import split_by_ids
from orderloom.plans.drills import simulate_concurrent_runs
from orderloom.plans.replication import LoadOptions, TableWriter, replicate
from orderloom.plans.reports import (
    resolve_dictionary_ids,
    compute_store_control_totals,
    summarize_table_changes,
)
from orderloom.plans.screening import FeedValidator
from orderloom.quality import feed_values
from orderloom.schema import TABLES
from orderloom.sources.dataset import Dataset
from orderloom.sources.feed import write_exports
from orderloom.sources.footers import inspect_exports
from orderloom.sources.listing import list_exports
from tests.compare import assert_rows
from tests.datasets import export
from tests.event_log import (
    logged_events,
    count_shuffled_rows,
    count_written_rows,
    get_task_metrics,
)

LINES = 10_000


def lines(order_ids, item_ids=range(100), quantity=1.0):
    common_fields = {
        "user_id": 1,
        "driver_id": 1,
        "address_text": "a",
        "item_category": "c",
        "item_quantity": quantity,
    }
    return [
        {"order_id": order_id, "item_id": item_id, **common_fields}
        for order_id in order_ids
        for item_id in item_ids
    ]


def make_stored_lines(count):
    return [(id_, id_ // 100, id_ % 100, 1) for id_ in range(count)]


def count_written_versions(root: Path):
    return {name: len(list((root / name).iterdir())) for name in TABLES}


def test_split_by_ids_preserves_all_rows_and_has_no_false_negatives(spark):
    df = spark.range(2000).selectExpr("nullif(id, 7) AS id")
    candidates_df, unmatched_df = split_by_ids(
        df, df.filter("id % 10 = 0 OR id IS NULL")
    )
    assert_rows(candidates_df.union(unmatched_df), df.collect())
    assert (
        unmatched_df.filter("id % 10 = 0 OR id IS NULL").isEmpty()
        and unmatched_df.count() > 1500
    )


def test_load_does_not_shuffle_items_of_unaffected_orders(
    spark, dataset_of, nothing_is_small
):
    dataset = dataset_of(
        stored_order_items=make_stored_lines(LINES),
        order_feed=export("f", *lines([3, 500], [5], 2.0)),
    )
    warehouse = dataset.fork()
    with logged_events(spark) as events:
        replicate(dataset.feed, warehouse, ["order_items"])
    assert (
        count_shuffled_rows(events) < LINES / 2
        and count_written_rows(events) < 1.1 * LINES
    )
    loaded_df = warehouse.snapshot().read("order_items")
    assert loaded_df.count() == LINES + 1
    assert_rows(
        loaded_df.filter("item_quantity = 2").select("order_id", "item_id"),
        [(3, 5), (500, 5)],
    )


def test_held_order_resolves_address_in_large_dictionary(dataset_of, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "20k")
    dataset = dataset_of(
        stored_addresses=[(id_, f"street {id_}") for id_ in range(LINES)],
        order_feed=export(
            "f1", {"order_id": 1, "store_id": 1, "address_text": "street 1"}
        )
        + export("f2", {"store_id": 1, "store_address": "street 2"}),
    )
    warehouse = dataset.fork()
    for file_name in ("f1", "f2"):
        replicate(
            dataset.feed.filter(f"file_name = '{file_name}'"),
            warehouse,
            ["orders"],
            LoadOptions(any_order=True),
        )
    assert_rows(
        resolve_dictionary_ids(warehouse.snapshot(), "orders").select(
            "order_id", "address"
        ),
        [(1, "street 1")],
    )


def test_concurrent_runs_write_each_table_once_per_run(spark, odd_dir, tmp_path):
    dataset = Dataset(spark, odd_dir)
    feeds = [
        dataset.feed.filter(f"pmod(hash(file_name), 2) = {bucket}")
        for bucket in range(2)
    ]
    simulate_concurrent_runs(feeds, dataset.fork(str(tmp_path)))
    assert count_written_versions(tmp_path) == dict.fromkeys(TABLES, 2)


def test_withdrawal_writes_order_items_once_plus_staging_copy(spark, dataset_of):
    dataset = dataset_of(
        order_feed=export("f1", *lines(range(LINES // 100)))
        + export("f2", *lines([0, -1], [0], 2.0))
    )
    warehouse = dataset.fork()
    replicate(dataset.feed, warehouse)
    expected = (
        warehouse.snapshot()
        .read("order_items")
        .filter("order_id >= 0")
        .replace(2, 1, "item_quantity")
        .collect()
    )
    with logged_events(spark) as events:
        withdraw(warehouse, dataset.feed.filter("file_name = 'f2'"), dataset.feed)
    assert count_written_rows(events) < 2.5 * LINES
    assert_rows(warehouse.snapshot().read("order_items"), expected)


def test_export_inspection_does_not_load_full_row_group_into_memory(spark, tmp_path):
    texts = [os.urandom(128).hex() for _ in range(20 * LINES)]
    memory_samples = []
    pq.write_table(pa.table({"text": texts}), tmp_path / "f", compression="none")
    files_df = list_exports(spark, str(tmp_path))
    iter_batches = pq.ParquetFile.iter_batches

    def iter_batches_with_memory_tracking(*args, **kwargs):
        for batch in iter_batches(*args, **kwargs):
            memory_samples.append(pa.total_allocated_bytes())
            yield batch

    def map_in_arrow_on_driver(df, func, schema):
        return spark.createDataFrame(
            pa.Table.from_batches(func(df.toArrow().to_batches()))
        )

    baseline_bytes = pa.total_allocated_bytes()
    with (
        patch.object(pq.ParquetFile, "iter_batches", iter_batches_with_memory_tracking),
        patch.object(type(files_df), "mapInArrow", map_in_arrow_on_driver),
    ):
        result_df = inspect_exports(files_df, {"text": "string"})
    assert_rows(result_df.select("status", "row_count"), [("ok", len(texts))])
    assert max(memory_samples) - baseline_bytes < (tmp_path / "f").stat().st_size / 4


def test_profiling_task_size_is_bounded_on_large_feed(spark, dataset_of, setting):
    setting("spark.sql.shuffle.partitions", 1)
    num_rows = 600_000
    original_conf = spark.conf.getAll
    ids_df = spark.range(num_rows).selectExpr(
        "'f' AS file_name", "xxhash64(id) AS order_id", "xxhash64(-id) AS item_id"
    )
    feed_df = dataset_of().raw_feed.unionByName(ids_df, allowMissingColumns=True)
    with logged_events(spark) as events:
        counts_df = (
            feed_values.profile_columns(feed_df)
            .filter("distinct_count > 0")
            .select("column_name", "distinct_count")
        )
        assert_rows(counts_df, [("order_id", num_rows), ("item_id", num_rows)])
    assert (
        max(
            task["Shuffle Read Metrics"]["Total Records Read"]
            for task in get_task_metrics(events)
        )
        < num_rows
    )
    assert spark.conf.getAll == original_conf


def test_similar_street_names_are_not_paired_when_frequent(spark):
    streets = [
        f"{first}{second}barn" for first, second in product(ascii_lowercase, repeat=2)
    ]
    forms = [
        {"numbers": str(house), "words": [street]}
        for street in streets
        for house in range(3)
    ]
    addresses_df = spark.createDataFrame(
        pa.table({"form": forms, "order_count": [0] * len(forms)})
    )
    with logged_events(spark) as events:
        assert generate_candidate_addresses(addresses_df).count() == len(forms)
    assert (
        count_shuffled_rows(events) + count_written_rows(events) < len(streets) ** 2 / 2
    )


def test_validation_without_broadcast_shuffles_only_potentially_invalid_rows(
    spark, dataset_of, nothing_is_small
):
    orphan_row = {"order_id": -1, "item_id": 1}
    null_key_row = {"item_id": 1}
    dataset = dataset_of(
        order_feed=export("f", orphan_row, null_key_row, *lines(range(LINES // 100)))
    )
    validator = FeedValidator(dataset.feed, lambda parent: spark.range(100))
    with logged_events(spark) as events:
        rejected_df = validator.rejected(["order_items"]).select("row_no", "reason")
        assert_rows(rejected_df, [(0, "missing_parent"), (1, "null_key")])
    assert count_shuffled_rows(events) < LINES / 4


def test_load_uses_small_input_splits_and_restores_spark_conf(spark, dataset_of):
    dataset = dataset_of(order_feed=export("f", {"user_id": 1}))
    original_conf = spark.conf.getAll
    split_sizes = []

    def make_writer(*args):
        split_sizes.append(spark.conf.get("spark.sql.files.maxPartitionBytes"))
        return TableWriter(*args)

    replicate(dataset.feed, dataset.fork(), ["users"], writer=make_writer)
    assert split_sizes == [str(16 * 2**20)] and spark.conf.getAll == original_conf


def test_write_exports_shuffles_rows_in_batches_and_restores_row_order(spark, tmp_path):
    ids = range(-LINES, 20 * LINES)
    unordered_df = spark.range(len(ids)).selectExpr(
        f"id * 7919 % {len(ids)} + {ids[0]} AS row_no"
    )
    feed_df = unordered_df.selectExpr(
        "*",
        "'f' || pmod(row_no, 2) AS file_name",
        "string(nullif(row_no, 0)) AS item_title",
    )
    with logged_events(spark) as events:
        write_exports(feed_df, str(tmp_path))
    assert count_shuffled_rows(events) < len(ids) / 100
    written = {
        file.name: pq.read_table(file).to_pydict() for file in tmp_path.iterdir()
    }
    assert written == {
        f"f{n}": {"item_title": [str(id_) if id_ else None for id_ in ids[n::2]]}
        for n in range(2)
    }


def test_control_totals_deduplicate_addresses_and_include_orders_without_store(
    dataset_of,
):
    dataset = dataset_of(
        stored_addresses=[(1, "a"), (2, "a"), (3, "b")],
        stored_orders=[
            (0, None, 7, 1),
            (1, None, 7, 2),
            (2, None, None, 3),
            (3, None, 8, 9),
        ],
        stored_order_items=make_stored_lines(102),
    )
    totals_df = compute_store_control_totals(dataset.fork().snapshot())
    expected = [(7, 2, 0, 1, 102), (None, 1, 0, 1, 0), (8, 1, 0, 0, 0)]
    assert_rows(totals_df.select(totals_df.columns[:5]), expected)


def test_replay_does_not_shuffle_deliveries_of_unaffected_orders(
    spark, dataset_of, nothing_is_small
):
    existing_orders = [{"order_id": order_id} for order_id in range(LINES)]
    dataset = dataset_of(
        stored_orders=existing_orders,
        order_feed=export("f", {"order_id": -1}, *existing_orders),
    )
    warehouse = dataset.fork()
    replicate(dataset.feed, warehouse, ["deliveries"])
    with logged_events(spark) as events:
        result = replay_missing_parents(warehouse)
    assert count_shuffled_rows(events) < LINES / 2
    assert (result.rows_replayed, result.placeholders) == (
        {"deliveries": 1},
        {"orders": 1},
    )
    assert_rows(
        warehouse.snapshot().read("deliveries").select("order_id"),
        [(order_id,) for order_id in range(-1, LINES)],
    )


def test_separates_accepted_and_orphaned_order_items_without_full_shuffle(
    spark, dataset_of, nothing_is_small
):
    orphans = [
        *lines([-1], [1]),
        *lines([1], [-1]),
        {"order_id": 1, "item_id": 1, "item_replaced_id": -2.0},
    ]
    dataset = dataset_of(order_feed=export("f", *orphans, *lines(range(LINES // 100))))
    validator = FeedValidator(dataset.feed, lambda parent: spark.range(100))
    with logged_events(spark) as events:
        assert_rows(
            validator.waiting("order_items").select("row_no"), [(0,), (1,), (2,)]
        )
        assert_rows(
            validator.accepted("order_items").select("row_no"),
            [(row_no,) for row_no in range(3, LINES + 3)],
        )
    assert count_shuffled_rows(events) < LINES / 4
