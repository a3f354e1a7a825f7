"""Streaming tests for out-of-order exports and crash recovery."""

from datetime import datetime

import pytest

from orderloom.plans.replication import LoadOptions, replicate
from orderloom.plans.screening import held_table
from orderloom.plans.sql import REJECTED_ROWS
from orderloom.schema import TABLES
from orderloom.streaming import sql
from orderloom.streaming.arrivals import TableStreamSource
from orderloom.streaming.replication import catch_up, build_replication_writer
from orderloom.streaming.trackers import STORE_HOURS
from tests.compare import assert_rows, collect_rows
from tests.datasets import export

NEWER = "file_name >= '2026-03-20'"
OLDER = "file_name < '2026-03-20'"


def collect_generated_ids(snapshot):
    return {
        (name, *row)
        for name, table in TABLES.items()
        if table.natural_key
        for row in collect_rows(
            snapshot.read(name).select(table.id_column, *table.natural_key)
        )
    }


def test_order_and_order_item_are_held_until_store_arrives(spark, dataset_of, tmp_path):
    order_item = {
        "order_id": 1,
        "store_id": 1,
        "address_text": "home",
        "item_id": 1,
        "item_category": "fruit",
    }
    dataset = dataset_of(
        order_feed=export("f1", order_item)
        + export("f2", {"store_id": 1, "store_address": "shop"})
    )
    warehouse = dataset.warehouse()

    def ingest_file(file_name):
        dataset.raw_feed.filter(f"file_name = '{file_name}'").write.parquet(
            str(tmp_path / file_name)
        )
        catch_up(
            build_replication_writer(
                TableStreamSource(spark, str(tmp_path)), warehouse, ["order_items"]
            )
        )
        return warehouse.snapshot()

    before_store = ingest_file("f1")
    assert (
        before_store.read("orders").isEmpty()
        and before_store.read(held_table("order_items")).count() == 1
    )
    after_store = ingest_file("f2")
    assert_rows(after_store.read("order_items").select("order_id", "item_id"), [(1, 1)])
    assert (
        after_store.read(held_table("orders")).isEmpty()
        and after_store.read(held_table("order_items")).isEmpty()
    )


def test_tracker_batch_rewrites_only_files_for_affected_hours(dataset_of, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    hours = [datetime(2026, 3, 8, hour) for hour in range(24)]
    orders = [
        {"order_id": order_id, "store_id": 1, "created_at": hour}
        for order_id, hour in enumerate(hours)
    ]
    dataset = dataset_of(
        order_feed=export("f1", *orders)
        + export("f2", {**orders[2], "order_id": 99}, orders[20])
    )
    warehouse, files = dataset.warehouse(), []
    for file_name in ("f1", "f2", "f2"):
        STORE_HOURS.update(dataset.feed.filter(f"file_name = '{file_name}'"), warehouse)
        files.append(warehouse.snapshot().files(STORE_HOURS.table))
    assert len(files[0]) > 2 and len(files[0] - files[1]) == 1 and files[1] == files[2]
    assert_rows(
        STORE_HOURS.read(warehouse.snapshot()),
        [(1, hour, 1 + (hour.hour == 2), 0) for hour in hours],
    )


def test_held_rows_are_rewritten_only_when_a_row_from_the_same_file_is_released_or_resent(
    dataset_of,
):
    order_exports = [
        export(f"f{id_}", {"order_id": id_, "store_id": id_, "address_text": "home"})
        for id_ in (1, 2)
    ]
    dataset = dataset_of(
        order_feed=sum(
            order_exports, export("f3", {"store_id": 2, "store_address": "shop"})
        )
    )
    warehouse = dataset.warehouse()
    held_table_name = held_table("orders")

    def ingest_file(file_name):
        replicate(
            dataset.feed.filter(f"file_name = '{file_name}'"),
            warehouse,
            ["orders"],
            LoadOptions(any_order=True),
        )
        return sorted(
            warehouse.snapshot()
            .read(held_table_name)
            .select("order_id", "_metadata.file_path")
            .collect()
        )

    [first_held_row] = ingest_file("f1")
    assert ingest_file("f2")[0] == first_held_row
    assert ingest_file("f3") == [first_held_row]
    assert [row.order_id for row in ingest_file("f1")] == [1]
    assert_rows(warehouse.snapshot().read("orders").select("order_id"), [(2,)])
