"""Tests for individual load rules on small datasets. Phone numbers and addresses are synthetic."""

from datetime import datetime
from math import inf, nan

import pytest

from orderloom.plans.replication import (
    QUARANTINE,
    VIOLATIONS,
    LoadOptions,
    LoadOutcome,
    replicate,
)
from orderloom.plans.reports import resolve_dictionary_ids
from orderloom.schema import FEED_COLUMNS
from tests.compare import assert_rows
from tests.datasets import export

NOON = datetime(2026, 3, 1, 12)
ONE = datetime(2026, 3, 1, 13)
LINE = {"order_id": 1, "item_id": 1}
PARENTS = {"stored_orders": [(1,)], "stored_items": [(1,), (2,)]}


@pytest.fixture
def load(dataset_of):
    def run_load(table, feed, options=LoadOptions(), num_runs=1, **stored_tables):
        dataset = dataset_of(order_feed=feed, **stored_tables)
        warehouse = dataset.warehouse()
        for _ in range(num_runs):
            replicate(dataset.feed, warehouse, [table], options)
        return warehouse.snapshot()

    return run_load


def read_rejections(snapshot, table):
    return (
        snapshot.read(QUARANTINE)
        .filter(f"table_name = '{table}'")
        .select("file_name", "row_no", "reason")
    )


def test_deduplication_keeps_first_occurrence_of_phone_per_file(load):
    row_a = {"user_id": 1, "user_phone": "A"}
    row_b = {"user_id": 1, "user_phone": "B"}
    assert_rows(
        load("users", export("f1", row_a, row_b, row_a)).read("users"), [(1, "B")]
    )
    assert_rows(
        load(
            "users", export("f3", row_a) + export("f2", row_b) + export("f1", row_a)
        ).read("users"),
        [(1, "A")],
    )


def test_upsert_writes_nulls_and_preserves_other_rows(load):
    snapshot = load(
        "users",
        export("f", {"user_id": 1}, {"user_phone": "guest"}),
        stored_users=[(1, "A"), (2, "B")],
    )
    assert_rows(snapshot.read("users"), [(1, None), (2, "B")])
    [rejected] = snapshot.read(QUARANTINE).collect()
    assert (rejected.reason, rejected.row_no, rejected.user_phone) == (
        "null_key",
        1,
        "guest",
    )
    assert FEED_COLUMNS.keys() <= rejected.asDict().keys()


def test_conflict_rejects_key_only_in_affected_file(load):
    row_a, row_b = (
        {"store_id": 1, "store_address": address} for address in ("here", "there")
    )
    snapshot = load(
        "stores",
        export("f1", row_a, row_a) + export("f2", row_b, {"store_id": 1}, row_a, row_b),
    )
    assert_rows(
        resolve_dictionary_ids(snapshot, "stores").drop("store_address_id"),
        [(1, "here")],
    )
    assert_rows(
        read_rejections(snapshot, "stores"),
        [("f2", 0, "conflict"), ("f2", 2, "conflict"), ("f2", 3, "conflict")],
    )
    assert_rows(snapshot.read("addresses").select("address"), [("here",), ("there",)])


def test_order_without_address_is_skipped_and_its_delivery_is_rejected(load):
    snapshot = load(
        "deliveries",
        export("f", {"order_id": 1, "driver_id": 1, "delivery_started_at": NOON}),
    )
    assert (
        snapshot.read("orders").isEmpty()
        and read_rejections(snapshot, "orders").isEmpty()
    )
    assert_rows(read_rejections(snapshot, "deliveries"), [("f", 0, "missing_parent")])


def test_latest_valid_order_item_is_upserted_with_values_truncated_toward_zero(load):
    row = {
        **LINE,
        "item_quantity": 0.35,
        "item_price": -99.99,
        "item_replaced_id": 2.0,
        "item_discount": nan,
    }
    invalid_values = [
        {"item_price": inf},
        {"item_quantity": 2.0**31},
        {"item_replaced_id": 2.5},
        {"item_replaced_id": 3.0},
    ]
    feed = export(
        "f",
        row,
        {**row, "item_price": 5.0},
        row,
        *[{**row, **override} for override in invalid_values],
    )
    snapshot = load(
        "order_items", feed, stored_order_items=[(7, 1, 1, 9, 9, 9, 1, 9)], **PARENTS
    )
    assert_rows(snapshot.read("order_items"), [(7, 1, 1, 0, -99, None, 2, None)])
    reasons = ["bad_number", "bad_number", "bad_number", "missing_parent"]
    assert_rows(
        read_rejections(snapshot, "order_items"),
        [("f", 3 + n, reason) for n, reason in enumerate(reasons)],
    )


@pytest.mark.parametrize(("nulls_match", "copies"), [(False, 4), (True, 1)])
def test_unassigned_deliveries_are_duplicated_per_file_and_run_unless_nulls_match(
    load, nulls_match, copies
):
    unassigned = {"order_id": 1}
    assigned = {"order_id": 1, "driver_id": 5, "delivery_started_at": NOON}
    feed = export("f1", unassigned, unassigned, assigned) + export(
        "f2", unassigned, {**assigned, "delivered_at": ONE}
    )
    snapshot = load(
        "deliveries", feed, LoadOptions(nulls_match=nulls_match), num_runs=2, **PARENTS
    )
    expected = [(1, None, None, None, None)] * copies + [(1, 5, NOON, ONE, None)]
    assert_rows(snapshot.read("deliveries").drop("delivery_id"), expected)


def test_new_surrogate_id_does_not_collide_with_dangling_foreign_key(load):
    snapshot = load(
        "stores",
        export("f", {"address_text": "new"}),
        stored_stores=[(1, 500), (2, 2**63 - 1)],
    )
    assert 500 < snapshot.read("addresses").first().address_id < 1000


def test_strict_mode_failure_blocks_only_downstream_tables(dataset_of):
    row = {
        **LINE,
        "user_id": 1,
        "store_id": 1,
        "store_address": "shop",
        "address_text": "home",
        "item_category": "x",
    }
    dataset = dataset_of(
        order_feed=export("f", row, {**row, "driver_id": 2}),
        stored_drivers=[(9, "kept")],
    )
    warehouse = dataset.warehouse()
    outcomes = replicate(dataset.feed, warehouse, options=LoadOptions(strict=True))

    assert outcomes.pop("drivers") == LoadOutcome("failed", "null_key (1 rows)")
    assert outcomes.pop("deliveries") == LoadOutcome("upstream_failed", "drivers")
    assert set(outcomes.values()) == {LoadOutcome("success")}
    assert_rows(warehouse.snapshot().read("drivers"), [(9, "kept")])
    [violation] = warehouse.snapshot().read(VIOLATIONS).drop("run_id").collect()
    assert violation == ("drivers", "null_key", 1, ("f", 0))
    assert warehouse.snapshot().read("order_items").count() == 1
