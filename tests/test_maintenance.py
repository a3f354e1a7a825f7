"""Tests for table state after maintenance jobs. Addresses are synthetic."""

from datetime import datetime
from itertools import pairwise

import pytest

from orderloom.maintenance import jobs
from orderloom.maintenance.extracts import denormalize_tables
from orderloom.maintenance.purge import purge_delivery_copies
from orderloom.maintenance.renames import apply_renames
from orderloom.maintenance.replay import replay_missing_parents
from orderloom.maintenance.withdrawal import withdraw
from orderloom.plans.replication import replicate
from orderloom.plans.reports import resolve_dictionary_ids
from orderloom.quality.jobs import stored_integrity_audit
from orderloom.schema import TABLES
from orderloom.sources.dataset import Dataset
from tests.compare import assert_rows, collect_rows
from tests.datasets import export


def test_renames_swap_merge_and_update_foreign_keys_in_one_version(dataset_of):
    early = datetime(2026, 3, 1)
    late = datetime(2026, 3, 2)
    dataset = dataset_of(
        stored_addresses=[(1, "a"), (2, "b"), (3, None), (4, None), (9, "c")],
        stored_stores=[(1, 9), (2, 2), (3, None)],
        stored_orders=[{"order_id": 1, "address_id": 9}],
        address_renames=[
            (1, "a", "b"),
            (2, "b", "a"),
            (3, "c", "b", late),
            (4, "c", "x", early),
            (5, "c", None, late),
        ],
    )
    warehouse = dataset.warehouse()
    apply_renames(warehouse, "addresses", dataset.renames("address_renames"))

    after = warehouse.snapshot()
    assert after.version == 1
    assert_rows(after.read("addresses"), [(1, "b"), (2, "a"), (3, None), (4, None)])
    assert_rows(after.read("stores"), [(1, 1), (2, 2), (3, None)])
    assert_rows(after.read("orders").select("order_id", "address_id"), [(1, 1)])
    assert after.last_id("addresses") == 9


def test_purge_is_idempotent_and_preserves_id_high_water_mark(dataset_of):
    warehouse = dataset_of(
        stored_deliveries=[(1, 7), (2, 7, 5), (8, 7), (9, 7)]
    ).warehouse()
    assert_rows(
        purge_delivery_copies(warehouse).select("delivery_id", "removed_copies"),
        [(1, 2), (2, 0)],
    )
    assert_rows(
        purge_delivery_copies(warehouse).select("delivery_id", "removed_copies"),
        [(1, 0), (2, 0)],
    )
    assert warehouse.snapshot().last_id("deliveries") == 9


def test_withdrawals_restore_values_preserve_ids_and_are_cumulative(spark, dataset_of):
    def make_order(id_, address):
        return {
            "order_id": id_,
            "address_text": address,
            "item_id": id_,
            "item_category": address,
        }

    def withdraw_file(file_name):
        withdraw(
            warehouse, spark.sql(f"SELECT '{file_name}' AS file_name"), dataset.feed
        )
        return warehouse.snapshot()

    feed = (
        export("f1", make_order(1, "a"))
        + export("f2", make_order(1, "b"), make_order(2, "b"))
        + export("f3", make_order(3, "c"))
    )
    dataset = dataset_of(
        order_feed=feed + export("f4", {"order_id": 2}), address_renames=[(1, "c", "d")]
    )
    warehouse = dataset.warehouse()
    replicate(dataset.feed, warehouse)
    before = warehouse.snapshot()
    after = withdraw_file("f2")

    assert after.version == before.version + 1 == withdraw_file("f2").version
    assert_rows(
        resolve_dictionary_ids(after, "orders").select("order_id", "address"),
        [(1, "a"), (3, "c")],
    )
    for name in (name for name, table in TABLES.items() if table.natural_key):
        remaining = collect_rows(after.read(name))
        assert len(remaining) == 2 and remaining <= collect_rows(before.read(name))
        assert after.last_id(name) == before.last_id(name)
    assert_rows(withdraw_file("f1").read("deliveries").select("order_id"), [(3,)])

    apply_renames(warehouse, "addresses", dataset.renames("address_renames"))
    with pytest.raises(ValueError, match="edited the tables"):
        withdraw_file("f3")


def test_job_updates_warehouse_in_place_unless_target_is_given(
    spark, dataset_of, tmp_path
):
    warehouse = dataset_of(stored_deliveries=[(1, 7), (2, 7)]).warehouse()
    jobs.purge_repeated_deliveries(spark, warehouse.root, str(tmp_path))
    assert Dataset(spark, str(tmp_path)).read("deliveries").count() == 1
    assert warehouse.snapshot().read("deliveries").count() == 2
    jobs.purge_repeated_deliveries(spark, warehouse.root)
    assert warehouse.snapshot().read("deliveries").count() == 1


def test_sampled_subset_preserves_referential_integrity(spark, data_root, tmp_path):
    jobs.sample_linked_subset(spark, f"{data_root}/sf0.01", str(tmp_path))
    rules = stored_integrity_audit(spark, str(tmp_path)).collect()
    assert all(rule.rows_checked > 0 and rule.violations == 0 for rule in rules)
