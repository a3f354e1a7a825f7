"""Test the JDBC sink against an embedded database. All test data is synthetic."""

import uuid
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from orderloom.maintenance.renames import apply_renames
from orderloom.plans.jobs import replicate_to_database
from orderloom.plans.sql import CHANGES_OF_ONE_RUN
from orderloom.schema import TABLES
from orderloom.sources.database import Database, StagingTable, build_sync_statements
from tests.compare import assert_rows


@pytest.fixture
def database(spark):
    database = Database(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2
    )
    database.create_tables()
    return database


def test_sync_applies_swaps_and_merges_under_unique_constraint(spark, dataset_of):
    database = Database(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    with database._transaction() as execute:
        execute(
            "CREATE TABLE addresses (address_id bigint PRIMARY KEY, address varchar(99) UNIQUE)"
        )
    database.create_tables()
    dataset = dataset_of(
        stored_addresses=[(1, "a"), (2, "b"), (3, "c"), (9, "d")],
        stored_stores=[(1, 9)],
        address_renames=[(1, "a", "b"), (2, "b", "a"), (3, "c", "d")],
    )
    warehouse = dataset.warehouse()
    database.sync(warehouse)
    apply_renames(warehouse, "addresses", dataset.renames("address_renames"))
    assert database.sync(warehouse) == {
        **dict.fromkeys(TABLES, 0),
        "addresses": 4,
        "stores": 1,
    }
    assert_rows(database.read("addresses"), [(1, "b"), (2, "a"), (3, "d")])
    assert_rows(database.read("stores"), [(1, 3)])


def test_sync_releases_keys_upserts_advances_sequences_then_deletes_children_first():
    tables = [
        StagingTable(TABLES[name], f"new_{name}", rows=2, removals=1)
        for name in ("addresses", "orders", "deliveries")
    ]
    statements = build_sync_statements(tables, advance_sequences=True)
    assert [" ".join(statement.split()[:3]) for statement in statements] == [
        *(
            "UPDATE addresses SET",
            "MERGE INTO addresses",
            "DO $$ BEGIN",
            "MERGE INTO orders",
        ),
        *("UPDATE deliveries SET", "MERGE INTO deliveries", "DO $$ BEGIN"),
        *("DELETE FROM deliveries", "DELETE FROM orders", "DELETE FROM addresses"),
    ]
    sequence = "pg_get_serial_sequence('addresses', 'address_id')"
    last_id = (
        f"greatest(nextval({sequence}), (SELECT max(address_id) FROM new_addresses))"
    )
    assert statements[2] == f"DO $$ BEGIN PERFORM setval({sequence}, {last_id}); END $$"


def test_sync_rejects_different_warehouse(dataset_of, database):
    dataset = dataset_of()
    database.sync(dataset.fork())
    with pytest.raises(ValueError, match="another warehouse"):
        database.sync(dataset.fork())


def test_sync_deduplicates_rows_staged_by_retried_task(dataset_of, database):
    original_jdbc = DataFrameWriter.jdbc
    write_counts = iter([2])

    def write_with_duplicates(writer, url, table, *args):
        for _ in range(next(write_counts, 1) if "users" in table else 1):
            original_jdbc(writer, url, table, *args)

    with patch.object(DataFrameWriter, "jdbc", write_with_duplicates):
        assert (
            database.sync(dataset_of(stored_users=[(1, "A")]).warehouse())["users"] == 1
        )
    assert_rows(database.read("users"), [(1, "A")])
