"""Named maintenance jobs for a dataset's tables.

Each job takes the dataset directory (see ``Dataset``). Renames and purges publish in place if it is a warehouse.
All other output is written to ``target``, which defaults to a new path under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.maintenance import extracts, history, purge, renames, replay, withdrawal
from orderloom.operators.reduce import union_all
from orderloom.plans.replication import replicate
from orderloom.plans.reports import (
    map_by_table_name,
    summarize_table_changes,
    with_dictionary_text,
)
from orderloom.sources.dataset import Dataset
from orderloom.workspace import new_temp_path, write_result

# Export file names start with their date. This is the default date to roll back in a withdrawal dry run.
WITHDRAWN_DAY = "2026-03-14"


def rename_addresses(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply the address renames, merge the resulting duplicates and update the foreign keys in orders and stores."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(target)
    snapshot_before = warehouse.snapshot()
    entries = renames.apply_renames(
        warehouse, "addresses", dataset.renames("address_renames")
    )
    entries_with_counts = renames.with_moved_row_counts(
        entries, "addresses", snapshot_before
    )
    return entries_with_counts.select(*entries.columns, "orders_moved", "stores_moved")


def rename_categories(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply the category renames, merge the resulting duplicates and return each item's final category."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(target)
    items = warehouse.snapshot().read("items")
    entries = renames.apply_renames(
        warehouse, "categories", dataset.renames("category_renames")
    )
    return renames.items_after_renames(entries, items)


def resolve_rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each chain of address renames to its final name, and flag cycles."""
    return renames.resolve_final_names(
        Dataset(spark, data_dir).renames("address_renames")
    )


def purge_repeated_deliveries(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Remove duplicate deliveries inserted by reruns."""
    return purge.purge_delivery_copies(Dataset(spark, data_dir).warehouse(target))


def replay_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the feed, then recover the rows quarantined for a missing parent by adding placeholder parents."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.fork(target)
    replicate(dataset.feed_to_load, warehouse)
    loaded_snapshot = warehouse.snapshot()
    result = replay.replay_missing_parents(warehouse)
    tables = ["stores", "items", "orders", "order_items", "deliveries"]
    count_columns = {
        column: map_by_table_name(
            {name: table_counts.get(name, 0) for name in tables}
        ).cast("bigint")
        for column, table_counts in dataclasses.asdict(result).items()
    }
    changes = summarize_table_changes(
        loaded_snapshot, warehouse.snapshot(), tables
    ).withColumns(count_columns)
    return changes.selectExpr(
        "table_name",
        *count_columns,
        "rows_inserted - placeholders AS rows_inserted",
        "rows_updated",
        "rows_after",
    )


def withdraw_exports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    name_prefix: str = WITHDRAWN_DAY,
) -> DataFrame:
    """Load the feed, roll back the exports matching ``name_prefix`` and count the affected rows per table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.fork(target)
    feed = dataset.feed_to_load
    replicate(feed, warehouse)
    loaded_snapshot = warehouse.snapshot()
    withdrawal.withdraw(
        warehouse, feed.filter(col("file_name").startswith(name_prefix)), feed
    )
    return summarize_table_changes(loaded_snapshot, warehouse.snapshot()).selectExpr(
        "table_name",
        "rows_before AS rows_loaded",
        "rows_before - rows_after AS rows_removed",
        "rows_updated - rows_before + rows_after AS rows_reverted",
        "rows_after",
    )


def user_phone_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each customer's phone number history, with the range of files in which each version was valid."""
    dataset = Dataset(spark, data_dir)
    versions = history.build_value_history(dataset.feed, dataset.read("users"), "users")
    return write_result(versions, "phone-history", target)


def store_address_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each store's address history, for point-in-time lookups from past orders."""
    dataset = Dataset(spark, data_dir)
    stores = with_dictionary_text(
        dataset.read("stores"),
        "store_address_id",
        dataset.read("addresses"),
        "store_address",
    )
    return write_result(
        history.build_value_history(dataset.feed, stores, "stores"),
        "store-history",
        target,
    )


def rebuild_flat_feed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Denormalize the nine tables into the export schema and write the result."""
    return write_result(
        extracts.denormalize_tables(Dataset(spark, data_dir).read), "flat-feed", target
    )


def sample_linked_subset(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a test dataset with a tenth of the customers and their related rows, and return each row's table and id."""
    subset = Dataset(spark, target or new_temp_path(spark, "subset"))
    tables = extracts.write_linked_subset(Dataset(spark, data_dir).read, subset)
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", f"{df.columns[0]} AS row_id")
        for name, df in tables.items()
    )
