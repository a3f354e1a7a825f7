"""Table extracts: a denormalized export and a referentially consistent subset for testing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from orderloom.operators.joins import salted_join, many_to_many_join
from orderloom.operators.reduce import union_all
from orderloom.plans.mapping import TABLE_MAPPINGS
from orderloom.plans.reports import with_dictionary_text
from orderloom.schema import FEED_COLUMNS, TABLES, get_referencing_columns
from orderloom.sources.dataset import Dataset
from orderloom.threads import parallel_map, once_per_key
from orderloom.workspace import with_size_statistics, write_table

# In a subset, these tables keep rows whose parent was selected. The others keep rows referenced by selected rows.
PARENT_KEYS = {"orders": "user_id", "order_items": "order_id", "deliveries": "order_id"}


def denormalize_tables(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Join the tables into the export schema, with one row per order, line item and delivery.

    The result also includes ``order_item_id`` and ``delivery_id``. Dictionary lookups run before the join of line
    items and deliveries fans out, and rows with missing references are preserved.
    """
    orders, order_items, deliveries, addresses = map(
        read_table, ("orders", "order_items", "deliveries", "addresses")
    )
    stores = with_size_statistics(
        with_dictionary_text(
            read_table("stores"), "store_address_id", addresses, "store_address"
        )
    )
    items = with_size_statistics(
        with_dictionary_text(
            read_table("items"),
            "category_id",
            read_table("categories"),
            "item_category",
        )
    )

    headers = with_dictionary_text(orders, "address_id", addresses, "address_text")
    headers = salted_join(
        headers, read_table("users"), "user_id", spread_by="order_id", keys_from=orders
    )
    headers = salted_join(
        headers, stores, "store_id", spread_by="order_id", keys_from=orders
    )

    def add_missing_orders(df: DataFrame, source_df: DataFrame) -> DataFrame:
        missing_orders = orders.select("order_id").join(
            source_df.select("order_id").distinct(), "order_id", "left_anti"
        )
        return df.unionByName(missing_orders, allowMissingColumns=True)

    item_details = add_missing_orders(
        salted_join(order_items, items, "item_id", spread_by="order_item_id"),
        order_items,
    )
    delivery_details = add_missing_orders(
        salted_join(
            deliveries, read_table("drivers"), "driver_id", spread_by="delivery_id"
        ),
        deliveries,
    )
    delivery_details = salted_join(
        delivery_details,
        headers,
        "order_id",
        "inner",
        spread_by="delivery_id",
        keys_from=deliveries,
    )
    joined_df = many_to_many_join(
        item_details,
        delivery_details,
        "order_id",
        left_id="order_item_id",
        right_id="delivery_id",
        keys_from=(order_items, deliveries),
    )
    feed_names = {
        table_column: feed_column
        for feed_column, table_column in TABLE_MAPPINGS["deliveries"].renamed.items()
    }
    return joined_df.withColumnsRenamed(feed_names).select(
        "order_item_id", "delivery_id", *FEED_COLUMNS
    )


def write_linked_subset(
    read_table: Callable[[str], DataFrame], target: Dataset, sample_modulus: int = 10
) -> dict[str, DataFrame]:
    """Write a sample of customers, their orders and all referenced rows to ``target``.

    Selects the customers whose id is divisible by ``sample_modulus``. Every foreign key that resolves in the source
    also resolves in the subset. Returns the written tables.
    """

    def select_subset(name: str) -> DataFrame:
        table, df = TABLES[name], read_table(name)
        if name == "users":
            return df.filter(f"user_id % {sample_modulus} = 0")
        if column := PARENT_KEYS.get(name):
            parent_ids = write_subset(table.references[column]).select(column)
            return salted_join(
                df, parent_ids, column, "left_semi", spread_by=table.id_column
            )
        referenced_ids = union_all(
            write_subset(child_table).select(column).toDF(table.id_column)
            for child_table, column in get_referencing_columns(name)
        )
        return df.join(referenced_ids.distinct(), table.id_column, "left_semi")

    @once_per_key
    def write_subset(name: str) -> DataFrame:
        return write_table(
            select_subset(name).select(*TABLES[name].columns), target.dump_path(name)
        )

    return dict(zip(TABLES, parallel_map(target.spark, write_subset, TABLES)))
