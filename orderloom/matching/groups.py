"""Group linked customer accounts and substitute products into connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from orderloom.functions.text import extract_digits
from orderloom.operators.graphs import find_connected_components, to_undirected_edges
from orderloom.operators.joins import salted_join
from orderloom.workspace import materialize

# A phone number shared by more accounts than this is treated as a placeholder, such as all zeros.
MAX_ACCOUNTS_PER_PHONE = 20


def find_account_groups(feed: DataFrame, stored_users: DataFrame) -> DataFrame:
    """Assign each customer to a group of accounts linked by current or past phone numbers, ignoring formatting."""
    phones = (
        feed.select("user_id", "user_phone")
        .unionByName(stored_users)
        .filter("user_id IS NOT NULL")
        .distinct()
    )
    normalized_phones = materialize(
        phones.select(
            "user_id", extract_digits("user_phone").alias("number")
        ).distinct()
    )
    valid_phones = normalized_phones.filter("number != ''")
    shared_phones = (
        valid_phones.groupBy("number")
        .agg(F.min("user_id").alias("first_user"), count("*").alias("accounts"))
        .filter(col("accounts").between(2, MAX_ACCOUNTS_PER_PHONE))
    )
    # Linking each account to the phone's lowest user id yields the same components as linking all pairs.
    edges = salted_join(
        valid_phones, shared_phones, "number", "inner", spread_by="user_id"
    ).select("user_id", "first_user")
    components = find_connected_components(edges).withColumnRenamed("node", "user_id")
    return (
        normalized_phones.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(group_id, user_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def find_substitute_groups(order_items: DataFrame) -> DataFrame:
    """Return the connected component and neighbour count of each product involved in a substitution."""
    edges = order_items.select("item_id", "item_replaced_id")
    endpoints = to_undirected_edges(edges).selectExpr(
        "explode(array(low, high)) AS node"
    )
    degrees = endpoints.groupBy("node").agg(count("*").alias("neighbours"))
    return (
        find_connected_components(edges)
        .join(degrees, "node")
        .withColumnRenamed("node", "item_id")
    )
