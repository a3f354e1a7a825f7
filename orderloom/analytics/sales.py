"""Sales aggregations by order, store, category and product.

Line items are aggregated before the join to orders, so skewed orders and stores are reduced map-side.
Monetary amounts use exact decimal arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, expr, row_number

from orderloom.functions.numbers import apply_percent_discount
from orderloom.functions.rows import all_not_null
from orderloom.operators.joins import salted_join
from orderloom.operators.running import with_row_numbers
from orderloom.workspace import with_size_statistics

NET_UNITS_EXPR = "(bigint(item_quantity) - coalesce(item_canceled_quantity, 0))"
NOT_CANCELLED = "order_cancellation_reason IS NULL"


def compute_order_values(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Compute each order's gross amount and its amount net of cancelled quantities and line and order discounts."""
    order_totals = order_items.groupBy("order_id").agg(
        expr("count(*) AS line_count"),
        expr("sum(item_price * item_quantity) AS gross"),
        expr(
            f"sum(item_price * {NET_UNITS_EXPR} * (100 - coalesce(item_discount, 0))) AS hundredths"
        ),
    )
    net_amount = apply_percent_discount(
        expr("coalesce(hundredths, 0)"), expr("coalesce(order_discount, 0)")
    )
    return orders.join(order_totals, "order_id", "left").select(
        "order_id",
        expr("coalesce(line_count, 0) AS line_count"),
        expr("coalesce(gross, 0) AS gross_amount"),
        net_amount.alias("net_amount"),
    )


def aggregate_daily_store_sales(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Aggregate orders, payments, cancellations, customers and pre-discount turnover per store and day."""
    order_amounts = order_items.groupBy("order_id").agg(
        expr(f"sum(item_price * {NET_UNITS_EXPR}) AS amount")
    )
    return (
        orders.join(order_amounts, "order_id", "left")
        .groupBy("store_id", expr("CAST(created_at AS date) AS order_date"))
        .agg(
            expr("count(*) AS order_count"),
            expr("count(paid_at) AS paid_orders"),
            expr("count(order_cancellation_reason) AS cancelled_orders"),
            expr("count(DISTINCT user_id) AS customers"),
            expr(f"coalesce(sum(IF({NOT_CANCELLED}, amount, NULL)), 0) AS turnover"),
        )
    )


def aggregate_monthly_category_sales(
    orders: DataFrame, order_items: DataFrame, items: DataFrame, categories: DataFrame
) -> DataFrame:
    """Aggregate units, turnover and orders per month and category name, excluding cancelled orders."""
    valid_lines = order_items.filter(
        all_not_null(["order_id", "item_price", "item_quantity"])
    )
    item_lookup = salted_join(
        items, categories, "category_id", spread_by="item_id"
    ).select("item_id", "category_name")
    order_category_totals = (
        salted_join(
            valid_lines,
            with_size_statistics(item_lookup),
            "item_id",
            spread_by="order_item_id",
        )
        .groupBy("order_id", "category_name")
        .agg(
            expr(f"sum({NET_UNITS_EXPR}) AS units"),
            expr(f"sum(item_price * {NET_UNITS_EXPR}) AS turnover"),
        )
    )
    order_months = orders.filter(NOT_CANCELLED).selectExpr(
        "order_id", "trunc(date(created_at), 'month') AS month_start"
    )
    return (
        order_category_totals.join(order_months, "order_id")
        .groupBy("month_start", "category_name")
        .agg(
            expr("sum(units) AS units"),
            expr("sum(turnover) AS turnover"),
            expr("count(*) AS order_count"),
        )
    )


def rank_best_sellers(
    orders: DataFrame, order_items: DataFrame, items: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each store's ``top_n`` products by units sold, excluding cancelled orders."""
    order_stores = orders.filter(f"store_id IS NOT NULL AND {NOT_CANCELLED}").select(
        "order_id", "store_id"
    )
    valid_lines = order_items.filter(all_not_null(["item_id", "item_quantity"]))
    rank_window = Window.partitionBy("store_id").orderBy(desc("units"), "item_id")
    # Spark also applies the rank limit before the window shuffle, so each task sends at most ``top_n`` rows per store.
    top_items = (
        salted_join(
            valid_lines, order_stores, "order_id", "inner", spread_by="order_item_id"
        )
        .groupBy("store_id", "item_id")
        .agg(expr(f"sum({NET_UNITS_EXPR}) AS units"))
        .filter("units > 0")
        .withColumn("item_rank", row_number().over(rank_window))
        .filter(col("item_rank") <= top_n)
    )
    item_titles = items.select("item_id", "item_title")
    with_titles = salted_join(
        top_items, item_titles, "item_id", spread_by="store_id", keys_from=valid_lines
    )
    return with_titles.select("store_id", "item_rank", "item_id", "item_title", "units")


def rank_replacements(order_items: DataFrame, items: DataFrame) -> DataFrame:
    """Count replacements per product and substitute, and rank each product's substitutes by frequency."""
    pairs = (
        order_items.filter("item_id != item_replaced_id")
        .groupBy("item_id", "item_replaced_id")
        .agg(expr("count(*) AS line_count"), expr("-count(*) AS most_first"))
    )
    ranked_pairs = with_row_numbers(
        pairs, ["item_id"], ["most_first", "item_replaced_id"], "choice_no"
    )
    categories = items.select("item_id", "category_id")
    item_stats = (
        order_items.groupBy("item_id")
        .agg(count("*").alias("item_lines"))
        .join(categories, "item_id", "left")
    )
    substitutes = categories.toDF("item_replaced_id", "substitute_category_id")
    joined = salted_join(
        ranked_pairs,
        item_stats,
        "item_id",
        spread_by="item_replaced_id",
        keys_from=pairs,
    )
    return salted_join(
        joined, substitutes, "item_replaced_id", spread_by="item_id", keys_from=pairs
    ).selectExpr(
        "item_id",
        "item_replaced_id",
        "line_count",
        "item_lines",
        "line_count / item_lines AS share",
        "category_id = substitute_category_id AS same_category",
        "int(choice_no) AS choice_no",
    )
