"""Named reporting jobs over a dataset's tables. Each takes the dataset's folder (see ``Dataset``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.analytics import deliveries, sales
from orderloom.sources.dataset import Dataset
from orderloom.workspace import write_result


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's totals from its line items, cancelled quantities, and line and order discounts."""
    read = Dataset(spark, data_dir).read
    return sales.compute_order_values(read("orders"), read("order_items"))


def store_daily_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the daily summary per store: orders, payments, cancellations, customers and turnover."""
    read = Dataset(spark, data_dir).read
    return write_result(
        sales.aggregate_daily_store_sales(read("orders"), read("order_items")),
        "store-days",
        target,
    )


def category_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly units, turnover and orders per category, using the current category names."""
    read = Dataset(spark, data_dir).read
    return sales.aggregate_monthly_category_sales(
        read("orders"), read("order_items"), read("items"), read("categories")
    )


def top_items_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products for each store."""
    read = Dataset(spark, data_dir).read
    return sales.rank_best_sellers(read("orders"), read("order_items"), read("items"))


def item_replacement_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count replacements per product and substitute, and flag pairs that share a category."""
    read = Dataset(spark, data_dir).read
    return sales.rank_replacements(read("order_items"), read("items"))


def order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its outcome and time to delivery."""
    read = Dataset(spark, data_dir).read
    return deliveries.outcomes(read("orders"), read("deliveries"))


def delivery_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the driver handovers for orders with multiple deliveries."""
    return deliveries.compute_handovers(Dataset(spark, data_dir).read("deliveries"))


def driver_busy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each courier's busy time, counting overlapping delivery intervals once."""
    return deliveries.compute_courier_utilization(
        Dataset(spark, data_dir).read("deliveries")
    )


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 delivery duration for each store."""
    read = Dataset(spark, data_dir).read
    return deliveries.compute_duration_quantiles(read("orders"), read("deliveries"))
