"""Named data quality jobs for a dataset's feed or tables. Each takes the dataset directory (see ``Dataset``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.quality import estimates, feed_files, feed_keys, feed_values, tables
from orderloom.sources.dataset import Dataset
from orderloom.workspace import write_result


def clean_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each row's numeric order line columns to integers and list the columns with invalid values."""
    return feed_values.convert_line_numbers(Dataset(spark, data_dir).feed)


def distinct_feed_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the feed within each file, write the result and list the retained rows."""
    deduplicated = write_result(
        feed_values.deduplicate_feed(Dataset(spark, data_dir).feed),
        "distinct-feed",
        target,
    )
    return deduplicated.select(
        "file_name", "row_no", "order_id", "item_id", "driver_id", "copies"
    )


def address_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct union of delivery and store addresses, with usage counts."""
    return feed_values.count_address_usage(Dataset(spark, data_dir).feed)


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of each file to detect a source that starts sending nulls, NaNs or oversized strings."""
    return feed_values.profile_columns(Dataset(spark, data_dir).raw_feed)


def truncation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per store, the amounts and fractional quantities (goods sold by weight) lost to integer truncation."""
    return feed_values.compute_truncation_losses(Dataset(spark, data_dir).feed)


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feed ids that are null or have multiple distinct rows."""
    return feed_keys.find_primary_key_violations(Dataset(spark, data_dir).feed)


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the order line and delivery keys that would collide if the feed were appended."""
    dataset = Dataset(spark, data_dir)
    return feed_keys.find_unique_key_collisions(dataset.feed, dataset.read)


def staged_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stores, products and orders with conflicting rows within one file."""
    return feed_keys.find_conflicts_in_files(Dataset(spark, data_dir).feed)


def lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rows whose address or category has no match in the stored dictionary tables."""
    dataset = Dataset(spark, data_dir)
    return feed_keys.find_lookup_misses(dataset.feed, dataset.read)


def file_order_sensitive_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys whose loaded values depend on the file order."""
    return feed_keys.find_order_sensitive_keys(Dataset(spark, data_dir).feed)


def stale_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the order lines removed at the source that a load would retain because it never deletes rows."""
    dataset = Dataset(spark, data_dir)
    return feed_keys.find_withdrawn_lines(dataset.feed, dataset.read("order_items"))


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals per file: counts of rows and of new, known and late-arriving orders."""
    dataset = Dataset(spark, data_dir)
    return feed_files.compute_file_totals(dataset.feed, dataset.read("orders"))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fully or partially resent exports, which would overwrite newer values with stale ones."""
    return feed_files.count_cross_file_duplicates(Dataset(spark, data_dir).feed)


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct key counts for the main tables, per file and cumulatively."""
    return estimates.estimate_key_counts(Dataset(spark, data_dir).feed)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stores, products, users, drivers and addresses that occur in at least 1% of the feed's rows."""
    return estimates.find_heavy_hitters(Dataset(spark, data_dir).feed)


def stored_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all key and referential integrity constraints of the nine tables."""
    return tables.build_constraint_report(Dataset(spark, data_dir).read)


def unreferenced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the parent rows that no foreign key references, such as products that were never ordered."""
    return tables.find_unreferenced_rows(Dataset(spark, data_dir).read)


def order_time_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders and deliveries with inconsistent timestamps."""
    dataset = Dataset(spark, data_dir)
    return tables.find_timestamp_violations(
        dataset.read("orders"), dataset.read("deliveries")
    )
