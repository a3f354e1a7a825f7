"""Profiling of the feed's values and of the data lost in type conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnan, isnull, length, lit

from orderloom.functions.rows import all_not_null, concat_matching_names
from orderloom.operators.reduce import (
    deduplicate_within_files,
    get_last_per_key,
    union_all,
)
from orderloom.operators.sizing import small_tasks
from orderloom.plans.mapping import LINE_INTEGER_RULES
from orderloom.schema import FEED_COLUMNS, POSITION_COLUMNS, TABLES
from orderloom.workspace import materialize

PROFILE_TASK_BYTES = 8 * 2**20
PROFILE_TASK_ROWS = 150_000


def convert_line_numbers(feed: DataFrame) -> DataFrame:
    """Cast the five numeric line columns to table types. Invalid values become null, flagged in ``bad_columns``."""
    target_types = TABLES["order_items"].columns
    cast_columns = [
        rule.value().cast(target_types[rule.column]).alias(rule.column)
        for rule in LINE_INTEGER_RULES
    ]
    invalid_flags = {
        rule.column: rule.is_bad()
        for rule in sorted(LINE_INTEGER_RULES, key=lambda rule: rule.column)
    }
    return feed.select(
        *POSITION_COLUMNS,
        *cast_columns,
        concat_matching_names(invalid_flags).alias("bad_columns"),
    )


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate rows within each file, keeping the first occurrence and the occurrence count in ``copies``."""
    return deduplicate_within_files(feed, list(FEED_COLUMNS)).select(
        *POSITION_COLUMNS, *FEED_COLUMNS, "copies"
    )


def count_address_usage(feed: DataFrame) -> DataFrame:
    """Count the rows that use each distinct address, including null, as a delivery address and as a store address."""
    addresses = feed.selectExpr(
        "file_name",
        "stack(2, address_text, false, store_address, true) AS (address, of_store)",
    )
    # min() on a string column forces a sort aggregate, so reduce the row count with a hash aggregate first.
    counts_per_file = addresses.groupBy("address", "file_name", "of_store").count()
    return counts_per_file.groupBy("address").agg(
        expr("sum(IF(of_store, 0, count)) AS delivery_rows"),
        expr("sum(IF(of_store, count, 0)) AS store_rows"),
        F.min("file_name").alias("first_file"),
    )


def profile_columns(raw_feed: DataFrame) -> DataFrame:
    """Profile nulls, NaNs, distinct values and string lengths per file and column. ``raw_feed`` must retain its NaNs.

    Counting values takes many times their stored size in memory, so the profile is computed eagerly, in small tasks.
    """
    value_counts = union_all(
        _count_values(raw_feed, name, data_type)
        for name, data_type in FEED_COLUMNS.items()
    )
    profile = value_counts.groupBy("file_name", "column_name").agg(
        expr("sum(count) AS row_count"),
        expr("sum(IF(is_null, count, 0)) AS null_count"),
        expr("sum(IF(is_nan, count, 0)) AS nan_count"),
        expr("count_if(NOT is_null AND NOT is_nan) AS distinct_count"),
        expr("sum(IF(length = 0, count, 0)) AS empty_count"),
        expr("max(length) AS max_length"),
    )
    with small_tasks(raw_feed, PROFILE_TASK_BYTES, PROFILE_TASK_ROWS):
        return materialize(profile)


def compute_truncation_losses(feed: DataFrame) -> DataFrame:
    """Compute, per store, the lines affected and the amount lost by truncating quantities and prices to integers."""
    key_columns = ["order_id", "item_id"]
    valid_lines = (
        feed.filter(all_not_null(key_columns))
        .selectExpr(
            *key_columns,
            *POSITION_COLUMNS,
            "store_id",
            "item_quantity AS quantity",
            "item_price AS price",
        )
        .filter(
            f"quantity >= 0 AND quantity < {2**31} AND price >= 0 AND price < {2**31}"
        )
    )
    return (
        get_last_per_key(valid_lines, key_columns)
        .groupBy("store_id")
        .agg(
            expr("count(*) AS line_count"),
            expr(
                "count_if(quantity != floor(quantity) OR price != floor(price)) AS cut_lines"
            ),
            expr("count_if(quantity > 0 AND quantity < 1) AS zeroed_lines"),
            expr("sum(quantity * price) AS raw_amount"),
            expr("sum(double(floor(quantity)) * floor(price)) AS kept_amount"),
        )
    )


def _count_values(feed: DataFrame, column: str, data_type: str) -> DataFrame:
    """Count the occurrences of each value of a column per file. A task reads and holds only this column's values."""
    return (
        feed.groupBy("file_name", col(column).alias("value"))
        .count()
        .select(
            "file_name",
            lit(column).alias("column_name"),
            "count",
            isnull("value").alias("is_null"),
            (isnan("value") if data_type == "double" else lit(False)).alias("is_nan"),
            (length("value") if data_type == "string" else lit(None).cast("int")).alias(
                "length"
            ),
        )
    )
