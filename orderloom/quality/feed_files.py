"""Checks that compare each export file with earlier files, ordered by ``file_name``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from orderloom.functions.rows import hash_columns
from orderloom.operators.joins import salted_join
from orderloom.operators.reduce import get_first_per_key
from orderloom.operators.running import RunningAggregate, with_running_aggregates
from orderloom.schema import FEED_COLUMNS
from orderloom.workspace import materialize

LATE_AFTER = "INTERVAL 24 HOURS"


def compute_file_totals(feed: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Count each file's rows and its new, known and late-arriving orders.

    An order is late if it was created more than a day before the newest order of the earlier files.
    """
    file_orders = materialize(
        feed.groupBy("file_name", "order_id").agg(
            count("*").alias("rows"),
            F.min("created_at").alias("oldest"),
            F.max("created_at").alias("newest"),
        )
    )
    file_stats = file_orders.groupBy("file_name").agg(
        expr("sum(rows) AS row_count"),
        expr("sum(IF(order_id IS NULL, rows, 0)) AS null_order_rows"),
        expr("count(order_id) AS order_count"),
        expr("max(newest) AS newest_created_at"),
    )
    file_stats = materialize(
        with_running_aggregates(
            file_stats,
            [],
            ["file_name"],
            reached=RunningAggregate.max(col("newest_created_at")),
        )
    )

    file_orders = file_orders.filter("order_id IS NOT NULL")
    late_orders = (
        salted_join(
            file_orders,
            file_stats.select("file_name", "reached"),
            "file_name",
            "inner",
            spread_by="order_id",
        )
        .filter(f"reached - oldest > {LATE_AFTER}")
        .selectExpr("file_name", "true AS is_late")
    )
    new_orders = (
        get_first_per_key(
            file_orders.select("order_id", "file_name"), ["order_id"], ["file_name"]
        )
        .join(stored_orders, "order_id", "left_anti")
        .selectExpr("file_name", "false AS is_late")
    )
    order_counts = (
        late_orders.unionByName(new_orders)
        .groupBy("file_name")
        .agg(
            expr("count_if(NOT is_late) AS new_orders"),
            expr("count_if(is_late) AS late_orders"),
        )
    )
    return (
        file_stats.join(order_counts, "file_name", "left")
        .fillna(0, ["new_orders", "late_orders"])
        .selectExpr(
            "file_name",
            "row_count",
            "null_order_rows",
            "order_count",
            "new_orders",
            "order_count - new_orders AS known_orders",
            "newest_created_at",
            "late_orders",
        )
    )


def count_cross_file_duplicates(feed: DataFrame) -> DataFrame:
    """Count each file's rows that also occur in an earlier file, and identify the first file it fully duplicates.

    Rows are compared by a 128-bit hash, and files by the sums of their row hashes, which are independent
    of row order. This avoids collecting a file into one partition or comparing files pairwise.
    """
    hashed_feed = feed.select(
        "file_name",
        hash_columns(FEED_COLUMNS, 1).alias("high"),
        hash_columns(FEED_COLUMNS, 2).alias("low"),
    )
    row_hashes = materialize(hashed_feed)
    first_seen = get_first_per_key(
        row_hashes.groupBy("high", "low", "file_name").count(),
        ["high", "low"],
        ["file_name"],
    )
    new_row_counts = first_seen.groupBy("file_name").agg(
        F.sum("count").alias("fresh_rows")
    )

    checksum_expr = "struct(count(*) AS rows, sum(CAST(high AS decimal(38,0))), sum(CAST(low AS decimal(38,0))))"
    file_checksums = materialize(
        row_hashes.groupBy("file_name").agg(expr(f"{checksum_expr} AS content"))
    )
    original_files = file_checksums.groupBy("content").agg(
        F.min("file_name").alias("original")
    )
    return (
        salted_join(file_checksums, original_files, "content", spread_by="file_name")
        .join(new_row_counts, "file_name", "left")
        .selectExpr(
            "file_name",
            "content.rows AS row_count",
            "content.rows - coalesce(fresh_rows, 0) AS seen_rows",
            "nullif(original, file_name) AS copy_of",
        )
    )
