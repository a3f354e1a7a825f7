"""Checks for feed keys that would violate a database constraint or load with unexpected results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from orderloom.functions.rows import all_not_null
from orderloom.operators.joins import salted_join
from orderloom.operators.reduce import union_all
from orderloom.plans.mapping import (
    ENTITY_MAPPINGS,
    LOOKUP_MAPPINGS,
    TABLE_MAPPINGS,
    TableMapping,
)
from orderloom.plans.screening import (
    get_candidates_per_file,
    get_distinct_rows_per_file,
)
from orderloom.workspace import materialize


def find_primary_key_violations(feed: DataFrame) -> DataFrame:
    """Find the ids that a plain insert would reject because they are null or have multiple distinct rows."""

    def count_rows_per_version(mapping: TableMapping) -> DataFrame:
        versions = feed.groupBy(*mapping.columns).count()
        return _label_with_table_and_key(versions, mapping, "count")

    grouped_by_key = union_all(map(count_rows_per_version, ENTITY_MAPPINGS)).groupBy(
        "table_name", "key_id"
    )
    return grouped_by_key.agg(
        expr("IF(key_id IS NULL, 'null_key', 'repeated_key') AS violation"),
        expr("count(*) AS versions"),
        expr("sum(count) AS feed_rows"),
    ).filter("key_id IS NULL OR versions > 1")


def find_unique_key_collisions(
    feed: DataFrame, read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Find the order line and delivery keys that appending the feed would duplicate. Keys with nulls never collide."""

    def union_feed_and_stored_keys(mapping: TableMapping) -> DataFrame:
        versions = (
            feed.select(*mapping.columns).distinct().withColumnsRenamed(mapping.renamed)
        )
        all_keys = versions.selectExpr(
            *mapping.table_key, "true AS in_feed"
        ).unionByName(
            read_table(mapping.name).selectExpr(*mapping.table_key, "false AS in_feed")
        )
        order_id_column, other_id_column, *start_columns = mapping.table_key
        return all_keys.filter(all_not_null(mapping.table_key)).selectExpr(
            f"'{mapping.name}' AS table_name",
            order_id_column,
            f"{other_id_column} AS other_id",
            *(start_columns or ["CAST(NULL AS timestamp_ntz) AS started_at"]),
            "in_feed",
        )

    return (
        union_all(
            union_feed_and_stored_keys(TABLE_MAPPINGS[name])
            for name in ("order_items", "deliveries")
        )
        .groupBy("table_name", "order_id", "other_id", "started_at")
        .agg(
            expr("count_if(in_feed) AS feed_versions"),
            expr("count_if(NOT in_feed) AS stored_rows"),
        )
        .filter("feed_versions + stored_rows > 1")
    )


def find_conflicts_in_files(feed: DataFrame) -> DataFrame:
    """Find the stores, products and orders with multiple versions in one file, and the first conflicting row."""
    key_columns = ["table_name", "file_name", "key_id"]
    extra_columns = ["file_name", "row_no", "copies"]
    versions = materialize(
        union_all(
            _label_with_table_and_key(
                get_distinct_rows_per_file(feed, mapping), mapping, *extra_columns
            )
            for mapping in LOOKUP_MAPPINGS
        )
    )
    conflicts = (
        versions.groupBy(*key_columns)
        .agg(
            expr("count(*) AS versions"),
            expr("sum(copies) AS feed_rows"),
            expr("min(row_no) AS first_row"),
        )
        .filter("versions > 1")
    )
    return (
        salted_join(versions, conflicts, key_columns, "inner", spread_by="row_no")
        .filter("row_no > first_row")
        .groupBy(*key_columns, "versions", "feed_rows")
        .agg(F.min("row_no").alias("clash_row_no"))
    )


def find_lookup_misses(
    feed: DataFrame, read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Find the keys whose address or category is null or not yet in its dictionary table, with their row counts."""

    def find_table_misses(mapping: TableMapping) -> DataFrame:
        lookup_column = mapping.lookup.text
        known_values = (
            read_table(mapping.lookup.dictionary)
            .toDF("entry_id", lookup_column)
            .select(lookup_column)
            .distinct()
        )
        lookup_counts = feed.groupBy(*mapping.key, lookup_column).agg(
            count("*").alias("feed_rows")
        )
        unmatched = salted_join(
            lookup_counts,
            known_values,
            lookup_column,
            "left_anti",
            spread_by=mapping.key,
            keys_from=feed,
        )
        reason_expr = (
            f"IF({lookup_column} IS NULL, 'null_text', 'unknown_text') AS reason"
        )
        return _label_with_table_and_key(
            unmatched,
            mapping,
            f"{lookup_column} AS lookup_text",
            reason_expr,
            "feed_rows",
        )

    return union_all(map(find_table_misses, LOOKUP_MAPPINGS))


def find_order_sensitive_keys(feed: DataFrame) -> DataFrame:
    """Find the keys whose values differ between files, so that the result depends on the load order."""

    def count_files_per_version(mapping: TableMapping) -> DataFrame:
        grouped_candidates = get_candidates_per_file(feed, mapping).groupBy(
            *mapping.columns
        )
        file_counts = grouped_candidates.agg(
            count("*").alias("files"), F.max("file_name").alias("last_file")
        )
        return _label_with_table_and_key(file_counts, mapping, "files", "last_file")

    return (
        union_all(map(count_files_per_version, ENTITY_MAPPINGS))
        .groupBy("key_id", "table_name")
        .agg(
            expr("sum(files) AS file_count"),
            expr("count(*) AS outcomes"),
            expr("max(last_file) AS last_file"),
        )
        .filter("outcomes > 1")
        .select("table_name", "key_id", "file_count", "outcomes", "last_file")
    )


def find_withdrawn_lines(feed: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Find the lines that are missing from an order's latest file but that an upsert would still retain."""
    key_columns = ["order_id", "item_id"]
    feed_lines = feed.filter(all_not_null(key_columns)).select(
        *key_columns, "file_name"
    )
    all_lines = feed_lines.unionByName(
        stored_lines.filter(all_not_null(key_columns)).select(*key_columns),
        allowMissingColumns=True,
    )
    line_summary = all_lines.groupBy(*key_columns).agg(
        F.max("file_name").alias("last_seen_file"),
        expr("bool_or(file_name IS NULL) AS is_stored"),
    )
    latest_files = feed_lines.groupBy("order_id").agg(
        F.max("file_name").alias("latest_file")
    )
    return (
        salted_join(
            line_summary,
            latest_files,
            "order_id",
            "inner",
            spread_by="item_id",
            keys_from=all_lines,
        )
        .filter("NOT last_seen_file <=> latest_file")
        .select(*key_columns, "latest_file", "last_seen_file", "is_stored")
    )


def _label_with_table_and_key(
    df: DataFrame, mapping: TableMapping, *columns: str
) -> DataFrame:
    return df.selectExpr(
        f"'{mapping.name}' AS table_name", f"{mapping.key[0]} AS key_id", *columns
    )
