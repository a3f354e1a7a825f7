"""Reports on published tables: dictionary lookups, changes between versions and control totals."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from orderloom.functions.rows import hash_columns
from orderloom.operators.joins import salted_join, split_by_ids
from orderloom.operators.reduce import union_all
from orderloom.operators.sizing import is_broadcastable
from orderloom.plans.file_runs import LOADED_FILES, SET_ASIDE_FILES
from orderloom.plans.loading import build_id_lookup
from orderloom.plans.replication import QUARANTINE
from orderloom.schema import LINEAGE_COLUMNS, POSITION_COLUMNS, TABLES
from orderloom.sources.database import Database
from orderloom.sources.warehouse import Snapshot
from orderloom.threads import parallel_map
from orderloom.workspace import create_empty_df, materialize, with_size_statistics

CHECKSUM_BUCKETS = 2**12
# These tables grow with every order, so it pays to prune unchanged rows before comparing versions.
ORDER_TABLES = ("orders", "order_items", "deliveries")


def with_dictionary_text(
    df: DataFrame, join_key: str, dictionary_df: DataFrame, text_column: str
) -> DataFrame:
    """Add the dictionary text for ``join_key`` as ``text_column``. The first column of ``df`` must be its row id."""
    joined_df = salted_join(
        df, dictionary_df.toDF(join_key, text_column), join_key, spread_by=df.columns[0]
    )
    return joined_df.select(*df.columns, text_column)


def resolve_dictionary_ids(
    snapshot: Snapshot, name: str, subset_df: DataFrame | None = None
) -> DataFrame:
    """Return a table, or the given subset of its rows, with each dictionary id column followed by its text."""
    df = snapshot.read(name) if subset_df is None else subset_df
    for column, parent in _get_dictionary_references(name).items():
        text_column = TABLES[parent].natural_key[0]
        insert_at = df.columns.index(column) + 1
        columns = [*df.columns[:insert_at], text_column, *df.columns[insert_at:]]
        dictionary_df = snapshot.read(parent).toDF(column, text_column)
        if subset_df is not None and not is_broadcastable(dictionary_df):
            dictionary_df, _ = split_by_ids(dictionary_df, subset_df.select(column))
        df = with_dictionary_text(df, column, dictionary_df, text_column).select(
            *columns
        )
    return df


def with_stored_ids(before: Snapshot, after: Snapshot, name: str) -> DataFrame:
    """Return a table with ``stored_id`` next to its surrogate key: the same id, or null if the row is new."""
    table = TABLES[name]
    df = build_id_lookup(after.read(name)) if table.is_dictionary else after.read(name)
    # New ids are always greater than the last id of the earlier version.
    stored_id = expr(
        f"IF({table.id_column} <= {before.last_id(name)}L, {table.id_column}, NULL) AS stored_id"
    )
    if table.is_dictionary:
        return df.select(*table.value_columns, table.id_column, stored_id)
    return df.select(table.id_column, stored_id, *table.value_columns)


def count_table_rows(**versions: Snapshot | Database) -> DataFrame:
    """Return one row per table, with a row count column for each version, named after its keyword argument."""
    tagged_dfs = [
        _table_names(next(iter(versions.values())).spark).selectExpr(
            "table_name", "'' AS version"
        )
    ]
    for label, version in versions.items():
        tagged_dfs += [
            version.read(name).selectExpr(
                f"'{name}' AS table_name", f"'{label}' AS version"
            )
            for name in TABLES
        ]
    count_exprs = [
        expr(f"count_if(version = '{label}') AS {label}") for label in versions
    ]
    return union_all(tagged_dfs).groupBy("table_name").agg(*count_exprs)


def map_by_table_name(values: Mapping[str, str | int]) -> Column:
    """Return a column that looks up each row's ``table_name`` in ``values``."""
    return map_from_arrays(lit(list(values)), lit(list(values.values())))[
        col("table_name")
    ]


def summarize_table_changes(
    before: Snapshot, after: Snapshot, tables: Collection[str] = TABLES
) -> DataFrame:
    """Return ``rows_before``, ``rows_inserted``, ``rows_updated`` and ``rows_after`` for each table.

    A row counts as updated if it was deleted or any of its values changed. Comparisons are null-safe, and
    dictionary references are compared by text. Only ids and row hashes are shuffled, for all tables at once.
    Large tables are first pruned to the rows that may have changed.
    """
    table_names_df = _table_names(before.spark, tables)
    hash_dfs = [
        table_names_df.selectExpr(
            "table_name", "NULL AS id", "NULL AS digest", "0L AS old", "0L AS new"
        )
    ]
    hash_dfs += parallel_map(
        before.spark, lambda name: _compute_row_digests(before, after, name), tables
    )
    changes_df = (
        union_all(hash_dfs)
        .groupBy("table_name", "id", expr("digest IS NULL AND old > 0 AS is_settled"))
        .agg(
            expr("sum(old) AS old"),
            expr("sum(new) AS new"),
            expr("bit_xor(digest) != 0 AS differs"),
        )
    )
    return changes_df.groupBy("table_name").agg(
        expr("sum(old) AS rows_before"),
        expr("sum(IF(old = 0, new, 0)) AS rows_inserted"),
        expr("count_if(old > 0 AND differs) AS rows_updated"),
        expr("sum(new) AS rows_after"),
    )


def denormalize_orders(snapshot: Snapshot) -> DataFrame:
    """Return each order's address, customer phone, store address, and line, delivery, category and driver counts."""
    orders_df, lines_df, addresses_df = map(
        snapshot.read, ("orders", "order_items", "addresses")
    )
    stores_df = with_size_statistics(
        with_dictionary_text(
            snapshot.read("stores"), "store_address_id", addresses_df, "store_address"
        )
    )
    item_categories_df = snapshot.read("items").select("item_id", "category_id")
    line_counts_df = (
        salted_join(lines_df, item_categories_df, "item_id", spread_by="order_item_id")
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            count_distinct("category_id").alias("category_count"),
        )
    )
    delivery_counts_df = (
        snapshot.read("deliveries")
        .groupBy("order_id")
        .agg(
            count("*").alias("delivery_count"),
            count_distinct("driver_id").alias("driver_count"),
        )
    )
    df = with_dictionary_text(orders_df, "address_id", addresses_df, "address")
    df = salted_join(
        df, snapshot.read("users"), "user_id", spread_by="order_id", keys_from=orders_df
    )
    df = salted_join(
        df, stores_df, "store_id", spread_by="order_id", keys_from=orders_df
    )
    count_columns = ["line_count", "delivery_count", "category_count", "driver_count"]
    return (
        df.join(line_counts_df, "order_id", "left")
        .join(delivery_counts_df, "order_id", "left")
        .select("order_id", "address", "user_phone", "store_address", *count_columns)
        .fillna(0, count_columns)
    )


def compute_store_control_totals(snapshot: Snapshot) -> DataFrame:
    """Aggregate orders, lines and deliveries per store, for reconciliation with the source system."""
    line_totals_df = (
        snapshot.read("order_items")
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            F.sum("item_quantity").alias("quantity_sum"),
            F.sum("item_price").alias("price_sum"),
        )
    )
    delivery_counts_df = (
        snapshot.read("deliveries")
        .groupBy("order_id")
        .agg(
            count("*").alias("delivery_count"),
            count("finished_at").alias("finished_count"),
        )
    )
    sum_columns = [
        "line_count",
        "delivery_count",
        "finished_count",
        "quantity_sum",
        "price_sum",
    ]
    orders_df = snapshot.read("orders")
    totals_df = (
        orders_df.selectExpr("order_id", "store_id", "paid_at IS NOT NULL AS is_paid")
        .join(line_totals_df, "order_id", "left")
        .join(delivery_counts_df, "order_id", "left")
        .groupBy("store_id")
        .agg(
            count("*").alias("order_count"),
            count_if("is_paid").alias("paid_orders"),
            *[expr(f"coalesce(sum({name}), 0) AS {name}") for name in sum_columns],
        )
    )
    # Count distinct addresses separately to avoid shuffling the sums once per store and address.
    addresses_df = resolve_dictionary_ids(snapshot, "orders").selectExpr(
        "store_id AS store", "address"
    )
    address_counts_df = addresses_df.groupBy("store").agg(
        count_distinct("address").alias("address_count")
    )
    return totals_df.join(address_counts_df, expr("store_id <=> store")).select(
        "store_id", "order_count", "paid_orders", "address_count", *sum_columns
    )


def reconcile_exports(snapshot: Snapshot) -> DataFrame:
    """Report the load outcome of each export file seen by folder runs.

    ``status`` is 'loaded' or the reason the file was skipped. Of its ``row_count`` rows, ``rejected_rows`` are quarantined.
    The file supplied the current version of ``orders_won`` orders, and of order lines totaling ``quantity_won`` units.
    """
    sum_columns = ["rejected_rows", "orders_won", "quantity_won"]
    orders_df, lines_df = (
        snapshot.read(name, lineage=True) for name in ("orders", "order_items")
    )
    metric_dfs = [
        orders_df.selectExpr("source_file AS file_name", "1L AS orders_won"),
        # Deduplicate, since one feed row may have updated several stored lines.
        lines_df.select(*LINEAGE_COLUMNS, "item_quantity")
        .distinct()
        .toDF("file_name", "row_no", "quantity_won"),
    ]
    metric_extractors = {
        LOADED_FILES: lambda df: df.withColumn("status", lit("loaded")),
        SET_ASIDE_FILES: lambda df: df.select("file_name", "status"),
        QUARANTINE: lambda df: df.select(*POSITION_COLUMNS)
        .distinct()
        .withColumn("rejected_rows", lit(1)),
    }
    metric_dfs += [
        extract(snapshot.read(name))
        for name, extract in metric_extractors.items()
        if snapshot.has(name)
    ]
    combined_df = create_empty_df(
        snapshot.spark, "status string, row_count bigint, rejected_rows bigint"
    )
    for df in metric_dfs:
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    summary_df = combined_df.groupBy("file_name").agg(
        expr("max_by(status, (status = 'loaded', status)) AS status"),
        expr("coalesce(max(row_count), 0) AS row_count"),
        *[expr(f"coalesce(sum({name}), 0) AS {name}") for name in sum_columns],
    )
    return summary_df.filter("status IS NOT NULL")


def _compute_row_digests(before: Snapshot, after: Snapshot, name: str) -> DataFrame:
    """Return the ``id`` and ``digest`` of each row to compare. Rows known to be new or unchanged are only counted."""
    table, result_dfs = TABLES[name], []
    df = union_all(
        version.read(name, lineage=True).selectExpr(
            "*", f"{1 - is_new}L AS old", f"{is_new}L AS new"
        )
        for is_new, version in enumerate((before, after))
    )
    if table.natural_key:
        is_existing_id = expr(f"({table.id_column} <= {before.last_id(name)}L) IS TRUE")
        result_dfs.append(
            df.filter(~is_existing_id).selectExpr(
                "NULL AS id", "NULL AS digest", "old", "new"
            )
        )
        df = df.filter(is_existing_id)
    if name in ORDER_TABLES and not is_broadcastable(before.read(name)):
        df, pruned_counts_df = _prune_unchanged_buckets(df, before, after, name)
        result_dfs.append(
            pruned_counts_df.selectExpr("NULL AS id", "NULL AS digest", "old", "new")
        )
    for is_new, version in enumerate((before, after)):
        resolved_df = resolve_dictionary_ids(
            version, name, df.filter(f"new = {is_new}").select(*table.columns)
        )
        compared_columns = [
            column
            for column in resolved_df.columns[1:]
            if column not in _get_dictionary_references(name)
        ]
        hashes_df = resolved_df.select(
            col(table.id_column).alias("id"),
            hash_columns(compared_columns).alias("digest"),
        )
        result_dfs.append(
            hashes_df.selectExpr("*", f"{1 - is_new}L AS old", f"{is_new}L AS new")
        )
    return union_all(result_dfs).withColumn("table_name", lit(name))


def _prune_unchanged_buckets(
    df: DataFrame, before: Snapshot, after: Snapshot, name: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of both versions that may differ, and the ``old`` and ``new`` counts of the pruned rows.

    Rows are bucketed by id and aggregated, which needs very little shuffling. Buckets with the same checksum in
    both versions are pruned. Likely changed ids are split off first so they don't cause a mismatch in every bucket:
    those written by an export that appears in only one version, and those whose dictionary entry has changed.
    """
    id_column = TABLES[name].id_column
    count_only_dfs = []
    if not TABLES[name].natural_key:
        df, inserted_df = split_by_ids(df, before.read(name).select(id_column))
        count_only_dfs.append(inserted_df)
    exports_df = df.groupBy("source_file").agg(expr("min(new) = max(new) AS one_sided"))
    changed_key_dfs = [exports_df.filter("one_sided").select("source_file")]
    for column, parent in _get_dictionary_references(name).items():
        dictionary_df = (
            before.read(parent).union(after.read(parent)).toDF(column, "text")
        )
        text_diffs_df = dictionary_df.groupBy(column).agg(
            bit_xor(hash_columns(["text"])).alias("difference")
        )
        changed_key_dfs.append(text_diffs_df.filter("difference != 0").select(column))
    likely_changed_ids_df = union_all(
        salted_join(
            df, materialize(keys_df), keys_df.columns, "left_semi", spread_by=id_column
        ).select(id_column)
        for keys_df in changed_key_dfs
    )
    likely_changed_df, remaining_df = split_by_ids(
        df, materialize(likely_changed_ids_df)
    )

    remaining_df = remaining_df.withColumn(
        "bucket", pmod(xxhash64(id_column), CHECKSUM_BUCKETS)
    )
    agg_exprs = (
        expr("sum(old) AS old"),
        expr("sum(new) AS new"),
        bit_xor(hash_columns(TABLES[name].columns)).alias("sum"),
    )
    buckets_df = materialize(remaining_df.groupBy("bucket").agg(*agg_exprs))
    is_unchanged = expr("old = new AND sum = 0")
    mismatched_df = remaining_df.join(
        broadcast(buckets_df.filter(~is_unchanged).select("bucket")),
        "bucket",
        "left_semi",
    )
    pruned_counts_df = union_all(
        part.select("old", "new")
        for part in (*count_only_dfs, buckets_df.filter(is_unchanged))
    )
    candidates_df = likely_changed_df.unionByName(mismatched_df.drop("bucket")).drop(
        *LINEAGE_COLUMNS
    )
    return (
        materialize(candidates_df)
        if _get_dictionary_references(name)
        else candidates_df
    ), pruned_counts_df


def _get_dictionary_references(name: str) -> dict[str, str]:
    return {
        column: parent
        for column, parent in TABLES[name].references.items()
        if TABLES[parent].is_dictionary
    }


def _table_names(spark: SparkSession, tables: Collection[str] = TABLES) -> DataFrame:
    """Return one row per table name, so that empty tables still appear in reports."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(tables))).alias("table_name")
    )
