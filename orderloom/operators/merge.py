"""Upserts of source rows into a target table.

A matching source row overwrites every target value, even with null. With ``only_newer``, a source row is ignored
if its feed position is earlier than the target row's, which makes the result independent of the order in which
files are loaded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct

from orderloom.operators.joins import salted_join, prefilter_by_keys
from orderloom.operators.reduce import get_last_per_key
from orderloom.operators.sizing import is_broadcastable
from orderloom.schema import LINEAGE_COLUMNS


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key_columns: Sequence[str],
    only_newer: bool = False,
) -> DataFrame:
    """Upsert ``source_df`` into ``target_df`` on the primary key ``key_columns`` and return the result.

    Source rows are deduplicated to the latest per key by lineage, in the same aggregation as the merge. If the
    source keys can be broadcast, unmatched target rows bypass that aggregation and are neither sorted nor shuffled.
    """
    if is_broadcastable(target_df) or not is_broadcastable(
        keys_df := source_df.select(*key_columns)
    ):
        return _upsert_by_aggregation(target_df, source_df, key_columns, only_newer)
    matched_df, unmatched_df = (
        target_df.join(keys_df, list(key_columns), how).select(*target_df.columns)
        for how in ("left_semi", "left_anti")
    )
    return unmatched_df.union(
        _upsert_by_aggregation(matched_df, source_df, key_columns, only_newer)
    )


def _upsert_by_aggregation(
    target_df: DataFrame,
    source_df: DataFrame,
    key_columns: Sequence[str],
    only_newer: bool,
) -> DataFrame:
    combined_df = target_df.withColumn("_arrived", lit(False)).unionByName(
        source_df.withColumn("_arrived", lit(True))
    )
    lineage_columns = [name for name in LINEAGE_COLUMNS if name in target_df.columns]
    order_by = (
        [*lineage_columns, "_arrived"] if only_newer else ["_arrived", *lineage_columns]
    )
    return get_last_per_key(combined_df, key_columns, order_by).select(
        *target_df.columns
    )


def update_matching(
    target_df: DataFrame,
    source_df: DataFrame,
    key_columns: Sequence[str],
    id_column: str,
    only_newer: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Return ``target_df`` with matched rows updated. Keys may repeat in the target, but not in the source."""
    value_columns = [name for name in source_df.columns if name not in key_columns]
    updates_df = source_df.select(
        *key_columns, struct(*value_columns).alias("incoming")
    )
    update_condition = "incoming IS NOT NULL"
    if only_newer:
        update_condition += " AND (incoming.source_file, incoming.source_row) >= (source_file, source_row)"
    select_exprs = [
        (
            f"IF(wins, incoming.{name}, {name}) AS {name}"
            if name in value_columns
            else name
        )
        for name in target_df.columns
    ]
    joined_df = salted_join(
        target_df, updates_df, key_columns, spread_by=id_column, keys_from=keys_from
    )
    return joined_df.withColumn("wins", expr(update_condition)).selectExpr(
        *select_exprs
    )


def get_unmatched_rows(
    source_df: DataFrame, target_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the source rows with no match in the target, which an upsert must insert."""
    keys_df = target_df.select(*key_columns)
    if not is_broadcastable(keys_df):
        # Deduplicate to avoid skew: all duplicates of a key would be shuffled to one task.
        keys_df = prefilter_by_keys(keys_df, source_df.select(*key_columns)).distinct()
    return source_df.join(keys_df, list(key_columns), "left_anti")
