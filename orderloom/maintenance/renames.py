"""Rename addresses and categories centrally, in their dictionary tables."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from orderloom.functions.rows import all_not_null
from orderloom.operators.graphs import resolve_chains
from orderloom.operators.joins import salted_join
from orderloom.operators.reduce import get_last_per_key
from orderloom.plans.layout import partition_by_key_range, split_files
from orderloom.plans.loading import build_id_lookup
from orderloom.schema import TABLES, get_id_columns, get_referencing_columns
from orderloom.sources.warehouse import Change, Snapshot, Warehouse
from orderloom.threads import parallel_map
from orderloom.workspace import materialize, with_size_statistics


def get_latest_requests(requests: DataFrame) -> DataFrame:
    """Return the latest ``new_name`` for each ``old_name``, ignoring requests where either is null."""
    valid_requests = requests.filter(all_not_null(["old_name", "new_name"]))
    return get_last_per_key(
        valid_requests, ["old_name"], ["requested_at", "rename_id"]
    ).select("old_name", "new_name")


def resolve_final_names(requests: DataFrame) -> DataFrame:
    """Resolve each old name to its final name and hop count. ``endless`` flags chains that reach a cycle."""
    edges = get_latest_requests(requests)
    self_loops = edges.filter("old_name = new_name").selectExpr(
        "old_name AS start", "new_name AS end", "0L AS hops"
    )
    return (
        resolve_chains(edges.filter("old_name != new_name"))
        .unionByName(self_loops)
        .selectExpr(
            "start AS old_name",
            "end AS final_name",
            "int(hops) AS hops",
            "end IS NULL AS endless",
        )
    )


def apply_renames(
    warehouse: Warehouse, dictionary: str, requests: DataFrame
) -> DataFrame:
    """Rename dictionary entries simultaneously, without following chains, so two names can be swapped.

    Entries that become duplicates are merged into the smallest id, and foreign keys to the others are remapped.
    All tables are published atomically in one version, so readers never see a reference to a removed id. Only files
    with changed rows are rewritten. Returns every original entry with its new text and its ``kept_id``.
    """
    base = warehouse.snapshot()
    id_column, text_column = TABLES[dictionary].columns
    entries = materialize(
        _rename_entries(base.read(dictionary), get_latest_requests(requests))
    )
    changed_ids = with_size_statistics(
        entries.filter(f"renamed OR {id_column} != kept_id").select(
            id_column, "kept_id"
        )
    )
    remapped_ids = changed_ids.filter(f"{id_column} != kept_id")

    def rewrite_table(table_and_column: tuple[str, str]) -> Change:
        table, column = table_and_column
        id_mapping = (changed_ids if table == dictionary else remapped_ids).toDF(
            column, "kept_id"
        )
        primary_key = TABLES[table].id_column
        split = split_files(
            base,
            table,
            lambda df: salted_join(
                df, id_mapping, column, "inner", spread_by=primary_key
            ),
        )
        if not split.touched:
            return Change(relies_on=[table])
        if table == dictionary:
            replacement_df = (
                entries.filter(f"{column} = kept_id")
                .select(column, text_column)
                .join(split.read(), column, "left_semi")
            )
        else:
            existing_df = split.read(lineage=True)
            joined_df = salted_join(
                existing_df, id_mapping, column, spread_by=primary_key
            )
            replacement_df = joined_df.withColumn(
                column, coalesce("kept_id", column)
            ).select(*existing_df.columns)
        return split.replaced_by(
            partition_by_key_range(replacement_df, table), warehouse
        )

    # An in-progress load must reinsert the old names if its feed still uses them.
    metadata_change = Change(
        voided_steps=[dictionary], used_ids={dictionary: base.last_id(dictionary)}
    )
    warehouse.publish(
        base,
        reduce(
            or_,
            parallel_map(warehouse.spark, rewrite_table, get_id_columns(dictionary)),
            metadata_change,
        ),
    )
    return entries.drop("renamed")


def with_moved_row_counts(
    entries: DataFrame, dictionary: str, snapshot_before: Snapshot
) -> DataFrame:
    """Add ``<table>_moved`` columns to the ``apply_renames`` result, counting the rows remapped from each entry."""
    id_column = TABLES[dictionary].id_column
    for table, column in get_referencing_columns(dictionary):
        reference_counts = (
            snapshot_before.read(table).groupBy(col(column).alias(id_column)).count()
        )
        moved_count = expr(f"IF({id_column} = kept_id, 0, coalesce(count, 0))")
        entries = (
            entries.join(reference_counts, id_column, "left")
            .withColumn(f"{table}_moved", moved_count)
            .drop("count")
        )
    return entries


def items_after_renames(entries: DataFrame, items_before: DataFrame) -> DataFrame:
    """Return each item's category id and name after the renames. ``moved`` flags a changed category id."""
    return salted_join(
        items_before, entries, "category_id", spread_by="item_id"
    ).selectExpr(
        "item_id",
        "coalesce(kept_id, category_id) AS category_id",
        "category_name",
        "coalesce(kept_id != category_id, false) AS moved",
    )


def _rename_entries(dictionary_df: DataFrame, name_mapping: DataFrame) -> DataFrame:
    id_column, text_column = dictionary_df.columns
    joined_df = salted_join(
        dictionary_df,
        name_mapping.toDF(text_column, "new_name"),
        text_column,
        spread_by=id_column,
    )
    columns = [
        id_column,
        f"coalesce(new_name, {text_column}) AS {text_column}",
        f"coalesce(new_name != {text_column}, false) AS renamed",
    ]
    renamed_df = materialize(joined_df.selectExpr(*columns))
    surviving_ids = build_id_lookup(renamed_df.drop("renamed")).toDF(
        text_column, "kept_id"
    )
    merged_df = salted_join(renamed_df, surviving_ids, text_column, spread_by=id_column)
    return merged_df.select(
        id_column,
        text_column,
        coalesce("kept_id", id_column).alias("kept_id"),
        "renamed",
    )
