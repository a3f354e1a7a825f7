"""Deduplicate deliveries with a null key column, which every rerun inserts again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from orderloom.plans.layout import partition_by_key_range, split_files
from orderloom.schema import LINEAGE_COLUMNS, TABLES
from orderloom.sources.warehouse import Change, Warehouse
from orderloom.workspace import materialize


def purge_delivery_copies(warehouse: Warehouse) -> DataFrame:
    """Deduplicate deliveries on all value columns, keeping the smallest id.

    Only files that contain duplicates are rewritten, and the ids of removed rows are never reused.
    Returns the surviving rows with a ``removed_copies`` count.
    """
    table = TABLES["deliveries"]
    base = warehouse.snapshot()
    deduplicated_df = materialize(
        base.read(table.name, lineage=True)
        .groupBy(*table.value_columns)
        .agg(
            expr("min(delivery_id) AS delivery_id"),
            expr("count(*) - 1 AS removed_copies"),
            F.max(struct(*LINEAGE_COLUMNS)).alias("lineage"),
        )
    )
    unique_df = deduplicated_df.filter("removed_copies = 0")
    split = split_files(
        base, table.name, lambda df: df.join(unique_df, table.id_column, "left_anti")
    )
    if split.touched:
        replacement_df = deduplicated_df.join(
            split.read(), table.id_column, "left_semi"
        ).select(*table.columns, "lineage.*")
        change = split.replaced_by(
            partition_by_key_range(replacement_df, table.name), warehouse
        )
        warehouse.publish(
            base, change | Change(used_ids={table.name: base.last_id(table.name)})
        )
    return deduplicated_df.select(*table.columns, "removed_copies")
