"""Recover rows quarantined for a missing parent by inserting placeholder parent rows."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderloom.operators.joins import split_by_ids
from orderloom.operators.merge import get_unmatched_rows
from orderloom.operators.reduce import union_all
from orderloom.operators.sizing import is_broadcastable, short_scans
from orderloom.plans.layout import split_files
from orderloom.plans.mapping import TABLE_MAPPINGS
from orderloom.plans.replication import QUARANTINE, LoadOptions, TableWriter
from orderloom.plans.screening import MISSING_PARENT, get_candidate_rows
from orderloom.schema import LINEAGE_COLUMNS, POSITION_COLUMNS, TABLES
from orderloom.sources.warehouse import Change, Warehouse
from orderloom.threads import parallel_map
from orderloom.workspace import materialize, scratch_folder, stage

# Groups are replayed in dependency order, since an earlier group may contain the parent rows of a later one.
REPLAY_ORDER = (("orders",), ("order_items", "deliveries"))


@dataclass
class ReplayResult:
    """Per-table counts of replayed quarantine rows and inserted placeholders."""

    rows_replayed: dict[str, int] = field(default_factory=dict)
    placeholders: dict[str, int] = field(default_factory=dict)


def replay_missing_parents(
    warehouse: Warehouse, nulls_match: bool = False
) -> ReplayResult:
    """Load the 'missing_parent' rows and remove them from quarantine, leaving other rejected rows in place.

    Parents that are still missing get a placeholder row with only the id set, which a later load can fill in.
    Replayed rows keep their original file and position, so older rows never overwrite newer ones. Each step is
    idempotent and publishes whole tables, parents first, so the replay is safe to rerun after a crash.
    """
    base = warehouse.snapshot()
    result = ReplayResult()
    if not base.has(QUARANTINE):
        return result
    is_missing_parent = col("reason") == MISSING_PARENT
    split = split_files(base, QUARANTINE, lambda df: df.filter(is_missing_parent))
    orphans_df = split.read().filter(is_missing_parent)
    result.rows_replayed.update(orphans_df.groupBy("table_name").count().collect())
    options = LoadOptions(nulls_match=nulls_match, any_order=True)

    with scratch_folder(warehouse.spark) as scratch_dir, short_scans(warehouse.spark):

        def stage_candidates(name: str) -> DataFrame:
            return stage(
                get_candidate_rows(
                    orphans_df.filter(col("table_name") == name), TABLE_MAPPINGS[name]
                ),
                scratch_dir,
            )

        staged_dfs = dict(
            zip(
                result.rows_replayed,
                parallel_map(warehouse.spark, stage_candidates, result.rows_replayed),
            )
        )
        for group in REPLAY_ORDER:
            group_dfs = {name: staged_dfs[name] for name in group if name in staged_dfs}
            result.placeholders.update(
                _add_placeholders(warehouse, group_dfs, scratch_dir)
            )
            parallel_map(
                warehouse.spark,
                lambda name: _load(
                    warehouse, name, staged_dfs[name], options, scratch_dir
                ),
                group_dfs,
            )
    if split.touched:
        warehouse.publish(
            base, split.replaced_by(split.read().filter(~is_missing_parent), warehouse)
        )
    return result


def _add_placeholders(
    warehouse: Warehouse, child_dfs: dict[str, DataFrame], scratch_dir: str
) -> dict[str, int]:
    base, ids_by_parent = warehouse.snapshot(), {}
    for name, df in child_dfs.items():
        for column, parent in TABLE_MAPPINGS[name].references.items():
            ids_by_parent.setdefault(parent, []).append(
                df.select(col(column).alias(TABLES[parent].id_column))
            )

    def insert_missing_ids(parent: str) -> int:
        existing_df = base.read(parent)
        ids = union_all(ids_by_parent[parent]).dropna().distinct()
        missing_ids = materialize(
            get_unmatched_rows(ids, _prefilter_by_ids(existing_df, ids), ids.columns),
            scratch_dir,
        )
        if count := missing_ids.count():
            parts = warehouse.write(
                {
                    parent: existing_df.limit(0).unionByName(
                        missing_ids, allowMissingColumns=True
                    )
                }
            )
            warehouse.publish(base, Change(append=parts, relies_on=[parent]))
        return count

    return dict(
        zip(
            ids_by_parent,
            parallel_map(warehouse.spark, insert_missing_ids, ids_by_parent),
        )
    )


def _load(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    options: LoadOptions,
    scratch_dir: str,
) -> None:
    table = TABLE_MAPPINGS[name]
    base = warehouse.snapshot()
    accepted_df = df
    writer = TableWriter(warehouse, base, options, scratch_dir)
    if table.lookup:
        # The original load added these values to the dictionary, but they may have been renamed since.
        warehouse.publish(
            base,
            writer.grown_dictionary(
                table.lookup.dictionary, df.select(table.lookup.text)
            ),
        )
    if table.optional_key:
        # Rows with a null key never match an existing row, so exclude those already loaded to avoid duplicates.
        loaded_positions = (
            _prefilter_by_ids(base.read(name, lineage=True), df.select(table.key[0]))
            .select(*LINEAGE_COLUMNS)
            .toDF(*POSITION_COLUMNS)
        )
        accepted_df = get_unmatched_rows(df, loaded_positions, list(POSITION_COLUMNS))
    warehouse.publish(base, writer.merged_table(table, accepted_df, df))


def _prefilter_by_ids(existing_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return a superset of the existing rows that match ``ids``, to avoid shuffling whole tables during a replay."""
    return (
        existing_df
        if is_broadcastable(existing_df)
        else split_by_ids(existing_df, ids)[0]
    )
