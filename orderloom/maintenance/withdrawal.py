"""Roll back incorrectly loaded exports from the nine tables.

Tables store only the latest version of each row, so values that an export overwrote can't be recovered from them.
Instead, the remaining exports are reloaded into a staging fork of the version that all loads started from. The reload
reuses the ids published since then, so its files can be published as the corrected tables without a rewrite.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    raise_error,
    struct,
    when,
)

from orderloom.functions.rows import all_not_null
from orderloom.operators.joins import salted_join
from orderloom.operators.reduce import union_all
from orderloom.plans.file_runs import LOADED_FILES, WITHDRAWN_FILES
from orderloom.plans.mapping import TABLE_MAPPINGS, TableMapping
from orderloom.plans.replication import QUARANTINE, LoadOptions, TableWriter, replicate
from orderloom.plans.screening import held_table
from orderloom.schema import LINEAGE_COLUMNS, TABLES, to_ddl
from orderloom.sources.feed import FeedFolder
from orderloom.sources.warehouse import Change, Part, Snapshot, Warehouse
from orderloom.workspace import materialize, scratch_folder


def withdraw_from_folder(
    warehouse: Warehouse,
    file_names: Sequence[str],
    folder: str,
    options: LoadOptions = LoadOptions(),
) -> None:
    """Run ``withdraw`` on a warehouse loaded from ``folder``, which must still contain the remaining exports."""
    spark = warehouse.spark
    current = warehouse.snapshot()
    files_to_withdraw = spark.range(1).select(
        explode(lit(list(file_names))).alias("file_name")
    )
    files_to_reload = current.read(LOADED_FILES).join(
        files_to_withdraw, "file_name", "left_anti"
    )
    if (baseline := warehouse.snapshot(current.last_edit)).has(LOADED_FILES):
        files_to_reload = files_to_reload.join(
            baseline.read(LOADED_FILES), ["file_name", "run_id"], "left_anti"
        )
    if current.has(WITHDRAWN_FILES):
        files_to_reload = files_to_reload.join(
            current.read(WITHDRAWN_FILES), "file_name", "left_anti"
        )
    source = FeedFolder(spark, folder, current.discount_places)
    if missing := files_to_reload.join(
        source.names(), "file_name", "left_anti"
    ).first():
        raise FileNotFoundError(
            f"{missing.file_name} was loaded, but is not in {folder}"
        )
    withdraw(
        warehouse,
        files_to_withdraw,
        source.read_to_load(materialize(source.screen(files_to_reload))),
        options,
    )


def withdraw(
    warehouse: Warehouse,
    files: DataFrame,
    feed: DataFrame,
    options: LoadOptions = LoadOptions(),
) -> None:
    """Rebuild the tables as if the exports listed in ``files.file_name`` had never been loaded.

    ``feed`` must contain the exports loaded, with ``options``, since the warehouse's ``last_edit``: its creation, or
    its latest rename, purge or replay. Raises ``ValueError`` if an export to withdraw wrote rows before that version.

    Overwritten values are restored, rows that came only from the withdrawn exports are deleted, and all other rows keep
    their ids. All tables are published atomically in one version, so readers never see orphaned rows. The file names
    are recorded in ``withdrawn_files``, so folder runs skip them and withdrawing them again is a no-op.
    """
    current = warehouse.snapshot()
    baseline = warehouse.snapshot(current.last_edit)
    files = files.select("file_name").distinct()
    already_withdrawn = (
        current.read(WITHDRAWN_FILES)
        if current.has(WITHDRAWN_FILES)
        else files.limit(0)
    )
    with scratch_folder(warehouse.spark) as scratch:
        files = materialize(
            files.join(already_withdrawn, "file_name", "left_anti"), scratch
        )
        if files.isEmpty():
            return
        _raise_if_loaded_before(baseline, files)
        remaining_feed = salted_join(
            feed,
            files.union(already_withdrawn),
            "file_name",
            "left_anti",
            spread_by="row_no",
        )

        staging = _StagingFork(
            Warehouse.fork(baseline, f"{scratch}/reload"), home=warehouse
        )
        replicate(
            remaining_feed,
            staging,
            options=options,
            writer=partial(_ReloadWriter, published=current),
        )
        reloaded = staging.snapshot()

        change = Change(
            append=warehouse.write({WITHDRAWN_FILES: files}),
            run_id=uuid.uuid4().hex,
            used_ids={
                name: current.last_id(name)
                for name, table in TABLES.items()
                if table.natural_key
            },
        )
        for name in (*TABLES, QUARANTINE, *map(held_table, TABLE_MAPPINGS)):
            if current.has(name) or reloaded.has(name):
                change |= _build_replace_change(reloaded, name)
        warehouse.publish(current, change)


def _raise_if_loaded_before(baseline: Snapshot, files: DataFrame) -> None:
    sources = union_all(
        baseline.read(name, lineage=True).selectExpr("source_file AS file_name")
        for name in TABLE_MAPPINGS
    )
    if conflict := sources.distinct().join(files, "file_name", "left_semi").first():
        raise ValueError(
            f"{conflict.file_name} was loaded before version {baseline.version}, which edited the tables"
        )


class _StagingFork(Warehouse):
    """A fork that writes its data files under the root of ``home``, so that ``home`` can publish them in place."""

    def __init__(self, fork: Warehouse, home: Warehouse):
        super().__init__(fork.spark, fork.root)
        self._home = home

    def write(self, contents: Mapping[str, DataFrame]) -> list[Part]:
        return [
            replace(part, path=f"{self._home.root}/{part.path}")
            for part in self._home.write(contents)
        ]


@dataclass(frozen=True)
class _ReloadWriter(TableWriter):
    """A table writer that reuses the ids in ``published`` for inserted rows and dictionary entries."""

    published: Snapshot

    def grown_dictionary(self, name: str, texts: DataFrame) -> Change:
        id_column, text_column = TABLES[name].columns
        used_values = texts.select(
            explode(array(*texts.columns)).alias(text_column)
        ).distinct()
        new_entries = self.published.read(name).filter(
            col(id_column) > self.base.last_id(name)
        )
        entries = self.base.read(name).unionByName(
            new_entries.join(used_values, text_column, "left_semi")
        )
        return Change(replace=self.warehouse.write({name: entries}))

    def with_ids(self, mapping: TableMapping, inserted: DataFrame) -> DataFrame:
        id_column = mapping.table.id_column
        join_keys = mapping.table_key
        existing = self.published.read(mapping.name, lineage=True).filter(
            col(id_column) > self.base.last_id(mapping.name)
        )
        if mapping.optional_key:
            # A key containing a null matches no other row, so identify such rows by their lineage columns.
            lineage = when(
                ~(all_not_null(join_keys) | self.options.nulls_match),
                struct(*LINEAGE_COLUMNS),
            )
            identity = struct(*join_keys, lineage.alias("origin"))
            join_keys = ["identity"]
            inserted = inserted.withColumn("identity", identity)
            existing = existing.withColumn("identity", identity)
        id_lookup = existing.groupBy(*join_keys).agg(F.min(id_column).alias(id_column))
        missing_id_error = raise_error(
            f"the feed holds {mapping.name} that were never loaded"
        )
        return inserted.join(id_lookup, join_keys, "left").withColumn(
            id_column, coalesce(id_column, missing_id_error)
        )


def _build_replace_change(reloaded: Snapshot, name: str) -> Change:
    """Build a change that replaces a table's files with its files in ``reloaded``."""
    if not (parts := reloaded.parts(name)):
        return Change(clear=[name])
    *retained, latest = parts
    return Change(
        replace=[Part(name, latest, to_ddl(dict(reloaded.read(name).dtypes)))],
        kept_files={name: retained},
    )
