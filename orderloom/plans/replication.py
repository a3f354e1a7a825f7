"""Orchestrate a single run: load a feed into the warehouse tables in dependency order."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from orderloom.functions.conversions import cast_to_schema
from orderloom.operators.ids import with_surrogate_ids
from orderloom.operators.joins import split_by_ids
from orderloom.operators.merge import upsert
from orderloom.operators.reduce import get_last_per_key
from orderloom.operators.sizing import (
    estimate_size_bytes,
    is_broadcastable,
    short_scans,
)
from orderloom.plans import loading
from orderloom.plans.layout import (
    LARGE_TABLE_BYTES,
    partition_by_key_range,
    filter_by_id_blocks,
    split_files,
)
from orderloom.plans.mapping import (
    DICTIONARY_SOURCES,
    FACT_MAPPINGS,
    TABLE_MAPPINGS,
    TableMapping,
)
from orderloom.plans.screening import FeedValidator, held_table
from orderloom.schema import (
    FEED_COLUMNS,
    LINEAGE_COLUMNS,
    POSITION_COLUMNS,
    TABLES,
    with_ancestors,
    with_discount_places,
)
from orderloom.sources.turns import turn_to_write
from orderloom.sources.warehouse import Change, ConcurrentUpdate, Snapshot, Warehouse
from orderloom.threads import submit
from orderloom.workspace import materialize, scratch_folder

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"
VIOLATIONS = "violations"
MAX_ATTEMPTS = 20

SUCCESS = "success"
FAILED = "failed"
UPSTREAM_FAILED = "upstream_failed"


@dataclass(frozen=True)
class LoadOptions:
    """Options for handling invalid, incomplete and late-arriving rows.

    - ``strict``: a single rejected row fails its table, which is left unchanged, and all downstream tables.
      Rule violations go to the ``violations`` table. Otherwise rejected rows go to the ``quarantine`` table
      and the remaining rows are loaded.
    - ``nulls_match``: deliveries with a null driver or start time are upserted with null-safe key matching.
      Otherwise every run that reads them inserts them again.
    - ``any_order``: the result is the same however files are split across runs. A row never overwrites one
      from a later file, and a row with a missing parent is held in ``held_<table>`` for a later run. Writes
      are serialized per table, and each run builds on the previous run's commit.
    - ``large_table_bytes``: above this size, a table is range-partitioned by key, and a load rewrites only the
      files that its feed touches.
    """

    strict: bool = False
    nulls_match: bool = False
    any_order: bool = False
    large_table_bytes: int = LARGE_TABLE_BYTES


@dataclass(frozen=True)
class LoadOutcome:
    """The result of loading a table. On failure, ``detail`` lists the violated rules or the failed parent tables."""

    status: str
    detail: str = ""


def all_succeeded(outcomes: Mapping[str, LoadOutcome]) -> bool:
    return all(outcome.status == SUCCESS for outcome in outcomes.values())


def replicate(
    feed: DataFrame,
    warehouse: Warehouse,
    tables: Iterable[str] = TABLES,
    options: LoadOptions = LoadOptions(),
    run_id: str | None = None,
    writer: Callable[..., TableWriter] | None = None,
) -> dict[str, LoadOutcome]:
    """Load ``feed`` into ``tables`` and the tables they reference, and commit each as soon as it is ready.

    The warehouse records the steps a run has committed. Calling again with the same ``run_id`` and feed runs only
    the remaining steps, so an interrupted run can be resumed at any time without loading anything twice. The same
    mechanism resolves write conflicts: if another job commits a table first, this run retries from the newer version.
    ``writer`` overrides the default ``TableWriter``.
    """
    names = with_ancestors(tables)
    run_id = run_id or uuid.uuid4().hex
    for attempt in range(1, MAX_ATTEMPTS + 1):
        if warehouse.has_finished(run_id):
            return dict.fromkeys(names, LoadOutcome(SUCCESS))
        try:
            with scratch_folder(warehouse.spark) as scratch, short_scans(
                warehouse.spark
            ):
                outcomes = _LoadAttempt(
                    feed,
                    warehouse,
                    names,
                    options,
                    run_id,
                    scratch,
                    writer or TableWriter,
                ).run()
            if all_succeeded(outcomes):
                warehouse.finish(run_id)
            return outcomes
        except ConcurrentUpdate as conflict:
            log.info("run %s, attempt %d: %s", run_id, attempt, conflict)
    raise ConcurrentUpdate(f"run {run_id} lost to other writers {MAX_ATTEMPTS} times")


@dataclass(frozen=True)
class TableWriter:
    """Merges incoming rows with the tables of ``base``, writes the result, and returns the change to commit."""

    warehouse: Warehouse
    base: Snapshot
    options: LoadOptions
    scratch: str

    def grown_dictionary(self, name: str, values: DataFrame) -> Change:
        stored = self.base.read(name)
        new_entries = loading.build_new_dictionary_entries(
            values, name, stored, self.base.last_id(name)
        )
        if estimate_size_bytes(stored) > self.options.large_table_bytes:
            return Change(
                append=self.warehouse.write({name: new_entries})
            ) | self._guard(name)
        return Change(
            replace=self.warehouse.write({name: stored.unionByName(new_entries)})
        ) | self._guard(name)

    def merged_table(
        self, mapping: TableMapping, accepted: DataFrame, source: DataFrame
    ) -> Change:
        """Upsert the accepted rows, reading their size, ids and lookup values cheaply from their stored ``source``.

        Stored rows whose leading key is not in the incoming data are copied without a shuffle.
        """
        name = mapping.name
        large_table_bytes = self.options.large_table_bytes
        only_newer = self.options.any_order
        stored = self.base.read(name, lineage=True)
        untouched_files = []
        ids = source.select(mapping.key[0])
        if (stored_bytes := estimate_size_bytes(stored)) > large_table_bytes:
            split = split_files(
                self.base, name, lambda df: filter_by_id_blocks(df, ids, mapping.key[0])
            )
            stored = split.read(lineage=True)
            untouched_files = split.kept
        affected, unaffected = (
            (stored, None)
            if is_broadcastable(stored) or not mapping.references
            else split_by_ids(stored, ids)
        )

        if mapping.table.natural_key:
            assign_ids = partial(self.with_ids, mapping)
            nulls_match = self.options.nulls_match and bool(mapping.optional_key)
            merged = loading.merge_by_natural_key(
                affected, accepted, mapping, assign_ids, only_newer, nulls_match, stored
            )
        else:
            merged = upsert(
                affected,
                self._incoming(mapping, accepted, source),
                mapping.table_key,
                only_newer,
            )
        if unaffected is not None:
            merged = merged.unionByName(unaffected)
        if (
            stored_bytes + estimate_size_bytes(source.select(*mapping.columns))
            > large_table_bytes
        ):
            merged = partition_by_key_range(merged, name)
        return Change(
            replace=self.warehouse.write({name: merged}),
            kept_files={name: untouched_files},
        ) | self._guard(name)

    def with_ids(self, mapping: TableMapping, inserted: DataFrame) -> DataFrame:
        unique_key = [*mapping.table_key, *LINEAGE_COLUMNS]
        return with_surrogate_ids(
            inserted,
            mapping.table.id_column,
            self.base.last_id(mapping.name),
            unique_key,
        )

    def _incoming(
        self, mapping: TableMapping, accepted: DataFrame, source: DataFrame
    ) -> DataFrame:
        if mapping.lookup:
            dictionary = self.warehouse.snapshot().read(mapping.lookup.dictionary)
            accepted = loading.with_dictionary_ids(
                accepted, mapping, dictionary, source
            )
        return loading.to_table_schema(accepted, mapping)

    def _guard(self, name: str) -> Change:
        return Change(
            relies_on=[name],
            used_ids=(
                {name: self.base.last_id(name)} if TABLES[name].natural_key else {}
            ),
        )


class _LoadAttempt:
    """Loads the tables a run hasn't committed yet. Each table runs in its own thread and waits for its parents."""

    def __init__(
        self,
        feed: DataFrame,
        warehouse: Warehouse,
        names: list[str],
        options: LoadOptions,
        run_id: str,
        scratch: str,
        writer: Callable[..., TableWriter],
    ):
        self.warehouse = warehouse
        self.names = names
        self.writer = writer
        self.options = options
        self.run_id = run_id
        self.scratch = scratch
        self.base = warehouse.snapshot()
        self.published = self.base.steps(run_id)
        self.outcomes: dict[str, Future[LoadOutcome]] = {}
        self.feed = cast_to_schema(
            feed, with_discount_places(FEED_COLUMNS, self.base.discount_places)
        )
        self.screening = FeedValidator(
            self.feed, self._loaded_ids, scratch=scratch, loaded=self.published
        )
        self._latest_screening = self.base, self.screening.against(self.base)

    def run(self) -> dict[str, LoadOutcome]:
        spark = self.warehouse.spark
        with ThreadPoolExecutor(len(self.names) + 1) as pool:
            for name in self.names:
                self.outcomes[name] = submit(spark, pool, self._load, name)
            quarantine_future = submit(spark, pool, self._quarantine)
        outcomes = {name: future.result() for name, future in self.outcomes.items()}
        quarantine_future.result()
        return outcomes

    def _load(self, name: str) -> LoadOutcome:
        if name in self.published:
            return LoadOutcome(SUCCESS)
        if TABLES[name].is_dictionary:
            with self._writing(name) as writer:
                values = self.feed.select(*DICTIONARY_SOURCES[name])
                return self._publish(
                    name, writer.base, writer.grown_dictionary(name, values)
                )

        # Staging doesn't need to wait for the parent tables.
        self._staged(TABLE_MAPPINGS[name], self.screening)
        if failed_parents := [
            p
            for p in TABLES[name].parents
            if self.outcomes[p].result().status != SUCCESS
        ]:
            return LoadOutcome(UPSTREAM_FAILED, ", ".join(failed_parents))
        if self.options.strict and (violations := self._record_violations(name)):
            log.error("run %s leaves %s unchanged: %s", self.run_id, name, violations)
            return LoadOutcome(FAILED, violations)
        with self._writing(name) as writer:
            return self._publish(
                name, writer.base, self._merge(TABLE_MAPPINGS[name], writer)
            )

    @contextmanager
    def _writing(self, name: str) -> Iterator[TableWriter]:
        if self.options.any_order:
            with turn_to_write(self.warehouse, name):
                yield self.writer(
                    self.warehouse,
                    self.warehouse.snapshot(),
                    self.options,
                    self.scratch,
                )
        else:
            yield self.writer(self.warehouse, self.base, self.options, self.scratch)

    def _merge(self, mapping: TableMapping, writer: TableWriter) -> Change:
        name = mapping.name
        defer_orphans = self.options.any_order and bool(mapping.references)
        validator = (
            self._screening_at(writer.base, mapping)
            if defer_orphans
            else self.screening
        )
        source = self._staged(mapping, validator)
        accepted = validator.accepted(name)
        if held := validator.revisited(name):
            source = source.select(*mapping.columns).unionByName(
                held.read().select(*mapping.columns)
            )
        if not mapping.references and not is_broadcastable(writer.base.read(name)):
            # Customers, drivers, stores and products repeat across files, so few rows remain after deduplication.
            accepted = source = materialize(
                get_last_per_key(accepted, mapping.key), self.scratch
            )
        change = writer.merged_table(mapping, accepted, source)
        if defer_orphans:
            deferred = {held_table(name): validator.waiting(name)}
            change |= Change(
                replace=self.warehouse.write(deferred),
                kept_files={held.table: held.kept} if held else {},
            )
        return change

    def _screening_at(self, snapshot: Snapshot, mapping: TableMapping) -> FeedValidator:
        """Return a validator for ``snapshot``, reusing the cached one if parent tables and held rows are unchanged."""
        cached_snapshot, validator = self._latest_screening
        if not cached_snapshot.agrees_with(
            snapshot, [held_table(mapping.name), *mapping.references.values()]
        ):
            validator = self.screening.against(snapshot)
            self._latest_screening = snapshot, validator
        return validator

    def _staged(self, mapping: TableMapping, validator: FeedValidator) -> DataFrame:
        """Return the source DataFrame for the table's rows, staging it if needed."""
        if mapping in FACT_MAPPINGS:
            return validator.stage_facts()
        return validator.offers(mapping.name) if mapping.lookup else self.feed

    def _record_violations(self, name: str) -> str:
        """Commit a table's rule violations, each with its first offending row, and return a summary."""
        rejected = self.screening.rejected(
            [name], with_missing_parents=not self.options.any_order
        )
        counts = rejected.groupBy("table_name", "reason").agg(
            count("*").alias("feed_rows"),
            F.min(struct(*POSITION_COLUMNS)).alias("first_row"),
        )
        violations = materialize(
            counts.withColumn("run_id", lit(self.run_id)), self.scratch
        )
        if reason_counts := sorted(violations.select("reason", "feed_rows").collect()):
            self.warehouse.publish(
                self.base, Change(append=self.warehouse.write({VIOLATIONS: violations}))
            )
        return ", ".join(
            f"{reason} ({row_count} rows)" for reason, row_count in reason_counts
        )

    def _loaded_ids(self, name: str) -> DataFrame:
        self.outcomes[name].result()
        return self.warehouse.snapshot().read(name).select(TABLES[name].id_column)

    def _publish(self, name: str, base: Snapshot, change: Change) -> LoadOutcome:
        version = self.warehouse.publish(
            base, change | Change(run_id=self.run_id, steps=[name])
        ).version
        log.info("run %s published %s in version %d", self.run_id, name, version)
        return LoadOutcome(SUCCESS)

    def _quarantine(self) -> None:
        """Append the run's rejected rows to the quarantine table once its tables are committed."""
        steps = {
            name: f"{QUARANTINE}:{name}"
            for name in self.names
            if name in TABLE_MAPPINGS
        }
        steps = {
            name: step for name, step in steps.items() if step not in self.published
        }
        if self.options.strict or not steps:
            return
        rejected = self.screening.rejected(
            steps, with_missing_parents=not self.options.any_order
        )
        parts = self.warehouse.write(
            {QUARANTINE: rejected.withColumn("run_id", lit(self.run_id))}
        )
        for future in self.outcomes.values():
            future.result()
        self.warehouse.publish(
            self.base,
            Change(append=parts, run_id=self.run_id, steps=list(steps.values())),
        )
