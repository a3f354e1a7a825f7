"""Full and incremental loads of export files.

A run first claims its files in the warehouse. If it is interrupted, the next call resumes with exactly those files,
regardless of new arrivals, so no table loads a file twice and no child table loads a file that its parent missed.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from orderloom.plans.replication import (
    LoadOptions,
    LoadOutcome,
    all_succeeded,
    replicate,
)
from orderloom.sources.feed import FeedFolder, FeedSource
from orderloom.sources.warehouse import Change, Snapshot, Warehouse

log = logging.getLogger(__name__)

LOADED_FILES = "loaded_files"
SET_ASIDE_FILES = "set_aside_files"
WITHDRAWN_FILES = "withdrawn_files"

# Takes a feed and a run id. Must be idempotent: a retry with the same arguments does only the remaining work.
LoadFunction = Callable[[DataFrame, str], dict[str, LoadOutcome]]


def replicate_folder(
    spark: SparkSession,
    folder: str,
    target: str,
    options: LoadOptions = LoadOptions(),
    only_new: bool = False,
) -> dict[str, LoadOutcome]:
    """Run the whole job: load the exports in ``folder`` into the warehouse at ``target``, creating it if needed."""
    warehouse = Warehouse.open(spark, target)
    source = FeedFolder(spark, folder, warehouse.snapshot().discount_places)
    return replicate_files(source, warehouse, options, only_new)


def replicate_files(
    source: FeedSource,
    warehouse: Warehouse,
    options: LoadOptions = LoadOptions(),
    only_new: bool = False,
) -> dict[str, LoadOutcome]:
    """Load the source's exports, skipping those already loaded if ``only_new`` is set; see ``FileLoadRunner``.

    Returns the load outcome for each table, or an empty dict if there was nothing to load.
    """

    def load_feed(feed_df: DataFrame, run_id: str) -> dict[str, LoadOutcome]:
        return replicate(feed_df, warehouse, options=options, run_id=run_id)

    runs = FileLoadRunner(source, warehouse, load_feed, options.strict).run(only_new)
    return {table: outcome for outcomes in runs for table, outcome in outcomes.items()}


@dataclass(frozen=True)
class FileLoadRunner:
    """Passes a source's exports to ``load`` and records each file's status in tracking tables.

    A file is recorded in ``loaded_files`` once the load succeeds. A file that is unreadable or missing columns is
    quarantined in ``set_aside_files`` and retried once it has been replaced; with ``strict`` it raises ``ValueError``
    instead. Files in ``withdrawn_files`` are skipped. Set ``prefix`` to give a load its own tracking tables.
    """

    source: FeedSource
    warehouse: Warehouse
    load: LoadFunction
    strict: bool = False
    prefix: str = ""

    def run(
        self, only_new: bool, files_per_run: int | None = None
    ) -> Iterator[dict[str, LoadOutcome]]:
        """Resume an interrupted run or start one. With ``only_new``, repeat until no new files remain or a run fails."""
        while True:
            snapshot = self.warehouse.snapshot()
            if resumed := bool(snapshot.parts(self._claim)):
                claimed_df = snapshot.read(self._claim)
                files_df = claimed_df.select("file_name", "signature")
                run_id = claimed_df.first().run_id
            else:
                files_df = self._due(snapshot, only_new)
                run_id = uuid.uuid4().hex
                if files_df.isEmpty():
                    return
                if only_new and files_per_run:
                    files_df = files_df.orderBy("file_name").limit(files_per_run)
            yield (outcomes := self._run(files_df, snapshot, run_id))
            if not (
                only_new and all_succeeded(outcomes) and (resumed or files_per_run)
            ):
                return

    def _due(self, snapshot: Snapshot, only_new: bool) -> DataFrame:
        exclusion_keys = {WITHDRAWN_FILES: ["file_name"]}
        if only_new:
            exclusion_keys[self.prefix + LOADED_FILES] = ["file_name"]
        if only_new and not self.strict:
            exclusion_keys[self.prefix + SET_ASIDE_FILES] = ["file_name", "signature"]
        files_df = self.source.names()
        for table, join_keys in exclusion_keys.items():
            if snapshot.has(table) and set(join_keys) <= set(
                snapshot.read(table).columns
            ):
                files_df = files_df.join(snapshot.read(table), join_keys, "left_anti")
        return files_df

    def _run(
        self, files_df: DataFrame, snapshot: Snapshot, run_id: str
    ) -> dict[str, LoadOutcome]:
        warehouse = self.warehouse
        claim_table = self._claim
        file_status_df = files_df.join(
            self.source.screen(files_df), "file_name", "left"
        ).withColumns(
            {
                "status": expr("coalesce(status, 'unreadable')"),
                "reason": expr("IF(status IS NULL, 'it is gone', reason)"),
                "run_id": lit(run_id),
            }
        )
        snapshot = warehouse.publish(
            snapshot, Change(replace=warehouse.write({claim_table: file_status_df}))
        )
        valid_df = snapshot.read(claim_table).filter("status = 'ok'")
        invalid_df = snapshot.read(claim_table).filter("status != 'ok'")

        tracking_records, outcomes = {}, {}
        if first_invalid := invalid_df.first():
            message = f"{invalid_df.count()} files cannot be loaded, such as {first_invalid.file_name}: {first_invalid.reason}"
            if self.strict:
                # Keep the claim if the run has already published a table, so it can still be resumed.
                warehouse.publish(
                    snapshot,
                    Change(clear=[] if snapshot.steps(run_id) else [claim_table]),
                )
                raise ValueError(message)
            log.warning("run %s: %s", run_id, message)
            quarantined_df = invalid_df.select(
                "file_name", "status", "reason", "run_id", "signature"
            )
            tracking_records[self.prefix + SET_ASIDE_FILES] = quarantined_df

        if not first_invalid or not valid_df.isEmpty():
            outcomes = self.load(self.source.read_to_load(valid_df), run_id)
            if all_succeeded(outcomes):
                tracking_records[self.prefix + LOADED_FILES] = valid_df.select(
                    "file_name", "run_id", "row_count"
                )
        warehouse.publish(
            snapshot,
            Change(append=warehouse.write(tracking_records), clear=[claim_table]),
        )
        return outcomes

    @property
    def _claim(self) -> str:
        """Name of the table of in-progress files. Each source has its own, so different folders can load concurrently."""
        return f"{self.prefix}claimed_files_{hashlib.sha256(self.source.name.encode()).hexdigest()[:12]}"
