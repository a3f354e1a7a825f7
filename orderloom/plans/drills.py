"""Simulations of operational scenarios that show how each affects the tables, using real data.

Run them on a fork of the warehouse, because they publish changes like any other run.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame

from orderloom.plans.file_runs import replicate_files
from orderloom.plans.replication import LoadOptions, replicate
from orderloom.plans.reports import summarize_table_changes, count_table_rows
from orderloom.sources.feed import FeedSource
from orderloom.sources.warehouse import Change, Snapshot, Warehouse
from orderloom.threads import parallel_map


def simulate_rerun(
    first_feed_df: DataFrame, second_feed_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Run two full loads and return the table row counts after each, plus the number of rows the second updated."""
    replicate(first_feed_df, warehouse)
    first_snapshot = warehouse.snapshot()
    replicate(second_feed_df, warehouse)
    return summarize_table_changes(first_snapshot, warehouse.snapshot()).selectExpr(
        "table_name",
        "rows_before AS rows_first",
        "rows_after AS rows_second",
        "rows_updated",
    )


def simulate_daily_runs(
    initial_source: FeedSource, updated_source: FeedSource, warehouse: Warehouse
) -> DataFrame:
    """Run three incremental loads: on the initial files, after more files arrive, and with no new files."""
    snapshots = []
    for source in (initial_source, updated_source, updated_source):
        replicate_files(source, warehouse, only_new=True)
        snapshots.append(warehouse.snapshot())
    counts_df = summarize_table_changes(*snapshots[:2]).join(
        count_table_rows(rows_third=snapshots[2]), "table_name"
    )
    return counts_df.selectExpr(
        "table_name",
        "rows_before AS rows_first",
        "rows_after AS rows_second",
        "rows_third",
        "rows_updated",
    )


def simulate_concurrent_runs(
    feed_dfs: Sequence[DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Load the feeds concurrently, sharing only the warehouse folder, and return the combined changes per table."""

    def load_feed(feed_df: DataFrame) -> None:
        replicate(
            feed_df,
            Warehouse(warehouse.spark, warehouse.root),
            options=LoadOptions(any_order=True),
        )

    initial_snapshot = warehouse.snapshot()
    parallel_map(warehouse.spark, load_feed, feed_dfs)
    return summarize_table_changes(initial_snapshot, warehouse.snapshot())


def simulate_restart(
    feed_df: DataFrame, warehouse: Warehouse, crash_table: str = "orders"
) -> DataFrame:
    """Crash a run after ``crash_table`` is written but before it is published, then resume from the saved state.

    Returns each table's row count as seen by readers after the crash and after the restart.
    """
    spark, run_id = warehouse.spark, uuid.uuid4().hex
    with suppress(_SimulatedCrash):
        replicate(feed_df, _CrashingWarehouse(warehouse, crash_table), run_id=run_id)
    restarted_warehouse = Warehouse(spark, warehouse.root)
    crash_snapshot = restarted_warehouse.snapshot()
    replicate(feed_df, restarted_warehouse, run_id=run_id)
    return count_table_rows(
        rows_at_stop=crash_snapshot, rows_final=restarted_warehouse.snapshot()
    )


class _SimulatedCrash(Exception):
    """Raised to abort a run at the simulated point of failure."""


class _CrashingWarehouse(Warehouse):
    def __init__(self, warehouse: Warehouse, table: str):
        super().__init__(warehouse.spark, warehouse.root)
        self._table = table

    def publish(self, base: Snapshot, change: Change) -> Snapshot:
        if self._table in change.steps:
            raise _SimulatedCrash
        return super().publish(base, change)
