"""Small, incrementally maintained aggregates of the feed: open deliveries, and orders per store and hour.

Feed rows produce events (``marks``), which are deduplicated so that each counts once. The events are stored in the
warehouse alongside the table, and both are range-partitioned by the leading key. Each batch appends its new events,
recomputes the affected groups, and rewrites only the files that contain them. Late data is never dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from orderloom.functions.rows import all_not_null
from orderloom.functions.times import truncate_to_hour
from orderloom.operators.joins import salted_join, filter_by_key_range
from orderloom.operators.merge import get_unmatched_rows
from orderloom.plans.layout import range_partition_and_sort, split_files
from orderloom.schema import to_ddl
from orderloom.sources.warehouse import Change, Snapshot, Warehouse
from orderloom.streaming.arrivals import StreamSource
from orderloom.workspace import create_empty_df, materialize, scratch_folder


@dataclass(frozen=True)
class Tracker:
    """An aggregate table in the warehouse, with one row per event group for which ``listed`` is true.

    ``totals`` are the aggregates over a group's distinct events that compute ``listed`` and the non-key ``columns``.
    """

    table: str
    key: tuple[str, ...]
    columns: Mapping[str, str]
    marks: Callable[[DataFrame], DataFrame]
    totals: tuple[str, ...]

    def writer(self, source: StreamSource, warehouse: Warehouse) -> DataStreamWriter:
        """Build a writer that updates the table with each micro-batch."""

        def load_batch(feed: DataFrame, run_id: str) -> dict:
            self.update(feed, warehouse)
            return {}

        return source.writer(warehouse, self.table, load_batch)

    def update(self, feed: DataFrame, warehouse: Warehouse) -> None:
        """Apply a batch. Events and aggregates are committed in one version, so replays are idempotent."""
        snapshot = warehouse.snapshot()
        events_table = f"{self.table}_marks"
        key = list(self.key)
        with scratch_folder(warehouse.spark) as scratch:
            new_events = materialize(self.marks(feed).distinct(), scratch)
            result_df, kept_files = self._listed(new_events), []
            if snapshot.has(events_table):
                existing_events = filter_by_key_range(
                    snapshot.read(events_table), new_events, key[0]
                )
                new_events = materialize(
                    get_unmatched_rows(new_events, existing_events, new_events.columns),
                    scratch,
                )
                if new_events.isEmpty():
                    return
                affected_keys = new_events.select(*key).distinct()
                prior_events = salted_join(
                    existing_events,
                    affected_keys,
                    key,
                    "left_semi",
                    spread_by=new_events.columns,
                )
                split = split_files(
                    snapshot,
                    self.table,
                    lambda df: filter_by_key_range(df, new_events, key[0]).join(
                        affected_keys, key, "left_semi"
                    ),
                )
                unchanged_df = split.read().join(affected_keys, key, "left_anti")
                result_df, kept_files = (
                    self._listed(new_events.unionByName(prior_events)).unionByName(
                        unchanged_df
                    ),
                    split.kept,
                )
            outputs = {
                self.table: range_partition_and_sort(result_df, *key),
                events_table: range_partition_and_sort(new_events, *new_events.columns),
            }
            staged_table, staged_events = warehouse.write(outputs)
            warehouse.publish(
                snapshot,
                Change(
                    replace=[staged_table],
                    append=[staged_events],
                    kept_files={self.table: kept_files},
                ),
            )

    def aggregate(self, feed: DataFrame) -> DataFrame:
        """Compute the table from ``feed`` alone, without any stored state."""
        return self._listed(self.marks(feed).distinct())

    def read(self, snapshot: Snapshot) -> DataFrame:
        if snapshot.has(self.table):
            return snapshot.read(self.table)
        return create_empty_df(snapshot.spark, to_ddl(self.columns))

    def _listed(self, events: DataFrame) -> DataFrame:
        return (
            events.groupBy(*self.key)
            .agg(*map(expr, self.totals))
            .filter("listed")
            .select(*self.columns)
        )


def _extract_delivery_events(feed: DataFrame) -> DataFrame:
    """Extract delivery events. Any end time closes a delivery permanently, so a resent stale row can't reopen it."""
    key = ["order_id", "driver_id", "started_at"]
    events = feed.withColumnRenamed("delivery_started_at", "started_at").filter(
        all_not_null(key)
    )
    events = events.withColumn(
        "closes", expr("delivered_at IS NOT NULL OR canceled_at IS NOT NULL")
    )
    return events.selectExpr(*key, "closes", "IF(closes, '', file_name) AS open_in")


def _extract_order_events(feed: DataFrame) -> DataFrame:
    """Extract an event for each order, plus a cancellation event if it was cancelled."""
    return feed.filter(all_not_null(["order_id", "store_id", "created_at"])).select(
        truncate_to_hour("created_at").alias("hour_start"),
        "store_id",
        "order_id",
        expr(
            "explode(IF(order_cancellation_reason IS NULL, array(false), array(false, true))) AS cancels"
        ),
    )


OPEN_DELIVERIES = Tracker(
    "open_deliveries",
    key=("order_id", "driver_id", "started_at"),
    columns={
        "order_id": "bigint",
        "driver_id": "bigint",
        "started_at": "timestamp_ntz",
        "first_file": "string",
        "last_file": "string",
        "file_count": "bigint",
    },
    marks=_extract_delivery_events,
    totals=(
        "min(open_in) AS first_file",
        "max(open_in) AS last_file",
        "count(*) AS file_count",
        "NOT bool_or(closes) AS listed",
    ),
)

STORE_HOURS = Tracker(
    "store_hourly_orders",
    key=("hour_start", "store_id"),
    columns={
        "store_id": "bigint",
        "hour_start": "timestamp_ntz",
        "order_count": "bigint",
        "cancelled_orders": "bigint",
    },
    marks=_extract_order_events,
    totals=(
        "count_if(NOT cancels) AS order_count",
        "count_if(cancels) AS cancelled_orders",
        "true AS listed",
    ),
)
