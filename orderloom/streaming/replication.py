"""Replicate a feed as it arrives. The final tables match the result of a single batch run over all files.

The rows of an export must arrive together, but exports may arrive out of order and arbitrarily late: each table row
records its source feed position, and orphan rows are held in the warehouse until their parents arrive.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from orderloom.plans.replication import (
    LoadOptions,
    LoadOutcome,
    all_succeeded,
    replicate,
)
from orderloom.schema import TABLES, with_ancestors
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.arrivals import WHOLE_REPLICATION, StreamSource


def build_replication_writer(
    source: StreamSource,
    warehouse: Warehouse,
    tables: Iterable[str] = TABLES,
    options: LoadOptions = LoadOptions(),
    name: str | None = None,
) -> DataStreamWriter:
    """Build a writer that loads each micro-batch of exports into ``tables`` and the tables they reference.

    The caller sets a trigger and starts it. Each micro-batch is one ``replicate`` run with an id that is stable on
    replay, so it is applied to each table exactly once, even after a crash. Streams that load the same tables each
    need a unique ``name``.
    """
    tables, options = with_ancestors(tables), dataclasses.replace(
        options, any_order=True
    )
    name = name or "_".join(
        [WHOLE_REPLICATION, *([] if tables == list(TABLES) else tables)]
    )

    def load_batch(feed: DataFrame, run_id: str) -> dict[str, LoadOutcome]:
        outcomes = replicate(feed, warehouse, tables, options, run_id)
        if not all_succeeded(outcomes):
            raise ValueError(
                f"run {run_id} breaks the rules of a strict load: {outcomes}"
            )
        return outcomes

    return source.writer(warehouse, name, load_batch, options.strict)


def catch_up(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
