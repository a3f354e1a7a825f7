"""Count the rows Spark reads, shuffles and writes, using a temporary event log scoped to a ``with`` block."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from orderloom.workspace import scratch_folder


@contextmanager
def logged_events(spark: SparkSession) -> Iterator[list[dict]]:
    """Capture the Spark events emitted inside the block. The yielded list is populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    events = []
    with scratch_folder(spark) as log_dir:
        Path(log_dir).mkdir(parents=True)
        conf = sc.getConf().set("spark.eventLog.compress", "false")
        conf.set("spark.eventLog.rolling.enabled", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield events
        finally:
            sc.listenerBus().waitUntilEmpty(60_000)
            sc.removeSparkListener(listener)
            listener.stop()
        events += [
            json.loads(line)
            for line in Path(log_dir, "events").read_text().splitlines()
        ]


def count_shuffled_rows(events: list[dict]) -> int:
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in get_task_metrics(events)
    )


def count_written_rows(events: list[dict]) -> int:
    return sum(
        task["Output Metrics"]["Records Written"] for task in get_task_metrics(events)
    )


def get_task_metrics(events: list[dict]) -> list[dict]:
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


@contextmanager
def rows_scanned(spark: SparkSession, location: str) -> Iterator[list[int]]:
    """Count the rows each task reads from paths containing ``location``. The yielded list is populated on exit."""
    counts = []
    with logged_events(spark) as events:
        yield counts
    plans = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    accum_ids = {id_ for plan in plans for id_ in _iter_counters(plan, location)}
    tasks = [
        event["Task Info"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    ]
    counts += [
        int(update["Update"])
        for task in tasks
        for update in task["Accumulables"]
        if update["ID"] in accum_ids
    ]


def _iter_counters(node: dict, location: str) -> Iterator[int]:
    if location in node["metadata"].get("Location", ""):
        yield from (
            metric["accumulatorId"]
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        )
    for child in node["children"]:
        yield from _iter_counters(child, location)
