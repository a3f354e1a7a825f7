"""Size estimates from the query planner and session settings for partition sizing."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Rows take 10 to 20 times as much space during a sort as they do in a Parquet file.
SORTED_SCAN_BYTES = 16 * 2**20

_scan_config_lock = threading.Lock()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to choose a join strategy. It is based on file sizes and runs no job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the frame is within ``spark.sql.autoBroadcastJoinThreshold``, so Spark would broadcast it."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and estimate_size_bytes(df) <= threshold


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def short_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's scan partition size so tasks can sort their input without spilling.

    Contexts may overlap across threads: only the one that lowered the setting restores it.
    """
    conf_key = "spark.sql.files.maxPartitionBytes"
    with _scan_config_lock:
        original_value = spark.conf.get(conf_key, None)
        if (
            lowered := spark._jsparkSession.sessionState()
            .conf()
            .filesMaxPartitionBytes()
            > SORTED_SCAN_BYTES
        ):
            spark.conf.set(conf_key, SORTED_SCAN_BYTES)
    try:
        yield
    finally:
        with _scan_config_lock:
            if lowered and original_value is None:
                spark.conf.unset(conf_key)
            elif lowered:
                spark.conf.set(conf_key, original_value)


@contextmanager
def small_tasks(source: DataFrame, task_bytes: int, task_rows: int) -> Iterator[None]:
    """Temporarily configure the session so each task reads about ``task_bytes``.

    To allow this, shuffles start with at least one partition per ``task_rows`` rows of ``source``.
    """
    conf = source.sparkSession.conf
    num_tasks = source.count() // task_rows
    overrides = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
            num_tasks, get_shuffle_partitions(source)
        ),
    }
    original_values = {conf_key: conf.get(conf_key, None) for conf_key in overrides}
    try:
        for conf_key, value in overrides.items():
            conf.set(conf_key, value)
        yield
    finally:
        for conf_key, value in original_values.items():
            if value is None:
                conf.unset(conf_key)
            else:
                conf.set(conf_key, value)
