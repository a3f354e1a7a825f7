"""Compact small files and find obsolete ones in a long-lived warehouse. This module never deletes files."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from orderloom.files import FileSystem, literal_path, uri_to_path
from orderloom.plans.mapping import TABLE_MAPPINGS
from orderloom.sources.footers import create_paths_df
from orderloom.sources.warehouse import Change, Warehouse

SMALL_FILE_BYTES = 16 * 2**20


def compact(
    warehouse: Warehouse, small_file_bytes: int = SMALL_FILE_BYTES
) -> dict[str, int]:
    """Compact small files in the tables that loads append to: quarantine, file lists and large dictionaries.

    Large files are retained without being rewritten. Returns the number of files compacted per table.
    """
    compacted_counts = {}
    for name in warehouse.snapshot().table_names():
        base = warehouse.snapshot()
        if name in TABLE_MAPPINGS or len(base.parts(name)) < 2:
            continue
        uris = (
            base.read(name)
            .filter(col("_metadata.file_size") >= small_file_bytes)
            .select("_metadata.file_path")
        )
        large_files = sorted(uri_to_path(uri) for (uri,) in uris.distinct().collect())
        small_files = sorted(base.files(name).difference(large_files))
        if len(small_files) > 1:
            parts = warehouse.write(
                {name: base.read(name, files=small_files).hint("rebalance")}
            )
            warehouse.publish(
                base,
                Change(
                    replace=parts, kept_files={name: large_files}, run_id="compaction"
                ),
            )
            compacted_counts[name] = len(small_files)
    return compacted_counts


def find_obsolete_files(warehouse: Warehouse, retention: timedelta) -> DataFrame:
    """Return the ``path`` and ``length`` of data files not referenced by any version in the ``retention`` period.

    They are safe to delete only if no job, reader, fork or database lags by more than ``retention``.
    """
    spark = warehouse.spark
    cutoff = datetime.now(UTC) - retention
    snapshot = latest_snapshot = warehouse.snapshot()
    referenced_paths: set[str] = set()
    while True:
        referenced_paths.update(
            part for name in snapshot.table_names() for part in snapshot.parts(name)
        )
        if snapshot.version == 0 or snapshot.published_at <= cutoff:
            break
        snapshot = warehouse.snapshot(snapshot.version - 1)

    folders = [f"{warehouse.root}/{name}" for name in latest_snapshot.table_names()]
    existing_folders = [
        literal_path(folder)
        for folder in filter(FileSystem(spark, warehouse.root).exists, folders)
    ]
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(existing_folders)
    )
    referenced_df = create_paths_df(spark, sorted(referenced_paths)).toDF("kept")
    return (
        files_df.filter(col("modificationTime") < cutoff)
        .join(referenced_df, expr("kept = path"), "left_anti")
        .join(
            referenced_df,
            expr("kept = regexp_replace(path, '/[^/]*$', '')"),
            "left_anti",
        )
        .select("path", "length")
    )
