"""File layout and pruning, so that write cost scales with the size of a change rather than the table.

Large tables are range-partitioned by their leading key. Ids increase over time, so a daily feed affects only a
few files; only those are merged and rewritten, and the new version reuses the rest unchanged.
This is only an optimization: with scattered ids, a load is still correct but rewrites more files.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from orderloom.files import uri_to_path
from orderloom.operators.joins import filter_by_key_range
from orderloom.schema import TABLES
from orderloom.sources.warehouse import Change, Snapshot, Warehouse

LARGE_TABLE_BYTES = 2**30

# Compare ids in blocks of 2^10 consecutive values to shrink both sides of the join before the shuffle.
BLOCK_BITS = 10


@dataclass(frozen=True)
class FileSplit:
    """A table's files, split into those that a change rewrites and those that it reuses unchanged."""

    base: Snapshot
    table: str
    touched: list[str]
    kept: list[str]

    def read(self, lineage: bool = False) -> DataFrame:
        return self.base.read(self.table, lineage, self.touched)

    def replaced_by(self, df: DataFrame, warehouse: Warehouse) -> Change:
        """Write ``df`` and return the change that replaces the touched files with it."""
        return Change(
            replace=warehouse.write({self.table: df}),
            kept_files={self.table: self.kept},
        )


def split_files(
    base: Snapshot, table: str, row_filter: Callable[[DataFrame], DataFrame]
) -> FileSplit:
    """Find the files with rows matching ``row_filter``, which receives a ``file_path`` column and must preserve it."""
    matched_files = (
        row_filter(base.read(table).select("*", "_metadata.file_path"))
        .select("file_path")
        .distinct()
    )
    touched = {uri_to_path(row.file_path) for row in matched_files.collect()}
    return FileSplit(base, table, sorted(touched), sorted(base.files(table) - touched))


def filter_by_id_blocks(
    stored: DataFrame, incoming: DataFrame, column: str
) -> DataFrame:
    """Select the files that may contain an incoming id. Intended as a filter for ``split_files``."""
    block_expr = f"shiftright({column}, {BLOCK_BITS}) AS block"
    file_blocks = (
        filter_by_key_range(stored, incoming, column)
        .selectExpr("file_path", block_expr)
        .distinct()
    )
    return file_blocks.join(
        incoming.selectExpr(block_expr).distinct(), "block", "left_semi"
    )


def partition_by_key_range(df: DataFrame, name: str) -> DataFrame:
    """Range-partition and sort one of the nine tables for writing. Including the id spreads a hot key across files."""
    table = TABLES[name]
    return range_partition_and_sort(
        df, *(() if table.is_dictionary else table.natural_key[:1]), table.id_column
    )


def range_partition_and_sort(df: DataFrame, *sort_columns: str) -> DataFrame:
    return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
