"""Running aggregates over groups of any size.

A Spark window sorts each group in a single task. Here the rows are evenly range-partitioned, the window runs within
each partition, and groups that span partitions carry over their partial aggregates from the preceding ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from orderloom.operators.sizing import is_broadcastable
from orderloom.workspace import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An order-insensitive aggregate of ``value``; ``combine`` merges two non-null partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    @staticmethod
    def sum(value: Column) -> RunningAggregate:
        return RunningAggregate(value, F.sum, lambda acc, x: acc + x)

    @staticmethod
    def max(value: Column) -> RunningAggregate:
        return RunningAggregate(value, F.max, greatest)


def with_running_aggregates(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the group's preceding rows (null for the first row).

    ``order_by`` must be unique within a group. ``group_by`` may be empty, but its columns must not contain nulls.
    """
    if group_by and is_broadcastable(rows):
        return _aggregate_over_window(rows, group_by, order_by, aggregates)

    # Range boundaries come from a sample, so materialize to give both downstream plans the same partitions.
    partitioned_df = materialize(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    totals_df = partitioned_df.groupBy("_slice", *group_by).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    preceding_partitions = _preceding_rows_window(group_by, ["_slice"])
    carryover_df = totals_df.select(
        "_slice",
        *group_by,
        count("*").over(preceding_partitions).alias("_continues"),
        *[
            agg.aggregate(col(name)).over(preceding_partitions).alias(f"_{name}")
            for name, agg in aggregates.items()
        ],
    ).filter("_continues > 0")

    # Only a partition's first group can continue from an earlier one, so at most one row per partition is broadcast.
    joined_df = _aggregate_over_window(
        partitioned_df, ["_slice", *group_by], order_by, aggregates
    ).join(broadcast(carryover_df), ["_slice", *group_by], "left")
    result_columns = [
        coalesce(agg.combine(col(f"_{name}"), col(name)), name, f"_{name}").alias(name)
        for name, agg in aggregates.items()
    ]
    return joined_df.select(*rows.columns, *result_columns)


def with_row_numbers(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Add consecutive bigint row numbers within each group, starting at 1."""
    counted_df = with_running_aggregates(
        rows, group_by, order_by, **{output_column: RunningAggregate.sum(lit(1))}
    )
    return counted_df.withColumn(output_column, coalesce(output_column, lit(0)) + 1)


def _preceding_rows_window(
    group_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_over_window(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    window = _preceding_rows_window(group_by, order_by)
    has_preceding = count("*").over(window) > 0
    result_columns = {
        name: when(has_preceding, agg.aggregate(agg.value).over(window))
        for name, agg in aggregates.items()
    }
    return rows.withColumns(result_columns)
