"""Low-cost estimates for planning a load. They shuffle only small partial aggregates, not the feed itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, hll_union, hll_union_agg, lit, when

from orderloom.operators.running import RunningAggregate, with_running_aggregates
from orderloom.plans.mapping import DICTIONARY_SOURCES, ENTITY_MAPPINGS

# 2^14 registers give a standard error of 0.8%, and sets of up to about a thousand keys are counted exactly.
SKETCH_BITS = 14

SKEW_PRONE_COLUMNS = ("store_id", "item_id", "user_id", "driver_id", "address_text")


def estimate_key_counts(feed: DataFrame) -> DataFrame:
    """Estimate the distinct key counts of the main tables, per file and cumulatively."""
    sketches = {
        mapping.name: _build_hll_sketch(mapping.key[0]) for mapping in ENTITY_MAPPINGS
    }
    sketches["addresses"] = hll_union(
        *map(_build_hll_sketch, DICTIONARY_SOURCES["addresses"])
    )
    file_sketches = (
        feed.groupBy("file_name")
        .agg(
            count("*").alias("file_rows"),
            *[sketch.alias(name) for name, sketch in sketches.items()],
        )
        .unpivot(["file_name", "file_rows"], list(sketches), "table_name", "own")
    )
    running_union = RunningAggregate(col("own"), hll_union_agg, hll_union)
    cumulative_sketches = with_running_aggregates(
        file_sketches, ["table_name"], ["file_name"], earlier=running_union
    )
    return cumulative_sketches.selectExpr(
        "file_name",
        "table_name",
        "file_rows",
        "hll_sketch_estimate(own) AS keys_in_file",
        "hll_sketch_estimate(IF(earlier IS NULL, own, hll_union(earlier, own))) AS keys_so_far",
    )


def find_heavy_hitters(feed: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find the ids and addresses that occur in at least a ``min_support`` fraction of the feed's rows.

    The first pass keeps 2 / ``min_support`` counters per column, which yields a superset of these values.
    The second pass counts only those candidates.
    """
    frequent_items = feed.freqItems(
        list(SKEW_PRONE_COLUMNS), support=min_support / 2
    ).first()
    candidate_columns = [
        when(col(name).isin(values), col(name).cast("string")).alias(name)
        for name, values in zip(SKEW_PRONE_COLUMNS, frequent_items)
    ]
    total_rows = feed.count()
    return (
        feed.select(*candidate_columns)
        .unpivot([], None, "column_name", "key_text")
        .filter("key_text IS NOT NULL")
        .groupBy("column_name", "key_text")
        .agg(
            count("*").alias("estimated_rows"),
            lit(total_rows).cast("bigint").alias("total_rows"),
        )
        .filter(col("estimated_rows") / col("total_rows") >= min_support)
    )


def _build_hll_sketch(column: str) -> Column:
    # Hash the values first, because the sketch ignores empty strings.
    return expr(
        f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS})"
    )
