"""Deduplication operators. All use aggregations, so duplicates are combined map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from orderloom.schema import POSITION_COLUMNS


def deduplicate_within_files(feed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate each file on ``columns``, keeping the first ``row_no`` and counting occurrences in ``copies``."""
    return feed_df.groupBy("file_name", *columns).agg(
        expr("min(row_no) AS row_no"), expr("count(*) AS copies")
    )


def get_last_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str] = tuple(POSITION_COLUMNS),
) -> DataFrame:
    """Return the entire last row per key by ``order_by``, including any null values. Nulls sort first."""
    return _select_one_per_key(df, key_columns, order_by, "max")


def get_first_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str] = tuple(POSITION_COLUMNS),
) -> DataFrame:
    """Return the entire first row per key by ``order_by``. Nulls sort first."""
    return _select_one_per_key(df, key_columns, order_by, "min")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _select_one_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str], agg_name: str
) -> DataFrame:
    value_columns = [
        name for name in df.columns if name not in key_columns and name not in order_by
    ]
    agg_expr = expr(
        f"{agg_name}(struct({', '.join([*order_by, *value_columns])})) AS picked"
    )
    return df.groupBy(*key_columns).agg(agg_expr).select(*key_columns, "picked.*")
