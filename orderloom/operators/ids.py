"""Surrogate id generation without a central sequence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from orderloom.operators.sizing import get_shuffle_partitions

BUCKETS_PER_PARTITION = 8


def with_surrogate_ids(
    df: DataFrame, id_column: str, offset: int, key_columns: Sequence[str]
) -> DataFrame:
    """Assign each row a unique id greater than ``offset``. ``key_columns`` must uniquely identify the rows.

    Rows are hashed into n buckets, and bucket k assigns ids from ``offset`` + k + 1 in steps of n.
    This needs one balanced shuffle and no count. Buckets are similar in size, so there are few gaps, and
    ids are deterministic, so a retried task produces the same ones.
    """
    num_buckets = BUCKETS_PER_PARTITION * get_shuffle_partitions(df)
    key_sql = ", ".join(key_columns)
    row_number_expr = (
        f"CAST(row_number() OVER (PARTITION BY _lane ORDER BY {key_sql}) AS bigint)"
    )
    return (
        df.withColumn("_lane", expr(f"pmod(xxhash64({key_sql}), {num_buckets})"))
        .withColumn(
            id_column,
            expr(f"{offset}L + ({row_number_expr} - 1) * {num_buckets} + _lane + 1"),
        )
        .drop("_lane")
    )
