"""Sets of feed rows, encoded as bitmaps of their row positions.

Joining wide rows to several lookup tables would shuffle them once per table. Instead, each lookup is joined to
only the one or two columns it needs, and the wide rows are then joined once to all the resulting bitmaps.
Each bitmap covers 64 consecutive rows of a file, so that join has no hot keys regardless of file size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from orderloom.operators.reduce import union_all
from orderloom.operators.sizing import is_broadcastable

BLOCK_INDEX_EXPR = "shiftright(row_no, 6)"
BIT_MASK_EXPR = "shiftleft(1L, int(row_no & 63))"


def build_row_bitmaps(df: DataFrame) -> DataFrame:
    """Encode the row positions in ``df`` as bitmaps."""
    return df.groupBy(expr(f"{BLOCK_INDEX_EXPR} AS _block"), "file_name").agg(
        expr(f"bit_or({BIT_MASK_EXPR}) AS bits")
    )


def with_bitmap_flags(
    feed_df: DataFrame, bitmaps: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a boolean membership column for each named result of ``build_row_bitmaps``."""
    tagged_df = union_all(
        bitmap_df.withColumn("tag", lit(tag))
        for tag, bitmap_df in enumerate(bitmaps.values())
    )
    combined_df = tagged_df.groupBy("_block", "file_name").agg(
        *[
            expr(f"bit_or(IF(tag = {tag}, bits, 0)) AS {name}")
            for tag, name in enumerate(bitmaps)
        ]
    )
    # One narrow bitmap row covers up to 64 wide feed rows, so a hash join is far cheaper than sorting the feed.
    joined_df = feed_df.withColumn("_block", expr(BLOCK_INDEX_EXPR)).join(
        (
            combined_df
            if is_broadcastable(combined_df)
            else combined_df.hint("shuffle_hash")
        ),
        ["_block", "file_name"],
        "left",
    )
    return joined_df.selectExpr(
        *feed_df.columns,
        *[f"coalesce({name} & {BIT_MASK_EXPR}, 0) != 0 AS {name}" for name in bitmaps],
    )
