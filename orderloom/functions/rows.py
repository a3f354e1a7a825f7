"""Row-level expressions over multiple columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, lit, nullif, when


def all_not_null(columns: Iterable[str]) -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in the given order, or null if none match."""
    names = concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
    return nullif(names, lit(""))


def hash_columns(columns: Iterable[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the columns, to compare wide rows without shuffling them.

    ``xxhash64`` skips nulls, so a null bitmask is hashed too. One hash is enough to compare a pair of rows.
    To group rows, use two seeds: among 10^12 distinct rows, the probability that any two collide on both
    hashes is about 10^-15.
    """
    columns = list(columns)
    null_mask = " | ".join(
        f"IF({name} IS NULL, {1 << bit}L, 0L)" for bit, name in enumerate(columns)
    )
    return expr(f"xxhash64({seed}, {null_mask}, {', '.join(columns)})")
