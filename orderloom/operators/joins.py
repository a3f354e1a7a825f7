"""Equi-joins that stay balanced under skew, such as one store, order or address holding a third of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle, which isn't
the case when one of them is an aggregate. These joins salt the hot keys explicitly instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from orderloom.operators.sizing import is_broadcastable, get_shuffle_partitions

SAMPLE_FRACTION = 0.01
MAX_HOT_KEYS = 1000
MAX_BITMAP_WORDS = 2**21
LEFT_SIDED_JOINS = ("inner", "left", "left_semi", "left_anti")


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str | Sequence[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Return ``left_df.join(right_df, on, how)``, salting hot keys to distribute their rows across all tasks.

    Salting is skipped if Spark will broadcast ``right_df``, or if ``left_df`` is too small to overload a task.
    Otherwise hot keys (including null) are detected from a sample, their rows are salted, and the matching rows in
    ``right_df`` are replicated once per salt. Sampling only affects which keys are salted, never the result.

    ``spread_by`` names columns that distinguish rows with the same join key; hashing them keeps the salt
    deterministic across task retries. ``keys_from`` is a cheaper DataFrame to sample, such as the table that
    ``left_df`` was derived from.
    """
    if how not in LEFT_SIDED_JOINS:
        raise ValueError(f"how must be one of {LEFT_SIDED_JOINS}, not {how!r}")
    on = _to_column_list(on)
    if is_broadcastable(right_df):
        return left_df.join(right_df, on, how)
    keys_df = (left_df if keys_from is None else keys_from).select(*on)
    if is_broadcastable(keys_df) or not (hot_hashes := find_hot_key_hashes(keys_df)):
        return left_df.join(right_df, on, how)
    salted_df = _with_salt(
        left_df, on, spread=hot_hashes, spread_by=_to_column_list(spread_by)
    )
    return salted_df.join(
        _with_salt(right_df, on, copied=hot_hashes), [*on, "_salt"], how
    ).drop("_salt")


def many_to_many_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: str,
    *,
    left_id: str,
    right_id: str,
    keys_from: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Inner join on a key that may have many rows on either side, identified by ``left_id`` and ``right_id``.

    Hot keys are detected by the product of their left and right row counts, taken from ``keys_from`` if given.
    For each hot key, the larger side is salted across all tasks and the smaller side is replicated to them.
    """
    left_keys_df, right_keys_df = (
        df.filter(isnotnull(on)) for df in keys_from or (left_df, right_df)
    )
    tagged_df = left_keys_df.selectExpr(
        _key_hash_expr([on]), "true AS is_left"
    ).unionByName(right_keys_df.selectExpr(_key_hash_expr([on]), "false AS is_left"))
    weights_df = tagged_df.groupBy("key_hash").agg(
        expr("count_if(is_left) AS left_rows"),
        expr(
            "greatest(count_if(is_left), 1D) * greatest(count_if(NOT is_left), 1D) AS weight"
        ),
    )
    hot_keys = _collect_heavy_hitters(weights_df, "left_rows")
    if not hot_keys:
        return left_df.join(right_df, on)
    left_hot_hashes = [
        key.key_hash for key in hot_keys if key.left_rows**2 >= key.weight
    ]
    right_hot_hashes = [
        key.key_hash for key in hot_keys if key.left_rows**2 < key.weight
    ]
    left_df = _with_salt(
        left_df,
        [on],
        spread=left_hot_hashes,
        spread_by=[left_id],
        copied=right_hot_hashes,
    )
    right_df = _with_salt(
        right_df,
        [on],
        spread=right_hot_hashes,
        spread_by=[right_id],
        copied=left_hot_hashes,
    )
    # The output is much larger than the inputs, so AQE must not coalesce partitions based on input size.
    num_partitions = get_shuffle_partitions(left_df)
    join_keys = [on, "_salt"]
    return (
        left_df.repartition(num_partitions, *join_keys)
        .join(right_df.repartition(num_partitions, *join_keys), join_keys)
        .drop("_salt")
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter ``df`` by ``keys_df`` so a small batch doesn't shuffle a large table. Unmatched rows may remain."""
    if is_broadcastable(df) or not is_broadcastable(keys_df):
        return df
    return df.join(keys_df, keys_df.columns, "left_semi").select(*df.columns)


def split_by_ids(df: DataFrame, ids_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``ids_df`` and rows that definitely don't.

    ``ids_df`` has one bigint column, with the same name as in ``df``. A Bloom filter of the ids is broadcast to avoid
    shuffling ``df``. Null is treated as a regular id. The filter's size is capped, so false positives become more
    frequent as more ids share it.
    """
    [id_column] = ids_df.columns
    flagged_df = with_possible_match(df, col(id_column), ids_df, "_possible")
    return flagged_df.filter("_possible").select(*df.columns), flagged_df.filter(
        "NOT _possible"
    ).select(*df.columns)


def with_possible_match(
    df: DataFrame, id_expr: Column, ids_df: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` that is false only if ``id_expr`` is not in ``ids_df``; see ``split_by_ids``."""
    lookup_id = col(ids_df.columns[0])
    num_words = min(
        ids_df.agg(approx_count_distinct(lookup_id)).first()[0] // 4 + 1,
        MAX_BITMAP_WORDS,
    )

    def get_word_index(value: Column) -> Column:
        return pmod(shiftright(xxhash64(value), 6), num_words).alias("_word")

    def get_bit_mask(value: Column) -> Column:
        return call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            xxhash64(value).bitwiseAND(63).cast("int"),
        )

    bitmap_df = ids_df.groupBy(get_word_index(lookup_id)).agg(
        bit_or(get_bit_mask(lookup_id)).alias("_bits")
    )
    joined_df = df.select("*", get_word_index(id_expr)).join(
        broadcast(bitmap_df), "_word", "left"
    )
    return joined_df.select(
        *df.columns,
        (coalesce("_bits", lit(0)).bitwiseAND(get_bit_mask(id_expr)) != 0).alias(
            flag_column
        ),
    )


def filter_by_key_range(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Filter ``df`` to the min/max range of the keys, which enables data skipping with Parquet statistics."""
    # Collect the bounds as strings, because timestamps would be converted through the session time zone.
    bounds = keys_df.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    return df.filter(
        col(column).between(
            *[lit(bound).cast(keys_df.schema[column].dataType) for bound in bounds]
        )
    )


def find_hot_key_hashes(keys_df: DataFrame) -> list[int]:
    """Return the hashes of keys that would each fill at least half a shuffle partition, estimated from a sample."""
    sample_df = keys_df.sample(SAMPLE_FRACTION, seed=0)
    return [
        key.key_hash
        for key in _collect_heavy_hitters(
            sample_df.selectExpr(_key_hash_expr(keys_df.columns), "1 AS weight")
        )
    ]


def _collect_heavy_hitters(keys_df: DataFrame, *extra_sum_columns: str) -> list[Row]:
    """Collect up to ``MAX_HOT_KEYS`` key hashes whose ``weight`` is at least half the average per partition."""
    totals_df = keys_df.rollup("key_hash").agg(
        *[F.sum(name).alias(name) for name in ("weight", *extra_sum_columns)]
    )
    # The rollup's grand total has a null hash, so it sorts first even on a tie.
    top_rows = totals_df.orderBy(desc("weight"), "key_hash").take(MAX_HOT_KEYS + 1)
    num_half_partitions = 2 * get_shuffle_partitions(keys_df)
    return [
        key
        for key in top_rows[1:]
        if key.weight * num_half_partitions >= top_rows[0].weight
    ]


def _with_salt(
    df: DataFrame,
    on: Sequence[str],
    spread: Sequence[int] = (),
    spread_by: Sequence[str] = (),
    copied: Sequence[int] = (),
) -> DataFrame:
    """Add ``_salt``: a hash-based salt for ``spread`` keys, one row per salt for ``copied`` keys, otherwise 0."""

    def build_hash_predicate(hashes: Sequence[int]) -> str:
        return f"xxhash64({', '.join(on)}) IN ({', '.join(f'{value}L' for value in hashes)})"

    num_salts = get_shuffle_partitions(df)
    salt_expr = "0"
    if spread:
        salt_expr = f"IF({build_hash_predicate(spread)}, CAST(pmod(xxhash64({', '.join(spread_by)}), {num_salts}) AS int), 0)"
    if copied:
        salt_expr = f"explode(IF({build_hash_predicate(copied)}, sequence(0, {num_salts - 1}), array({salt_expr})))"
    return df.withColumn("_salt", expr(salt_expr))


def _key_hash_expr(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(columns)}) AS key_hash"


def _to_column_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
