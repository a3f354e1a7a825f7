"""Find near-duplicate entries in the address dictionary as candidates for a central rename."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from orderloom.functions.text import normalize_text
from orderloom.operators.joins import salted_join
from orderloom.operators.sizing import get_shuffle_partitions
from orderloom.plans.loading import build_id_lookup
from orderloom.workspace import materialize

# Base of the polynomial hash modulo 2^64. Any large odd number works.
HASH_BASE = 0x9E3779B97F4A7C15
# A character's hash weight is its code point plus one. The wildcard's weight exceeds that of any character.
WILDCARD_WEIGHT = 0x110001
BYTES_PER_CHUNK = 2**19


def with_order_counts(addresses: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``order_count``, the number of orders for each address."""
    order_counts = orders.groupBy("address_id").agg(count("*").alias("order_count"))
    return addresses.join(order_counts, "address_id", "left").fillna(0, ["order_count"])


def find_spelling_groups(addresses: DataFrame, orders: DataFrame) -> DataFrame:
    """Find groups of addresses that differ only in case, whitespace or Unicode form.

    ``keep_id`` is the proposed canonical address: the one with the most orders, with ties broken by lowest (oldest) id.
    """
    normalized = addresses.filter("address IS NOT NULL").select(
        "address_id", normalize_text(col("address")).alias("plain")
    )
    entries = materialize(with_order_counts(normalized, orders))
    groups = entries.groupBy("plain").agg(
        expr("min_by(address_id, (-order_count, address_id)) AS keep_id"),
        expr("count(*) AS group_size"),
    )
    members = salted_join(
        entries,
        groups.filter("group_size > 1"),
        "plain",
        "inner",
        spread_by="address_id",
    )
    return members.select("address_id", "keep_id", "group_size", "order_count")


def find_one_edit_pairs(addresses: DataFrame) -> DataFrame:
    """Find all address pairs that differ by one insertion, deletion or substitution of a non-digit character.

    Two strings form such a pair if and only if they match the same single-wildcard pattern. Using the pattern as the
    join key therefore yields only true matches, and the cost scales with the string lengths and the output size.
    """
    non_null = addresses.filter("address IS NOT NULL")
    id_lookup = build_id_lookup(non_null).toDF("address", "text_id")
    entries = materialize(
        salted_join(non_null, id_lookup, "address", spread_by="address_id")
    )
    patterns = _wildcard_patterns(
        entries.filter("address_id = text_id").select("text_id", "address")
    )

    # Force a sort-merge join: the planner estimates the patterns' size from the input and could broadcast them.
    pairs = materialize(
        patterns.hint("merge")
        .toDF("a", "a_place", "pattern")
        .join(patterns.toDF("b", "b_place", "pattern"), "pattern")
        .filter("a < b")
        .groupBy("a", "b")
        .agg(expr("min(least(a_place, b_place)) AS place"))
    )
    for side in ("a", "b"):
        side_addresses = entries.selectExpr(
            f"text_id AS {side}", f"address_id AS {side}_id", f"address AS {side}_text"
        )
        pairs = salted_join(
            side_addresses, pairs, side, "inner", spread_by=f"{side}_id"
        )

    suffix_length = "greatest(length(a_text), length(b_text)) - place - 1"
    length_diff = "(length(b_text) - length(a_text)) * IF(a_id < b_id, 1, -1)"
    # Verify each pair against the original strings to rule out hash collisions.
    verified = pairs.filter(
        f"abs({length_diff}) <= 1 AND left(a_text, place) = left(b_text, place) "
        f"AND right(a_text, {suffix_length}) = right(b_text, {suffix_length})"
    )
    return verified.selectExpr(
        "least(a_id, b_id) AS left_id",
        "greatest(a_id, b_id) AS right_id",
        f"CASE {length_diff} WHEN 0 THEN 'replace' WHEN 1 THEN 'insert' ELSE 'remove' END AS edit",
    )


def _wildcard_patterns(texts: DataFrame) -> DataFrame:
    """Hash each string with a wildcard inserted, or substituted for a non-digit, at each position (``place``).

    Prefix sums give all of a string's hashes in linear time; Spark's built-ins would rehash it for each position.
    """

    def hash_patterns(chunk: pa.RecordBatch) -> pa.RecordBatch:
        # Append a zero-weight NUL sentinel so that a wildcard can be inserted after the last character.
        padded = [text + "\0" for text in chunk["address"].to_pylist()]
        lengths = np.array([len(text) for text in padded])
        end_offsets = lengths.cumsum()
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        weights = code_points.astype(np.uint64) + 1
        weights[end_offsets - 1] = 0
        positions = np.arange(end_offsets[-1]) - np.repeat(
            end_offsets - lengths, lengths
        )
        powers = np.full(lengths.max(), HASH_BASE, np.uint64).cumprod()[positions]
        terms = weights * powers
        wildcard_terms = np.uint64(WILDCARD_WEIGHT) * powers

        prefix_sums = terms.cumsum() - terms
        prefix_hashes = prefix_sums - np.repeat(
            prefix_sums[end_offsets - lengths], lengths
        )
        full_hashes = np.repeat(prefix_hashes[end_offsets - 1], lengths)
        replaceable = (weights > 0) & (
            (code_points < ord("0")) | (code_points > ord("9"))
        )
        text_ids = np.repeat(chunk["text_id"].to_numpy(), lengths)
        insertion_hashes = (
            prefix_hashes
            + wildcard_terms
            + (full_hashes - prefix_hashes) * np.uint64(HASH_BASE)
        )
        substitution_hashes = full_hashes - terms + wildcard_terms
        return pa.record_batch(
            {
                "text_id": np.concatenate([text_ids, text_ids[replaceable]]),
                "place": np.concatenate([positions, positions[replaceable]]).astype(
                    np.int32
                ),
                "pattern": np.concatenate(
                    [insertion_hashes, substitution_hashes[replaceable]]
                ).view(np.int64),
            }
        )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_rows = max(1, len(batch) * BYTES_PER_CHUNK // max(1, batch.nbytes))
            yield from (
                hash_patterns(batch.slice(start, chunk_rows))
                for start in range(0, len(batch), chunk_rows)
            )

    # Repartition first, because each string expands to about two rows per character.
    repartitioned = texts.repartition(get_shuffle_partitions(texts), "text_id")
    return repartitioned.mapInArrow(
        expand_batches, "text_id bigint, place int, pattern bigint"
    )
