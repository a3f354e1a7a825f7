"""Remove all long duplicate byte substrings, using suffix sorting with bucket-pointer refinement.

Suffixes with a common prefix of ``min_bytes`` bytes are adjacent in the suffix array, so sorting is only needed to
that depth, and only for suffixes that are not yet in a singleton bucket (Schürmann and Stoye, "An incomplex
algorithm for fast suffix array construction", 2007). There are two phases:

- Spark partitions the suffixes into *shards* by minimizer, the q-gram with the smallest hash in their first
  ``min_bytes`` bytes. Suffixes with the same prefix share a shard, as do most consecutive suffixes, which are shuffled
  as one excerpt. Shards whose minimizer occurs only once are skipped, and identical excerpts are deduplicated before
  sorting. Shards too large for one task are repartitioned using longer q-grams.
- Each task takes whole shards, buckets their suffixes by leading q-gram, and refines each bucket by sorting on the
  bucket pointers at later offsets. The updated pointers are the sort keys of the next level, which doubles the depth.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, make_valid_utf8, struct

from orderloom.llm.arrays import (
    HASH_BASE,
    rolling_hashes,
    run_offsets,
    sliding_window_argmin,
    sliding_windows_per_group,
)
from orderloom.llm.frames import (
    Materializer,
    select_id_and_text,
    intermediate_tables,
    join_with_prefilter,
    map_slices,
    deduplicate_by_id,
)
from orderloom.llm.spans import (
    SPANS_TYPE,
    merge_spans,
    merge_spans_per_row,
    iter_outside_spans,
    collect_spans_per_document,
)
from orderloom.llm.texts import Texts
from orderloom.operators.joins import salted_join
from orderloom.workspace import materialize

MIN_BYTES = 400
SHARD_BYTES = 1 << 18
# Number of bytes hashed at a time. Hashing uses about 60 times this much memory.
CHUNK_BYTES = 1 << 18
# Two bucket pointers and a position are packed into one 64-bit sort key.
POSITION_BITS = 21
LEADING_BYTES = 5

# Each text is an excerpt starting at document offset ``origin``. A run's ``start`` and ``end`` are also document offsets.
# Each run row represents ``copies`` consecutive identical runs, the last of which ends at ``last_end``.
RUNS_SCHEMA = "doc_id bigint, origin int, start int, end int, last_end int, shard bigint, digest binary, copies bigint"
EXCERPTS_SCHEMA = (
    "doc_id bigint, origin int, text binary, shard bigint, oversized boolean"
)


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove duplicate substrings of at least ``min_bytes`` bytes from the documents.

    Returns ``doc_id``, ``n_bytes``, ``removed_spans`` (maximal byte ranges), ``kept_bytes`` and ``text`` (the kept
    bytes, decoded).

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes``-byte substring that also occurs at another
    position in any document. All occurrences are removed, including overlapping ones. Duplicates are detected on the
    original input and never span documents. In ``text``, partially removed characters become U+FFFD. ``shard_bytes``
    limits how much is sorted at once and does not affect the result.

    Null text is treated as empty, and long texts are never truncated. Rows with a null id are dropped, and rows that
    share an id are deduplicated by keeping the greatest text. Other columns are ignored, and empty input produces an
    empty result.
    """
    if min_bytes < 1 or max(shard_bytes, 2 * min_bytes) >= 1 << POSITION_BITS:
        raise ValueError(
            "min_bytes must lie between 1 and 1 MiB, and shard_bytes below 2 MiB"
        )
    docs = deduplicate_by_id(select_id_and_text(docs)).selectExpr(
        "doc_id", "CAST(coalesce(text, '') AS binary) AS text"
    )
    with intermediate_tables(docs.sparkSession) as persist:
        repeated_spans = _find_repeated_spans(
            _split_into_chunks(docs, min_bytes),
            min_bytes,
            max(min_bytes // 4, 1),
            shard_bytes,
            persist,
        )
        spans = materialize(collect_spans_per_document(repeated_spans))
    schema = (
        f"doc_id bigint, n_bytes bigint, removed_spans {SPANS_TYPE}, kept_bytes binary"
    )
    cleaned_docs = map_slices(
        join_with_prefilter(docs, spans, "left"), _remove_spans, schema
    )
    return cleaned_docs.withColumn(
        "text", make_valid_utf8(col("kept_bytes").cast("string"))
    )


def _split_into_chunks(docs: DataFrame, depth: int) -> DataFrame:
    """Split long texts into overlapping chunks so that each ``depth``-byte window falls in exactly one chunk."""
    chunks = docs.selectExpr(
        "*",
        f"explode(sequence(0, greatest(length(text) - {depth}, 0), {CHUNK_BYTES})) AS origin",
    )
    return chunks.withColumn(
        "text", expr(f"substring(text, origin + 1, {CHUNK_BYTES + depth - 1})")
    )


def _find_repeated_spans(
    texts: DataFrame, depth: int, gram: int, shard_bytes: int, persist: Materializer
) -> DataFrame:
    """Return spans (``doc_id``, ``start``, ``end``) that together cover the repeated substrings in ``texts``."""
    runs = persist(
        map_slices(
            texts,
            partial(_partition_suffixes, depth, gram),
            RUNS_SCHEMA,
            max_bytes=CHUNK_BYTES,
        )
    )
    candidate_shards = persist(
        runs.groupBy("shard")
        .agg(F.sum("copies").alias("n"))
        .filter("n > 1")
        .select("shard")
    )
    runs = persist(
        salted_join(runs, candidate_shards, "shard", "left_semi", spread_by="doc_id")
    )

    representative_run = F.min(
        struct("doc_id", "origin", "start", "end", "shard")
    ).alias("run")
    distinct_runs = persist(
        runs.groupBy("digest")
        .agg(representative_run, F.sum("copies").alias("n"))
        .select("digest", "n", "run.*")
    )
    duplicate_runs = salted_join(
        runs,
        distinct_runs.filter("n > 1").select("digest"),
        "digest",
        "left_semi",
        spread_by="doc_id",
    )

    excerpts = persist(
        _find_candidate_excerpts(texts, distinct_runs, shard_bytes, persist)
    )
    needs_resharding = col("oversized") & lit(gram < depth)
    spans = _sort_shards(excerpts.filter(~needs_resharding), depth).union(
        duplicate_runs.select("doc_id", "start", "last_end")
    )
    oversized_excerpts = excerpts.filter(needs_resharding).select(
        "doc_id", "origin", "text"
    )
    if oversized_excerpts.isEmpty():
        return spans
    return spans.union(
        _find_repeated_spans(
            oversized_excerpts,
            depth,
            depth - (depth - gram) // 20,
            shard_bytes,
            persist,
        )
    )


def _partition_suffixes(depth: int, gram: int, batch: pa.RecordBatch) -> list:
    """Group consecutive suffixes with the same minimizer position into runs, and assign each run a shard."""
    texts = Texts(batch["text"])
    suffixes, row_indices = sliding_windows_per_group(texts.offsets, depth)
    hashes = (
        rolling_hashes(
            texts.data, slice(max(len(texts.data) - gram + 1, 0)), slice(gram, None)
        )
        * HASH_BASE
    )
    minimizer_positions = sliding_window_argmin(hashes, depth - gram + 1)[suffixes]
    run_bounds = run_offsets(minimizer_positions)
    starts = suffixes[run_bounds[:-1]]
    ends = suffixes[run_bounds[1:] - 1] + depth
    data = memoryview(texts.data)
    digests = np.array(
        [
            xxhash.xxh3_128_digest(data[a:b])
            for a, b in zip(starts.tolist(), ends.tolist())
        ],
        object,
    )

    # Periodic text repeats the same run once per period, so pre-aggregate the repeats before the shuffle.
    group_bounds = run_offsets(digests, row_indices[run_bounds[:-1]])
    first = group_bounds[:-1]
    last = group_bounds[1:] - 1
    shards, row_indices = (
        hashes[minimizer_positions[run_bounds[first]]].view(np.int64),
        row_indices[run_bounds[first]],
    )
    origins = batch["origin"].to_numpy()[row_indices]
    bounds = [
        positions + origins - texts.offsets[row_indices]
        for positions in (starts[first], ends[first], ends[last])
    ]
    return [
        batch["doc_id"].take(row_indices),
        origins,
        *bounds,
        shards,
        digests[first],
        np.diff(group_bounds),
    ]


def _find_candidate_excerpts(
    texts: DataFrame, distinct_runs: DataFrame, shard_bytes: int, persist: Materializer
) -> DataFrame:
    """Extract the bytes of the distinct runs in shards where a run with no exact duplicate may still partially match."""
    shard_flags = distinct_runs.groupBy("shard").agg(
        expr("count(*) > 1 AND min(n) = 1 AS undecided"),
        expr(f"sum(end - start) > {shard_bytes} AS oversized"),
    )
    candidate_runs = salted_join(
        distinct_runs,
        persist(shard_flags.filter("undecided")),
        "shard",
        "inner",
        spread_by="doc_id",
    )
    runs_per_text = candidate_runs.groupBy("doc_id", "origin").agg(
        expr("collect_list(struct(start, end, shard, oversized)) AS runs")
    )
    return map_slices(
        join_with_prefilter(texts, persist(runs_per_text), "inner", ["origin"]),
        _extract_excerpts,
        EXCERPTS_SCHEMA,
    )


def _extract_excerpts(batch: pa.RecordBatch) -> list:
    texts = Texts(batch["text"])
    runs = batch["runs"].flatten()
    row_indices = np.repeat(np.arange(len(batch)), batch["runs"].value_lengths())
    shift = (texts.offsets[:-1] - batch["origin"].to_numpy())[row_indices]
    starts, ends, shards, oversized = runs.flatten()
    data = texts.data.tobytes()
    bounds = zip((shift + starts).tolist(), (shift + ends).tolist())
    return [
        batch["doc_id"].take(row_indices),
        starts,
        [data[start:end] for start, end in bounds],
        shards,
        oversized,
    ]


def _sort_shards(excerpts: DataFrame, depth: int) -> DataFrame:
    def find_duplicate_spans(batch: pa.RecordBatch) -> list:
        doc_ids, origins, column = batch["excerpts"].flatten().flatten()
        texts = Texts(column)
        positions = find_duplicate_suffixes(texts, depth)
        starts, ends = (
            merge_spans(positions, positions + 1)
            if depth > 1
            else (positions, positions + 1)
        )
        excerpt_indices = np.searchsorted(texts.offsets, starts, "right") - 1
        shift = origins.to_numpy()[excerpt_indices] - texts.offsets[excerpt_indices]
        return [doc_ids.take(excerpt_indices), starts + shift, ends + depth - 1 + shift]

    by_shard = excerpts.repartition("shard").groupBy("shard")
    shards = by_shard.agg(
        expr("collect_list((doc_id, origin, text)) AS excerpts"),
        expr("sum(length(text)) AS n"),
    )
    schema = "doc_id bigint, start int, end int"
    return map_slices(
        shards,
        find_duplicate_spans,
        schema,
        sizes=lambda batch: batch["n"].to_numpy(),
        max_bytes=1 << 16,
    )


def find_duplicate_suffixes(texts: Texts, depth: int) -> np.ndarray:
    """Return the positions of suffixes whose ``depth``-byte prefix is not unique, in suffix array order."""
    prefix_length = min(LEADING_BYTES, depth)
    size = len(texts.data)
    remaining_bytes = np.repeat(texts.offsets[1:], np.diff(texts.offsets)) - np.arange(
        size
    )
    # Suffixes in singleton buckets get pointer 0: any suffix that reaches one at a later offset is also unique.
    pointers = np.zeros(size, np.uint64)

    def refine_buckets(
        suffixes: np.ndarray, keys: np.ndarray, sorted_depth: int
    ) -> np.ndarray:
        entries = np.sort(keys << POSITION_BITS | suffixes.view(np.uint64))
        keys = entries >> POSITION_BITS
        is_bucket_start = np.ones(len(keys) + 1, bool)
        is_bucket_start[1:-1] = keys[1:] != keys[:-1]
        is_tied = ~(is_bucket_start[:-1] & is_bucket_start[1:])
        suffixes = (entries[is_tied] & (1 << POSITION_BITS) - 1).view(np.int64)
        if sorted_depth == depth or not len(suffixes):
            return suffixes
        pointers.fill(0)
        pointers[suffixes] = np.cumsum(is_bucket_start[:-1][is_tied], dtype=np.uint64)
        offset = min(sorted_depth, depth - sorted_depth)
        buckets = pointers[:-offset]
        offset_buckets = pointers[offset:]
        suffixes = np.flatnonzero(
            (buckets > 0)
            & (offset_buckets > 0)
            & (remaining_bytes[:-offset] >= sorted_depth + offset)
        )
        return refine_buckets(
            suffixes,
            buckets[suffixes] << POSITION_BITS | offset_buckets[suffixes],
            sorted_depth + offset,
        )

    grams = np.zeros(size, np.uint64)
    for offset in range(min(prefix_length, size)):
        grams <<= 8
        grams[: size - offset] |= texts.data[offset:]
    candidate_suffixes = np.flatnonzero(remaining_bytes >= prefix_length)
    return refine_buckets(candidate_suffixes, grams[candidate_suffixes], prefix_length)


def _remove_spans(batch: pa.RecordBatch) -> list:
    removed_spans = merge_spans_per_row(batch["spans"])
    texts = batch["text"].to_pylist()
    kept_bytes = [
        b"".join(iter_outside_spans(text, spans))
        for text, spans in zip(texts, removed_spans.to_pylist())
    ]
    return [batch["doc_id"], [len(text) for text in texts], removed_spans, kept_bytes]
