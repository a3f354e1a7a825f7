"""Remove duplicate lines. Repeated runs are detected by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

1. Select the minimum hash in each window of ``min_lines`` lines as a fingerprint. Identical runs select the same
   line, so every repeated run of that length is guaranteed to share a fingerprint with its first occurrence.
2. Join positions on their fingerprint and discard those whose fingerprint is unique.
3. Extend the remaining positions backwards and forwards over neighbouring lines. Positions match if they agree on
   ``min_lines`` lines, and all but the first occurrence are marked for removal. Matching by aggregation gives the same
   result as pairwise comparison, at linear cost even for a line that appears in a third of all documents.
4. Winnowing misses shorter repeats, such as a copied paragraph or a single line of boilerplate, so also fingerprint
   every line and every run of fewer than ``min_lines`` lines that has at least ``long_bytes`` bytes. Count these across
   the corpus, and mark all but the first occurrence of those that are long or frequent.
5. Merge overlapping or adjacent marked spans into maximal repeated runs and delete them.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, count, expr, size, struct

from orderloom.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    rolling_hashes,
    run_offsets,
    string_hashes,
    sliding_window_argmin,
    sliding_windows_per_group,
)
from orderloom.llm.frames import (
    Materializer,
    split_by_key_filter,
    select_id_and_text,
    intermediate_tables,
    join_with_prefilter,
    map_slices,
    deduplicate_by_id,
)
from orderloom.llm.spans import (
    SPANS_TYPE,
    merge_spans_per_row,
    iter_outside_spans,
    collect_spans_per_document,
)
from orderloom.llm.texts import WORD_PATTERN, Texts
from orderloom.operators.joins import salted_join
from orderloom.workspace import materialize

MIN_LINES = 3
LONG_RUN_BYTES = 20
FREQUENT_COPIES = 7
FINGERPRINTS_SCHEMA = (
    "doc_id bigint, fingerprint bigint, hashes array<bigint>, line_numbers array<int>"
)
SHORT_RUNS_SCHEMA = (
    "doc_id bigint, fingerprint bigint, min_copies int, start int, end int"
)


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    long_bytes: int = LONG_RUN_BYTES,
    frequent_copies: int = FREQUENT_COPIES,
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, and ``removed_runs`` as zero-based line ranges.

    A line is removed if it belongs to a run of at least ``min_lines`` lines that also starts earlier, either in a
    document with a smaller id or in the same document. Later copies of shorter runs, including single lines, are
    removed if they have at least ``long_bytes`` bytes excluding line feeds, or occur at least ``frequent_copies`` times
    in the corpus. Short, rare repeats, such as "Yes." in two texts, are treated as coincidental and kept.

    Lines are compared verbatim using 64-bit hashes, always against the original input. Lines without words neither
    count towards a run nor interrupt it, and are removed only when they fall inside one.

    Null and empty texts are unchanged, and long texts are never truncated. Rows with a null id are dropped, and rows
    with the same id are deduplicated by keeping the greatest text. Other columns are ignored, and empty input
    produces an empty result.
    """
    return _with_dedup_result(
        select_id_and_text(docs), min_lines, long_bytes, frequent_copies
    ).select("row.doc_id", "outcome.*")


def deduplicate_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    long_bytes: int = LONG_RUN_BYTES,
    frequent_copies: int = FREQUENT_COPIES,
) -> DataFrame:
    """Apply ``remove_repeated_lines``, preserving all columns and dropping documents that lose all their words."""
    is_emptied = (size("outcome.removed_runs") > 0) & ~col("outcome.text").rlike(
        WORD_PATTERN
    )
    cleaned_row = col("row").withField("text", col("outcome.text"))
    dedup_results = _with_dedup_result(docs, min_lines, long_bytes, frequent_copies)
    return (
        dedup_results.filter(~is_emptied)
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


def _with_dedup_result(
    docs: DataFrame, min_lines: int, long_bytes: int, frequent_copies: int
) -> DataFrame:
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    docs = deduplicate_by_id(docs)
    with intermediate_tables(docs.sparkSession) as store:
        texts = select_id_and_text(docs)
        positions = store(
            map_slices(texts, partial(_winnow, min_lines), FINGERPRINTS_SCHEMA)
        )
        short_runs = store(
            map_slices(
                texts,
                partial(_extract_short_runs, min_lines, long_bytes, frequent_copies),
                SHORT_RUNS_SCHEMA,
            )
        )
        duplicate_runs = _find_duplicate_matches(
            positions, min_lines, store
        ).unionByName(_find_duplicate_short_runs(short_runs, store))
        marks = materialize(collect_spans_per_document(duplicate_runs))
    # Marked non-deterministic only to stop the optimizer from evaluating the UDF twice when its result is filtered.
    delete_runs_udf = arrow_udf(
        _delete_runs, f"text string, removed_runs {SPANS_TYPE}"
    ).asNondeterministic()
    docs_with_spans = join_with_prefilter(
        docs.select("doc_id", struct("*").alias("row")), marks, "left"
    )
    return docs_with_spans.select(
        "row", delete_runs_udf(col("row.text").cast("string"), "spans").alias("outcome")
    )


def _winnow(min_lines: int, batch: pa.RecordBatch) -> list:
    """Return each winnowing fingerprint with up to ``min_lines - 1`` lines of context on either side."""
    texts = Texts(batch["text"])
    lines = texts.lines
    hashes = string_hashes(texts.data, lines.starts, lines.ends)
    windows, doc_indices = sliding_windows_per_group(lines.offsets, min_lines)
    selected_lines = sliding_window_argmin(hashes, min_lines)[windows]
    distinct_indices = run_offsets(selected_lines)[:-1]
    selected_lines = selected_lines[distinct_indices]
    doc_indices = doc_indices[distinct_indices]

    context_starts = np.maximum(
        selected_lines - min_lines + 1, lines.offsets[doc_indices]
    )
    context_lengths = (
        np.minimum(selected_lines + min_lines, lines.offsets[doc_indices + 1])
        - context_starts
    )
    context_indices = concat_ranges(context_starts, context_lengths)
    offsets = counts_to_offsets(context_lengths)
    hashes = hashes.view(np.int64)
    context = [
        to_list_array(offsets, values[context_indices])
        for values in (hashes, _line_numbers(texts))
    ]
    return [batch["doc_id"].take(doc_indices), hashes[selected_lines], *context]


def _extract_short_runs(
    min_lines: int, long_bytes: int, frequent_copies: int, batch: pa.RecordBatch
) -> list:
    """Return runs shorter than ``min_lines``, each with the occurrence count needed to treat it as a duplicate."""
    texts = Texts(batch["text"])
    lines = texts.lines
    line_numbers = _line_numbers(texts)
    line_indices = np.arange(len(line_numbers))
    max_run_lengths = np.minimum(
        lines.offsets[lines.owners + 1] - line_indices, min_lines - 1
    )
    starts = np.repeat(line_indices, max_run_lengths)
    ends = concat_ranges(line_indices + 1, max_run_lengths)
    byte_offsets = counts_to_offsets(lines.ends - lines.starts)
    is_long = byte_offsets[ends] - byte_offsets[starts] >= long_bytes
    # Every line of a frequent run is itself frequent, so multi-line runs only need a fingerprint if they are long.
    needs_fingerprint = is_long | (ends - starts == 1)
    starts = starts[needs_fingerprint]
    ends = ends[needs_fingerprint]
    min_copies = np.where(is_long[needs_fingerprint], 2, frequent_copies)
    hashes = rolling_hashes(
        string_hashes(texts.data, lines.starts, lines.ends), starts, ends
    ).view(np.int64)
    return [
        batch["doc_id"].take(lines.owners[starts]),
        hashes,
        min_copies,
        line_numbers[starts],
        line_numbers[ends - 1] + 1,
    ]


def _line_numbers(texts: Texts) -> np.ndarray:
    """Return the original line number, within its text, of each line that contains a word."""
    count_line_feeds_before = partial(np.searchsorted, texts.line_feeds)
    return (
        count_line_feeds_before(texts.lines.starts)
        - count_line_feeds_before(texts.offsets)[texts.lines.owners]
    )


def _find_duplicate_matches(
    positions: DataFrame, min_lines: int, store: Materializer
) -> DataFrame:
    duplicate_fingerprints = store(
        positions.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    positions, _ = split_by_key_filter(positions, duplicate_fingerprints, "fingerprint")
    candidates = salted_join(
        positions,
        duplicate_fingerprints,
        "fingerprint",
        "left_semi",
        spread_by="doc_id",
    )
    windows = candidates.selectExpr(
        "*", f"explode(sequence(0, size(hashes) - {min_lines})) AS skipped"
    )
    extended_runs = store(
        windows.selectExpr(
            "fingerprint",
            f"xxhash64(slice(hashes, skipped + 1, {min_lines})) AS extension",
            "doc_id",
            "line_numbers[skipped] AS start",
            f"line_numbers[skipped + {min_lines - 1}] + 1 AS end",
        )
    )
    return _exclude_first_occurrence(
        extended_runs, ["fingerprint", "extension"], "n > 1", store
    )


def _find_duplicate_short_runs(runs: DataFrame, store: Materializer) -> DataFrame:
    key_cols = ["fingerprint", "min_copies"]
    duplicate_condition = "n >= min_copies"
    duplicate_fingerprints = store(
        runs.groupBy(*key_cols)
        .agg(count("*").alias("n"))
        .filter(duplicate_condition)
        .select("fingerprint")
    )
    runs, _ = split_by_key_filter(runs, duplicate_fingerprints, "fingerprint")
    return _exclude_first_occurrence(runs, key_cols, duplicate_condition, store)


def _exclude_first_occurrence(
    runs: DataFrame, key_cols: list[str], duplicate_condition: str, store: Materializer
) -> DataFrame:
    """Return all but the first run in each ``key_cols`` group whose count ``n`` satisfies ``duplicate_condition``."""
    first_occurrences = runs.groupBy(*key_cols).agg(
        expr("min(struct(doc_id, start)) AS original"), count("*").alias("n")
    )
    matched = salted_join(
        runs,
        store(first_occurrences.filter(duplicate_condition)),
        key_cols,
        "inner",
        spread_by="doc_id",
    )
    return matched.filter("struct(doc_id, start) > original").select(
        "doc_id", "start", "end"
    )


def _delete_runs(texts: pa.Array, marks: pa.Array) -> pa.Array:
    runs = merge_spans_per_row(marks)
    cleaned_texts = texts.cast(pa.binary()).to_pylist()
    for row, spans in enumerate(runs.to_pylist()):
        if spans:
            cleaned_texts[row] = b"\n".join(
                line
                for part in iter_outside_spans(cleaned_texts[row].split(b"\n"), spans)
                for line in part
            )
    return pa.StructArray.from_arrays(
        [pa.array(cleaned_texts, pa.binary()).view(pa.string()), runs],
        ["text", "removed_runs"],
    )
