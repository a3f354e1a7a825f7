"""Utilities for spans: half-open ranges of bytes, words or lines to remove from a document."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from orderloom.llm.arrays import to_list_array

SPANS_TYPE = "array<struct<start: int, end: int>>"


def collect_spans_per_document(spans_df: DataFrame) -> DataFrame:
    """Aggregate into one ``spans`` array per ``doc_id``. The array size is bounded by the document's length."""
    return spans_df.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap_before = np.ones(len(starts) + 1, bool)
    has_gap_before[1:-1] = starts[1:] > ends[:-1]
    return starts[has_gap_before[:-1]], ends[has_gap_before[1:]]


def merge_spans_per_row(spans: pa.ListArray) -> pa.ListArray:
    """Apply ``merge_spans`` to each row's list of spans. Null lists become empty."""
    flat_spans = spans.flatten()
    row_keys = (
        np.repeat(
            np.arange(len(spans)), pc.list_value_length(spans).fill_null(0).to_numpy()
        )
        << 32
    )
    starts, ends = merge_spans(
        row_keys | flat_spans.field("start").to_numpy(),
        row_keys | flat_spans.field("end").to_numpy(),
    )
    merged = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return to_list_array(
        np.searchsorted(starts >> 32, np.arange(len(spans) + 1)), merged
    )


def iter_outside_spans(
    items: Sequence, spans: Sequence[dict[str, int]]
) -> Iterator[Sequence]:
    """Yield the slices of ``items`` before, between and after ``spans``, which must already be merged."""
    position = 0
    for span in spans:
        yield items[position : span["start"]]
        position = span["end"]
    yield items[position:]
