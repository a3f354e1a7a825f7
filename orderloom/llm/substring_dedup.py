"""Deduplicate passages across documents using Rabin-Karp hashes of sliding word windows.

Windows are hash-partitioned into buckets (cells) and grouped by hash. Occurrences in the document with the lowest id
are retained and the rest are marked as duplicates, which are then merged into maximal spans per document.

Shuffling one row per window would cost several times the corpus size, so each sender serializes all its windows for a
cell into one binary payload (the ``parcel`` column). To avoid small payloads, a sender writes to at most ``fan_out``
cells; a corpus that needs more cells takes a second or third shuffle round (hop). Windows are deduplicated locally
before every hop to limit skew: even a passage found in a third of all documents reaches its cell only once per sender.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from orderloom.llm.arrays import (
    rolling_hashes,
    run_offsets,
    splitmix64,
    string_hashes,
    sliding_windows_per_group,
)
from orderloom.llm.frames import (
    arrow_schema,
    to_record_batch,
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
from orderloom.llm.texts import Texts
from orderloom.operators.sizing import get_shuffle_partitions
from orderloom.workspace import materialize

WINDOW_WORDS = 50
CELL_BYTES = 3 << 20
FAN_OUT = 2048
ROUTE_BASE = 0xD6E8FEB86659FD93

WINDOW_DTYPE = np.dtype(
    [("hash", "<u8"), ("doc_id", "<i8"), ("start", "<i4"), ("route", "<u4")]
)
# Each row is either a payload of unresolved windows or a run of consecutive duplicate windows in one document.
MESSAGE_SCHEMA = "cell bigint, parcel binary, doc_id bigint, start int, last int"


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    cell_bytes: int = CELL_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove passages that also occur in a document with a lower id.

    Returns ``doc_id``, ``n_words``, the remaining ``text``, and ``removed_spans`` as ranges of 0-based word indices.

    A word and its trailing whitespace are removed if the word is in a window of ``window_words`` words that also
    occurs in a document with a lower id. Windows are compared on the original input. Two windows match if one hash
    routes them to the same cell and a second, 64-bit hash is equal, so the false positive rate stays near 1e-13 per
    window regardless of corpus size. ``cell_bytes`` (text bytes per cell) and ``fan_out`` only tune the shuffle.

    Null, empty and short texts are unchanged, and long texts are never truncated. Rows with a null id are dropped,
    and rows that share an id are deduplicated to the text that sorts last. Other columns are ignored, and empty input
    returns an empty result.
    """
    if window_words < 1 or fan_out < 2:
        raise ValueError("window_words must be at least 1 and fan_out at least 2")
    docs = deduplicate_by_id(select_id_and_text(docs))
    corpus_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = get_shuffle_partitions(docs)
    num_cells = max(4 * num_partitions, math.ceil(corpus_bytes / cell_bytes))
    num_hops = math.ceil(math.log(num_cells, fan_out))
    routing = _Routing(
        math.ceil(num_cells ** (1 / num_hops)), num_hops, arrow_schema(MESSAGE_SCHEMA)
    )

    # Sort so that a retried task builds the same batches and therefore emits the same payloads.
    route_batch = partial(_route_windows, routing, window_words)
    messages_df = map_slices(
        docs.sortWithinPartitions("doc_id"),
        route_batch,
        MESSAGE_SCHEMA,
        max_bytes=cell_bytes,
    )
    for hop in range(1, num_hops + 1):
        # Cells are equal in size, so round-robin assignment balances partitions better than hash partitioning.
        partitioned_df = messages_df.withColumn(
            "task", (col("cell") % num_partitions).cast("int")
        ).repartitionById(num_partitions, "task")
        messages_df = partitioned_df.groupBy("task", "cell").applyInArrow(
            routing.receiver(is_last=hop == num_hops), MESSAGE_SCHEMA
        )
    with intermediate_tables(docs.sparkSession):
        duplicates_df = messages_df.selectExpr(
            "doc_id", "start", f"last + {window_words} AS end"
        )
        spans_df = materialize(
            collect_spans_per_document(duplicates_df.repartition("doc_id"))
        )
    schema = f"doc_id bigint, n_words bigint, text string, removed_spans {SPANS_TYPE}"
    return map_slices(
        join_with_prefilter(docs, spans_df, "left"), _remove_passages, schema
    )


@dataclass(frozen=True)
class _Routing:
    """Multi-hop shuffle routing.

    Cell ids have ``hops`` digits in base ``radix``. Each hop shifts one digit of a window's route into its cell id.
    """

    radix: int
    hops: int
    schema: pa.Schema

    @property
    def cells(self) -> int:
        return self.radix**self.hops

    def receiver(self, is_last: bool):
        def process_cell(messages: pa.Table) -> pa.Table:
            retained, duplicates = _split_first_and_duplicates(
                _deserialize_windows(messages["parcel"].drop_null().to_pylist())
            )
            forwarded = (
                [] if is_last else [self.parcels(messages["cell"][0].as_py(), retained)]
            )
            passthrough = (
                messages.filter(messages["parcel"].is_null())
                .drop_columns("task")
                .cast(self.schema)
                .to_batches()
            )
            return pa.Table.from_batches(
                [*forwarded, self.findings(duplicates), *passthrough], self.schema
            )

        return process_cell

    def parcels(self, source_cell: int, windows: np.ndarray) -> pa.RecordBatch:
        windows["route"], digits = np.divmod(windows["route"], self.radix)
        order = np.argsort(digits.astype(np.min_scalar_type(self.radix)), kind="stable")
        windows, digits = windows.take(order), digits[order]
        offsets = run_offsets(digits)
        target_cells = (
            source_cell * self.radix + digits[offsets[:-1]].astype(np.int64)
        ) % self.cells
        payloads = [
            _serialize_windows(windows[start:end])
            for start, end in zip(offsets[:-1], offsets[1:])
        ]
        return to_record_batch(
            [target_cells, payloads, *[pa.nulls(len(target_cells))] * 3], self.schema
        )

    def findings(self, duplicates: np.ndarray) -> pa.RecordBatch:
        duplicates = duplicates.take(
            np.lexsort([duplicates["start"], duplicates["doc_id"]])
        )
        offsets = run_offsets(
            duplicates["doc_id"], duplicates["start"] - np.arange(len(duplicates))
        )
        first = duplicates[offsets[:-1]]
        last = duplicates[offsets[1:] - 1]
        columns = [
            self.home_of(first["doc_id"]),
            pa.nulls(len(first)),
            first["doc_id"],
            first["start"],
            last["start"],
        ]
        return to_record_batch(columns, self.schema)

    def home_of(self, doc_ids: np.ndarray) -> np.ndarray:
        return (splitmix64(doc_ids.view(np.uint64)) % self.cells).astype(np.int64)


def _route_windows(routing: _Routing, window_words: int, batch: pa.RecordBatch) -> list:
    texts = Texts(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    words = texts.words
    word_hashes = string_hashes(texts.data, words.starts, words.ends)
    starts, text_indices = sliding_windows_per_group(words.offsets, window_words)
    windows = np.empty(len(starts), WINDOW_DTYPE)
    windows["hash"] = rolling_hashes(word_hashes, starts, starts + window_words)
    windows["route"] = (
        splitmix64(
            rolling_hashes(word_hashes, starts, starts + window_words, ROUTE_BASE)
        )
        % routing.cells
    )
    windows["doc_id"], windows["start"] = (
        doc_ids[text_indices],
        starts - words.offsets[text_indices],
    )
    retained, duplicates = _split_first_and_duplicates(windows)
    source_cell = int(routing.home_of(doc_ids[:1])[0])
    return pa.concat_batches(
        [routing.parcels(source_cell, retained), routing.findings(duplicates)]
    ).columns


def _split_first_and_duplicates(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split windows into those with the lowest ``doc_id`` for their hash and the rest, preserving input order."""
    hashes = np.ascontiguousarray(windows["hash"])
    order = np.argsort(hashes)
    offsets = run_offsets(hashes[order])
    doc_ids = windows["doc_id"][order]
    is_duplicate = np.zeros(len(windows), bool)
    is_duplicate[
        order[
            doc_ids
            > np.repeat(np.minimum.reduceat(doc_ids, offsets[:-1]), np.diff(offsets))
        ]
    ] = True
    return windows.compress(~is_duplicate), windows.compress(is_duplicate)


def _serialize_windows(windows: np.ndarray) -> bytes:
    """Serialize windows with byte stream split encoding so that unused high bytes compress well in the shuffle."""
    return windows.view(np.uint8).reshape(-1, WINDOW_DTYPE.itemsize).T.tobytes()


def _deserialize_windows(payloads: list[bytes]) -> np.ndarray:
    byte_planes = [
        np.frombuffer(payload, np.uint8).reshape(WINDOW_DTYPE.itemsize, -1)
        for payload in payloads
    ]
    return np.frombuffer(
        b"".join(plane.T.tobytes() for plane in byte_planes), WINDOW_DTYPE
    )


def _remove_passages(batch: pa.RecordBatch) -> list:
    removed_spans = merge_spans_per_row(batch["spans"])
    texts = Texts(batch["text"])
    output_texts = batch["text"].cast(pa.binary()).to_pylist()
    words = texts.words
    for row, spans in enumerate(removed_spans.to_pylist()):
        if spans:
            word_starts = (
                words.starts[words.offsets[row] : words.offsets[row + 1]]
                - texts.offsets[row]
            )
            byte_offsets = np.append(word_starts, len(output_texts[row]))
            byte_spans = [
                {"start": byte_offsets[span["start"]], "end": byte_offsets[span["end"]]}
                for span in spans
            ]
            output_texts[row] = b"".join(
                iter_outside_spans(output_texts[row], byte_spans)
            )
    return [
        batch["doc_id"],
        words.counts,
        pa.array(output_texts, pa.binary()).view(pa.string()),
        removed_spans,
    ]
