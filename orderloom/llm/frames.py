"""DataFrame helpers shared by the operators: id deduplication, intermediate tables and size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, isnotnull, max_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.llm.arrays import counts_to_offsets
from orderloom.operators.joins import salted_join
from orderloom.workspace import materialize, scratch_folder

Materializer = Callable[[DataFrame], DataFrame]

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 13
FILTER_WORDS = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def deduplicate_by_id(
    rows: DataFrame, id_column: str = "doc_id", value_column: str = "text"
) -> DataFrame:
    """Return ``rows`` with unique, non-null ids, as required by operators that compare rows.

    Rows with a null id are dropped. For duplicate ids, the row with the greatest ``value_column`` is kept. Only the
    ids and the rows with duplicate ids are shuffled.
    """
    rows = rows.where(isnotnull(id_column))
    packed_df = rows.select(col(id_column).alias("id"), struct("*").alias("row"))
    duplicate_ids = packed_df.groupBy("id").count().where("count > 1").select("id")
    if duplicate_ids.isEmpty():
        return rows
    duplicate_ids = materialize(duplicate_ids)
    packed_df = packed_df.withColumn("spread", col("row").cast("string"))
    unique_df = salted_join(
        packed_df, duplicate_ids, "id", "left_anti", spread_by="spread"
    )
    duplicates = salted_join(
        packed_df, duplicate_ids, "id", "left_semi", spread_by="spread"
    )
    deduped_df = duplicates.groupBy("id").agg(
        max_by("row", struct(col("row")[value_column], "spread")).alias("row")
    )
    return unique_df.select("row").union(deduped_df.select("row")).select("row.*")


def join_with_prefilter(
    docs: DataFrame, lookup_df: DataFrame, how: str, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Join on ``doc_id`` to a materialized table covering some documents, prefiltering to avoid shuffling the rest."""
    candidates, unmatched_df = split_by_key_filter(docs, lookup_df, "doc_id")
    joined_df = candidates.join(lookup_df, ["doc_id", *extra_keys], how)
    if unmatched_df is None or how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def split_by_key_filter(
    rows: DataFrame, keys: DataFrame, column: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into possible matches and definite non-matches with ``keys`` on the integer ``column``.

    ``keys`` should be materialized. Its hashes are broadcast as a Bloom-style bitmap of at most ``FILTER_WORDS`` rows.
    Returns ``(rows, None)`` if the keys would saturate the bitmap.
    """
    if (n_keys := keys.count()) > 32 * FILTER_WORDS:
        return rows, None
    key_hash = f"xxhash64(CAST({column} AS bigint))"
    n_words = min(n_keys // 2 + 1, FILTER_WORDS)
    word_index = expr(f"pmod({key_hash} >> 6, {n_words}) AS word")
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = keys.groupBy(word_index).agg(expr(f"bit_or({bit_mask}) AS bits"))
    probed_df = rows.select("*", word_index).join(broadcast(bitmap), "word", "left")
    might_match = expr(f"coalesce(bits, 0) & {bit_mask} != 0")
    return probed_df.where(might_match).select(*rows.columns), probed_df.where(
        ~might_match
    ).select(*rows.columns)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame in a shared scratch folder, which is cleaned up on exit.

    A materialized table no longer needs its upstream shuffle files, so Spark is configured to delete them eagerly
    instead of waiting for garbage collection.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_folder(spark) as folder:
            yield partial(materialize, folder=folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> np.ndarray:
    return pc.binary_length(batch[column]).fill_null(0).to_numpy()


def iter_slices(sizes: np.ndarray, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices limited by ``max_bytes`` and ``SLICE_ROWS``. An oversized row gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + SLICE_ROWS)
        yield slice(start, end)
        start = end


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from lists, NumPy arrays or Arrow arrays, casting them to the types in ``schema``."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    sizes: Callable[[pa.RecordBatch], np.ndarray] = text_bytes,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns the columns of ``schema``, to size-bounded slices of each Arrow batch.

    Task memory then scales with ``max_bytes`` or the largest row, regardless of Spark's batch size. Batches are copied
    several times on the way to Python, so this also lowers the session's batch size unless it is already configured.
    """
    if rows.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        rows.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    target_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(sizes(batch), max_bytes):
                yield to_record_batch(func(batch[row_slice]), target_schema)

    return rows.mapInArrow(process_batches, schema)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "CAST(text AS string) AS text"
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows via Arrow, so executors can read it without starting Python workers."""
    target_schema = arrow_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(target_schema.names, row)) for row in rows], target_schema
        ),
        schema,
    )
