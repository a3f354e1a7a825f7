"""Shuffle each export's rows to the single task that writes its file.

Shuffling and sorting the feed's wide rows individually takes several times the size of the output files, and a large
export spills as much again. Adjacent rows are therefore serialized into chunks with columnar compression. Spark sorts
the chunks, and the writer sorts one block of row numbers at a time. Like the readers in ``footers``, the writer
accesses storage directly through Arrow.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright, xxhash64

from orderloom.operators.sizing import short_scans
from orderloom.sources.listing import encode_export_name

# A block spans 2^16 row numbers, which is also the approximate row group size.
BLOCK_BITS = 16


def write_temp_exports(feed: DataFrame, uri: str) -> list[Row]:
    """Write each ``export`` to a temporary file under ``uri``, with a random ``name`` so task retries don't collide."""

    # The helpers are nested so that they are serialized with the task and executors don't need the package installed.
    def deserialize_chunk(chunk: dict) -> pa.RecordBatch:
        batch = pa.ipc.open_stream(chunk["rows"]).read_next_batch()
        columns = [
            col.dictionary_decode() if pa.types.is_dictionary(col.type) else col
            for col in batch.columns
        ]
        return pa.record_batch(columns, batch.schema.names)

    def iter_row_groups(chunks: Iterable[dict]) -> Iterator[pa.Table]:
        tables, row_count = [], 0
        for _, block_chunks in groupby(chunks, itemgetter("block")):
            tables.append(pa.Table.from_batches(map(deserialize_chunk, block_chunks)))
            if (row_count := row_count + len(tables[-1])) >= 2**BLOCK_BITS:
                yield pa.concat_tables(tables)
                tables, row_count = [], 0
        if tables:
            yield pa.concat_tables(tables)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, folder = pyarrow.fs.FileSystem.from_uri(uri)
        chunks = (
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(len(batch))
        )
        for export, export_chunks in groupby(chunks, itemgetter("export")):
            row_groups = (
                table.sort_by("row_no").drop_columns("row_no")
                for table in iter_row_groups(export_chunks)
            )
            first_group = next(row_groups)
            temp_name = uuid.uuid4().hex
            with pq.ParquetWriter(
                f"{folder}/{temp_name}",
                first_group.schema,
                filesystem,
                compression="zstd",
                write_page_checksum=True,
            ) as writer:
                for row_group in chain([first_group], row_groups):
                    writer.write_table(row_group)
            yield pa.record_batch({"export": [export], "name": [temp_name]})

    with short_scans(feed.sparkSession):
        chunks_df = (
            _serialize_blocks(feed)
            .repartition("export")
            .sortWithinPartitions("export", "block")
        )
        return chunks_df.mapInArrow(
            write_partition, "export string, name string"
        ).collect()


def _serialize_blocks(feed: DataFrame) -> DataFrame:
    """Serialize consecutive rows with the same ``export`` and ``block`` to a compressed Arrow stream in ``rows``."""

    def serialize_chunk(batch: pa.RecordBatch) -> bytes:
        columns = [
            col.dictionary_encode() if pa.types.is_string(col.type) else col
            for col in batch.columns
        ]
        batch = pa.record_batch(columns, batch.schema.names)
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
            stream.write_batch(batch)
        return sink.getvalue().to_pybytes()

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys, payload = batch.select(["_export", "_block"]), batch.drop_columns(
                ["_export", "_block"]
            )
            offsets = sorted(
                {
                    0,
                    *(
                        end
                        for key in keys.columns
                        for end in pc.run_end_encode(key).run_ends.to_pylist()
                    ),
                }
            )
            chunks = pa.array(
                [
                    serialize_chunk(payload[start:end])
                    for start, end in pairwise(offsets)
                ],
                pa.binary(),
            )
            yield pa.record_batch(
                [*keys.take(offsets[:-1]).columns, chunks], ["export", "block", "rows"]
            )

    keys = {
        "_export": encode_export_name(F.col("file_name")),
        "_block": shiftright(expr("bigint(row_no)"), BLOCK_BITS),
    }
    sorted_df = (
        feed.withColumns(keys).drop("file_name").sortWithinPartitions(xxhash64(*keys))
    )
    return sorted_df.mapInArrow(
        serialize_partition, "export string, block bigint, rows binary"
    )
