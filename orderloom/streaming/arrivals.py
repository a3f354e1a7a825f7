"""Streaming sources for landing folders. Exports should appear atomically, so write them elsewhere and move them in."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from orderloom.files import FileSystem, to_arrow_uri, literal_path
from orderloom.plans.file_runs import FileLoadRunner, LoadFunction
from orderloom.schema import FEED_COLUMNS, POSITION_COLUMNS, to_ddl
from orderloom.sources.feed import FeedFolder, without_nan
from orderloom.sources.warehouse import Warehouse

# The stream with this name loads all nine tables, so it shares its list of loaded files with the daily runs.
WHOLE_REPLICATION = "replication"


class StreamSource(Protocol):
    def writer(
        self, warehouse: Warehouse, name: str, load: LoadFunction, strict: bool = False
    ) -> DataStreamWriter:
        """Build a writer that passes each micro-batch of exports to ``load``, with a run id that is stable on replay.

        The checkpoint is stored in the warehouse under ``name``.
        """


@dataclass(frozen=True)
class ExportStreamSource:
    """A streaming source with one file or subfolder per export, in any physical types.

    Every folder change triggers a micro-batch that loads the exports ``FileLoadRunner`` considers new. An invalid
    export is therefore quarantined, unless the load is ``strict``, and is loaded once it has been repaired.
    """

    spark: SparkSession
    folder: str
    max_files_per_batch: int | None = None

    def writer(
        self, warehouse: Warehouse, name: str, load: LoadFunction, strict: bool = False
    ) -> DataStreamWriter:
        def load_new_exports(batch_df: DataFrame, batch_id: int) -> None:
            source = FeedFolder(
                self.spark, self.folder, warehouse.snapshot().discount_places
            )
            runner = FileLoadRunner(
                source,
                warehouse,
                load,
                strict,
                prefix="" if name == WHOLE_REPLICATION else f"{name}_",
            )
            list(runner.run(only_new=True, files_per_run=self.max_files_per_batch))

        writer = _stream_folder_changes(
            self.spark, self.folder
        ).writeStream.foreachBatch(load_new_exports)
        return writer.option(
            "checkpointLocation", _get_checkpoint_path(warehouse, name)
        )


@dataclass(frozen=True)
class TableStreamSource:
    """A streaming source for an append-only feed table with the declared types, ``file_name`` and ``row_no``.

    All rows of an export must arrive together, so move in a subfolder that contains all of them. A corrupt file
    can't be attributed to specific exports, so it stops the stream until it is repaired.
    """

    spark: SparkSession
    folder: str

    def writer(
        self, warehouse: Warehouse, name: str, load: LoadFunction, strict: bool = False
    ) -> DataStreamWriter:
        def load_files(files_df: DataFrame, batch_id: int) -> None:
            # The query id is stored in the checkpoint, so a new checkpoint's batches aren't mistaken for replays.
            run_id = f"{name}-{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
            # The stream only discovers paths. Reading them as a batch allows column pruning for each table.
            paths = sorted(literal_path(file.path) for file in files_df.collect())
            load(
                without_nan(
                    self.spark.read.schema(
                        to_ddl(POSITION_COLUMNS, FEED_COLUMNS)
                    ).parquet(*paths)
                ),
                run_id,
            )

        reader = self.spark.readStream.format("binaryFile")
        reader = reader.schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        # A file may have been written long before it arrives; by default the source would skip it after a week.
        files_df = reader.options(maxFileAge="36500d", recursiveFileLookup=True).load(
            literal_path(self.folder)
        )
        writer = files_df.select("path").writeStream.foreachBatch(load_files)
        return writer.option(
            "checkpointLocation", _get_checkpoint_path(warehouse, name)
        )


def _get_checkpoint_path(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/_checkpoints/{name}"


def _stream_folder_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream that triggers an empty micro-batch whenever a file in the folder is added or replaced.

    Spark's file source would miss replaced files and names that begin with an underscore. The classes are nested so
    that the process that runs them doesn't need the package installed.
    """

    class FolderChangesReader(DataSourceStreamReader):
        def __init__(self, uri: str):
            self.uri = uri

        def initialOffset(self) -> dict:
            return {"listing": ""}

        def latestOffset(self) -> dict:
            filesystem, root = pyarrow.fs.FileSystem.from_uri(self.uri)
            file_infos = filesystem.get_file_info(
                pyarrow.fs.FileSelector(root, allow_not_found=True, recursive=True)
            )
            listing = sorted(
                (file.path, file.size, file.mtime_ns) for file in file_infos
            )
            return {"listing": hashlib.sha256(repr(listing).encode()).hexdigest()}

        def partitions(self, start: dict, end: dict) -> list[InputPartition]:
            return [InputPartition(None)]

        def read(self, partition: InputPartition) -> Iterator[tuple]:
            return iter(())

    class FolderChanges(DataSource):
        def schema(self) -> str:
            return "nothing int"

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return FolderChangesReader(self.options["uri"])

    spark.dataSource.register(FolderChanges)
    uri = to_arrow_uri(FileSystem(spark, folder).qualified(folder))
    return spark.readStream.format(FolderChanges.name()).option("uri", uri).load()
