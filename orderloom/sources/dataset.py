"""Reader for the folder of input tables used by the named jobs."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderloom.files import FileSystem, literal_path
from orderloom.schema import (
    FEED_COLUMNS,
    POSITION_COLUMNS,
    RENAME_COLUMNS,
    TABLES,
    to_ddl,
    with_ancestors,
)
from orderloom.sources.feed import FeedFolder, without_nan
from orderloom.sources.warehouse import Snapshot, Warehouse
from orderloom.workspace import new_temp_path


class Dataset:
    """The Parquet tables in ``folder``, each read with its declared schema.

    - ``order_feed.parquet``: the exports as one table, with ``file_name`` and ``row_no``
    - ``stored_<table>.parquet``: a dump of each of the nine tables
    - ``address_renames.parquet`` and ``category_renames.parquet``: rename requests
    - ``typed_addresses.parquet`` (optional): additional, manually entered addresses

    An ``exports`` subfolder with one file per export takes precedence over the feed table. If ``folder`` is a
    warehouse, its latest snapshot is used instead of the dumps.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @cached_property
    def raw_feed(self) -> DataFrame:
        """The feed exactly as exported."""
        return (
            self._exports.read_raw()
            if self._exports
            else self._read("order_feed", to_ddl(POSITION_COLUMNS, FEED_COLUMNS))
        )

    @cached_property
    def feed(self) -> DataFrame:
        """The feed with NaN values replaced by null."""
        return without_nan(self.raw_feed)

    @cached_property
    def feed_to_load(self) -> DataFrame:
        """Like ``feed``, but a load rejects rows with exported values that cannot be cast instead of failing."""
        return self._exports.read_to_load() if self._exports else self.feed

    def all_addresses(self) -> DataFrame:
        """Return the address lookup table plus any manually entered addresses."""
        stored = self.read("addresses")
        manual_path = self._path("typed_addresses")
        if not FileSystem(self.spark, manual_path).exists(manual_path):
            return stored
        return stored.unionByName(
            self._read("typed_addresses", to_ddl(TABLES["addresses"].columns))
        )

    def read(self, table: str) -> DataFrame:
        """Read one of the nine target tables."""
        if self._published:
            return self._published.read(table)
        return self._read(f"stored_{table}", to_ddl(TABLES[table].columns))

    def dump_path(self, table: str) -> str:
        return self._path(f"stored_{table}")

    def renames(self, name: str) -> DataFrame:
        return self._read(name, to_ddl(RENAME_COLUMNS))

    def warehouse(
        self, target: str | None = None, tables: Iterable[str] = TABLES
    ) -> Warehouse:
        """Return the output warehouse: this folder if it is a warehouse and no ``target`` is given, else a fork."""
        if self._published and not target:
            return Warehouse(self.spark, self.folder)
        return self.fork(target, tables)

    def fork(
        self, target: str | None = None, tables: Iterable[str] = TABLES
    ) -> Warehouse:
        """Create a new warehouse from this dataset's tables without modifying them.

        When using dumps, only those for ``tables`` and their dependencies are included; the others need not exist.
        """
        target = target or new_temp_path(self.spark, "warehouse")
        if self._published:
            return Warehouse.fork(self._published, target)
        return Warehouse.create(
            self.spark,
            target,
            {name: self.dump_path(name) for name in with_ancestors(tables)},
        )

    @cached_property
    def _exports(self) -> FeedFolder | None:
        folder = f"{self.folder}/exports"
        return (
            FeedFolder(self.spark, folder)
            if FileSystem(self.spark, folder).exists(folder)
            else None
        )

    @cached_property
    def _published(self) -> Snapshot | None:
        warehouse = Warehouse(self.spark, self.folder)
        return warehouse.snapshot() if warehouse.exists() else None

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(literal_path(self._path(name)))
