"""Feed sources: a folder with one Parquet file or subfolder per export, or a table that holds the exports' rows.

Both are read as the 24 declared columns plus ``file_name`` and ``row_no``, with missing numeric values
normalized to null.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_sort,
    count,
    expr,
    from_json,
    isnotnull,
    isnull,
    map_keys,
)

from orderloom.files import FileSystem, to_arrow_uri
from orderloom.functions.conversions import raise_on_cast_errors
from orderloom.functions.numbers import nan_to_null
from orderloom.operators.joins import salted_join
from orderloom.schema import (
    DISCOUNT_PLACES,
    FEED_COLUMNS,
    POSITION_COLUMNS,
    UNCONVERTED,
    with_discount_places,
)
from orderloom.sources.drafts import write_temp_exports
from orderloom.sources.footers import inspect_exports, read_inspected_exports
from orderloom.sources.listing import list_exports
from orderloom.threads import parallel_map
from orderloom.workspace import materialize, new_temp_path, write_result, write_table


class FeedSource(Protocol):
    """A source of exports that can be listed, validated and read by name."""

    name: str

    def names(self) -> DataFrame:
        """Return each export's ``file_name`` and a ``signature`` that changes when the export is replaced."""

    def screen(self, names_df: DataFrame) -> DataFrame:
        """Validate the named exports, returning their ``status`` ('ok' if loadable), ``reason`` and ``row_count``."""

    def read_to_load(self, validated_df: DataFrame) -> DataFrame:
        """Read the rows of exports that passed validation in ``screen``."""


class FeedFolder:
    """A folder of exports; see ``list_exports`` for what counts as one.

    The listing is cached, so every table in a run sees the same files.
    """

    def __init__(
        self, spark: SparkSession, folder: str, discount_places: int = DISCOUNT_PLACES
    ):
        self.spark = spark
        self.name = FileSystem(spark, folder).qualified(folder)
        self._declared = with_discount_places(FEED_COLUMNS, discount_places)

    def names(self) -> DataFrame:
        return self._files.groupBy("file_name").agg(
            expr("bit_xor(xxhash64(path, size, modified)) AS signature")
        )

    def screen(self, names_df: DataFrame | None = None) -> DataFrame:
        """Check whether each export can be loaded; see ``inspect_exports`` for the output columns."""
        files_df = (
            self._files
            if names_df is None
            else self._files.join(names_df, "file_name", "left_semi")
        )
        return inspect_exports(files_df, self._declared)

    def read_to_load(self, validated_df: DataFrame | None = None) -> DataFrame:
        """Read the validated exports (all by default), including ``unconverted``. Raises on an invalid export."""
        return without_nan(self._rows(validated_df))

    def read(self) -> DataFrame:
        """Read all rows with only the feed columns. Raises on an invalid export or a failed cast."""
        return without_nan(self.read_raw())

    def read_raw(self) -> DataFrame:
        """Like ``read``, but preserve NaN values."""
        return raise_on_cast_errors(self._rows(None))

    def _rows(self, validated_df: DataFrame | None) -> DataFrame:
        df = read_inspected_exports(
            materialize(self.screen()) if validated_df is None else validated_df,
            self._declared,
        )
        return df.selectExpr(
            "_export AS file_name", "_row_no AS row_no", *FEED_COLUMNS, UNCONVERTED
        )

    @cached_property
    def _files(self) -> DataFrame:
        return list_exports(self.spark, self.name)


class FeedTable:
    """Exports that have already been combined into one table."""

    def __init__(self, rows: DataFrame, name: str = "table"):
        self.rows = rows
        self.name = name

    def names(self) -> DataFrame:
        return self._sizes.withColumnRenamed("row_count", "signature")

    def screen(self, names_df: DataFrame) -> DataFrame:
        selected_df = self._sizes.join(names_df, "file_name", "left_semi")
        return selected_df.selectExpr(
            "*", "'ok' AS status", "CAST(NULL AS string) AS reason"
        )

    def read_to_load(self, validated_df: DataFrame) -> DataFrame:
        return salted_join(
            self.rows,
            validated_df.select("file_name"),
            "file_name",
            "left_semi",
            spread_by="row_no",
        )

    @cached_property
    def _sizes(self) -> DataFrame:
        return materialize(
            self.rows.groupBy("file_name").agg(count("*").alias("row_count"))
        )


def without_nan(feed: DataFrame) -> DataFrame:
    return feed.withColumns(
        {name: nan_to_null(name) for name, dtype in feed.dtypes if dtype == "double"}
    )


def validate_folder(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Validate every export in ``folder`` and write the list of those to quarantine, with reasons, to ``target``."""
    results_df = materialize(FeedFolder(spark, folder).screen())
    invalid_df = results_df.filter("status != 'ok'").selectExpr(
        "file_name", "parts.path AS paths", "status", "reason"
    )
    write_result(invalid_df, "set-aside", target)
    return results_df.select("file_name", "status", "missing_columns", "row_count")


def read_feed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read a feed table whose files may come from different writers and have different physical types.

    The extra column ``stored_types`` maps each column to its type in the row's source file. Raises on a failed
    cast; ``convert_feed_table`` quarantines such rows instead.
    """
    schema = {**POSITION_COLUMNS, **FEED_COLUMNS}
    df = raise_on_cast_errors(_read_table_rows(spark, folder, schema))
    return df.select(
        *schema, from_json("_stored_types", "map<string, string>").alias("stored_types")
    )


def convert_feed_table(
    spark: SparkSession,
    folder: str,
    discount_places: int = DISCOUNT_PLACES,
    target: str | None = None,
) -> DataFrame:
    """Losslessly cast a feed table from any physical types, with ``item_replaced_id`` as a 64-bit integer.

    Rows without cast errors are written to ``accepted`` under ``target``. The others go to ``quarantine``, with
    the ``reason`` and the original values in ``unconverted``. Returns all rows, with each invalid value set to null
    and its column name listed in ``bad_columns``.
    """
    schema = {
        **POSITION_COLUMNS,
        **with_discount_places(FEED_COLUMNS, discount_places),
        "item_replaced_id": "bigint",
    }
    df, target = _read_table_rows(spark, folder, schema), target or new_temp_path(
        spark, "converted"
    )
    outputs = {
        "accepted": df.filter(isnull(UNCONVERTED)).select(*schema),
        "quarantine": df.filter(isnotnull(UNCONVERTED)).selectExpr(
            *schema, UNCONVERTED, "'bad_number' AS reason"
        ),
    }
    accepted_df, rejected_df = parallel_map(
        spark, lambda name: write_table(outputs[name], f"{target}/{name}"), outputs
    )
    bad_columns = array_join(array_sort(map_keys(UNCONVERTED)), ",").alias(
        "bad_columns"
    )
    return accepted_df.unionByName(
        rejected_df.select(*schema, bad_columns), allowMissingColumns=True
    )


def write_exports(feed: DataFrame, folder: str) -> None:
    """Write one Parquet file per ``file_name``, sorted by ``row_no``, omitting both columns.

    Used to resubmit repaired rows. Files appear atomically, and existing files are never overwritten. Each file
    has a single writer, which receives its rows in compressed blocks; see ``write_temp_exports``.
    """
    spark = feed.sparkSession
    filesystem = FileSystem(spark, folder)
    staging_dir = f"{folder}/_writing-{uuid.uuid4().hex}"

    def commit_file(temp_file: Row) -> None:
        target = f"{folder}/{temp_file.export}"
        if filesystem.exists(target) or not filesystem.rename(
            f"{staging_dir}/{temp_file.name}", target
        ):
            raise FileExistsError(target)

    filesystem.make_folder(staging_dir)
    try:
        parallel_map(
            spark,
            commit_file,
            write_temp_exports(feed, to_arrow_uri(filesystem.qualified(staging_dir))),
        )
    finally:
        filesystem.remove(staging_dir)


def _read_table_rows(
    spark: SparkSession, folder: str, schema: Mapping[str, str]
) -> DataFrame:
    return without_nan(
        read_inspected_exports(
            materialize(inspect_exports(list_exports(spark, folder), schema)), schema
        )
    )
