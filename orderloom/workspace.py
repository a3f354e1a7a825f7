"""Manage storage for results and intermediate tables in the cluster's shared folder.

Intermediate tables are written as Parquet rather than cached: they survive executor loss, truncate the
lineage of iterative jobs, and give the planner accurate size statistics for choosing a join strategy.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderloom.files import FileSystem, literal_path
from orderloom.operators.sizing import is_broadcastable

# Delta encodings compress positions, ids and timestamps. Not every tool reads them, so published tables don't use them.
STAGING_FORMAT = {"compression": "zstd", "parquet.writer.version": "v2"}


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/orderloom/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder for intermediate tables and remove it on exit."""
    folder = new_temp_path(spark, "scratch")
    try:
        yield folder
    finally:
        FileSystem(spark, folder).remove(folder)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with ``schema`` that the planner recognizes as empty."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS row) LIMIT 0"
    )


def write_table(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet to a path that must not exist yet, and read them back."""
    rows.write.options(**options or {}).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))


def write_result(rows: DataFrame, prefix: str, target: str | None = None) -> DataFrame:
    """Write a job's result to ``target``, which defaults to a new path in the shared folder."""
    return write_table(rows, target or new_temp_path(rows.sparkSession, prefix))


def materialize(
    rows: DataFrame, folder: str | None = None, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute ``rows`` once and store them in ``folder``, or by default in a path removed when the application ends."""
    if folder:
        return write_table(rows, f"{folder}/{uuid.uuid4().hex}", options)
    path = new_temp_path(rows.sparkSession, "scratch")
    materialized_df = write_table(rows, path, options)
    FileSystem(rows.sparkSession, path).remove_on_exit(path)
    return materialized_df


def stage(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``rows`` in the compact staging format, for data that grows with the feed."""
    return materialize(rows, folder, STAGING_FORMAT)


def with_size_statistics(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a filter or join result if needed, as the planner overestimates its size and won't broadcast it."""
    return rows if is_broadcastable(rows) else materialize(rows, folder)
