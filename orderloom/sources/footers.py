"""Read Parquet files with different physical types into one declared schema.

Exports written from pandas store integer columns with nulls as double, timestamps in nanoseconds, and
all-null columns without a type. A single Spark scan cannot read such files together, so the executors
inspect every file first, and each group of files with the same schema is scanned and cast separately.
Inspection uses Arrow, which needs direct access to storage (credentials, or libhdfs for HDFS).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit

from orderloom.files import FileSystem, to_arrow_uri, literal_path, uri_to_path
from orderloom.functions.conversions import cast_to_schema
from orderloom.functions.times import from_epoch_nanos
from orderloom.operators.joins import salted_join
from orderloom.operators.reduce import union_all
from orderloom.schema import to_ddl
from orderloom.workspace import create_empty_df, new_temp_path

NUMERIC_TYPES = ("int", "bigint", "float", "double", "decimal")
TEMPORAL_TYPES = ("timestamp_ntz", "nanos", "date")

# For each declared type, the stored types that can be cast to it. "void" is an all-null column.
CONVERTIBLE_TYPES = {
    "bigint": ("void", *NUMERIC_TYPES),
    "double": ("void", *NUMERIC_TYPES),
    "decimal": ("void", *NUMERIC_TYPES),
    "string": ("void", "string", *NUMERIC_TYPES),
    "timestamp_ntz": ("void", *TEMPORAL_TYPES),
}

INSPECTION_COLUMNS = {
    "file_name": "string",
    "path": "string",
    "row_count": "bigint",
    "missing": "string",
    "damage": "string",
    "stored_types": "string",
}

# Target bytes decoded per task; larger files are split across tasks by row group. Opening a file adds a fixed cost.
TASK_BYTES = 64 * 2**20
FILE_OPEN_COST_BYTES = 2**20
# Bound task memory regardless of row group size: the read buffer per column, and the decoded rows per batch.
BUFFER_BYTES = 2**18
BATCH_ROWS = 2**12


def create_paths_df(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))


def inspect_exports(files_df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Validate each listed export (see ``list_exports``) by reading its footers and decoding every declared column.

    ``status`` is 'ok', 'missing_columns' or 'unreadable', and ``reason`` describes the error; one invalid part fails
    the export. Extra columns are ignored. ``parts`` lists each file's ``path``, ``row_count`` and ``stored_types``,
    sorted by path.
    """
    total_bytes = (
        files_df.agg(F.sum(col("size") + FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    splits_df = files_df.withColumn(
        "shares", expr(f"coalesce(size, 0) DIV {TASK_BYTES} + 1")
    )
    splits_df = splits_df.withColumn("share", expr("explode(sequence(0, shares - 1))"))
    results_df = _inspect_partitions(
        splits_df.repartition(total_bytes // TASK_BYTES + 1, "path", "share"), schema
    )
    exports_df = results_df.groupBy("file_name").agg(
        expr("min(damage) AS damage"),
        expr(
            "array_sort(array_distinct(flatten(collect_set(split(missing, ','))))) AS missing"
        ),
        expr("array_sort(collect_set(struct(path, row_count, stored_types))) AS parts"),
    )
    return exports_df.withColumn(
        "missing", expr("nullif(array_join(missing, ','), '')")
    ).selectExpr(
        "file_name",
        "IF(damage IS NOT NULL, 'unreadable', IF(missing IS NOT NULL, 'missing_columns', 'ok')) AS status",
        "IF(damage IS NULL, missing, NULL) AS missing_columns",
        "IF(damage IS NULL, aggregate(parts.row_count, 0L, (total, more) -> total + more), NULL) AS row_count",
        "coalesce(damage, 'lacks ' || missing) AS reason",
        "parts",
    )


def _inspect_partitions(splits_df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    allowed_types = {
        name: CONVERTIBLE_TYPES[dtype.split("(")[0]] for name, dtype in schema.items()
    }

    # The helpers are nested so that they are serialized with the task and executors don't need the package installed.
    def get_stored_type(column: pq.ColumnSchema) -> str:
        logical = json.loads(column.logical_type.to_json())
        match logical["Type"], column.physical_type:
            case "Null", _:
                return "void"
            case "String", _:
                return "string"
            case "Date", _:
                return "date"
            case "Decimal", _ if logical["precision"] <= 38:
                return f"decimal({logical['precision']},{logical['scale']})"
            case "Timestamp", _:
                return (
                    "nanos" if logical["timeUnit"] == "nanoseconds" else "timestamp_ntz"
                )
            case "Int", _ if not logical["isSigned"]:
                return "decimal(20,0)" if logical["bitWidth"] == 64 else "bigint"
            case "Int" | "None", "INT32" | "INT64":
                return "int" if column.physical_type == "INT32" else "bigint"
            case "None", "INT96":
                return "timestamp_ntz"
            case _, physical:
                return (
                    physical.lower()
                    if physical in ("FLOAT", "DOUBLE")
                    else f"plain {physical}"
                )

    def validate_file(file: pq.ParquetFile, split_index: int, num_splits: int) -> dict:
        types = {
            column.path: get_stored_type(column)
            for column in file.schema
            if column.path in allowed_types
        }
        if missing := sorted(allowed_types.keys() - types.keys()):
            return {"row_count": file.metadata.num_rows, "missing": ",".join(missing)}
        if incompatible := [
            name
            for name, dtype in types.items()
            if dtype.split("(")[0] not in allowed_types[name]
        ]:
            return {
                "damage": ", ".join(f"{name} is {types[name]}" for name in incompatible)
            }
        for group in range(split_index, file.num_row_groups, num_splits):
            batches = file.iter_batches(
                BATCH_ROWS, row_groups=[group], columns=list(types), use_threads=False
            )
            if sum(map(len, batches)) != file.metadata.row_group(group).num_rows:
                return {
                    "damage": f"row group {group} doesn't hold the rows that the footer promises"
                }
        return {
            "row_count": file.metadata.num_rows,
            "stored_types": json.dumps(types, sort_keys=True),
        }

    def inspect_split(split: dict) -> dict:
        if split["problem"]:
            return {"damage": split["problem"]}
        filesystem, path = pyarrow.fs.FileSystem.from_uri(
            split["path"].replace("s3a://", "s3://", 1)
        )
        with filesystem.open_input_file(path) as file:
            try:
                parquet_file = pq.ParquetFile(
                    file,
                    buffer_size=BUFFER_BYTES,
                    pre_buffer=False,
                    page_checksum_verification=True,
                )
                return validate_file(parquet_file, split["share"], split["shares"])
            except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError) as error:
                # A storage error doesn't mean the file is corrupt, so re-raise and let Spark retry the task.
                if getattr(error, "errno", None):
                    raise
                return {"damage": str(error)}

    output_schema = pa.schema(
        (name, "int64" if dtype == "bigint" else dtype)
        for name, dtype in INSPECTION_COLUMNS.items()
    )

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [split | inspect_split(split) for split in batch.to_pylist()],
                output_schema,
            )

    return splits_df.mapInArrow(inspect_batches, to_ddl(INSPECTION_COLUMNS))


def read_inspected_exports(
    exports_df: DataFrame, schema: Mapping[str, str]
) -> DataFrame:
    """Read inspected exports and cast them to ``schema``, keeping values that fail the cast in ``unconverted``.

    Adds three source metadata columns: ``_export``, ``_row_no``, which is continuous across the export's parts, and
    ``_stored_types``. ``exports_df`` is evaluated several times. Raises ``ValueError`` if any status isn't 'ok'.
    """
    spark = exports_df.sparkSession
    if (
        invalid_export := exports_df.where("status != 'ok'")
        .select("file_name", "reason")
        .first()
    ):
        raise ValueError(
            f"cannot load {invalid_export.file_name}: {invalid_export.reason}"
        )
    parts_df = exports_df.selectExpr("file_name", "inline(parts)")
    # Spark's reader takes a list of paths, so they have to be collected; each distinct schema is collected only once.
    uris_by_schema = dict(
        parts_df.groupBy("stored_types").agg(collect_list("path")).collect()
    )
    if not uris_by_schema:
        metadata_columns = {
            "_export": "string",
            "_row_no": "bigint",
            "_stored_types": "string",
        }
        return cast_to_schema(
            create_empty_df(spark, to_ddl(schema, metadata_columns)), schema
        )

    readable_paths = _ensure_readable_paths(
        spark, [uri for uris in uris_by_schema.values() for uri in uris]
    )
    df = union_all(
        _scan_and_convert(
            spark, sorted(readable_paths[uri] for uri in uris), types, schema
        )
        for types, uris in sorted(uris_by_schema.items())
    )
    uri_by_path = {
        uri_to_path(uri): uri.replace(":///", ":/", 1) for uri in df.inputFiles()
    }
    uri_lookup = pa.table(
        {
            "path": list(readable_paths),
            "_uri": [uri_by_path[path] for path in readable_paths.values()],
        }
    )
    offset_expr = "sum(row_count) OVER (PARTITION BY file_name ORDER BY url_decode(path)) - row_count"
    file_offsets = parts_df.selectExpr(
        "path", "file_name AS _export", f"{offset_expr} AS _first_row"
    ).toArrow()
    file_offsets = spark.createDataFrame(
        file_offsets.join(uri_lookup, "path").drop_columns("path")
    )
    joined_df = salted_join(df, file_offsets, "_uri", spread_by="_row_no")
    return joined_df.withColumn("_row_no", expr("_first_row + _row_no")).drop(
        "_uri", "_first_row"
    )


def _scan_and_convert(
    spark: SparkSession,
    paths: Sequence[str],
    stored_types: str,
    schema: Mapping[str, str],
) -> DataFrame:
    types = json.loads(stored_types)
    read_schema = {
        name: dtype.replace("nanos", "bigint")
        for name, dtype in types.items()
        if dtype != "void"
    }
    decoders = {"void": lambda name: lit(None), "nanos": from_epoch_nanos}
    raw_df = spark.read.schema(to_ddl(read_schema) or "_nothing int").parquet(
        *map(literal_path, paths)
    )
    decoded_df = raw_df.select(
        *[
            decoders[types[name]](name).alias(name) if types[name] in decoders else name
            for name in schema
        ],
        expr("replace(_metadata.file_path, ':///', ':/') AS _uri"),
        expr("_metadata.row_index AS _row_no"),
        lit(stored_types).alias("_stored_types"),
    )
    return cast_to_schema(decoded_df, schema)


def _ensure_readable_paths(spark: SparkSession, uris: Sequence[str]) -> dict[str, str]:
    """Map each URI to a path Spark can read. Executors copy files with unsupported names to the shared folder."""
    paths = {uri: uri_to_path(uri) for uri in uris}
    unsupported = [
        uri
        for uri in uris
        if (name := uri.rpartition("/")[2]).startswith(("_", ".")) or ":" in name
    ]
    if not unsupported:
        return paths
    folder = new_temp_path(spark, "renamed-exports")
    shared_fs = FileSystem(spark, folder)
    shared_fs.make_folder(folder)
    shared_fs.remove_on_exit(folder)
    folder = shared_fs.qualified(folder)
    paths.update(
        {uri: f"{folder}/{index}.parquet" for index, uri in enumerate(unsupported)}
    )

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for copy in batch.to_pylist():
                filesystem, path = pyarrow.fs.FileSystem.from_uri(copy["target"])
                temp_path = f"{path}.{uuid.uuid4().hex}"
                pyarrow.fs.copy_files(
                    copy["source"], temp_path, destination_filesystem=filesystem
                )
                filesystem.move(temp_path, path)
            yield batch

    copies = [
        {"source": to_arrow_uri(uri_to_path(uri)), "target": to_arrow_uri(paths[uri])}
        for uri in unsupported
    ]
    spark.createDataFrame(pa.Table.from_pylist(copies)).mapInArrow(
        copy_files, "source string, target string"
    ).count()
    return paths
