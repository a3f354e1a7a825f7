"""List the exports in a folder. Spark's own listing can't be used because it skips names starting with '_' or '.'."""

from __future__ import annotations

import re
from collections import defaultdict
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, when

from orderloom.files import FileSystem, to_arrow_uri

# Non-data files created by writers: success markers, summary files, checksums and in-progress writes.
MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_metadata|_common_metadata|_temporary|_writing-[0-9a-f]{32}|.*\.(crc|md5|sha1|sha256|sha512|_COPYING_)"
)

# Names that every file system stores unchanged. All others are hex-encoded and prefixed with ESCAPE_PREFIX.
PORTABLE_NAME_PATTERN = (
    rf"\A(?!({MARKER_FILE_PATTERN.pattern})\z)[A-Za-z0-9][A-Za-z0-9._-]*\z"
)
ESCAPE_PREFIX = "~"

LISTING_SCHEMA = pa.schema(
    {
        "file_name": "string",
        "path": "string",
        "size": "int64",
        "modified": "int64",
        "problem": "string",
    }.items()
)


def list_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file: its export's ``file_name``, and its ``path`` (a URI), ``size`` and ``modified`` time.

    Every folder entry except marker files is an export; a subfolder is a single multi-part export. Leading
    underscores are stripped from export names. An invalid entry gets a row with the error in ``problem``.
    """
    folder = FileSystem(spark, folder).qualified(folder)
    filesystem, root = pyarrow.fs.FileSystem.from_uri(to_arrow_uri(folder))
    entries: dict[str, list[dict]] = defaultdict(list)
    if filesystem.get_file_info(root).type != pyarrow.fs.FileType.Directory:
        raise NotADirectoryError(folder)
    # A writer's staging folder may be deleted during the listing.
    for file_info in filesystem.get_file_info(
        pyarrow.fs.FileSelector(root, allow_not_found=True, recursive=True)
    ):
        segments = file_info.path.removeprefix(root).strip("/").split("/")
        if segments[1:] == ["_temporary"] and not MARKER_FILE_PATTERN.fullmatch(
            segments[0]
        ):
            entries[segments[0]].append({"problem": "it is still being written"})
        elif not any(map(MARKER_FILE_PATTERN.fullmatch, segments)):
            uri = quote("/".join([folder, *segments]), safe=":/@")
            file = {"path": uri, "size": file_info.size, "modified": file_info.mtime_ns}
            entries[segments[0]] += [file] if file_info.is_file else []

    rows, seen_names = [], set()
    for entry in sorted(entries, key=lambda entry: (len(entry), entry)):
        name, files = _decode_export_name(entry), entries[entry] or [
            {"problem": "it holds no file"}
        ]
        if name in seen_names:
            name, files = entry, [{"problem": f"another entry is named {name} too"}]
        seen_names.add(name)
        rows += [{"file_name": name, **file} for file in files]
    return spark.createDataFrame(pa.Table.from_pylist(rows, LISTING_SCHEMA))


def encode_export_name(name: Column) -> Column:
    return when(name.rlike(PORTABLE_NAME_PATTERN), name).otherwise(
        concat(lit(ESCAPE_PREFIX), F.hex(name))
    )


def _decode_export_name(entry: str) -> str:
    name = entry.lstrip("_")
    if re.fullmatch(f"{ESCAPE_PREFIX}([0-9A-F]{{2}})*", name):
        return bytes.fromhex(name[1:]).decode(errors="backslashreplace")
    return name
