"""SparkSession builders with defaults tuned for these jobs. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.app.name": "orderloom",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load runs several hundred distinct stages; with the default of 100, each batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Sketches are grouped by file or store; above the default of 128 per task, Spark uses sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
}

LOCAL_JAVA_OPTIONS = "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """The running session or a new one. Master, memory and ``spark.checkpoint.dir`` are the cluster's."""
    return SparkSession.builder.config(
        map={**DEFAULTS, **(settings or {})}
    ).getOrCreate()


def local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for trial runs and tests."""
    local_defaults = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": LOCAL_JAVA_OPTIONS,
        # Local tasks are tiny, so zeroing the default memory pages of up to 64 MB would dominate their run time.
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "8",
    }
    return build_session({**local_defaults, **(settings or {})})
