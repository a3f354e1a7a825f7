"""Named jobs that load a dataset's feed into its tables, or preview such a load.

Each job takes the dataset directory (see ``Dataset``). A load commits to that directory if it is a warehouse,
otherwise to ``target`` or a new path under ``spark.checkpoint.dir``. Simulations of reruns, restarts and
concurrent runs always work on a fork.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from orderloom.plans import drills, reports
from orderloom.plans.loading import assign_line_ids_in_arrival_order
from orderloom.plans.previews import LoadPreview
from orderloom.plans.replication import LoadOptions, replicate
from orderloom.sources.database import Database, get_trial_database
from orderloom.sources.dataset import Dataset
from orderloom.sources.feed import FeedTable
from orderloom.sources.warehouse import Snapshot, Warehouse
from orderloom.threads import parallel_map
from orderloom.workspace import new_temp_path, write_result

# Export file names start with their date. Incremental load simulations first load the files that sort before this.
FIRST_LATE_FILE = "2026-03-16"


def load_users(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert customers, keeping the latest phone number."""
    return _load(spark, data_dir, target, "users")[1].read("users")


def load_drivers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert drivers, keeping the latest phone number."""
    return _load(spark, data_dir, target, "drivers")[1].read("drivers")


def load_addresses(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert new delivery and store addresses into their dictionary table; existing entries keep their ids."""
    return reports.with_stored_ids(
        *_load(spark, data_dir, target, "addresses"), "addresses"
    )


def load_categories(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert new category names into their dictionary table; existing entries keep their ids."""
    return reports.with_stored_ids(
        *_load(spark, data_dir, target, "categories"), "categories"
    )


def load_stores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert stores with their address ids; the latest file takes precedence."""
    return reports.resolve_dictionary_ids(
        _load(spark, data_dir, target, "stores")[1], "stores"
    )


def load_items(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert products with their category ids; the latest file takes precedence."""
    return reports.resolve_dictionary_ids(
        _load(spark, data_dir, target, "items")[1], "items"
    )


def load_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert orders after their customers, addresses and stores; the latest file takes precedence."""
    return reports.resolve_dictionary_ids(
        _load(spark, data_dir, target, "orders")[1], "orders"
    )


def load_order_items(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert order lines by order and product, truncating their numeric values to integers."""
    return reports.with_stored_ids(
        *_load(spark, data_dir, target, "order_items"), "order_items"
    )


def load_deliveries(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert deliveries by order, driver and start time; rows with a null driver or start time are always inserted."""
    return reports.with_stored_ids(
        *_load(spark, data_dir, target, "deliveries"), "deliveries"
    )


def load_deliveries_repeatable(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert deliveries with null-safe key matching, so that reruns are idempotent."""
    snapshots = _load(
        spark, data_dir, target, "deliveries", LoadOptions(nulls_match=True)
    )
    return reports.with_stored_ids(*snapshots, "deliveries")


def replicate_all(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load all nine tables and count the inserted and updated rows in each."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(target)
    before = warehouse.snapshot()
    replicate(dataset.feed_to_load, warehouse)
    return reports.summarize_table_changes(before, warehouse.snapshot())


def replicate_first_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Create the nine tables, run an initial load from the feed, and return the denormalized orders."""
    warehouse = Warehouse.create(spark, target or new_temp_path(spark, "warehouse"))
    replicate(Dataset(spark, data_dir).feed_to_load, warehouse)
    return reports.denormalize_orders(warehouse.snapshot())


def replicate_strict(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load only the tables that have no rejected rows and whose parents loaded; log the rule violations."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(target)
    outcomes = replicate(
        dataset.feed_to_load, warehouse, options=LoadOptions(strict=True)
    )
    status = reports.map_by_table_name(
        {name: outcome.status for name, outcome in outcomes.items()}
    )
    row_counts = reports.count_table_rows(row_count=warehouse.snapshot())
    return row_counts.select("table_name", status.alias("status"), "row_count")


def replicate_twice(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the same feed twice: no rows are updated, and only deliveries with a null in their key are reinserted."""
    dataset = Dataset(spark, data_dir)
    changes = drills.simulate_rerun(
        dataset.feed_to_load, dataset.feed_to_load, dataset.fork(target)
    )
    return changes.withColumnRenamed("rows_updated", "rows_changed")


def replicate_resume(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Interrupt a run while it loads orders, restart it, and report the row counts visible to readers."""
    dataset = Dataset(spark, data_dir)
    return drills.simulate_restart(dataset.feed_to_load, dataset.fork(target))


def replicate_grown_folder(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_late_file: str = FIRST_LATE_FILE,
) -> DataFrame:
    """Load the earlier files, then all files once more have arrived, and count the second run's changes."""
    dataset = Dataset(spark, data_dir)
    initial_feed = dataset.feed_to_load.filter(col("file_name") < first_late_file)
    return drills.simulate_rerun(
        initial_feed, dataset.feed_to_load, dataset.fork(target)
    )


def replicate_new_files_only(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_late_file: str = FIRST_LATE_FILE,
) -> DataFrame:
    """Simulate three daily incremental loads: the earlier files, the later files, and no new files."""
    dataset = Dataset(spark, data_dir)
    initial_feed = dataset.feed_to_load.filter(col("file_name") < first_late_file)
    return drills.simulate_daily_runs(
        FeedTable(initial_feed), FeedTable(dataset.feed_to_load), dataset.fork(target)
    )


def replicate_overlapping_runs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split the files between two concurrent runs; the combined result matches ``replicate_all``."""
    dataset = Dataset(spark, data_dir)
    in_first_run = xxhash64("file_name") < 0
    feeds = [
        dataset.feed_to_load.filter(in_first_run),
        dataset.feed_to_load.filter(~in_first_run),
    ]
    return drills.simulate_concurrent_runs(feeds, dataset.fork(target))


def replicate_to_database(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Sync a database with the stored tables, load the feed, and upsert the changed rows into the database.

    Returns each table's row count before the load, the number of rows sent, and the final database row count.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(target)
    database = database or get_trial_database(spark)
    before = warehouse.snapshot()
    steps = [
        partial(database.sync, warehouse, before.version),
        partial(replicate, dataset.feed_to_load, warehouse),
    ]
    parallel_map(spark, lambda step: step(), steps)
    rows_sent = (
        reports.map_by_table_name(database.sync(warehouse))
        .cast("bigint")
        .alias("rows_sent")
    )
    row_counts = reports.count_table_rows(rows_before=before, rows_after=database)
    return row_counts.select("table_name", "rows_before", rows_sent, "rows_after")


def assign_line_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to the feed's new order lines in arrival order; existing lines keep their ids."""
    dataset = Dataset(spark, data_dir)
    return assign_line_ids_in_arrival_order(dataset.feed, dataset.read("order_items"))


def quarantine_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every feed row that a table would reject, with all its columns and the reason, for repair."""
    rejected = write_result(
        _preview(spark, data_dir).rejected_rows(), "quarantine", target
    )
    return rejected.select("table_name", "file_name", "row_no", "reason")


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store, order and product ids that the feed references but that would be missing after the load."""
    return _preview(spark, data_dir).missing_parents()


def order_change_log(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a change log of the orders that the load would upsert, for downstream consumers."""
    return write_result(
        _preview(spark, data_dir).order_changes(), "order-changes", target
    )


def null_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored values that the load would overwrite with null, since an upsert also writes nulls."""
    return _preview(spark, data_dir).null_overwrites()


def feed_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile feed row counts per file and table: dropped, rejected, superseded or written."""
    return _preview(spark, data_dir).row_accounts()


def order_state_setbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that the load would leave unpaid or uncancelled although an earlier file shows otherwise."""
    return _preview(spark, data_dir).order_setbacks()


def _load(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    table: str,
    options: LoadOptions = LoadOptions(),
) -> tuple[Snapshot, Snapshot]:
    """Load a table after its ancestors and return the snapshots from before and after the load."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(target, [table])
    before = warehouse.snapshot()
    replicate(dataset.feed_to_load, warehouse, [table], options)
    return before, warehouse.snapshot()


def _preview(spark: SparkSession, data_dir: str) -> LoadPreview:
    dataset = Dataset(spark, data_dir)
    return LoadPreview(dataset.feed_to_load, dataset.read)
