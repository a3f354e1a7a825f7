"""End-to-end tests for folder loads, crash recovery and partial rewrites of large tables. All data is synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from orderloom.plans.drills import simulate_concurrent_runs
from orderloom.plans.file_runs import replicate_folder
from orderloom.plans.replication import LoadOptions, replicate
from orderloom.plans.sql import STORE_CONTROL_TOTALS
from orderloom.schema import FEED_COLUMNS
from tests.compare import assert_rows
from tests.datasets import make_arrow_table, export


@pytest.fixture
def exports(tmp_path):
    (tmp_path / "exports").mkdir()
    return tmp_path / "exports"


@pytest.fixture
def run(spark, exports, tmp_path):
    return lambda **kwargs: replicate_folder(
        spark, str(exports), str(tmp_path / "tables"), **kwargs
    )


def write_order_export(path, order_id, **overrides):
    """Write a single-order export. Its delivery has no start time, so every run that loads it inserts a new row."""
    row = {
        "order_id": order_id,
        "user_id": order_id,
        "address_text": f"door {order_id}",
        **overrides,
    }
    pq.write_table(make_arrow_table([row], FEED_COLUMNS), path)


def test_load_rewrites_only_affected_files_of_large_table(dataset_of, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    options = LoadOptions(large_table_bytes=0)
    ids = range(0, 400_000, 1000)
    dataset = dataset_of(
        stored_users=[(id_, "old") for id_ in ids],
        order_feed=export("f1", {"user_id": 0, "user_phone": "A"})
        + export("f2", {"user_id": 1000, "user_phone": "B"}),
    )
    warehouse = dataset.warehouse()
    files = []
    for file_name in ("f1", "f2"):
        replicate(
            dataset.feed.filter(col("file_name") == file_name),
            warehouse,
            ["users"],
            options,
        )
        files.append(set(warehouse.snapshot().read("users").inputFiles()))

    assert len(files[0]) > 2 and len(files[0] - files[1]) == 1
    assert_rows(
        warehouse.snapshot().read("users"),
        [(0, "A"), (1000, "B"), *((id_, "old") for id_ in ids[2:])],
    )
