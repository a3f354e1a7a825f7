"""Tests for the physical plan properties that the jobs rely on at scale."""

import pytest

from orderloom.analytics import jobs as analytics
from orderloom.plans.mapping import TABLE_MAPPINGS
from orderloom.plans.previews import LoadPreview
from orderloom.quality import jobs as quality
from orderloom.sources.dataset import Dataset


@pytest.fixture
def plan_of(capsys, setting):
    setting("spark.sql.maxMetadataStringLength", 10_000)
    setting("spark.sql.debug.maxToStringFields", 100)

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles_above_scan(plan, column):
    """Count the shuffle exchanges between the plan root and the scan that reads ``column``."""
    lines = plan.splitlines()
    scan_index = next(
        i for i, line in enumerate(lines) if "FileScan" in line and column in line
    )
    depth, shuffles = len(lines[scan_index]), 0
    for line in reversed(lines[: scan_index + 1]):
        if (indent := len(line) - len(line.lstrip(" :+-"))) < depth:
            depth = indent
            shuffles = shuffles + line[indent:].startswith("Exchange")
    return shuffles


@pytest.mark.parametrize(("broadcast_limit", "shuffles"), [("10m", 0), (-1, 1)])
def test_validation_shuffles_wide_feed_at_most_once(
    spark, odd_dir, plan_of, setting, broadcast_limit, shuffles
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    dataset = Dataset(spark, odd_dir)
    plan = plan_of(LoadPreview(dataset.feed, dataset.read).rejected_rows())
    assert count_shuffles_above_scan(plan, "driver_phone") == shuffles


@pytest.mark.parametrize("table", ["users", "order_items", "deliveries"])
def test_feed_scan_is_pruned_to_mapped_columns(spark, odd_dir, plan_of, table):
    dataset = Dataset(spark, odd_dir)
    plan = plan_of(LoadPreview(dataset.feed, dataset.read).screening.accepted(table))
    [scan] = [line for line in plan.splitlines() if "order_feed" in line]
    scanned_columns = {
        field.split(":")[0] for field in scan.split("ReadSchema: struct<")[1].split(",")
    }
    assert scanned_columns == {"file_name", "row_no", *TABLE_MAPPINGS[table].columns}


def test_top_items_applies_window_group_limit_before_shuffle(spark, odd_dir, plan_of):
    assert "row_number(), 5, Partial" in plan_of(
        analytics.top_items_per_store(spark, odd_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        analytics.order_totals,
        analytics.category_monthly_sales,
        analytics.driver_busy_time,
        quality.stored_integrity_audit,
        quality.staged_conflicts,
        quality.resent_files,
    ],
    ids=lambda job: job.__name__,
)
def test_large_reports_avoid_single_partition_nested_loops_and_udfs(
    spark, odd_dir, plan_of, nothing_is_small, job
):
    plan = plan_of(job(spark, odd_dir))
    assert not [
        node
        for node in ("SinglePartition", "Cartesian", "NestedLoop", "Python", "Arrow")
        if node in plan
    ]
