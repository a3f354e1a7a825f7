"""Tests for model holdout accuracy, target leakage, determinism and fallbacks when there is no training data."""

import json
from datetime import datetime
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.models import jobs
from orderloom.models.categories import propose_categories
from orderloom.models.forecasts import (
    forecast_cancellation_risk,
    forecast_delivery_minutes,
)
from orderloom.sources.dataset import Dataset
from tests.compare import assert_rows, collect_rows, run_sql
from tests.datasets import export

JANUARY = datetime(2026, 1, 5)
MARCH = datetime(2026, 3, 5)


@pytest.fixture
def sample_dir(data_root):
    return f"{data_root}/sf0.1"


def read_quality_report(folder):
    return json.loads((folder / "quality.json").read_text())


def test_category_model_meets_holdout_accuracy_threshold(spark, sample_dir, tmp_path):
    labels = dict(
        run_sql("SELECT item_id, category_id FROM stored_items", sample_dir)[1]
    )
    holdout_rows = (
        jobs.predict_item_category(spark, sample_dir, str(tmp_path))
        .where("role = 'holdout'")
        .collect()
    )
    accuracy = mean(
        item.predicted_category_id == labels[item.item_id] for item in holdout_rows
    )
    assert accuracy >= 0.8
    assert read_quality_report(tmp_path) == {
        "holdout_accuracy": pytest.approx(accuracy)
    }


def test_cancellation_model_meets_auc_threshold(spark, sample_dir, tmp_path):
    orders = jobs.predict_order_cancellation(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    differences = np.subtract.outer(
        orders.risk[orders.cancelled].values, orders.risk[~orders.cancelled].values
    )
    auc = (np.sign(differences).mean() + 1) / 2
    assert auc >= 0.69 and orders.risk.between(0, 1).all()
    assert read_quality_report(tmp_path) == {"area_under_roc": pytest.approx(auc)}


def test_delivery_time_model_beats_median_baseline(spark, sample_dir, tmp_path):
    training_filter = f"cancelled_at IS NULL AND started_at < finished_at AND finished_at < '{jobs.CUTOFF}'"
    query = f"SELECT median(epoch(finished_at - started_at)) / 60 FROM stored_deliveries WHERE {training_filter}"
    [(median,)] = run_sql(query, sample_dir)[1]
    deliveries = jobs.predict_delivery_minutes(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    mae = (deliveries.predicted_minutes - deliveries.actual_minutes).abs().mean()
    assert mae <= 0.8 * (deliveries.actual_minutes - median).abs().mean()
    assert read_quality_report(tmp_path) == {"mean_absolute_error": pytest.approx(mae)}


def test_predictions_are_independent_of_holdout_labels_and_partitioning(
    spark, data_root, setting
):
    dataset = Dataset(spark, f"{data_root}/sf0.01")
    items_df, orders_df, order_items_df, deliveries_df = map(
        dataset.read, ("items", "orders", "order_items", "deliveries")
    )

    def collect_predictions():
        return (
            collect_rows(propose_categories(items_df, dataset.feed).drop("item_title")),
            collect_rows(
                forecast_cancellation_risk(orders_df, order_items_df, jobs.CUTOFF).drop(
                    "cancelled"
                )
            ),
            collect_rows(
                forecast_delivery_minutes(
                    deliveries_df, orders_df, order_items_df, jobs.CUTOFF
                ).drop("actual_minutes")
            ),
        )

    def perturb(df, **expressions):
        return df.withColumns(
            {name: F.expr(expr) for name, expr in expressions.items()}
        ).repartition(3)

    baseline = collect_predictions()
    since_cutoff = f">= TIMESTAMP_NTZ'{jobs.CUTOFF}'"
    items_df = perturb(
        items_df,
        category_id="IF(item_id % 5 = 0, -category_id, category_id)",
        item_title="upper(item_title)",
    )
    orders_df = perturb(
        orders_df,
        paid_at="NULL",
        order_cancellation_reason=f"IF(created_at {since_cutoff}, 'x', order_cancellation_reason)",
    )
    order_items_df = perturb(
        order_items_df, item_canceled_quantity="9", item_replaced_id="1"
    )
    deliveries_df = perturb(
        deliveries_df,
        finished_at=f"finished_at + IF(started_at {since_cutoff}, finished_at - started_at, INTERVAL 0 SECONDS)",
    )
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert collect_predictions() == baseline


def test_models_return_defaults_without_training_data(spark, dataset_of):
    feed = export(
        "f1",
        {"item_id": 7, "item_title": "old"},
        {"item_id": 8, "item_title": "known"},
        {"item_id": 1},
    )
    feed += export(
        "f2",
        {"item_id": 7, "item_title": "new"},
        {"item_id": 7},
        {"item_id": 8, "item_category": "x"},
    )
    folder = dataset_of(
        order_feed=feed,
        stored_items=[(1, None, "pear"), (2, 3, None), (5, 3, "")],
        stored_orders=[{"order_id": 1, "created_at": MARCH}, {"order_id": 2}],
        stored_deliveries=[
            {
                "delivery_id": 1,
                "started_at": MARCH,
                "finished_at": MARCH.replace(second=30),
            }
        ],
    ).folder
    expected = [
        (1, "stored_gap", "pear", None),
        (5, "holdout", "", None),
        (7, "feed_gap", "new", None),
    ]
    assert_rows(jobs.predict_item_category(spark, folder), expected)
    assert_rows(jobs.predict_order_cancellation(spark, folder), [(1, False, 0.5)])
    assert_rows(jobs.predict_delivery_minutes(spark, folder), [(1, 0.5, None)])


def test_models_fall_back_to_baseline_for_unseen_features(spark, dataset_of):
    folder = dataset_of(
        stored_items=[(1, 4, "pear"), (2, 3, "milk"), (3, 4, "plum"), (6, None, "42")],
        stored_orders=[
            {"order_id": 1, "store_id": 1, "created_at": JANUARY},
            {"order_id": 2, "created_at": MARCH},
        ],
        stored_deliveries=[
            (1, 1, 1, JANUARY, JANUARY.replace(hour=2)),
            (2, None, None, MARCH, MARCH.replace(hour=1)),
        ],
    ).folder
    assert_rows(jobs.predict_item_category(spark, folder), [(6, "stored_gap", "42", 4)])
    assert_rows(jobs.predict_order_cancellation(spark, folder), [(2, False, 0.0)])
    assert jobs.predict_delivery_minutes(spark, folder).collect() == [
        (2, 60.0, pytest.approx(120))
    ]
