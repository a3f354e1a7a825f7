"""Named jobs that fit a model to a dataset and score it.

Each job takes the dataset's directory (see ``Dataset``) and writes ``predictions`` and ``quality.json`` to
``target``, which defaults to a new path under ``spark.checkpoint.dir``. The evaluation metric is also logged.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderloom.files import FileSystem
from orderloom.models import categories, forecasts
from orderloom.sources.dataset import Dataset
from orderloom.workspace import new_temp_path, write_table

log = logging.getLogger(__name__)

CUTOFF = "2026-02-01"


def predict_item_category(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict a category from the title of each product that has no category."""
    dataset = Dataset(spark, data_dir)
    items_df = dataset.read("items")
    predictions_df = categories.propose_categories(items_df, dataset.feed)
    return _write_and_report_metric(
        predictions_df,
        target,
        "holdout_accuracy",
        lambda df: categories.holdout_accuracy(df, items_df),
    )


def predict_order_cancellation(
    spark: SparkSession, data_dir: str, target: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Train on orders before ``cutoff`` and predict the cancellation risk of those from then on."""
    read_table = Dataset(spark, data_dir).read
    predictions_df = forecasts.forecast_cancellation_risk(
        read_table("orders"), read_table("order_items"), cutoff
    )
    return _write_and_report_metric(
        predictions_df, target, "area_under_roc", forecasts.area_under_roc
    )


def predict_delivery_minutes(
    spark: SparkSession, data_dir: str, target: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Train on deliveries before ``cutoff`` and predict the duration of those from then on."""
    read_table = Dataset(spark, data_dir).read
    predictions_df = forecasts.forecast_delivery_minutes(
        read_table("deliveries"),
        read_table("orders"),
        read_table("order_items"),
        cutoff,
    )
    return _write_and_report_metric(
        predictions_df, target, "mean_absolute_error", forecasts.mean_absolute_error
    )


def _write_and_report_metric(
    predictions_df: DataFrame,
    target: str | None,
    metric_name: str,
    metric_fn: Callable[[DataFrame], float | None],
) -> DataFrame:
    spark = predictions_df.sparkSession
    target = target or new_temp_path(spark, "model")
    written_df = write_table(predictions_df, f"{target}/predictions")
    metric_value = metric_fn(written_df)
    FileSystem(spark, target).write_text(
        f"{target}/quality.json", json.dumps({metric_name: metric_value})
    )
    log.info("%s: %s is %s", target, metric_name, metric_value)
    return written_df
