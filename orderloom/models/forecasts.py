"""Order and delivery forecasts. Each model trains on data before a cutoff and scores the data from then on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, log

from orderloom.functions.times import seconds_between
from orderloom.models.effects import AdditiveModel, Factor
from orderloom.operators.joins import salted_join

BASKET_SIZE = Factor("floor(log2(line_count))", prior_rows=50)

# Only features known when the order is placed. Customers have few orders each, so their effects are heavily shrunk.
CANCELLATION_FACTORS = (
    Factor("lower(trim(payment_type))", prior_rows=50),
    Factor("hour(created_at)", prior_rows=50),
    Factor("floor(order_discount / 10)", prior_rows=200),
    BASKET_SIZE,
    Factor("store_id", prior_rows=40),
    Factor("user_id", prior_rows=100),
)

# Only features known at dispatch.
DURATION_FACTORS = (
    Factor("store_id", prior_rows=2),
    Factor("driver_id", prior_rows=6),
    Factor("hour(started_at)", prior_rows=20),
    BASKET_SIZE,
)

RISK_DECIMAL_PLACES = 4


def forecast_cancellation_risk(
    orders_df: DataFrame, order_items_df: DataFrame, cutoff: str
) -> DataFrame:
    """Return the actual ``cancelled`` flag and predicted ``risk`` for each order created at or after ``cutoff``."""
    features_df = _with_line_counts(orders_df, order_items_df).withColumn(
        "cancelled", isnotnull("order_cancellation_reason")
    )
    is_train = col("created_at") < lit(cutoff).cast("timestamp_ntz")
    model = AdditiveModel.fit(
        features_df.filter(is_train),
        col("cancelled").cast("int"),
        CANCELLATION_FACTORS,
        _log_odds,
    )
    risk_expr = (
        f"coalesce(round(1 / (1 + exp(-score)), {RISK_DECIMAL_PLACES}), 0.5D) AS risk"
    )
    return model.score(
        features_df.filter(~is_train), "order_id", "cancelled"
    ).selectExpr("order_id", "cancelled", risk_expr)


def forecast_delivery_minutes(
    deliveries_df: DataFrame,
    orders_df: DataFrame,
    order_items_df: DataFrame,
    cutoff: str,
) -> DataFrame:
    """Return the actual and predicted minutes for each finished delivery started at or after ``cutoff``.

    The model is fitted on log durations, so effects are multiplicative and very long outliers have little influence.
    """
    finished_df = deliveries_df.filter(
        "cancelled_at IS NULL AND finished_at > started_at"
    )
    baskets_df = _with_line_counts(
        orders_df.select("order_id", "store_id"), order_items_df
    )
    features_df = salted_join(
        finished_df, baskets_df, "order_id", spread_by="delivery_id"
    ).withColumn(
        "actual_minutes",
        seconds_between("started_at", "finished_at").cast("double") / 60,
    )
    cutoff_ts = lit(cutoff).cast("timestamp_ntz")
    model = AdditiveModel.fit(
        features_df.filter(col("finished_at") < cutoff_ts),
        log("actual_minutes"),
        DURATION_FACTORS,
    )
    scored_df = model.score(
        features_df.filter(col("started_at") >= cutoff_ts),
        "delivery_id",
        "actual_minutes",
    )
    return scored_df.selectExpr(
        "delivery_id", "actual_minutes", "exp(score) AS predicted_minutes"
    )


def area_under_roc(risks: DataFrame) -> float | None:
    """Return the ROC AUC of the cancellation risks, or None unless both classes are present."""
    # Risks are rounded to RISK_DECIMAL_PLACES, which bounds the number of rows collected to the driver.
    counts_df = risks.groupBy(F.round("risk", RISK_DECIMAL_PLACES)).agg(
        count_if("cancelled"), count("*")
    )
    u_statistic = total_positives = total_negatives = 0
    for _, positives, order_count in sorted(counts_df.collect()):
        u_statistic += positives * (total_negatives + (order_count - positives) / 2)
        total_positives += positives
        total_negatives += order_count - positives
    return (
        u_statistic / (total_positives * total_negatives)
        if total_positives and total_negatives
        else None
    )


def mean_absolute_error(minutes: DataFrame) -> float | None:
    return minutes.selectExpr("avg(abs(predicted_minutes - actual_minutes))").first()[0]


def _with_line_counts(orders_df: DataFrame, order_items_df: DataFrame) -> DataFrame:
    return orders_df.join(
        order_items_df.groupBy("order_id").agg(count("*").alias("line_count")),
        "order_id",
        "left",
    )


def _log_odds(share: Column) -> Column:
    """Return the logit of ``share``. An epsilon keeps it finite even if all training orders have the same label."""
    return log((share + 1e-9) / (1 - share + 1e-9))
