"""Delivery metrics. An order may have several deliveries; all timestamps are wall-clock times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
)

from orderloom.functions.rows import all_not_null
from orderloom.functions.times import EPOCH, seconds_between, whole_seconds_between
from orderloom.operators.joins import salted_join
from orderloom.operators.running import RunningAggregate, with_running_aggregates

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def outcomes(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Classify each order as 'cancelled', 'delivered', 'under_way' or 'waiting' and compute its time to delivery."""
    delivery_stats = deliveries.groupBy("order_id").agg(
        expr("count(DISTINCT driver_id) AS drivers"),
        expr("max(IF(cancelled_at IS NULL, finished_at, NULL)) AS arrival"),
        expr(
            "bool_or(started_at IS NOT NULL AND finished_at IS NULL AND cancelled_at IS NULL) AS on_the_road"
        ),
    )
    outcome = (
        when(isnotnull("order_cancellation_reason"), "cancelled")
        .when(isnotnull("arrival"), "delivered")
        .when(col("on_the_road"), "under_way")
        .otherwise("waiting")
    )
    return (
        orders.join(delivery_stats, "order_id", "left")
        .withColumn(
            "delivered_at", expr("IF(order_cancellation_reason IS NULL, arrival, NULL)")
        )
        .select(
            "order_id",
            outcome.alias("outcome"),
            expr("coalesce(drivers, 0) AS driver_count"),
            "delivered_at",
            whole_seconds_between("created_at", "delivered_at").alias(
                "seconds_to_door"
            ),
        )
    )


def compute_handovers(deliveries: DataFrame) -> DataFrame:
    """Return each leg of an order after the first, with the previous and new driver and the gap between the legs."""
    sort_columns = ["started_at", "delivery_id"]
    legs = with_running_aggregates(
        deliveries.filter(all_not_null(["order_id", "driver_id", "started_at"])),
        ["order_id"],
        sort_columns,
        earlier_legs=RunningAggregate.sum(lit(1)),
        previous=RunningAggregate.max(
            struct(*sort_columns, "driver_id", "finished_at", "cancelled_at")
        ),
    )
    previous_status = (
        when(isnotnull("previous.finished_at"), "finished")
        .when(isnotnull("previous.cancelled_at"), "cancelled")
        .otherwise("open")
    )
    return legs.filter("earlier_legs > 0").select(
        "delivery_id",
        "order_id",
        expr("int(earlier_legs + 1) AS leg_no"),
        expr("previous.driver_id AS from_driver_id"),
        expr("driver_id AS to_driver_id"),
        previous_status.alias("previous_end"),
        whole_seconds_between(
            "nvl(previous.finished_at, previous.cancelled_at)", "started_at"
        ).alias("gap_seconds"),
    )


def compute_courier_utilization(deliveries: DataFrame) -> DataFrame:
    """Compute each courier's delivery count, trip count, busy time and peak number of concurrent deliveries.

    A trip merges overlapping or adjacent deliveries. Start (+1) and end (-1) events are summed per timestamp,
    and their running sum is the load. A trip starts when the load rises from zero and ends when it returns to
    zero, so the busy time is the sum of trip end times minus the sum of trip start times.
    """
    intervals = deliveries.withColumn(
        "ended_at", coalesce("finished_at", "cancelled_at")
    )
    events = (
        intervals.filter("driver_id IS NOT NULL AND ended_at > started_at")
        .selectExpr(
            "driver_id", "stack(2, started_at, 1, ended_at, -1) AS (instant, step)"
        )
        .groupBy("driver_id", "instant")
        .agg(expr("sum(step) AS step"), expr("count_if(step > 0) AS starts"))
    )
    loads = with_running_aggregates(
        events, ["driver_id"], ["instant"], load=RunningAggregate.sum(col("step"))
    )
    return (
        loads.fillna(0, ["load"])
        .withColumn("clock", seconds_between(EPOCH, "instant"))
        .groupBy("driver_id")
        .agg(
            expr("sum(starts) AS delivery_count"),
            expr("count_if(load = 0) AS trip_count"),
            expr(
                "double(sum(CASE WHEN load = 0 THEN -clock WHEN load + step = 0 THEN clock END)) AS busy_seconds"
            ),
            expr("max(load + step) AS peak_load"),
        )
    )


def compute_duration_quantiles(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 duration of finished deliveries per store, using mergeable quantile sketches."""
    finished_deliveries = deliveries.filter(
        "cancelled_at IS NULL AND finished_at >= started_at"
    )
    order_stores = orders.select("order_id", "store_id")
    duration = whole_seconds_between("started_at", "finished_at")
    quantiles = percentile_approx(duration, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        salted_join(
            finished_deliveries,
            order_stores,
            "order_id",
            "inner",
            spread_by="delivery_id",
        )
        .groupBy("store_id")
        .agg(
            count("*").alias("delivery_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )
