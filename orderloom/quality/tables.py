"""Checks for integrity constraints that a database would enforce but Parquet does not."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from orderloom.functions.rows import all_not_null
from orderloom.functions.times import whole_seconds_between
from orderloom.operators.joins import salted_join
from orderloom.operators.reduce import union_all
from orderloom.schema import TABLES, Table, get_id_columns

# Constraints are indexed per table: slot 0 is its primary key, followed by the foreign keys that reference it.
NUM_SLOTS = max(len(get_id_columns(name)) for name in TABLES)
UNIQUE_SLOT = -1


def build_constraint_report(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Count the checked, skipped (null key) and violating rows for each primary, unique and foreign key.

    Rows are pre-aggregated by key before the shuffle, and all foreign keys share one aggregation.
    """
    id_counts = _count_id_occurrences(read_table, TABLES)
    pk_check = "0, slot_0, true, id IS NULL OR slot_0 > 1"
    fk_checks = [
        f"{slot}, slot_{slot}, id IS NOT NULL, slot_0 = 0"
        for slot in range(1, NUM_SLOTS)
    ]
    id_results = id_counts.selectExpr(
        "subject",
        f"stack({NUM_SLOTS}, {', '.join([pk_check, *fk_checks])}) AS (slot, rows, checked, broken)",
    )
    unique_results = [
        _check_unique_key(read_table(name), table)
        for name, table in TABLES.items()
        if table.natural_key
    ]
    totals = (
        union_all([id_results, *unique_results])
        .groupBy("subject", "slot")
        .agg(
            expr("sum(IF(checked, rows, 0)) AS rows_checked"),
            expr("sum(IF(checked, 0, rows)) AS rows_skipped"),
            expr("sum(IF(checked AND broken, rows, 0)) AS violations"),
        )
    )
    values_sql = ", ".join(map(str, _iter_constraints()))
    constraints = id_counts.sparkSession.sql(
        f"VALUES {values_sql} AS rules(subject, slot, table_name, kind, column_names)"
    )
    return (
        constraints.join(totals, ["subject", "slot"], "left")
        .drop("subject", "slot")
        .fillna(0)
    )


def find_unreferenced_rows(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return the parent table rows that no foreign key references."""
    reference_count = " + ".join(f"slot_{slot}" for slot in range(1, NUM_SLOTS))
    id_counts = _count_id_occurrences(
        read_table, [name for name in TABLES if len(get_id_columns(name)) > 1]
    )
    return id_counts.filter(f"slot_0 > 0 AND {reference_count} = 0").selectExpr(
        "subject AS table_name", "id AS row_id"
    )


def find_timestamp_violations(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return one row per order or delivery and violated timestamp rule, with the gap in seconds."""

    def to_violations(
        rule: str, df: DataFrame, id_column: str, start: str, end: str
    ) -> DataFrame:
        gap = F.abs(whole_seconds_between(start, end)).alias("gap_seconds")
        return df.select(
            lit(rule).alias("rule"), col(id_column).alias("row_id"), "order_id", gap
        )

    def find_out_of_order(
        rule: str, df: DataFrame, id_column: str, start: str, end: str
    ) -> DataFrame:
        return to_violations(rule, df.filter(f"{end} < {start}"), id_column, start, end)

    order_times = orders.select("order_id", "created_at")
    deliveries_with_orders = salted_join(
        deliveries, order_times, "order_id", "inner", spread_by="delivery_id"
    )
    finished_and_cancelled = deliveries.filter(
        all_not_null(["finished_at", "cancelled_at"])
    )
    return union_all(
        [
            find_out_of_order(
                "paid_before_created", orders, "order_id", "created_at", "paid_at"
            ),
            find_out_of_order(
                "started_before_created",
                deliveries_with_orders,
                "delivery_id",
                "created_at",
                "started_at",
            ),
            find_out_of_order(
                "finished_before_started",
                deliveries,
                "delivery_id",
                "started_at",
                "finished_at",
            ),
            to_violations(
                "finished_and_cancelled",
                finished_and_cancelled,
                "delivery_id",
                "finished_at",
                "cancelled_at",
            ),
        ]
    )


def _iter_constraints() -> Iterable[tuple[str, int, str, str, str]]:
    for name, table in TABLES.items():
        for slot, (source_table, column) in enumerate(get_id_columns(name)):
            yield name, slot, source_table, "foreign" if slot else "primary", column
        if table.natural_key:
            yield name, UNIQUE_SLOT, name, "unique", ",".join(table.natural_key)


def _count_id_occurrences(
    read_table: Callable[[str], DataFrame], table_names: Iterable[str]
) -> DataFrame:
    """Count the occurrences in each slot, grouped by table (``subject``) and ``id``."""
    occurrences = union_all(
        read_table(source_table).selectExpr(
            f"'{name}' AS subject", f"{column} AS id", f"{slot} AS slot"
        )
        for name in table_names
        for slot, (source_table, column) in enumerate(get_id_columns(name))
    )
    counts = [
        expr(f"count_if(slot = {slot}) AS slot_{slot}") for slot in range(NUM_SLOTS)
    ]
    return occurrences.groupBy("subject", "id").agg(*counts)


def _check_unique_key(df: DataFrame, table: Table) -> DataFrame:
    key_counts = (
        df.groupBy(*table.natural_key)
        .count()
        .withColumn("checked", all_not_null(table.natural_key))
    )
    return key_counts.selectExpr(
        f"'{table.name}' AS subject",
        f"{UNIQUE_SLOT} AS slot",
        "count AS rows",
        "checked",
        "count > 1 AS broken",
    )
