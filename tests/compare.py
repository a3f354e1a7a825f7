"""Helpers for comparing job output with reference SQL results from DuckDB."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from orderloom.plans import sql
from orderloom.plans.reports import resolve_dictionary_ids, with_stored_ids
from orderloom.schema import TABLES

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}

LOADED_TABLES = {
    "users": sql.LOADED_USERS,
    "drivers": sql.LOADED_DRIVERS,
    "addresses": sql.LOADED_ADDRESSES,
    "categories": sql.LOADED_CATEGORIES,
    "stores": sql.LOADED_STORES,
    "items": sql.LOADED_ITEMS,
    "orders": sql.LOADED_ORDERS,
    "order_items": sql.LOADED_ORDER_ITEMS,
    "deliveries": sql.LOADED_DELIVERIES,
}


def run_sql(query: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the dataset and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.execute(query)
        columns = [(name, str(dtype).lower()) for name, dtype, *_ in result.description]
        return [
            (name, SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in columns
        ], result.fetchall()


def collect_rows(df: DataFrame) -> Counter:
    """Collect the DataFrame's rows as a multiset of normalized tuples."""
    return Counter(
        _normalize_row(row)
        for row in zip(*(column.to_pylist() for column in df.toArrow().columns))
    )


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    columns, rows = run_sql(query, data_dir)
    assert df.dtypes == columns
    assert_rows(df, rows)


def assert_rows(df: DataFrame, expected_rows: list[tuple]) -> None:
    actual = collect_rows(df)
    expected = Counter(map(_normalize_row, expected_rows))
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected, such as {unexpected[:3]}; {len(missing)} missing, such as {missing[:3]}"


def assert_valid_ids(df: DataFrame, table: str, data_dir: str) -> None:
    """Assert that IDs are unique, existing rows keep their ``stored_id``, and new IDs exceed the stored maximum."""
    id_column = TABLES[table].id_column
    [(max_stored_id,)] = run_sql(
        f"SELECT max({id_column}) FROM stored_{table}", data_dir
    )[1]
    ids = df.select(id_column, "stored_id").collect()
    assert len({id_ for id_, _ in ids}) == len(ids)
    assert all(
        id_ > max_stored_id if stored_id is None else id_ == stored_id
        for id_, stored_id in ids
    )


def _normalize_row(row: tuple) -> tuple:
    """Round doubles to 12 significant digits, since floating-point sums depend on evaluation order."""
    return tuple(
        float(f"{value:.12g}") if isinstance(value, float) else value for value in row
    )
