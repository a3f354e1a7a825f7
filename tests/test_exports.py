"""Test reading and writing folders of export files."""

from datetime import datetime
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from orderloom.schema import FEED_COLUMNS, POSITION_COLUMNS
from orderloom.sources.dataset import Dataset
from orderloom.sources.feed import (
    FeedFolder,
    convert_feed_table,
    read_feed_table,
    validate_folder,
    write_exports,
)
from orderloom.sources.footers import inspect_exports
from orderloom.sources.listing import list_exports
from tests.compare import assert_rows, collect_rows
from tests.datasets import make_arrow_table, corrupt_pages


def test_exports_round_trip_with_arbitrary_file_names(spark, odd_dir, tmp_path):
    original = Dataset(spark, odd_dir)
    write_exports(original.raw_feed, str(tmp_path / "exports"))
    reloaded = Dataset(spark, str(tmp_path))
    # The edge-case feed uses row numbers 0, 3, 6 and so on.
    assert collect_rows(
        reloaded.feed.withColumn("row_no", 3 * col("row_no"))
    ) == collect_rows(original.feed)
    assert (
        reloaded.raw_feed.where("isnan(item_price)").count()
        == original.raw_feed.where("isnan(item_price)").count()
        > 0
    )

    with pytest.raises(FileExistsError):
        write_exports(original.raw_feed, str(tmp_path / "exports"))


def test_reads_files_with_mixed_pandas_and_declared_schemas(spark, tmp_path):
    pq.write_table(
        make_arrow_table(
            [{"order_id": 2**62 + 1, "driver_id": 2**62 + 1}], FEED_COLUMNS
        ),
        tmp_path / "declared",
    )
    pandas_data = {
        **dict.fromkeys(reversed(FEED_COLUMNS)),
        "order_id": pd.array([1, 2], "int32"),
        "driver_id": [7, None],
        "user_phone": [float("nan")] * 2,
        "payment_type": pd.Categorical(["card", None]),
        "order_discount": [12.5, None],
        "item_price": [3, 4],
        "created_at": pd.to_datetime(
            ["2026-03-08 02:30:00.000001700", "1969-12-31 23:59:59.999999700"]
        ),
        "unheard_of": "extra",
    }
    pd.DataFrame(pandas_data).to_parquet(tmp_path / "pandas")

    feed_df = FeedFolder(spark, str(tmp_path)).read()
    assert dict(feed_df.dtypes) == {**POSITION_COLUMNS, **FEED_COLUMNS}
    columns = [
        "order_id",
        "driver_id",
        "user_phone",
        "payment_type",
        "order_discount",
        "item_price",
        "created_at",
    ]
    assert_rows(
        feed_df.select(*POSITION_COLUMNS, *columns),
        [
            ("declared", 0, 2**62 + 1, 2**62 + 1, None, None, None, None, None),
            (
                "pandas",
                0,
                1,
                7,
                None,
                "card",
                Decimal("12.5"),
                3.0,
                datetime(2026, 3, 8, 2, 30, 0, 1),
            ),
            (
                "pandas",
                1,
                2,
                None,
                None,
                None,
                None,
                4.0,
                datetime(1969, 12, 31, 23, 59, 59, 999_999),
            ),
        ],
    )


def test_feed_table_reports_source_types_per_row(spark, tmp_path):
    for row_no, dtype in enumerate(["bigint", "double"]):
        schema = {**POSITION_COLUMNS, **FEED_COLUMNS, "driver_id": dtype}
        pq.write_table(
            make_arrow_table(
                [{"file_name": "f", "row_no": row_no, "driver_id": 7}], schema
            ),
            tmp_path / dtype,
        )
    feed_df = read_feed_table(spark, str(tmp_path)).select(
        "row_no", "driver_id", "stored_types.driver_id"
    )
    assert_rows(
        feed_df.toDF("row_no", "id", "kind"), [(0, 7, "bigint"), (1, 7, "double")]
    )


def test_row_numbers_are_preserved_when_file_spans_partitions(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 8192)
    table = make_arrow_table(
        [{"order_id": order_id} for order_id in range(2000)], FEED_COLUMNS
    )
    pq.write_table(table, tmp_path / "large", row_group_size=100)
    feed_df = FeedFolder(spark, str(tmp_path)).read()
    assert feed_df.rdd.getNumPartitions() > 1
    assert feed_df.where("row_no = order_id").count() == 2000


def test_validation_reports_files_that_cannot_be_loaded(spark, tmp_path):
    folder = tmp_path / "exports"
    valid_table = make_arrow_table([{"order_id": 1}] * 2, FEED_COLUMNS)
    folder.mkdir()
    pq.write_table(valid_table, folder / "good")
    pq.write_table(valid_table.drop_columns(["user_id", "paid_at"]), folder / "narrow")
    pq.write_table(
        make_arrow_table([], {**FEED_COLUMNS, "paid_at": "string"}), folder / "mistyped"
    )
    # Deliberately corrupt files.
    (folder / "cut").write_bytes((folder / "good").read_bytes()[:-20])
    (folder / "empty").touch()
    (folder / "_SUCCESS").touch()

    assert_rows(
        validate_folder(spark, str(folder), str(tmp_path / "set-aside")),
        [
            ("good", "ok", None, 2),
            ("narrow", "missing_columns", "paid_at,user_id", 2),
            *(
                (name, "unreadable", None, None)
                for name in ("mistyped", "cut", "empty")
            ),
        ],
    )
    reasons = dict(
        spark.read.parquet(str(tmp_path / "set-aside"))
        .select("file_name", "reason")
        .collect()
    )
    assert (
        reasons.keys() == {"narrow", "mistyped", "cut", "empty"}
        and reasons["mistyped"] == "paid_at is string"
    )
    with pytest.raises(ValueError, match="cannot load"):
        FeedFolder(spark, str(folder)).read()


def test_empty_folder_returns_empty_feed(spark, tmp_path):
    assert FeedFolder(spark, str(tmp_path)).read().isEmpty()


def test_all_entries_except_marker_files_are_read_or_reported(spark, tmp_path):
    def write_orders(path, *order_ids):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table([{"order_id": id_} for id_ in order_ids], FEED_COLUMNS),
            tmp_path / path,
        )

    for path, *order_ids in [
        ("a/part 1", 3),
        ("a/_first", 1, 2),
        ("a/z/part", 4),
        ("_b", 5),
        (".c", 6),
        ("d 9:00", 7),
    ]:
        write_orders(path, *order_ids)
    for marker in ("_SUCCESS", "a/_SUCCESS", ".b.crc", "d.md5", "_temporary/0/part"):
        write_orders(marker, 0)
    expected = [
        ("a", 0, 1),
        ("a", 1, 2),
        ("a", 2, 3),
        ("a", 3, 4),
        ("b", 0, 5),
        (".c", 0, 6),
        ("d 9:00", 0, 7),
    ]
    assert_rows(
        FeedFolder(spark, str(tmp_path)).read().select(*POSITION_COLUMNS, "order_id"),
        expected,
    )

    for path in (
        "_a",
        "unfinished/part",
        "unfinished/_temporary/part",
        "hollow/_SUCCESS",
    ):
        write_orders(path, 0)
    invalid_df = (
        FeedFolder(spark, str(tmp_path))
        .screen()
        .where("status != 'ok'")
        .select("file_name", "reason")
    )
    assert dict(invalid_df.collect()) == {
        "_a": "another entry is named a too",
        "unfinished": "it is still being written",
        "hollow": "it holds no file",
    }


def test_corrupt_page_in_file_split_across_tasks_marks_export_unreadable(
    spark, tmp_path
):
    table = make_arrow_table(
        [{"order_id": order_id} for order_id in range(2000)], FEED_COLUMNS
    )
    (tmp_path / "parts").mkdir()
    for path in ("sound", "parts/0", "parts/1"):
        pq.write_table(table, tmp_path / path, row_group_size=100)
    corrupt_pages(tmp_path / "parts/1", row_group=17)
    status_df = inspect_exports(
        list_exports(spark, str(tmp_path)).withColumn("size", lit(2**28)), FEED_COLUMNS
    )
    expected = [("sound", "ok", 2000), ("parts", "unreadable", None)]
    assert_rows(status_df.select("file_name", "status", "row_count"), expected)


def test_values_are_cast_losslessly_or_quarantined_as_text(spark, tmp_path):
    # Each case is (column, source value, expected value). Invalid cases expect the quarantined text.
    valid_cases = [
        ("user_phone", 79161234567.0, "79161234567"),
        ("user_phone", 2e23, "2" + "0" * 23),
        ("user_phone", 0.00025, "0.00025"),
        ("user_phone", float("nan"), None),
        ("store_id", 2.0**60, 1152921504606847000),
        ("store_id", Decimal("7.00"), 7),
        ("item_replaced_id", 2**53 + 1, 2**53 + 1),
        ("order_discount", 0.1, Decimal("0.1")),
        ("order_discount", 1e-12, Decimal("1e-12")),
        ("order_discount", pa.scalar(99.99, pa.float32()), Decimal("99.99")),
    ]
    invalid_cases = [
        ("user_phone", float("inf"), "Infinity"),
        ("store_id", 7.5, "7.5"),
        ("store_id", 1e19, "1.0E19"),
        ("store_id", Decimal("7.50"), "7.50"),
        ("order_id", pa.scalar(2**63, pa.uint64()), str(2**63)),
        ("item_price", 2**53 + 1, str(2**53 + 1)),
        ("order_discount", 1e30, "1.0E30"),
        ("order_discount", 0.1 + 0.2, "0.30000000000000004"),
    ]
    folder = tmp_path / "table"
    schema = {**POSITION_COLUMNS, **FEED_COLUMNS}
    folder.mkdir()
    for row_no, (column, source_value, _) in enumerate(valid_cases + invalid_cases):
        row = make_arrow_table(
            [{"file_name": "f", "row_no": row_no}], schema
        ).drop_columns(column)
        pq.write_table(
            row.append_column(column, pa.array([source_value])), folder / str(row_no)
        )

    rows = sorted(convert_feed_table(spark, str(folder), 12, str(tmp_path)).collect())
    expected = [(value, None) for _, _, value in valid_cases] + [
        (None, column) for column, _, _ in invalid_cases
    ]
    assert [
        (row[column], row.bad_columns)
        for row, (column, _, _) in zip(rows, valid_cases + invalid_cases)
    ] == expected
    quarantined = sorted(spark.read.parquet(str(tmp_path / "quarantine")).collect())
    assert [row.unconverted for row in quarantined] == [
        {column: text} for column, _, text in invalid_cases
    ]
    with pytest.raises(PySparkException, match="do not fit"):
        read_feed_table(spark, str(folder)).collect()
