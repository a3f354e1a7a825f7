"""Test column expressions against exact results computed in Python."""

import math
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from orderloom.functions.numbers import IntegerCastRule, apply_percent_discount
from orderloom.functions.rows import hash_columns
from orderloom.functions.text import normalize_text
from orderloom.functions.times import (
    from_epoch_nanos,
    truncate_to_hour,
    whole_seconds_between,
)
from tests.datasets import EXTREME_NUMBERS, TIMES, make_arrow_table

batch_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def batches_of(strategy):
    return st.lists(strategy, min_size=40, max_size=80)


def evaluate(spark, rows, schema, *expressions):
    df = spark.createDataFrame(
        make_arrow_table(rows, schema), ", ".join(map(" ".join, schema.items()))
    )
    return [column.to_pylist() for column in df.select(*expressions).toArrow().columns]


@pytest.mark.parametrize(("bits", "whole"), [(32, False), (64, False), (64, True)])
@batch_settings
@given(numbers=batches_of(st.none() | st.floats()))
@example(numbers=EXTREME_NUMBERS)
def test_integer_cast_truncates_toward_zero_or_flags_invalid_values(
    spark, bits, whole, numbers
):
    def cast_to_integer(number):
        if number is None or math.isnan(number):
            return None, False
        in_range = math.isfinite(number) and -(2 ** (bits - 1)) <= int(number) < 2 ** (
            bits - 1
        )
        return (
            (int(number), False)
            if in_range and (number.is_integer() or not whole)
            else (None, True)
        )

    rule = IntegerCastRule("x", bits, whole)
    results = evaluate(
        spark,
        [(number,) for number in numbers],
        {"x": "double"},
        rule.value(),
        rule.is_bad(),
    )
    assert list(zip(*results)) == list(map(cast_to_integer, numbers))


@batch_settings
@given(
    rows=batches_of(
        st.tuples(st.integers(-(10**32), 10**32), st.decimals(-200, 200, places=9))
    )
)
@example(
    rows=[
        (1, Decimal(50)),
        (-1, Decimal(50)),
        (1, Decimal("50.000000001")),
        (10**11 + 1, Decimal(150)),
    ]
)
def test_discount_is_exact_and_rounded_once(spark, rows):
    schema = {"hundredths": "decimal(38,0)", "percent": "decimal(38,9)"}
    [amounts] = evaluate(
        spark, rows, schema, apply_percent_discount(col("hundredths"), col("percent"))
    )
    with localcontext(prec=80, rounding=ROUND_HALF_UP):
        assert amounts == [
            (cents * (100 - percent) / 10_000).quantize(Decimal("0.01"))
            for cents, percent in rows
        ]


def test_timestamp_difference_and_truncation_use_wall_clock_time(spark):
    pairs = [(start, end) for start in TIMES for end in TIMES]
    schema = {"a": "timestamp_ntz", "b": "timestamp_ntz"}
    seconds, hours = evaluate(
        spark, pairs, schema, whole_seconds_between("a", "b"), truncate_to_hour("a")
    )
    assert seconds == [int((end - start).total_seconds()) for start, end in pairs]
    assert hours == [
        start.replace(minute=0, second=0, microsecond=0) for start, _ in pairs
    ]


@batch_settings
@given(nanos=batches_of(st.integers(-(2**63), 2**63 - 1)))
def test_nanoseconds_are_rounded_down(spark, nanos):
    [timestamps] = evaluate(
        spark,
        [(epoch_ns,) for epoch_ns in nanos],
        {"n": "bigint"},
        from_epoch_nanos("n"),
    )
    assert timestamps == [
        datetime(1970, 1, 1) + timedelta(microseconds=epoch_ns // 1000)
        for epoch_ns in nanos
    ]


def test_row_hash_distinguishes_null_positions_and_column_boundaries(spark):
    rows = [
        ("a", None, 0.0),
        (None, "a", 0.0),
        ("a", "", 0.0),
        ("", "a", 0.0),
        ("a", None, -0.0),
    ]
    [digests] = evaluate(
        spark, rows, {"x": "string", "y": "string", "z": "double"}, hash_columns("xyz")
    )
    assert len(set(digests)) == 4 and digests[0] == digests[-1]


def test_normalize_text_changes_only_case_whitespace_and_unicode_form(spark):
    texts = [("\u00a0CAFE\u0301\r\n\u2003Row,\u00851 ",), ("\u200bA\x1f",), (None,)]
    assert evaluate(spark, texts, {"x": "string"}, normalize_text(col("x"))) == [
        ["café row, 1", "\u200ba\x1f", None]
    ]
