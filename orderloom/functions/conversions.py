"""Lossless type casts.

A value that would overflow or need rounding becomes null and is recorded as a string in the row's ``unconverted``
map, so that a load can reject the row and report the original value. NaN is treated as missing, and floats are
interpreted by their shortest decimal representation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.schema import UNCONVERTED

# A double represents every integer up to this magnitude exactly.
MAX_EXACT_INTEGER = 2**53
NO_CAST_ERRORS_EXPR = "CAST(NULL AS map<string, string>)"


def cast_to_schema(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast ``df`` to ``target_types``, recording values that fail as strings in ``unconverted`` (null if none)."""
    source_types = dict(df.dtypes)
    casts = {}
    failure_checks = {}
    for name, target_type in target_types.items():
        if source_types[name] != target_type:
            casts[name], may_fail = _lossless_cast_expr(
                name, source_types[name], target_type
            )
            if may_fail:
                source_value = (
                    f"nanvl({name}, NULL)"
                    if source_types[name] in ("float", "double")
                    else name
                )
                failure_checks[name] = (
                    f"{source_value} IS NOT NULL AND {casts[name]} IS NULL"
                )
    errors = UNCONVERTED if UNCONVERTED in source_types else NO_CAST_ERRORS_EXPR
    if failure_checks:
        entries = ", ".join(
            f"'{name}', IF({failed}, try_cast({name} AS string), NULL)"
            for name, failed in failure_checks.items()
        )
        merged_errors = f"map_concat(coalesce({errors}, map()), map_filter(map({entries}), (_, text) -> text IS NOT NULL))"
        errors = (
            f"IF({' OR '.join(failure_checks.values())}, {merged_errors}, {errors})"
        )
    return df.withColumns(
        {name: F.expr(expr) for name, expr in {**casts, UNCONVERTED: errors}.items()}
    )


def raise_on_cast_errors(df: DataFrame) -> DataFrame:
    """Drop ``unconverted`` for readers that don't support it. Evaluating a row with a cast error raises an error."""
    error_message = (
        f"concat('values do not fit their columns: ', to_json({UNCONVERTED}))"
    )
    return df.filter(
        f"IF({UNCONVERTED} IS NULL, true, raise_error({error_message}))"
    ).drop(UNCONVERTED)


def _lossless_cast_expr(
    name: str, source_type: str, target_type: str
) -> tuple[str, bool]:
    """Return a cast expression that yields null if the cast is lossy, and whether the cast can fail."""
    if source_type in ("float", "double"):
        value = f"double(string({name}))" if source_type == "float" else name
        return (
            (value, False)
            if target_type == "double"
            else (_cast_from_double_expr(value, target_type), True)
        )
    cast = f"try_cast({name} AS {target_type})"
    if (
        source_type == "void"
        or target_type == "string"
        or (source_type == "int" and target_type in ("bigint", "double"))
    ):
        return cast, False
    in_range = (
        f"{name} BETWEEN {-MAX_EXACT_INTEGER} AND {MAX_EXACT_INTEGER}"
        if target_type == "double"
        else "true"
    )
    return (
        f"IF({in_range} AND try_cast({cast} AS {source_type}) = {name}, {cast}, NULL)",
        True,
    )


def _cast_from_double_expr(value: str, target_type: str) -> str:
    if target_type.startswith("decimal"):
        rounded = f"try_cast({_format_double_expr(value)} AS {target_type})"
        return f"IF(double({rounded}) = {value}, {rounded}, NULL)"
    decimal_string = f"trim(TRAILING '0' FROM try_cast({_cast_from_double_expr(value, 'decimal(38,22)')} AS string))"
    return f"""CASE
        WHEN {value} != rint({value}) THEN {decimal_string if target_type == "string" else "NULL"}
        WHEN abs({value}) <= {MAX_EXACT_INTEGER}D THEN try_cast(try_cast({value} AS bigint) AS {target_type})
        WHEN NOT isnan({value}) THEN try_cast({_cast_from_double_expr(value, "decimal(38,0)")} AS {target_type})
    END"""


def _format_double_expr(value: str) -> str:
    """Format a double, retrying long results at 15, 16 and 17 digits because Java 17 can print excess digits."""
    digits_15, digits_16, digits_17 = (
        f"format_string('%.{precision}e', {value})" for precision in (14, 15, 16)
    )
    return f"""CASE
        WHEN {value} IS NULL OR length(string({value})) <= 16 THEN string({value})
        WHEN try_cast({digits_15} AS double) = {value} THEN {digits_15}
        WHEN try_cast({digits_16} AS double) = {value} THEN {digits_16}
        ELSE {digits_17}
    END"""
