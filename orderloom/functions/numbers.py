"""Casts from the feed's floating-point values to the tables' integer types."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, substring_index, when


@dataclass(frozen=True)
class IntegerCastRule:
    """Rule for casting a double column to a signed integer of ``bits`` bits.

    Amounts are truncated toward zero; ids (``whole``) must have no fractional part. Null and NaN are
    treated as missing values and are allowed.
    """

    column: str
    bits: int
    whole: bool = False

    @property
    def _fits(self) -> str:
        # Truncation toward zero brings -2^31 - 0.5 into range. Doubles near the 64-bit limit have no fractional part.
        limit = 2 ** (self.bits - 1)
        lower_bound_check = f">= {-limit}D" if self.bits == 64 else f"> {-limit - 1}D"
        in_range = f"{self.column} {lower_bound_check} AND {self.column} < {limit}D"
        return (
            f"{in_range} AND {self.column} = rint({self.column})"
            if self.whole
            else in_range
        )

    def value(self) -> Column:
        """Cast the column to an integer, returning null for missing or invalid values."""
        target_type = "bigint" if self.bits == 64 else "int"
        return expr(f"IF({self._fits}, try_cast({self.column} AS {target_type}), NULL)")

    def value_of_text(self, decimal_string: Column) -> Column:
        """Apply the cast rule to a plain decimal string, such as an id that a double can't represent exactly."""
        integer = substring_index(decimal_string, ".", 1).try_cast(
            "bigint" if self.bits == 64 else "int"
        )
        return (
            when(~decimal_string.rlike(r"\.\d*[1-9]"), integer)
            if self.whole
            else integer
        )

    def is_bad(self) -> Column:
        """Check whether a value is present but infinite, out of range, or an id with a fractional part."""
        return expr(
            f"{self.column} IS NOT NULL AND NOT isnan({self.column}) AND NOT ({self._fits})"
        )


def nan_to_null(column: str) -> Column:
    return expr(f"nanvl({column}, NULL)")


def apply_percent_discount(amount_cents: Column, percent: Column) -> Column:
    """Discount an integer amount in cents by ``percent`` (scale 9), returning currency units rounded once to scale 2.

    Ties round away from zero. Spark silently rounds the product of two high-precision decimals, so this uses
    integer arithmetic and splits the amount so that neither partial product exceeds 38 digits.
    """
    integer_type = "decimal(38,0)"
    scale_factor = lit(10**11).cast("decimal(12,0)")
    multiplier = scale_factor - (percent * lit(10**9).cast("decimal(10,0)")).cast(
        integer_type
    )
    low = amount_cents % scale_factor
    high = ((amount_cents - low) / scale_factor).cast(integer_type)
    net_cents = high * multiplier + (
        F.round(low * multiplier, -11) / scale_factor
    ).cast(integer_type)
    return (net_cents * expr("0.01BD")).cast("decimal(38,2)")
