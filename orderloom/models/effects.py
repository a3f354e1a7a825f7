"""An additive model: a prediction is the global mean plus one effect per factor, such as store and hour.

A level's effect is the difference between its mean and the global mean, shrunk towards zero for levels with few
rows. Fitting therefore takes one aggregation, factors can have high cardinality (such as customer id), and unseen
levels have no effect. All sums use decimals, so the result doesn't depend on partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, posexplode

from orderloom.operators.joins import salted_join
from orderloom.workspace import materialize

DECIMAL_TYPE = "decimal(18,9)"


@dataclass(frozen=True)
class Factor:
    """A categorical feature defined by the SQL expression ``level``.

    ``prior_rows`` sets the smoothing: at that many rows, a level's mean and the global mean are weighted equally.
    """

    level: str
    prior_rows: int


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. ``base`` and ``effects`` are on the link scale; ``base`` is None without training rows."""

    factors: Sequence[Factor]
    base: Column | None
    effects: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target: Column,
        factors: Sequence[Factor],
        link: Callable[[Column], Column] = lambda mean: mean,
    ) -> AdditiveModel:
        exploded_df = df.select(
            target.cast(DECIMAL_TYPE).alias("target"), _explode_factor_levels(factors)
        )
        stats_df = materialize(
            exploded_df.groupBy("factor", "level").agg(
                expr("sum(target) total"), expr("count(*) rows")
            )
        )
        total, count = (
            stats_df.filter("factor = 0").agg(F.sum("total"), F.sum("rows")).first()
        )
        global_mean = lit(float(total / count) if count else 0.0)
        prior_rows = lit([factor.prior_rows for factor in factors])[col("factor")]
        smoothed_mean = (col("total") + prior_rows * global_mean) / (
            col("rows") + prior_rows
        )
        effects_df = stats_df.select(
            "factor",
            "level",
            (link(smoothed_mean) - link(global_mean))
            .cast(DECIMAL_TYPE)
            .alias("effect"),
        )
        return cls(factors, link(global_mean) if count else None, effects_df)

    def score(
        self, df: DataFrame, id_column: str, *passthrough_columns: str
    ) -> DataFrame:
        """Return each row's id, ``passthrough_columns`` and link-scale ``score`` (null if the model is untrained)."""
        exploded_df = df.select(
            id_column, *passthrough_columns, _explode_factor_levels(self.factors)
        )
        joined_df = salted_join(
            exploded_df, self.effects, ["factor", "level"], spread_by=id_column
        )
        intercept = lit(None).cast("double") if self.base is None else self.base
        return joined_df.groupBy(id_column, *passthrough_columns).agg(
            (intercept + expr("sum(coalesce(effect, 0))")).alias("score")
        )


def _explode_factor_levels(factors: Sequence[Factor]) -> Column:
    """Explode to one row per factor, with the factor's index and a hash of its level. Null is a distinct level."""
    level_hashes = [
        expr(f"xxhash64(({factor.level}) IS NULL, {factor.level})")
        for factor in factors
    ]
    return posexplode(array(*level_hashes)).alias("factor", "level")
