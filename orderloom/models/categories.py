"""Predict product categories from title words with a naive Bayes classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    upper,
)

from orderloom.operators.joins import salted_join
from orderloom.operators.reduce import get_last_per_key
from orderloom.schema import POSITION_COLUMNS
from orderloom.workspace import materialize

# Hold out every fifth categorised product from training to measure accuracy.
HOLDOUT_CONDITION = "item_id % 5 = 0"

# Smoothing pseudo-count of titles per word, distributed across categories in proportion to their size.
PRIOR_TITLES = 20


def propose_categories(items: DataFrame, feed: DataFrame) -> DataFrame:
    """Predict categories for titled products that lack one, in the table or the feed, and for the holdout set."""
    titled_items = items.filter("item_title IS NOT NULL")
    is_training = expr(f"category_id IS NOT NULL AND NOT {HOLDOUT_CONDITION}")
    stored_items = titled_items.filter(~is_training).selectExpr(
        "item_id",
        "IF(category_id IS NULL, 'stored_gap', 'holdout') AS role",
        "item_title",
    )
    feed_only_items = _find_uncategorised_items(feed).join(
        items, "item_id", "left_anti"
    )
    to_classify = stored_items.unionByName(
        feed_only_items.selectExpr("item_id", "'feed_gap' AS role", "item_title")
    )
    return classify(titled_items.filter(is_training), materialize(to_classify))


def classify(training: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``predicted_category_id`` to ``items``. Titles with no known words fall back to the most frequent category.

    A title is scored only for categories in which at least one of its words occurs. Weights are summed as decimals,
    so scores don't depend on row order.
    """
    category_counts = materialize(
        training.groupBy("category_id").agg(count("*").alias("titles"))
    )
    total, majority_class = category_counts.selectExpr(
        "sum(titles)", "min_by(category_id, (-titles, category_id))"
    ).first()
    priors = category_counts.select(
        "category_id", (col("titles") / (total or 1)).alias("share")
    )
    word_counts = (
        training.select("category_id", _explode_distinct_words())
        .groupBy("word", "category_id")
        .count()
    )
    weights = salted_join(
        word_counts, priors, "category_id", spread_by="word", keys_from=training
    ).selectExpr(
        "word",
        "category_id",
        "share",
        f"CAST(log1p(count / ({PRIOR_TITLES} * share)) AS decimal(18,9)) AS weight",
    )
    top_categories = (
        salted_join(
            items.select("item_id", _explode_distinct_words()),
            materialize(weights),
            "word",
            "inner",
            spread_by="item_id",
        )
        .groupBy("item_id", "category_id", "share")
        .agg(expr("ln(share) + sum(weight) AS score"))
        .groupBy("item_id")
        .agg(expr("min_by(category_id, (-score, category_id)) AS best"))
    )
    prediction = coalesce("best", lit(majority_class).cast("bigint")).alias(
        "predicted_category_id"
    )
    return items.join(top_categories, "item_id", "left").select(
        *items.columns, prediction
    )


def holdout_accuracy(predictions: DataFrame, items: DataFrame) -> float | None:
    holdout = predictions.filter("role = 'holdout'").join(
        items.select("item_id", "category_id"), "item_id"
    )
    return holdout.selectExpr(
        "avg(int(predicted_category_id <=> category_id))"
    ).first()[0]


def _find_uncategorised_items(feed: DataFrame) -> DataFrame:
    """Return the latest title of each product that has no category in any feed row."""
    titles = feed.filter(
        "item_id IS NOT NULL AND item_title IS NOT NULL AND item_category IS NULL"
    )
    categorised_ids = (
        feed.filter("item_category IS NOT NULL").select("item_id").distinct()
    )
    latest_titles = get_last_per_key(
        titles.select("item_id", "item_title", *POSITION_COLUMNS), ["item_id"]
    )
    return latest_titles.join(categorised_ids, "item_id", "left_anti")


def _explode_distinct_words() -> Column:
    # Case-fold by uppercasing first, so that 'ß' matches 'SS'.
    words = regexp_extract_all(lower(upper("item_title")), lit(r"[\p{L}\p{M}]+"), 0)
    return explode(array_distinct(words)).alias("word")
