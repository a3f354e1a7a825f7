"""Entry points for the matching jobs. Each takes a dataset directory (see ``Dataset``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.matching import groups, places, spellings
from orderloom.sources.dataset import Dataset


def address_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group addresses that differ only in case, whitespace or Unicode form, and propose a canonical one."""
    dataset = Dataset(spark, data_dir)
    return spellings.find_spelling_groups(
        dataset.read("addresses"), dataset.read("orders")
    )


def address_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find address pairs that differ by a single non-digit character edit."""
    return spellings.find_one_edit_pairs(Dataset(spark, data_dir).read("addresses"))


def match_same_place_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored and manually entered addresses by delivery point, allowing for typos, abbreviations and notes."""
    dataset = Dataset(spark, data_dir)
    return places.cluster_addresses(dataset.all_addresses(), dataset.read("orders"))


def linked_user_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts that are linked by shared phone numbers."""
    dataset = Dataset(spark, data_dir)
    return groups.find_account_groups(dataset.feed, dataset.read("users"))


def replacement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that substitute for each other, directly or transitively."""
    return groups.find_substitute_groups(Dataset(spark, data_dir).read("order_items"))
