"""Dry-run reports for a load, computed from the feed and the stored tables without modifying them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, struct, when

from orderloom.functions.rows import all_not_null, concat_matching_names
from orderloom.operators.joins import salted_join
from orderloom.operators.reduce import union_all
from orderloom.plans.loading import get_latest_rows, get_rows_to_write
from orderloom.plans.mapping import TABLE_MAPPINGS, TableMapping
from orderloom.plans.reports import with_dictionary_text
from orderloom.plans.screening import FeedValidator, build_parent_checks
from orderloom.schema import LINEAGE_COLUMNS, TABLES
from orderloom.workspace import materialize


class LoadPreview:
    """A dry run of ``feed`` against the tables that ``read_table`` returns by name."""

    def __init__(self, feed: DataFrame, read_table: Callable[[str], DataFrame]):
        self.feed = feed
        self.stored = read_table
        self.screening = FeedValidator(feed, self._loaded_ids)

    def rejected_rows(self) -> DataFrame:
        """Return every feed row that a table would reject, with ``table_name`` and ``reason``."""
        self.screening.prepare(TABLE_MAPPINGS)
        return self.screening.rejected(TABLE_MAPPINGS)

    def missing_parents(self) -> DataFrame:
        """Return the feed's foreign key values that would have no parent row, with their occurrence counts."""
        self.screening.prepare(TABLE_MAPPINGS)
        checks = build_parent_checks(*TABLE_MAPPINGS.values())
        missing_ids = [
            when(col(check.flag), check.id(self.feed)).alias(check.column)
            for check in checks
        ]
        return (
            self.screening.flagged_feed(checks)
            .select("file_name", *missing_ids)
            .unpivot("file_name", None, "column_name", "missing_id")
            .filter("missing_id IS NOT NULL")
            .groupBy("column_name", "missing_id")
            .agg(count("*").alias("feed_rows"), F.min("file_name").alias("first_file"))
        )

    def order_changes(self) -> DataFrame:
        """Classify each order the feed would write as 'insert', 'update' (with changed columns) or 'unchanged'."""
        self.screening.prepare(["stores", "orders"])
        incoming = self._winners(TABLE_MAPPINGS["orders"]).withColumnRenamed(
            "address_text", "address"
        )
        value_columns = sorted(set(incoming.columns) - {"order_id", *LINEAGE_COLUMNS})
        stored = with_dictionary_text(
            self.stored("orders"), "address_id", self.stored("addresses"), "address"
        )
        joined = incoming.join(
            stored.select("order_id", struct(*value_columns).alias("old")),
            "order_id",
            "left",
        )
        changed_columns = concat_matching_names(
            {name: expr(f"NOT {name} <=> old.{name}") for name in value_columns}
        )
        return joined.withColumn(
            "changed_columns", when(col("old").isNotNull(), changed_columns)
        ).selectExpr(
            "order_id",
            "IF(old IS NULL, 'insert', IF(changed_columns IS NULL, 'unchanged', 'update')) AS action",
            "changed_columns",
            "source_file",
        )

    def null_overwrites(self) -> DataFrame:
        """Return the stored values that the load would overwrite with null, and the source file responsible."""
        self.screening.prepare(TABLE_MAPPINGS)
        return union_all(
            self._wiped(mapping)
            for mapping in TABLE_MAPPINGS.values()
            if _get_nullable_columns(mapping)
        )

    def row_accounts(self) -> DataFrame:
        """Count rows by outcome for each file and keyed table; the four counts sum to the file's row count.

        A row is dropped for a null lookup value, rejected, superseded by a duplicate or a later row, or written.
        """
        self.screening.prepare(TABLE_MAPPINGS)
        status_columns = [
            when(
                ~all_not_null([mapping.lookup.text]) if mapping.lookup else lit(False),
                "dropped",
            )
            .when(isnotnull(name), "rejected")
            .otherwise("accepted")
            .alias(name)
            for name, mapping in TABLE_MAPPINGS.items()
        ]
        status_counts = (
            self.screening.verdicts(TABLE_MAPPINGS)
            .groupBy("file_name", *status_columns)
            .count()
        )
        written = [
            get_rows_to_write(self.screening.accepted(name), mapping).selectExpr(
                "source_file AS file_name",
                "1L AS count",
                f"'{name}' AS table_name",
                "'written' AS fate",
            )
            for name, mapping in TABLE_MAPPINGS.items()
        ]
        return (
            union_all(
                [
                    status_counts.unpivot(
                        ["file_name", "count"], None, "table_name", "fate"
                    ),
                    *written,
                ]
            )
            .groupBy("file_name", "table_name")
            .agg(
                expr("sum(IF(fate = 'dropped', count, 0)) AS dropped_rows"),
                expr("sum(IF(fate = 'rejected', count, 0)) AS rejected_rows"),
                expr(
                    "sum(decode(fate, 'accepted', count, 'written', -count, 0)) AS superseded_rows"
                ),
                expr("sum(IF(fate = 'written', count, 0)) AS written_rows"),
            )
        )

    def order_setbacks(self) -> DataFrame:
        """Return the orders that are paid or cancelled in an earlier file but not in their latest file.

        This usually means a stale state was resent after the final one. ``paid_in`` and ``cancelled_in`` name the
        last file that had the state, and are null if that state did not regress.
        """
        self.screening.prepare(["stores", "orders"])
        grouped_orders = self.screening.accepted("orders").groupBy("order_id")
        return grouped_orders.agg(
            expr("max(file_name) AS winning_file"),
            *[
                expr(
                    f"nullif(max(IF({column} IS NULL, NULL, file_name)), max(file_name)) AS {name}"
                )
                for column, name in (
                    ("paid_at", "paid_in"),
                    ("order_cancellation_reason", "cancelled_in"),
                )
            ],
        ).filter("paid_in IS NOT NULL OR cancelled_in IS NOT NULL")

    def _wiped(self, mapping: TableMapping) -> DataFrame:
        key = mapping.table_key
        id_column = mapping.table.id_column
        nullable_columns = _get_nullable_columns(mapping)
        null_flags = (
            self._winners(mapping)
            .filter(" OR ".join(f"{name} IS NULL" for name in nullable_columns))
            .selectExpr(
                *key,
                "source_file",
                *[f"{name} IS NULL AS blank_{name}" for name in nullable_columns],
            )
        )
        stored = self.stored(mapping.name)
        if mapping.table.natural_key:
            joined = salted_join(stored, null_flags, key, "inner", spread_by=id_column)
        else:
            joined = stored.join(null_flags, key)
        overwrite_sql = ", ".join(
            f"IF(blank_{name} AND {name} IS NOT NULL, '{name}', NULL)"
            for name in nullable_columns
        )
        return joined.selectExpr(
            f"'{mapping.name}' AS table_name",
            f"{id_column} AS row_id",
            f"explode(array({overwrite_sql})) AS column_name",
            "source_file",
        ).filter("column_name IS NOT NULL")

    def _winners(self, mapping: TableMapping) -> DataFrame:
        return get_latest_rows(self.screening.accepted(mapping.name), mapping)

    def _loaded_ids(self, name: str) -> DataFrame:
        ids = [
            df.select(TABLES[name].id_column)
            for df in (self.stored(name), self.screening.accepted(name))
        ]
        return materialize(union_all(ids).distinct())


def _get_nullable_columns(mapping: TableMapping) -> list[str]:
    """Return the target columns that an upsert may set to null. The lookup value is never null."""
    lookup_column = mapping.lookup.text if mapping.lookup else None
    return [
        mapping.renamed.get(name, name)
        for name in mapping.values
        if name != lookup_column
    ]
