"""Schemas for the flat export and the nine related tables that it is normalised into."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

DISCOUNT_PLACES = 9

# Export file schema: one row per order, line item and delivery.
FEED_COLUMNS = {
    "order_id": "bigint",
    "user_id": "bigint",
    "user_phone": "string",
    "driver_id": "bigint",
    "driver_phone": "string",
    "address_text": "string",
    "store_id": "bigint",
    "store_address": "string",
    "item_id": "bigint",
    "item_title": "string",
    "item_category": "string",
    "created_at": "timestamp_ntz",
    "paid_at": "timestamp_ntz",
    "payment_type": "string",
    "order_discount": f"decimal(38,{DISCOUNT_PLACES})",
    "order_cancellation_reason": "string",
    "item_quantity": "double",
    "item_price": "double",
    "item_canceled_quantity": "double",
    "item_replaced_id": "double",
    "item_discount": "double",
    "delivery_started_at": "timestamp_ntz",
    "delivered_at": "timestamp_ntz",
    "canceled_at": "timestamp_ntz",
}

# Source position of a feed row. The pair uniquely identifies the row, and its sort order defines "later".
POSITION_COLUMNS = {"file_name": "string", "row_no": "bigint"}

# Extra column on a feed read from files. Holds the raw text of values that cannot be cast to their column's type.
UNCONVERTED = "unconverted"

# Position of the feed row that last wrote a table row; null for rows never written by a load.
LINEAGE_COLUMNS = {"source_file": "string", "source_row": "bigint"}

RENAME_COLUMNS = {
    "rename_id": "bigint",
    "old_name": "string",
    "new_name": "string",
    "requested_at": "timestamp_ntz",
}


@dataclass(frozen=True)
class Table:
    """A target table definition. The first column is the primary key.

    A table with a ``natural_key`` gets a surrogate primary key from a sequence, and the natural key is unique
    unless it contains a null. ``references`` maps each foreign key column to its parent table.
    """

    name: str
    columns: Mapping[str, str]
    natural_key: tuple[str, ...] = ()
    references: Mapping[str, str] = field(default_factory=dict)

    @property
    def id_column(self) -> str:
        return next(iter(self.columns))

    @property
    def value_columns(self) -> list[str]:
        return list(self.columns)[1:]

    @property
    def parents(self) -> list[str]:
        return list(dict.fromkeys(self.references.values()))

    @property
    def is_dictionary(self) -> bool:
        """Whether this is a lookup table that only maps strings to IDs, so a value can be renamed in one place."""
        return tuple(self.value_columns) == self.natural_key


# Target tables in dependency order, parents before children.
TABLES = {
    table.name: table
    for table in (
        Table("users", {"user_id": "bigint", "user_phone": "string"}),
        Table("drivers", {"driver_id": "bigint", "driver_phone": "string"}),
        Table(
            "addresses",
            {"address_id": "bigint", "address": "string"},
            natural_key=("address",),
        ),
        Table(
            "categories",
            {"category_id": "bigint", "category_name": "string"},
            natural_key=("category_name",),
        ),
        Table(
            "stores",
            {"store_id": "bigint", "store_address_id": "bigint"},
            references={"store_address_id": "addresses"},
        ),
        Table(
            "items",
            {"item_id": "bigint", "category_id": "bigint", "item_title": "string"},
            references={"category_id": "categories"},
        ),
        Table(
            "orders",
            {
                "order_id": "bigint",
                "user_id": "bigint",
                "store_id": "bigint",
                "address_id": "bigint",
                "created_at": "timestamp_ntz",
                "paid_at": "timestamp_ntz",
                "payment_type": "string",
                "order_discount": f"decimal(38,{DISCOUNT_PLACES})",
                "order_cancellation_reason": "string",
            },
            references={
                "user_id": "users",
                "store_id": "stores",
                "address_id": "addresses",
            },
        ),
        Table(
            "order_items",
            {
                "order_item_id": "bigint",
                "order_id": "bigint",
                "item_id": "bigint",
                "item_quantity": "int",
                "item_price": "decimal(38,0)",
                "item_canceled_quantity": "int",
                "item_replaced_id": "bigint",
                "item_discount": "decimal(38,0)",
            },
            natural_key=("order_id", "item_id"),
            references={
                "order_id": "orders",
                "item_id": "items",
                "item_replaced_id": "items",
            },
        ),
        Table(
            "deliveries",
            {
                "delivery_id": "bigint",
                "order_id": "bigint",
                "driver_id": "bigint",
                "started_at": "timestamp_ntz",
                "finished_at": "timestamp_ntz",
                "cancelled_at": "timestamp_ntz",
            },
            natural_key=("order_id", "driver_id", "started_at"),
            references={"order_id": "orders", "driver_id": "drivers"},
        ),
    )
}


def to_ddl(*column_sets: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(
        f"{name} {data_type}"
        for columns in column_sets
        for name, data_type in columns.items()
    )


def with_discount_places(columns: Mapping[str, str], scale: int) -> dict[str, str]:
    """Return a copy of ``columns`` with the given decimal scale for ``order_discount``."""
    return {
        name: f"decimal(38,{scale})" if name == "order_discount" else data_type
        for name, data_type in columns.items()
    }


def feed_columns_of_type(data_type: str) -> list[str]:
    return [
        name
        for name, declared_type in FEED_COLUMNS.items()
        if declared_type == data_type
    ]


def with_ancestors(table_names: Iterable[str]) -> list[str]:
    """Return the given tables and their transitive dependencies, parents first."""
    required = set(table_names)
    if unknown := required - TABLES.keys():
        raise ValueError(f"unknown tables: {sorted(unknown)}")
    for table in reversed(TABLES.values()):
        if table.name in required:
            required.update(table.parents)
    return [name for name in TABLES if name in required]


def get_dependency_levels() -> list[list[str]]:
    """Group the tables by dependency depth, so each references only tables in earlier levels."""
    depths: dict[str, int] = {}
    for table in TABLES.values():
        depths[table.name] = max(
            (depths[parent] + 1 for parent in table.parents), default=0
        )
    return [
        [name for name in TABLES if depths[name] == depth]
        for depth in sorted(set(depths.values()))
    ]


def get_referencing_columns(parent: str) -> list[tuple[str, str]]:
    """Return a (table, column) pair for each foreign key that references ``parent``."""
    return [
        (table.name, column)
        for table in TABLES.values()
        for column, target in table.references.items()
        if target == parent
    ]


def get_id_columns(name: str) -> list[tuple[str, str]]:
    """Return (table, column) pairs for a table's primary key, followed by the foreign keys that reference it."""
    return [(name, TABLES[name].id_column), *get_referencing_columns(name)]
