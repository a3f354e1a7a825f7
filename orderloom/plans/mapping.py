"""Source-to-target column mappings and validation rules for each table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from orderloom.functions.numbers import IntegerCastRule
from orderloom.schema import TABLES, Table

# Integer cast rules for the five numeric columns of an order line. Prices and discounts are truncated too.
LINE_INTEGER_RULES = (
    IntegerCastRule("item_quantity", 32),
    IntegerCastRule("item_price", 64),
    IntegerCastRule("item_canceled_quantity", 32),
    IntegerCastRule("item_replaced_id", 64, whole=True),
    IntegerCastRule("item_discount", 64),
)

# The feed columns that populate each dictionary table.
DICTIONARY_SOURCES = {
    "addresses": ("address_text", "store_address"),
    "categories": ("item_category",),
}


@dataclass(frozen=True)
class Lookup:
    """A feed text column that the target table stores as a foreign key to a dictionary table."""

    text: str
    dictionary: str
    id_column: str


@dataclass(frozen=True)
class TableMapping:
    """Source-to-target mapping for a keyed table. Columns are identified by their feed names.

    - ``key`` identifies a row and ``values`` are the columns an upsert updates. A null in the key rejects the
      row, unless the column is in ``optional_key``.
    - With a ``lookup``, rows with a null lookup value are silently dropped, and a file may contain only one
      version of each key.
    - ``references`` lists the foreign keys whose parent row may be missing after the parent table has loaded.
      Users and drivers are excluded, since all their non-null ids are loaded.
    - Within a file, duplicate rows count only at their first occurrence, unless ``repeats_count`` is set. So
      values A, B, A resolve to B by default, and to A with ``repeats_count``.
    """

    name: str
    key: tuple[str, ...]
    values: tuple[str, ...]
    optional_key: tuple[str, ...] = ()
    lookup: Lookup | None = None
    references: Mapping[str, str] = field(default_factory=dict)
    numbers: tuple[IntegerCastRule, ...] = ()
    repeats_count: bool = False
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def table(self) -> Table:
        return TABLES[self.name]

    @property
    def columns(self) -> list[str]:
        return [*self.key, *self.values]

    @property
    def converted_columns(self) -> list[str]:
        """The columns whose source value must cast to its declared type for a row to load.

        Includes the row's customer or driver columns, since no foreign key check would detect a missing one.
        """
        unchecked_parents = (TABLE_MAPPINGS.keys() & self.table.parents) - set(
            self.references.values()
        )
        columns = {
            *self.columns,
            *(
                column
                for name in unchecked_parents
                for column in TABLE_MAPPINGS[name].columns
            ),
        }
        return sorted(columns - {rule.column for rule in self.numbers})

    @property
    def required_key(self) -> list[str]:
        return [name for name in self.key if name not in self.optional_key]

    @property
    def table_key(self) -> list[str]:
        return [self.renamed.get(name, name) for name in self.key]


TABLE_MAPPINGS = {
    mapping.name: mapping
    for mapping in (
        TableMapping("users", key=("user_id",), values=("user_phone",)),
        TableMapping("drivers", key=("driver_id",), values=("driver_phone",)),
        TableMapping(
            "stores",
            key=("store_id",),
            values=("store_address",),
            lookup=Lookup("store_address", "addresses", "store_address_id"),
        ),
        TableMapping(
            "items",
            key=("item_id",),
            values=("item_title", "item_category"),
            lookup=Lookup("item_category", "categories", "category_id"),
        ),
        TableMapping(
            "orders",
            key=("order_id",),
            values=(
                "user_id",
                "store_id",
                "address_text",
                "created_at",
                "paid_at",
                "payment_type",
                "order_discount",
                "order_cancellation_reason",
            ),
            lookup=Lookup("address_text", "addresses", "address_id"),
            references={"store_id": "stores"},
        ),
        TableMapping(
            "order_items",
            key=("order_id", "item_id"),
            values=tuple(rule.column for rule in LINE_INTEGER_RULES),
            references={
                "order_id": "orders",
                "item_id": "items",
                "item_replaced_id": "items",
            },
            numbers=LINE_INTEGER_RULES,
            repeats_count=True,
        ),
        TableMapping(
            "deliveries",
            key=("order_id", "driver_id", "delivery_started_at"),
            values=("delivered_at", "canceled_at"),
            optional_key=("driver_id", "delivery_started_at"),
            references={"order_id": "orders"},
            renamed={
                "delivery_started_at": "started_at",
                "delivered_at": "finished_at",
                "canceled_at": "cancelled_at",
            },
        ),
    )
}

# The tables that resolve a text column to an id through a dictionary table.
LOOKUP_MAPPINGS = [mapping for mapping in TABLE_MAPPINGS.values() if mapping.lookup]

# The tables with surrogate ids, which take only ids, numeric values and timestamps from the feed.
FACT_MAPPINGS = [
    mapping for mapping in TABLE_MAPPINGS.values() if mapping.table.natural_key
]

# The tables whose primary key comes from the feed.
ENTITY_MAPPINGS = [
    mapping for mapping in TABLE_MAPPINGS.values() if not mapping.table.natural_key
]
