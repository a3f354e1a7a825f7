"""Small test datasets. All phone numbers, addresses and names are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderloom.schema import FEED_COLUMNS, POSITION_COLUMNS, RENAME_COLUMNS, TABLES

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(38,0)": pa.decimal128(38, 0),
    "decimal(38,9)": pa.decimal128(38, 9),
}

TABLE_SCHEMAS = {
    "order_feed": {**POSITION_COLUMNS, **FEED_COLUMNS},
    **{f"stored_{name}": table.columns for name, table in TABLES.items()},
    "address_renames": RENAME_COLUMNS,
    "category_renames": RENAME_COLUMNS,
}


def make_arrow_table(
    rows: Sequence[Mapping | tuple], columns: Mapping[str, str]
) -> pa.Table:
    """Build an Arrow table from mappings or positional tuples, filling missing columns with nulls."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema((name, ARROW_TYPES[dtype]) for name, dtype in columns.items()),
    )


def write_dataset(folder: Path, **tables: Sequence[Mapping | tuple]) -> str:
    """Write a Parquet dataset and return its path. Omitted tables are written empty."""
    assert tables.keys() <= TABLE_SCHEMAS.keys()
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), columns), folder / f"{name}.parquet"
        )
    return str(folder)


def export(file_name: str, *rows: Mapping) -> list[dict]:
    """Return the feed rows for one export file, numbered in input order."""
    return [
        {**row, "file_name": file_name, "row_no": row_no}
        for row_no, row in enumerate(rows)
    ]


def corrupt_pages(path: Path, row_group: int = 0) -> None:
    """Deliberately overwrite the first column's pages in one row group, leaving the Parquet footer intact."""
    column = pq.read_metadata(path).row_group(row_group).column(0)
    content = bytearray(path.read_bytes())
    start = column.dictionary_page_offset or column.data_page_offset
    content[start : start + column.total_compressed_size] = (
        b"\xff" * column.total_compressed_size
    )
    path.write_bytes(content)


# Covers names on both sides of the rehearsal cutoff, names that need escaping, and two names whose UTF-16 sort
# order is the reverse of their code point order.
FILE_NAMES = [
    "2026-03-01_hub00.parquet",
    "2026-03-02 hub%41+[1].parquet",
    "2026-03-09/hub:2",
    "2026-03-15_hub00.parquet",
    "2026-03-16",
    "2026-03-20_hub00.parquet",
    "_late",
    "\uff21",
    "\U0001f69a",
]
ADDRESSES = [
    *(
        "Elm Lane 1",
        "elm  lane 1 ",
        "ELM\u00a0LANE\n1",
        "Elm Lane 2",
        "Elm Lanne 1",
        "Elm Lane 12",
    ),
    *(
        "Caf\u00e9 Row 3",
        "Cafe\u0301 Row 3",
        "Cafe Row 3",
        "Тихий тупик 5",
        "Тихий тупик 5\U0001f69a",
        "",
        " ",
        "x",
    ),
]
CATEGORIES = ["fruit", "Fruit", "dairy", "хлеб", "", "frozen"]
PHONES = ["+0 (555) 01", "055501", "55501", "0-555-02", "055502", "055503", "", "none"]
# Some of these timestamps fall in the DST gap in New York or Berlin.
TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2026, 1, 5, 12, 0),
    datetime(2026, 1, 5, 12, 30, 0, 250_000),
    datetime(2026, 1, 31, 23, 59, 59, 999_999),
    datetime(2026, 2, 1),
    datetime(2026, 3, 8, 1, 45),
    datetime(2026, 3, 8, 2, 30, 0, 500_000),
    datetime(2026, 3, 8, 3, 15),
    datetime(2026, 3, 9, 3, 15),
    datetime(2026, 3, 29, 2, 30),
]
ORDINARY_NUMBERS = [0.0, -0.0, 0.35, 1.0, 2.0, 99.99, -99.99]
EXTREME_NUMBERS = [
    nan,
    inf,
    -inf,
    2.0**31 - 0.5,
    2.0**31,
    -(2.0**31) - 0.5,
    -(2.0**31) - 1,
    2.0**63,
    -(2.0**63),
]


def _missing_lookup_rate(id_: int | None) -> float:
    """Return the null rate of a store's or item's lookup text. It is always null for some IDs, so they never load."""
    return 1.0 if id_ in (7, 11, 13) else 0.6


class EdgeCaseGenerator:
    """Generate low-cardinality tables in which nulls, duplicates, ties and orphaned foreign keys often coincide."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def write(self, folder: Path) -> str:
        return write_dataset(
            folder,
            order_feed=self._feed(),
            stored_users=[
                (id_, self._pick(PHONES)) for id_ in (-10, 0, 1, 2, 3, 10, 99)
            ],
            stored_drivers=[(id_, self._pick(PHONES)) for id_ in (1, 2, 99)],
            stored_addresses=[
                (2 * id_, self._pick(ADDRESSES[:-2])) for id_ in range(24)
            ],
            stored_categories=[(id_, self._pick(CATEGORIES[:-1])) for id_ in range(8)],
            stored_stores=[(id_, self._pick(range(52))) for id_ in (1, 2, 3, 4, 99)],
            stored_items=[
                (id_, self._pick(range(10)), self._title()) for id_ in range(0, 30, 2)
            ],
            stored_orders=[self._stored_order(id_) for id_ in range(0, 80, 2)],
            stored_order_items=[self._stored_line(3 * id_) for id_ in range(400)],
            stored_deliveries=[self._stored_delivery(5 * id_) for id_ in range(400)],
            address_renames=self._renames(ADDRESSES, 16),
            category_renames=self._renames(CATEGORIES, 7),
        )

    def _pick(self, values: Sequence, null_rate: float = 0.12):
        return None if self.random.random() < null_rate else self.random.choice(values)

    def _title(self) -> str | None:
        return self._pick(
            ["green apple", "GREEN PEAR", "whole milk 1 l", "белый хлеб", ""]
        )

    def _number(self) -> float | None:
        return self._pick(
            EXTREME_NUMBERS if self.random.random() < 0.08 else ORDINARY_NUMBERS
        )

    def _feed(self) -> list[dict]:
        files = {name: self._export_rows() for name in FILE_NAMES}
        files["2026-03-21_resent"] = files[FILE_NAMES[0]][::-1]
        files["2026-03-22_partly_resent"] = files[FILE_NAMES[0]][:9]
        rows = [
            row for name, file_rows in files.items() for row in export(name, *file_rows)
        ]
        self.random.shuffle(rows)
        return [{**row, "row_no": 3 * row["row_no"]} for row in rows]

    def _export_rows(self) -> list[dict]:
        """Generate rows with mostly consistent order, store and item attributes, as in a real export file."""
        rows, headers, stores, items = [], {}, {}, {}
        for _ in range(60):
            order_id = self._pick(range(70), 0.04)
            item_id = self._pick(range(40), 0.04)
            header = headers.setdefault(
                order_id, {**self._header(), "address_text": self._pick(ADDRESSES)}
            )
            store_id = header["store_id"]
            item = items.setdefault(
                item_id,
                (self._title(), self._pick(CATEGORIES, _missing_lookup_rate(item_id))),
            )
            row = {
                **header,
                "order_id": order_id,
                "user_phone": self._pick(PHONES),
                "driver_id": self._pick([1, 2, 3, 2**53 + 1]),
                "driver_phone": self._pick(PHONES[:2]),
                "store_address": stores.setdefault(
                    store_id, self._pick(ADDRESSES, _missing_lookup_rate(store_id))
                ),
                "item_id": item_id,
                "item_title": item[0],
                "item_category": item[1],
                "item_quantity": self._number(),
                "item_price": self._number(),
                "item_canceled_quantity": self._number(),
                "item_replaced_id": self._pick(
                    [1.0, 2.0, 7.0, 2.5, 77.0, nan, inf, 2.0**63], 0.7
                ),
                "item_discount": self._number(),
                "delivery_started_at": self._pick(TIMES[5:7]),
                "delivered_at": self._pick(TIMES[7:9], 0.6),
                "canceled_at": self._pick([datetime(1600, 1, 1), TIMES[7]], 0.85),
            }
            rows.append(row)
            if self.random.random() < 0.2:
                column = self.random.choice(list(row))
                rows += [{**row, column: self.random.choice(rows)[column]}, row]
        return rows

    def _header(self) -> dict:
        return {
            "user_id": self._pick([-10, 0, 1, 2, 4, 5, 10, 20]),
            "store_id": self._pick(range(16)),
            "created_at": self._pick(TIMES),
            "paid_at": self._pick(TIMES, 0.3),
            "payment_type": self._pick(["card", "CASH ", ""]),
            "order_discount": self._pick(
                [Decimal(text) for text in ("0", "12.5", "33.333333333", "150", "-1")]
            ),
            "order_cancellation_reason": self._pick(["late", ""], 0.7),
        }

    def _stored_order(self, id_: int) -> dict:
        return {**self._header(), "order_id": id_, "address_id": self._pick(range(52))}

    def _stored_line(self, id_: int) -> tuple:
        quantity = self._pick([0, 1, 3, -2, 2**31 - 1])
        canceled_quantity = self._pick([0, 1, -(2**31)], 0.5)
        price = self._pick([0, 1, 99, -7, 10**12])
        discount = self._pick([0, 5, 50, 120])
        item_id = self._pick(range(34))
        replaced_id = self._pick(range(34), 0.9)
        return (
            id_,
            self._pick(range(70)),
            item_id,
            quantity,
            price,
            canceled_quantity,
            replaced_id,
            discount,
        )

    def _stored_delivery(self, id_: int) -> tuple:
        timestamps = (
            self._pick(TIMES, 0.25),
            self._pick(TIMES, 0.5),
            self._pick(TIMES, 0.8),
        )
        return (
            id_,
            self._pick(range(70)),
            self._pick([1, 2, 3, *range(30)], 0.25),
            *timestamps,
        )

    def _renames(self, names: Sequence[str], count: int) -> list[tuple]:
        return [
            (id_, self._pick(names), self._pick([*names, "new"]), self._pick(TIMES[:2]))
            for id_ in range(count)
        ]
