"""Reference SQL (DuckDB dialect) for the data quality checks. Tests compare job output against these queries."""

from orderloom.schema import FEED_COLUMNS, TABLES, get_referencing_columns
from orderloom.sources.sql import DATA_COLUMNS, FEED

CONVERTED_LINE_NUMBERS = f"""WITH {FEED},
cut AS (
    SELECT *,
        TRY_CAST(trunc(item_quantity) AS int) AS quantity,
        TRY_CAST(trunc(item_price) AS bigint)::decimal(38, 0) AS price,
        TRY_CAST(trunc(item_canceled_quantity) AS int) AS canceled,
        if(item_replaced_id = trunc(item_replaced_id), TRY_CAST(item_replaced_id AS bigint), NULL) AS replaced,
        TRY_CAST(trunc(item_discount) AS bigint)::decimal(38, 0) AS discount
    FROM feed)
SELECT file_name, row_no, quantity AS item_quantity, price AS item_price, canceled AS item_canceled_quantity,
    replaced AS item_replaced_id, discount AS item_discount,
    nullif(concat_ws(',',
        if(canceled IS NULL AND cut.item_canceled_quantity IS NOT NULL, 'item_canceled_quantity', NULL),
        if(discount IS NULL AND cut.item_discount IS NOT NULL, 'item_discount', NULL),
        if(price IS NULL AND cut.item_price IS NOT NULL, 'item_price', NULL),
        if(quantity IS NULL AND cut.item_quantity IS NOT NULL, 'item_quantity', NULL),
        if(replaced IS NULL AND cut.item_replaced_id IS NOT NULL, 'item_replaced_id', NULL)), '') AS bad_columns
FROM cut"""

DEDUPLICATED_ROWS = f"""WITH {FEED}
SELECT file_name, min(row_no) AS row_no, order_id, item_id, driver_id, count(*) AS copies
FROM feed GROUP BY file_name, {DATA_COLUMNS}"""

ADDRESS_USAGE = """
SELECT address, count(delivery) AS delivery_rows, count(store) AS store_rows, min(file_name) AS first_file
FROM (SELECT address_text AS address, 1 AS delivery, NULL AS store, file_name FROM order_feed
      UNION ALL SELECT store_address, NULL, 1, file_name FROM order_feed)
GROUP BY address"""


def _column_profile_sql(name: str, data_type: str) -> str:
    is_nan = f"isnan({name})" if data_type == "double" else "false"
    length = f"length({name})" if data_type == "string" else "NULL"
    return f"""
    SELECT file_name, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(*) FILTER ({is_nan}) AS nan_count, count(DISTINCT {name}) FILTER (NOT {is_nan}) AS distinct_count,
        count(*) FILTER ({length} = 0) AS empty_count, max({length})::int AS max_length
    FROM order_feed GROUP BY file_name"""


COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(name, data_type) for name, data_type in FEED_COLUMNS.items()
)

TRUNCATION_LOSSES = f"""WITH {FEED},
lines AS (
    SELECT store_id, item_quantity AS q, item_price AS p FROM feed
    WHERE order_id IS NOT NULL AND item_id IS NOT NULL AND q >= 0 AND p >= 0 AND greatest(q, p) < 2147483648
    QUALIFY row_number() OVER (PARTITION BY order_id, item_id ORDER BY file_name DESC, row_no DESC) = 1)
SELECT store_id, count(*) AS line_count, count(*) FILTER (q != trunc(q) OR p != trunc(p)) AS cut_lines,
    count(*) FILTER (q > 0 AND q < 1) AS zeroed_lines,
    sum(q * p) AS raw_amount, sum(trunc(q) * trunc(p)) AS kept_amount
FROM lines GROUP BY store_id"""

# One row per feed row and table whose ID comes from the feed, with that table's values serialised as one string.
_ENTITY_ROWS = """
entity_rows (table_name, file_name, row_no, key_id, version, lookup_text) AS (
    SELECT 'users', file_name, row_no, user_id, json_array(user_phone), '' FROM order_feed
    UNION ALL SELECT 'drivers', file_name, row_no, driver_id, json_array(driver_phone), '' FROM order_feed
    UNION ALL
    SELECT 'stores', file_name, row_no, store_id, json_array(store_address), store_address FROM order_feed
    UNION ALL
    SELECT 'items', file_name, row_no, item_id, json_array(item_title, item_category), item_category
    FROM order_feed
    UNION ALL
    SELECT 'orders', file_name, row_no, order_id,
        json_array(user_id, store_id, address_text, created_at, paid_at, payment_type, order_discount::text,
                   order_cancellation_reason),
        address_text
    FROM order_feed),
file_versions AS (
    SELECT table_name, file_name, key_id, version, min(row_no) AS first_row, count(*) AS copies
    FROM entity_rows WHERE key_id IS NOT NULL AND lookup_text IS NOT NULL GROUP BY ALL)"""

PRIMARY_KEY_VIOLATIONS = f"""WITH {_ENTITY_ROWS}
SELECT table_name, key_id, if(key_id IS NULL, 'null_key', 'repeated_key') AS violation,
    count(DISTINCT version) AS versions, count(*) AS feed_rows
FROM entity_rows GROUP BY table_name, key_id HAVING key_id IS NULL OR versions > 1"""

CONFLICTS_IN_FILES = f"""WITH {_ENTITY_ROWS}
SELECT table_name, file_name, key_id, count(*) AS versions, sum(copies)::bigint AS feed_rows,
    list(first_row ORDER BY first_row)[2] AS clash_row_no
FROM file_versions WHERE table_name IN ('stores', 'items', 'orders') GROUP BY ALL HAVING versions > 1"""

LOOKUP_MISSES = f"""WITH {_ENTITY_ROWS},
entries (table_name, lookup_text) AS (
    SELECT unnest(['stores', 'orders']), address FROM stored_addresses
    UNION ALL SELECT 'items', category_name FROM stored_categories)
SELECT table_name, key_id, lookup_text, if(lookup_text IS NULL, 'null_text', 'unknown_text') AS reason,
    count(*) AS feed_rows
FROM entity_rows ANTI JOIN entries USING (table_name, lookup_text)
WHERE table_name IN ('stores', 'items', 'orders') GROUP BY ALL"""

ORDER_SENSITIVE_KEYS = f"""WITH {_ENTITY_ROWS},
candidates AS (
    FROM file_versions
    WINDOW in_file AS (PARTITION BY table_name, file_name, key_id)
    QUALIFY if(table_name IN ('users', 'drivers'), first_row = max(first_row) OVER in_file,
               count(*) OVER in_file = 1))
SELECT table_name, key_id, count(*) AS file_count, count(DISTINCT version) AS outcomes,
    max(file_name) AS last_file
FROM candidates GROUP BY ALL HAVING outcomes > 1"""

UNIQUE_KEY_COLLISIONS = f"""WITH {FEED},
holders (table_name, order_id, other_id, started_at, in_feed) AS (
    SELECT 'order_items', order_id, item_id, NULL::timestamp, true FROM feed
    GROUP BY order_id, item_id, item_quantity, item_price, item_canceled_quantity, item_replaced_id, item_discount
    UNION ALL SELECT 'order_items', order_id, item_id, NULL, false FROM stored_order_items
    UNION ALL
    SELECT 'deliveries', order_id, driver_id, delivery_started_at, true FROM feed
    GROUP BY order_id, driver_id, delivery_started_at, delivered_at, canceled_at
    UNION ALL SELECT 'deliveries', order_id, driver_id, started_at, false FROM stored_deliveries)
SELECT table_name, order_id, other_id, started_at,
    count(*) FILTER (in_feed) AS feed_versions, count(*) FILTER (NOT in_feed) AS stored_rows
FROM holders
WHERE order_id IS NOT NULL AND other_id IS NOT NULL AND (started_at IS NOT NULL OR table_name = 'order_items')
GROUP BY ALL HAVING count(*) > 1"""

WITHDRAWN_LINES = """
WITH sightings AS (
    FROM (SELECT order_id, item_id, file_name FROM order_feed
          UNION ALL SELECT order_id, item_id, NULL FROM stored_order_items)
    WHERE order_id IS NOT NULL AND item_id IS NOT NULL)
SELECT order_id, item_id, max(max(file_name)) OVER (PARTITION BY order_id) AS latest_file,
    max(file_name) AS last_seen_file, count(*) > count(file_name) AS is_stored
FROM sightings GROUP BY order_id, item_id
QUALIFY latest_file IS DISTINCT FROM last_seen_file"""

FILE_TOTALS = """
WITH files AS (
    SELECT file_name,
        max(max(created_at)) OVER (ORDER BY file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM order_feed GROUP BY file_name),
marked AS (
    SELECT *, created_at < reached - INTERVAL 24 HOURS AS is_late,
        file_name = min(file_name) OVER (PARTITION BY order_id)
            AND order_id NOT IN (SELECT order_id FROM stored_orders) AS is_new
    FROM order_feed JOIN files USING (file_name))
SELECT file_name, count(*) AS row_count, count(*) - count(order_id) AS null_order_rows,
    count(DISTINCT order_id) AS order_count, count(DISTINCT order_id) FILTER (is_new) AS new_orders,
    count(DISTINCT order_id) FILTER (NOT is_new) AS known_orders, max(created_at) AS newest_created_at,
    count(DISTINCT order_id) FILTER (is_late) AS late_orders
FROM marked GROUP BY file_name"""

CROSS_FILE_DUPLICATES = f"""WITH {FEED},
numbered AS (
    SELECT file_name, min((file_name, row_no)) OVER equal_rows AS first_place,
        min(file_name) OVER equal_rows < file_name AS is_seen
    FROM feed WINDOW equal_rows AS (PARTITION BY {DATA_COLUMNS})),
files AS (
    SELECT file_name, count(*) AS row_count, count(*) FILTER (is_seen) AS seen_rows,
        list(first_place ORDER BY first_place) AS content
    FROM numbered GROUP BY file_name)
SELECT file_name, row_count, seen_rows, nullif(min(file_name) OVER (PARTITION BY content), file_name) AS copy_of
FROM files"""

EXACT_KEY_COUNTS = """
WITH keys (file_name, table_name, key) AS (
    SELECT file_name,
        unnest(['users', 'drivers', 'stores', 'items', 'orders', 'addresses', 'addresses']),
        unnest([user_id::text, driver_id::text, store_id::text, item_id::text, order_id::text, address_text,
                store_address])
    FROM order_feed),
marked AS (SELECT *, file_name = min(file_name) OVER (PARTITION BY table_name, key) AS is_first FROM keys)
SELECT file_name, table_name, count(*) // if(table_name = 'addresses', 2, 1) AS file_rows,
    count(DISTINCT key) AS keys_in_file,
    sum(count(DISTINCT key) FILTER (is_first)) OVER (PARTITION BY table_name ORDER BY file_name) AS keys_so_far
FROM marked GROUP BY file_name, table_name"""

EXACT_VALUE_COUNTS = """
SELECT column_name, key_text, count(*) AS feed_rows, (SELECT count(*) FROM order_feed) AS total_rows
FROM (UNPIVOT (SELECT COLUMNS(['store_id', 'item_id', 'user_id', 'driver_id', 'address_text'])::text
               FROM order_feed)
      ON COLUMNS(*) INTO NAME column_name VALUE key_text)
GROUP BY column_name, key_text"""


def _constraint_sql(name: str, kind: str, columns: list[str], is_violation: str) -> str:
    is_checked = (
        "true"
        if kind == "primary"
        else " AND ".join(f"{column} IS NOT NULL" for column in columns)
    )
    return f"""
    SELECT '{name}' AS table_name, '{kind}' AS kind, '{",".join(columns)}' AS column_names,
        count(*) FILTER (checked) AS rows_checked, count(*) FILTER (NOT checked) AS rows_skipped,
        count(*) FILTER (checked AND broken) AS violations
    FROM (SELECT {is_checked} AS checked, {is_violation} AS broken FROM stored_{name})"""


def _build_constraint_queries(name: str) -> list[str]:
    primary_key = TABLES[name].id_column
    unique_key = list(TABLES[name].natural_key)
    queries = [
        _constraint_sql(
            name,
            "primary",
            [primary_key],
            f"{primary_key} IS NULL OR count(*) OVER (PARTITION BY {primary_key}) > 1",
        )
    ]
    if unique_key:
        queries.append(
            _constraint_sql(
                name,
                "unique",
                unique_key,
                f"count(*) OVER (PARTITION BY {', '.join(unique_key)}) > 1",
            )
        )
    for column, parent in TABLES[name].references.items():
        is_orphan = (
            f"{column} NOT IN (SELECT {TABLES[parent].id_column} FROM stored_{parent})"
        )
        queries.append(_constraint_sql(name, "foreign", [column], is_orphan))
    return queries


CONSTRAINT_REPORT = " UNION ALL ".join(
    query for name in TABLES for query in _build_constraint_queries(name)
)

UNREFERENCED_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {table.id_column} AS row_id FROM stored_{name} parent "
    + " ".join(
        f"ANTI JOIN stored_{child} child_{index} ON child_{index}.{column} = parent.{table.id_column}"
        for index, (child, column) in enumerate(get_referencing_columns(name))
    )
    for name, table in TABLES.items()
    if get_referencing_columns(name)
)

TIMESTAMP_VIOLATIONS = """
WITH broken (rule, row_id, order_id, one, other) AS (
    SELECT 'paid_before_created', order_id, order_id, paid_at, created_at
    FROM stored_orders WHERE paid_at < created_at
    UNION ALL
    SELECT 'started_before_created', delivery_id, order_id, started_at, created_at
    FROM stored_deliveries JOIN stored_orders USING (order_id) WHERE started_at < created_at
    UNION ALL
    SELECT 'finished_before_started', delivery_id, order_id, finished_at, started_at
    FROM stored_deliveries WHERE finished_at < started_at
    UNION ALL
    SELECT 'finished_and_cancelled', delivery_id, order_id, finished_at, cancelled_at
    FROM stored_deliveries WHERE finished_at IS NOT NULL AND cancelled_at IS NOT NULL)
SELECT rule, row_id, order_id, abs(epoch_us(one) - epoch_us(other)) // 1000000 AS gap_seconds FROM broken"""
