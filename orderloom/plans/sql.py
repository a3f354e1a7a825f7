"""Reference SQL (DuckDB dialect) for the load and its reports over a dataset's tables. Tests compare the jobs to it.

Generated id values are unspecified, so the single-table queries omit the columns that hold them.
"""

from orderloom.schema import TABLES, Table
from orderloom.sources.sql import FEED

# CTEs for one load run. They read {old}_users, {old}_drivers, ... and define {new}_users, {new}_drivers, ...
_RUN_TEMPLATE = """
{new}_feed AS (FROM feed WHERE {files}),

{new}_users_won AS (
    SELECT user_id, user_phone, file_name FROM {new}_feed WHERE user_id IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file_name DESC, min(row_no) DESC) = 1),
{new}_users AS (
    SELECT user_id, user_phone FROM {new}_users_won
    UNION ALL FROM {old}_users ANTI JOIN {new}_users_won USING (user_id)),

{new}_drivers_won AS (
    SELECT driver_id, driver_phone, file_name FROM {new}_feed WHERE driver_id IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY file_name DESC, min(row_no) DESC) = 1),
{new}_drivers AS (
    SELECT driver_id, driver_phone FROM {new}_drivers_won
    UNION ALL FROM {old}_drivers ANTI JOIN {new}_drivers_won USING (driver_id)),

{new}_addresses AS (
    FROM {old}_addresses
    UNION ALL
    SELECT {ids} + row_number() OVER (ORDER BY address), address
    FROM (SELECT unnest([address_text, store_address]) AS address FROM {new}_feed
          EXCEPT SELECT address FROM {old}_addresses)
    WHERE address IS NOT NULL),
{new}_categories AS (
    FROM {old}_categories
    UNION ALL
    SELECT {ids} + row_number() OVER (ORDER BY item_category), item_category
    FROM (SELECT item_category FROM {new}_feed EXCEPT SELECT category_name FROM {old}_categories)
    WHERE item_category IS NOT NULL),

{new}_stores_judged AS (
    SELECT *, CASE
        WHEN store_id IS NULL THEN 'null_key'
        WHEN count(DISTINCT store_address) OVER (PARTITION BY file_name, store_id) > 1 THEN 'conflict'
    END AS reason
    FROM {new}_feed WHERE store_address IS NOT NULL),
{new}_stores_won AS (
    FROM {new}_stores_judged WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY file_name DESC) = 1),
{new}_stores AS (
    FROM {old}_stores ANTI JOIN {new}_stores_won USING (store_id)
    UNION ALL
    SELECT store_id, (SELECT min(address_id) FROM {new}_addresses WHERE address = store_address)
    FROM {new}_stores_won),

{new}_items_judged AS (
    SELECT *, CASE
        WHEN item_id IS NULL THEN 'null_key'
        WHEN count(DISTINCT (item_title, item_category)) OVER (PARTITION BY file_name, item_id) > 1
            THEN 'conflict'
    END AS reason
    FROM {new}_feed WHERE item_category IS NOT NULL),
{new}_items_won AS (
    FROM {new}_items_judged WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY file_name DESC) = 1),
{new}_items AS (
    FROM {old}_items ANTI JOIN {new}_items_won USING (item_id)
    UNION ALL
    SELECT item_id, (SELECT min(category_id) FROM {new}_categories WHERE category_name = item_category),
           item_title
    FROM {new}_items_won),

{new}_orders_judged AS (
    SELECT *, CASE
        WHEN order_id IS NULL THEN 'null_key'
        WHEN count(DISTINCT (user_id, store_id, address_text, created_at, paid_at, payment_type,
                             order_discount, order_cancellation_reason))
             OVER (PARTITION BY file_name, order_id) > 1 THEN 'conflict'
        WHEN store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM {new}_stores)
            THEN 'missing_parent'
    END AS reason
    FROM {new}_feed WHERE address_text IS NOT NULL),
{new}_orders_won AS (
    FROM {new}_orders_judged WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC) = 1),
{new}_orders AS (
    FROM {old}_orders ANTI JOIN {new}_orders_won USING (order_id)
    UNION ALL
    SELECT order_id, user_id, store_id,
           (SELECT min(address_id) FROM {new}_addresses WHERE address = address_text),
           created_at, paid_at, payment_type, order_discount, order_cancellation_reason
    FROM {new}_orders_won),

{new}_order_items_judged AS (
    SELECT *, CASE
        WHEN order_id IS NULL OR item_id IS NULL THEN 'null_key'
        WHEN trunc(item_quantity) NOT BETWEEN -2147483648 AND 2147483647
          OR trunc(item_canceled_quantity) NOT BETWEEN -2147483648 AND 2147483647
          OR greatest(item_price, item_discount, item_replaced_id) >= pow(2, 63)
          OR least(item_price, item_discount, item_replaced_id) < -pow(2, 63)
          OR item_replaced_id != trunc(item_replaced_id) THEN 'bad_number'
        WHEN order_id NOT IN (SELECT order_id FROM {new}_orders)
          OR item_id NOT IN (SELECT item_id FROM {new}_items)
          OR TRY_CAST(item_replaced_id AS bigint) NOT IN (SELECT item_id FROM {new}_items)
            THEN 'missing_parent'
    END AS reason
    FROM {new}_feed),
{new}_order_items_won AS (
    SELECT order_id, item_id,
           TRY_CAST(trunc(item_quantity) AS int) AS item_quantity,
           TRY_CAST(trunc(item_price) AS bigint)::decimal(38, 0) AS item_price,
           TRY_CAST(trunc(item_canceled_quantity) AS int) AS item_canceled_quantity,
           TRY_CAST(item_replaced_id AS bigint) AS item_replaced_id,
           TRY_CAST(trunc(item_discount) AS bigint)::decimal(38, 0) AS item_discount,
           file_name
    FROM {new}_order_items_judged WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, item_id ORDER BY file_name DESC, row_no DESC) = 1),
{new}_order_items AS MATERIALIZED (
    FROM {old}_order_items ANTI JOIN {new}_order_items_won USING (order_id, item_id)
    UNION ALL
    SELECT coalesce(stored.order_item_id, {ids} + row_number() OVER ()), won.* EXCLUDE (file_name)
    FROM {new}_order_items_won won LEFT JOIN {old}_order_items stored USING (order_id, item_id)),

{new}_deliveries_judged AS (
    SELECT *, CASE
        WHEN order_id IS NULL THEN 'null_key'
        WHEN order_id NOT IN (SELECT order_id FROM {new}_orders) THEN 'missing_parent'
    END AS reason
    FROM {new}_feed),
{new}_deliveries_won AS (
    SELECT order_id, driver_id, delivery_started_at AS started_at, delivered_at AS finished_at,
           canceled_at AS cancelled_at, file_name
    FROM {new}_deliveries_judged WHERE reason IS NULL GROUP BY 1, 2, 3, 4, 5, 6
    QUALIFY (driver_id {equals} driver_id AND started_at {equals} started_at) IS NULL
        OR row_number() OVER (
            PARTITION BY order_id, driver_id, started_at ORDER BY file_name DESC, min(row_no) DESC) = 1),
{new}_deliveries_written AS MATERIALIZED (
    SELECT coalesce(stored.delivery_id, {ids} + row_number() OVER ()) AS delivery_id, won.*
    FROM {new}_deliveries_won won LEFT JOIN {old}_deliveries stored
      ON won.order_id = stored.order_id AND won.driver_id {equals} stored.driver_id
     AND won.started_at {equals} stored.started_at),
{new}_deliveries AS (
    FROM {old}_deliveries ANTI JOIN {new}_deliveries_written USING (delivery_id)
    UNION ALL SELECT * EXCLUDE (file_name) FROM {new}_deliveries_written)
"""

# Generated ids start above the 64-bit range, so they cannot be mistaken for stored ids.
_NEW_ID_OFFSETS = {"first": 10**20, "second": 2 * 10**20}
_EARLY = "file_name < '2026-03-16'"
_LATE = "file_name >= '2026-03-16'"


def build_run_ctes(
    old: str = "stored", new: str = "first", files: str = "true", equals: str = "="
) -> str:
    """Build the CTEs that load the feed files matching ``files``. ``old`` and ``new`` prefix the inputs and outputs."""
    return _RUN_TEMPLATE.format(
        old=old, new=new, files=files, equals=equals, ids=_NEW_ID_OFFSETS[new]
    )


def _union_per_table(select_template: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, {select_template.format(name=name)}"
        for name in TABLES
    )


def _row_count_sql(version: str) -> str:
    return f"(SELECT count(*) FROM {version}_{{name}})"


def _resolved_text_ctes(version: str) -> str:
    """Build the CTEs {version}_text_users, ...: the tables with dictionary ids resolved to their text values."""
    address_sql = f"(SELECT address FROM {version}_addresses entry WHERE entry.address_id = t.{{0}}) AS {{0}}"
    category_sql = f"(SELECT category_name FROM {version}_categories entry WHERE entry.category_id = t.category_id)"
    replace_clauses = {
        "stores": f"REPLACE ({address_sql.format('store_address_id')})",
        "orders": f"REPLACE ({address_sql.format('address_id')})",
        "items": f"REPLACE ({category_sql} AS category_id)",
    }
    return ", ".join(
        f"{version}_text_{name} AS (SELECT * {replace_clauses.get(name, '')} FROM {version}_{name} t)"
        for name in TABLES
    )


def _updated_count_sql(old: str, new: str) -> str:
    return f"(SELECT count(*) FROM (FROM {old}_text_{{name}} EXCEPT FROM {new}_text_{{name}}))"


_LOADED = f"WITH {FEED}, {build_run_ctes()}"

LOADED_USERS = f"{_LOADED} FROM first_users"

LOADED_USERS_WITH_SOURCE = f"""{_LOADED}
SELECT first_users.*, file_name AS source_file FROM first_users LEFT JOIN first_users_won USING (user_id)"""

LOADED_DRIVERS = f"{_LOADED} FROM first_drivers"

LOADED_ADDRESSES = f"""{_LOADED}
SELECT address, TRY_CAST(min(address_id) AS bigint) AS stored_id
FROM first_addresses WHERE address IS NOT NULL GROUP BY address"""

LOADED_CATEGORIES = f"""{_LOADED}
SELECT category_name, TRY_CAST(min(category_id) AS bigint) AS stored_id
FROM first_categories WHERE category_name IS NOT NULL GROUP BY category_name"""

LOADED_STORES = f"""{_LOADED}, {_resolved_text_ctes("first")}
SELECT store_id, store_address_id AS address FROM first_text_stores"""

LOADED_ITEMS = f"""{_LOADED}, {_resolved_text_ctes("first")}
SELECT item_id, category_id AS category_name, item_title FROM first_text_items"""

LOADED_ORDERS = f"""{_LOADED}, {_resolved_text_ctes("first")}
SELECT * RENAME (address_id AS address) FROM first_text_orders"""

LOADED_ORDER_ITEMS = f"""{_LOADED}
SELECT TRY_CAST(order_item_id AS bigint) AS stored_id, * EXCLUDE (order_item_id) FROM first_order_items"""

_DELIVERIES = "SELECT TRY_CAST(delivery_id AS bigint) AS stored_id, * EXCLUDE (delivery_id) FROM first_deliveries"

LOADED_DELIVERIES = f"{_LOADED} {_DELIVERIES}"

LOADED_DELIVERIES_WITH_MATCHING_NULLS = (
    f"WITH {FEED}, {build_run_ctes(equals='IS NOT DISTINCT FROM')} {_DELIVERIES}"
)

CHANGES_OF_ONE_RUN = (
    f"{_LOADED}, {_resolved_text_ctes('stored')}, {_resolved_text_ctes('first')} "
    + _union_per_table(
        f"{_row_count_sql('stored')} AS rows_before, {_row_count_sql('first')} - {_row_count_sql('stored')} AS rows_inserted, "
        f"{_updated_count_sql('stored', 'first')} AS rows_updated, {_row_count_sql('first')} AS rows_after"
    )
)


def _two_runs_sql(
    first_file_filter: str, second_file_filter: str, extra_columns: str
) -> str:
    run_ctes = f"{build_run_ctes(files=first_file_filter)}, {build_run_ctes('first', 'second', second_file_filter)}"
    count_columns = f"{_row_count_sql('first')} AS rows_first, {_row_count_sql('second')} AS rows_second"
    return (
        f"WITH {FEED}, {run_ctes}, {_resolved_text_ctes('first')}, {_resolved_text_ctes('second')} "
        + _union_per_table(f"{count_columns}, {extra_columns}")
    )


CHANGES_OF_A_RERUN = _two_runs_sql(
    "true", "true", f"{_updated_count_sql('first', 'second')} AS rows_changed"
)

CHANGES_OF_A_GROWN_FOLDER = _two_runs_sql(
    _EARLY, "true", f"{_updated_count_sql('first', 'second')} AS rows_updated"
)

CHANGES_OF_DAILY_RUNS = _two_runs_sql(
    _EARLY,
    _LATE,
    f"{_row_count_sql('second')} AS rows_third, {_updated_count_sql('first', 'second')} AS rows_updated",
)

SIZES_AROUND_A_RESTART = f"{_LOADED} " + _union_per_table(
    f"if('{{name}}' IN ('orders', 'order_items', 'deliveries'), {_row_count_sql('stored')}, {_row_count_sql('first')}) "
    f"AS rows_at_stop, {_row_count_sql('first')} AS rows_final"
)


def build_rejected_cte() -> str:
    """Build the ``rejected`` CTE, which lists the rows quarantined by the first run."""
    return """rejected AS (
    SELECT 'users' AS table_name, file_name, row_no, 'null_key' AS reason FROM first_feed WHERE user_id IS NULL
    UNION ALL SELECT 'drivers', file_name, row_no, 'null_key' FROM first_feed WHERE driver_id IS NULL
    UNION ALL SELECT 'stores', file_name, row_no, reason FROM first_stores_judged WHERE reason NOTNULL
    UNION ALL SELECT 'items', file_name, row_no, reason FROM first_items_judged WHERE reason NOTNULL
    UNION ALL SELECT 'orders', file_name, row_no, reason FROM first_orders_judged WHERE reason NOTNULL
    UNION ALL SELECT 'order_items', file_name, row_no, reason FROM first_order_items_judged WHERE reason NOTNULL
    UNION ALL SELECT 'deliveries', file_name, row_no, reason FROM first_deliveries_judged WHERE reason NOTNULL)"""


_REJECTED = f"{_LOADED}, {build_rejected_cte()}"

REJECTED_ROWS = f"{_REJECTED} FROM rejected"

STRICT_RUN_STATUSES = f"""{_REJECTED},
sizes AS ({_union_per_table(f"{_row_count_sql('stored')} AS stored_rows, {_row_count_sql('first')} AS loaded_rows")}),
ancestors (child, ancestor) AS (
    SELECT 'orders', unnest(['users', 'stores'])
    UNION ALL SELECT 'order_items', unnest(['users', 'stores', 'orders', 'items'])
    UNION ALL SELECT 'deliveries', unnest(['users', 'stores', 'orders', 'drivers'])),
statuses AS (
    SELECT *, CASE
        WHEN table_name IN (SELECT child FROM ancestors JOIN rejected ON ancestor = table_name)
            THEN 'upstream_failed'
        WHEN table_name IN (SELECT table_name FROM rejected) THEN 'failed'
        ELSE 'success'
    END AS status
    FROM sizes)
SELECT table_name, status, if(status = 'success', loaded_rows, stored_rows) AS row_count FROM statuses"""

_EMPTY = ", ".join(f"empty_{name} AS (FROM stored_{name} LIMIT 0)" for name in TABLES)

ORDERS_OF_A_FIRST_LOAD = f"""WITH {FEED}, {_EMPTY}, {build_run_ctes("empty")}, {_resolved_text_ctes("first")}
SELECT order_id, address_id AS address, user_phone, store_address_id AS store_address,
    (SELECT count(*) FROM first_order_items l WHERE l.order_id = o.order_id) AS line_count,
    (SELECT count(*) FROM first_deliveries d WHERE d.order_id = o.order_id) AS delivery_count,
    (SELECT count(DISTINCT category_id) FROM first_order_items l JOIN first_items USING (item_id)
     WHERE l.order_id = o.order_id) AS category_count,
    (SELECT count(DISTINCT driver_id) FROM first_deliveries d WHERE d.order_id = o.order_id) AS driver_count
FROM first_text_orders o LEFT JOIN first_users USING (user_id) LEFT JOIN first_text_stores USING (store_id)"""

STORE_CONTROL_TOTALS = f"""{_LOADED}, {_resolved_text_ctes("first")},
lines AS (
    SELECT order_id, count(*) AS lines, sum(item_quantity) AS quantity, sum(item_price) AS price
    FROM first_order_items GROUP BY order_id),
trips AS (
    SELECT order_id, count(*) AS trips, count(finished_at) AS finished FROM first_deliveries GROUP BY order_id)
SELECT store_id, count(*) AS order_count, count(paid_at) AS paid_orders,
    count(DISTINCT address_id) AS address_count,
    coalesce(sum(lines), 0)::bigint AS line_count, coalesce(sum(trips), 0)::bigint AS delivery_count,
    coalesce(sum(finished), 0)::bigint AS finished_count, coalesce(sum(quantity), 0)::bigint AS quantity_sum,
    coalesce(sum(price), 0)::decimal(38, 0) AS price_sum
FROM first_text_orders LEFT JOIN lines USING (order_id) LEFT JOIN trips USING (order_id)
GROUP BY store_id"""

MISSING_PARENTS = f"""{_LOADED},
missing AS (
    SELECT 'store_id' AS column_name, store_id AS id, file_name FROM feed ANTI JOIN first_stores USING (store_id)
    UNION ALL SELECT 'order_id', order_id, file_name FROM feed ANTI JOIN first_orders USING (order_id)
    UNION ALL SELECT 'item_id', item_id, file_name FROM feed ANTI JOIN first_items USING (item_id)
    UNION ALL
    SELECT 'item_replaced_id', TRY_CAST(item_replaced_id AS bigint), file_name
    FROM feed ANTI JOIN first_items item ON item.item_id = TRY_CAST(item_replaced_id AS bigint)
    WHERE item_replaced_id = trunc(item_replaced_id))
SELECT column_name, id AS missing_id, count(*) AS feed_rows, min(file_name) AS first_file
FROM missing WHERE id IS NOT NULL GROUP BY ALL"""

ORDER_CHANGES = f"""{_LOADED}, {_resolved_text_ctes("stored")},
compared AS (
    SELECT order_id, file_name, o.order_id IS NULL AS is_new, concat_ws(',',
        if(w.address_text IS DISTINCT FROM o.address_id, 'address', NULL),
        if(w.created_at IS DISTINCT FROM o.created_at, 'created_at', NULL),
        if(w.order_cancellation_reason IS DISTINCT FROM o.order_cancellation_reason,
           'order_cancellation_reason', NULL),
        if(w.order_discount IS DISTINCT FROM o.order_discount, 'order_discount', NULL),
        if(w.paid_at IS DISTINCT FROM o.paid_at, 'paid_at', NULL),
        if(w.payment_type IS DISTINCT FROM o.payment_type, 'payment_type', NULL),
        if(w.store_id IS DISTINCT FROM o.store_id, 'store_id', NULL),
        if(w.user_id IS DISTINCT FROM o.user_id, 'user_id', NULL)) AS differing
    FROM first_orders_won w LEFT JOIN stored_text_orders o USING (order_id))
SELECT order_id, CASE WHEN is_new THEN 'insert' WHEN differing = '' THEN 'unchanged' ELSE 'update' END AS action,
    if(is_new, NULL, nullif(differing, '')) AS changed_columns, file_name AS source_file
FROM compared"""


def _wiped(table_name: str, cte_suffix: str, join_key: str, columns: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table_name}' AS table_name, o.{TABLES[table_name].id_column} AS row_id, '{column}' AS column_name, "
        f"file_name AS source_file FROM stored_{table_name} o JOIN first_{table_name}_{cte_suffix} w USING ({join_key}) "
        f"WHERE o.{column} IS NOT NULL AND w.{column} IS NULL"
        for column in columns.split()
    )


NULL_OVERWRITES = f"{_LOADED} " + " UNION ALL ".join(
    [
        _wiped("users", "won", "user_id", "user_phone"),
        _wiped("drivers", "won", "driver_id", "driver_phone"),
        _wiped("items", "won", "item_id", "item_title"),
        _wiped(
            "orders",
            "won",
            "order_id",
            "user_id store_id created_at paid_at payment_type",
        ),
        _wiped("orders", "won", "order_id", "order_discount order_cancellation_reason"),
        _wiped(
            "order_items",
            "won",
            "order_id, item_id",
            "item_quantity item_price item_canceled_quantity",
        ),
        _wiped(
            "order_items", "won", "order_id, item_id", "item_replaced_id item_discount"
        ),
        _wiped("deliveries", "written", "delivery_id", "finished_at cancelled_at"),
    ]
)

_WRITTEN = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, file_name FROM first_{name}_won"
    for name, table in TABLES.items()
    if not table.is_dictionary
)

ROW_RECONCILIATION = f"""{_REJECTED},
written AS ({_WRITTEN}),
files AS (
    SELECT file_name, count(*) AS size,
        unnest(['users', 'drivers', 'order_items', 'deliveries', 'stores', 'items', 'orders']) AS table_name,
        unnest([size, size, size, size, count(store_address), count(item_category), count(address_text)]) AS kept
    FROM feed GROUP BY file_name),
counts AS (
    SELECT *,
        (SELECT count(*) FROM rejected r WHERE (r.table_name, r.file_name) = (f.table_name, f.file_name)) AS bad,
        (SELECT count(*) FROM written w WHERE (w.table_name, w.file_name) = (f.table_name, f.file_name)) AS won
    FROM files f)
SELECT file_name, table_name, size - kept AS dropped_rows, bad AS rejected_rows,
    kept - bad - won AS superseded_rows, won AS written_rows
FROM counts"""

ORDER_REGRESSIONS = f"""{_LOADED}
SELECT order_id, won.file_name AS winning_file,
    max(sent.file_name) FILTER (sent.paid_at IS NOT NULL AND won.paid_at IS NULL) AS paid_in,
    max(sent.file_name) FILTER (
        sent.order_cancellation_reason IS NOT NULL AND won.order_cancellation_reason IS NULL) AS cancelled_in
FROM first_orders_won won JOIN first_orders_judged sent USING (order_id)
WHERE sent.reason IS NULL GROUP BY ALL HAVING coalesce(paid_in, cancelled_in) IS NOT NULL"""

LINE_IDS = """
WITH pairs AS (
    SELECT order_id, item_id, min((file_name, row_no)) AS arrival
    FROM order_feed WHERE order_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL),
stored AS (SELECT order_id, item_id, min(order_item_id) AS id FROM stored_order_items GROUP BY ALL)
SELECT order_id, item_id,
    coalesce(id, (SELECT coalesce(max(order_item_id), 0) FROM stored_order_items)
                 + row_number() OVER (PARTITION BY id IS NULL ORDER BY arrival)) AS order_item_id,
    id IS NULL AS is_new
FROM pairs LEFT JOIN stored USING (order_id, item_id)"""

# A replay gives the same result as a load into tables that already contain the placeholder rows.
_PLACEHOLDERS = """
due AS (FROM rejected JOIN feed USING (file_name, row_no) WHERE reason = 'missing_parent'),
blank_stores AS (SELECT DISTINCT store_id FROM due WHERE table_name = 'orders'),
blank_orders AS (
    SELECT order_id FROM due EXCEPT SELECT order_id FROM due WHERE table_name = 'orders'
    EXCEPT SELECT order_id FROM first_orders),
blank_items AS (
    SELECT unnest([item_id, TRY_CAST(item_replaced_id AS bigint)]) AS item_id FROM due WHERE table_name = 'order_items'
    EXCEPT SELECT item_id FROM first_items EXCEPT SELECT NULL)"""

_FILLED = ", ".join(
    (
        f"filled_{name} AS (FROM stored_{name} UNION ALL BY NAME FROM blank_{name})"
        if name in ("stores", "orders", "items")
        else f"filled_{name} AS (FROM stored_{name})"
    )
    for name in TABLES
)


def _changed_rows_ctes(old: str, new: str) -> str:
    """Build the CTEs changed_users, ...: rows whose values differ from ``old`` to ``new``, ignoring generated ids."""

    def build_comparison_sql(version: str, table: Table) -> str:
        key_expr = table.id_column
        if table.natural_key:
            key_expr = (
                f"(TRY_CAST({key_expr} AS bigint), {', '.join(table.natural_key)})"
            )
        key_not_null = " AND ".join(
            f"{name} NOTNULL" for name in (table.id_column, *table.natural_key)
        )
        values_expr = f"row({', '.join(table.value_columns)})"
        return f"(SELECT {key_expr} AS identity, {values_expr} AS state FROM {version}_text_{table.name} WHERE {key_not_null})"

    return ", ".join(
        f"""changed_{name} AS (
            SELECT 1 FROM {build_comparison_sql(old, table)} a JOIN {build_comparison_sql(new, table)} b
            ON a.identity IS NOT DISTINCT FROM b.identity WHERE a.state IS DISTINCT FROM b.state)"""
        for name, table in TABLES.items()
    )


_COMPARED = f"{_resolved_text_ctes('first')}, {_resolved_text_ctes('second')}, {_changed_rows_ctes('first', 'second')}"

_REPLAY_COUNTS = _union_per_table(
    "(SELECT count(*) FROM due WHERE due.table_name = '{name}') AS rows_replayed, "
    f"{_row_count_sql('filled')} - {_row_count_sql('stored')} AS placeholders, "
    f"{_row_count_sql('second')} - {_row_count_sql('first')} - {_row_count_sql('filled')} + {_row_count_sql('stored')} AS rows_inserted, "
    f"{_row_count_sql('changed')} AS rows_updated, {_row_count_sql('second')} AS rows_after"
)

CHANGES_OF_A_REPLAY = f"""{_REJECTED}, {_PLACEHOLDERS}, {_FILLED}, {build_run_ctes("filled", "second")}, {_COMPARED}
FROM ({_REPLAY_COUNTS}) WHERE table_name IN ('stores', 'items', 'orders', 'order_items', 'deliveries')"""

_WITHOUT_ONE_DAY = build_run_ctes(
    "stored", "second", "NOT starts_with(file_name, '2026-03-14')"
)

CHANGES_OF_A_WITHDRAWAL = f"{_LOADED}, {_WITHOUT_ONE_DAY}, {_COMPARED} " + _union_per_table(
    f"{_row_count_sql('first')} AS rows_loaded, {_row_count_sql('first')} - {_row_count_sql('second')} AS rows_removed, "
    f"{_row_count_sql('changed')} AS rows_reverted, {_row_count_sql('second')} AS rows_after"
)
