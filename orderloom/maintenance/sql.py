"""Reference SQL (DuckDB dialect) over a dataset's tables, used by tests to verify the maintenance jobs' results."""

_REQUESTS_CTE = """
requests AS (
    SELECT old_name, new_name FROM {requests} WHERE old_name IS NOT NULL AND new_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY old_name ORDER BY requested_at DESC NULLS LAST, rename_id DESC) = 1)"""

_RENAMED_CTE = f"""{_REQUESTS_CTE},
renamed AS (
    SELECT {{id}} AS id, coalesce(new_name, {{text}}) AS name
    FROM {{dictionary}} LEFT JOIN requests ON old_name = {{text}}),
entries AS (SELECT *, if(name IS NULL, id, min(id) OVER (PARTITION BY name)) AS kept_id FROM renamed)"""

RENAMED_ADDRESSES = f"""
WITH {_RENAMED_CTE.format(requests="address_renames", dictionary="stored_addresses", id="address_id", text="address")}
SELECT id AS address_id, name AS address, kept_id,
    (SELECT count(*) FROM stored_orders o WHERE o.address_id = id AND id != kept_id) AS orders_moved,
    (SELECT count(*) FROM stored_stores WHERE store_address_id = id AND id != kept_id) AS stores_moved
FROM entries"""

_CATEGORY_ENTRIES_CTE = _RENAMED_CTE.format(
    requests="category_renames",
    dictionary="stored_categories",
    id="category_id",
    text="category_name",
)

ITEMS_AFTER_RENAMES = f"""WITH {_CATEGORY_ENTRIES_CTE}
SELECT item_id, coalesce(kept_id, category_id) AS category_id, name AS category_name,
    kept_id IS DISTINCT FROM id AS moved
FROM stored_items LEFT JOIN entries ON id = category_id"""

FINAL_NAMES = f"""WITH RECURSIVE {_REQUESTS_CTE.format(requests="address_renames")},
steps AS (FROM requests WHERE old_name != new_name),
walks (origin, name, visited) AS (
    SELECT old_name, old_name, [old_name] FROM requests
    UNION ALL
    SELECT origin, new_name, list_append(visited, new_name)
    FROM walks JOIN steps ON old_name = name WHERE NOT list_contains(visited, new_name)),
ends AS (FROM walks ANTI JOIN steps ON old_name = name)
SELECT old_name, name AS final_name, (len(visited) - 1)::int AS hops, name IS NULL AS endless
FROM requests LEFT JOIN ends ON origin = old_name"""

DEDUPLICATED_DELIVERIES = """
SELECT min(delivery_id) AS delivery_id, order_id, driver_id, started_at, finished_at, cancelled_at,
    count(*) - 1 AS removed_copies
FROM stored_deliveries GROUP BY ALL"""

PHONE_VERSIONS = """
WITH phones AS (
    (SELECT user_id, user_phone, file_name FROM order_feed WHERE user_id IS NOT NULL GROUP BY 1, 2, 3
     QUALIFY row_number() OVER (PARTITION BY user_id, file_name ORDER BY min(row_no) DESC) = 1)
    UNION ALL SELECT user_id, user_phone, NULL FROM stored_users),
changes AS (
    FROM phones WINDOW in_turn AS (PARTITION BY user_id ORDER BY file_name NULLS FIRST)
    QUALIFY row_number() OVER in_turn = 1 OR user_phone IS DISTINCT FROM lag(user_phone) OVER in_turn)
SELECT user_id, (row_number() OVER versions)::int AS version_no, user_phone, file_name AS from_file,
    lead(file_name) OVER versions AS until_file
FROM changes WINDOW versions AS (PARTITION BY user_id ORDER BY file_name NULLS FIRST)"""

STORE_ADDRESS_VERSIONS = """
WITH sites AS (
    SELECT store_id, min(store_address) AS store_address, file_name FROM order_feed WHERE store_id IS NOT NULL
    GROUP BY store_id, file_name HAVING count(DISTINCT store_address) = 1
    UNION ALL
    SELECT store_id, address, NULL FROM stored_stores LEFT JOIN stored_addresses ON address_id = store_address_id),
moves AS (
    FROM sites WINDOW in_turn AS (PARTITION BY store_id ORDER BY file_name NULLS FIRST)
    QUALIFY row_number() OVER in_turn = 1 OR store_address IS DISTINCT FROM lag(store_address) OVER in_turn)
SELECT store_id, (row_number() OVER versions)::int AS version_no, store_address, file_name AS from_file,
    lead(file_name) OVER versions AS until_file
FROM moves WINDOW versions AS (PARTITION BY store_id ORDER BY file_name NULLS FIRST)"""

DENORMALIZED_ROWS = """
SELECT order_item_id, delivery_id, o.order_id, user_id, user_phone, driver_id, driver_phone,
    door.address AS address_text, store_id, shop.address AS store_address, item_id, item_title,
    category_name AS item_category, created_at, paid_at, payment_type, order_discount,
    order_cancellation_reason, item_quantity, item_price, item_canceled_quantity, item_replaced_id,
    item_discount, started_at AS delivery_started_at, finished_at AS delivered_at, cancelled_at AS canceled_at
FROM stored_orders o
LEFT JOIN stored_order_items USING (order_id)
LEFT JOIN stored_deliveries USING (order_id)
LEFT JOIN stored_users USING (user_id)
LEFT JOIN stored_drivers USING (driver_id)
LEFT JOIN stored_stores USING (store_id)
LEFT JOIN stored_items USING (item_id)
LEFT JOIN stored_categories USING (category_id)
LEFT JOIN stored_addresses door ON door.address_id = o.address_id
LEFT JOIN stored_addresses shop ON shop.address_id = store_address_id"""

LINKED_SUBSET = """
WITH users AS (FROM stored_users WHERE user_id % 10 = 0),
headers AS (FROM stored_orders SEMI JOIN users USING (user_id)),
lines AS (FROM stored_order_items SEMI JOIN headers USING (order_id)),
deliveries AS (FROM stored_deliveries SEMI JOIN headers USING (order_id)),
stores AS (FROM stored_stores SEMI JOIN headers USING (store_id)),
items AS (FROM stored_items WHERE item_id IN (SELECT unnest([item_id, item_replaced_id]) FROM lines))
SELECT 'users' AS table_name, user_id AS row_id FROM users
UNION ALL SELECT 'orders', order_id FROM headers
UNION ALL SELECT 'order_items', order_item_id FROM lines
UNION ALL SELECT 'deliveries', delivery_id FROM deliveries
UNION ALL SELECT 'stores', store_id FROM stores
UNION ALL SELECT 'items', item_id FROM items
UNION ALL SELECT 'categories', category_id FROM stored_categories SEMI JOIN items USING (category_id)
UNION ALL SELECT 'drivers', driver_id FROM stored_drivers SEMI JOIN deliveries USING (driver_id)
UNION ALL
SELECT 'addresses', address_id FROM stored_addresses
WHERE address_id IN (SELECT address_id FROM headers UNION SELECT store_address_id FROM stores)"""
