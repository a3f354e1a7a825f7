"""Reference SQL (DuckDB dialect) for tests: the expected tracker tables after a whole feed has been processed."""

OPEN_DELIVERIES = """
SELECT order_id, driver_id, delivery_started_at AS started_at, min(file_name) AS first_file,
    max(file_name) AS last_file, count(DISTINCT file_name) AS file_count
FROM order_feed WHERE order_id IS NOT NULL AND driver_id IS NOT NULL AND delivery_started_at IS NOT NULL
GROUP BY ALL HAVING count(delivered_at) + count(canceled_at) = 0"""

STORE_HOURS = """
SELECT store_id, date_trunc('hour', created_at) AS hour_start, count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (order_cancellation_reason IS NOT NULL) AS cancelled_orders
FROM order_feed WHERE order_id IS NOT NULL AND store_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL"""
