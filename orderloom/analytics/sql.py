"""Reference SQL (DuckDB dialect) for the reports over a dataset's tables. Tests compare job output against it."""

_LINES_CTE = """
lines AS (
    SELECT *, item_quantity::bigint - coalesce(item_canceled_quantity, 0) AS units, item_price::hugeint AS price
    FROM stored_order_items)"""

# The net amount is computed in units of 10^-13 and rounded once.
ORDER_VALUES = f"""WITH {_LINES_CTE},
sums AS (
    SELECT order_id, count(order_item_id) AS line_count, coalesce(sum(price * item_quantity), 0) AS gross,
        coalesce(sum(price * units * (100 - coalesce(item_discount, 0)::hugeint)), 0)
            * ((100 - coalesce(order_discount, 0)) * 1000000000)::hugeint AS net
    FROM stored_orders LEFT JOIN lines USING (order_id) GROUP BY order_id, order_discount)
SELECT order_id, line_count, gross::decimal(38, 0) AS gross_amount,
    ((sign(net) * ((abs(net) + 50000000000) // 100000000000))::decimal(35, 0) * 0.01)::decimal(38, 2)
        AS net_amount
FROM sums"""

DAILY_STORE_SALES = f"""WITH {_LINES_CTE}
SELECT store_id, created_at::date AS order_date, count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (paid_at IS NOT NULL) AS paid_orders,
    count(DISTINCT order_id) FILTER (order_cancellation_reason IS NOT NULL) AS cancelled_orders,
    count(DISTINCT user_id) AS customers,
    coalesce(sum(price * units) FILTER (order_cancellation_reason IS NULL), 0)::decimal(38, 0) AS turnover
FROM stored_orders LEFT JOIN lines USING (order_id) GROUP BY ALL"""

MONTHLY_CATEGORY_SALES = f"""WITH {_LINES_CTE}
SELECT date_trunc('month', created_at)::date AS month_start, category_name, sum(units)::bigint AS units,
    sum(price * units)::decimal(38, 0) AS turnover, count(DISTINCT order_id) AS order_count
FROM lines JOIN stored_orders USING (order_id)
LEFT JOIN stored_items USING (item_id) LEFT JOIN stored_categories USING (category_id)
WHERE order_cancellation_reason IS NULL AND price IS NOT NULL AND item_quantity IS NOT NULL
GROUP BY ALL"""

BEST_SELLERS = f"""WITH {_LINES_CTE},
sold AS (
    SELECT store_id, item_id, sum(units)::bigint AS units FROM lines JOIN stored_orders USING (order_id)
    WHERE item_id IS NOT NULL AND store_id IS NOT NULL AND order_cancellation_reason IS NULL GROUP BY ALL)
SELECT store_id, (row_number() OVER (PARTITION BY store_id ORDER BY units DESC, item_id))::int AS item_rank,
    item_id, item_title, units
FROM sold LEFT JOIN stored_items USING (item_id) WHERE units > 0 QUALIFY item_rank <= 5"""

REPLACEMENTS = """
WITH pairs AS (
    SELECT item_id, item_replaced_id, count(*) AS line_count,
        (sum(count(*)) OVER (PARTITION BY item_id))::bigint AS item_lines
    FROM stored_order_items GROUP BY item_id, item_replaced_id)
SELECT pairs.*, line_count / item_lines AS share, original.category_id = substitute.category_id AS same_category,
    (row_number() OVER (PARTITION BY pairs.item_id ORDER BY line_count DESC, item_replaced_id))::int AS choice_no
FROM pairs
LEFT JOIN stored_items original ON original.item_id = pairs.item_id
LEFT JOIN stored_items substitute ON substitute.item_id = item_replaced_id
WHERE pairs.item_id != item_replaced_id"""

OUTCOMES = """
WITH orders_seen AS (
    SELECT order_id, created_at, order_cancellation_reason IS NOT NULL AS cancelled,
        count(DISTINCT driver_id) AS driver_count,
        max(finished_at) FILTER (cancelled_at IS NULL AND order_cancellation_reason IS NULL) AS delivered_at,
        count(started_at) FILTER (finished_at IS NULL AND cancelled_at IS NULL) AS moving
    FROM stored_orders LEFT JOIN stored_deliveries USING (order_id) GROUP BY 1, 2, 3)
SELECT order_id,
    CASE WHEN cancelled THEN 'cancelled' WHEN delivered_at IS NOT NULL THEN 'delivered'
         WHEN moving > 0 THEN 'under_way' ELSE 'waiting' END AS outcome,
    driver_count, delivered_at, (epoch_us(delivered_at) - epoch_us(created_at)) // 1000000 AS seconds_to_door
FROM orders_seen"""

HANDOVERS = """
SELECT delivery_id, order_id, (row_number() OVER legs)::int AS leg_no,
    lag(driver_id) OVER legs AS from_driver_id, driver_id AS to_driver_id,
    lag(CASE WHEN finished_at IS NOT NULL THEN 'finished' WHEN cancelled_at IS NOT NULL THEN 'cancelled'
             ELSE 'open' END) OVER legs AS previous_end,
    (epoch_us(started_at) - lag(epoch_us(coalesce(finished_at, cancelled_at))) OVER legs) // 1000000
        AS gap_seconds
FROM stored_deliveries WHERE order_id IS NOT NULL AND driver_id IS NOT NULL AND started_at IS NOT NULL
WINDOW legs AS (PARTITION BY order_id ORDER BY started_at, delivery_id)
QUALIFY leg_no > 1"""

COURIER_UTILIZATION = """
WITH spans AS (
    SELECT delivery_id, driver_id, epoch_us(started_at) AS since,
        epoch_us(coalesce(finished_at, cancelled_at)) AS until
    FROM stored_deliveries WHERE driver_id IS NOT NULL AND until > since),
swept AS (
    SELECT *,
        max(until) OVER (PARTITION BY driver_id ORDER BY since, delivery_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until,
        (SELECT count(*) FROM spans other
         WHERE other.driver_id = own.driver_id AND other.since <= own.since AND own.since < other.until) AS carried
    FROM spans own)
SELECT driver_id, count(*) AS delivery_count,
    count(*) FILTER (covered_until IS NULL OR since > covered_until) AS trip_count,
    sum(greatest(until - greatest(since, covered_until), 0)) / 1e6 AS busy_seconds, max(carried) AS peak_load
FROM swept GROUP BY driver_id"""

SORTED_DURATIONS = """
SELECT store_id, list_sort(list((epoch_us(finished_at) - epoch_us(started_at)) // 1000000)) AS durations
FROM stored_deliveries JOIN stored_orders USING (order_id)
WHERE cancelled_at IS NULL AND finished_at >= started_at GROUP BY store_id"""
