"""Brute-force reference queries (DuckDB SQL) over a dataset's tables, used to test the exact matching jobs."""

SPELLING_GROUPS = r"""
WITH entries AS (
    SELECT address_id,
        trim(regexp_replace(lower(nfc_normalize(address)), '[\t-\r\x{85}\pZ]+', ' ', 'g')) AS plain,
        (SELECT count(*) FROM stored_orders o WHERE o.address_id = a.address_id) AS order_count
    FROM stored_addresses a WHERE address IS NOT NULL)
SELECT address_id, first(address_id) OVER (PARTITION BY plain ORDER BY order_count DESC, address_id) AS keep_id,
    count(*) OVER (PARTITION BY plain) AS group_size, order_count
FROM entries QUALIFY group_size > 1"""

# An edit affects no digit if and only if both strings have the same digit sequence.
ONE_EDIT_PAIRS = """
WITH texts AS (
    SELECT address_id AS id, address, length(address) AS size, regexp_replace(address, '[^0-9]', '', 'g') AS digits
    FROM stored_addresses),
pairs AS (
    SELECT a.id AS left_id, b.id AS right_id, a.address AS one, b.address AS other, b.size - a.size AS growth,
        greatest(a.size, b.size) AS longer
    FROM texts a JOIN texts b USING (digits)
    WHERE a.id < b.id AND a.address != b.address AND abs(a.size - b.size) <= 1)
SELECT left_id, right_id, CASE growth WHEN 0 THEN 'replace' WHEN 1 THEN 'insert' ELSE 'remove' END AS edit
FROM pairs
WHERE list_bool_or([
    left(one, place) = left(other, place) AND right(one, longer - place - 1) = right(other, longer - place - 1)
    FOR place IN range(longer)])"""

_GROUPS_CTE = """
reach (node, other) AS (
    SELECT a, a FROM links GROUP BY a HAVING a <= min(b)
    UNION SELECT b, other FROM reach JOIN links ON a = node WHERE b > other),
members AS (SELECT node, min(other) AS group_id FROM reach GROUP BY node),
groups AS (SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM members)"""

SUBSTITUTE_GROUPS = f"""
WITH RECURSIVE links (a, b) AS (
    SELECT DISTINCT unnest([item_id, item_replaced_id]), unnest([item_replaced_id, item_id])
    FROM stored_order_items WHERE item_id != item_replaced_id),
{_GROUPS_CTE}
SELECT node AS item_id, group_id, group_size, (SELECT count(*) FROM links WHERE a = node) AS neighbours
FROM groups"""

ACCOUNT_GROUPS = f"""
WITH RECURSIVE held AS (
    SELECT DISTINCT user_id, regexp_replace(user_phone, '[^0-9]', '', 'g') AS number
    FROM (SELECT user_id, user_phone FROM order_feed UNION ALL FROM stored_users) WHERE user_id IS NOT NULL),
personal AS (FROM held WHERE number != '' QUALIFY count(*) OVER (PARTITION BY number) <= 20),
links (a, b) AS (
    FROM (SELECT one.user_id, other.user_id FROM personal one JOIN personal other USING (number)
          UNION SELECT user_id, user_id FROM held)),
{_GROUPS_CTE}
SELECT node AS user_id, group_id, group_size FROM groups"""
