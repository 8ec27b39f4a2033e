"""DuckDB SQL equivalents of the plans in :mod:`dimledger.plans.maintenance`."""

from dimledger.plans.warehouse_sql import (
    DAILY_STATES,
    EXTRACT_RECORDS,
    LOAD_DATE,
    LATEST_VERSION_FIRST,
    is_valid_on,
    same,
)

_NUMBERED_ROWS = """MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id, coalesce(end_date, DATE 'infinity') AS until
    FROM customer_scd2)"""

_ALL_COLUMNS = ("name", "address", "start_date", "end_date", "is_current")

_OTHER_ROWS = (
    "FROM keyed o WHERE o.customer_id = v.customer_id AND o.row_id <> v.row_id"
)

SCD2_AUDIT = f"""
WITH numbered AS {_NUMBERED_ROWS},
keyed AS (FROM numbered WHERE customer_id IS NOT NULL),
checked AS (
    SELECT customer_id,
        is_current IS NULL AS null_flag,
        start_date IS NULL AS null_start,
        end_date < start_date AS ends_before_start,
        is_current = (end_date IS NOT NULL) AS flag_mismatch,
        is_current AND EXISTS ({_OTHER_ROWS} AND o.is_current) AS several_current,
        EXISTS ({_OTHER_ROWS} AND {same("o", "v", _ALL_COLUMNS)}) AS repeated_row,
        EXISTS ({_OTHER_ROWS} AND o.start_date IS NOT NULL AND v.start_date IS NOT NULL
            AND greatest(o.start_date, v.start_date) < least(o.until, v.until)) AS overlap,
        start_date < until
            AND EXISTS ({_OTHER_ROWS} AND o.start_date < o.until AND o.start_date < v.start_date)
            AND NOT EXISTS ({_OTHER_ROWS} AND {is_valid_on("v.start_date - 1", "o")}) AS gap
    FROM keyed v)
SELECT problem, customer_id, count(*) AS n_rows
FROM (UNPIVOT checked ON * EXCLUDE (customer_id) INTO NAME problem VALUE is_found)
WHERE is_found GROUP BY ALL
UNION ALL
SELECT 'null_key', NULL, count(*)
FROM customer_scd2 WHERE customer_id IS NULL HAVING count(*) > 0"""

SCD4_AUDIT = """
SELECT CASE WHEN customer_id IS NULL THEN 'null_key' ELSE 'several_current' END AS problem,
    customer_id, count(*) AS n_rows
FROM customer_scd4_current GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'repeated_history', customer_id, count(*)
FROM (FROM customer_scd4_history
    QUALIFY count(*) OVER (PARTITION BY customer_id, name, address, modify_on) > 1)
GROUP BY customer_id
UNION ALL
SELECT 'orphaned_history', customer_id, count(*)
FROM customer_scd4_history ANTI JOIN customer_scd4_current USING (customer_id)
GROUP BY customer_id"""

DIMENSIONS_RECONCILE = """
WITH records AS (
    SELECT 2 AS kind, customer_id, address FROM customer_scd2 WHERE is_current
    UNION ALL SELECT 3, customer_id, current_address FROM customer_scd3
    UNION ALL SELECT 4, customer_id, address FROM customer_scd4_current),
counts AS (
    SELECT customer_id, count(*) FILTER (kind = 2) AS n_scd2, count(*) FILTER (kind = 3) AS n_scd3,
        count(*) FILTER (kind = 4) AS n_scd4, count(DISTINCT [address]) AS n_addresses
    FROM records WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN 0 IN (n_scd2, n_scd3, n_scd4) THEN 'missing'
    WHEN n_scd2 + n_scd3 + n_scd4 > 3 THEN 'repeated' ELSE 'address_differs' END AS problem
FROM counts WHERE [n_scd2, n_scd3, n_scd4, n_addresses] <> [1, 1, 1, 1]"""

SCD2_REPAIR = f"""
WITH kept AS (
    SELECT *, bool_or(is_current) OVER (PARTITION BY customer_id, start_date) AS was_flagged
    FROM customer_scd2 v WHERE customer_id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, start_date ORDER BY {LATEST_VERSION_FIRST}) = 1),
chained AS (
    SELECT *, lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) AS next_start,
        next_start IS NULL AND (end_date IS NULL OR was_flagged IS TRUE) AS is_open
    FROM kept)
SELECT customer_id, name, address, start_date,
    CASE WHEN NOT is_open THEN coalesce(next_start, greatest(start_date, end_date)) END AS end_date,
    is_open AS is_current
FROM chained"""

SCD2_COMPACT = f"""
WITH numbered AS {_NUMBERED_ROWS},
held AS (FROM numbered WHERE customer_id IS NOT NULL AND start_date < until),
heads AS (
    SELECT DISTINCT customer_id, name, address, start_date FROM held v WHERE NOT EXISTS (
        FROM held o WHERE o.customer_id = v.customer_id AND {same("o", "v")}
            AND o.start_date < v.start_date AND o.until >= v.start_date)),
members AS (
    SELECT *, (
        SELECT max(o.start_date) FROM heads o
        WHERE o.customer_id = v.customer_id AND {same("o", "v")} AND o.start_date <= v.start_date
    ) AS head FROM held v)
SELECT customer_id, name, address, head AS start_date,
    nullif(max(until), DATE 'infinity') AS end_date, bool_or(is_current IS TRUE) AS is_current
FROM members GROUP BY customer_id, name, address, head
UNION ALL FROM customer_scd2 WHERE customer_id IS NULL OR start_date IS NULL"""

SCD2_ROLL_BACK = """
WITH judged AS (
    SELECT *, (NOT is_current AND end_date >= DATE '2024-03-01') IS TRUE AS reopens
    FROM customer_scd2 WHERE (start_date >= DATE '2024-03-01') IS NOT TRUE)
SELECT * EXCLUDE (reopens) FROM judged WHERE NOT reopens
UNION ALL SELECT customer_id, name, address, start_date, NULL, true FROM judged WHERE reopens"""

SCD4_ROLL_BACK = """
WITH first_day AS (
    FROM customer_scd4_history WHERE modify_on >= DATE '2024-03-01'
    QUALIFY modify_on = min(modify_on) OVER (PARTITION BY customer_id)),
restored AS (
    FROM (SELECT DISTINCT * FROM first_day) QUALIFY count(*) OVER (PARTITION BY customer_id) = 1)
SELECT 'history' AS table_name, * FROM customer_scd4_history WHERE modify_on < DATE '2024-03-01'
UNION ALL
SELECT 'current', *, NULL FROM customer_scd4_current ANTI JOIN restored USING (customer_id)
UNION ALL
SELECT 'current', customer_id, r.name, r.address, NULL
FROM restored r LEFT JOIN customer_scd4_current USING (customer_id)
UNION ALL SELECT 'quarantine', * FROM first_day ANTI JOIN restored USING (customer_id)"""

SCD2_SPLICE_LATE_CHANGES = f"""
WITH numbered AS {_NUMBERED_ROWS},
pieces AS (
    SELECT *, false AS is_correction FROM numbered
    UNION ALL
    SELECT v.* REPLACE (c.name AS name, c.address AS address, c.day AS start_date), true
    FROM numbered v JOIN {DAILY_STATES} c ON c.customerid = v.customer_id AND {is_valid_on("c.day")}
    WHERE c.day < {LOAD_DATE})
SELECT customer_id, name, address, start_date,
    coalesce(lead(start_date) OVER w, end_date) AS end_date,
    CASE WHEN lead(start_date) OVER w IS NULL THEN is_current ELSE false END AS is_current
FROM pieces WINDOW w AS (PARTITION BY row_id ORDER BY is_correction, start_date)"""

SCD2_SYNC_FULL_EXTRACT = f"""
WITH newest AS (SELECT max(extract_date) AS day FROM customer_extracts),
source AS (
    SELECT b.*, (
        SELECT bool_and({same("v", "b")}) FROM customer_scd2 v
        WHERE v.is_current AND v.customer_id = b.customerid) IS TRUE AS is_skipped
    FROM {EXTRACT_RECORDS} b JOIN newest ON extract_date = day),
judged AS (
    SELECT v.*, CASE WHEN is_current AND customer_id IS NOT NULL AND is_skipped IS NOT TRUE
        THEN (FROM newest) END AS closed_on
    FROM customer_scd2 v LEFT JOIN source ON customerid = customer_id)
SELECT customer_id, name, address, start_date, coalesce(closed_on, end_date) AS end_date,
    CASE WHEN closed_on IS NULL THEN is_current ELSE false END AS is_current
FROM judged
UNION ALL
SELECT customerid, name, address, extract_date, NULL, true FROM source WHERE NOT is_skipped"""

SCD2_CLOSE_CUSTOMERS = """
WITH closings AS (
    SELECT customer_id, min(requested_on) AS day FROM customer_requests WHERE kind = 'close'
    GROUP BY ALL)
SELECT v.* REPLACE (
    CASE WHEN day IS NULL THEN end_date ELSE greatest(day, start_date) END AS end_date,
    CASE WHEN day IS NULL THEN is_current ELSE false END AS is_current)
FROM customer_scd2 v LEFT JOIN closings c ON v.is_current AND c.customer_id = v.customer_id"""

SCD2_INFERRED_MEMBERS = """
WITH known AS (
    SELECT customer_id, min(start_date) AS first_day, bool_or(is_current) AS has_current
    FROM customer_scd2 GROUP BY ALL)
SELECT customer_id, min(shipped_at::DATE) AS start_date, first_day AS end_date,
    first_day IS NULL AND has_current IS NOT TRUE AS is_current, count(*) AS n_shipments
FROM shipments LEFT JOIN known USING (customer_id)
WHERE customer_id IS NOT NULL AND (first_day IS NULL OR shipped_at::DATE < first_day)
GROUP BY customer_id, first_day, has_current"""

SCD4_HISTORY_RETENTION = """
SELECT *, CASE
    WHEN modify_on < DATE '2022-06-01'
        AND modify_on < max(modify_on) OVER (PARTITION BY customer_id)
    THEN 'archive' ELSE 'history' END AS stored_in
FROM customer_scd4_history"""

ERASE_CUSTOMERS = """
WITH stored AS (
    SELECT 'customer_scd2' AS table_name, customer_id, name, address FROM customer_scd2
    UNION ALL SELECT 'customer_scd3', customer_id, name, current_address FROM customer_scd3
    UNION ALL SELECT 'customer_scd4_current', * FROM customer_scd4_current
    UNION ALL SELECT 'customer_scd4_history', customer_id, name, address FROM customer_scd4_history)
SELECT s.* FROM stored s
ANTI JOIN customer_requests r ON r.kind = 'erase' AND r.customer_id = s.customer_id"""
