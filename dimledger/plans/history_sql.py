"""DuckDB reference queries for :mod:`dimledger.plans.history`."""

from dimledger.plans.warehouse_sql import (
    CHANGES,
    DAILY_STATES,
    EXTRACT_RECORDS,
    LATEST_VERSION_FIRST,
    same,
)

SCD2_FROM_FEED = f"""
WITH starts AS (
    SELECT * FROM {DAILY_STATES}
    QUALIFY row(name, address) IS DISTINCT FROM
        lag(row(name, address)) OVER (PARTITION BY customerid ORDER BY day))
SELECT customerid AS customer_id, name, address, day AS start_date, lead(day) OVER w AS end_date,
    lead(day) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY customerid ORDER BY day)"""

SCD2_BITEMPORAL = f"""
WITH changes AS {CHANGES},
offers AS (
    SELECT change_id, received_at AS moment, NULL::TIMESTAMP AS ends_at FROM changes
    UNION ALL
    SELECT c.change_id, greatest(c.received_at, n.received_at), n.changed_at
    FROM changes c JOIN changes n ON n.customerid = c.customerid
        AND (n.changed_at, n.change_id) > (c.changed_at, c.change_id)),
believed AS (
    SELECT change_id, moment, min(ends_at) OVER (PARTITION BY change_id ORDER BY moment) AS valid_to
    FROM offers),
stretches AS (SELECT change_id, valid_to, min(moment) AS known_from FROM believed GROUP BY ALL)
SELECT change_id, known_from,
    lead(known_from) OVER (PARTITION BY change_id ORDER BY known_from) AS known_to,
    customerid AS customer_id, name, address, changed_at AS valid_from, valid_to
FROM stretches JOIN changes USING (change_id)"""

_EXTRACT_DATES = """(
    SELECT extract_date, lead(extract_date) OVER w AS next_date, row_number() OVER w AS nth
    FROM (SELECT DISTINCT extract_date FROM customer_extracts)
    WINDOW w AS (ORDER BY extract_date))"""

EXTRACT_DIFF = f"""
WITH records AS (FROM {EXTRACT_RECORDS} JOIN {_EXTRACT_DATES} USING (extract_date))
SELECT coalesce(n.extract_date, o.next_date) AS extract_date,
    coalesce(n.customerid, o.customerid) AS customerid,
    CASE WHEN o.customerid IS NULL THEN 'added' WHEN n.customerid IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind,
    o.name AS old_name, o.address AS old_address, n.name AS new_name, n.address AS new_address
FROM (FROM records WHERE next_date IS NOT NULL) o
FULL JOIN (FROM records WHERE nth > 1) n
    ON n.customerid = o.customerid AND n.extract_date = o.next_date
WHERE NOT {same("o", "n", ("customerid", "name", "address"))}"""

SCD2_FROM_EXTRACTS = f"""
WITH runs AS (
    SELECT *, nth - row_number() OVER (PARTITION BY customerid, name, address ORDER BY nth) AS run
    FROM {EXTRACT_RECORDS} JOIN {_EXTRACT_DATES} USING (extract_date))
SELECT customerid AS customer_id, name, address, min(extract_date) AS start_date,
    last(next_date ORDER BY nth) AS end_date, end_date IS NULL AS is_current
FROM runs GROUP BY customerid, name, address, run"""

# Surrogate key values are arbitrary, so this query covers only the other columns.
NUMBERED_VERSIONS = """
SELECT row_number() OVER (
        PARTITION BY customer_id ORDER BY start_date, end_date, name, address, is_current
    ) AS version_no, *
FROM (SELECT DISTINCT * FROM customer_scd2 WHERE customer_id IS NOT NULL)"""

SCD2_TO_SCD3 = """
WITH ordered AS MATERIALIZED (
    SELECT *, rank() OVER (
        PARTITION BY customer_id ORDER BY start_date, end_date, name, address) AS nth
    FROM customer_scd2 WHERE customer_id IS NOT NULL AND start_date IS NOT NULL),
present AS (
    FROM ordered WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY nth DESC) = 1)
SELECT customer_id, name, address AS current_address, (
        SELECT o.address FROM ordered o
        WHERE o.customer_id = p.customer_id AND o.nth < p.nth
            AND o.address IS DISTINCT FROM p.address
        ORDER BY o.nth DESC LIMIT 1) AS previous_address
FROM present p"""

SCD2_TO_SCD4 = f"""
SELECT 'history' AS table_name, customer_id, name, address, end_date AS modify_on
FROM customer_scd2 WHERE customer_id IS NOT NULL AND NOT is_current AND end_date IS NOT NULL
UNION ALL
SELECT 'current', customer_id, name, address, NULL
FROM customer_scd2 v WHERE customer_id IS NOT NULL AND is_current
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {LATEST_VERSION_FIRST}) = 1"""

SCD4_TO_SCD2 = """
SELECT customer_id, name, address,
    lag(modify_on) OVER (PARTITION BY customer_id ORDER BY modify_on, name, address) AS start_date,
    modify_on AS end_date, false AS is_current
FROM (SELECT DISTINCT * FROM customer_scd4_history)
UNION ALL
SELECT c.*,
    (SELECT max(modify_on) FROM customer_scd4_history h WHERE h.customer_id = c.customer_id),
    NULL, true
FROM customer_scd4_current c WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY name, address) = 1"""

SCD2_TO_SCD6 = f"""
WITH versions AS (
    SELECT DISTINCT * FROM customer_scd2 WHERE customer_id IS NOT NULL AND start_date IS NOT NULL)
SELECT *, first_value(address) OVER w AS original_address, lag(address) OVER w AS previous_address,
    (SELECT v.address FROM versions v WHERE v.customer_id = t.customer_id AND v.is_current
        ORDER BY {LATEST_VERSION_FIRST} LIMIT 1) AS current_address
FROM versions t
WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, end_date, name, address, is_current)"""
