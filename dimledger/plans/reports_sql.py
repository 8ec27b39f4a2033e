"""DuckDB SQL equivalents of the plans in :mod:`dimledger.plans.reports`."""

from dimledger.plans.warehouse_sql import (
    LOAD_DATE,
    SHIPMENTS_WITH_VERSIONS,
    LATEST_VERSION_FIRST,
    extract_city,
    is_valid_on,
    same,
)


def _as_of(as_of_date: str) -> str:
    return f"""
SELECT * EXCLUDE (is_current) FROM customer_scd2 v
WHERE customer_id IS NOT NULL AND {is_valid_on(f"DATE '{as_of_date}'")}
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {LATEST_VERSION_FIRST}) = 1"""


_TYPE4_RECORDS = (
    "(FROM customer_scd4_history UNION ALL SELECT *, NULL FROM customer_scd4_current)"
)

SCD2_AS_OF_DATE = _as_of("2023-01-01")

SCD4_AS_OF_DATE = f"""
SELECT customer_id, name, address, modify_on AS valid_until FROM {_TYPE4_RECORDS}
WHERE customer_id IS NOT NULL AND (modify_on IS NULL OR modify_on > DATE '2023-01-01')
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY modify_on, name, address) = 1"""

SCD2_DIFF_BETWEEN_DATES = f"""
SELECT customer_id,
    CASE WHEN o.start_date IS NULL THEN 'added' WHEN n.start_date IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind,
    o.name AS old_name, o.address AS old_address, n.name AS new_name, n.address AS new_address
FROM ({_as_of("2023-01-01")}) o FULL JOIN ({_as_of("2024-01-01")}) n USING (customer_id)
WHERE change_kind <> 'changed' OR NOT {same("o", "n")}"""

SCD2_CHANGE_LOG = """
WITH steps AS (
    SELECT *, lag(name) OVER w AS old_name, lag(address) OVER w AS old_address
    FROM customer_scd2 WHERE customer_id IS NOT NULL AND start_date IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, end_date, name, address)
    QUALIFY row_number() OVER w > 1)
SELECT customer_id, start_date AS changed_on, 'name' AS column_name, old_name AS old_value,
    name AS new_value
FROM steps WHERE old_name IS DISTINCT FROM name
UNION ALL
SELECT customer_id, start_date, 'address', old_address, address
FROM steps WHERE old_address IS DISTINCT FROM address"""

SHIPMENTS_AS_OF_SCD2 = f"""
SELECT shipment_id, customer_id, name, address, start_date FROM {SHIPMENTS_WITH_VERSIONS}"""

# Output of the star schema load, excluding the surrogate keys because their values are arbitrary.
VERSIONS_OF_KEYED_SHIPMENTS = """
WITH records AS (
    SELECT customerid AS customer_id, name, address FROM customer_batch WHERE customerid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY row_no DESC) = 1),
stored AS (
    SELECT v.*, if(is_current AND r.customer_id NOTNULL, DATE '2024-06-01', end_date) AS last_end
    FROM customer_scd2 v LEFT JOIN records r USING (customer_id)),
states AS (
    SELECT false AS is_loaded, * FROM stored
    UNION ALL SELECT true, * REPLACE (last_end AS end_date) FROM stored
    UNION ALL SELECT true, *, DATE '2024-06-01', NULL, true, NULL FROM records)
SELECT shipment_id, name, address, start_date, last_end
FROM shipments s LEFT JOIN states v
    ON v.customer_id = s.customer_id AND is_loaded = (shipped_at >= DATE '2024-06-01')
    AND start_date <= shipped_at::DATE AND coalesce(end_date > shipped_at::DATE, true)
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY start_date, end_date, name, address)
    = count(*) OVER (PARTITION BY shipment_id)"""

SHIPMENTS_AS_OF_SCD4 = f"""
SELECT shipment_id, s.customer_id, name, address,
    CASE WHEN r.customer_id IS NULL THEN 'none' WHEN modify_on IS NULL THEN 'current'
        ELSE 'history' END AS found_in
FROM shipments s LEFT JOIN {_TYPE4_RECORDS} r
    ON r.customer_id = s.customer_id AND (modify_on IS NULL OR modify_on > shipped_at::DATE)
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY modify_on, name, address) = 1"""

SHIPMENTS_TO_RESTATE = f"""
SELECT shipment_id, customer_id, s.address AS old_address, c.address AS new_address, change_id
FROM {SHIPMENTS_WITH_VERSIONS} s JOIN customer_feed c ON customerid = customer_id
    AND changed_at < {LOAD_DATE} AND changed_at::DATE BETWEEN start_date AND shipped_at::DATE
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND s.address IS DISTINCT FROM c.address"""

REVENUE_AS_WAS_AS_IS = f"""
WITH present AS (
    FROM customer_scd2 v WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {LATEST_VERSION_FIRST}) = 1),
amounts AS (
    SELECT shipped_at, address, amount_cents AS as_was, 0 AS as_is FROM {SHIPMENTS_WITH_VERSIONS}
    UNION ALL
    SELECT shipped_at, address, 0, amount_cents
    FROM shipments LEFT JOIN present USING (customer_id))
SELECT date_trunc('month', shipped_at)::DATE AS ship_month, {extract_city("address")} AS city,
    coalesce(sum(as_was), 0)::BIGINT AS as_was_cents, coalesce(sum(as_is), 0)::BIGINT AS as_is_cents
FROM amounts GROUP BY 1, 2"""

SCD2_MONTH_END_HEADCOUNT = f"""
WITH months AS (
    SELECT nth, last_day(DATE '2020-01-01' + to_months(nth::INTEGER)) AS month_end
    FROM range(53) numbers(nth)),
residents AS (
    SELECT nth, month_end, customer_id, {extract_city("address")} AS city
    FROM months JOIN customer_scd2 v ON {is_valid_on("month_end")} WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, nth ORDER BY {LATEST_VERSION_FIRST}) = 1)
SELECT n.month_end, n.city, count(*) AS n_customers, count(*) - count(o.nth) AS n_arrived
FROM residents n
LEFT JOIN residents o ON o.customer_id = n.customer_id AND o.city = n.city AND o.nth = n.nth - 1
GROUP BY 1, 2"""

SCD2_COMBINED_TIMELINE = f"""
SELECT DISTINCT customer_id, account_code, tier, credit_limit, name, address,
    greatest(a.start_date, v.start_date) AS start_date, least(a.end_date, v.end_date) AS end_date
FROM account_scd2 a JOIN customer_scd2 v USING (customer_id)
WHERE {is_valid_on("greatest(a.start_date, v.start_date)", "a")}
    AND {is_valid_on("greatest(a.start_date, v.start_date)", "v")}"""

SCD3_CITY_MOVES = f"""
WITH moves AS (
    SELECT {extract_city("previous_address")} AS from_city, {extract_city("current_address")} AS to_city,
        count(DISTINCT customer_id) AS n_customers
    FROM customer_scd3
    WHERE customer_id IS NOT NULL AND '' NOT IN (from_city, to_city) AND from_city <> to_city
    GROUP BY 1, 2)
SELECT *, n_customers / sum(n_customers) OVER (PARTITION BY from_city) AS share FROM moves"""
