"""DuckDB SQL equivalents of the plans in :mod:`dimledger.plans.previews`."""

from dimledger.plans.warehouse_sql import LAST_RECORDS, LOAD_DATE

_CURRENT_MATCH = "v.is_current AND v.customer_id = b.customerid"

BATCH_VALIDATE = f"""
WITH sent AS (
    SELECT customerid, min(row_no) AS first_row_no, count(*) AS n_rows,
        count(DISTINCT row(name, address)) AS n_records
    FROM customer_batch GROUP BY ALL)
SELECT CASE WHEN customerid IS NULL THEN 'null_key' WHEN n_records = 1 THEN 'repeated_key'
        ELSE 'conflicting_key' END AS problem, first_row_no, customerid, n_rows
FROM sent WHERE customerid IS NULL OR n_rows > 1
UNION ALL
SELECT 'several_current', first_row_no, customerid, count(*)
FROM sent b JOIN customer_scd2 v ON {_CURRENT_MATCH} GROUP BY ALL HAVING count(*) > 1"""

BATCH_CLASSIFY = """
WITH ranked AS (
    SELECT *, row_no < max(row_no) OVER (PARTITION BY customerid) AS is_superseded
    FROM customer_batch),
compared AS (
    SELECT b.row_no, b.customerid, b.is_superseded, count(v.customer_id) AS n_stored,
        bool_or(v.name IS DISTINCT FROM b.name) FILTER (v.is_current) AS name_changed,
        bool_or(v.address IS DISTINCT FROM b.address) FILTER (v.is_current) AS address_changed
    FROM ranked b LEFT JOIN customer_scd2 v ON v.customer_id = b.customerid AND NOT b.is_superseded
    GROUP BY ALL)
SELECT row_no, customerid,
    CASE WHEN customerid IS NULL THEN 'null_key' WHEN is_superseded THEN 'superseded'
        WHEN n_stored = 0 THEN 'new' WHEN name_changed IS NULL THEN 'returning'
        WHEN name_changed OR address_changed THEN 'changed' ELSE 'unchanged' END AS status,
    name_changed, address_changed
FROM compared"""

REWRITE_LOSS_REPORT = """
SELECT 'customer_scd2' AS table_name, customer_id, v.name, v.address, 'not_in_batch' AS reason
FROM customer_scd2 v ANTI JOIN customer_batch ON customer_id = customerid WHERE is_current
UNION ALL
SELECT 'customer_scd2', customer_id, name, address, 'null_flag'
FROM customer_scd2 WHERE is_current IS NULL
UNION ALL
SELECT 'customer_scd3', customer_id, t.name, current_address, 'not_in_batch'
FROM customer_scd3 t ANTI JOIN customer_batch ON customer_id = customerid"""

SCD2_CHANGE_SET = f"""
SELECT 'close' AS action, v.* REPLACE ({LOAD_DATE} AS end_date, false AS is_current)
FROM customer_scd2 v JOIN {LAST_RECORDS} b ON {_CURRENT_MATCH}
UNION ALL
SELECT CASE WHEN EXISTS (FROM customer_scd2 v WHERE {_CURRENT_MATCH})
        THEN 'new_version' ELSE 'insert' END,
    customerid, name, address, {LOAD_DATE}, NULL, true
FROM {LAST_RECORDS} b"""

SCD2_CLOSED = f"""
SELECT v.* REPLACE ({LOAD_DATE} AS end_date, false AS is_current)
FROM customer_scd2 v JOIN customer_batch b ON {_CURRENT_MATCH}"""

_OPEN_ROW = f"""b.customerid AS customer_id, b.name, b.address, {LOAD_DATE} AS start_date,
    NULL::DATE AS end_date, true AS is_current"""

SCD2_NEW_VERSIONS = f"""
SELECT {_OPEN_ROW} FROM customer_batch b JOIN customer_scd2 v ON {_CURRENT_MATCH}"""

SCD2_INSERTS = f"""
SELECT {_OPEN_ROW} FROM customer_batch b ANTI JOIN customer_scd2 v ON {_CURRENT_MATCH}"""

SCD2_PRIOR_HISTORY = "SELECT * FROM customer_scd2 WHERE NOT is_current"

SCD2_UNTOUCHED = """
SELECT v.* FROM customer_scd2 v ANTI JOIN customer_batch ON customer_id = customerid
WHERE is_current"""

SCD3_CHANGE_SET = f"""
SELECT CASE WHEN t.customer_id IS NULL THEN 'insert' ELSE 'shift' END AS action,
    b.customerid AS customer_id,
    CASE WHEN t.customer_id IS NULL THEN b.name ELSE t.name END AS name,
    b.address AS current_address, t.current_address AS previous_address,
    t.previous_address AS discarded_address
FROM {LAST_RECORDS} b LEFT JOIN customer_scd3 t ON t.customer_id = b.customerid"""

SCD3_SHIFTED = """
SELECT customer_id, t.name, b.address AS current_address, t.current_address AS previous_address
FROM customer_scd3 t JOIN customer_batch b ON customer_id = customerid"""

SCD3_INSERTS = """
SELECT customerid AS customer_id, b.name, address AS current_address,
    NULL::VARCHAR AS previous_address
FROM customer_batch b ANTI JOIN customer_scd3 t ON t.customer_id = b.customerid"""

SCD4_CHANGE_SET = f"""
SELECT CASE WHEN t.customer_id IS NULL THEN 'insert' ELSE 'replace' END AS action,
    b.customerid AS customer_id, t.name AS old_name, t.address AS old_address,
    b.name AS new_name, b.address AS new_address, {LOAD_DATE} AS modify_on
FROM {LAST_RECORDS} b LEFT JOIN customer_scd4_current t ON t.customer_id = b.customerid"""

SCD4_ARCHIVED = f"""
SELECT t.*, {LOAD_DATE} AS modify_on
FROM customer_scd4_current t JOIN customer_batch ON customer_id = customerid"""

SCD4_UNTOUCHED = """
SELECT t.* FROM customer_scd4_current t ANTI JOIN customer_batch ON customer_id = customerid"""

SCD4_REPLACEMENTS = (
    "SELECT customerid AS customer_id, name, address FROM customer_batch"
)

SCD4_CURRENT = f"{SCD4_UNTOUCHED} UNION ALL {SCD4_REPLACEMENTS}"

SCD4_HISTORY = f"SELECT * FROM customer_scd4_history UNION ALL {SCD4_ARCHIVED}"
