"""DuckDB SQL equivalents of the final results of :mod:`dimledger.plans.streams`."""

from dimledger.plans.deliveries_sql import CSV_RECORDS
from dimledger.plans.warehouse_sql import (
    CHANGES,
    LOAD_DATE,
    SHIPMENTS_WITH_VERSIONS,
    extract_city,
    apply_type2_steps,
    apply_type3_steps,
    apply_type4_steps,
)

_EVENT_TIME_WINDOW = "(PARTITION BY customerid ORDER BY changed_at, change_id)"

STREAM_SCD2 = f"""
WITH starts AS (
    FROM {CHANGES}
    QUALIFY row(name, address) IS DISTINCT FROM lag(row(name, address)) OVER {_EVENT_TIME_WINDOW})
SELECT change_id, customerid AS customer_id, name, address, changed_at AS valid_from,
    lead(changed_at) OVER {_EVENT_TIME_WINDOW} AS valid_to, valid_to IS NULL AS is_current
FROM starts"""

STREAM_SCD3 = apply_type3_steps(
    f"(SELECT *, changed_at::DATE AS day, row(changed_at, change_id) AS step FROM {CHANGES})"
)

STREAM_SCD4 = apply_type4_steps("""(
    SELECT DISTINCT *, received_at::DATE AS day, row(received_at, change_id) AS step
    FROM customer_feed WHERE customerid IS NOT NULL)""")

STREAM_CSV_FOLDER = apply_type2_steps(f"""(
    SELECT *, {LOAD_DATE} AS day, file_name AS step FROM {CSV_RECORDS} WHERE customerid IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_name, customerid))""")

STREAM_FEED_LANDING = """
SELECT DISTINCT change_id, customerid, name, address, changed_at, received_at::DATE AS batch_date,
    CASE WHEN customerid IS NULL THEN 'null_key' WHEN changed_at IS NULL THEN 'null_time'
        WHEN changed_at::DATE < received_at::DATE THEN 'late' ELSE 'on_time' END AS status
FROM customer_feed"""

STREAM_FEED_MONITOR = """
SELECT date_trunc('hour', received_at) AS hour_start, coalesce(channel, '') AS channel,
    count(*) AS n_changes, count(*) - count(customerid) AS n_null_keys,
    count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS n_late,
    max(epoch_us(received_at) - epoch_us(changed_at)) AS max_delay_us
FROM (SELECT DISTINCT * FROM customer_feed) GROUP BY 1, 2"""

STREAM_EDIT_BURSTS = f"""
WITH gaps AS (
    SELECT *,
        changed_at <= lag(changed_at) OVER {_EVENT_TIME_WINDOW} + INTERVAL 30 MINUTE AS continues
    FROM {CHANGES}),
runs AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER {_EVENT_TIME_WINDOW} AS run FROM gaps)
SELECT customerid AS customer_id, min(changed_at) AS first_at, max(changed_at) AS last_at,
    count(*) AS n_changes, last(name ORDER BY changed_at, change_id) AS name,
    last(address ORDER BY changed_at, change_id) AS address
FROM runs GROUP BY customerid, run"""

STREAM_SHIPMENTS_AS_OF = f"""
SELECT shipped_at::DATE AS ship_date, {extract_city("address")} AS city, count(*) AS n_shipments,
    coalesce(sum(amount_cents), 0)::BIGINT AS total_cents
FROM {SHIPMENTS_WITH_VERSIONS} GROUP BY 1, 2"""

STREAM_SHIPMENTS_LATEST_CHANGE = """
SELECT shipment_id, customer_id, change_id, changed_at, address
FROM shipments JOIN customer_feed ON customerid = customer_id
    AND changed_at BETWEEN shipped_at - INTERVAL 24 HOUR AND shipped_at
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY changed_at DESC, change_id DESC) = 1"""
