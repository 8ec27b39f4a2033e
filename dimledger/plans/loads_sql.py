"""DuckDB SQL equivalents of the plans in :mod:`dimledger.plans.loads`."""

from dimledger.plans import previews_sql as parts
from dimledger.plans.deliveries_sql import CSV_RECORDS
from dimledger.plans.warehouse_sql import (
    CHANGES,
    LAST_RECORDS,
    LOAD_DATE,
    normalize_text,
    latest_changes_per_batch,
    same,
    apply_type2_steps,
    apply_type3_steps,
    apply_type4_steps,
)

SCD_DAILY_LOAD = """
WITH accepted AS (SELECT DISTINCT customerid FROM customer_batch WHERE customerid IS NOT NULL),
counts(table_name, rows_before, rows_updated, rows_inserted) AS (
    SELECT 'customer_scd2', count(*), count(customerid) FILTER (is_current),
        (SELECT count(*) FROM accepted)
    FROM customer_scd2 LEFT JOIN accepted ON customerid = customer_id
    UNION ALL
    SELECT 'customer_scd3', count(*), count(customerid),
        (SELECT count(*) FROM accepted) - count(DISTINCT customerid)
    FROM customer_scd3 LEFT JOIN accepted ON customerid = customer_id
    UNION ALL
    SELECT 'customer_scd4_current', count(*), count(customerid),
        (SELECT count(*) FROM accepted) - count(DISTINCT customerid)
    FROM customer_scd4_current LEFT JOIN accepted ON customerid = customer_id
    UNION ALL
    SELECT 'customer_scd4_history', (SELECT count(*) FROM customer_scd4_history), 0, count(*)
    FROM customer_scd4_current JOIN accepted ON customerid = customer_id
    UNION ALL
    SELECT 'quarantine', 0, 0, count(*) - count(DISTINCT customerid) FROM customer_batch)
SELECT *, rows_before + rows_inserted AS rows_after FROM counts"""

SCD1_UPSERT = f"""
SELECT *, 'kept' AS action FROM ({parts.SCD4_UNTOUCHED})
UNION ALL
SELECT customerid, b.name, b.address,
    CASE WHEN t.customer_id IS NULL THEN 'inserted' ELSE 'updated' END
FROM {LAST_RECORDS} b LEFT JOIN customer_scd4_current t ON t.customer_id = b.customerid"""

SCD1_PARTIAL_UPDATES = f"""
WITH latest AS (
    SELECT customerid,
        last(name ORDER BY changed_at, change_id) FILTER (name IS NOT NULL) AS name,
        last(address ORDER BY changed_at, change_id) FILTER (address IS NOT NULL) AS address
    FROM {CHANGES} GROUP BY customerid)
SELECT coalesce(t.customer_id, l.customerid) AS customer_id, coalesce(l.name, t.name) AS name,
    coalesce(l.address, t.address) AS address
FROM customer_scd4_current t FULL JOIN latest l ON l.customerid = t.customer_id"""


def _close_matched_versions(source: str, table: str, join_condition: str) -> str:
    close_condition = (
        f"v.is_current AND EXISTS (FROM {source} b WHERE {join_condition})"
    )
    return f"""
SELECT v.* REPLACE (
    CASE WHEN {close_condition} THEN {LOAD_DATE} ELSE v.end_date END AS end_date,
    CASE WHEN {close_condition} THEN false ELSE v.is_current END AS is_current)
FROM {table} v"""


def _type2_merge(
    unchanged: str,
    table: str = "customer_scd2",
    source: str = LAST_RECORDS,
    join_condition: str = "v.customer_id = b.customerid",
    insert_columns: str = "name, address",
) -> str:
    return f"""
WITH effective AS (
    SELECT * FROM {source} b WHERE (
        SELECT bool_and({unchanged}) FROM {table} v WHERE v.is_current AND {join_condition}) IS NOT TRUE)
{_close_matched_versions("effective", table, join_condition)}
UNION ALL SELECT customerid, {insert_columns}, {LOAD_DATE}, NULL, true FROM effective"""


def _type2_row_by_row(source: str) -> str:
    return f"""
WITH records AS (FROM {source})
{_close_matched_versions("records", "customer_scd2", "v.customer_id = b.customerid")}
UNION ALL
SELECT customerid, b.name, b.address, {LOAD_DATE}, NULL, true
FROM records b LEFT JOIN customer_scd2 v ON v.is_current AND v.customer_id = b.customerid"""


def _account_merge(table: str, attributes: tuple[str, ...]) -> str:
    source = """(
    SELECT * FROM account_batch
    QUALIFY customerid IS NULL OR account_code IS NULL
        OR row_no = max(row_no) OVER (PARTITION BY customerid, account_code))"""
    join_condition = "v.customer_id = b.customerid AND v.account_code = b.account_code"
    insert_columns = ", ".join(["account_code", *attributes])
    return _type2_merge(
        same("v", "b", attributes), table, source, join_condition, insert_columns
    )


def _normalized_equals(column: str) -> str:
    target_expr, source_expr = (
        normalize_text(f"nfc_normalize(coalesce({alias}.{column}, ''))")
        for alias in "vb"
    )
    return f"{target_expr} = {source_expr}"


SCD2_APPLY = _type2_row_by_row("customer_batch")

SCD2_APPLY_CSV = _type2_row_by_row(CSV_RECORDS)

SCD2_APPLY_DROP = " UNION ALL ".join(
    [
        parts.SCD2_PRIOR_HISTORY,
        parts.SCD2_CLOSED,
        parts.SCD2_NEW_VERSIONS,
        parts.SCD2_INSERTS,
    ]
)

SCD2_APPLY_LAST = _type2_merge(unchanged="false")

SCD2_APPLY_CHANGED = _type2_merge(same("v", "b"))

SCD2_APPLY_IGNORE_COSMETIC = _type2_merge(
    f"{_normalized_equals('name')} AND {_normalized_equals('address')}"
)

_SCD2_WITH_LATEST_NAMES = f"""(
    SELECT t.* REPLACE (CASE WHEN n.customerid IS NULL THEN t.name ELSE n.name END AS name)
    FROM customer_scd2 t LEFT JOIN {LAST_RECORDS} n ON n.customerid = t.customer_id)"""

SCD2_APPLY_NAME_OVERWRITE = _type2_merge(
    same("v", "b", ("address",)), _SCD2_WITH_LATEST_NAMES
)

_ACCOUNT_ATTRIBUTES = ("tier", "credit_limit", "paperless", "renewal_on")

SCD2_APPLY_COMPOSITE_KEY = _account_merge("account_scd2", _ACCOUNT_ATTRIBUTES)

_ACCOUNTS_WITH_BILLING_CYCLE = """(
    SELECT * EXCLUDE (start_date, end_date, is_current), NULL::VARCHAR AS billing_cycle,
        start_date, end_date, is_current
    FROM account_scd2)"""

SCD2_APPLY_NEW_COLUMN = _account_merge(
    _ACCOUNTS_WITH_BILLING_CYCLE, (*_ACCOUNT_ATTRIBUTES, "billing_cycle")
)

_DAILY_STEPS = latest_changes_per_batch("received_at::DATE")

SCD2_CATCH_UP = apply_type2_steps(f"""(
    SELECT * FROM (
        SELECT *, lag(row(name, address)) OVER (PARTITION BY customerid ORDER BY day) AS before
        FROM {_DAILY_STEPS}) b
    WHERE CASE WHEN before IS NOT NULL THEN before IS DISTINCT FROM row(name, address) ELSE (
        SELECT bool_and({same("v", "b")}) FROM customer_scd2 v
        WHERE v.is_current AND v.customer_id = b.customerid) IS NOT TRUE END)""")


def _steps_per_stored_row(table: str, source: str = "customer_batch") -> str:
    return f"""(
    SELECT b.customerid, b.name, b.address, {LOAD_DATE} AS day, b.row_no AS step
    FROM {source} b JOIN {table} t ON t.customer_id = b.customerid)"""


def _latest_step_per_stored_key(table: str) -> str:
    return _steps_per_stored_row(
        f"(SELECT DISTINCT customer_id FROM {table})", LAST_RECORDS
    )


_TYPE3_LAST_INSERTS = f"""
SELECT customerid, b.name, address, NULL
FROM {LAST_RECORDS} b ANTI JOIN customer_scd3 ON customer_id = customerid"""

SCD3_APPLY = f"{apply_type3_steps(_latest_step_per_stored_key('customer_scd3'))} UNION ALL {_TYPE3_LAST_INSERTS}"

SCD3_APPLY_DROP = f"{parts.SCD3_SHIFTED} UNION ALL {parts.SCD3_INSERTS}"

SCD3_APPLY_IN_ORDER = f"""
{apply_type3_steps(_steps_per_stored_row("customer_scd3"))} UNION ALL {parts.SCD3_INSERTS}"""

SCD3_APPLY_CHANGED = f"""
{apply_type3_steps(_latest_step_per_stored_key("customer_scd3"), changes_only=True)}
UNION ALL {_TYPE3_LAST_INSERTS}"""

SCD3_CATCH_UP = apply_type3_steps(_DAILY_STEPS, changes_only=True)


def _type4_inserts(source: str) -> str:
    return f"""
SELECT 'current', customerid, b.name, b.address, NULL
FROM {source} b ANTI JOIN customer_scd4_current ON customer_id = customerid"""


def type4_merge(changes_only: bool) -> str:
    """Build a query for both type 4 tables after merging the latest record per key."""
    updated_sql = apply_type4_steps(
        _latest_step_per_stored_key("customer_scd4_current"), changes_only
    )
    return f"{updated_sql} UNION ALL {_type4_inserts(LAST_RECORDS)}"


SCD4_APPLY = f"""
SELECT 'history' AS table_name, * FROM ({parts.SCD4_HISTORY})
UNION ALL SELECT 'current', *, NULL FROM ({parts.SCD4_CURRENT})"""

SCD4_APPLY_IN_ORDER = f"""
{apply_type4_steps(_steps_per_stored_row("customer_scd4_current"))}
UNION ALL {_type4_inserts("customer_batch")}"""

SCD4_APPLY_CHANGED = type4_merge(changes_only=True)

SCD4_CATCH_UP = apply_type4_steps(_DAILY_STEPS, changes_only=True)
