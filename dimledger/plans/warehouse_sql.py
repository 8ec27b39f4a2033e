"""Fragments shared by the DuckDB statements of the plans."""

LOAD_DATE = "DATE '2024-06-01'"

# Sorts the winning version first.
LATEST_VERSION_FIRST = (
    "v.start_date DESC NULLS FIRST, v.end_date DESC NULLS FIRST, "
    "v.name DESC NULLS FIRST, v.address DESC NULLS FIRST"
)

# Each key's last batch row, and all rows without a key.
LAST_RECORDS = """(
    SELECT * FROM customer_batch
    QUALIFY customerid IS NULL OR row_no = max(row_no) OVER (PARTITION BY customerid))"""

# One copy of each change that has a key and a time of effect.
CHANGES = """(
    SELECT DISTINCT * FROM customer_feed WHERE customerid IS NOT NULL AND changed_at IS NOT NULL)"""

# Each customer's last change of each day of effect.
DAILY_STATES = f"""(
    SELECT *, changed_at::DATE AS day FROM {CHANGES}
    QUALIFY row_number() OVER (
        PARTITION BY customerid, changed_at::DATE ORDER BY changed_at DESC, change_id DESC) = 1)"""

EXTRACT_RECORDS = """(
    SELECT * FROM customer_extracts WHERE customerid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customerid, extract_date
        ORDER BY name DESC NULLS FIRST, address DESC NULLS FIRST) = 1)"""


def is_valid_on(day: str, version: str = "v") -> str:
    end = f"{version}.end_date"
    return f"({version}.start_date <= {day} AND ({end} IS NULL OR {end} > {day}))"


def extract_city(address: str) -> str:
    return f"coalesce(lower(trim(string_split({address}, ',')[-1], ' ')), '')"


def normalize_text(text: str) -> str:
    return rf"trim(regexp_replace(lower({text}), '[ \t\r\n]+', ' ', 'g'), ' ')"


def same(left: str, right: str, columns: tuple[str, ...] = ("name", "address")) -> str:
    terms = (f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in columns)
    return f"({' AND '.join(terms)})"


def latest_changes_per_batch(day: str) -> str:
    """Each customer's last change of each batch, as steps dated by the expression ``day``."""
    return f"""(
    SELECT customerid, name, address, {day} AS day, {day} AS step
    FROM customer_feed WHERE customerid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customerid, {day} ORDER BY received_at DESC, change_id DESC) = 1)"""


# Every shipment with the columns of the version that was valid on its day.
SHIPMENTS_WITH_VERSIONS = f"""(
    SELECT s.*, v.name, v.address, v.start_date
    FROM shipments s
    LEFT JOIN customer_scd2 v ON v.customer_id = s.customer_id AND {is_valid_on("s.shipped_at::DATE")}
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY {LATEST_VERSION_FIRST}) = 1)"""


def apply_type2_steps(steps: str) -> str:
    """The type 2 table after steps that each make a version."""
    return f"""
WITH steps AS {steps},
firsts AS (SELECT customerid, min(day) AS day FROM steps GROUP BY ALL)
SELECT v.* REPLACE (
    coalesce(f.day, v.end_date) AS end_date,
    CASE WHEN f.day IS NULL THEN v.is_current ELSE false END AS is_current)
FROM customer_scd2 v LEFT JOIN firsts f ON v.is_current AND f.customerid = v.customer_id
UNION ALL
SELECT customerid, name, address, day, lead(day) OVER w, lead(day) OVER w IS NULL
FROM steps WINDOW w AS (PARTITION BY customerid ORDER BY step)"""


def _row_states_cte(stored: str, steps: str, skipped_if_equal: str | None) -> str:
    """For each row that a table has or gains, the values it holds one after another."""
    kept = "true"
    if skipped_if_equal:
        values = f"row({skipped_if_equal})"
        kept = (
            f"row_number() OVER w = 1 OR {values} IS DISTINCT FROM lag({values}) OVER w"
        )
    return f"""
WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY customerid ORDER BY step) AS nth FROM {steps}),
stored AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM {stored}),
offered AS (
    SELECT customer_id, row_id, 0 AS nth, name, address, NULL::DATE AS day FROM stored
    UNION ALL
    SELECT s.customerid, t.row_id, s.nth, s.name, s.address, s.day
    FROM steps s LEFT JOIN stored t ON t.customer_id = s.customerid),
judged AS (
    SELECT *, {kept} AS is_kept FROM offered
    WINDOW w AS (PARTITION BY customer_id, row_id ORDER BY nth)),
states AS (
    SELECT *, lead(day) OVER w AS replaced_on, first_value(name) OVER w AS first_name,
        lag(address) OVER w AS address_before
    FROM judged WHERE is_kept WINDOW w AS (PARTITION BY customer_id, row_id ORDER BY nth))"""


def apply_type3_steps(steps: str, changes_only: bool = False) -> str:
    stored = "(SELECT *, current_address AS address FROM customer_scd3)"
    return f"""{_row_states_cte(stored, steps, "address" if changes_only else None)}
SELECT s.customer_id, s.first_name AS name, s.address AS current_address,
    CASE WHEN s.nth = 0 THEN t.previous_address ELSE s.address_before END AS previous_address
FROM states s LEFT JOIN stored t USING (row_id) WHERE s.replaced_on IS NULL"""


def apply_type4_steps(steps: str, changes_only: bool = False) -> str:
    return f"""{_row_states_cte("customer_scd4_current", steps, "name, address" if changes_only else None)}
SELECT CASE WHEN replaced_on IS NULL THEN 'current' ELSE 'history' END AS table_name,
    customer_id, name, address, replaced_on AS modify_on
FROM states
UNION ALL SELECT 'history', * FROM customer_scd4_history"""
