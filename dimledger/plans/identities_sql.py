"""DuckDB reference queries for :mod:`dimledger.plans.identities`, where expressible in SQL."""

from dimledger.plans.warehouse_sql import normalize_text

MERGE_SURVIVORS = """
WITH RECURSIVE pointers AS (
    SELECT customer_id, target_id FROM customer_requests
    WHERE kind = 'merge' AND customer_id <> target_id
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY requested_on DESC, request_id DESC) = 1),
walks(customer_id, path, ahead) AS (
    SELECT customer_id, [customer_id], target_id FROM pointers
    UNION ALL
    SELECT w.customer_id, list_append(w.path, w.ahead), p.target_id
    FROM walks w JOIN pointers p ON p.customer_id = w.ahead
    WHERE NOT list_contains(w.path, w.ahead)),
ends AS (
    SELECT *, list_contains(path, ahead) AS via_ring,
        CASE WHEN via_ring THEN list_min(path[list_position(path, ahead):]) ELSE ahead END
            AS survivor_id
    FROM walks QUALIFY len(path) = max(len(path)) OVER (PARTITION BY customer_id))
SELECT customer_id, survivor_id,
    (list_position(list_append(path, ahead), survivor_id) - 1)::BIGINT AS hops, via_ring
FROM ends"""

SHIPMENTS_BY_SURVIVOR = f"""
SELECT coalesce(m.survivor_id, customer_id) AS survivor_id, count(DISTINCT customer_id) AS n_keys,
    count(*) AS n_shipments, coalesce(sum(amount_cents), 0)::BIGINT AS total_cents
FROM shipments LEFT JOIN ({MERGE_SURVIVORS}) m USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY 1"""

DUPLICATE_CUSTOMER_GROUPS = f"""
WITH RECURSIVE records AS (
    SELECT DISTINCT customer_id, {normalize_text("name")} AS person, {normalize_text("address")} AS place
    FROM customer_scd2 WHERE person NOT IN ('', 'unknown') AND place NOT IN ('', 'unknown')),
links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other_id
    FROM records a JOIN records b USING (person, place) WHERE a.customer_id <> b.customer_id),
reached(customer_id, other_id) AS (
    FROM links
    UNION
    SELECT r.customer_id, l.other_id FROM reached r JOIN links l ON l.customer_id = r.other_id)
SELECT customer_id, min(other_id) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL"""
