"""DuckDB reference queries for the text plans that can be expressed in plain SQL."""

_WHITESPACE_TOKENS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_NORMALIZED_TOKENS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def _build_ngram_ctes(tokens_sql: str, ngram_size: int) -> str:
    """Build CTEs with one row per ``word`` and the n-gram starting at that word as ``ahead``."""
    return f"""
    texts AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {tokens_sql} AS words
                           FROM documents),
    places AS MATERIALIZED (
        SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place
                                   ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING) AS ahead
        FROM (SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM texts))"""


BENCHMARK_CONTAMINATION = f"""
WITH {_build_ngram_ctes(_NORMALIZED_TOKENS_SQL, 13)},
item_windows AS (
    SELECT item_id, words[start:start + 12] AS words
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 11, 2))) AS start
          FROM (SELECT CAST(item_id AS VARCHAR) AS item_id, {_NORMALIZED_TOKENS_SQL} AS words FROM benchmark)
          WHERE len(words) > 0)),
tried AS (
    SELECT row_no, place, size, ahead[1:size] AS words
    FROM places JOIN (SELECT DISTINCT len(words) AS size FROM item_windows) ON size <= len(ahead)),
hits AS (
    SELECT row_no, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT row_no, item_id, unnest(range(place, place + size)) AS hit
          FROM tried JOIN item_windows USING (words))
    GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
"""

REPEATED_PASSAGES = f"""
WITH {_build_ngram_ctes(_WHITESPACE_TOKENS_SQL, 50)},
judged AS (
    SELECT row_no, place, word,
           len(ahead) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY array_to_string(ahead, ' '))
               AS starts_repeat
    FROM places),
marked AS (
    SELECT *, coalesce(bool_or(starts_repeat) OVER (
                  PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING), false) AS is_removed
    FROM judged),
remainders AS (
    SELECT row_no, count(*) FILTER (is_removed) AS n_removed,
           string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed) AS kept
    FROM marked GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN remainders USING (row_no)
"""

EXACT_DUPLICATES = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept, text_sha256
FROM (SELECT doc_id,
             sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
      FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)
"""
