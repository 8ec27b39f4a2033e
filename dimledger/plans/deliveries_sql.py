"""DuckDB reference queries for :mod:`dimledger.plans.deliveries`."""

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'

_LINES_CTE = f"""
WITH lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?:(?:{_FIELD_PATTERN}),)+') THEN [
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)] END AS fields
    FROM customer_csv_lines WHERE line_text <> ''),
headers AS (
    SELECT file_name, fields AS names FROM lines WHERE line_no = 1 AND fields IS NOT NULL)"""

_VALIDATED_LINES = f"""({_LINES_CTE},
picked AS (
    SELECT *,
        nullif(fields[list_position(names, 'CustomerID')], '') AS key_text,
        nullif(fields[list_position(names, 'Name')], '') AS name,
        nullif(fields[list_position(names, 'Address')], '') AS address,
        list_sort([n FOR n IN names IF n IN ('CustomerID', 'Name', 'Address')]) AS required
    FROM lines LEFT JOIN headers USING (file_name) WHERE line_no > 1)
SELECT *, CASE
    WHEN required IS DISTINCT FROM ['Address', 'CustomerID', 'Name'] THEN 'bad_header'
    WHEN fields IS NULL THEN 'bad_quoting'
    WHEN len(fields) <> len(names) THEN 'field_count'
    WHEN NOT regexp_full_match(key_text, '[0-9]{{1,18}}') THEN 'bad_key' END AS reason
FROM picked)"""

# Valid records with their source file name and line number.
CSV_RECORDS = f"""(
    SELECT file_name, line_no, try_cast(key_text AS BIGINT) AS customerid, name, address
    FROM {_VALIDATED_LINES} WHERE reason IS NULL)"""

BATCH_FROM_CSV = f"SELECT * EXCLUDE (line_no) FROM {CSV_RECORDS}"

CSV_QUARANTINE = f"""
SELECT file_name, line_no, line_text, reason FROM {_VALIDATED_LINES} WHERE reason IS NOT NULL"""

CSV_SCHEMA_REPORT = f"""{_LINES_CTE},
named AS (
    SELECT file_name, len(names) AS width, unnest(names) AS column_name,
        generate_subscripts(names, 1)::INTEGER AS column_no
    FROM headers),
cells AS (
    SELECT c.*, l.fields[c.column_no] AS cell
    FROM named c LEFT JOIN lines l
        ON l.file_name = c.file_name AND l.line_no > 1 AND len(l.fields) = c.width)
SELECT file_name, column_no, column_name, CASE
        WHEN count(*) FILTER (cell <> '') = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(cell, '(-?[0-9]{{1,18}})?')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '(-?[0-9]+([.][0-9]+)?)?')) THEN 'double'
        WHEN bool_and(lower(cell) IN ('', 'true', 'false')) THEN 'boolean'
        ELSE 'string' END AS inferred_type,
    count(*) FILTER (cell <> '') AS n_values, count(*) FILTER (cell = '') AS n_empty
FROM cells GROUP BY file_name, column_no, column_name"""
