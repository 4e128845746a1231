"""DuckDB reference SQL for the CSV scan, validation and ingestion queries."""

from twinrank.queries.shared_sql import (
    CAR_COLUMNS,
    DECIMAL_PATTERN,
    EXPORT_CTES,
    TYPED_CAR_COLUMNS,
    INTEGER_PATTERN,
    parsed,
)

_UPLOAD_CTES = parsed("upload_lines")
_TARGET_COLUMNS = f"string_split('{CAR_COLUMNS}', ', ')"

CSV_SCAN_RAW = f"""
WITH {parsed("csv_lines")} SELECT file_id, line_no, cells FROM records WHERE cells IS NOT NULL"""

NORMALIZE_COLUMN_NAMES = f"""
WITH {_UPLOAD_CTES}
SELECT file_id, generate_subscripts(names, 1)::INT AS column_no,
    unnest(header) AS header_cell, unnest(names) AS name
FROM heads"""

CSV_SCAN_INFERRED = f"""
WITH {_UPLOAD_CTES},
header_cells AS (
    SELECT file_id, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS name,
        len(names) AS width
    FROM heads),
column_values AS (
    SELECT h.file_id, column_no, name, given[column_no] AS v
    FROM header_cells h LEFT JOIN records r ON r.file_id = h.file_id AND len(cells) <= width)
SELECT file_id, column_no, name,
    CASE WHEN count(v) = 0 THEN 'string'
        WHEN bool_and(v SIMILAR TO {INTEGER_PATTERN})
            AND count(try_cast(v AS BIGINT)) = count(v) THEN 'bigint'
        WHEN bool_and(v SIMILAR TO {DECIMAL_PATTERN}) THEN 'double'
        WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string' END AS data_type,
    count(v) AS n_values
FROM column_values GROUP BY file_id, column_no, name"""

ASSIGN_ROW_ID = f"WITH {EXPORT_CTES} SELECT id, file_id, line_no FROM export"

MAP_COLUMN_TYPES = f"WITH {EXPORT_CTES} SELECT * EXCLUDE id FROM export"

KEY_COLUMN_FIRST = "SELECT car_id, * EXCLUDE (car_id, embedding) FROM car_changes"

PRIMARY_KEY_CHECK = """
SELECT car_id, if(car_id IS NULL, 'null', 'repeated') AS problem, count(*) AS n_rows
FROM car_changes GROUP BY car_id HAVING car_id IS NULL OR count(*) > 1"""

UPLOAD_CHECK_REPORT = f"""
WITH {_UPLOAD_CTES},
files AS (
    SELECT file_id, coalesce(names, []) AS held,
        list_sort(list_filter({_TARGET_COLUMNS}, lambda n: NOT list_contains(held, n))) AS missing,
        list_sort(list_distinct(list_filter(held, lambda n: NOT list_contains({_TARGET_COLUMNS}, n))))
            AS extra,
        list_sort(list_distinct(list_filter(held,
            lambda n: len(list_filter(held, lambda m: m = n)) > 1))) AS repeated
    FROM (SELECT DISTINCT file_id FROM upload_lines) LEFT JOIN heads USING (file_id))
SELECT file_id, len(missing) + len(extra) + len(repeated) = 0 AS accepted, missing, extra, repeated,
    count(line_no) AS n_records,
    count(line_no) FILTER (cells IS NULL OR len(cells) > len(held)) AS n_bad
FROM files LEFT JOIN records USING (file_id) GROUP BY ALL"""

TABLE_APPEND_CHECKED = f"""
WITH {_UPLOAD_CTES},
reordered AS (
    SELECT file_id, line_no,
        list_transform({_TARGET_COLUMNS}, lambda n: records.given[list_position(names, n)]) AS given
    FROM records JOIN heads USING (file_id)
    WHERE list_sort(names) = list_sort({_TARGET_COLUMNS}) AND len(cells) <= 8)
SELECT file_id, line_no, {TYPED_CAR_COLUMNS} FROM reordered"""

INGEST_CSV_APPEND = f"""
WITH {EXPORT_CTES}
SELECT id, {CAR_COLUMNS} FROM cars
UNION ALL SELECT id + (SELECT coalesce(max(id), 0) FROM cars), {CAR_COLUMNS} FROM export"""
