"""What the SQL, catalog and database queries return, in DuckDB SQL."""

_CARS_WITHOUT_VECTORS = "SELECT * EXCLUDE embedding FROM cars"

SQL_SELECT = """
SELECT make, model_year, count(*) AS n_cars, count(DISTINCT model) AS n_models,
    count(*) FILTER (hybrid) AS n_hybrid
FROM cars GROUP BY ALL"""

SQL_PARAMETERIZED = """
SELECT id, make, model, model_year, trim_description
FROM cars WHERE make = 'D''Arvenne' AND model_year >= 2018"""

SQL_SELECT_CHUNKED = """
SELECT id, make, trim_description, number // 1000000 AS chunk, number % 1000000 AS row_in_chunk
FROM (SELECT *, row_number() OVER (ORDER BY make NULLS LAST, id) - 1 AS number FROM cars)"""

SQL_EXECUTE = """
SELECT id, make, model_year, hybrid FROM cars WHERE hybrid
UNION ALL SELECT id, make, model_year, hybrid FROM cars WHERE model_year >= 2024"""

TABLE_CREATE = _CARS_WITHOUT_VECTORS

TABLE_COLUMNS = """
UNPIVOT (SELECT count(COLUMNS(* EXCLUDE embedding)) FROM cars)
ON COLUMNS(*) INTO NAME name VALUE n_values"""

TABLE_DROP = "SELECT id, make, model FROM cars WHERE hybrid"

TABLE_EXISTS = "SELECT id, make, model FROM cars"

TABLE_APPEND = """
SELECT id, make, model, model_year, trim_description FROM cars
UNION ALL SELECT car_id, make, model, model_year, trim_description FROM car_changes
WHERE NOT deleted"""

TABLE_APPEND_CHUNKED = TABLE_APPEND

TABLE_INSERT_POSITIONAL = """
SELECT id, make, model FROM cars
UNION ALL SELECT car_id, model, make FROM car_changes WHERE NOT deleted"""

TABLE_REPLACE_INDEXED = """
SELECT row_number() OVER (ORDER BY asked_at, ask_id) - 1 AS index, ask_id, asked_at, question
FROM question_log"""

TABLE_REPLACE_CHUNKED = """
SELECT car_id AS id, make, base_msrp, changed_at FROM car_changes WHERE NOT deleted"""

TABLE_REPUBLISH = """
SELECT change_id, car_id AS object_id, changed_at, make, trim_description, base_msrp, hybrid
FROM car_changes WHERE NOT deleted"""

TABLE_UPDATE_DELETE = """
SELECT * EXCLUDE embedding REPLACE (if(base_msrp <= 0, NULL, base_msrp) AS base_msrp)
FROM cars WHERE model_year IS NULL OR model_year >= 2005"""

JDBC_ROUNDTRIP = _CARS_WITHOUT_VECTORS
