"""DuckDB reference SQL for the embedding queries, assuming the hashing embedder."""

from twinrank.queries.shared_sql import (
    LOGGED_QUESTION_CTES,
    hashed_embedding_sql,
    is_valid_vector_sql,
)

EMBED_CORPUS = (
    f"SELECT id, {hashed_embedding_sql('trim_description')} AS embedding FROM cars"
)

EMBED_QUESTIONS = f"""
WITH {LOGGED_QUESTION_CTES} SELECT query_id AS ask_id, {hashed_embedding_sql("question")} AS embedding FROM asked"""

EMBEDDING_TRUNCATE = (
    "SELECT call_id, car_id, raw_vector[:256] AS embedding FROM embedding_calls"
)

EMBEDDING_BACKFILL = f"""
WITH good_calls AS (
    SELECT car_id, raw_vector[:256] AS cut FROM embedding_calls WHERE {is_valid_vector_sql("raw_vector[:256]")}
    QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY finished_at DESC, call_id DESC) = 1)
SELECT id,
    CASE WHEN {is_valid_vector_sql("cars.embedding")} THEN 'kept' WHEN cut IS NULL THEN 'missing'
        ELSE 'filled' END AS status,
    if(status = 'kept', cars.embedding, cut) AS embedding
FROM cars LEFT JOIN good_calls ON car_id = id"""
