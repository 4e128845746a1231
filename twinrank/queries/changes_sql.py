"""DuckDB reference SQL for the change queries, always fully recomputed from the updated cars."""

from twinrank.queries.shared_sql import (
    IVF_CELL_CTES,
    CHANGED_CAR_CTES,
    HYBRID_SEARCH_CTES,
    LEXEME_CTES,
    STANDING_QUESTION_CTES,
    VECTOR_CTES,
    hashed_embedding_sql,
)

UPDATED_CORPUS_CTES = (
    f"{CHANGED_CAR_CTES}, corpus AS (FROM changed_cars), asked AS (FROM questions)"
)

CORPUS_UPSERT = f"WITH {CHANGED_CAR_CTES} SELECT * EXCLUDE change_id FROM changed_cars"

EMBED_REFRESH = f"""
WITH {CHANGED_CAR_CTES}
SELECT new.id,
    old.id IS NULL OR new.trim_description IS DISTINCT FROM old.trim_description AS refreshed,
    {hashed_embedding_sql("new.trim_description")} AS embedding
FROM changed_cars new LEFT JOIN cars old ON old.id = new.id"""

POSTINGS_REFRESH = f"""
SELECT id, lexeme, old.positions AS old_positions, new.positions AS new_positions
FROM (WITH {STANDING_QUESTION_CTES}, {LEXEME_CTES} FROM postings) old
    FULL JOIN (WITH {UPDATED_CORPUS_CTES}, {LEXEME_CTES} FROM postings) new USING (id, lexeme)
WHERE old.positions IS DISTINCT FROM new.positions"""

VECTOR_INDEX_REFRESH = (
    f"WITH {UPDATED_CORPUS_CTES}, {VECTOR_CTES}, {IVF_CELL_CTES} FROM car_cells"
)

SEARCH_RESULT_DRIFT = f"""
WITH old AS (WITH {STANDING_QUESTION_CTES}, {HYBRID_SEARCH_CTES} FROM hits), new AS (WITH {UPDATED_CORPUS_CTES}, {HYBRID_SEARCH_CTES} FROM hits)
SELECT query_id, id, old.score AS score_before, new.score AS score_after,
    CASE WHEN old.score IS NULL THEN 'entered' WHEN new.score IS NULL THEN 'left'
        ELSE 'stayed' END AS status
FROM old FULL JOIN new USING (query_id, id)"""
