"""DuckDB reference SQL for the streaming queries' results after all input is processed."""

from twinrank.queries.answers_sql import HYBRID_ANSWER
from twinrank.queries.changes_sql import UPDATED_CORPUS_CTES, VECTOR_INDEX_REFRESH
from twinrank.queries.hybrid_sql import HYBRID_SEARCH
from twinrank.queries.shared_sql import (
    CHANGED_CAR_CTES,
    EXPORT_CTES,
    LEXEME_CTES,
    LOGGED_QUESTION_CTES,
    hashed_embedding_sql,
    build_keyword_ctes,
)

_UPSERTS = """
SELECT DISTINCT change_id, car_id, make, trim_description
FROM car_changes WHERE NOT deleted AND car_id IS NOT NULL"""

STREAM_INGEST_CSV = f"WITH {EXPORT_CTES} SELECT * EXCLUDE id FROM export"

STREAM_CORPUS_UPSERT = (
    f"WITH {CHANGED_CAR_CTES} SELECT * EXCLUDE embedding FROM changed_cars"
)

STREAM_TEXT_INDEX = f"WITH {UPDATED_CORPUS_CTES}, {LEXEME_CTES} FROM postings"

STREAM_VECTOR_INDEX = VECTOR_INDEX_REFRESH

STREAM_EMBED_CHANGES = f"""
SELECT change_id, car_id, {hashed_embedding_sql("trim_description")} AS embedding FROM ({_UPSERTS})"""

STREAM_MATCH_ALERTS = f"""
WITH corpus AS (SELECT change_id AS id, * FROM ({_UPSERTS})), asked AS (FROM questions),
    {LEXEME_CTES}, {build_keyword_ctes()}
SELECT change_id, query_id, car_id, text_score FROM text_matches JOIN corpus USING (id)"""

STREAM_HYBRID_ANSWER = f"SELECT * EXCLUDE user_message FROM ({HYBRID_ANSWER})"

STREAM_STANDING_SEARCH = HYBRID_SEARCH

STREAM_QUESTION_TRENDS = f"""
WITH {LOGGED_QUESTION_CTES}, {LEXEME_CTES}
SELECT make_timestamp(epoch_us(asked_at))::DATE AS ask_date, lexeme, count(*) AS n_asks
FROM terms JOIN asked USING (query_id) GROUP BY ALL"""
