"""DuckDB reference SQL for the full-text queries."""

from twinrank.queries.shared_sql import (
    LEXEME_CTES,
    LOGGED_QUESTION_CTES,
    STANDING_QUESTION_CTES,
    build_keyword_ctes,
)

SEARCH_TEXTS = "SELECT id, make || ' ' || trim_description AS search_text FROM cars"

TEXT_POSTINGS = f"WITH {STANDING_QUESTION_CTES}, {LEXEME_CTES} FROM postings"

QUESTION_TERMS = f"""
WITH {LOGGED_QUESTION_CTES}, {LEXEME_CTES}
SELECT query_id AS ask_id, lexeme, (count(*) OVER (PARTITION BY query_id))::INT AS n_terms
FROM terms"""

FULLTEXT_MATCH = f"WITH {STANDING_QUESTION_CTES}, {LEXEME_CTES}, {build_keyword_ctes()} FROM text_matches"

STORED_COVER_DENSITY = FULLTEXT_MATCH

KEYWORD_TOPK = (
    f"WITH {STANDING_QUESTION_CTES}, {LEXEME_CTES}, {build_keyword_ctes()} FROM keyword"
)

KEYWORD_RANKS = f"SELECT query_id, id, keyword_rank FROM ({KEYWORD_TOPK})"

KEYWORD_TOPK_LOG = f"""
WITH {LOGGED_QUESTION_CTES}, {LEXEME_CTES}, {build_keyword_ctes()}
SELECT query_id AS ask_id, id, text_score, keyword_rank FROM keyword"""

KEYWORD_SEARCH_RELAXED = f"""
WITH {STANDING_QUESTION_CTES}, {LEXEME_CTES},
known AS (
    SELECT query_id, lexeme, count(*) OVER (PARTITION BY query_id) AS n_known,
        row_number() OVER (PARTITION BY query_id ORDER BY count(*) DESC, lexeme) AS turn
    FROM terms JOIN postings USING (lexeme) GROUP BY query_id, lexeme),
successes AS (
    SELECT attempt.query_id, attempt.turn
    FROM known attempt
        JOIN known rest ON rest.query_id = attempt.query_id AND rest.turn >= attempt.turn
        JOIN postings ON postings.lexeme = rest.lexeme
    GROUP BY attempt.query_id, attempt.turn, attempt.n_known, id
    HAVING count(*) = attempt.n_known - attempt.turn + 1),
kept AS (
    SELECT query_id, lexeme FROM known
    WHERE turn >= (SELECT min(turn) FROM successes WHERE successes.query_id = known.query_id)),
shed AS (
    SELECT query_id, list(lexeme ORDER BY lexeme) AS dropped
    FROM terms ANTI JOIN kept USING (query_id, lexeme) GROUP BY ALL),
{build_keyword_ctes("kept")}
SELECT keyword.*, coalesce(dropped, []) AS dropped FROM keyword LEFT JOIN shed USING (query_id)"""

ZERO_HIT_QUESTIONS = f"""
WITH {LOGGED_QUESTION_CTES}, {LEXEME_CTES}, {build_keyword_ctes()},
unmatched AS (
    SELECT string_agg(lexeme, ' ' ORDER BY lexeme) AS terms, coalesce(list(lexeme ORDER BY lexeme)
        FILTER (lexeme NOT IN (SELECT lexeme FROM postings)), []) AS unknown_terms
    FROM terms ANTI JOIN text_matches USING (query_id) GROUP BY query_id)
SELECT terms, count(*) AS n_asks, unknown_terms FROM unmatched GROUP BY ALL"""
