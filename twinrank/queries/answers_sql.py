"""DuckDB reference SQL for the prompt and answer queries, assuming the stub models."""

from twinrank.operators.prompts import CITATION_INSTRUCTIONS
from twinrank.queries.shared_sql import (
    CHANGED_CAR_CTES,
    CITATION_PROMPT_CTE,
    HYBRID_SEARCH_CTES,
    LOGGED_QUESTION_CTES,
    MATCH_TABLES_CTES,
    STANDING_QUESTION_CTES,
    quote_literal,
)

_ATTACHMENT_PROMPT_CTES = f"""
{LOGGED_QUESTION_CTES},
hits AS (SELECT ask_id AS query_id, car_id AS id, min(slot) AS place FROM ask_sources GROUP BY ALL),
{CITATION_PROMPT_CTE}"""

FETCH_BY_IDS = """
SELECT DISTINCT ask_id, id, make, trim_description FROM ask_sources JOIN cars ON id = car_id"""

MARKDOWN_SECTION_CONTEXT = r"""
SELECT ask_id, list(id ORDER BY slot, id) AS source_ids,
    string_agg(concat('## ', make, E'\n\n', trim_description, E'\n'), '' ORDER BY slot, id)
        AS context
FROM (SELECT ask_id, car_id, min(slot) AS slot FROM ask_sources GROUP BY ALL)
    JOIN cars ON id = car_id
GROUP BY ask_id"""

PROMPT_CITED = f"""
WITH {_ATTACHMENT_PROMPT_CTES}
SELECT query_id AS ask_id, len(source_ids) AS n_sources,
    {quote_literal(CITATION_INSTRUCTIONS)} AS system_message, user_message
FROM prompts"""

GENERATE_ANSWERS = f"WITH {_ATTACHMENT_PROMPT_CTES} SELECT query_id AS ask_id, answer, error FROM prompts"

ANSWER_REFRESH = f"""
WITH {CHANGED_CAR_CTES},
old AS (WITH {_ATTACHMENT_PROMPT_CTES} FROM prompts),
new AS (WITH cars AS (FROM changed_cars), {_ATTACHMENT_PROMPT_CTES} FROM prompts)
SELECT query_id AS ask_id, len(new.source_ids) AS n_sources,
    CASE WHEN new.user_message <> old.user_message THEN 'changed'
        WHEN old.error IS NOT NULL THEN 'retried' ELSE 'kept' END AS status,
    new.answer, new.error
FROM old JOIN new USING (query_id)"""

HYBRID_ANSWER = f"""
WITH {STANDING_QUESTION_CTES}, {HYBRID_SEARCH_CTES}, {CITATION_PROMPT_CTE}
SELECT query_id, source_ids, user_message, answer, error FROM prompts"""

KEYWORD_ANSWER_REDUCE = f"""
WITH {MATCH_TABLES_CTES}
SELECT query_id, n_matches, greatest(1, (n_matches + 99) // 100) AS n_pages,
    (1 + ceil(log2(n_pages) / 5))::INT AS n_levels,
    coalesce(first_line, 'I don''t know') AS answer, NULL::VARCHAR AS error
FROM table_prompts"""
