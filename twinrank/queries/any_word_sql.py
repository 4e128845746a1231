"""DuckDB reference SQL for the any-word queries."""

from twinrank.operators.match_tables import TABLE_INSTRUCTIONS
from twinrank.queries.shared_sql import (
    MATCH_TABLES_CTES,
    STANDING_QUESTION_CTES,
    WORD_MATCH_CTE,
    quote_literal,
    words,
)

NORMALIZED_QUESTIONS = """
SELECT DISTINCT ask_id, translate(replace(lower(question), '?', ''), '()', '  ') AS normalized
FROM question_log"""

DESCRIPTION_WORDS = f"SELECT id, {words('trim_description')} AS words FROM cars"

KEYWORD_ANY_FILTER = (
    f"WITH {STANDING_QUESTION_CTES}, {WORD_MATCH_CTE} FROM word_matches"
)

MATCH_COUNT = f"""
WITH {STANDING_QUESTION_CTES}, {WORD_MATCH_CTE}
SELECT query_id, count(id) AS n_matches
FROM questions LEFT JOIN word_matches USING (query_id) GROUP BY ALL"""

MARKDOWN_TABLE_CONTEXT = f"""
WITH {MATCH_TABLES_CTES}
SELECT query_id, match_no + 2 AS line_index, line_text FROM table_lines
UNION ALL SELECT query_id, 0, header_line FROM questions, table_head
UNION ALL SELECT query_id, 1, rule_line FROM questions, table_head"""

PROMPT_TABLE = rf"""
WITH {MATCH_TABLES_CTES}
SELECT query_id, coalesce(match_no // 100, 0) + 1 AS segment_no, 'user' AS role,
    concat(if(min(match_no) > 0, E'\n', concat(question, E'\nSources: ', head)),
        string_agg(line_text, E'\n' ORDER BY match_no)) AS text
FROM questions LEFT JOIN table_lines USING (query_id), table_head
GROUP BY query_id, segment_no, question, head
UNION ALL SELECT query_id, 0, 'system', {quote_literal(TABLE_INSTRUCTIONS)} FROM questions"""

PROMPT_TABLE_PAGED = rf"""
WITH {MATCH_TABLES_CTES}
SELECT query_id, coalesce(match_no // 100, 0) + 1 AS page_no, count(match_no)::INT AS n_rows,
    {quote_literal(TABLE_INSTRUCTIONS)} AS system_message,
    concat(question, E'\nSources: ', head, string_agg(line_text, E'\n' ORDER BY match_no))
        AS user_message
FROM questions LEFT JOIN table_lines USING (query_id), table_head
GROUP BY query_id, page_no, question, head"""
