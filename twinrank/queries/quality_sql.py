"""DuckDB reference SQL for the evaluation and audit queries."""

from twinrank.queries.shared_sql import (
    IVF_CELL_CTES,
    EUCLIDEAN_DISTANCE,
    HYBRID_SEARCH_CTES,
    LEXEME_CTES,
    LOGGED_QUESTION_CTES,
    STANDING_QUESTION_CTES,
    VECTOR_CTES,
    WORD_MATCH_CTE,
    build_semantic_cte,
    strip_whitespace_sql,
    is_valid_vector_sql,
)

_RELEVANCE_CTES = """
graded AS (
    SELECT query_id, car_id AS id, grade FROM judgments
    WHERE grade IS NOT NULL
        AND query_id IN (SELECT query_id FROM questions) AND car_id IN (SELECT id FROM cars)
    QUALIFY row_number() OVER (
        PARTITION BY query_id, car_id ORDER BY judged_at DESC, grade DESC) = 1),
relevant AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY grade DESC) AS best_place
    FROM graded WHERE grade > 0),
ideal AS (
    SELECT query_id, count(*) AS n_relevant,
        sum(grade / log2(1 + best_place)) FILTER (best_place <= 20) AS ideal_gain
    FROM relevant GROUP BY ALL)"""

RETRIEVAL_QUALITY = f"""
WITH {STANDING_QUESTION_CTES}, {HYBRID_SEARCH_CTES}, {_RELEVANCE_CTES},
placed AS (
    SELECT 'hybrid' AS retriever, query_id, id, place FROM hits
    UNION ALL SELECT 'semantic', query_id, id,
        row_number() OVER (PARTITION BY query_id ORDER BY distance, id) FROM semantic
    UNION ALL SELECT 'keyword', query_id, id, row_number() OVER (
        PARTITION BY query_id ORDER BY round(text_score, 9) DESC, id) FROM keyword)
SELECT query_id, retriever, count(place)::INT AS n_hits, count(grade) / n_relevant AS recall,
    coalesce(1 / min(place) FILTER (grade > 0), 0) AS reciprocal_rank,
    coalesce(sum(grade / log2(1 + place)), 0) / ideal_gain AS ndcg
FROM ideal CROSS JOIN (VALUES ('semantic'), ('keyword'), ('hybrid')) retrievers(retriever)
    LEFT JOIN placed USING (query_id, retriever) LEFT JOIN relevant USING (query_id, id)
GROUP BY query_id, retriever, n_relevant, ideal_gain"""

FUSION_SETTINGS_SWEEP = f"""
WITH {STANDING_QUESTION_CTES}, {HYBRID_SEARCH_CTES}, {_RELEVANCE_CTES},
grid AS (FROM unnest([1, 10, 30, 60, 120]) a(rrf_k), unnest([25, 50, 75]) b(semantic_percent)),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY rrf_k, semantic_percent, query_id ORDER BY round(
        coalesce(semantic_percent / (rrf_k + semantic_rank), 0)
        + coalesce((100 - semantic_percent) / (rrf_k + keyword_rank), 0), 9) DESC, id) AS place
    FROM grid, candidates QUALIFY place <= 20),
totals AS (
    SELECT rrf_k, semantic_percent, sum(grade / log2(1 + place) / ideal_gain) AS total
    FROM placed JOIN relevant USING (query_id, id) JOIN ideal USING (query_id) GROUP BY ALL)
SELECT rrf_k, semantic_percent, n_questions,
    coalesce(total, 0) / nullif(n_questions, 0) AS mean_ndcg
FROM grid LEFT JOIN totals USING (rrf_k, semantic_percent),
    (SELECT count(*) AS n_questions FROM ideal)"""

RETRIEVER_OVERLAP = f"""
WITH {STANDING_QUESTION_CTES}, {HYBRID_SEARCH_CTES}, {WORD_MATCH_CTE}
SELECT query_id,
    (SELECT count(*) FROM semantic WHERE query_id = q.query_id)::INT AS n_semantic,
    (SELECT count(*) FROM keyword WHERE query_id = q.query_id)::INT AS n_keyword,
    (SELECT count(*) FROM semantic JOIN keyword USING (query_id, id)
        WHERE query_id = q.query_id)::INT AS n_both,
    (SELECT count(*) FROM hits WHERE query_id = q.query_id)::INT AS n_hybrid,
    (SELECT count(*) FROM word_matches WHERE query_id = q.query_id) AS n_any_word,
    (SELECT count(*) FROM hits JOIN word_matches USING (query_id, id)
        WHERE query_id = q.query_id)::INT AS n_hybrid_any_word
FROM questions q"""

INDEX_RECALL_REPORT = f"""
WITH {STANDING_QUESTION_CTES}, {VECTOR_CTES}, {IVF_CELL_CTES}, {build_semantic_cte(EUCLIDEAN_DISTANCE)},
reachable AS (SELECT query_id, id, probe_no FROM probes JOIN car_cells USING (cell_id))
SELECT query_id, n_probe,
    (SELECT count(*) FROM reachable WHERE query_id = q.query_id AND probe_no <= n_probe)
        AS n_scanned,
    (SELECT avg(coalesce(probe_no <= n_probe, false)::INT)
        FROM semantic LEFT JOIN reachable USING (query_id, id)
        WHERE query_id = q.query_id) AS recall
FROM asked_vectors q, unnest([1, 2, 4, 8, 16, 32, 64]) settings(n_probe)"""

EMBEDDING_TRUNCATE_RECALL = f"""
WITH {STANDING_QUESTION_CTES}, {VECTOR_CTES}, {build_semantic_cte()},
cuts AS (FROM unnest([32, 64, 128]) settings(dims)),
shortened AS (
    SELECT query_id, id, dims FROM asked_vectors q, car_vectors c, cuts
    WHERE list_dot_product(q.vector[:dims], q.vector[:dims]) > 0
        AND list_dot_product(c.vector[:dims], c.vector[:dims]) > 0
    QUALIFY row_number() OVER (PARTITION BY query_id, dims ORDER BY
        round(1 - list_cosine_similarity(q.vector[:dims], c.vector[:dims]), 9), id) <= 20)
SELECT query_id, dims, count(shortened.id)::INT AS n_shared,
    n_shared / nullif(count(semantic.id), 0) AS recall
FROM asked_vectors CROSS JOIN cuts
    LEFT JOIN semantic USING (query_id) LEFT JOIN shortened USING (query_id, id, dims)
GROUP BY query_id, dims"""

CORPUS_SEARCH_AUDIT = f"""
WITH {STANDING_QUESTION_CTES}, {LEXEME_CTES},
flagged AS (
    SELECT make, embedding, id NOT IN (SELECT id FROM occurrences) AS no_text,
        NOT {is_valid_vector_sql("embedding")} AS no_vector
    FROM cars)
SELECT make, count(*) AS n_cars, count(*) FILTER (no_text) AS n_no_text,
    count(*) FILTER (embedding IS NULL) AS n_null_vector,
    count(*) FILTER (no_vector AND embedding IS NOT NULL) AS n_bad_vector,
    count(*) FILTER (no_vector AND no_text) AS n_unreachable
FROM flagged GROUP BY make"""

LEXEME_STATS = f"""
WITH {LOGGED_QUESTION_CTES}, {LEXEME_CTES}
SELECT lexeme, count(DISTINCT owner) FILTER (in_corpus) AS n_cars,
    count(*) FILTER (in_corpus) AS n_occurrences,
    count(DISTINCT owner) FILTER (NOT in_corpus) AS n_asks
FROM lexemes GROUP BY lexeme"""

ANSWER_CITATION_CHECK = rf"""
WITH brackets AS (
    SELECT reply_id, ask_id, unnest(regexp_extract_all(reply, '\[([^\[\]]*)\]', 1)) AS inner_text
    FROM reply_log),
citations AS (
    SELECT reply_id, EXISTS (
        FROM ask_sources s JOIN cars ON id = car_id
        WHERE s.ask_id = brackets.ask_id
            AND lower({strip_whitespace_sql("make")}) = lower({strip_whitespace_sql("inner_text")})) AS supported
    FROM brackets WHERE {strip_whitespace_sql("inner_text")} <> '')
SELECT reply_id, ask_id, count(supported) AS n_citations,
    count(*) FILTER (NOT supported) AS n_unsupported,
    CASE WHEN reply IS NULL THEN 'failed' WHEN n_citations = 0 THEN 'uncited'
        WHEN n_unsupported > 0 THEN 'unsupported' ELSE 'supported' END AS verdict
FROM reply_log LEFT JOIN citations USING (reply_id) GROUP BY reply_id, ask_id, reply"""
