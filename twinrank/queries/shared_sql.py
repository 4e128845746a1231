"""Shared common table expressions (CTEs) used to build each query's DuckDB reference SQL.

They favour simplicity, comparing every question with every row. Most depend on two preceding CTEs:
``corpus``, with the cars schema, and ``asked``, with the questions schema.
"""

STANDING_QUESTION_CTES = "corpus AS (FROM cars), asked AS (FROM questions)"
LOGGED_QUESTION_CTES = """
corpus AS (FROM cars),
asked AS (SELECT DISTINCT ON (ask_id) ask_id AS query_id, * EXCLUDE ask_id FROM question_log)"""

CAR_COLUMNS = (
    "make, model, model_year, trim_description, base_msrp, doors, hybrid, release_date"
)
CHANGED_CAR_CTES = f"""
winners AS (
    FROM car_changes WHERE car_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY changed_at DESC, change_id DESC) = 1),
changed_cars AS (
    SELECT id, NULL::BIGINT AS change_id, {CAR_COLUMNS}, embedding
    FROM cars WHERE id NOT IN (SELECT car_id FROM winners)
    UNION ALL
    SELECT car_id, change_id, {CAR_COLUMNS}, embedding FROM winners WHERE NOT deleted)"""

_SPACE = r"\t-\r\x{85}\p{Z}"


def tokens(text: str) -> str:
    """Return SQL that extracts lowercase alphanumeric tokens from the text."""
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')"


def words(text: str) -> str:
    """Return SQL that lowercases the text and splits it on whitespace."""
    return f"regexp_extract_all(lower({text}), '[^{_SPACE}]+')"


def strip_whitespace_sql(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace from the text."""
    return f"regexp_replace({text}, '^[{_SPACE}]+|[{_SPACE}]+$', '', 'g')"


def is_valid_vector_sql(vector: str) -> str:
    """Return SQL that checks whether a vector is nonzero and has 256 components, all finite."""
    return f"""coalesce(len({vector}) = 256
        AND len(list_filter({vector}, lambda x: isfinite(x))) = 256
        AND len(list_filter({vector}, lambda x: x <> 0)) > 0, false)"""


def hashed_embedding_sql(text: str) -> str:
    """Return SQL that reproduces the hashing embedder's vector for the text."""
    hash_buckets = (
        f"list_transform({tokens(text)}, lambda t: ('0x' || md5(t)[:2])::INT)"
    )
    counts = "list_transform(range(256), lambda i: len(list_filter(hashed, lambda c: c = i)))"
    vector = f"list_transform([{hash_buckets}], lambda hashed: {counts})[1]"
    return f"(CASE WHEN {text} IS NOT NULL THEN {vector} END)::FLOAT[]"


QUESTION_WORDS = words("translate(replace(question, '?', ''), '()', '  ')")

_SHORT_SYLLABLE = "'(^[aeiouy][^aeiouy]|[^aeiouy][aeiouy][^aeiouywxY])$'"
# English Snowball stemming of every ``token`` in ``tokens``, with one CTE per step.
_STEMMING_CTES = rf"""
marked AS (
    SELECT DISTINCT token, regexp_replace(token, '(^|[aeiouy])y', '\1Y', 'g') AS w FROM tokens),
regions AS (
    SELECT *,
        length(regexp_extract(w, '^(gener|commun|arsen|.*?[aeiouy][^aeiouy]|.*)')) AS r1,
        r1 + length(regexp_extract(substr(w, r1 + 1), '^(.*?[aeiouy][^aeiouy]|.*)')) AS r2
    FROM marked),
step1a AS MATERIALIZED (
    SELECT token, r1, r2, CASE
        WHEN w LIKE '%sses' OR w SIMILAR TO '..+ie[ds]' THEN left(w, -2)
        WHEN w SIMILAR TO '.*ie[ds]'
            OR (w SIMILAR TO '.*[aeiouy].+s' AND w NOT SIMILAR TO '.*[us]s') THEN left(w, -1)
        ELSE w END AS singular
    FROM regions),
step1b AS MATERIALIZED (
    SELECT *, regexp_replace(singular, '(eed|ed|ing)(ly)?$', '') AS base, CASE
        WHEN singular SIMILAR TO '.*eed(ly)?' THEN if(length(base) >= r1, base || 'ee', singular)
        WHEN base = singular OR base NOT SIMILAR TO '.*[aeiouy].*' THEN singular
        WHEN base SIMILAR TO '.*(at|bl|iz)' THEN base || 'e'
        WHEN base SIMILAR TO '.*(bb|dd|ff|gg|mm|nn|pp|rr|tt)' THEN left(base, -1)
        WHEN length(base) = r1 AND regexp_matches(base, {_SHORT_SYLLABLE}) THEN base || 'e'
        ELSE base END AS w1
    FROM step1a),
step1c AS MATERIALIZED (
    SELECT *, regexp_replace(w1, '(.[^aeiouy])[yY]$', '\1i') AS w2, regexp_extract(w2,
        '(a?tional|[ea]nci|a?bli|entli|izer|ization|ation|ator|alism|aliti|alli|(ful|ous|ive)ness'
        || '|ousli|iviti|biliti|ogi|fulli|lessli|li)$') AS s2
    FROM step1b),
step2 AS MATERIALIZED (
    SELECT *, CASE
        WHEN s2 = '' OR length(w2) - length(s2) < r1 THEN w2
        WHEN s2 = 'li' THEN if(w2 SIMILAR TO '.*[cdeghkmnrt]li', left(w2, -2), w2)
        WHEN s2 = 'ogi' THEN if(w2 LIKE '%logi', left(w2, -1), w2)
        WHEN s2 IN ('enci', 'anci', 'abli', 'bli') THEN left(w2, -1) || 'e'
        WHEN s2 IN ('ization', 'ational') THEN left(w2, -5) || 'e'
        WHEN s2 IN ('ation', 'iviti') THEN left(w2, -3) || 'e'
        WHEN s2 = 'ator' THEN left(w2, -2) || 'e'
        WHEN s2 = 'biliti' THEN left(w2, -5) || 'le'
        WHEN s2 = 'izer' THEN left(w2, -1)
        WHEN s2 IN ('alism', 'aliti') THEN left(w2, -3)
        WHEN s2 LIKE '%ness' THEN left(w2, -4)
        ELSE left(w2, -2) END AS w3
    FROM step1c),
step3 AS MATERIALIZED (
    SELECT *, regexp_extract(w3, '(a?tional|alize|icate|iciti|ical|ful|ness|ative)$') AS s3, CASE
        WHEN s3 = '' OR length(w3) - length(s3) < if(s3 = 'ative', r2, r1) THEN w3
        WHEN s3 = 'ational' THEN left(w3, -5) || 'e'
        WHEN s3 IN ('tional', 'ical') THEN left(w3, -2)
        WHEN s3 IN ('alize', 'icate', 'iciti') THEN left(w3, -3)
        ELSE left(w3, -length(s3)) END AS w4
    FROM step2),
step4 AS MATERIALIZED (
    SELECT *, regexp_replace(w4,
        '(al|[ae]nce|er|ic|[ai]ble|ant|e?ment|ent|ism|ate|iti|ous|ive|ize|ion)$', '') AS root,
        if(length(root) < r2 OR w4 SIMILAR TO '.*[^st]ion', w4, root) AS w5
    FROM step3),
stems AS MATERIALIZED (
    SELECT token, CASE
        WHEN length(token) <= 2 THEN token
        WHEN token SIMILAR TO 'sky|news|howe|atlas|cosmos|bias|andes' THEN token
        WHEN token = 'skis' THEN 'ski'
        WHEN token = 'skies' THEN 'sky'
        WHEN token SIMILAR TO '[dlt]ying' THEN token[1] || 'ie'
        WHEN token SIMILAR TO 'idly|gently|singly' THEN left(token, -1)
        WHEN token SIMILAR TO 'ugly|early|only' THEN left(token, -1) || 'i'
        WHEN singular SIMILAR TO '(inn|out|cann|herr|earr)ing|(pro|ex|suc)ceed' THEN singular
        WHEN (w5 SIMILAR TO '.*(e|ll)' AND length(w5) > r2) OR (w5 LIKE '%e' AND length(w5) > r1
            AND NOT regexp_matches(left(w5, -1), {_SHORT_SYLLABLE}))
            THEN replace(left(w5, -1), 'Y', 'y')
        ELSE replace(w5, 'Y', 'y') END AS lexeme
    FROM step4)"""

# Defines ``occurrences(id, pos, lexeme)`` for the corpus and ``terms(query_id, lexeme)`` for the
# questions.
LEXEME_CTES = f"""
token_lists AS (
    SELECT true AS in_corpus, id AS owner, {tokens("make || ' ' || trim_description")} AS list
    FROM corpus
    UNION ALL SELECT false, query_id, {tokens("question")} FROM asked),
tokens AS MATERIALIZED (
    SELECT in_corpus, owner, unnest(list) AS token, generate_subscripts(list, 1)::INT AS pos
    FROM token_lists),
{_STEMMING_CTES},
lexemes AS (FROM tokens JOIN stems USING (token) WHERE token NOT IN (FROM stop_words)),
occurrences AS MATERIALIZED (SELECT owner AS id, pos, lexeme FROM lexemes WHERE in_corpus),
terms AS MATERIALIZED (SELECT DISTINCT owner AS query_id, lexeme FROM lexemes WHERE NOT in_corpus),
postings AS (
    SELECT id, lexeme, list(pos ORDER BY pos) AS positions FROM occurrences GROUP BY ALL)"""


def build_keyword_ctes(terms_cte: str = "terms", eligible: str = "true") -> str:
    """Build the full-text search CTEs for the lexemes in ``terms_cte``.

    ``text_matches`` contains all matches, and ``keyword`` the top 20 eligible ones per question.
    """
    return f"""
    sizes AS (SELECT query_id, count(*) AS n_terms FROM {terms_cte} GROUP BY ALL),
    term_hits AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY query_id, id ORDER BY pos) AS hit_no
        FROM {terms_cte} JOIN occurrences USING (lexeme) JOIN sizes USING (query_id)
        QUALIFY count(DISTINCT lexeme) OVER (PARTITION BY query_id, id) = n_terms),
    next_hits AS (
        SELECT a.query_id, a.id, a.n_terms, a.pos, a.hit_no, b.lexeme,
            min(b.pos) AS next_pos, min(b.hit_no) AS next_no
        FROM term_hits a JOIN term_hits b ON a.query_id = b.query_id AND a.id = b.id
        WHERE b.pos >= a.pos GROUP BY ALL),
    spans AS (
        SELECT query_id, id, pos, hit_no, max(next_pos) AS end_pos, max(next_no) AS end_no
        FROM next_hits GROUP BY query_id, id, pos, hit_no, n_terms HAVING count(*) = n_terms),
    covers AS (
        SELECT query_id, id, (end_pos - max(pos)) - (end_no - max(hit_no)) AS noise
        FROM spans GROUP BY query_id, id, end_pos, end_no),
    text_matches AS (
        SELECT query_id, id, count(*) AS n_covers, sum(0.1::DOUBLE / (1 + noise)) AS text_score
        FROM covers GROUP BY ALL),
    keyword AS (
        SELECT query_id, id, text_score,
            (rank() OVER (PARTITION BY query_id ORDER BY round(text_score, 9) DESC))::INT
                AS keyword_rank
        FROM text_matches JOIN asked USING (query_id) JOIN corpus USING (id) WHERE {eligible}
        QUALIFY row_number() OVER (
            PARTITION BY query_id ORDER BY round(text_score, 9) DESC, id) <= 20)"""


COSINE_DISTANCE = "1 - list_cosine_similarity(q.vector, c.vector)"
EUCLIDEAN_DISTANCE = "list_distance(q.vector, c.vector)"
VECTOR_CTES = f"""
car_vectors AS MATERIALIZED (
    SELECT *, embedding::DOUBLE[] AS vector FROM corpus WHERE {is_valid_vector_sql("embedding")}),
asked_vectors AS MATERIALIZED (
    SELECT *, embedding::DOUBLE[] AS vector FROM asked WHERE {is_valid_vector_sql("embedding")})"""
IVF_CELL_CTES = f"""
centers AS MATERIALIZED (
    SELECT cell_id, center::DOUBLE[] AS vector FROM cell_centers WHERE {is_valid_vector_sql("center")}),
car_cells AS (
    SELECT id, cell_id, round({EUCLIDEAN_DISTANCE}, 9) AS distance FROM car_vectors q, centers c
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance, cell_id) = 1),
probes AS (
    SELECT query_id, cell_id, row_number() OVER (
        PARTITION BY query_id ORDER BY round({EUCLIDEAN_DISTANCE}, 9), cell_id) AS probe_no
    FROM asked_vectors q, centers c)"""
PROBED_CELLS_PREDICATE = """(query_id, id) IN (
    SELECT (query_id, id) FROM probes JOIN car_cells USING (cell_id) WHERE probe_no <= 8)"""


def build_semantic_cte(distance: str = COSINE_DISTANCE, eligible: str = "true") -> str:
    """Build the ``semantic`` CTE, which selects each question's 20 nearest eligible rows."""
    return f"""
    semantic AS (
        SELECT query_id, id, round({distance}, 9) AS distance,
            (rank() OVER (PARTITION BY query_id ORDER BY distance))::INT AS semantic_rank
        FROM asked_vectors q, car_vectors c WHERE {eligible}
        QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY distance, id) <= 20)"""


RANK_FUSION_CTES = """
candidates AS (
    SELECT query_id, id, semantic_rank, keyword_rank,
        coalesce(1 / (60 + semantic_rank), 0) + coalesce(1 / (60 + keyword_rank), 0) AS score
    FROM semantic FULL JOIN keyword USING (query_id, id)),
hits AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, id) AS place
    FROM candidates QUALIFY place <= 20)"""
HYBRID_SEARCH_CTES = f"{LEXEME_CTES}, {build_keyword_ctes()}, {VECTOR_CTES}, {build_semantic_cte()}, {RANK_FUSION_CTES}"

# Builds ``prompts`` and their stub answers from ``hits(query_id, id, place)``.
CITATION_PROMPT_CTE = r"""
prompts AS (
    SELECT query_id,
        coalesce(list(id ORDER BY place, id) FILTER (id IS NOT NULL), []) AS source_ids,
        coalesce(string_agg(concat('## ', make, E'\n\n', trim_description, E'\n'), ''
            ORDER BY place, id) FILTER (id IS NOT NULL), '') AS context,
        concat(question, E'\n\nSources:\n\n', context) AS user_message,
        CASE WHEN question <> '' THEN if(count(id) = 0, 'I don''t know',
            concat('[', first(make ORDER BY place, id), ']')) END AS answer,
        CASE WHEN answer IS NULL THEN 'ValueError: The question is empty.' END AS error
    FROM asked LEFT JOIN (hits JOIN corpus USING (id)) USING (query_id)
    GROUP BY query_id, question)"""

WORD_MATCH_CTE = f"""
word_matches AS (
    SELECT query_id, id
    FROM (SELECT query_id, {QUESTION_WORDS} AS wanted FROM asked),
        (SELECT id, {words("make")} AS title, {words("trim_description")} AS body FROM corpus)
    WHERE list_has_any(wanted, title) OR list_has_any(wanted, body))"""

_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_NULL_VALUES = "('', 'NA', 'N/A', 'NaN', 'NULL', 'null')"
INTEGER_PATTERN = "'[+-]?[0-9]+'"
DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def parsed(table: str) -> str:
    """Build CTEs that parse CSV lines into headers (``heads``) and data rows (``records``).

    ``cells`` is null for a malformed record.
    """
    return f"""
    parsed AS MATERIALIZED (
        SELECT file_id, line_no, CASE WHEN raw_line SIMILAR TO '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*'
            THEN list_transform(regexp_extract_all(',' || raw_line, ',{_CSV_FIELD_PATTERN}', 1),
                lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) END AS cells
        FROM {table} WHERE raw_line <> ''),
    heads AS (
        SELECT file_id, cells AS header,
            list_transform(cells, lambda c: lower(replace({strip_whitespace_sql("c")}, ' ', '_'))) AS names
        FROM parsed WHERE line_no = 0 AND cells IS NOT NULL),
    records AS (
        SELECT *, list_transform(cells, lambda c: if(c IN {_NULL_VALUES}, NULL, c)) AS given
        FROM parsed WHERE line_no <> 0)"""


# Casts the CSV field values in the ``given`` list to typed car columns.
TYPED_CAR_COLUMNS = f"""
given[1] AS make, given[2] AS model,
if(given[3] SIMILAR TO {INTEGER_PATTERN}, try_cast(given[3] AS BIGINT), NULL) AS model_year,
given[4] AS trim_description,
if(given[5] SIMILAR TO {DECIMAL_PATTERN}, try_cast(given[5] AS DOUBLE), NULL) AS base_msrp,
if(given[6] SIMILAR TO {INTEGER_PATTERN}, try_cast(given[6] AS BIGINT), NULL) AS doors,
CASE lower(given[7]) WHEN 'true' THEN true WHEN 'false' THEN false END AS hybrid,
given[8] AS release_date"""
EXPORT_CTES = f"""
{parsed("csv_lines")},
export AS (
    SELECT row_number() OVER (ORDER BY file_id, line_no) AS id, file_id, line_no, {TYPED_CAR_COLUMNS}
    FROM records WHERE len(cells) <= 8)"""

# Defines ``table_head`` (the header) and ``table_lines`` (matches, numbered from 0 per question).
MATCH_TABLES_CTES = rf"""
{parsed("csv_lines")},
table_head AS (
    SELECT coalesce(array_to_string(header, ' | '), '') AS header_line,
        coalesce(array_to_string(list_transform(header, lambda c: ' --- '), ' | '), '')
            AS rule_line,
        header_line || E'\n' || rule_line || E'\n' AS head
    FROM (SELECT arg_min(header, file_id) AS header FROM heads)),
table_lines AS (
    SELECT query_id, array_to_string(cells, ' | ') AS line_text,
        row_number() OVER (PARTITION BY query_id ORDER BY file_id, line_no) - 1 AS match_no
    FROM (SELECT query_id, {QUESTION_WORDS} AS wanted FROM questions),
        (SELECT *, {words("cells[1]")} AS title, {words("cells[4]")} AS body FROM records)
    WHERE list_has_any(wanted, title) OR list_has_any(wanted, body)),
table_prompts AS (
    SELECT query_id, count(match_no) AS n_matches, arg_min(line_text, match_no) AS first_line,
        concat(question, E'\nSources: ', head, string_agg(line_text, E'\n' ORDER BY match_no))
            AS message
    FROM questions LEFT JOIN table_lines USING (query_id), table_head
    GROUP BY query_id, question, head)"""


def quote_literal(text: str) -> str:
    """Quote the text as a SQL string literal, escaping single quotes."""
    return "'" + text.replace("'", "''") + "'"
