"""DuckDB reference SQL for the results of ``queries`` that can be expressed in SQL."""

EXACT_DUPLICATE_REPORT = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY content) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER (PARTITION BY content ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM normalized
"""

# The columns of ``secret_report`` that need no decoding.
SECRET_COUNTS = r"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id,
       len(list_filter(
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)',
               2
           ),
           lambda value: length(value) >= 6
       )) AS n_assign,
       len(list_filter(
           regexp_extract_all(text, 'AKIA[A-Z0-9]+'), lambda value: length(value) >= 20
       )) AS n_access,
       len(list_filter(
           regexp_extract_all(text, '[0-9a-f]+'), lambda value: length(value) >= 24
       )) AS n_hex
FROM texts
"""

# The columns of ``license_report`` for the MIT, Apache and GPL license families.
LICENSE_FAMILIES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
), labelled AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER ahead = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER ahead = 'public'
            AND lead(word, 2) OVER ahead = 'license' THEN 'gpl'
    END AS family
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT family, ',' ORDER BY family), '') AS base_labels
FROM split LEFT JOIN (FROM labelled WHERE family IS NOT NULL) USING (doc_id)
GROUP BY doc_id, len(words)
"""

# The columns of ``url_verdicts`` determined by the site rules.
SITE_RULE_MATCHES = r"""
WITH parsed AS (
    SELECT page_id,
           translate(
               regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(site, prefix) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'),
           ('net', '/es/'), ('net', '/fr/')
)
SELECT page_id, host, path, (
    SELECT arg_max(site || prefix, length(site || prefix))
    FROM rules
    WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
) AS rule
FROM parsed
"""
