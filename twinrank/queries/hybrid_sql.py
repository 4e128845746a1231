"""DuckDB reference SQL for the hybrid search queries."""

from twinrank.queries.shared_sql import (
    IVF_CELL_CTES,
    RANK_FUSION_CTES,
    HYBRID_SEARCH_CTES,
    LEXEME_CTES,
    PROBED_CELLS_PREDICATE,
    STANDING_QUESTION_CTES,
    VECTOR_CTES,
    build_keyword_ctes,
    build_semantic_cte,
)

_ELIGIBLE = """(want_make IS NULL OR make = want_make)
    AND (min_year IS NULL OR model_year >= min_year)
    AND (max_msrp IS NULL OR (base_msrp <= max_msrp AND NOT isnan(max_msrp)))"""

HYBRID_SEARCH = f"WITH {STANDING_QUESTION_CTES}, {HYBRID_SEARCH_CTES} SELECT * EXCLUDE place FROM hits"

HYBRID_SEARCH_FILTERED = f"""
WITH {STANDING_QUESTION_CTES}, {LEXEME_CTES}, {build_keyword_ctes(eligible=_ELIGIBLE)},
    {VECTOR_CTES}, {build_semantic_cte(eligible=_ELIGIBLE)}, {RANK_FUSION_CTES}
SELECT * EXCLUDE place FROM hits"""

HYBRID_SEARCH_INDEXED = f"""
WITH {STANDING_QUESTION_CTES}, {LEXEME_CTES}, {build_keyword_ctes()},
    {VECTOR_CTES}, {IVF_CELL_CTES}, {build_semantic_cte(eligible=PROBED_CELLS_PREDICATE)}, {RANK_FUSION_CTES}
SELECT * EXCLUDE place FROM hits"""

ALIGNED_RANKS = f"WITH {STANDING_QUESTION_CTES}, {HYBRID_SEARCH_CTES} SELECT * EXCLUDE score FROM candidates"

FUSED_SCORES = f"WITH {STANDING_QUESTION_CTES}, {HYBRID_SEARCH_CTES} FROM candidates"

RESULT_PAGES = f"""
WITH {STANDING_QUESTION_CTES}, {HYBRID_SEARCH_CTES}
SELECT query_id, id, place::INT AS place, score, make, trim_description
FROM hits JOIN cars USING (id)"""
