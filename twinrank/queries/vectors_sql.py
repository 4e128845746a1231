"""DuckDB SQL reference queries for exact and indexed vector search."""

from twinrank.queries.shared_sql import (
    IVF_CELL_CTES,
    COSINE_DISTANCE,
    EUCLIDEAN_DISTANCE,
    LOGGED_QUESTION_CTES,
    PROBED_CELLS_PREDICATE,
    STANDING_QUESTION_CTES,
    VECTOR_CTES,
    build_semantic_cte,
)

_ATTACHMENT_PAIRS = """(SELECT DISTINCT ask_id, ask_id AS query_id, car_id AS id FROM ask_sources)
    SEMI JOIN asked USING (query_id) SEMI JOIN corpus USING (id)
    LEFT JOIN asked_vectors q USING (query_id) LEFT JOIN car_vectors c USING (id)"""

VECTOR_TOPK = f"WITH {STANDING_QUESTION_CTES}, {VECTOR_CTES}, {build_semantic_cte()} FROM semantic"

VECTOR_TOPK_L2 = f"WITH {STANDING_QUESTION_CTES}, {VECTOR_CTES}, {build_semantic_cte(EUCLIDEAN_DISTANCE)} FROM semantic"

SEMANTIC_RANKS = f"SELECT query_id, id, semantic_rank FROM ({VECTOR_TOPK})"

VECTOR_INDEX_BUILD = (
    f"WITH {STANDING_QUESTION_CTES}, {VECTOR_CTES}, {IVF_CELL_CTES} FROM car_cells"
)

VECTOR_INDEX_TOPK = f"""
WITH {STANDING_QUESTION_CTES}, {VECTOR_CTES}, {IVF_CELL_CTES}, {build_semantic_cte(EUCLIDEAN_DISTANCE, PROBED_CELLS_PREDICATE)}
SELECT query_id, id, cell_id, semantic.distance, semantic_rank
FROM semantic JOIN car_cells USING (id)"""

ATTACHMENT_COSINE_DISTANCES = f"""
WITH {LOGGED_QUESTION_CTES}, {VECTOR_CTES} SELECT ask_id, id, {COSINE_DISTANCE} AS distance FROM {_ATTACHMENT_PAIRS}"""

ATTACHMENT_EUCLIDEAN_DISTANCES = f"""
WITH {LOGGED_QUESTION_CTES}, {VECTOR_CTES} SELECT ask_id, id, {EUCLIDEAN_DISTANCE} AS distance FROM {_ATTACHMENT_PAIRS}"""
