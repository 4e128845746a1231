"""Evaluate retrieval by relevance judgments, retriever overlap and recall against exact search.

*Candidates* hold both the semantic and the keyword ranks, as returned by ``align_ranks``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinrank.functions.scoring import reciprocal_rank
from twinrank.functions.vectors import COSINE, DIMENSIONS, EUCLIDEAN, is_valid_vector
from twinrank.operators.cells import Cells
from twinrank.operators.joins import (
    broadcast_if_small,
    broadcast_or_salted_join,
    lookup_join,
)
from twinrank.operators.nearest import nearest
from twinrank.operators.ranking import (
    DEFAULT_TOP_K,
    order_by_score_desc,
    top_k,
    with_rrf_score,
)
from twinrank.runtime import materialize, run_concurrently

PAIR_KEYS = ["query_id", "id"]


def get_latest_grades(
    judgments: DataFrame, questions: DataFrame, corpus: DataFrame
) -> DataFrame:
    """Return the latest ``query_id, id, judged_at, grade`` for each question-document pair.

    Ties go to the higher grade. Pairs with an unknown question or document are dropped.
    """
    grades = (
        judgments.filter(F.col("grade").isNotNull())
        .groupBy(*PAIR_KEYS)
        .agg(F.max(F.struct("judged_at", "grade")).alias("latest"))
        .select(*PAIR_KEYS, "latest.*")
        .join(corpus.select("id"), "id", "left_semi")
    )
    return broadcast_or_salted_join(
        grades, questions.select("query_id"), "query_id", "id", "left_semi"
    )


def compute_retrieval_metrics(
    candidates: DataFrame, grades: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute ``n_hits, recall, reciprocal_rank, ndcg`` per retriever and question.

    Questions without a relevant document are excluded.
    """
    scores = {
        "semantic": -F.col("semantic_rank"),
        "keyword": -F.col("keyword_rank"),
        "hybrid": F.col("score"),
    }
    rankings = [(F.lit(name), score) for name, score in scores.items()]
    metrics = _evaluate_rankings(with_rrf_score(candidates), grades, rankings, k)
    return metrics.withColumnRenamed("ranking", "retriever")


def sweep_fusion_params(
    candidates: DataFrame,
    grades: DataFrame,
    rrf_k_values: Sequence[int] = (1, 10, 30, 60, 120),
    semantic_percents: Sequence[int] = (25, 50, 75),
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Compute ``n_questions, mean_ndcg`` per ``rrf_k, semantic_percent``, reusing one retrieval."""
    rankings = [
        (
            F.struct(
                F.lit(rrf_k).alias("rrf_k"), F.lit(percent).alias("semantic_percent")
            ),
            reciprocal_rank(F.col("semantic_rank"), rrf_k, percent)
            + reciprocal_rank(F.col("keyword_rank"), rrf_k, 100 - percent),
        )
        for rrf_k in rrf_k_values
        for percent in semantic_percents
    ]
    param_grid = candidates.sparkSession.range(1).select(
        _explode_ranking_labels(rankings)
    )
    return (
        _evaluate_rankings(candidates, grades, rankings, k)
        .unionByName(param_grid, allowMissingColumns=True)
        .groupBy("ranking.rrf_k", "ranking.semantic_percent")
        .agg(F.count("query_id").alias("n_questions"), F.avg("ndcg").alias("mean_ndcg"))
    )


def compute_retriever_overlap(
    questions: DataFrame,
    candidates: DataFrame,
    word_matches: DataFrame,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Count each retriever's hits and the overlap between retrievers, per question."""
    candidates = materialize(candidates)
    hybrid_hits = top_k(
        with_rrf_score(candidates), ["query_id"], order_by_score_desc("score"), k
    )
    hit_counts = candidates.groupBy("query_id").agg(
        F.count("semantic_rank").cast("int").alias("n_semantic"),
        F.count("keyword_rank").cast("int").alias("n_keyword"),
        F.count(F.col("semantic_rank") + F.col("keyword_rank"))
        .cast("int")
        .alias("n_both"),
        F.least(F.count("*"), F.lit(k)).cast("int").alias("n_hybrid"),
    )
    word_match_counts = (
        word_matches.join(
            broadcast_if_small(hybrid_hits.select(*PAIR_KEYS, "score")),
            PAIR_KEYS,
            "left",
        )
        .groupBy("query_id")
        .agg(
            F.count("*").alias("n_any_word"),
            F.count("score").cast("int").alias("n_hybrid_any_word"),
        )
    )
    query_ids = questions.select("query_id")
    return (
        query_ids.join(hit_counts, "query_id", "left")
        .join(word_match_counts, "query_id", "left")
        .fillna(0)
    )


def compute_probe_recall(
    corpus: DataFrame,
    questions: DataFrame,
    centroids: DataFrame,
    probe_counts: Sequence[int] = (1, 2, 4, 8, 16, 32, 64),
    k: int = DEFAULT_TOP_K,
    dims: int = DIMENSIONS,
) -> DataFrame:
    """Compute rows scanned and recall against exact search, per question and ``n_probe``."""
    cells = Cells(centroids, EUCLIDEAN, dims)
    valid_questions = questions.filter(is_valid_vector("embedding", dims)).select(
        "query_id", "embedding"
    )
    assignments, exact_hits = run_concurrently(
        corpus.sparkSession,
        lambda: materialize(
            cells.assign(corpus.select("id", "embedding")).select("id", "cell_id")
        ),
        lambda: materialize(
            nearest(corpus, valid_questions, k, EUCLIDEAN, dims=dims).select(*PAIR_KEYS)
        ),
    )
    hits_per_cell = (
        lookup_join(exact_hits, assignments, "id", "query_id")
        .groupBy("query_id", "cell_id")
        .count()
    )
    cell_sizes = assignments.groupBy("cell_id").agg(F.count("*").alias("size"))
    probes = cells.probe(valid_questions, max(probe_counts)).select(
        "query_id", F.posexplode("cell_ids").alias("probes_before", "cell_id")
    )
    probed_cells = broadcast_or_salted_join(
        probes, cell_sizes, "cell_id", "query_id"
    ).join(hits_per_cell, ["query_id", "cell_id"], "left")

    def sum_over_probed_cells(col_name: str) -> Column:
        probed_value = F.when(
            F.col("probes_before") < F.col("n_probe"), F.col(col_name)
        )
        return F.coalesce(F.sum(probed_value), F.lit(0))

    return (
        valid_questions.select("query_id")
        .unionByName(probed_cells, allowMissingColumns=True)
        .unionByName(exact_hits, allowMissingColumns=True)
        .withColumn("n_probe", F.explode(F.lit(list(probe_counts))))
        .groupBy("query_id", "n_probe")
        .agg(
            sum_over_probed_cells("size").alias("n_scanned"),
            F.try_divide(sum_over_probed_cells("count"), F.count("id")).alias("recall"),
        )
    )


def compute_truncation_recall(
    corpus: DataFrame,
    questions: DataFrame,
    truncated_dims: Sequence[int] = (32, 64, 128),
    k: int = DEFAULT_TOP_K,
    dims: int = DIMENSIONS,
) -> DataFrame:
    """Compute recall of truncated vectors against full-length search, per question and ``dims``.

    All vector lengths are searched in a single scan of the corpus.
    """
    hits = nearest(
        corpus, questions, k, COSINE, dims=dims, lengths=sorted({*truncated_dims, dims})
    )
    full_length_hits = (
        hits.groupBy(*PAIR_KEYS)
        .agg(F.collect_list("length").alias("found_at"))
        .filter(F.array_contains("found_at", dims))
    )
    n_shared = F.count_if(F.array_contains("found_at", F.col("dims")))
    return (
        questions.filter(is_valid_vector("embedding", dims))
        .select("query_id", F.explode(F.lit(list(truncated_dims))).alias("dims"))
        .join(full_length_hits, "query_id", "left")
        .groupBy("query_id", "dims")
        .agg(
            n_shared.cast("int").alias("n_shared"),
            F.try_divide(n_shared, F.count("id")).alias("recall"),
        )
    )


def _explode_ranking_labels(rankings: Sequence[tuple[Column, Column]]) -> Column:
    return F.explode(F.array(*(label for label, _ in rankings))).alias("ranking")


def _evaluate_rankings(
    candidates: DataFrame,
    grades: DataFrame,
    rankings: Sequence[tuple[Column, Column]],
    k: int,
) -> DataFrame:
    """Compute metrics for each ``(label, score)`` ranking, skipping candidates with null scores."""
    relevant = materialize(
        grades.filter(F.col("grade") > 0).select(*PAIR_KEYS, "grade")
    )
    dcg = F.sum(F.col("grade") / F.log2(F.col("place") + 1))
    ideal_stats = (
        top_k(relevant, ["query_id"], [F.desc("grade")], k, "place")
        .groupBy("query_id")
        .agg(dcg.alias("ideal_gain"))
        .join(
            relevant.groupBy("query_id").agg(F.count("*").alias("n_relevant")),
            "query_id",
        )
    )
    ranking_structs = [
        F.struct(label.alias("ranking"), score.cast("double").alias("score"))
        for label, score in rankings
    ]
    scored = candidates.select(*PAIR_KEYS, F.inline(F.array(*ranking_structs))).dropna(
        subset="score"
    )
    actual_stats = (
        top_k(scored, ["query_id", "ranking"], order_by_score_desc("score"), k, "place")
        .join(relevant, PAIR_KEYS, "left")
        .groupBy("query_id", "ranking")
        .agg(
            F.count("*").alias("n_hits"),
            F.count("grade").alias("n_found"),
            F.min(F.when(F.col("grade").isNotNull(), F.col("place"))).alias(
                "first_place"
            ),
            dcg.alias("gain"),
        )
    )
    return (
        ideal_stats.select("*", _explode_ranking_labels(rankings))
        .join(actual_stats, ["query_id", "ranking"], "left")
        .select(
            "query_id",
            "ranking",
            F.col("n_hits").cast("int"),
            (F.col("n_found") / F.col("n_relevant")).alias("recall"),
            (1 / F.col("first_place")).alias("reciprocal_rank"),
            (F.col("gain") / F.col("ideal_gain")).alias("ndcg"),
        )
        .fillna(0)
    )
