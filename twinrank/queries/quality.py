"""Search and answer quality queries for the catalogue: evaluations, audits and reranking."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrank.functions.analysis import Analyzer
from twinrank.operators import corpus_audits, evaluation, reply_audits
from twinrank.operators.ranking import DEFAULT_TOP_K, order_by_score_desc, top_k
from twinrank.operators.relevance_model import RelevanceModel, with_features
from twinrank.queries.any_word import keyword_any_filter
from twinrank.queries.dataset import (
    BODY,
    TITLE,
    Dataset,
    rename_to_ask_id,
    build_car_search_text,
)
from twinrank.queries.hybrid import aligned_ranks
from twinrank.runtime import materialize, run_concurrently
from twinrank.sources.batch_table import BatchTable

TRAINING_CUTOFF = datetime(2025, 3, 22, tzinfo=UTC)


def retrieval_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each retriever's recall, reciprocal rank and nDCG against relevance judgments."""
    grades = _load_grades(Dataset(spark, folder))
    return evaluation.compute_retrieval_metrics(aligned_ranks(spark, folder), grades)


def fusion_settings_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean nDCG over a grid of reciprocal rank fusion constants and retriever weights."""
    return evaluation.sweep_fusion_params(
        aligned_ranks(spark, folder), _load_grades(Dataset(spark, folder))
    )


def retriever_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the overlap between vector, full-text and any-word results for each question."""
    questions = Dataset(spark, folder).questions
    candidates = aligned_ranks(spark, folder)
    word_matches = keyword_any_filter(spark, folder)
    return evaluation.compute_retriever_overlap(questions, candidates, word_matches)


def index_recall_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the vector index's scanned row count and recall for each number of probed cells."""
    dataset = Dataset(spark, folder)
    return evaluation.compute_probe_recall(
        dataset.cars, dataset.questions, dataset.table("cell_centers")
    )


def embedding_truncate_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Measure nearest-neighbour recall with embeddings truncated to 32, 64 or 128 dimensions."""
    dataset = Dataset(spark, folder)
    return evaluation.compute_truncation_recall(dataset.cars, dataset.questions)


def relevance_model_fit(
    spark: SparkSession, folder: str, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Fit and save a relevance model on pre-cutoff judgments, then score the held-out pairs."""
    dataset = Dataset(spark, folder)
    features = materialize(
        with_features(
            _load_grades(dataset),
            dataset.questions,
            dataset.cars,
            TITLE,
            BODY,
            dataset.analyzer,
        )
    )
    is_training = F.col("judged_at") < F.lit(training_cutoff)
    model_table = BatchTable.scratch(spark, "relevance-model")
    RelevanceModel.fit(features.filter(is_training), F.col("grade") > 0).save(
        model_table
    )
    relevance = RelevanceModel.load(model_table).relevance()
    return features.filter(~is_training).select(
        "query_id", "id", relevance.alias("relevance")
    )


def hybrid_search_reranked(
    spark: SparkSession, folder: str, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return each question's top 20 candidates, ranked by a relevance model instead of fusion.

    The model is trained on judgments made before ``training_cutoff``.
    """
    dataset = Dataset(spark, folder)

    def add_features(pairs: DataFrame) -> DataFrame:
        return with_features(
            pairs, dataset.questions, dataset.cars, TITLE, BODY, dataset.analyzer
        )

    training_grades = _load_grades(dataset).filter(
        F.col("judged_at") < F.lit(training_cutoff)
    )
    model, candidates = run_concurrently(
        spark,
        lambda: RelevanceModel.fit(add_features(training_grades), F.col("grade") > 0),
        lambda: add_features(aligned_ranks(spark, folder)),
    )
    scored = candidates.select("query_id", "id", model.relevance().alias("relevance"))
    return top_k(
        scored, ["query_id"], order_by_score_desc("relevance"), DEFAULT_TOP_K, "place"
    )


def corpus_search_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cars per make that are unsearchable by full-text search, vector search or both."""
    dataset = Dataset(spark, folder)
    counts = corpus_audits.count_unsearchable_rows(
        dataset.cars, "make", build_car_search_text(), dataset.analyzer
    )
    return counts.withColumnRenamed("n_rows", "n_cars")


def lexeme_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each lexeme's frequency in the car corpus and in the logged questions."""
    dataset = Dataset(spark, folder)
    counts = corpus_audits.vocabulary(
        dataset.cars,
        dataset.asks("question"),
        build_car_search_text(),
        dataset.analyzer,
    )
    return counts.withColumnRenamed("n_rows", "n_cars")


def answer_citation_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each logged reply cites only the makes of its source cars."""
    dataset = Dataset(spark, folder)
    return rename_to_ask_id(
        reply_audits.check_citations(
            dataset.replies, dataset.attachments, dataset.cars, TITLE
        )
    )


def answer_grounding_check(spark: SparkSession, folder: str) -> DataFrame:
    """Flag logged replies that are not grounded in their sources or should have abstained."""
    dataset = Dataset(spark, folder)
    source_text = F.concat_ws(" ", TITLE, BODY)
    return rename_to_ask_id(
        reply_audits.check_grounding(
            dataset.replies,
            dataset.asks("question"),
            dataset.attachments,
            dataset.cars,
            source_text,
            Analyzer(),
        )
    )


def _load_grades(dataset: Dataset) -> DataFrame:
    return evaluation.get_latest_grades(
        dataset.judgments, dataset.questions, dataset.cars
    )
