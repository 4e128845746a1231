"""Tests for the trained embedder and relevance model on holdout data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import data_folder, make_df, rows
from twinrank.functions.vectors import is_valid_vector
from twinrank.operators.evaluation import get_latest_grades
from twinrank.operators.linear_embedder import LinearEmbedder
from twinrank.operators.relevance_model import FEATURES, RelevanceModel
from twinrank.queries.dataset import Dataset, rename_to_ask_id
from twinrank.queries.embeddings import embedding_model_fit
from twinrank.queries.quality import (
    TRAINING_CUTOFF,
    hybrid_search_reranked,
    relevance_model_fit,
)


def cosine(left, right):
    if left is None or right is None:
        return 0.0
    return np.dot(left, right) / (np.linalg.norm(left) * np.linalg.norm(right))


def get_holdout_grades(dataset):
    grades = get_latest_grades(dataset.judgments, dataset.questions, dataset.cars)
    return rows(
        grades.filter(F.col("judged_at") >= F.lit(TRAINING_CUTOFF)).drop("judged_at")
    )


def test_embedder_beats_mean_vector_baseline_on_unseen_questions(spark):
    data_dir = data_folder("sf0.01")
    logged_vectors = brute_force.load_valid_vectors(data_dir, "question_log", "ask_id")
    mean_vector = np.mean(
        list(brute_force.load_valid_vectors(data_dir, "cars", "id").values()), axis=0
    )
    gains = [
        cosine(vector, logged_vectors[ask_id])
        - cosine(mean_vector, logged_vectors[ask_id])
        for ask_id, vector in rows(embedding_model_fit(spark, data_dir))
        if vector and ask_id in logged_vectors
    ]
    assert len(gains) > 100
    assert np.mean(gains) > 0.25


def test_each_non_null_question_gets_one_valid_vector(spark, awkward):
    questions = rename_to_ask_id(Dataset(spark, awkward).asks("question"))
    predictions = questions.join(embedding_model_fit(spark, awkward), "ask_id")
    assert predictions.count() == questions.count()
    assert predictions.filter(
        is_valid_vector("embedding") != F.col("question").isNotNull()
    ).isEmpty()
    assert (
        predictions.drop("ask_id").distinct().count()
        == questions.drop("ask_id").distinct().count()
    )


def test_embedder_returns_valid_vectors_without_training_data(spark):
    unlabeled_df = make_df(
        spark, "text string, embedding array<float>", [("gear", None)]
    )
    assert LinearEmbedder.fit(unlabeled_df, F.col("text"), dims=2)()(["gear", ""]).all()


@pytest.mark.parametrize(("size", "margin"), [("sf0.01", -0.02), ("sf0.1", 0.03)])
def test_relevance_model_auc_meets_cosine_baseline_plus_margin(spark, size, margin):
    data_dir = data_folder(size)
    question_vectors = brute_force.load_valid_vectors(data_dir, "questions", "query_id")
    car_vectors = brute_force.load_valid_vectors(data_dir, "cars", "id")
    holdout = get_holdout_grades(Dataset(spark, data_dir))
    predictions = rows(relevance_model_fit(spark, data_dir))
    assert [row[:2] for row in predictions] == [row[:2] for row in holdout]

    labels = np.array([grade > 0 for *_, grade in holdout])
    cosine_scores = np.array(
        [
            cosine(question_vectors.get(query_id), car_vectors.get(car_id))
            for query_id, car_id, _ in holdout
        ]
    )
    model_scores = np.array([relevance for *_, relevance in predictions])
    baseline_auc = brute_force.area_under_curve(cosine_scores, labels)
    assert brute_force.area_under_curve(model_scores, labels) >= baseline_auc + margin


def test_relevance_model_scores_pairs_with_missing_text_or_vectors(
    spark, awkward, either_plan
):
    predictions = rows(relevance_model_fit(spark, awkward))
    assert len(predictions) == len(get_holdout_grades(Dataset(spark, awkward)))
    assert all(0 <= relevance <= 1 for *_, relevance in predictions)


def test_single_class_labels_yield_smoothed_base_rate(spark):
    features_df = spark.range(3).select(*(F.lit(1.0).alias(name) for name in FEATURES))
    model = RelevanceModel.fit(features_df, F.lit(True))
    assert features_df.select(model.relevance()).first()[0] == pytest.approx(0.8)
