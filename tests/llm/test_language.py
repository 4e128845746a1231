"""Tests for language identification, measured by accuracy on held-out texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, generate_text
from tests.support import make_df, rows
from twinrank.llm.ftrl import Ftrl, fit_temperature, softmax
from twinrank.llm.language import LanguageIdentifier

SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {
    "aa": "th ing er on re an the of".split(),
    "bb": "sch ung er ein ge an der ü".split(),
    "cc": "eau é on re que le an ç".split(),
    "dd": "ко на ст ов при ть".split(),
}


def make_labelled_rows(seeds: range, n_words: int) -> list[tuple]:
    return [
        (n, generate_text(n, n_words, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in seeds
    ]


TRAINING_ROWS = [
    *make_labelled_rows(range(60), 80),
    (1, None, "aa"),
    (2, "123", "zz"),
    (3, "no label", None),
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageIdentifier:
    return LanguageIdentifier.fit(
        make_df(spark, SCHEMA, TRAINING_ROWS), max_examples=200
    )


@pytest.mark.parametrize(("n_words", "least_accuracy"), [(2, 0.9), (40, 1.0)])
def test_held_out_predictions_are_accurate_and_calibrated(
    spark, model, n_words, least_accuracy
):
    held_out_df = make_df(spark, SCHEMA, make_labelled_rows(range(1000, 1100), n_words))
    metrics_df = model.identify(held_out_df).selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)"
    )
    [(accuracy, confidence)] = rows(metrics_df)
    assert accuracy >= least_accuracy
    assert confidence == pytest.approx(accuracy, abs=0.1)


def test_model_is_independent_of_partitioning(spark, model):
    shuffled_df = make_df(spark, SCHEMA, reversed(TRAINING_ROWS)).repartition(5)
    refit = LanguageIdentifier.fit(shuffled_df, max_examples=200)
    assert refit.languages == model.languages == tuple(SYLLABLES)
    assert (
        np.array_equal(refit.weights, model.weights)
        and refit.temperature == model.temperature
    )


def test_stronger_l1_penalty_gives_sparser_weights(spark, model):
    sparse_model = LanguageIdentifier.fit(
        make_df(spark, SCHEMA, TRAINING_ROWS), 200, Ftrl(l1=1.0)
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


def test_handles_edge_cases_and_classifies_long_text_beyond_its_prefix(spark, model):
    mostly_bb = f"{generate_text(1, 3000, SYLLABLES['aa'])} {generate_text(2, 60_000, SYLLABLES['bb'])}"
    texts = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (4, mostly_bb),
        (5, "КОНА"),
        (5, "КОНА"),
    ]
    docs = documents(spark, texts).withColumn("score", F.lit("mine"))
    actual = rows(
        model.identify(docs).select("doc_id", "lang_pred", F.col("score") > 0)
    )
    undetermined = [(n, "und", False) for n in (1, 2, 3)]
    assert actual == [*undetermined, (4, "bb", True), (5, "dd", True), (5, "dd", True)]
    assert rows(model.keep_identified(docs).drop("text")) == [
        (4, "mine"),
        (5, "mine"),
        (5, "mine"),
    ]


def test_drops_text_in_unknown_script(spark, model):
    assert model.keep_identified(
        documents(spark, [(1, "これは日本語の文章です")])
    ).isEmpty()


def test_model_without_labels_predicts_undetermined(spark):
    empty_model = LanguageIdentifier.fit(make_df(spark, SCHEMA, []))
    docs = documents(spark, [(1, "words"), (2, "42")])
    assert rows(empty_model.identify(docs).drop("text")) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert rows(empty_model.keep_identified(docs)) == [(1, "words")]


def test_fits_on_single_labelled_text(spark):
    docs = make_df(spark, SCHEMA, [(None, "a", "aa")])
    assert rows(LanguageIdentifier.fit(docs).identify(docs)) == [
        (None, "a", "aa", "aa", 1.0)
    ]


def test_keeps_all_rows_of_small_training_set(spark):
    docs = make_df(
        spark,
        SCHEMA,
        make_labelled_rows(range(1), 30) + make_labelled_rows(range(5, 9), 3)[:4],
    )
    assert rows(LanguageIdentifier.fit(docs).keep_identified(docs)) == rows(docs)


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    docs = make_df(spark, SCHEMA, make_labelled_rows(range(5), 2))
    reloaded = LanguageIdentifier.load(spark, str(tmp_path / "model"))
    assert rows(reloaded.identify(docs)) == rows(model.identify(docs))


def test_calibration_recovers_known_temperature():
    rng = np.random.default_rng(0)
    logits = rng.normal(scale=2, size=(5000, 3))
    classes = (rng.random((5000, 1)) > softmax(logits).cumsum(axis=1)).sum(axis=1)
    assert fit_temperature(3 * logits, classes) == pytest.approx(3, rel=0.1)
