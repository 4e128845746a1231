"""A learned alternative to rank fusion: logistic regression over vector and text features."""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinrank.functions.analysis import Analyzer
from twinrank.functions.columns import named
from twinrank.functions.distances import cosine_distance
from twinrank.functions.scoring import COVER_WEIGHT, cover_density
from twinrank.functions.text import tokens
from twinrank.functions.vectors import DIMENSIONS
from twinrank.operators.joins import broadcast_or_salted_join, lookup_join
from twinrank.runtime import materialize
from twinrank.sources.batch_table import BatchTable

FEATURES = (
    "cosine",
    "has_cosine",
    "has_text",
    "share_held",
    "share_held_without_cosine",
    "all_held",
    "log_held",
    "log_lacking",
    "title_held",
    "log_density",
    "log_length",
)
_INTERCEPT = "intercept"


def with_features(
    pairs: DataFrame,
    questions: DataFrame,
    corpus: DataFrame,
    title_col: str,
    body_col: str,
    analyzer: Analyzer,
    dims: int = DIMENSIONS,
) -> DataFrame:
    """Add the ``FEATURES`` columns to rows of ``query_id, id``, filling missing values with 0."""
    queries = materialize(
        questions.select(
            "query_id",
            analyzer.lexemes("question").alias("_terms"),
            F.col("embedding").alias("_asked_vector"),
        )
    )
    documents = corpus.select(
        "id",
        F.concat_ws(" ", named(title_col), named(body_col)).alias("_text"),
        F.array_size(tokens(named(title_col))).alias("_title_length"),
        F.col("embedding").alias("_vector"),
    )
    analyzed_pairs = lookup_join(
        materialize(pairs), documents, "id", "query_id"
    ).withColumn("_entries", analyzer.entries("_text"))
    joined = broadcast_or_salted_join(
        analyzed_pairs, queries, "query_id", "id"
    ).withColumns(
        {
            "_cosine": 1 - cosine_distance("_vector", "_asked_vector", dims),
            "_held": F.filter(
                "_entries", lambda entry: F.array_contains("_terms", entry["lexeme"])
            ),
        }
    )
    feature_exprs = _build_feature_columns()
    features = [
        F.coalesce(feature_exprs[name].cast("double"), F.lit(0.0)).alias(name)
        for name in FEATURES
    ]
    return joined.select(*pairs.columns, *features)


def _build_feature_columns() -> dict[str, Column]:
    n_terms = F.size("_terms")
    n_matched = F.size("_held")
    positions = F.col("_held.positions")
    match_ratio = F.try_divide(n_matched, n_terms)
    density = F.when(n_matched > 1, cover_density(positions)["text_score"])
    return {
        "cosine": F.col("_cosine"),
        "has_cosine": F.col("_cosine").isNotNull(),
        "has_text": (n_terms > 0) & (F.size("_entries") > 0),
        "share_held": match_ratio,
        "share_held_without_cosine": F.when(F.col("_cosine").isNull(), match_ratio),
        "all_held": match_ratio == 1,
        "log_held": F.log1p(n_matched),
        "log_lacking": F.log1p(n_terms - n_matched),
        "title_held": F.array_min(F.flatten(positions)) <= F.col("_title_length"),
        "log_density": F.log1p(density / COVER_WEIGHT),
        "log_length": F.log1p(F.size("_entries")),
    }


@dataclass(frozen=True)
class RelevanceModel:
    """A logistic regression model with one weight per feature and an intercept."""

    weights: dict[str, float]

    @classmethod
    def fit(
        cls, training_data: DataFrame, is_relevant: Column, l2_penalty: float = 2.0
    ) -> "RelevanceModel":
        """Train on labelled feature rows. If either class is absent, fit only the base rate.

        ``l2_penalty`` applies to the summed loss, so its effect shrinks as the training set grows.
        """
        examples = materialize(
            training_data.select(
                array_to_vector(F.array(*FEATURES)).alias("features"),
                is_relevant.cast("double").alias("label"),
            )
        )
        counts = examples.agg(F.count("*"), F.count_if(F.col("label") > 0))
        [(n_rows, n_relevant)] = counts.collect()
        if n_relevant in (0, n_rows):
            return cls(
                {_INTERCEPT: math.log((n_relevant + 1) / (n_rows - n_relevant + 1))}
            )
        model = LogisticRegression(regParam=l2_penalty / n_rows, tol=1e-4).fit(examples)
        weights = dict(zip(FEATURES, model.coefficients.toArray().tolist()))
        return cls({**weights, _INTERCEPT: model.intercept})

    def relevance(self) -> Column:
        """Return the predicted probability that a row is relevant, given its features."""
        weighted_features = (
            F.col(name) * self.weights.get(name, 0.0) for name in FEATURES
        )
        return 1 / (1 + F.exp(-sum(weighted_features, F.lit(self.weights[_INTERCEPT]))))

    def save(self, store: BatchTable) -> None:
        """Store the model as rows of ``feature, weight``."""
        table = pa.table(
            {"feature": list(self.weights), "weight": list(self.weights.values())}
        )
        store.replace(store.spark.createDataFrame(table))

    @classmethod
    def load(cls, store: BatchTable) -> "RelevanceModel":
        """Read a saved model."""
        return cls(dict(store.read().collect()))
