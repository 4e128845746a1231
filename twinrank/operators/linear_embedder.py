"""A local embedder that approximates an external model, trained on texts and their embeddings.

A text's embedding is a bias vector plus learned vectors for its lexemes, fitted by ridge
regression. Each lexeme is hashed into two of a fixed number of features, so few lexemes collide
on both. Training is a single scan that accumulates fixed-size normal equations, regardless of
corpus or vocabulary size.
"""

import functools
import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from twinrank.functions.analysis import ENGLISH_STOP_WORDS
from twinrank.functions.matrices import (
    as_lists,
    as_matrix,
    row_slices,
    extract_valid_vectors,
)
from twinrank.functions.stemming import stem
from twinrank.functions.vectors import DIMENSIONS
from twinrank.models import Embedder, find_tokens
from twinrank.operators.sums import sum_matrices
from twinrank.sources.batch_table import BatchTable

N_FEATURES = 2048
# Index of the bias feature, which is set for every text.
_BASE_FEATURE_INDEX = 0


@dataclass(frozen=True, eq=False)
class LinearEmbedder:
    """A linear model with one vector per feature, usable as the loader in any embedding job."""

    vectors: np.ndarray

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        text: Column,
        n_features: int = N_FEATURES,
        l2_penalty: float = 0.1,
        dims: int = DIMENSIONS,
    ) -> "LinearEmbedder":
        """Fit ``n_features`` vectors on all rows with non-null text and a valid ``embedding``."""
        examples = corpus.select(text.alias("text"), "embedding").dropna(subset="text")

        def accumulate_batch(totals: np.ndarray, batch: pa.RecordBatch) -> None:
            valid_indices, targets = extract_valid_vectors(batch["embedding"], dims)
            featurize = _make_featurizer(n_features)
            texts = batch["text"].take(valid_indices).to_pylist()
            targets /= np.linalg.norm(targets, axis=1, keepdims=True)
            for row_slice in row_slices(len(texts), n_features):
                features = featurize(texts[row_slice])
                totals[:, :n_features] += features.T @ features
                totals[:, n_features:] += features.T @ targets[row_slice].astype(
                    np.float32
                )

        totals = sum_matrices(
            examples, (n_features, n_features + dims), accumulate_batch
        )
        # Avoid ``linalg.solve``: its threaded LU can deadlock in a process that has forked a JVM.
        eigvals, eigvecs = np.linalg.eigh(totals[:, :n_features])
        vectors = (eigvecs / (np.maximum(eigvals, 0) + l2_penalty)) @ (
            eigvecs.T @ totals[:, n_features:]
        )
        return cls(vectors.astype(np.float32))

    def __call__(self) -> Embedder:
        featurize = _make_featurizer(len(self.vectors))
        weights = self.vectors

        def embed(texts: list[str]) -> np.ndarray:
            vectors = np.empty((len(texts), weights.shape[1]), np.float32)
            # Embed one text at a time: a matrix product's rounding would depend on the batch shape.
            for vector, features in zip(vectors, featurize(texts)):
                active_indices = np.flatnonzero(features)
                vector[:] = (
                    weights[active_indices] * features[active_indices, None]
                ).sum(axis=0)
            vectors[~vectors.any(axis=1)] = 1.0
            return vectors

        return embed

    def save(self, store: BatchTable) -> None:
        """Save the model as rows of ``feature, vector``."""
        table = pa.table(
            {"feature": range(len(self.vectors)), "vector": as_lists(self.vectors)}
        )
        store.replace(store.spark.createDataFrame(table))

    @classmethod
    def load(cls, store: BatchTable) -> "LinearEmbedder":
        """Load a saved model."""
        table = store.read().toArrow().sort_by("feature")
        return cls(as_matrix(table["vector"]).astype(np.float32))


def _make_featurizer(n_features: int) -> Callable[[list[str]], np.ndarray]:
    """Return a function encoding each text as a bias of 1 plus L2-normalized hashed lexemes."""

    @functools.lru_cache(1 << 18)
    def hash_token(token: str) -> tuple[int, ...]:
        digest = hashlib.blake2b(stem(token).encode(), digest_size=8).digest()
        return tuple(
            1 + int.from_bytes(half) % (n_features - 1)
            for half in (digest[:4], digest[4:])
        )

    def featurize(texts: list[str]) -> np.ndarray:
        features = np.zeros((len(texts), n_features), np.float32)
        features[:, _BASE_FEATURE_INDEX] = 1.0
        for row, text in zip(features, texts):
            tokens = set(find_tokens(text)) - ENGLISH_STOP_WORDS
            if active_indices := list(set().union(*map(hash_token, tokens))):
                row[active_indices] = len(active_indices) ** -0.5
        return features

    return featurize
