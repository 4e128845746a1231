"""Brute-force reference implementations used to verify the library's results."""

import numpy as np
import pyarrow.parquet as pq


def load_valid_vectors(
    data_dir: str, table: str, key: str, column: str = "embedding"
) -> dict:
    """Load a table's non-zero vectors with 256 finite components, indexed by key."""
    vectors = {}
    for row in pq.read_table(
        f"{data_dir}/{table}.parquet", columns=[key, column]
    ).to_pylist():
        vector = np.array(row[column] or [], dtype=float)
        if len(vector) == 256 and np.isfinite(vector).all() and vector.any():
            vectors[row[key]] = vector
    return dict(sorted(vectors.items()))


def distances(vector: np.ndarray, matrix: np.ndarray, metric: str) -> np.ndarray:
    """Return the distance from a vector to each matrix row, rounded to nine decimal places."""
    if metric == "cosine":
        unrounded = 1 - matrix @ vector / (
            np.linalg.norm(matrix, axis=1) * np.linalg.norm(vector)
        )
    else:
        unrounded = np.linalg.norm(matrix - vector, axis=1)
    return np.floor(unrounded * 1e9 + 0.5) / 1e9


def covers(words: list[str], terms: set[str]) -> tuple[int, float]:
    """Count and score the minimal spans containing all terms, by checking every span."""

    def has_all_terms(start: int, end: int) -> bool:
        return terms <= set(words[start:end])

    noise_counts = [
        sum(word not in terms for word in words[start:end])
        for start in range(len(words))
        for end in range(start + 1, len(words) + 1)
        if has_all_terms(start, end)
        and not has_all_terms(start + 1, end)
        and not has_all_terms(start, end - 1)
    ]
    return len(noise_counts), sum(0.1 / (1 + count) for count in noise_counts)


def area_under_curve(scores: np.ndarray, is_positive: np.ndarray) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative, ties counting half."""
    score_diffs = scores[is_positive][:, None] - scores[~is_positive]
    return float((np.sign(score_diffs).mean() + 1) / 2)
