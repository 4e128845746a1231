"""Row-wise distances between two vector columns."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from twinrank.functions.matrices import paired_distances, extract_valid_vectors
from twinrank.functions.vectors import COSINE, DIMENSIONS, EUCLIDEAN


def cosine_distance(
    left: Column | str, right: Column | str, dims: int = DIMENSIONS
) -> Column:
    """Compute 1 - cosine similarity in double precision; null if either vector is invalid."""
    return _make_distance_udf(COSINE, dims)(left, right)


def euclidean_distance(
    left: Column | str, right: Column | str, dims: int = DIMENSIONS
) -> Column:
    """Compute the Euclidean distance in double precision; null if either vector is invalid."""
    return _make_distance_udf(EUCLIDEAN, dims)(left, right)


def _make_distance_udf(metric: str, dims: int) -> Callable[..., Column]:
    @F.arrow_udf("double")
    def vector_distance(left: pa.Array, right: pa.Array) -> pa.Array:
        left_rows, left_matrix = extract_valid_vectors(left, dims)
        right_rows, right_matrix = extract_valid_vectors(right, dims)
        valid_rows, left_idx, right_idx = np.intersect1d(
            left_rows, right_rows, return_indices=True
        )
        distances = np.full(len(left), np.nan)
        distances[valid_rows] = paired_distances(
            left_matrix[left_idx], right_matrix[right_idx], metric
        )
        return pa.array(distances, mask=np.isnan(distances))

    return vector_distance
