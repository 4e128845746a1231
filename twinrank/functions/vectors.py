"""Expressions over embeddings, which are stored as ``array<float>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSIONS = 256
COSINE = "cosine"
EUCLIDEAN = "euclidean"


def is_valid_vector(vector: Column | str, dims: Column | int = DIMENSIONS) -> Column:
    """Check for a nonzero vector of exactly ``dims`` finite, non-null elements; never null."""
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    # array_contains returns null if it finds no NaN but the array has a null, so this rejects both.
    no_nan_or_null = ~F.array_contains(vector, F.lit(float("nan")).cast("float"))
    is_valid = (
        (F.size(vector) == dims)
        & no_nan_or_null
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    return F.coalesce(is_valid, F.lit(False))


def truncate(vector: Column | str, dims: Column | int = DIMENSIONS) -> Column:
    """Return the first ``dims`` elements without padding or renormalising."""
    return F.slice(vector, 1, dims)


def validate_metric(metric: str) -> str:
    """Return ``metric`` if it is a supported distance metric, otherwise raise ``ValueError``."""
    if metric not in (COSINE, EUCLIDEAN):
        raise ValueError(
            f"The metric must be {COSINE!r} or {EUCLIDEAN!r}, not {metric!r}."
        )
    return metric
