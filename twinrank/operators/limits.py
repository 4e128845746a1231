"""Per-question metadata filters that restrict which corpus rows a search may return."""

import functools
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MetadataFilter:
    """Keep rows where ``compare(row[column], question[bound])``, e.g. with ``operator.ge``.

    A null bound disables the filter. Otherwise a null or NaN on either side excludes the row.
    """

    column: str
    compare: Callable
    bound: str


def get_filter_columns(
    corpus: DataFrame, filters: Sequence[MetadataFilter]
) -> list[Column]:
    """Return the corpus columns required by ``admitted`` and ``build_filter_mask``."""
    return [
        _nan_as_null(corpus, spec.column).alias(f"_value_{i}")
        for i, spec in enumerate(filters)
    ]


def get_bound_columns(
    questions: DataFrame, filters: Sequence[MetadataFilter]
) -> list[Column]:
    """Return the question columns required by ``admitted`` and ``build_filter_mask``."""
    columns = []
    for i, spec in enumerate(filters):
        columns.append(_nan_as_null(questions, spec.bound).alias(f"_bound_{i}"))
        columns.append(F.col(spec.bound).isNull().alias(f"_open_{i}"))
    return columns


def admitted(filters: Sequence[MetadataFilter]) -> Column:
    """Combine the filters into one predicate on joined question and corpus rows."""
    conditions = (
        F.col(f"_open_{i}") | spec.compare(F.col(f"_value_{i}"), F.col(f"_bound_{i}"))
        for i, spec in enumerate(filters)
    )
    return functools.reduce(operator.and_, conditions, F.lit(True))


def build_filter_mask(
    filters: Sequence[MetadataFilter],
    questions: pa.Table,
    question_indices: np.ndarray,
    docs: pa.Table,
) -> np.ndarray | None:
    """Evaluate the filters as a boolean mask, for use inside a task.

    The mask has shape ``(len(question_indices), len(docs))``. Returns ``None`` without filters.
    """
    mask = None
    for i, spec in enumerate(filters):
        bounds, values = _compute_joint_ranks(
            questions[f"_bound_{i}"].take(question_indices), docs[f"_value_{i}"]
        )
        bounds = bounds[:, None]
        passes_filter = (
            spec.compare(values, bounds) & ~np.isnan(values) & ~np.isnan(bounds)
        )
        passes_filter |= questions[f"_open_{i}"].to_numpy()[question_indices, None]
        mask = passes_filter if mask is None else mask & passes_filter
    return mask


def _compute_joint_ranks(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> list[np.ndarray]:
    """Dense-rank both columns together so any type compares numerically; nulls become NaN."""
    tables = [pa.table({"value": left}), pa.table({"value": right})]
    combined = pa.concat_tables(tables, promote_options="permissive")["value"]
    ranks = np.where(combined.is_valid(), pc.rank(combined, tiebreaker="dense"), np.nan)
    return np.split(ranks, [len(left)])


def _nan_as_null(df: DataFrame, col_name: str) -> Column:
    if dict(df.dtypes)[col_name] in ("float", "double"):
        return F.when(~F.isnan(col_name), F.col(col_name))
    return F.col(col_name)
