"""Tests comparing approximate results with exact results."""

import collections
import logging

import numpy as np
import pytest

from tests import brute_force
from tests.support import data_folder, rows, run_sql, settings
from twinrank.queries.any_word import match_count_estimate
from twinrank.queries.shared_sql import LOGGED_QUESTION_CTES, WORD_MATCH_CTE


def validate_and_measure_recall(
    result, query_vectors, corpus, k, metric, skip_self=False
):
    """Validate neighbor counts and distances against brute force, and return recall@k."""
    hits_by_query = collections.defaultdict(dict)
    for query_id, row_id, distance, *_ in rows(result):
        assert row_id not in hits_by_query[query_id]
        hits_by_query[query_id][row_id] = distance
    assert hits_by_query.keys() == query_vectors.keys()

    matrix = np.array(list(corpus.values()))
    index_by_id = {key: n for n, key in enumerate(corpus)}
    in_top_k = []
    for query_id, hits in hits_by_query.items():
        exact_distances = brute_force.distances(query_vectors[query_id], matrix, metric)
        if skip_self:
            exact_distances[index_by_id[query_id]] = np.inf
        assert len(hits) == min(k, np.isfinite(exact_distances).sum())
        hit_distances = exact_distances[[index_by_id[row_id] for row_id in hits]]
        np.testing.assert_allclose(
            list(hits.values()), hit_distances, atol=1.1e-9, rtol=0
        )
        in_top_k.extend(hit_distances <= np.sort(exact_distances)[len(hits) - 1])
    return np.mean(in_top_k)


@pytest.fixture(params=["sf0.01", "awkward"])
def folder(request, awkward):
    return awkward if request.param == "awkward" else data_folder(request.param)


def test_match_count_estimates_are_within_tolerance(spark, folder, either_plan):
    count_sql = f"""WITH {LOGGED_QUESTION_CTES}, {WORD_MATCH_CTE}
        SELECT query_id, count(id)
        FROM asked LEFT JOIN word_matches USING (query_id) GROUP BY ALL"""
    exact = rows(run_sql(count_sql, folder))
    estimated = rows(match_count_estimate(spark, folder))
    assert [query_id for query_id, _ in estimated] == [
        query_id for query_id, _ in exact
    ]
    for (_, estimate), (_, count) in zip(estimated, exact):
        assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)
