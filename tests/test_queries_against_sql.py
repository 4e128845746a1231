"""Tests that each query with reference SQL in a ``*_sql`` module matches that SQL's result."""

import importlib
import pkgutil

import pytest

import twinrank.queries
from tests.support import (
    LARGE_SCALE_CONF,
    assert_tables_equal,
    data_folder,
    run_sql,
    settings,
)


def get_query_sql_pairs() -> list:
    """Pair each query function with the constant of the same name in its ``*_sql`` module."""
    pairs = []
    for module in pkgutil.iter_modules(twinrank.queries.__path__, "twinrank.queries."):
        if module.name.endswith("_sql") and not module.name.endswith("shared_sql"):
            queries = vars(importlib.import_module(module.name.removesuffix("_sql")))
            for name, statement in vars(importlib.import_module(module.name)).items():
                query = queries.get(name.lower())
                if (
                    name.isupper()
                    and getattr(query, "__module__", None) == queries["__name__"]
                ):
                    pairs.append(pytest.param(query, statement, id=name.lower()))
    return pairs


@pytest.mark.parametrize(("query", "statement"), get_query_sql_pairs())
def test_query_matches_sql_on_sample_data(spark, query, statement):
    data_dir = data_folder("sf0.01")
    assert_tables_equal(query(spark, data_dir), run_sql(statement, data_dir))


@pytest.mark.parametrize(("query", "statement"), get_query_sql_pairs())
def test_query_matches_sql_on_edge_cases_without_broadcast(
    spark, awkward, query, statement
):
    with settings(spark, LARGE_SCALE_CONF):
        assert_tables_equal(query(spark, awkward), run_sql(statement, awkward))
