"""Tests for connected components against a union-find reference."""

import random

from tests.llm.corpus import reference_connected_components
from tests.support import make_df, rows, settings
from twinrank.llm.components import connected_components
from twinrank.runtime import BLOCK_ROWS


def test_path_star_and_random_graphs_match_union_find_across_partitions(spark):
    rng = random.Random(0)
    edges = [
        *((n, n + 1) for n in range(200)),
        *((-1, 1000 + n) for n in range(200)),
        *((rng.randrange(2000, 2300), rng.randrange(2300, 2600)) for _ in range(300)),
        (5, 6),
        (9999, 9999),
    ]
    with settings(spark, {BLOCK_ROWS: "4"}):
        actual = rows(
            connected_components(
                make_df(spark, "a bigint, b bigint", edges).repartition(6)
            )
        )
    expected = reference_connected_components(
        {node for edge in edges[:-1] for node in edge}, edges[:-1]
    )
    assert [node for node, _ in actual] == sorted(expected)
    assert all(expected[node] == expected[component] for node, component in actual)
    assert len({component for _, component in actual}) == len(set(expected.values()))


def test_empty_input_returns_no_rows(spark):
    assert connected_components(make_df(spark, "a bigint, b bigint", [])).isEmpty()
