"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from tests.support import data_folder, settings
from twinrank.queries import any_word, changes, fulltext, tables

UNSCALABLE_PLAN_NODES = (
    "SinglePartition",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(query):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            query(spark, data_folder("sf0.001")).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        fulltext.keyword_topk_log,
        any_word.prompt_table_paged,
        any_word.match_count_estimate,
    ],
)
def test_plan_has_no_unscalable_nodes(plan_of, either_plan, query):
    plan = plan_of(query)
    assert [node for node in UNSCALABLE_PLAN_NODES if node in plan] == []


def test_any_word_filter_aggregates_bitmasks_before_shuffle(plan_of):
    plan = plan_of(any_word.keyword_any_filter)
    [shuffle_input] = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert "partial_bit_or" in shuffle_input


def test_merged_table_read_uses_broadcast_anti_join(plan_of):
    assert re.search(r"BroadcastHashJoin.*LeftAnti", plan_of(changes.corpus_upsert))


def test_parameterized_filter_is_pushed_down_to_scan(plan_of):
    assert "GreaterThanOrEqual(model_year,2018)" in plan_of(tables.sql_parameterized)
