"""Tests for top-k, rank fusion and hybrid search settings."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_tables_equal, make_df, rows
from twinrank.operators.ranking import fuse, top_k
from twinrank.plans.hybrid import SearchSettings, hybrid_search
from twinrank.queries.dataset import Dataset


@pytest.mark.parametrize("k", [1, 3, 1200])
def test_top_k_keeps_exactly_k_rows_per_group(spark, k):
    numbers = spark.range(0, 5000, numPartitions=3).withColumn(
        "odd", F.col("id").bitwiseAND(1)
    )
    top_rows = top_k(numbers, ["odd"], [F.desc("id")], k, "place")
    assert rows(top_rows) == [
        (n, n & 1, (4999 - n) // 2 + 1) for n in range(5000 - 2 * k, 5000)
    ]


def test_top_k_rejects_zero_k(spark):
    with pytest.raises(ValueError, match="positive"):
        top_k(spark.range(1), ["id"], ["id"], 0)


def test_fusion_sums_reciprocal_ranks_and_breaks_ties_by_id(spark):
    semantic = make_df(
        spark,
        "query_id int, id int, semantic_rank int",
        [(1, 1, 1), (1, 2, 1), (1, 3, 3)],
    )
    keyword = make_df(
        spark,
        "query_id int, id int, keyword_rank int",
        [(1, 3, 1), (1, 4, 2), (2, 4, 1)],
    )
    assert rows(fuse(semantic, keyword, k=2)) == [
        (1, 1, 1, None, 1 / 61),
        (1, 3, 3, 1, 1 / 63 + 1 / 61),
        (2, 4, None, 1, 1 / 61),
    ]


def test_hybrid_search_uses_custom_settings(spark):
    corpus = make_df(
        spark,
        "id bigint, `lot no.` string, notes string, embedding array<float>",
        [
            (1, "red", None, [1.0, 0.0]),
            (2, "red", "gear", [1.0, 1.0]),
            (3, "red", "red", None),
            (4, "red", "bolt", [0.0, 1.0]),
        ],
    )
    questions = make_df(
        spark,
        "query_id bigint, question string, embedding array<float>",
        [(7, "red", [1.0, 0.0])],
    )
    search_settings = SearchSettings(
        "lot no.",
        "notes",
        semantic_k=2,
        keyword_k=2,
        fused_k=2,
        fusion_constant=1,
        dims=2,
    )
    assert rows(hybrid_search(corpus, questions, search_settings)) == [
        (7, 1, 1, None, 1 / 2),
        (7, 2, 2, 2, 2 / 3),
    ]


def test_single_question_hits_match_batch_hits(spark, awkward):
    dataset = Dataset(spark, awkward)
    batch_hits = hybrid_search(
        dataset.cars, dataset.questions, dataset.settings
    ).filter("query_id = 2")
    single_hits = hybrid_search(
        dataset.cars.repartition(7),
        dataset.questions.filter("query_id = 2"),
        dataset.settings,
    )
    assert_tables_equal(single_hits, batch_hits)
