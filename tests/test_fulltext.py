"""Tests for full-text matching, cover density scoring and keyword search variants."""

import random

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_tables_equal, make_df, rows
from twinrank.functions.analysis import Analyzer
from twinrank.operators import fulltext

ANALYZER = Analyzer()


def make_corpus_df(spark, texts):
    return make_df(spark, "id bigint, text string", enumerate(texts))


def make_questions_df(spark, texts):
    return make_df(spark, "query_id bigint, question string", enumerate(texts))


def collect_matches(spark, texts, questions):
    docs = fulltext.documents(make_corpus_df(spark, texts), "text", ANALYZER)
    return rows(
        fulltext.matches(
            docs,
            fulltext.build_term_sets(make_questions_df(spark, questions), ANALYZER),
        )
    )


def get_tile_shuffle_stats(hits):
    """Execute a bulk search and return the columns and row count of each side's tile shuffle."""

    def find_shuffles(node):
        if node.nodeName() == "Exchange" and "tile" in (
            columns := set(node.schema().fieldNames())
        ):
            yield columns - {"tile"}, node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()
        elif node.nodeName().endswith("QueryStage"):
            yield from find_shuffles(node.plan())
        for i in range(node.children().size()):
            yield from find_shuffles(node.children().apply(i))

    hits.collect()
    return list(find_shuffles(hits._jdf.queryExecution().executedPlan().executedPlan()))


def test_closer_and_more_frequent_terms_score_higher(spark):
    expected_scores = {
        "red gear": 0.1,
        "gear red": 0.1,
        "red the gear": 0.05,
        "red bolt bolt gear": 0.1 / 3,
        "red gear red": 0.2,
        "red red gear": 0.1,
    }
    matches = collect_matches(
        spark, [*expected_scores, "red bolt", None], ["Red gears?", "the", None]
    )
    assert [score for *_, score in matches] == pytest.approx(
        list(expected_scores.values())
    )


def test_cover_density_matches_brute_force(spark, either_plan):
    rng = random.Random(1)
    vocabulary = ["b", "c", "d", "f", "g", "h", "the"]
    texts = [rng.choices(vocabulary, k=rng.randint(0, 18)) for _ in range(150)]
    query_terms = [
        set(rng.sample(vocabulary[:-1], size)) for size in (1, 2, 2, 3, 4, 5, 6)
    ]
    expected = [
        (query_id, row_id, n_covers, pytest.approx(score))
        for query_id, terms in enumerate(query_terms)
        for row_id, (n_covers, score) in enumerate(
            brute_force.covers(text, terms) for text in texts
        )
        if n_covers
    ]
    assert (
        collect_matches(spark, map(" ".join, texts), map(" ".join, query_terms))
        == expected
    )


def test_long_document_matches_on_last_lexemes(spark, either_plan):
    text = " ".join(f"w{i}" for i in range(3000))
    assert collect_matches(spark, [text], ["w2999 w2998", "w2999 w3000"]) == [
        (0, 0, 1, 0.1)
    ]


def test_ties_share_rank_and_limit_keeps_lowest_ids(spark):
    corpus = make_corpus_df(spark, ["gear", "gear gear", "gear", "gear gear", "gear"])
    hits = fulltext.keyword_search(
        corpus, make_questions_df(spark, ["gear"]), F.col("text"), ANALYZER, 3
    )
    assert rows(hits.select("id", "keyword_rank")) == [(0, 3), (1, 1), (3, 1)]


def test_bulk_search_matches_keyword_search_with_duplicates(spark, either_plan):
    corpus = make_corpus_df(
        spark, ["red gear", "gear, red", "red gear", "red gear red", None] * 30
    )
    questions = make_questions_df(
        spark, ["red gear", "gears RED", "gear", "blue gear", None] * 20
    )
    args = (corpus, questions, F.col("text"), ANALYZER, 45)
    assert_tables_equal(
        fulltext.bulk_keyword_search(*args), fulltext.keyword_search(*args)
    )


def test_bulk_search_finds_all_matches_with_shared_anchor_terms(spark, either_plan):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(40)]
    texts = [
        [*rng.sample(vocabulary, 12), *["rare"] * (n % 9 == 0)] for n in range(300)
    ]
    query_terms = [
        rng.sample(vocabulary, n % 6) + ["rare"] * (n % 4 > 0) for n in range(200)
    ]
    corpus = make_corpus_df(spark, map(" ".join, texts))
    questions = map(" ".join, query_terms)
    args = (corpus, make_questions_df(spark, questions), F.col("text"), ANALYZER)
    assert_tables_equal(
        fulltext.bulk_keyword_search(*args), fulltext.keyword_search(*args)
    )
    unmatched = {
        frozenset(terms)
        for terms in query_terms
        if not any(map(set(terms).issubset, texts))
    }
    actual = rows(fulltext.find_unmatched_term_sets(*args))
    assert [terms for terms, *_ in actual] == sorted(map(sorted, unmatched))


def test_bulk_search_scores_repeated_terms_without_per_match_rows(
    spark, either_plan, monkeypatch
):
    rng = random.Random(3)
    common = ["b", "c", "d", "f", "the"]
    rare = [f"w{i}" for i in range(300)]
    texts = [rng.choices([*common, word], k=rng.randint(0, 25)) for word in rare * 3]
    query_terms = [
        rng.sample(common, n % 5) + rng.sample(rare, n % 3) for n in range(150)
    ]
    corpus = make_corpus_df(spark, map(" ".join, texts))
    questions = map(" ".join, query_terms)
    args = (corpus, make_questions_df(spark, questions), F.col("text"), ANALYZER)
    expected = fulltext.keyword_search(*args)
    monkeypatch.delattr(fulltext, "matches")
    assert_tables_equal(fulltext.bulk_keyword_search(*args), expected)


@pytest.mark.parametrize(("n_texts", "n_sets"), [(2000, 2), (2, 2000)])
def test_bulk_search_uses_all_cores_without_replicating_larger_side(
    spark, n_texts, n_sets
):
    all_words = " ".join(f"w{i}" for i in range(n_sets))
    corpus = make_corpus_df(spark, [f"gear {all_words} x{i}" for i in range(n_texts)])
    questions = make_questions_df(spark, [f"gear w{i}" for i in range(n_sets)])
    hits = fulltext.bulk_keyword_search(corpus, questions, F.col("text"), ANALYZER)
    shuffle_row_counts = sorted(n_rows for _, n_rows in get_tile_shuffle_stats(hits))
    assert shuffle_row_counts == sorted(
        [2000, 2 * spark.sparkContext.defaultParallelism]
    )


def test_bulk_search_shuffles_deduplicated_raw_texts(spark):
    corpus = make_corpus_df(spark, [f"red gear w{i % 200}" for i in range(600)])
    questions = make_questions_df(spark, ["gears"])
    hits = fulltext.bulk_keyword_search(corpus, questions, F.col("text"), ANALYZER)
    text_shuffle_stats, _ = get_tile_shuffle_stats(hits)
    assert text_shuffle_stats == ({"id", "copies", "text"}, 200)


def test_bulk_search_shuffles_only_terms_column_of_term_sets(spark):
    corpus = make_corpus_df(spark, ["zinc öl gear", "gear öl", "gear"])
    questions = make_questions_df(spark, ["gear öl zinc", "Zinc gears, Öl?", "öl gear"])
    hits = fulltext.bulk_keyword_search(corpus, questions, F.col("text"), ANALYZER)
    _, (columns, _) = get_tile_shuffle_stats(hits)
    assert columns == {"terms"}
    assert rows(hits.select("query_id", "id")) == [(0, 0), (1, 0), (2, 0), (2, 1)]


def test_bulk_search_uses_custom_analyzer(spark, either_plan):
    analyzer = Analyzer(frozenset({"red"}), stemmer=None)
    corpus = make_corpus_df(spark, ["the red gears", "the gear", "The Gears", "red"])
    questions = make_questions_df(spark, ["the gears", "red"])
    hits = fulltext.bulk_keyword_search(corpus, questions, F.col("text"), analyzer)
    assert rows(hits) == [(0, 0, 0.05, 2), (0, 2, 0.1, 1)]


def test_bulk_search_handles_null_empty_and_duplicate_rows(spark, either_plan):
    texts = [
        (1, "red gear"),
        (1, "red gear"),
        (2, None),
        (3, ""),
        (4, "the"),
        (5, "gear the red"),
    ]
    queries = [
        (1, "red gears"),
        (1, "red gears"),
        (2, None),
        (2, "gear"),
        (None, "red"),
        (3, ""),
    ]
    corpus = make_df(spark, "id bigint, text string", texts)
    questions = make_df(spark, "query_id bigint, question string", queries)
    hits = fulltext.bulk_keyword_search(corpus, questions, F.col("text"), ANALYZER)
    single_term_hits = [(1, 0.1, 1), (1, 0.1, 1), (5, 0.1, 1)]
    assert rows(hits) == [
        *((None, *hit) for hit in single_term_hits),
        *[(1, 1, 0.1, 1)] * 4,
        *[(1, 5, 0.05, 3)] * 2,
        *((2, *hit) for hit in single_term_hits),
    ]


@pytest.mark.parametrize("texts", [[], [None], ["the"], ["red"]])
def test_bulk_search_returns_empty_when_nothing_matches(spark, texts):
    tables = make_corpus_df(spark, texts), make_questions_df(spark, ["gear"])
    assert rows(fulltext.bulk_keyword_search(*tables, F.col("text"), ANALYZER)) == []


def test_relaxed_search_drops_unknown_then_most_frequent_terms(spark):
    corpus = make_corpus_df(spark, ["red gear", "red bolt", "red ring", "blue ring"])
    questions = make_questions_df(
        spark, ["red gear", "zzz red blue ring", "gear bolt", "zzz"]
    )
    hits = fulltext.relaxed_search(corpus, questions, F.col("text"), ANALYZER)
    assert rows(hits.select("query_id", "id", "dropped")) == [
        (0, 0, []),
        (1, 3, ["red", "zzz"]),
        (2, 0, ["bolt"]),
    ]
