"""Tests for any-word matching."""

from tests.support import make_df, rows
from twinrank.operators.any_word import find_any_word_matches, count_matches

CORPUS = [
    (1, "Avel", "Premium Sedan (2.4L 4cyl)"),
    (2, "Avel", "sedan 4cyl 6M"),
    (3, None, "Sedan, Premium"),
    (4, "Land Borun", None),
]
EXPECTED_MATCHES = {
    "Premium?": [1, 3],
    "sedan": [1, 2],
    "(2.4L)": [],
    "4cyl": [2],
    "borun or AVEL": [1, 2, 4],
    "avel sedan sedan": [1, 2],
    "?": [],
    None: [],
}


def test_matches_whole_words_preserving_corpus_punctuation(spark, either_plan):
    corpus = make_df(spark, "id bigint, make string, notes string", CORPUS)
    questions = make_df(
        spark, "query_id bigint, question string", enumerate(EXPECTED_MATCHES)
    )
    expected = list(enumerate(EXPECTED_MATCHES.values()))
    assert rows(find_any_word_matches(corpus, questions, ["make", "notes"])) == [
        (query_id, row_id) for query_id, row_ids in expected for row_id in row_ids
    ]
    assert rows(count_matches(corpus, questions, ["make", "notes"])) == [
        (query_id, len(row_ids)) for query_id, row_ids in expected
    ]


def test_bitmasks_support_full_64_bit_id_range(spark):
    ids = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**40 + 63, 2**63 - 1]
    corpus = make_df(
        spark, "id bigint, text string", [(row_id, "gear") for row_id in ids]
    )
    questions = make_df(spark, "query_id bigint, question string", [(1, "gear")])
    assert rows(find_any_word_matches(corpus, questions, ["text"])) == [
        (1, row_id) for row_id in ids
    ]
    assert rows(count_matches(corpus, questions, ["text"])) == [(1, len(ids))]
