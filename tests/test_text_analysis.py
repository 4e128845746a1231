"""Tests for stemming, tokenization and lexeme positions."""

import itertools

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.awkward_catalogue import write_tables
from tests.support import make_df, rows, run_sql
from twinrank.functions.analysis import Analyzer
from twinrank.functions.stemming import (
    COMPOUND_SUFFIXES,
    DERIVED_SUFFIXES,
    RESIDUAL_SUFFIXES,
    stem,
)
from twinrank.functions.text import normalize_question, strip, tokens, words
from twinrank.models import find_tokens
from twinrank.queries.shared_sql import LEXEME_CTES, STANDING_QUESTION_CTES

# word:stem pairs from the algorithm's published description, plus one example per rule.
STEMS = """
consign:consign consigned:consign consignment:consign consistency:consist consistently:consist
consolation:consol consolatory:consolatori consolidated:consolid consolingly:consol
conspicuously:conspicu conspiracy:conspiraci conspirators:conspir constable:constabl
constancy:constanc knackeries:knackeri knaves:knave kneeling:kneel knees:knee knightly:knight
knitting:knit knives:knive knocker:knocker ties:tie cries:cri gas:gas gaps:gap kiwis:kiwi
caresses:caress luxuriated:luxuri hopping:hop hoping:hope agreed:agre feed:feed cry:cri say:say
generously:generous communism:communism arsenal:arsenal skies:sky dying:die news:news
innings:inning exceeds:exceed yelling:yell boyishly:boyish analogy:analog controlled:control
sensational:sensat relative:relat demonstrative:demonstr adoption:adopt opinion:opinion
reliability:reliabl 4cyl:4cyl coupés:coupé
""".split()


@pytest.mark.parametrize("pair", STEMS)
def test_known_stems(pair):
    word, expected = pair.split(":")
    assert stem(word) == expected


def test_stemmer_matches_sql_reference_for_all_suffixes(tmp_path):
    roots = [
        "",
        "a",
        "y",
        "b",
        "sky",
        "hop",
        "bayy",
        "gener",
        "control",
        "adopt",
        "éléc",
        "out",
    ]
    suffixes = ["", "e", "y", *COMPOUND_SUFFIXES, *DERIVED_SUFFIXES, *RESIDUAL_SUFFIXES]
    endings = ["", "s", "ies", "sses", "ed", "eed", "ing", "ingly", "ly", "ted"]
    synthetic_text = " ".join(map("".join, itertools.product(roots, suffixes, endings)))
    data_dir = write_tables(
        tmp_path, {"questions": [(1, synthetic_text, None, None, None, None)]}
    )
    expected = dict(
        rows(
            run_sql(
                f"WITH {STANDING_QUESTION_CTES}, {LEXEME_CTES} FROM stems", data_dir
            )
        )
    )
    assert {word: stem(word) for word in synthetic_text.split()} == expected


@given(st.text("abcdegilnostuy4é", min_size=1, max_size=12))
def test_stem_is_never_empty_or_longer_than_input(word):
    assert 0 < len(stem(word)) <= len(word)


def collect_lexeme_entries(spark, texts, analyzer):
    texts_df = make_df(spark, "n int, text string", enumerate(texts)).coalesce(1)
    results = (
        texts_df.select("n", analyzer.entries("text").alias("entries"))
        .orderBy("n")
        .collect()
    )
    return [[tuple(entry) for entry in row.entries] for row in results]


def test_stop_words_leave_position_gaps_and_lexemes_are_sorted(spark):
    texts = [None, "Seats of the HEATED seat, 2.5L", "", "the of", "z é 四輪🚗b"]
    assert collect_lexeme_entries(spark, texts, Analyzer()) == [
        [],
        [("2", [6]), ("5l", [7]), ("heat", [4]), ("seat", [1, 5])],
        [],
        [],
        [("b", [4]), ("z", [1]), ("é", [2]), ("四輪", [3])],
    ]


def test_stemming_and_stop_words_can_be_disabled(spark):
    analyzer = Analyzer(frozenset(), stemmer=None)
    assert collect_lexeme_entries(spark, ["the seats"], analyzer) == [
        [("seats", [2]), ("the", [1])]
    ]


def test_all_null_batch_has_no_lexemes(spark):
    assert collect_lexeme_entries(spark, [None, None], Analyzer()) == [[], []]


def test_long_texts_are_not_truncated(spark):
    [entries] = collect_lexeme_entries(spark, ["gear " * 40_000 + "end"], Analyzer())
    assert entries == [("end", [40_001]), ("gear", list(range(1, 40_001)))]


def test_string_helpers_handle_unicode(spark):
    text = " Is (it) a_COUPÉ? x²\u0085"
    result_df = make_df(spark, "t string", [(text,)]).select(
        strip("t"), words(normalize_question("t")), tokens("t")
    )
    assert rows(result_df) == [
        (text[1:-1], ["is", "it", "a_coupé", "x²"], find_tokens(text))
    ]
