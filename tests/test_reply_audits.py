"""Grounding of logged replies. The questions and replies are made up for the test."""

from pyspark.sql import functions as F

from tests.support import make_df, rows
from twinrank.functions.analysis import Analyzer
from twinrank.operators.reply_audits import check_grounding
from twinrank.queries.dataset import Dataset
from twinrank.queries.quality import answer_grounding_check

ANSWERABLE = 1
OFF_TOPIC = 2
WITHOUT_SOURCES = 3
UNKNOWN = 4
CASES = [
    (ANSWERABLE, "The [Avel] offers seat heating.", "grounded", []),
    (ANSWERABLE, "It has warm heated seats.", "grounded", ["warm"]),
    (
        ANSWERABLE,
        "Heated seats and roof rails.\nAlso a jet engine.",
        "ungrounded",
        ["engin", "jet"],
    ),
    (
        ANSWERABLE,
        "Heated seats, roof rails and a jet engine",
        "ungrounded",
        ["engin", "jet"],
    ),
    (ANSWERABLE, "Avel heated seats cost 99,999", "ungrounded", ["99999", "cost"]),
    (
        ANSWERABLE,
        "The Avel has no heated seats",
        "ungrounded",
        ["not heat", "not seat"],
    ),
    (ANSWERABLE, "Its seats are heated, but it doesn't have a hitch.", "grounded", []),
    (ANSWERABLE, "It has a hitch.", "ungrounded", ["hitch"]),
    (ANSWERABLE, "I don't know.", "admitted", []),
    (ANSWERABLE, "I do not know. It flies.", "ungrounded", ["fli"]),
    (ANSWERABLE, " \n", "empty", []),
    (OFF_TOPIC, "The [Avel] has roof rails.", "missed_admission", []),
    (OFF_TOPIC, "The sources do not say.", "admitted", []),
    (WITHOUT_SOURCES, "Roof rails.", "missed_admission", ["rail", "roof"]),
    (UNKNOWN, None, "empty", []),
]


def test_check_grounding_returns_expected_verdicts(spark, either_plan):
    cases = CASES * 20
    replies = make_df(
        spark,
        "reply_id bigint, query_id bigint, reply string",
        [
            (reply_id, query_id, reply)
            for reply_id, (query_id, reply, *_) in enumerate(cases)
        ],
    )
    questions = make_df(
        spark,
        "query_id bigint, question string",
        [
            (ANSWERABLE, "Any heated seat?"),
            (OFF_TOPIC, "Hovercraft?"),
            (WITHOUT_SOURCES, "roof"),
        ],
    )
    sources = make_df(
        spark,
        "query_id bigint, id bigint",
        [(ANSWERABLE, 1), (ANSWERABLE, 1), (OFF_TOPIC, 1), (WITHOUT_SOURCES, None)],
    )
    corpus_rows = [(1, "Avel with heated seats and roof rails; no hitch")]
    corpus = make_df(spark, "id bigint, text string", corpus_rows)
    verdicts = check_grounding(
        replies, questions, sources, corpus, F.col("text"), Analyzer()
    )
    assert rows(
        verdicts.select("reply_id", "verdict", "unsupported_terms", "flagged")
    ) == [
        (reply_id, verdict, terms, verdict in ("ungrounded", "missed_admission"))
        for reply_id, (*_, verdict, terms) in enumerate(cases)
    ]


def test_every_logged_reply_gets_one_verdict(spark, awkward):
    verdicts = answer_grounding_check(spark, awkward).dropna()
    assert rows(verdicts.select("reply_id")) == rows(
        Dataset(spark, awkward).replies.select("reply_id")
    )
