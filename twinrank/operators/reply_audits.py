"""Validate logged model replies against the sources provided in the prompt.

``replies`` has columns ``reply_id, query_id, reply`` and ``sources`` has ``query_id, id``.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinrank.functions.analysis import Analyzer
from twinrank.functions.text import strip
from twinrank.operators.joins import salted_join
from twinrank.operators.prompts import fetch_sources
from twinrank.runtime import materialize, repartition_evenly

_CITATION = r"\[([^\[\]]*+)\]"
_CLAUSE_END = r"(?i)[.!?,;:](?:\s|$)|[\r\n()]|\b(?:and|but|plus|with|while|whereas|although|as well as)\b"
_NEGATION = r"(?i)\b(?:no|not|never|neither|without|lacks?|lacking|cannot|\w+n['’]t)\b"
_DIGIT_GROUPING = r"(?<=\d),(?=\d{3}\b)"
# Marks lexemes that follow a negation in a clause. Lexemes have no spaces, so it cannot collide.
_NEGATION_PREFIX = "not "
_ABSTENTION = (
    r"(?i)\b(?:do(?:es)?(?: not|n['’]t)|can(?: ?not|['’]t)) (?:know|say|tell|find|answer|mention)\b"
    r"|\b(?:no|not enough) information\b"
)
# Extra stop words for replies: they introduce a fact but carry no factual content.
FRAMING_WORDS = frozenset(
    "according also come comes include includes offer offers see source sources yes".split()
)


def check_citations(
    replies: DataFrame, sources: DataFrame, corpus: DataFrame, title_col: str
) -> DataFrame:
    """Count each reply's bracketed citations and how many match none of its source titles.

    ``verdict`` is ``failed`` for a null reply, else ``uncited``, ``unsupported`` or ``supported``.
    Title matching ignores case and surrounding whitespace.
    """
    distinct_sources = sources.select("query_id", "id").distinct()
    titles = (
        fetch_sources(
            distinct_sources, corpus, F.lower(strip(title_col)).alias("cited")
        )
        .select("query_id", "cited", F.lit(True).alias("supported"))
        .distinct()
    )
    citations = replies.select(
        "reply_id",
        "query_id",
        F.col("reply").isNull().alias("failed"),
        F.explode_outer(F.regexp_extract_all("reply", F.lit(_CITATION), 1)).alias(
            "cited"
        ),
    ).withColumn("cited", F.coalesce(F.lower(strip("cited")), F.lit("")))
    is_citation = F.col("cited") != ""
    verdict = (
        F.when(F.col("failed"), "failed")
        .when(F.col("n_citations") == 0, "uncited")
        .when(F.col("n_unsupported") > 0, "unsupported")
        .otherwise("supported")
    )
    return (
        salted_join(citations, titles, ["query_id", "cited"], "reply_id", "left")
        .groupBy("reply_id", "query_id", "failed")
        .agg(
            F.count_if(is_citation).alias("n_citations"),
            F.count_if(is_citation & F.col("supported").isNull()).alias(
                "n_unsupported"
            ),
        )
        .withColumn("verdict", verdict)
        .drop("failed")
    )


def check_grounding(
    replies: DataFrame,
    questions: DataFrame,
    sources: DataFrame,
    corpus: DataFrame,
    source_text: Column,
    analyzer: Analyzer,
    min_support: float = 0.5,
) -> DataFrame:
    """Flag replies that make unsupported claims or fail to abstain on unanswerable questions.

    Replies are split into statements at punctuation and conjunctions, excluding citations and
    abstentions. A statement is ungrounded if it contains a number missing from the sources, or if
    the fraction of its lexemes found in them is at most ``min_support``. Negated lexemes are
    distinct from their plain forms in both replies and sources, and must all be supported.
    ``unsupported_terms`` lists every lexeme missing from the sources. A question is ``answerable``
    if the sources contain any of its lexemes, negated or not.

    ``verdict`` is the first that applies: ``empty`` for a null or blank reply,
    ``missed_admission`` for an unanswerable question without an abstention, ``ungrounded``,
    ``admitted``, ``grounded``. ``flagged`` is true for ``missed_admission`` and ``ungrounded``.
    """
    distinct_sources = sources.select("query_id", "id").distinct()
    source_terms = materialize(
        fetch_sources(distinct_sources, corpus, source_text.alias("text"))
        .select("query_id", F.explode(_split_clauses(F.col("text"))).alias("clause"))
        .select(
            "query_id",
            F.explode(_extract_lexemes_with_negation(F.col("clause"), analyzer)).alias(
                "lexeme"
            ),
        )
        .distinct()
        .withColumn("supported", F.lit(True))
    )
    plain_lexeme = F.replace("lexeme", F.lit(_NEGATION_PREFIX))
    answerable = (
        questions.select(
            "query_id", F.explode(analyzer.lexemes("question")).alias("lexeme")
        )
        .join(source_terms.withColumn("lexeme", plain_lexeme), ["query_id", "lexeme"])
        .select("query_id", F.col("supported").alias("answerable"))
        .distinct()
    )
    reply_terms = materialize(_explode_statement_terms(replies, analyzer))
    reply_stats = materialize(_count_ungrounded(reply_terms, source_terms, min_support))
    verdict = (
        F.when(F.col("is_empty"), "empty")
        .when(~F.col("answerable") & ~F.col("admits_not_knowing"), "missed_admission")
        .when(F.col("n_ungrounded") > 0, "ungrounded")
        .when(F.col("admits_not_knowing"), "admitted")
        .otherwise("grounded")
    )
    return (
        salted_join(reply_stats, answerable, "query_id", "reply_id", "left")
        .fillna({"answerable": False})
        .select(
            "reply_id",
            "query_id",
            "answerable",
            "admits_not_knowing",
            "n_statements",
            "n_ungrounded",
            F.sort_array(F.array_distinct("lacking")).alias("unsupported_terms"),
            verdict.alias("verdict"),
            verdict.isin("missed_admission", "ungrounded").alias("flagged"),
        )
    )


def _count_ungrounded(
    reply_terms: DataFrame, source_terms: DataFrame, min_support: float
) -> DataFrame:
    """Count total and ungrounded statements per reply, and collect the unsupported lexemes."""
    reply_cols = ["reply_id", "query_id", "is_empty", "admits_not_knowing"]
    is_term = F.col("lexeme") != ""
    unsupported = F.when(is_term & F.col("supported").isNull(), F.col("lexeme"))
    n_supported = F.col("n_terms") - F.size("lacking")
    has_low_support = (F.size("lacking") > 0) & (
        n_supported <= F.col("n_terms") * min_support
    )
    lacks_required_term = F.exists(
        "lacking", lambda term: term.startswith(_NEGATION_PREFIX) | term.rlike(r"\p{N}")
    )
    return (
        salted_join(
            reply_terms, source_terms, ["query_id", "lexeme"], "reply_id", "left"
        )
        .repartition("reply_id")
        .groupBy(*reply_cols, "statement_no")
        .agg(
            F.count_if(is_term).alias("n_terms"),
            F.collect_list(unsupported).alias("lacking"),
        )
        .groupBy(*reply_cols)
        .agg(
            F.count_if(F.col("n_terms") > 0).alias("n_statements"),
            F.count_if(has_low_support | lacks_required_term).alias("n_ungrounded"),
            F.flatten(F.collect_list("lacking")).alias("lacking"),
        )
    )


def _explode_statement_terms(replies: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return one row per statement and lexeme, using an empty lexeme for statements with none."""
    claim_analyzer = replace(analyzer, stop_words=analyzer.stop_words | FRAMING_WORDS)
    statements = _split_clauses(F.regexp_replace("reply", _CITATION, " "))
    claim = F.when(~F.col("statement").rlike(_ABSTENTION), F.col("statement"))
    return (
        repartition_evenly(replies.fillna({"reply": ""}), "reply_id")
        .select(
            "reply_id",
            "query_id",
            (strip("reply") == "").alias("is_empty"),
            F.col("reply").rlike(_ABSTENTION).alias("admits_not_knowing"),
            statements.alias("statements"),
        )
        .select(
            "*", F.posexplode_outer("statements").alias("statement_no", "statement")
        )
        .withColumn(
            "lexeme",
            F.explode_outer(_extract_lexemes_with_negation(claim, claim_analyzer)),
        )
        .fillna({"lexeme": ""})
        .drop("statements", "statement")
    )


def _split_clauses(text: Column) -> Column:
    return F.split(F.regexp_replace(text, _DIGIT_GROUPING, ""), _CLAUSE_END)


def _extract_lexemes_with_negation(clause: Column, analyzer: Analyzer) -> Column:
    """Return a clause's lexemes, prefixing those that follow its first negation."""
    affirmed, negated = (
        analyzer.lexemes(F.get(F.split(clause, _NEGATION, 2), i)) for i in (0, 1)
    )
    return F.concat(
        affirmed,
        F.transform(negated, lambda lexeme: F.concat(F.lit(_NEGATION_PREFIX), lexeme)),
    )
