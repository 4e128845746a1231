"""Audit reports on the searchability of a corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinrank.functions.analysis import Analyzer
from twinrank.functions.text import tokens
from twinrank.functions.vectors import DIMENSIONS, is_valid_vector


def count_unsearchable_rows(
    corpus: DataFrame,
    group_col: str,
    text: Column,
    analyzer: Analyzer,
    dims: int = DIMENSIONS,
) -> DataFrame:
    """Count rows that text search, vector search or both cannot retrieve, per ``group_col``."""
    stop_words = sorted(analyzer.stop_words)
    has_no_terms = ~F.exists(
        tokens(text), lambda token: ~token.isin(stop_words)
    ).eqNullSafe(True)
    flagged = corpus.select(
        group_col,
        has_no_terms.alias("no_text"),
        F.col("embedding").isNull().alias("null_vector"),
        (~is_valid_vector("embedding", dims)).alias("no_vector"),
    )
    return flagged.groupBy(group_col).agg(
        F.count("*").alias("n_rows"),
        F.count_if("no_text").alias("n_no_text"),
        F.count_if("null_vector").alias("n_null_vector"),
        F.count_if(F.col("no_vector") & ~F.col("null_vector")).alias("n_bad_vector"),
        F.count_if(F.col("no_vector") & F.col("no_text")).alias("n_unreachable"),
    )


def vocabulary(
    corpus: DataFrame, questions: DataFrame, text: Column, analyzer: Analyzer
) -> DataFrame:
    """Return each lexeme's document frequency, total corpus occurrences and query frequency."""
    postings = corpus.select(F.inline(analyzer.entries(text)))
    query_lexemes = questions.select(
        F.explode(analyzer.lexemes("question")).alias("lexeme")
    )
    return (
        postings.unionByName(query_lexemes, allowMissingColumns=True)
        .groupBy("lexeme")
        .agg(
            F.count("positions").alias("n_rows"),
            F.sum(F.coalesce(F.array_size("positions"), F.lit(0))).alias(
                "n_occurrences"
            ),
            F.count_if(F.col("positions").isNull()).alias("n_asks"),
        )
    )
