"""Any-word search: a row matches a question if they share at least one whole word.

There is no stemming, stop-word removal, ranking or limit. Punctuation in row text is preserved.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinrank.functions.columns import fingerprint
from twinrank.functions.text import normalize_question, words
from twinrank.operators.joins import broadcast_or_salted_join, salted_join
from twinrank.runtime import materialize, repartition_evenly

_CHUNK_BITS = 6
CHUNK = 1 << _CHUNK_BITS
# 2^13 registers per sketch give a standard error of about 1.2%.
_SKETCH_PRECISION = 13


def tokenize_question(question: Column | str = "question") -> Column:
    """Return the distinct words of the normalized question."""
    return F.array_distinct(words(normalize_question(question)))


def tokenize_columns(columns: Sequence[Column | str]) -> Column:
    """Return the distinct words across ``columns``, skipping null values."""
    return F.array_distinct(words(F.concat_ws(" ", *columns)))


def get_chunk_id(row_id: Column | str = "id") -> Column:
    """Return a row's chunk id; each chunk covers 64 consecutive row ids."""
    return F.shiftright(row_id, _CHUNK_BITS)


def build_match_bitmasks(
    corpus: DataFrame, questions: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Return ``query_id, chunk, mask``, where bit ``n`` is set if the chunk's ``n``-th id matches.

    Matches can far outnumber rows. Bitmasks allow partial aggregation before the shuffle and
    deduplicate matches, since a row that shares several words with a question sets only one bit.
    """
    row_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("id").bitwiseAND(CHUNK - 1)
    )
    query_words = questions.select(
        "query_id", F.explode(tokenize_question()).alias("word")
    )
    postings = corpus.select("id", F.explode(tokenize_columns(columns)).alias("word"))
    return (
        broadcast_or_salted_join(
            postings.withColumn("chunk", get_chunk_id()), query_words, "word", "chunk"
        )
        .groupBy("query_id", "chunk")
        .agg(F.bit_or(row_bit).alias("mask"))
    )


def find_any_word_matches(
    corpus: DataFrame, questions: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Return one ``query_id, id`` pair per question and row that share a word in ``columns``."""
    return (
        build_match_bitmasks(corpus, questions, columns)
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(CHUNK - 1))))
        .filter(F.getbit("mask", "place") == 1)
        .select("query_id", (F.col("chunk") * CHUNK + F.col("place")).alias("id"))
    )


def count_matches(
    corpus: DataFrame, questions: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Return the exact match count for every question as ``query_id, n_matches``."""
    return (
        build_match_bitmasks(corpus, questions, columns)
        .unionByName(questions.select("query_id"), allowMissingColumns=True)
        .groupBy("query_id")
        .agg(F.coalesce(F.sum(F.bit_count("mask")), F.lit(0)).alias("n_matches"))
    )


def estimate_matches(
    corpus: DataFrame, questions: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Return ``query_id, n_matches``, accurate to a few percent, without enumerating matches.

    Builds a HyperLogLog sketch of the rows containing each query word, then unions the sketches for
    each distinct word set. Cost scales with rows plus questions rather than with their product.
    """
    tokenized = questions.select(
        "query_id", F.sort_array(tokenize_question()).alias("words")
    )
    keyed_queries = materialize(tokenized.withColumn("shared_id", fingerprint("words")))
    word_sets = repartition_evenly(
        keyed_queries.drop("query_id").dropDuplicates(["shared_id"]), "shared_id"
    )
    query_words = word_sets.select("shared_id", F.explode("words").alias("word"))
    vocabulary = keyed_queries.select(F.explode("words").alias("word")).distinct()

    postings = corpus.select("id", F.explode(tokenize_columns(columns)).alias("word"))
    sketches = materialize(
        broadcast_or_salted_join(postings, vocabulary, "word", "id", "left_semi")
        .groupBy("word")
        .agg(F.hll_sketch_agg("id", _SKETCH_PRECISION).alias("sketch"))
    )
    estimates = (
        broadcast_or_salted_join(query_words, sketches, "word", "shared_id")
        .groupBy("shared_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_matches"))
    )
    query_estimates = salted_join(
        keyed_queries.drop("words"), estimates, "shared_id", "query_id", "left"
    )
    return query_estimates.select(
        "query_id", F.coalesce("n_matches", F.lit(0)).alias("n_matches")
    )
