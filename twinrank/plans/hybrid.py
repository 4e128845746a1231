"""Hybrid search: combine cosine and full-text rankings with reciprocal rank fusion (RRF)."""

import operator
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinrank.functions.analysis import Analyzer
from twinrank.functions.columns import named
from twinrank.functions.text import search_text
from twinrank.functions.vectors import DIMENSIONS
from twinrank.operators.approximate import (
    DEFAULT_ACCURACY,
    Accuracy,
    approximate_search,
)
from twinrank.operators.changes import build_versioned_rows
from twinrank.operators.fulltext import bulk_keyword_search, keyword_search
from twinrank.operators.limits import MetadataFilter
from twinrank.operators.nearest import semantic_search
from twinrank.operators.ranking import RRF_K, DEFAULT_TOP_K, fuse
from twinrank.runtime import run_concurrently


@dataclass(frozen=True)
class SearchSettings:
    """Hybrid search configuration: searched columns, top-k sizes and fusion parameters."""

    title: str
    body: str
    analyzer: Analyzer = field(default_factory=Analyzer)
    semantic_k: int = DEFAULT_TOP_K
    keyword_k: int = DEFAULT_TOP_K
    fused_k: int = DEFAULT_TOP_K
    fusion_constant: int = RRF_K
    dims: int = DIMENSIONS

    @property
    def text(self) -> Column:
        """The searchable text of a corpus row."""
        return search_text(named(self.title), named(self.body))

    def fuse(self, semantic: DataFrame, keyword: DataFrame) -> DataFrame:
        """Fuse two ranked lists using these settings."""
        return fuse(semantic, keyword, self.fused_k, self.fusion_constant)


def retrieve_ranked_lists(
    corpus: DataFrame,
    questions: DataFrame,
    settings: SearchSettings,
    filters: tuple[MetadataFilter, ...] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return the exact semantic and keyword rankings for each question."""
    text = settings.text
    analyzer = settings.analyzer
    dims = settings.dims
    return run_concurrently(
        corpus.sparkSession,
        lambda: semantic_search(
            corpus, questions, settings.semantic_k, dims=dims, limits=filters
        ),
        lambda: keyword_search(
            corpus, questions, text, analyzer, settings.keyword_k, filters
        ),
    )


def hybrid_search(
    corpus: DataFrame,
    questions: DataFrame,
    settings: SearchSettings,
    filters: tuple[MetadataFilter, ...] = (),
) -> DataFrame:
    """Return the top hits per question as ``query_id, id, semantic_rank, keyword_rank, score``.

    ``corpus`` requires ``id``, ``embedding`` and the title and body columns; ``questions`` requires
    ``query_id, question, embedding``. ``filters`` apply before top-k selection, and ids must be
    unique among the rows that pass a question's filters. If the questions are small enough to
    broadcast, each corpus column is read once and the corpus is not shuffled.
    """
    return settings.fuse(*retrieve_ranked_lists(corpus, questions, settings, filters))


def bulk_hybrid_search(
    corpus: DataFrame,
    questions: DataFrame,
    settings: SearchSettings,
    accuracy: Accuracy = DEFAULT_ACCURACY,
) -> DataFrame:
    """Fuse exact keyword search and approximate semantic search for a full question log."""
    text, analyzer = settings.text, settings.analyzer
    semantic, keyword = run_concurrently(
        corpus.sparkSession,
        lambda: approximate_search(
            corpus,
            questions,
            settings.semantic_k,
            dims=settings.dims,
            accuracy=accuracy,
        ),
        lambda: bulk_keyword_search(
            corpus, questions, text, analyzer, settings.keyword_k
        ),
    )
    return settings.fuse(semantic, keyword)


def compute_result_drift(
    corpus: DataFrame,
    changes: DataFrame,
    questions: DataFrame,
    settings: SearchSettings,
) -> DataFrame:
    """Compare search hits before and after applying ``changes``.

    Returns ``query_id, id, score_before, score_after, status``. Each question runs against both
    corpus versions in a single search, so unchanged rows are read and analysed only once.
    """
    version_filters = (
        MetadataFilter("first_version", operator.le, "version"),
        MetadataFilter("last_version", operator.ge, "version"),
    )
    versioned_questions = questions.withColumn("version", F.explode(F.lit([0, 1])))
    versioned_questions = versioned_questions.withColumn(
        "query_id", F.struct("query_id", "version")
    )
    hits = hybrid_search(
        build_versioned_rows(corpus, changes),
        versioned_questions,
        settings,
        version_filters,
    )

    def get_version_score(version: int) -> Column:
        return F.max(F.when(F.col("version") == version, F.col("score")))

    status = (
        F.when(F.col("score_before").isNull(), "entered")
        .when(F.col("score_after").isNull(), "left")
        .otherwise("stayed")
    )
    return (
        hits.select("query_id.*", "id", "score")
        .groupBy("query_id", "id")
        .agg(
            get_version_score(0).alias("score_before"),
            get_version_score(1).alias("score_after"),
        )
        .withColumn("status", status)
    )
