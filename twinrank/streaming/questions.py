"""Streaming jobs for question answering, continuous search over saved questions, and term trends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from twinrank.functions.analysis import Analyzer
from twinrank.functions.scoring import quantize_score
from twinrank.models import LanguageModel
from twinrank.operators.fulltext import (
    best_matches,
    documents,
    anchor_on_longest_term,
    build_term_sets,
)
from twinrank.operators.nearest import semantic_search
from twinrank.operators.ranking import top_k, with_rank
from twinrank.plans.answers import build_prompts_from_hits
from twinrank.plans.hybrid import SearchSettings
from twinrank.plans.indexes import TextIndex
from twinrank.plans.inference import answer_incrementally
from twinrank.runtime import materialize
from twinrank.sources.batch_table import BatchTable
from twinrank.streaming.micro_batches import Schedule

_SECONDS_PER_DAY = 86_400


def answer_questions(
    questions: DataFrame,
    corpus: DataFrame,
    settings: SearchSettings,
    model: LanguageModel,
    index_path: str,
    answers: BatchTable,
    schedule: Schedule,
) -> StreamingQuery:
    """Append ``query_id, source_ids, answer, error`` for each incoming question, exactly once.

    The static corpus is indexed once, and the text index at ``index_path`` is reused on restart.
    """
    index = TextIndex(corpus.sparkSession, index_path, settings.text, settings.analyzer)
    if not index.exists():
        index.build(corpus)

    def build_prompts(pending_df: DataFrame) -> DataFrame:
        semantic_hits = semantic_search(
            corpus, pending_df, settings.semantic_k, dims=settings.dims
        )
        hits = settings.fuse(
            semantic_hits, index.search(pending_df, settings.keyword_k)
        )
        return build_prompts_from_hits(pending_df, hits, corpus, settings)

    def answer_batch(batch_df: DataFrame, _: str) -> None:
        deduplicated_df = materialize(batch_df.dropDuplicates(["query_id"]))
        answer_incrementally(
            answers, deduplicated_df, build_prompts, model, ["source_ids"]
        )

    return schedule.start(questions, answer_batch, answers.compact)


def search_arrivals(
    corpus: DataFrame,
    questions: DataFrame,
    settings: SearchSettings,
    lists: BatchTable,
    hits: BatchTable,
    schedule: Schedule,
) -> StreamingQuery:
    """Publish each saved question's fused ``hits`` after every batch of new corpus rows.

    ``lists`` stores the semantic and keyword rankings. Merging them with the batch's top k gives
    the overall top k, so earlier rows are never searched again. Each id must arrive only once.
    """
    term_sets = anchor_on_longest_term(build_term_sets(questions, settings.analyzer))

    def update_rankings(batch_df: DataFrame, batch_name: str) -> None:
        semantic_hits = semantic_search(
            batch_df, questions, settings.semantic_k, dims=settings.dims
        )
        docs = documents(batch_df, settings.text, settings.analyzer)
        keyword_hits = best_matches(docs, term_sets, settings.keyword_k)
        if lists.exists():
            semantic_hits, keyword_hits = _merge_with_stored_rankings(
                semantic_hits, keyword_hits, lists.read(), settings
            )
        lists.replace(
            semantic_hits.unionByName(keyword_hits, allowMissingColumns=True),
            batch_name,
        )
        hits.replace(settings.fuse(*_split_ranked_lists(lists.read())), batch_name)

    return schedule.start(corpus, update_rankings)


class TermTrends:
    """Track the number of distinct questions containing each lexeme per UTC day.

    Each batch appends partial counts, so a question counts toward its day however late it arrives.
    """

    def __init__(
        self, counts_table: BatchTable, seen_ids_table: BatchTable, analyzer: Analyzer
    ):
        self._counts = counts_table
        self._seen = seen_ids_table
        self._analyzer = analyzer

    def follow(self, query_log: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Count lexemes in a ``query_id, asked_at, question`` stream that may contain duplicates."""
        return schedule.start(query_log, self._count, self._compact)

    def read(self) -> DataFrame:
        """Return the current totals as ``ask_date, lexeme, n_asks``."""
        grouped_counts = self._counts.read().groupBy("ask_date", "lexeme")
        return grouped_counts.agg(F.sum("n_asks").alias("n_asks"))

    def _compact(self) -> None:
        self._counts.replace(self.read())
        self._seen.compact()

    def _count(self, batch_df: DataFrame, batch_name: str) -> None:
        deduplicated_df = batch_df.select(
            "query_id", "asked_at", "question"
        ).dropDuplicates(["query_id"])
        new_questions = self._seen.unseen(deduplicated_df, "query_id")
        epoch_day = F.floor(F.unix_seconds("asked_at") / _SECONDS_PER_DAY).cast("int")
        counts = (
            new_questions.select(
                F.date_from_unix_date(epoch_day).alias("ask_date"),
                F.explode(self._analyzer.lexemes("question")).alias("lexeme"),
            )
            .groupBy("ask_date", "lexeme")
            .agg(F.count("*").alias("n_asks"))
        )
        # Write counts before marking ids as seen, or a replay could skip uncounted questions.
        self._counts.append(counts, batch_name)
        self._seen.append(new_questions.select("query_id"), batch_name)


def _split_ranked_lists(stored_rankings: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (
        stored_rankings.select("query_id", "id", "distance", "semantic_rank").dropna(),
        stored_rankings.select("query_id", "id", "text_score", "keyword_rank").dropna(),
    )


def _merge_with_stored_rankings(
    semantic_hits: DataFrame,
    keyword_hits: DataFrame,
    stored_rankings: DataFrame,
    settings: SearchSettings,
) -> tuple[DataFrame, DataFrame]:
    """Merge a batch's semantic and keyword hits with the stored ones and re-rank the top k of each."""
    stored_semantic, stored_keyword = _split_ranked_lists(stored_rankings)
    distance_asc = F.col("distance")
    score_desc = quantize_score("text_score").desc()
    semantic_hits = top_k(
        semantic_hits.unionByName(stored_semantic),
        ["query_id"],
        [distance_asc, "id"],
        settings.semantic_k,
    )
    keyword_hits = top_k(
        keyword_hits.unionByName(stored_keyword),
        ["query_id"],
        [score_desc, "id"],
        settings.keyword_k,
    )
    return (
        with_rank(semantic_hits, distance_asc, "semantic_rank"),
        with_rank(keyword_hits, score_desc, "keyword_rank"),
    )
