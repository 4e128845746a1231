"""Streaming jobs over the catalogue's feeds. Each runs until all available input is processed.

Given an ``output`` path, a job stores its tables and checkpoint there. A rerun resumes from the
checkpoint and processes only the remaining input.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from twinrank.models import EmbedderLoader, LanguageModel, hashing_embedder
from twinrank.plans.indexes import CorpusTable, TextIndex, VectorIndex
from twinrank.plans.ingest import EmbeddingConfig
from twinrank.queries.answers import CITING_MODEL
from twinrank.queries.dataset import BODY, CAR_TYPES, Dataset, build_car_search_text
from twinrank.runtime import make_temp_path
from twinrank.sources.batch_table import BatchTable
from twinrank.streaming.corpus import (
    alert_on_matches,
    embed_changes,
    keep_current,
    load_records,
)
from twinrank.streaming.micro_batches import Schedule
from twinrank.streaming.questions import TermTrends, answer_questions, search_arrivals


def stream_ingest_csv(spark: SparkSession, folder: str, output: str = "") -> DataFrame:
    """Load CSV records into a typed table as they arrive."""
    dataset = Dataset(spark, folder)
    job_dir = _JobDirectory(spark, output)
    table = job_dir.table("cars")
    job_dir.drain(
        load_records,
        dataset.stream("csv_lines"),
        CAR_TYPES,
        table,
        job_dir.table("quarantine"),
    )
    return table.read()


def stream_corpus_upsert(
    spark: SparkSession, folder: str, output: str = ""
) -> DataFrame:
    """Merge the change stream into the corpus and return each car with its latest change ID."""
    dataset = Dataset(spark, folder)
    job_dir = _JobDirectory(spark, output)
    corpus = CorpusTable(spark, job_dir.path("corpus"))
    if not corpus.exists():
        corpus.build(dataset.cars)
    job_dir.drain(keep_current, _read_change_stream(dataset), corpus)
    return corpus.table.read("change_id").select("id", "change_id", *CAR_TYPES)


def stream_text_index(spark: SparkSession, folder: str, output: str = "") -> DataFrame:
    """Apply the change stream to the stored text index and return its postings."""
    dataset = Dataset(spark, folder)
    job_dir = _JobDirectory(spark, output)
    index = TextIndex(
        spark, job_dir.path("index"), build_car_search_text(), dataset.analyzer
    )
    if not index.exists():
        index.build(dataset.cars)
    job_dir.drain(keep_current, _read_change_stream(dataset), index)
    return index.table.read()


def stream_vector_index(
    spark: SparkSession, folder: str, output: str = ""
) -> DataFrame:
    """Apply the change stream to the stored vector index and return its cell assignments."""
    dataset = Dataset(spark, folder)
    job_dir = _JobDirectory(spark, output)
    index = VectorIndex(spark, job_dir.path("index"))
    if not index.exists():
        index.build(dataset.cars, dataset.table("cell_centers"))
    job_dir.drain(keep_current, _read_change_stream(dataset), index)
    return index.table.read().select("id", "cell_id", "distance")


def stream_embed_changes(
    spark: SparkSession,
    folder: str,
    model: EmbedderLoader = hashing_embedder,
    output: str = "",
) -> DataFrame:
    """Embed the description of each change as it arrives."""
    dataset = Dataset(spark, folder)
    job_dir = _JobDirectory(spark, output)
    table = job_dir.table("vectors")
    job_dir.drain(
        embed_changes, _read_change_stream(dataset), EmbeddingConfig(BODY, model), table
    )
    return table.read().withColumnRenamed("id", "car_id")


def stream_match_alerts(
    spark: SparkSession, folder: str, output: str = ""
) -> DataFrame:
    """Emit an alert whenever an incoming change matches a standing question."""
    dataset = Dataset(spark, folder)
    job_dir = _JobDirectory(spark, output)
    alerts = job_dir.table("alerts")
    job_dir.drain(
        alert_on_matches,
        _read_change_stream(dataset),
        dataset.questions,
        build_car_search_text(),
        dataset.analyzer,
        alerts,
    )
    return alerts.read().withColumnRenamed("id", "car_id")


def stream_hybrid_answer(
    spark: SparkSession,
    folder: str,
    model: LanguageModel = CITING_MODEL,
    output: str = "",
) -> DataFrame:
    """Answer incoming questions using hybrid search over the cars."""
    dataset = Dataset(spark, folder)
    job_dir = _JobDirectory(spark, output)
    questions = dataset.stream("questions")
    index_path = job_dir.path("index")
    answers = job_dir.table("answers")
    job_dir.drain(
        answer_questions,
        questions,
        dataset.cars,
        dataset.settings,
        model,
        index_path,
        answers,
    )
    return answers.read()


def stream_standing_search(
    spark: SparkSession, folder: str, output: str = ""
) -> DataFrame:
    """Incrementally update each standing question's hybrid search results as cars arrive."""
    dataset = Dataset(spark, folder)
    job_dir = _JobDirectory(spark, output)
    candidate_lists = job_dir.table("lists")
    hits = job_dir.table("hits")
    job_dir.drain(
        search_arrivals,
        dataset.stream("cars"),
        dataset.questions,
        dataset.settings,
        candidate_lists,
        hits,
    )
    return hits.read()


def stream_question_trends(
    spark: SparkSession, folder: str, output: str = ""
) -> DataFrame:
    """Compute daily lexeme counts from the stream of logged questions."""
    dataset = Dataset(spark, folder)
    job_dir = _JobDirectory(spark, output)
    trends = TermTrends(
        job_dir.table("trends"), job_dir.table("counted"), dataset.analyzer
    )
    job_dir.drain(
        trends.follow,
        dataset.stream("question_log").withColumnRenamed("ask_id", "query_id"),
    )
    return trends.read()


def _read_change_stream(dataset: Dataset) -> DataFrame:
    return dataset.stream("car_changes").withColumnRenamed("car_id", "id")


class _JobDirectory:
    """A job's working directory: ``output`` if given, else a new temp path on shared storage."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._root = output or make_temp_path(spark, "stream")

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def table(self, name: str) -> BatchTable:
        return BatchTable(self._spark, self.path(name))

    def drain(self, start_query: Callable[..., StreamingQuery], *args: object) -> None:
        """Start a streaming query and block until it has processed all available input."""
        start_query(*args, Schedule(self.path("progress"))).awaitTermination()
