"""Apply the change feed to the stored catalogue and its derived tables and indexes."""

from pyspark.sql import DataFrame, SparkSession

from twinrank.models import EmbedderLoader, hashing_embedder
from twinrank.plans.hybrid import compute_result_drift
from twinrank.plans.indexes import CorpusTable, EmbeddingTable
from twinrank.queries.dataset import BODY, Dataset
from twinrank.queries.fulltext import build_text_index
from twinrank.queries.vectors import build_vector_index
from twinrank.runtime import make_temp_path


def build_corpus_table(dataset: Dataset) -> CorpusTable:
    """Copy the cars into a new, updatable corpus table in the shared directory."""
    return CorpusTable(dataset.spark, make_temp_path(dataset.spark, "corpus")).build(
        dataset.cars
    )


def corpus_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes into the corpus table."""
    dataset = Dataset(spark, folder)
    return build_corpus_table(dataset).refresh(dataset.changes).table.read()


def embed_refresh(
    spark: SparkSession, folder: str, model: EmbedderLoader = hashing_embedder
) -> DataFrame:
    """Refresh stored embeddings, calling the model only for new and changed descriptions."""
    dataset = Dataset(spark, folder)
    embedding_table = EmbeddingTable(
        spark, make_temp_path(spark, "car-vectors"), BODY, model
    )
    return (
        embedding_table.build(dataset.cars)
        .refresh(dataset.changes)
        .table.read()
        .drop("text_digest")
    )


def postings_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a stored text index and return the postings that changed."""
    dataset = Dataset(spark, folder)
    return build_text_index(dataset).refresh_and_compare(dataset.changes)


def vector_index_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a stored vector index without changing its centroids."""
    dataset = Dataset(spark, folder)
    index = build_vector_index(dataset).refresh(dataset.changes)
    return index.table.read().select("id", "cell_id", "distance")


def search_result_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report which cars enter, leave or stay in each question's hybrid hits after the changes."""
    dataset = Dataset(spark, folder)
    return compute_result_drift(
        dataset.cars, dataset.changes, dataset.questions, dataset.settings
    )
