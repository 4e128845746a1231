"""Embedding jobs over the catalogue. The model defaults to the offline hashing embedder.

When given an ``output`` path, a job persists its embeddings there and resumes from them on rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrank.functions.vectors import truncate
from twinrank.models import EmbedderLoader, hashing_embedder
from twinrank.operators.embedding import backfill
from twinrank.operators.linear_embedder import LinearEmbedder
from twinrank.plans.inference import embed_incrementally
from twinrank.queries.dataset import (
    BODY,
    Dataset,
    rename_to_ask_id,
    build_car_search_text,
)
from twinrank.runtime import make_temp_path
from twinrank.sources import catalog
from twinrank.sources.batch_table import BatchTable


def embed_corpus(
    spark: SparkSession,
    folder: str,
    model: EmbedderLoader = hashing_embedder,
    column: str = BODY,
    output: str = "",
) -> DataFrame:
    """Compute and persist an embedding for each car's description."""
    store = BatchTable(spark, output or make_temp_path(spark, "car-vectors"))
    return embed_incrementally(store, Dataset(spark, folder).cars, "id", column, model)


def embed_questions(
    spark: SparkSession,
    folder: str,
    model: EmbedderLoader = hashing_embedder,
    output: str = "",
) -> DataFrame:
    """Compute and persist an embedding for each logged question."""
    store = BatchTable(spark, output or make_temp_path(spark, "question-vectors"))
    questions = rename_to_ask_id(Dataset(spark, folder).asks("question"))
    return embed_incrementally(store, questions, "ask_id", "question", model)


def embedding_truncate(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate raw model output to the 256 dimensions stored in the corpus."""
    calls = Dataset(spark, folder).table("embedding_calls")
    return calls.select("call_id", "car_id", truncate("raw_vector").alias("embedding"))


def embedding_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing and invalid embeddings in a stored corpus from logged model output."""
    dataset = Dataset(spark, folder)
    calls = dataset.table("embedding_calls").withColumnRenamed("car_id", "id")
    table = catalog.make_temp_table_name(spark, "cars")
    catalog.append(dataset.cars, table)
    catalog.republish(spark, table, lambda cars: backfill(cars, calls))
    return spark.table(table).select(
        "id", F.col("embedding_status").alias("status"), "embedding"
    )


def embedding_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an embedder on the cars, save it, and use it to embed the question log."""
    store = BatchTable.scratch(spark, "embedder")
    LinearEmbedder.fit(Dataset(spark, folder).cars, build_car_search_text()).save(store)
    return embed_questions(spark, folder, LinearEmbedder.load(store))
