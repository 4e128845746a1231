"""Embed a text column with a user-supplied model, and backfill vectors from logged model output."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinrank.functions.columns import named
from twinrank.functions.matrices import as_lists
from twinrank.functions.vectors import DIMENSIONS, is_valid_vector, truncate
from twinrank.models import EmbedderLoader
from twinrank.operators.joins import salted_repartition
from twinrank.operators.ranking import top_k

TEXTS_PER_CALL = 256


def embed_text_column(
    text: Column, model_loader: EmbedderLoader, dims: int = DIMENSIONS
) -> Column:
    """Embed the full text and truncate the vector to ``dims`` dimensions; null text yields null.

    Texts are deduplicated within each Arrow batch before being sent to the model.
    """

    @F.arrow_udf("array<float>")
    def embed_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        embed = model_loader()
        for batch in batches:
            encoded = batch.dictionary_encode()
            unique_texts = encoded.dictionary.to_pylist()
            vectors = np.empty((len(unique_texts), dims), np.float32)
            for start in range(0, len(unique_texts), TEXTS_PER_CALL):
                request_texts = unique_texts[start : start + TEXTS_PER_CALL]
                response_vectors = [vector[:dims] for vector in embed(request_texts)]
                if [len(vector) for vector in response_vectors] != [dims] * len(
                    request_texts
                ):
                    raise ValueError(
                        f"The model must give each text at least {dims} components."
                    )
                vectors[start : start + len(request_texts)] = response_vectors
            yield as_lists(vectors).take(encoded.indices)

    return embed_texts(text.cast("string"))


def with_embedding(
    df: DataFrame, text_col: str, model_loader: EmbedderLoader, dims: int = DIMENSIONS
) -> DataFrame:
    """Add or replace the ``embedding`` column by embedding ``text_col``, without a shuffle."""
    return df.withColumn(
        "embedding", embed_text_column(named(text_col), model_loader, dims)
    )


def repartition_by_text(df: DataFrame, text_col: str, salt_col: str) -> DataFrame:
    """Co-locate identical texts in the same batches, so each is embedded roughly once.

    This shuffles texts rather than the much larger vectors. Heavily skewed texts are salted
    by ``salt_col``.
    """
    hashed = df.withColumn("_text_hash", F.xxhash64(named(text_col)))
    repartitioned = salted_repartition(hashed, "_text_hash", salt_col)
    return repartitioned.sortWithinPartitions("_text_hash").drop("_text_hash")


def backfill(
    corpus: DataFrame, call_log: DataFrame, dims: int = DIMENSIONS
) -> DataFrame:
    """Replace invalid embeddings with the latest valid output from the model call log.

    ``call_log`` has ``call_id, id, finished_at, raw_vector``. Adds ``embedding_status``: ``kept``,
    ``filled``, or ``missing`` with a null embedding. Only rows with invalid embeddings are joined.
    """
    valid_calls = call_log.withColumn("embedding", truncate("raw_vector", dims)).filter(
        is_valid_vector("embedding", dims)
    )
    latest_calls = top_k(
        valid_calls, ["id"], [F.desc("finished_at"), F.desc("call_id")], 1
    )
    valid_rows = corpus.filter(is_valid_vector("embedding", dims)).withColumn(
        "embedding_status", F.lit("kept")
    )
    status = F.when(F.col("embedding").isNull(), "missing").otherwise("filled")
    return valid_rows.unionByName(
        corpus.filter(~is_valid_vector("embedding", dims))
        .drop("embedding")
        .join(latest_calls.select("id", "embedding"), "id", "left")
        .withColumn("embedding_status", status)
    )
