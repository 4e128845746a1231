"""Python worker memory usage does not scale with the size of Spark's input batches."""

import numpy as np

from tests.support import rows
from twinrank.operators.limits import MetadataFilter
from twinrank.operators.nearest import semantic_search


def test_large_vector_batch_is_processed_in_chunks(spark):
    def is_within_chunk_limit(values, bounds):
        return np.full((len(bounds), len(values)), len(values) <= 2048)

    embedding_expr = "array(float(1), float(id / 9000)) AS embedding"
    corpus_df = spark.range(9000, numPartitions=1).selectExpr("id", embedding_expr)
    questions_df = corpus_df.filter("id % 2047 = 1").withColumnRenamed("id", "query_id")
    filters = [MetadataFilter("id", is_within_chunk_limit, "query_id")]
    hits_df = semantic_search(
        corpus_df, questions_df, 1, "euclidean", dims=2, limits=filters
    )
    assert rows(hits_df.select("query_id", "id")) == [
        (key, key) for key in range(1, 9000, 2047)
    ]
