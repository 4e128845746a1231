"""Top-k per group, ranking with ties and reciprocal rank fusion (RRF)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinrank.functions.scoring import quantize_score, reciprocal_rank

# The number of hits per retriever and after fusion, and the RRF rank constant.
DEFAULT_TOP_K = 20
RRF_K = 60


def top_k(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
    row_number_col: str | None = None,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``row_number_col`` if given.

    Spark limits every input partition to ``k`` rows per group before the shuffle, so no task
    receives an entire skewed group. It skips this optimization for a large ``k``, in which case
    the per-partition limit is applied explicitly.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}.")

    def limit_per_group(
        input_df: DataFrame, partition_by: Sequence[Column | str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return input_df.withColumn("_place", row_number).filter(F.col("_place") <= k)

    if k >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df.withColumn("_part", F.spark_partition_id()), [*group_by, "_part"]
        ).drop("_part")
    top_rows = limit_per_group(df, group_by)
    return (
        top_rows.withColumnRenamed("_place", row_number_col)
        if row_number_col
        else top_rows.drop("_place")
    )


def with_rank(hits: DataFrame, order_by: Column, output_col: str) -> DataFrame:
    """Rank each question's hits; ties share a rank and leave a gap.

    Ranks are the same before and after a top-k filter, since it retains every higher-ranked row.
    """
    return hits.withColumn(
        output_col, F.rank().over(Window.partitionBy("query_id").orderBy(order_by))
    )


def order_by_score_desc(score_col: str) -> list[Column]:
    """Return the sort keys for hits: descending score at nine decimals, then ascending id."""
    return [quantize_score(score_col).desc(), F.col("id")]


def align_ranks(semantic_hits: DataFrame, keyword_hits: DataFrame) -> DataFrame:
    """Full outer join both hit lists into ``query_id, id, semantic_rank, keyword_rank``.

    Implemented as a union partitioned by question, so the downstream top-k needs no second shuffle.
    """
    return (
        semantic_hits.select("query_id", "id", "semantic_rank")
        .unionByName(
            keyword_hits.select("query_id", "id", "keyword_rank"),
            allowMissingColumns=True,
        )
        .repartition("query_id")
        .groupBy("query_id", "id")
        .agg(
            *(
                F.min(rank_col).alias(rank_col)
                for rank_col in ("semantic_rank", "keyword_rank")
            )
        )
    )


def with_rrf_score(candidates: DataFrame, rrf_k: int = RRF_K) -> DataFrame:
    """Add ``score``, the sum of ``1 / (rrf_k + rank)`` (Cormack, Clarke and Büttcher, 2009)."""
    semantic_score = reciprocal_rank(F.col("semantic_rank"), rrf_k)
    keyword_score = reciprocal_rank(F.col("keyword_rank"), rrf_k)
    return candidates.withColumn("score", semantic_score + keyword_score)


def fuse(
    semantic_hits: DataFrame,
    keyword_hits: DataFrame,
    k: int = DEFAULT_TOP_K,
    rrf_k: int = RRF_K,
) -> DataFrame:
    """Return each question's top ``k`` hits from both lists, with both ranks and the RRF ``score``."""
    scored = with_rrf_score(align_ranks(semantic_hits, keyword_hits), rrf_k)
    return top_k(scored, ["query_id"], order_by_score_desc("score"), k)
