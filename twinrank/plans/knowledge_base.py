"""End-to-end pipeline: load, embed and index a CSV export, then answer questions from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrank.functions.columns import fingerprint, named
from twinrank.functions.vectors import COSINE, EUCLIDEAN
from twinrank.models import EmbedderLoader, LanguageModel
from twinrank.operators.embedding import with_embedding
from twinrank.plans.answers import build_prompts_from_hits
from twinrank.plans.hybrid import SearchSettings
from twinrank.plans.indexes import TextIndex, VectorIndex
from twinrank.plans.inference import answer_incrementally
from twinrank.plans.ingest import EmbeddingConfig, load_csv
from twinrank.runtime import materialize, run_concurrently, repartition_evenly
from twinrank.sources.batch_table import BatchTable
from twinrank.sources.csv_files import read_records


class HybridIndex:
    """A text index and a vector index over the same corpus, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str, settings: SearchSettings):
        self.spark = spark
        self.settings = settings
        self.text = TextIndex(spark, f"{path}/text", settings.text, settings.analyzer)
        self.vectors = VectorIndex(spark, f"{path}/vectors", settings.dims)

    def exists(self) -> bool:
        """Return whether both indexes have been built."""
        return self.text.exists() and self.vectors.exists()

    def build(
        self,
        corpus: DataFrame,
        centroids: DataFrame | None = None,
        metric: str = EUCLIDEAN,
    ) -> "HybridIndex":
        """Build both indexes; ``centroids`` and ``metric`` define the vector index's IVF cells."""
        run_concurrently(
            self.spark,
            lambda: self.text.build(corpus),
            lambda: self.vectors.build(corpus, centroids, metric),
        )
        return self

    def refresh(
        self, changes: DataFrame, batch_name: str | None = None
    ) -> "HybridIndex":
        """Apply a batch of changes to both indexes."""
        self.text.refresh(changes, batch_name)
        self.vectors.refresh(changes, batch_name)
        return self

    def search(self, questions: DataFrame, n_probe: int | None = None) -> DataFrame:
        """Run an index-only hybrid search; exact unless ``n_probe`` limits the cells probed."""
        semantic_hits, keyword_hits = run_concurrently(
            self.spark,
            lambda: self.vectors.search(
                questions, self.settings.semantic_k, n_probe, COSINE
            ),
            lambda: self.text.search(questions, self.settings.keyword_k),
        )
        return self.settings.fuse(semantic_hits, keyword_hits)


def load_and_answer(
    questions: DataFrame,
    *,
    csv_path: str | None,
    table: str,
    settings: SearchSettings,
    embedder: EmbedderLoader,
    model: LanguageModel,
    index_path: str,
    answers: BatchTable,
    load: bool = True,
    n_probe: int | None = None,
) -> DataFrame:
    """Answer ``query_id, question`` rows from a CSV export, with ``source_ids, answer, error``.

    If ``load`` is true, the export overwrites ``table``; otherwise the existing table is used. The
    corpus and questions share one embedder. Indexes and answers are keyed by a content hash of the
    corpus, so they are reused until it changes. The model is not called again for a question that
    is already cached in ``answers`` with the same corpus version, id and text.
    """
    spark = questions.sparkSession
    if load:
        if csv_path is None:
            raise ValueError("Loading needs the path of a CSV export.")
        embedding_config = EmbeddingConfig(settings.body, embedder, settings.dims)
        load_csv(read_records(spark, csv_path), table, embedding_config)
    text_columns = {
        name: named(name).cast("string") for name in (settings.title, settings.body)
    }
    corpus = spark.table(table).withColumns(text_columns)
    version = _digest(corpus.select("id", "embedding", *map(named, text_columns)))
    index = HybridIndex(spark, f"{index_path}/{version}", settings)
    if not index.exists():
        index.build(corpus, metric=COSINE)
    request_key = fingerprint(F.struct(F.lit(version), "query_id", "question"))

    def build_prompts(pending_df: DataFrame) -> DataFrame:
        embedded_df = with_embedding(
            repartition_evenly(pending_df, "query_id"),
            "question",
            embedder,
            settings.dims,
        )
        hits = index.search(materialize(embedded_df), n_probe)
        return build_prompts_from_hits(pending_df, hits, corpus, settings).withColumn(
            "request", request_key
        )

    requests = questions.select("query_id", "question", request_key.alias("request"))
    results = answer_incrementally(
        answers, requests, build_prompts, model, ["query_id", "source_ids"], "request"
    )
    return results.join(requests, "request", "left_semi").drop("request")


def _digest(df: DataFrame) -> str:
    """Return an order-independent content hash of ``df``. Rows must have a unique ``id``."""
    hash_inputs = [F.struct(F.isnull(named(name)), named(name)) for name in df.columns]
    [(n_rows, checksum)] = df.agg(
        F.count("*"), F.hex(F.bit_xor(F.xxhash64(*hash_inputs)))
    ).collect()
    return f"{n_rows}-{checksum or 0}"
