"""Incrementally maintained materialized views of a corpus: rows, postings, cells and vectors.

Each view is built once from the full corpus and then updated by ``refresh``, which analyses,
embeds and writes only the changed rows.
"""

import functools
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrank.functions.analysis import Analyzer
from twinrank.functions.columns import named
from twinrank.functions.vectors import DIMENSIONS, EUCLIDEAN
from twinrank.models import EmbedderLoader
from twinrank.operators import fulltext
from twinrank.operators.cell_tree import CellTree, by_region
from twinrank.operators.cells import Cells, by_cell
from twinrank.operators.changes import CDC_COLUMNS, get_latest_changes
from twinrank.operators.embedding import (
    embed_text_column,
    repartition_by_text,
    with_embedding,
)
from twinrank.operators.joins import broadcast_if_small, broadcast_or_salted_join
from twinrank.operators.keys import validate_primary_key
from twinrank.operators.nearest import nearest, semantic_search
from twinrank.operators.ranking import DEFAULT_TOP_K, with_rank
from twinrank.runtime import repartition_evenly
from twinrank.sources.batch_table import BatchTable
from twinrank.sources.merged_table import MERGE_METADATA_SCHEMA, MergedTable

N_PROBE = 8
# Maximum number of lexemes or cell ids to push down as an IN filter for file skipping.
_MAX_PUSHDOWN_VALUES = 1000
_VECTOR_INDEX_SCHEMA = f"id bigint, embedding array<float>, distance double, {MERGE_METADATA_SCHEMA}, cell_id bigint"


class CorpusTable:
    """Table of corpus rows, keyed by a unique, non-null ``id``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergedTable(BatchTable(spark, path))

    def build(self, corpus: DataFrame) -> "CorpusTable":
        """Validate the primary key and store the corpus."""
        validate_primary_key(corpus, "id")
        self.table.create(corpus)
        return self

    def exists(self) -> bool:
        """Return whether the corpus has been stored."""
        return self.table.store.exists()

    def refresh(
        self, changes: DataFrame, batch_name: str | None = None
    ) -> "CorpusTable":
        """Merge inserts, updates and deletes."""
        self.table.merge(get_latest_changes(changes), batch_name)
        return self


class TextIndex:
    """Inverted index of ``id, lexeme, positions``, with each file sorted by lexeme.

    It must be reopened with the same ``text`` and ``analyzer`` that it was built with.
    """

    def __init__(
        self, spark: SparkSession, path: str, text: Column, analyzer: Analyzer
    ):
        self.text = text
        self.analyzer = analyzer
        self.table = MergedTable(
            BatchTable(spark, path), lambda df: df.sortWithinPartitions("lexeme", "id")
        )

    def build(self, corpus: DataFrame) -> "TextIndex":
        """Analyse the whole corpus and store its postings, without a shuffle."""
        self.table.create(
            fulltext.build_postings(
                fulltext.documents(corpus, self.text, self.analyzer)
            )
        )
        return self

    def exists(self) -> bool:
        """Return whether the index has been built."""
        return self.table.store.exists()

    def refresh(self, changes: DataFrame, batch_name: str | None = None) -> "TextIndex":
        """Analyse only the changed rows and replace their postings."""
        entries = self.analyzer.entries(F.when(~F.col("deleted"), self.text))
        changed = get_latest_changes(changes).select(
            "id", *CDC_COLUMNS, entries.alias("entries")
        )
        postings = changed.select("id", F.inline_outer("entries"), *CDC_COLUMNS)
        self.table.merge(
            postings.withColumn("deleted", F.col("lexeme").isNull()), batch_name
        )
        return self

    def refresh_and_compare(self, changes: DataFrame) -> DataFrame:
        """Refresh the index and return the diff as ``id, lexeme, old_positions, new_positions``."""
        changed_ids = broadcast_if_small(changes.select("id").distinct())

        def select_changed(postings: DataFrame, alias: str) -> DataFrame:
            return postings.join(changed_ids, "id", "left_semi").withColumnRenamed(
                "positions", alias
            )

        before = select_changed(self.table.read(), "old_positions")
        after = select_changed(
            self.refresh(changes).table.read_merged(), "new_positions"
        )
        joined = before.join(after, ["id", "lexeme"], "full")
        return joined.filter(~F.col("old_positions").eqNullSafe(F.col("new_positions")))

    def search(self, questions: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return the top ``k`` matches per question, identical to those of ``keyword_search``."""
        return fulltext.best_matches(*self._documents_and_sets(questions), k)

    def matches(self, questions: DataFrame) -> DataFrame:
        """Return all matches for each question, with their cover density scores."""
        return fulltext.matches(*self._documents_and_sets(questions))

    def _documents_and_sets(self, questions: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return documents rebuilt from only the query lexemes' postings, and the term sets."""
        term_sets = fulltext.build_term_sets(questions, self.analyzer)
        query_lexemes = term_sets.select(F.explode("terms").alias("lexeme"))
        docs = (
            _filter_by_values(self.table.read(), query_lexemes)
            .groupBy("id")
            .agg(F.collect_list(F.struct("lexeme", "positions")).alias("entries"))
        )
        return docs, fulltext.anchor_on_longest_term(term_sets)


class VectorIndex:
    """Inverted file (IVF) index of valid vectors: ``id, embedding, cell_id, distance``.

    Each vector is assigned to its nearest centroid. With supplied centroids, the table is
    partitioned by cell. Learned cells are small and their number grows with the corpus, so they
    share files, sorted by cell. Each build writes its cells under a new generation id, then
    commits that id, the centroids and the metric in one batch. Cells are therefore never paired
    with another build's centroids, even with concurrent readers or an interrupted build.
    """

    def __init__(self, spark: SparkSession, path: str, dims: int = DIMENSIONS):
        self.dims = dims
        self._path = path
        self._centers = BatchTable(spark, f"{path}/centers")

    def build(
        self,
        corpus: DataFrame,
        centroids: DataFrame | None = None,
        metric: str = EUCLIDEAN,
    ) -> "VectorIndex":
        """Index the corpus using the valid ``centroids``, or fit centroids if none are given."""
        vectors = corpus.select("id", "embedding")
        generation = uuid.uuid4().hex
        if centroids is None:
            cells, assignments = CellTree.learn(vectors, metric, self.dims)
        else:
            cells = Cells(centroids.select("cell_id", "center"), metric, self.dims)
            assignments = cells.assign(vectors)
        table = self._table_of(generation, cells).create(assignments)
        self._centers.replace(
            cells.centers.withColumn("metric", F.lit(metric)), generation
        )
        self._published = cells, table
        return self

    def exists(self) -> bool:
        """Return whether the index has been built."""
        return self._centers.exists()

    @property
    def cells(self) -> Cells | CellTree:
        """The stored centroids and their distance metric."""
        return self._published[0]

    @property
    def table(self) -> MergedTable:
        """The table of vectors and their cell assignments."""
        return self._published[1]

    @functools.cached_property
    def _published(self) -> tuple[Cells | CellTree, MergedTable]:
        batch = self._centers.last_batch()
        if batch is None:
            raise FileNotFoundError(f"No index has been built at {self._path}.")
        centroids = self._centers.read_batch(batch)
        first_row = centroids.select("metric").first()
        cells_cls = CellTree if "region_id" in centroids.columns else Cells
        cells = cells_cls(
            centroids.drop("metric"),
            first_row.metric if first_row else EUCLIDEAN,
            self.dims,
        )
        return cells, self._table_of(batch.name, cells)

    def _table_of(self, generation: str, cells: Cells | CellTree) -> MergedTable:
        path = f"{self._path}/cells/{generation}"
        partition_col, layout_fn = (
            ("cell_id", by_cell) if isinstance(cells, Cells) else (None, by_region)
        )
        return MergedTable(
            BatchTable(self._centers.spark, path, _VECTOR_INDEX_SCHEMA, partition_col),
            layout_fn,
        )

    def refresh(
        self, changes: DataFrame, batch_name: str | None = None
    ) -> "VectorIndex":
        """Reindex only the changed rows, deleting those whose new vector is invalid."""
        latest = get_latest_changes(changes.select("id", "embedding", *CDC_COLUMNS))
        assignments = self.cells.assign(latest, keep_unusable=True)
        should_delete = F.col("deleted") | F.col("cell_id").isNull()
        self.table.merge(assignments.withColumn("deleted", should_delete), batch_name)
        return self

    def search(
        self,
        questions: DataFrame,
        k: int = DEFAULT_TOP_K,
        n_probe: int | None = N_PROBE,
        metric: str | None = None,
    ) -> DataFrame:
        """Return each question's ``k`` nearest neighbours within its ``n_probe`` nearest cells.

        Cells are selected by the index's metric; ``metric`` overrides it for ranking rows only.
        ``n_probe=None`` runs an exact search over all cells and omits ``cell_id`` from the output.
        """
        metric = metric or self.cells.metric
        if n_probe is None:
            return semantic_search(
                self.table.read(), questions, k, metric, dims=self.dims
            )
        probes = self.cells.probe(questions, n_probe)
        vectors = _filter_by_values(
            self.table.read(), probes.select(F.explode("cell_ids").alias("cell_id"))
        )
        hits = nearest(vectors, probes, k, metric, dims=self.dims, by_cell=True)
        return with_rank(hits, F.col("distance"), "semantic_rank")


class EmbeddingTable:
    """Embeddings of one corpus column, stored as ``id, text_digest, refreshed, embedding``.

    The digest lets a refresh distinguish text changes from changes to other columns.
    ``refreshed`` indicates whether the row's latest change caused its text to be embedded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        column: str,
        model: EmbedderLoader,
        dims: int = DIMENSIONS,
    ):
        self.column = column
        self.model = model
        self.dims = dims
        self.table = MergedTable(BatchTable(spark, path))

    def build(self, corpus: DataFrame) -> "EmbeddingTable":
        """Embed the whole corpus."""
        texts = repartition_by_text(
            corpus.select("id", named(self.column)), self.column, "id"
        )
        return self.adopt(with_embedding(texts, self.column, self.model, self.dims))

    def adopt(self, embedded: DataFrame) -> "EmbeddingTable":
        """Create the table from a corpus whose ``embedding`` was precomputed by the same model."""
        digest = self._digest().alias("text_digest")
        refreshed = F.lit(False).alias("refreshed")
        self.table.create(embedded.select("id", digest, refreshed, "embedding"))
        return self

    def refresh(
        self, changes: DataFrame, batch_name: str | None = None
    ) -> "EmbeddingTable":
        """Embed only new and modified texts, and remove deleted rows.

        Changes that are not newer than the stored version are skipped, so replays are idempotent.
        """
        latest = get_latest_changes(
            changes.select("id", named(self.column), *CDC_COLUMNS)
        )
        changed_ids = broadcast_if_small(changes.select("id").distinct())
        version = F.struct("changed_at", "change_id")
        stored = (
            self.table.read("changed_at", "change_id")
            .join(changed_ids, "id", "left_semi")
            .select(
                "id",
                "text_digest",
                "refreshed",
                "embedding",
                version.alias("stored_stamp"),
            )
        )
        is_stored = F.col("refreshed").isNotNull()
        needs_embedding = ~F.col("deleted") & ~(
            is_stored & F.col("text_digest").eqNullSafe(self._digest())
        )
        new_embedding = embed_text_column(
            F.when(needs_embedding, named(self.column)), self.model, self.dims
        )
        is_newer = ~is_stored | (version > F.col("stored_stamp"))
        updates = repartition_evenly(
            latest.join(stored, "id", "left").filter(is_newer), "id"
        ).select(
            "id",
            self._digest().alias("text_digest"),
            needs_embedding.alias("refreshed"),
            F.when(needs_embedding, new_embedding)
            .otherwise(F.col("embedding"))
            .alias("embedding"),
            *CDC_COLUMNS,
        )
        self.table.merge(updates, batch_name)
        return self

    def _digest(self) -> Column:
        return F.unhex(F.sha2(named(self.column).cast("string"), 256))


def _filter_by_values(df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Filter ``df`` to rows that match a value in the single column of ``values_df``."""
    [column] = values_df.columns
    values_df = values_df.distinct()
    values = [row[0] for row in values_df.take(_MAX_PUSHDOWN_VALUES + 1)]
    if len(values) <= _MAX_PUSHDOWN_VALUES:
        return df.filter(F.col(column).isin(values))
    return broadcast_or_salted_join(df, values_df, column, "id", "left_semi")
