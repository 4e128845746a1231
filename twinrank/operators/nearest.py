"""Exact nearest-neighbour search for a table of questions.

No question-by-corpus pair ever becomes a row. Tasks compare blocks of vectors by matrix product
and emit only each question's best ``k``; a per-question top-k merges those.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twinrank.functions.matrices import (
    TopKAccumulator,
    VectorBlock,
    row_slices,
    group_by_key,
    extract_valid_vectors,
)
from twinrank.functions.vectors import (
    COSINE,
    DIMENSIONS,
    is_valid_vector,
    validate_metric,
)
from twinrank.operators.joins import broadcast_if_small, fits_broadcast
from twinrank.operators.limits import (
    MetadataFilter,
    build_filter_mask,
    get_bound_columns,
    get_filter_columns,
)
from twinrank.operators.ranking import DEFAULT_TOP_K, top_k, with_rank
from twinrank.runtime import get_block_rows, materialize, parallelism

# Cells whose ids differ only in these last bits share their tiles.
_GROUP_BITS = 6
# A scan's batches are compared in slices, since each slice is copied in double precision.
_SLICE_ROWS = 2048


def semantic_search(
    corpus: DataFrame,
    questions: DataFrame,
    k: int = DEFAULT_TOP_K,
    metric: str = COSINE,
    *,
    dims: int = DIMENSIONS,
    limits: Sequence[MetadataFilter] = (),
) -> DataFrame:
    """Each question's ``k`` nearest rows: ``query_id, id, distance, semantic_rank``."""
    hits = nearest(corpus, questions, k, metric, dims=dims, limits=limits)
    return with_rank(hits, F.col("distance"), "semantic_rank")


def nearest(
    corpus: DataFrame,
    questions: DataFrame,
    k: int,
    metric: str,
    *,
    dims: int = DIMENSIONS,
    limits: Sequence[MetadataFilter] = (),
    by_cell: bool = False,
    lengths: Sequence[int] = (),
) -> DataFrame:
    """``query_id, id, distance`` for each question's ``k`` nearest rows by ``embedding``.

    Rows and questions without a usable vector are left out. With ``by_cell``, a question meets
    only the rows whose ``cell_id`` is among its ``cell_ids``, and hits report their ``cell_id``.
    With ``lengths``, there is one list for each ``length`` that the vectors are cut to.
    """
    search = _SearchTask(
        k, validate_metric(metric), dims, tuple(lengths) or (dims,), tuple(limits)
    )
    one_cell = F.lit(0).cast("bigint")
    vectors = corpus.select(
        "id",
        "embedding",
        (F.col("cell_id") if by_cell else one_cell).alias("cell_id"),
        *get_filter_columns(corpus, limits),
    )
    asked = questions.filter(is_valid_vector("embedding", dims)).select(
        "query_id",
        "embedding",
        (F.col("cell_ids") if by_cell else F.array(one_cell)).alias("cell_ids"),
        *get_bound_columns(questions, limits),
    )
    hit = StructType.fromDDL("length int, id bigint, cell_id bigint, distance double")
    schema = StructType([asked.schema["query_id"], *hit])

    if fits_broadcast(asked):
        candidates = _search_by_broadcast(vectors, asked, search, schema)
    else:
        with_grid = _with_cell_grids if by_cell else _with_global_grid
        candidates = _search_by_tiles(*with_grid(vectors, asked), search, schema)
    if not by_cell:
        candidates = candidates.drop("cell_id")
    if lengths:
        return top_k(candidates, ["query_id", "length"], ["distance", "id"], k)
    return top_k(candidates.drop("length"), ["query_id"], ["distance", "id"], k)


@dataclass(frozen=True)
class _SearchTask:
    """What one task does with the questions and vectors it is given."""

    k: int
    metric: str
    dims: int
    lengths: tuple[int, ...]
    limits: tuple[MetadataFilter, ...]

    def run(self, questions: pa.Table, vector_tables: Iterable[pa.Table]) -> pa.Table:
        queries = extract_valid_vectors(questions["embedding"], self.dims)[1]
        bounds = questions.drop_columns(["query_id", "embedding", "cell_ids"])
        probes = questions["cell_ids"].combine_chunks()
        askers = group_by_key(
            probes.flatten().to_numpy(), pc.list_parent_indices(probes).to_numpy()
        )
        best = {
            length: TopKAccumulator(len(questions), self.k) for length in self.lengths
        }

        for cell, rows, matrix in self._cells(vector_tables):
            members = askers.get(cell, ())
            for length, shortlists in best.items():
                block = VectorBlock(
                    rows["id"].to_numpy(), matrix[:, :length], self.metric
                )
                for step in row_slices(len(members), len(rows)):
                    asking = members[step]
                    allowed = build_filter_mask(self.limits, bounds, asking, rows)
                    shortlists.offer(
                        block, cell, asking, queries[asking, :length], allowed
                    )

        found = []
        for length, shortlists in best.items():
            asking, ids, cells, distances = shortlists.entries()
            columns = [
                questions["query_id"].take(asking),
                np.full(len(ids), length, np.int32),
            ]
            names = ["query_id", "length", "id", "cell_id", "distance"]
            found.append(pa.table([*columns, ids, cells, distances], names))
        return pa.concat_tables(found)

    def _cells(
        self, tables: Iterable[pa.Table]
    ) -> Iterator[tuple[int, pa.Table, np.ndarray]]:
        """The usable rows of each table, cell by cell, with their vectors as a matrix."""
        for table in tables:
            usable, matrix = extract_valid_vectors(table["embedding"], self.dims)
            rows = table.drop_columns(["embedding"]).take(usable)
            for cell, members in group_by_key(
                rows["cell_id"].to_numpy(), np.arange(len(rows))
            ).items():
                yield cell, rows.take(members), matrix[members]


def _search_by_broadcast(
    vectors: DataFrame, asked: DataFrame, search: _SearchTask, schema: StructType
) -> DataFrame:
    """Send the questions to every partition of the vectors, which do not move."""
    shipped = vectors.sparkSession.sparkContext.broadcast(asked.toArrow())

    def nearest_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from search.run(shipped.value, _iter_slices(batches)).to_batches()

    return vectors.mapInArrow(nearest_in_partition, schema)


def _iter_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        for start in range(0, len(batch), _SLICE_ROWS):
            yield pa.table(batch.slice(start, _SLICE_ROWS))


def _with_global_grid(
    vectors: DataFrame, asked: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Tell every row how many blocks of questions (``down``) and vectors (``across``) there are."""
    size = get_block_rows(vectors.sparkSession)
    n_blocks = {
        "down": asked.count() // size + 1,
        "across": vectors.count() // size + 1,
    }
    grid = {name: F.lit(value) for name, value in {"group": 0, **n_blocks}.items()}
    return vectors.withColumns(grid), asked.withColumns(grid)


def _with_cell_grids(
    vectors: DataFrame, asked: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """As ``_with_one_grid`` within each ``group`` of consecutive cells.

    A question goes once to each group that holds any of its cells, and names only those there.
    """

    def group_of(cell: Column | str) -> Column:
        return F.shiftright(cell, _GROUP_BITS)

    in_group = F.filter("cell_ids", lambda cell: group_of(cell) == F.col("group"))
    groups = F.array_distinct(F.transform("cell_ids", group_of))
    probes = asked.withColumn("group", F.explode(groups)).withColumn(
        "cell_ids", in_group
    )
    vectors = vectors.withColumn("group", group_of("cell_id"))
    n_blocks = F.ceil(F.count("*") / get_block_rows(vectors.sparkSession))
    down = probes.groupBy("group").agg(n_blocks.alias("down"))
    across = vectors.groupBy("group").agg(n_blocks.alias("across"))
    grids = broadcast_if_small(materialize(down.join(across, "group")))
    return vectors.join(grids, "group"), probes.join(grids, "group")


def _search_by_tiles(
    vectors: DataFrame, asked: DataFrame, search: _SearchTask, schema: StructType
) -> DataFrame:
    """Deal both sides into blocks of bounded size, and let each pair of blocks meet in a task."""
    tile = {f"tile_{name}": F.col(name) for name in ("group", "down", "across")}

    def tiles(rows: DataFrame, key: str, own: str, opposite: str) -> GroupedData:
        return (
            rows.withColumn(own, F.pmod(F.xxhash64(key), F.col(own)))
            .withColumn(
                opposite,
                F.explode(F.sequence(F.lit(0), F.col(opposite).cast("long") - 1)),
            )
            .withColumns(tile)
            .drop(own, opposite)
            .repartition(parallelism(rows.sparkSession), *tile)
            .groupBy(*tile)
        )

    def nearest_in_tile(question_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        return search.run(question_block, [vector_block])

    return (
        tiles(asked, "query_id", "down", "across")
        .cogroup(tiles(vectors, "id", "across", "down"))
        .applyInArrow(nearest_in_tile, schema)
    )
