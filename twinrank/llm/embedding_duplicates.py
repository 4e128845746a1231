"""Near-duplicate detection for embeddings, using range search on a pruned neighbour graph."""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinrank.functions.columns import fingerprint
from twinrank.llm.batches import Ragged, concat_ranges
from twinrank.llm.components import (
    assign_components,
    connected_components,
    find_local_roots,
    with_component_representative,
)
from twinrank.llm.proximity_graph import (
    ProximityGraph,
    paired_cosines,
    pruned_neighbours,
)
from twinrank.llm.vector_shards import (
    VISITOR,
    assign_overlapping_shards,
    normalize_vectors,
)
from twinrank.operators.joins import broadcast_or_salted_join
from twinrank.operators.numbering import with_row_number
from twinrank.runtime import materialize, parallelism

_log = logging.getLogger(__name__)

_QUERY_BATCH_SIZE = 512
# The search expands points within this multiple of the squared distance threshold, since the
# path to a match may pass through points just outside the range.
_RANGE_SLACK = 1.5


@dataclass(frozen=True)
class GraphSettings:
    """Settings for the similarity threshold, graph construction, search and required recall.

    ``border_width`` scales how far a vector searches beyond a cluster boundary. Recall is measured
    by brute force on ``audit_size`` vectors. If it is below ``min_recall``, the search is retried
    with twice the degree, beam and border width, for at most ``attempts`` runs in total.
    """

    threshold: float = 0.93
    shard_size: int = 2048
    degree: int = 16
    alpha: float = 1.2
    beam: int = 16
    border_width: float = 1.5
    audit_size: int = 1024
    min_recall: float = 0.95
    attempts: int = 4

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold < 1
            or min(self.degree, self.beam, self.shard_size // 8) < 2
        ):
            raise ValueError(
                "The threshold must lie in (0, 1), and the graph not be trivial."
            )


def find_embedding_duplicates(
    vectors: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Link ``vec_id, embedding, label`` rows with equal labels and high cosine similarity.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of directly linked rows),
    ``component_id`` (the smallest id in its connected component), ``kept`` (whether that is its
    own id) and the ``audited_recall`` of the whole search.

    Each label is partitioned into overlapping shards, and a graph is built for each shard with
    robust pruning. A vector's adjacency lists are merged across its shards. Every vector then runs
    a range search on nearby shards, starting from their medoids. Links are verified in double
    precision, so none is below the threshold, and are counted within each task rather than
    materialized. Raises ``RuntimeError`` if the recall check fails on every attempt.

    A row has no links if its label is null, or its vector is null, empty or zero or has a null or
    non-finite element. Vectors of different lengths are never linked. Identical vectors are
    searched once, and duplicate rows link to each other. Null ids sort last. Other columns are
    ignored, and empty input gives an empty result.
    """
    key = F.when(
        _has_valid_label_and_embedding(), fingerprint(F.struct("label", "embedding"))
    ).alias("key")
    group = F.xxhash64("label", F.size("embedding")).alias("group")
    distinct = (
        vectors.select(key, group, F.col("embedding").alias("vector"))
        .filter(F.isnotnull("key"))
        .groupBy("key", "group")
        .agg(F.first("vector").alias("vector"), F.count("*").alias("copies"))
    )
    # Nodes are numbered in hash order, so the lowest ids form an unbiased sample.
    points = with_row_number(distinct, ["key"], "node")
    matches, recall = _search_with_recall_check(points, settings)

    components = connected_components(matches.selectExpr("node AS a", "root AS b"))
    link_counts = matches.groupBy("node").agg(F.sum("linked_rows").alias("linked_rows"))
    n_links = F.coalesce("linked_rows", F.lit(0)) + F.col("copies") - 1
    by_key = materialize(
        assign_components(points.select("key", "node", "copies"), components, "node")
        .join(link_counts, "node", "left")
        .select("key", "component", n_links.alias("n_links"))
    )
    keyed = vectors.select(F.col("vec_id").cast("bigint"), key)
    keyed = materialize(keyed.withColumn("place", F.monotonically_increasing_id()))
    # Invalid rows become singleton components, with negative ids that cannot collide with nodes.
    joined = broadcast_or_salted_join(keyed, by_key, "key", "place", "left").withColumn(
        "component", F.coalesce("component", -1 - F.col("place"))
    )
    return with_component_representative(joined, "vec_id").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.col("first.vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.col("first.vec_id")).alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )


def _has_valid_label_and_embedding() -> Column:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    return F.isnotnull("label") & is_finite & F.exists("embedding", lambda x: x != 0)


def _search_with_recall_check(
    points: DataFrame, settings: GraphSettings
) -> tuple[DataFrame, float]:
    expected = _count_exact_links(points, settings)
    for _ in range(settings.attempts):
        matches = materialize(
            _search_graph(_build_merged_graph(points, settings), settings)
        )
        counts = _counts_by_node(
            matches.filter(F.col("node") < settings.audit_size), len(expected)
        )
        node_recall = np.minimum(counts[expected > 0] / expected[expected > 0], 1)
        # Large groups dominate the link count, so mean per-vector recall must pass as well.
        recall = (
            min(counts.sum() / expected.sum(), node_recall.mean())
            if len(node_recall)
            else 1.0
        )
        _log.info(
            "Found %.4f of the links of %d audited vectors.", recall, len(node_recall)
        )
        if recall >= settings.min_recall:
            return matches, float(recall)
        doubled = {
            name: 2 * getattr(settings, name)
            for name in ("degree", "beam", "border_width")
        }
        settings = replace(settings, **doubled)
    raise RuntimeError(f"The search stayed below a recall of {settings.min_recall}.")


def _count_exact_links(points: DataFrame, settings: GraphSettings) -> np.ndarray:
    """Count the links of each point in the audit sample by brute-force comparison."""
    audited = points.filter(F.col("node") < settings.audit_size).select(
        "node", "group", "vector"
    )
    audited = audited.toArrow()
    by_group = {}
    for group in pc.unique(audited["group"]).to_pylist():
        sample = audited.filter(pc.field("group") == group)
        by_group[group] = sample["node"].to_numpy(), normalize_vectors(sample["vector"])

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(settings.audit_size, np.int64)
        for batch in batches:
            for group in by_group.keys() & pc.unique(batch["group"]).to_pylist():
                (nodes, sample), others = by_group[group], batch.filter(
                    pc.field("group") == group
                )
                linked = (
                    sample @ normalize_vectors(others["vector"]).T >= settings.threshold
                )
                linked &= nodes[:, None] != others["node"].to_numpy()
                counts[nodes] += linked.sum(axis=1)
        yield pa.record_batch({"node": np.arange(len(counts)), "linked_points": counts})

    schema = "node bigint, linked_points bigint"
    partial_counts = points.select("node", "group", "vector").mapInArrow(
        count_links, schema
    )
    return _counts_by_node(partial_counts, settings.audit_size)


def _counts_by_node(partial_counts: DataFrame, audit_size: int) -> np.ndarray:
    nodes, totals = (
        partial_counts.groupBy("node").sum("linked_points").toArrow().columns
    )
    return np.bincount(nodes.to_numpy(), totals.to_numpy(), audit_size)


def _build_merged_graph(points: DataFrame, settings: GraphSettings) -> DataFrame:
    """Return each point with its shards (``member_of``, query-only ``visits``) and ``edges``."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        vectors = normalize_vectors(shard["vector"]).astype(np.float32)
        indices = pruned_neighbours(vectors, settings.degree, settings.alpha)
        adjacency = Ragged.of_sizes(
            shard["node"].to_numpy()[indices[indices >= 0]], (indices >= 0).sum(1)
        )
        neighbours = pa.ListArray.from_arrays(adjacency.offsets, adjacency.values)
        return shard.select(["node", "shard"]).append_column("neighbours", neighbours)

    border_margin = settings.border_width * math.sqrt(2 - 2 * settings.threshold)
    sharded = assign_overlapping_shards(points, settings.shard_size, border_margin)
    shard_graphs = (
        sharded.filter(F.col("role") != VISITOR)
        .repartition(parallelism(points.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(
            build_shard_graph, "node bigint, shard bigint, neighbours array<bigint>"
        )
    )
    probes = sharded.filter(F.col("role") == VISITOR).select(
        "node", F.col("shard").alias("visited")
    )
    merged = (
        shard_graphs.unionByName(probes, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list("shard")).alias("member_of"),
            F.collect_list("visited").alias("visits"),
            F.sort_array(F.collect_list("neighbours")).alias("edges"),
        )
    )
    return materialize(points.select("node", "vector", "copies").join(merged, "node"))


def _search_graph(graph: DataFrame, settings: GraphSettings) -> DataFrame:
    """Return ``linked_points``, ``linked_rows`` and a local ``root`` per task and linked ``node``.

    A shard with many queries is searched by several tasks, each handling one block of them.
    """
    queries = graph.drop("edges").withColumn(
        "shard", F.explode(F.concat("member_of", "visits"))
    )
    n_blocks = F.ceil(F.count("*") / settings.shard_size).alias("blocks")
    block_counts = materialize(queries.groupBy("shard").agg(n_blocks))
    queries = broadcast_or_salted_join(
        queries, block_counts, "shard", "node"
    ).withColumn("block", F.col("node") % F.col("blocks"))
    members = (
        graph.drop("visits")
        .withColumn("shard", F.explode("member_of"))
        .join(block_counts, "shard")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    n_tasks = parallelism(graph.sparkSession)
    # Both sides share lineage, so re-alias the columns to give each side distinct attribute ids.
    queries, members = (
        side.toDF(*side.columns)
        .repartition(n_tasks, "shard", "block")
        .groupBy("shard", "block")
        for side in (queries, members)
    )
    return queries.cogroup(members).applyInArrow(
        lambda left, right: _search_shard(left, right.sort_by("node"), settings),
        "node bigint, linked_points bigint, linked_rows bigint, root bigint",
    )


def _search_shard(
    queries: pa.Table, members: pa.Table, settings: GraphSettings
) -> pa.Table:
    combined = pa.concat_tables(
        side.select(["node", "copies"]) for side in (queries, members)
    )
    nodes, node_idx = np.unique(combined["node"].to_numpy(), return_inverse=True)
    copies = combined["copies"].to_numpy()
    all_idx = roots = np.arange(len(nodes))
    linked_points, linked_rows = np.zeros((2, len(nodes)), np.int64)
    for query, member in _find_verified_links(queries, members, settings):
        endpoints = np.stack([query, len(queries) + member])
        np.add.at(linked_points, node_idx[endpoints].ravel(), 1)
        np.add.at(
            linked_rows, node_idx[endpoints].ravel(), copies[endpoints[::-1]].ravel()
        )
        roots = find_local_roots(
            len(nodes), *np.hstack([node_idx[endpoints], [all_idx, roots]])
        )
    names = ["node", "linked_points", "linked_rows", "root"]
    link_counts = pa.table([nodes, linked_points, linked_rows, nodes[roots]], names)
    return link_counts.filter(linked_rows > 0)


def _find_verified_links(
    queries: pa.Table, members: pa.Table, settings: GraphSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and member row indices of the verified links this task owns."""
    if not len(queries) or not len(members):
        return
    member_vecs = normalize_vectors(members["vector"])
    member_nodes = members["node"].combine_chunks()
    graph = ProximityGraph.of_edges(
        member_vecs.astype(np.float32), *_get_shard_edges(members), 2 * settings.degree
    )
    min_cosine = 1 - _RANGE_SLACK * (1 - settings.threshold) - 1e-5
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries[start : start + _QUERY_BATCH_SIZE]
        query_vecs = normalize_vectors(batch["vector"])
        self_idx = _lookup_indices(batch["node"], member_nodes)
        pairs = graph.range_search(
            query_vecs.astype(np.float32), self_idx, min_cosine, settings.beam
        )
        query, member = _filter_owned_pairs(batch, members, *pairs)
        verified = (
            paired_cosines(query_vecs, member_vecs, query, member) >= settings.threshold
        )
        yield start + query[verified], member[verified]


def _get_shard_edges(members: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged edges within a shard, ordered by position in their adjacency lists."""
    adjacency = members["edges"].combine_chunks()
    sizes = pc.list_value_length(adjacency.flatten()).to_numpy()
    sources = np.repeat(pc.list_parent_indices(adjacency).to_numpy(), sizes)
    targets = _lookup_indices(
        adjacency.flatten().flatten(), members["node"].combine_chunks()
    )
    order = np.argsort(concat_ranges(0, sizes), kind="stable")
    in_shard = order[targets[order] >= 0]
    return sources[in_shard], targets[in_shard]


def _filter_owned_pairs(
    queries: pa.Table, members: pa.Table, query: np.ndarray, member: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the pairs owned by this shard, so that each link is counted once.

    The query must have the lower node id. The owner is the first shard containing both nodes or,
    failing that, the first of the member's shards that the query probes.
    """
    ascending = queries["node"].to_numpy()[query] < members["node"].to_numpy()[member]
    query = query[ascending]
    member = member[ascending]

    member_of = members["member_of"].combine_chunks()
    shards = pc.unique(member_of.flatten())
    n_shards = pc.list_value_length(member_of).to_numpy()
    shard_idx = np.full((len(members), n_shards.max()), -1, np.int32)
    shard_idx[pc.list_parent_indices(member_of), concat_ranges(0, n_shards)] = (
        _lookup_indices(member_of.flatten(), shards)
    )
    priority = np.full((len(queries), len(shards) + 1), 2, np.int8)
    for rank, name in enumerate(("member_of", "visits")):
        shard_lists = queries[name].combine_chunks()
        priority[
            pc.list_parent_indices(shard_lists),
            _lookup_indices(shard_lists.flatten(), shards),
        ] = rank
    priority[:, -1] = 2

    owner_idx = shard_idx[
        member, priority[query[:, None], shard_idx[member]].argmin(axis=1)
    ]
    is_owned = shards.to_numpy()[owner_idx] == members["shard"][0].as_py()
    return query[is_owned], member[is_owned]


def _lookup_indices(values: pa.Array | pa.ChunkedArray, column: pa.Array) -> np.ndarray:
    """Return the index of each value in ``column``, or -1 if it is missing."""
    return pc.index_in(values, column).fill_null(-1).to_numpy().astype(np.int64)
