"""Split groups of vectors into overlapping clusters of bounded size."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinrank.llm.batches import mix64
from twinrank.operators.joins import broadcast_or_salted_join
from twinrank.runtime import get_block_rows, materialize, parallelism

# A vector is a member of its nearest (HOME) and second-nearest (OVERLAP) clusters. It also probes,
# as a query only (VISITOR), any other cluster whose boundary is close.
HOME, OVERLAP, VISITOR = range(3)

MAX_BRANCHES = 64
SAMPLE_PER_BRANCH = 128
_KMEANS_ITERATIONS = 6
_JITTER = 1e-9


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors of equal dimension into rows of a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def assign_overlapping_shards(
    points: DataFrame, shard_size: int, radius: float
) -> DataFrame:
    """Assign ``node, group, vector`` rows to shards of at most ``shard_size`` members.

    Returns ``node, vector, shard, role``. Oversized groups are split recursively by spherical
    k-means into at most ``MAX_BRANCHES`` clusters, fitted on about ``SAMPLE_PER_BRANCH`` vectors
    per cluster. Every vector is assigned, at a cost logarithmic in the group size.

    A vector probes clusters whose boundary is within ``radius / sqrt(dimensions)``, the typical
    projection of a displacement of length ``radius`` onto one direction. This distance budget is
    shared across levels: crossing a boundary at one level leaves less for the next.
    """
    assignments = points.select(
        "node",
        "vector",
        F.col("group").alias("shard"),
        F.lit(HOME).alias("role"),
        (radius**2 / F.size("vector")).alias("leeway"),
    )
    finalized = assignments.limit(0)
    for depth in itertools.count():
        oversized_shards = materialize(
            assignments.groupBy("shard")
            .agg(
                F.count_if(F.col("role") != VISITOR).alias("members"),
                F.count("*").alias("rows"),
            )
            .filter(F.col("members") > shard_size)
        )
        if oversized_shards.isEmpty():
            break
        with_sizes = broadcast_or_salted_join(
            assignments, oversized_shards, "shard", "node", "left"
        )
        finalized = finalized.unionByName(
            with_sizes.filter(F.isnull("rows")).drop("members", "rows")
        )
        rows_to_split = with_sizes.filter(F.isnotnull("rows"))
        assignments = materialize(_split_shards(rows_to_split, shard_size, depth))
    return finalized.unionByName(assignments).drop("leeway")


def _split_shards(df: DataFrame, shard_size: int, depth: int) -> DataFrame:
    """Split each shard by fitting centroids and cogrouping them with bounded blocks of its rows."""

    def assign_branches(block: pa.Table, centroid_table: pa.Table) -> pa.Table:
        row_idx, branch, role, budget = np.zeros((4, 0), np.int32)
        if len(block):
            vectors = normalize_vectors(block["vector"])
            centroids = np.frombuffer(centroid_table["centres"][0].as_py()).reshape(
                -1, vectors.shape[1]
            )
            roles, remaining_budget = _assign_roles(block, vectors, centroids)
            row_idx, branch = np.nonzero(roles <= VISITOR)
            role = roles[row_idx, branch]
            budget = np.maximum(remaining_budget[row_idx, branch], 0)
        assigned = block.select(["node", "vector", "shard"]).take(row_idx)
        assigned = assigned.append_column("branch", pa.array(branch, pa.int32()))
        assigned = assigned.append_column("role", pa.array(role, pa.int32()))
        return assigned.append_column("leeway", pa.array(budget, pa.float64()))

    spark = df.sparkSession
    # Each vector belongs to two clusters, so this branch count leaves them half full on average.
    n_branches = F.least(F.ceil(4 * F.col("members") / shard_size), F.lit(MAX_BRANCHES))
    df = df.withColumns(
        {
            "branches": n_branches,
            "blocks": F.ceil(F.col("rows") / get_block_rows(spark)),
        }
    )
    node_hash = F.xxhash64("node", F.lit(depth))
    is_sampled = F.pmod(node_hash, "members") < SAMPLE_PER_BRANCH * F.col("branches")
    centroids = (
        df.filter((F.col("role") != VISITOR) & is_sampled)
        .groupBy("shard")
        .applyInArrow(_fit_centroids, "shard bigint, blocks bigint, centres binary")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    blocks = df.withColumn("block", F.pmod(node_hash, "blocks")).drop(
        "members", "rows", "branches"
    )
    blocks, centroids = (
        side.repartition(parallelism(spark), "shard", "block").groupBy("shard", "block")
        for side in (blocks, centroids)
    )
    vector_type = df.schema["vector"].dataType.simpleString()
    schema = f"node bigint, vector {vector_type}, shard bigint, branch int, role int, leeway double"
    return (
        blocks.cogroup(centroids)
        .applyInArrow(assign_branches, schema)
        .select(
            "node",
            "vector",
            F.xxhash64("shard", "branch").alias("shard"),
            "role",
            "leeway",
        )
    )


def _fit_centroids(sample: pa.Table) -> pa.Table:
    vectors = normalize_vectors(sample.sort_by("node")["vector"])
    n_centroids = min(sample["branches"][0].as_py(), len(vectors))
    centroids = np.random.default_rng(len(vectors)).choice(
        vectors, n_centroids, replace=False
    )
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.eye(n_centroids)[np.argmax(vectors @ centroids.T, axis=1)].T @ vectors
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > _JITTER)
    return sample.select(["shard", "blocks"])[:1].append_column(
        "centres", [[centroids.tobytes()]]
    )


def _assign_roles(
    block: pa.Table, vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each vector's role and remaining squared distance budget for each cluster.

    A role above ``VISITOR`` means the vector is not assigned to that cluster. Jitter breaks ties
    between identical centroids, so that splitting shrinks any shard.
    """
    seeds = mix64(block["node"].to_numpy() ^ block["shard"].to_numpy())
    noise = mix64(seeds[:, None] + np.arange(len(centroids), dtype=np.uint64)) / 2.0**64
    scores = vectors @ centroids.T + _JITTER * noise
    row_idx = np.arange(len(vectors))
    order = np.argsort(-scores, axis=1)
    nearest = order[:, 0]
    second_nearest = order[:, min(1, len(centroids) - 1)]

    centroid_distances = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))
    score_gaps = np.maximum(scores[row_idx, nearest, None] - scores - 2 * _JITTER, 0)
    remaining_budget = (
        block["leeway"].to_numpy()[:, None]
        - (score_gaps / np.maximum(centroid_distances[nearest], _JITTER)) ** 2
    )
    roles = np.where(remaining_budget >= 0, VISITOR, VISITOR + 1)
    parent_roles = block["role"].to_numpy()
    roles[row_idx[parent_roles == HOME], second_nearest[parent_roles == HOME]] = OVERLAP
    roles[row_idx, nearest] = parent_roles
    return roles, remaining_budget
