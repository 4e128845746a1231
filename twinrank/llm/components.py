"""Distributed connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinrank.llm.documents import id_sort_key
from twinrank.operators.joins import broadcast_or_salted_join
from twinrank.runtime import get_block_rows, materialize, materialize_as_parquet

_BLOCKS_PER_TASK = 32


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given links between 64-bit ids ``a`` and ``b``.

    A component is identified by one of its nodes. Nodes with only self-loops are omitted.

    In each round, every task first reduces a bounded partition of the links to star graphs. Each
    node then merges into its first neighbour in a random order, and links between different merged
    nodes carry over to the next round (Lacki, Mirrokni and Wlodarczyk, 2018). This converges in a
    logarithmic number of rounds, and high-degree nodes are aggregated before any shuffle.
    """
    links_per_task = _BLOCKS_PER_TASK * get_block_rows(links.sparkSession)
    links = materialize(links.select("a", "b").filter("a != b"))
    mappings: list[DataFrame] = []
    while n_links := links.count():
        order_columns = {
            f"{side}_order": F.xxhash64(side, F.lit(len(mappings))) for side in "ab"
        }
        stars = materialize(
            links.coalesce(-(-n_links // links_per_task))
            .withColumns(order_columns)
            .mapInArrow(
                _build_star_links, "node bigint, root bigint, root_order bigint"
            )
        )
        merged = materialize(
            stars.groupBy("node").agg(
                F.min_by("root", "root_order").alias("component"),
                (F.count("*") > 1).alias("in_several"),
            )
        )
        mappings.append(merged.select("node", "component"))
        if merged.filter("in_several").isEmpty():
            break
        star_links = stars.select(F.col("node").alias("a"), F.col("root").alias("b"))
        links = materialize_as_parquet(
            contract_links(star_links, mappings[-1]), "links"
        )
    components = mappings.pop() if mappings else links.toDF("node", "component")
    for mapping in reversed(mappings):
        components = materialize(merge_components(mapping, components))
    return components


def assign_components(
    df: DataFrame, components: DataFrame, salt_column: str
) -> DataFrame:
    """Add the ``component`` of each row's ``node``, defaulting to the node itself if unlinked."""
    joined = broadcast_or_salted_join(df, components, "node", salt_column, "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def contract_links(links: DataFrame, components: DataFrame) -> DataFrame:
    """Replace the endpoints ``a, b`` with their components, dropping self-loops and duplicates."""
    for _ in range(2):
        relabelled = assign_components(
            links.withColumnRenamed("b", "node"), components, "a"
        )
        links = relabelled.select(F.col("component").alias("a"), F.col("a").alias("b"))
    return links.filter("a != b").distinct()


def merge_components(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Relabel ``components`` using ``merges``, whose ``node`` column holds old component ids."""
    members = components.select(
        F.col("node").alias("member"), F.col("component").alias("node")
    )
    merged = assign_components(members, merges, "member")
    return merged.select(F.col("member").alias("node"), "component")


def with_component_representative(df: DataFrame, id_column: str) -> DataFrame:
    """Add each ``component``'s ``size`` and its representative, ``first``.

    ``first`` holds the smallest id and its ``place``, which is unique per row. Null ids sort last.
    """
    df = materialize(df)
    sort_key = id_sort_key("place", id_column=id_column)
    groups = materialize(
        df.groupBy("component")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return broadcast_or_salted_join(
        df, groups, "component", "place", "left"
    ).withColumns(
        {"first": F.coalesce("first", sort_key), "size": F.coalesce("size", F.lit(1))}
    )


def find_local_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each of ``range(n_nodes)`` via the links ``a, b``."""
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        a, b = roots[a], roots[b]
        a, b = a[a != b], b[a != b]
    return roots


def _build_star_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node to the first node, in hash order, of its partition-local component."""
    if not (buffered := list(batches)):
        return
    a, b, a_order, b_order = (
        col.to_numpy() for col in pa.Table.from_batches(buffered).columns
    )
    nodes, first_idx, inverse = np.unique(
        np.append(a, b), return_index=True, return_inverse=True
    )
    sort_keys = np.append(a_order, b_order)[first_idx]
    order = np.argsort(sort_keys)
    roots = order[
        find_local_roots(len(nodes), *np.argsort(order)[inverse].reshape(2, -1))
    ]
    yield pa.record_batch(
        {"node": nodes[order], "root": nodes[roots], "root_order": sort_keys[roots]}
    )
