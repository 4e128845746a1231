"""Near-duplicate detection using DartMinHash LSH banding and exact similarity verification."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinrank.llm.batches import Ragged, sliced_udf, iter_slices
from twinrank.llm.components import (
    assign_components,
    connected_components,
    find_local_roots,
    merge_components,
    with_component_representative,
)
from twinrank.llm.dart_minhash import Shingles
from twinrank.llm.documents import filter_documents, row_key, text_or_empty
from twinrank.operators.joins import (
    broadcast_if_small,
    broadcast_or_salted_join,
    salted_join,
)
from twinrank.runtime import get_block_rows, materialize, parallelism

# Sums of logarithms have rounding error, so accept similarities this far below the threshold.
_ROUNDING_TOLERANCE = 1e-9
# Comparison block weight per unit of ``blockRows``, and the minimum weight counted per text.
# By default a block holds about 130,000 shingles or 512 texts.
_WEIGHT_PER_ROW, _LEAST_WEIGHT = 8, 256
_MAX_BLOCK_WEIGHT = 1 << 18
_MINHASH_SLICE_BYTES = 1 << 17


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Shingle size, similarity threshold and LSH banding parameters.

    A pair with similarity ``s`` shares a band with probability ``1 - (1 - s**band_rows)**bands``:
    by default 0.99995 at the threshold, and higher above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_rows: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and all sizes be positive."
            )


def near_duplicate_classes(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Group documents into classes, the connected components of the near-duplicate graph.

    Returns one row per input row: ``doc_id``, ``class_id`` (the class's smallest id),
    ``class_size``, ``kept`` and ``row_key``. Two texts share an edge if the weighted Jaccard
    similarity of their ``Shingles`` is at least the threshold.

    Texts with a matching signature band share an LSH bucket. Each is first compared only with
    its bucket's leader, which resolves a duplicate group of any size in linear time. Candidates
    that could still merge two classes are then compared in bounded tiles, so buckets are never
    truncated and no connection within a bucket is missed.

    Texts with no words, including null and empty texts, are duplicates of each other. Exactly one
    row per class is kept, even if its id is duplicated. Null ids sort last. Other columns are
    ignored, and empty input returns no rows.
    """
    signatures = materialize(
        docs.select(
            F.col("doc_id").cast("bigint"),
            row_key().alias("row_key"),
            F.xxhash64("text").alias("text_hash"),
            _minhash_signature(settings).alias("signature"),
        ).withColumn("place", F.monotonically_increasing_id())
    ).withColumn("copy_key", F.struct("text_hash", F.xxhash64("signature")))
    nodes = materialize(
        signatures.groupBy("copy_key", "signature").agg(F.min("place").alias("node"))
    )
    members = _bucket_members(nodes, settings)
    texts = _get_node_texts(members.select("node").distinct(), signatures, docs)

    components = connected_components(_link_to_leaders(members, texts, settings))
    unresolved = _find_unresolved_candidates(members, components, texts, settings)
    if unresolved is not None:
        merges = connected_components(_find_links_in_tiles(unresolved, texts, settings))
        components = merge_components(
            assign_components(texts.select("node"), components, "node"), merges
        )

    component_lookup = materialize(
        assign_components(nodes.select("copy_key", "node"), components, "node").drop(
            "node"
        )
    )
    doc_keys = signatures.select("doc_id", "row_key", "place", "copy_key")
    assignments = broadcast_or_salted_join(
        doc_keys, component_lookup, "copy_key", "place"
    ).drop("copy_key")
    return with_component_representative(assignments, "doc_id").select(
        "doc_id",
        F.col("first.doc_id").alias("class_id"),
        F.col("size").alias("class_size"),
        (F.col("first.place") == F.col("place")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return the row that ``near_duplicate_classes`` keeps for each class, with all its columns."""
    return filter_documents(docs, near_duplicate_classes(docs, settings))


def _minhash_signature(settings: NearDuplicateSettings) -> Column:
    length = settings.bands * settings.band_rows

    def compute_signatures(texts: pa.Array) -> pa.Array:
        values = Shingles.of(texts, settings.shingle_words).signatures(length).ravel()
        return (
            Ragged.of_sizes(values, np.full(len(texts), length))
            .to_binary()
            .cast(pa.binary())
        )

    return sliced_udf(compute_signatures, "binary", _MINHASH_SLICE_BYTES)(
        text_or_empty()
    )


def _bucket_members(nodes: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Return ``bucket, node, size, leader`` for the LSH buckets with more than one text.

    The leader is the member with the most collisions across all its bands. Among edited copies,
    that is the one closest to the original, which the others are most likely to match.
    """
    band_bytes = 2 * settings.band_rows
    band_hashes = (
        F.xxhash64(
            F.lit(band), F.substring("signature", 1 + band * band_bytes, band_bytes)
        )
        for band in range(settings.bands)
    )
    node_buckets = nodes.select(
        "node", F.explode(F.array(*band_hashes)).alias("bucket")
    )
    shared_buckets = materialize(
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    members = materialize(
        broadcast_or_salted_join(
            node_buckets, shared_buckets, "bucket", "node"
        ).withColumn("met", F.sum("size").over(Window.partitionBy("node")))
    )
    leaders = members.groupBy("bucket").agg(
        F.max(F.struct("met", "node"))["node"].alias("leader")
    )
    return materialize(
        broadcast_or_salted_join(members.drop("met"), leaders, "bucket", "node")
    )


def _get_node_texts(
    nodes: DataFrame, signatures: DataFrame, docs: DataFrame
) -> DataFrame:
    """Return ``node, text`` for the given nodes, so later joins shuffle only candidate texts."""
    candidate_keys = signatures.select("row_key", F.col("place").alias("node")).join(
        nodes, "node", "left_semi"
    )
    return materialize(
        docs.select(row_key().alias("row_key"), text_or_empty().alias("text"))
        .join(broadcast_if_small(materialize(candidate_keys)), "row_key")
        .dropDuplicates(["row_key"])
        .select("node", "text")
    )


def _link_to_leaders(
    members: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        width = settings.shingle_words
        return pa.array(
            Shingles.of(left, width).similarity_to(Shingles.of(right, width))
        )

    pairs = materialize(
        members.filter("node != leader").select("node", "leader").distinct()
    )
    leader_texts = texts.select(
        F.col("node").alias("leader"), F.col("text").alias("leader_text")
    )
    similarity = sliced_udf(compute_similarity, "double")("text", "leader_text")
    return (
        salted_join(pairs, leader_texts, "leader", "node")
        .join(texts, "node")
        .filter(similarity >= settings.threshold - _ROUNDING_TOLERANCE)
        .select(F.col("node").alias("a"), F.col("leader").alias("b"))
    )


def _find_unresolved_candidates(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    settings: NearDuplicateSettings,
) -> DataFrame | None:
    """Return ``bucket, node, component, weight`` rows that could still merge classes, or None.

    A text's overlap with another class is bounded by the weight of its shingles that occur outside
    its own class. This prunes the many texts that share only boilerplate, with no false negatives.
    """
    non_leaders = members.filter("size > 2 AND node != leader").select("bucket", "node")
    mixed_members = _filter_mixed_buckets(
        assign_components(non_leaders, components, "node")
    )
    if mixed_members.isEmpty():
        return None
    candidates = texts.join(
        mixed_members.select("node", "component").distinct(), "node"
    )
    threshold = settings.threshold - _ROUNDING_TOLERANCE
    bounds = _compute_cross_class_weights(candidates, settings).filter(
        F.col("outside") >= threshold * F.col("weight")
    )
    weighted = materialize(mixed_members.join(bounds, "node"))
    min_weights = weighted.groupBy("bucket").agg(F.min("weight").alias("lightest"))
    # A similarity of t requires an overlap of t / (1 + t) times the two texts' combined weight.
    can_match = F.col("outside") * (1 + threshold) >= threshold * (
        F.col("weight") + F.col("lightest")
    )
    unresolved = _filter_mixed_buckets(
        broadcast_or_salted_join(weighted, min_weights, "bucket", "node")
        .filter(can_match)
        .drop("outside", "lightest")
    )
    return None if unresolved.isEmpty() else unresolved


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    members = materialize(members)
    is_mixed = (F.min("component") != F.max("component")).alias("mixed")
    mixed_buckets = members.groupBy("bucket").agg(is_mixed).filter("mixed")
    return materialize(
        broadcast_or_salted_join(members, mixed_buckets, "bucket", "node", "left_semi")
    )


def _compute_cross_class_weights(
    candidates: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return each node's shingle ``weight`` and the portion also found ``outside`` its class."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                shingles = Shingles.of(batch["text"][rows], settings.shingle_words)
                parent_rows = batch.select(["node", "component"])[rows].take(
                    shingles.keys.owners
                )
                exploded = parent_rows.append_column(
                    "shingle", pa.array(shingles.hashes)
                )
                yield exploded.append_column("weight", pa.array(shingles.weights))

    output_schema = "node bigint, component bigint, shingle bigint, weight double"
    node_shingles = materialize(candidates.mapInArrow(explode_shingles, output_schema))
    is_cross_class = (F.min("component") != F.max("component")).alias("crosses")
    shared_shingles = materialize(
        node_shingles.groupBy("shingle").agg(is_cross_class).filter("crosses")
    )
    cross_class_weight = F.sum(F.when(F.col("crosses"), F.col("weight")))
    return (
        broadcast_or_salted_join(
            node_shingles, shared_shingles, "shingle", "node", "left"
        )
        .groupBy("node")
        .agg(F.sum("weight").alias("weight"), cross_class_weight.alias("outside"))
    )


def _find_links_in_tiles(
    members: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Find edges between classes by comparing each bucket's members one block pair at a time."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingles = Shingles.of(tile["text"].combine_chunks(), settings.shingle_words)
        block = tile["block"].to_numpy()
        left, right = (
            np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
        )
        a, b = np.nonzero(
            shingles.similarities(left, right)
            >= settings.threshold - _ROUNDING_TOLERANCE
        )
        component_ids, inverse = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        roots = find_local_roots(
            len(component_ids), inverse[left[a]], inverse[right[b]]
        )
        return pa.table({"a": component_ids, "b": component_ids[roots]})

    tile_key = ("bucket", "low", "high")
    return (
        _assign_tiles(members)
        .join(texts, "node")
        .repartition(parallelism(members.sparkSession), *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(find_tile_edges, "a bigint, b bigint")
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign each member a ``block`` of bounded weight and replicate it to its ``low, high`` tiles.

    A bucket's heaviest class gets the last blocks, which need not be compared with each other.
    """
    block_weight = min(
        _WEIGHT_PER_ROW * get_block_rows(members.sparkSession), _MAX_BLOCK_WEIGHT
    )
    load = F.sum(
        F.least(F.greatest("weight", F.lit(_LEAST_WEIGHT)) / block_weight, F.lit(1))
    )
    layout = (
        members.groupBy("bucket", "component")
        .agg(load.alias("load"))
        .groupBy("bucket")
        .agg(
            F.max_by("component", F.struct("load", "component")).alias("heaviest"),
            F.ceil(F.max("load")).alias("late_blocks"),
            F.ceil(F.sum("load") - F.max("load")).alias("early_blocks"),
        )
    )
    n_other = F.col("early_blocks")
    n_heaviest = F.col("late_blocks")
    block = F.col("block")
    node_hash = F.xxhash64("node", "bucket")
    in_heaviest = F.col("component") == F.col("heaviest")
    n_tiles = F.when(in_heaviest, n_other).otherwise(n_other + n_heaviest)
    block_id = F.when(in_heaviest, n_other + F.pmod(node_hash, n_heaviest)).otherwise(
        F.pmod(node_hash, n_other)
    )
    return (
        broadcast_or_salted_join(members, materialize(layout), "bucket", "node")
        .withColumn("block", block_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumns(
            {"low": F.least(block, "partner"), "high": F.greatest(block, "partner")}
        )
        .select("bucket", "low", "high", "block", "node", "component")
    )
