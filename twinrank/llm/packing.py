"""Pack tokenised documents into training sequences of a fixed capacity."""

import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinrank.llm.batches import Ragged, concat_ranges, iter_slices
from twinrank.llm.byte_bpe import ENCODE_BYTES, ByteBPE
from twinrank.llm.documents import text_or_empty, row_as_struct
from twinrank.runtime import get_block_rows, materialize, parallelism


class Layout(NamedTuple):
    """A packing pattern shared by ``count`` sequences, as runs of ``(length, piece count)``."""

    count: int
    runs: tuple[tuple[int, int], ...]


def split_into_pieces(
    docs: DataFrame, bpe: ByteBPE, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and split those that exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (binary, little-endian unsigned 32-bit integers). Only a document's first piece
    can be shorter than ``capacity``.

    A null or empty text yields the single token ``eos_id``. Duplicate rows and rows with null ids
    are included. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"], max_bytes=ENCODE_BYTES):
                ids = bpe.encode(Ragged.of_binary(batch["text"][rows]))
                n_full, remainder = np.divmod(ids.sizes, capacity)
                doc_idx = np.repeat(np.arange(len(ids)), n_full + 1)
                piece_idx = concat_ranges(0, n_full + 1)
                end = remainder[doc_idx] + 1 + piece_idx * capacity
                length = np.minimum(end, capacity)
                pieces = Ragged.of_sizes(
                    np.insert(ids.values, ids.offsets[1:], eos_id), length
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": end - length,
                        "length": length,
                        "ids": pieces.to_binary().cast(pa.binary()),
                    }
                )

    output_schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(encode_and_split, output_schema)


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack pieces into sequences heuristically, adding ``sequence_id`` and ``offset``.

    ``pieces`` requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. All columns
    except the two added ones pass through. Ids and offsets are zero-based and contiguous.

    Pieces of equal length are interchangeable, so ``plan_layouts`` packs the whole corpus from
    a length histogram, and the plan's size depends only on ``capacity``. Pieces are then ranked
    within each length, in shards of bounded size, and assigned to slots by rank.
    The result does not depend on partitioning; duplicate rows each get their own slot.
    """
    spark = pieces.sparkSession
    materialized = materialize(
        pieces.select("length", row_as_struct(pieces).alias("row"))
    )
    counts = dict(materialized.groupBy("length").count().limit(capacity + 1).collect())
    slots = spark.createDataFrame(_build_slot_table(plan_layouts(counts, capacity)))

    shard_rows = min(
        get_block_rows(spark), sum(counts.values()) // parallelism(spark) + 1
    )
    n_shards = np.array(
        [counts.get(n, 0) // shard_rows + 1 for n in range(capacity + 1)]
    )
    shard_id = F.pmod(
        F.xxhash64("row.doc_id", "row.piece"), F.lit(n_shards)[F.col("length")]
    )
    sharded = materialized.withColumn("share", shard_id)
    shard_end = F.sum("count").over(Window.partitionBy("length").orderBy("share"))
    slots_by_shard = (
        sharded.groupBy("length", "share")
        .count()
        .withColumn("share_start", shard_end - F.col("count"))
        .join(F.broadcast(slots), "length")
        .filter("first_rank < share_start + count AND share_start < end_rank")
    )
    shard_window = Window.partitionBy("length", "share").orderBy(
        "row.doc_id", "row.piece"
    )
    assigned = (
        sharded.withColumn("number", F.row_number().over(shard_window) - 1)
        .join(slots_by_shard, ["length", "share"])
        .withColumn("slot", F.expr("share_start + number - first_rank"))
        .filter("slot >= 0 AND slot < end_rank - first_rank")
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.expr("first_sequence + slot DIV per_sequence"))
        .withField("offset", F.expr("first_offset + slot % per_sequence * length"))
    )
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(assigned: DataFrame) -> DataFrame:
    """Concatenate assigned pieces into ``sequence_id``, packed ``ids`` and piece ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(
        pieces["ids"], F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return assigned.groupBy("sequence_id").agg(
        ids.alias("ids"), pieces["offset"].alias("offsets")
    )


def plan_layouts(counts: Mapping[int, int], capacity: int) -> list[Layout]:
    """Build a bin-packing plan for ``counts[length]`` pieces of each length.

    A sequence holds at most two pieces longer than a third of its capacity. These are paired
    first, the longest with the longest that still fits. The remaining pieces are packed using
    best-fit decreasing.
    """
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    large_counts = Counter(
        {length: n for length, n in counts.items() if 3 * length > capacity}
    )
    bins = _LayoutsByGap(capacity)
    for layout in _pair_large_pieces(large_counts, capacity):
        bins.put(layout)
    for length in sorted(counts.keys() - large_counts.keys(), reverse=True):
        remaining = counts[length]
        while remaining:
            gap, layout = bins.take_tightest(length) or (
                capacity,
                Layout(remaining, ()),
            )
            per_sequence = min(gap // length, remaining)
            n_filled = min(layout.count, remaining // per_sequence)
            bins.put(Layout(layout.count - n_filled, layout.runs))
            bins.put(Layout(n_filled, (*layout.runs, (length, per_sequence))))
            remaining -= n_filled * per_sequence
    return bins.layouts()


def _pair_large_pieces(remaining: Counter, capacity: int) -> Iterator[Layout]:
    lengths = sorted(+remaining)
    while lengths:
        longest = lengths[-1]
        n_fitting = bisect.bisect_right(lengths, capacity - longest)
        if n_fitting == len(lengths) and remaining[longest] == 1:
            n_fitting -= 1
        runs = Counter([longest, lengths[n_fitting - 1]] if n_fitting else [longest])
        count = min(
            remaining[length] // per_sequence for length, per_sequence in runs.items()
        )
        yield Layout(count, tuple(runs.items()))
        for length, per_sequence in runs.items():
            remaining[length] -= count * per_sequence
            if not remaining[length]:
                lengths.pop(bisect.bisect_left(lengths, length))


class _LayoutsByGap:
    """Layouts indexed by remaining capacity for best-fit lookup."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._gaps: list[int] = []
        self._by_gap: defaultdict[int, list[Layout]] = defaultdict(list)

    def put(self, layout: Layout) -> None:
        if layout.count and layout.runs:
            gap = self._capacity - sum(
                length * per_sequence for length, per_sequence in layout.runs
            )
            bisect.insort(self._gaps, gap)
            self._by_gap[gap].append(layout)

    def take_tightest(self, length: int) -> tuple[int, Layout] | None:
        idx = bisect.bisect_left(self._gaps, length)
        if idx == len(self._gaps):
            return None
        gap = self._gaps.pop(idx)
        return gap, self._by_gap[gap].pop()

    def layouts(self) -> list[Layout]:
        return [layout for gap in sorted(self._by_gap) for layout in self._by_gap[gap]]


def _build_slot_table(layouts: list[Layout]) -> pa.Table:
    """Build one row per layout run, mapping a length's rank range to sequences and offsets."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for count, runs in layouts:
        offset = 0
        for length, per_sequence in runs:
            first_rank = next_rank[length]
            next_rank[length] += count * per_sequence
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    first_sequence,
                    per_sequence,
                    offset,
                )
            )
            offset += length * per_sequence
        first_sequence += count
    columns = [
        "length",
        "first_rank",
        "end_rank",
        "first_sequence",
        "per_sequence",
        "first_offset",
    ]
    return pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)
