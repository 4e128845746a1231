"""DartMinHash signatures and exact Jaccard similarity for weighted word shingles."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twinrank.llm.batches import Ragged, concat_ranges, mix64

_HASH_BITS = 48
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_COLUMN_BATCH_SIZE = 2048
# The number of these thresholds that a uniform 64-bit integer exceeds is Poisson(1) distributed.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([2.0**64 / math.e / math.factorial(n) for n in range(10)])
).astype("u8")


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of up to 65,536 texts, with their per-text counts.

    Keys are sorted. Each packs the text's row index above the shingle's 48-bit hash.
    """

    keys: Ragged
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Self:
        """Build shingles of ``width`` lowercased words, split on ASCII whitespace and punctuation.

        A shorter text, including an empty or null one, yields a single shingle of all its words.
        """
        words = _hash_words(Ragged.of_binary(pc.utf8_lower(texts)))
        sizes = np.maximum(words.sizes, width)
        padded = Ragged.of_sizes(np.zeros(sizes.sum(), np.uint64), sizes)
        padded.values[concat_ranges(padded.offsets[:-1], words.sizes)] = words.values
        windows = padded.values
        for shift in range(1, width):
            windows = windows[:-1] * _GOLDEN_GAMMA + padded.values[shift:]

        row_bits = np.arange(len(texts), dtype=np.uint64) << _HASH_BITS
        hashes = mix64(windows[concat_ranges(padded.offsets[:-1], sizes - width + 1)])
        keys = np.sort(
            np.repeat(row_bits, sizes - width + 1) | hashes >> (64 - _HASH_BITS)
        )
        run_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        offsets = np.append(
            np.searchsorted(keys[run_starts], row_bits), len(run_starts)
        )
        return cls(
            Ragged(keys[run_starts], offsets), np.diff(run_starts, append=len(keys))
        )

    @property
    def hashes(self) -> np.ndarray:
        """Each shingle's hash, which is the same in every text."""
        return (self.keys.values & np.uint64((1 << _HASH_BITS) - 1)).view(np.int64)

    @property
    def weights(self) -> np.ndarray:
        """Sublinear term frequency, ``1 + ln(count)``, so a repeated line cannot dominate."""
        return 1 + np.log(self.counts)

    @property
    def totals(self) -> np.ndarray:
        """The total shingle weight of each text."""
        return np.add.reduceat(self.weights, self.keys.offsets[:-1])

    def signatures(self, length: int) -> np.ndarray:
        """Return a signature of ``length`` 16-bit values for each text.

        Two texts match in each coordinate with probability equal to their similarity.

        In DartMinHash (Christiani, 2020), each shingle has a weight-by-rank plane of pseudorandom
        points (darts) determined by hashing. A dart hits a text if it lies below the text's weight
        for that shingle. Each dart maps to a coordinate, which keeps its lowest-ranked hit. Ranks
        are scanned only until all coordinates are filled, so the cost per text is its shingle
        count plus ``length * ln(length)`` darts, rather than their product.
        """
        n_texts = len(self.keys)
        totals = self.totals
        weights = self.weights
        # Weights are at least 1, so split each plane into unit cells, one level per unit of weight.
        n_levels = np.ceil(weights).astype(np.int64)
        shingle = np.repeat(np.arange(len(weights)), n_levels)
        level = concat_ranges(0, n_levels)
        seeds = mix64(self.hashes[shingle] | level << _HASH_BITS)
        cutoffs = (np.minimum(weights[shingle] - level, 1) * (1 << 16)).astype(
            np.uint64
        )
        text_idx = self.keys.owners[shingle]

        empty = np.iinfo(np.uint64).max
        min_ranks = np.full(n_texts * length, empty, np.uint64)
        rank_offsets = np.zeros(n_texts, np.int64)
        n_darts = length * (math.log(length) + 0.5)
        while len(seeds):
            steps = np.ceil(n_darts / totals).astype(np.int64)
            row = np.repeat(np.arange(len(seeds)), steps[text_idx])
            rank = concat_ranges(rank_offsets[text_idx], steps[text_idx]).view(
                np.uint64
            )
            cell_hashes = mix64(seeds[row] + rank)
            for dart_number, threshold in enumerate(_POISSON_CDF_THRESHOLDS, 1):
                has_more = np.flatnonzero(cell_hashes > threshold)
                row = row[has_more]
                rank = rank[has_more]
                cell_hashes = cell_hashes[has_more]
                # A dart's bits encode its weight, signature coordinate and rank within the cell.
                darts = mix64(cell_hashes + np.uint64(dart_number))
                coordinate = ((darts >> 32 & 0xFFFF) * np.uint64(length) >> 16).view(
                    np.int64
                )
                hits = np.where(
                    darts >> 48 < cutoffs[row], rank << 32 | darts & 0xFFFFFFFF, empty
                )
                np.minimum.at(min_ranks, text_idx[row] * length + coordinate, hits)
            pending = (
                (min_ranks == empty).reshape(n_texts, length).any(axis=1)[text_idx]
            )
            seeds = seeds[pending]
            cutoffs = cutoffs[pending]
            text_idx = text_idx[pending]
            rank_offsets = rank_offsets + steps
            n_darts = 2 * length
        return min_ranks.astype("<u2").reshape(n_texts, length)

    def similarity_to(self, other: Self) -> np.ndarray:
        """Return the row-wise weighted Jaccard similarity to the texts in ``other``."""
        keys = self.keys.values
        other_keys = other.keys.values
        idx = np.minimum(np.searchsorted(other_keys, keys), len(other_keys) - 1)
        shared_weights = np.minimum(self.weights, other.weights[idx]) * (
            other_keys[idx] == keys
        )
        overlap = np.add.reduceat(shared_weights, self.keys.offsets[:-1])
        return overlap / (self.totals + other.totals - overlap)

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the pairwise weighted Jaccard similarities between rows ``left`` and ``right``.

        A weight is a sum over occurrences, so overlaps are a product of incidence matrices.
        Shingles that occur in only one text are excluded, so self-similarities are not valid.
        """
        _, shingle, doc_freq = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        counts = np.where(doc_freq[shingle] > 1, self.counts, 0)
        text_idx = np.repeat(self.keys.owners, counts)
        occurrences = np.repeat(shingle, counts) << 32 | concat_ranges(0, counts)
        distinct, column = np.unique(occurrences, return_inverse=True)
        prior_counts = distinct & 0xFFFFFFFF
        increments = np.where(
            prior_counts, np.log1p(1 / np.maximum(prior_counts, 1)), 1
        )

        overlap = np.zeros((len(left), len(right)))
        for start in range(0, len(distinct), _COLUMN_BATCH_SIZE):
            batch_increments = increments[start : start + _COLUMN_BATCH_SIZE]
            in_batch = (column >= start) & (column < start + len(batch_increments))
            incidence = np.zeros((len(self.keys), len(batch_increments)), bool)
            incidence[text_idx[in_batch], column[in_batch] - start] = True
            overlap += (incidence[left] * batch_increments) @ incidence[right].T.astype(
                float
            )
        return overlap / (self.totals[left, None] + self.totals[right] - overlap)


def _hash_words(texts: Ragged) -> Ragged:
    """Return a 64-bit hash of each word, summed over its eight-byte lanes."""
    data = texts.values
    # Unsigned subtraction wraps around, so a single comparison checks a range.
    in_word = np.pad(
        (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80), 1
    )
    boundary = in_word[1:] != in_word[:-1]
    boundary[texts.offsets] = True
    starts = np.flatnonzero(boundary & in_word[1:])
    ends = np.flatnonzero(boundary & in_word[:-1])

    n_lanes = (ends - starts + 7) // 8
    lane = concat_ranges(0, n_lanes)
    lane_starts = np.repeat(starts, n_lanes) + 8 * lane
    excess_bytes = np.maximum(lane_starts + 8 - np.repeat(ends, n_lanes), 0).view(
        np.uint64
    )
    uint64_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    lanes = uint64_windows[lane_starts] << 8 * excess_bytes
    mixed = mix64(lanes + (lane + 1).view(np.uint64) * _GOLDEN_GAMMA + excess_bytes)
    hashes = np.add.reduceat(mixed, np.cumsum(n_lanes) - n_lanes)
    return Ragged(hashes, np.searchsorted(starts, texts.offsets))
