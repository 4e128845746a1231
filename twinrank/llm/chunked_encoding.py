"""BPE encoding with chunk-level deduplication across documents, and token decoding."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinrank.llm.batches import Ragged, concat_ranges, sliced_udf, iter_slices
from twinrank.llm.byte_bpe import ENCODE_BYTES, ID_TYPE, ByteBPE
from twinrank.llm.documents import row_key, text_or_empty
from twinrank.operators.joins import salted_join
from twinrank.runtime import get_max_broadcast_bytes, materialize

_WINDOW_BYTES = 16
_FILTER_BITS_PER_CHUNK = 64
_NO_TOKEN = np.iinfo(ID_TYPE).max
_CHUNK_KEYS_SCHEMA = "row_key string, keys array<binary>"
_ENCODED_SCHEMA = "doc_id bigint, ids binary, reused_bytes bigint"


def encode_documents(
    docs: DataFrame, bpe: ByteBPE, chunk_bytes: int = 1024
) -> DataFrame:
    """Encode each document, producing exactly the same token ids as encoding without chunking.

    Returns one row per input row: ``doc_id``, ``ids`` (binary, little-endian unsigned 32-bit
    integers) and ``reused_bytes`` (the number of text bytes in shared chunks).

    Content-defined chunking with a rolling hash splits texts into chunks of about ``chunk_bytes``.
    Chunks that occur more than once in the corpus are encoded once and joined back to their
    documents. Words at chunk boundaries are then re-encoded, expanding outwards until the tokens
    stop changing. Documents with no shared chunks are encoded within their partition, without a
    shuffle. ``docs`` is scanned several times.

    Null text is treated as empty and produces no token ids. Rows with a null ``doc_id`` and
    duplicate rows are encoded normally. Other columns are ignored. Empty input returns no rows.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        row_key().alias("row_key"),
        text_or_empty().alias("text"),
    )
    chunker = _Chunker(chunk_bytes)
    chunk_keys = materialize(texts.mapInArrow(chunker.list_chunks, _CHUNK_KEYS_SCHEMA))
    occurrences = chunk_keys.select("row_key", F.explode("keys").alias("key"))
    shared_keys = materialize(
        occurrences.groupBy("key").count().filter("count > 1").select("key")
    )
    chunker = _Chunker(chunk_bytes, _KeyFilter.of(shared_keys))

    def encode_chunks(chunks: pa.Array) -> pa.Array:
        return bpe.encode(Ragged.of_binary(chunks)).to_binary().cast(pa.binary())

    encoded_chunks = (
        texts.select("text")
        .mapInArrow(chunker.shared_chunks, "key binary, chunk binary")
        .dropDuplicates(["key"])
        .select(
            "key",
            sliced_udf(encode_chunks, "binary", ENCODE_BYTES)("chunk").alias("ids"),
        )
    )
    shared_chunk_refs = materialize(
        chunk_keys.select("row_key", F.explode(F.array_distinct("keys")).alias("key"))
        .filter(sliced_udf(chunker.shared.may_hold, "boolean")("key"))
        .distinct()
    )
    chunks_by_doc = (
        salted_join(shared_chunk_refs, encoded_chunks, "key", "row_key")
        .groupBy("row_key")
        .agg(F.collect_list(F.struct("key", "ids")).alias("supplied"))
    )

    def encode_with_reuse(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, ENCODE_BYTES):
            yield _assemble_chunks(batch, chunker.cut(batch["text"]), bpe)

    def encode_without_reuse(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, ENCODE_BYTES):
            unshared_docs = batch.filter(~chunker.shares(batch["text"]))
            ids = bpe.encode(Ragged.of_binary(unshared_docs["text"]))
            yield _build_encoded_batch(
                unshared_docs, ids, np.zeros(len(unshared_docs), np.int64)
            )

    docs_with_shared_chunks = texts.mapInArrow(chunker.sharing_documents, texts.schema)
    return (
        docs_with_shared_chunks.join(chunks_by_doc, "row_key", "left")
        .mapInArrow(encode_with_reuse, _ENCODED_SCHEMA)
        .unionByName(texts.mapInArrow(encode_without_reuse, _ENCODED_SCHEMA))
    )


def decode_tokens(ids: Column | str, bpe: ByteBPE) -> Column:
    """Decode packed token ids to text, including special tokens.

    Null or empty input returns an empty string. Out-of-vocabulary ids are skipped. Invalid UTF-8,
    such as a partial character at either end of a split sequence, is replaced with U+FFFD.
    """

    def decode_ids(packed: pa.Array) -> pa.Array:
        return bpe.decode(Ragged.of_binary(packed, ID_TYPE))

    return sliced_udf(decode_ids, "string", ENCODE_BYTES)(ids)


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in a packed binary value."""
    return (F.octet_length(ids) / ID_TYPE.itemsize).cast("bigint")


@dataclass(frozen=True)
class _Chunks:
    """A batch of texts, the same bytes split into chunks, and each chunk's 128-bit hash key."""

    texts: Ragged
    chunks: Ragged
    keys: pa.Array

    @property
    def firsts(self) -> np.ndarray:
        """The index of each text's first chunk, followed by the total chunk count."""
        return np.searchsorted(self.chunks.offsets, self.texts.offsets)

    def total_by_text(self, chunk_values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(chunk_values)])[self.firsts])


@dataclass(frozen=True)
class _KeyFilter:
    """A Bloom filter of chunk keys, sized to fit within the broadcast limit.

    A false positive only shuffles a chunk that could have been encoded locally.
    """

    bits: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame) -> "_KeyFilter":
        target_words = keys.count() * _FILTER_BITS_PER_CHUNK // 64
        n_words = max(
            1, min(target_words, get_max_broadcast_bytes(keys.sparkSession) // 16)
        )
        hashes = (
            F.conv(F.hex(F.substring("key", 1 + 4 * i, 4)), 16, 10) for i in range(4)
        )
        bit_positions = F.array(
            *(hash32.cast("bigint") % (64 * n_words) for hash32 in hashes)
        )
        words = (
            keys.select(F.explode(bit_positions).alias("place"))
            .groupBy(F.shiftright("place", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits"))
            .toArrow()
        )
        bits = np.zeros(n_words, np.int64)
        bits[words["word"].to_numpy()] = words["bits"].to_numpy()
        return cls(bits)

    def may_hold(self, keys: pa.Array) -> pa.Array:
        hashes = Ragged.of_binary(keys, ">u4").values.reshape(-1, 4).astype(np.int64)
        bit_positions = hashes % (64 * len(self.bits))
        return pa.array(
            (self.bits[bit_positions >> 6] >> (bit_positions & 63) & 1).all(axis=1)
        )


@dataclass(frozen=True)
class _Chunker:
    """A content-defined chunker that gives every pass over the texts the same chunk boundaries."""

    chunk_bytes: int
    shared: _KeyFilter | None = None

    def cut(self, column: pa.Array) -> _Chunks:
        texts = Ragged.of_binary(column)
        is_candidate = _rolling_hashes(texts.values) < (1 << 32) // self.chunk_bytes
        ends = np.flatnonzero(is_candidate[:-1]) + _WINDOW_BYTES
        text_starts = texts.offsets[np.searchsorted(texts.offsets, ends, "right") - 1]
        ends = ends[
            (ends - text_starts >= _WINDOW_BYTES) & (texts.values[ends] >> 6 != 0b10)
        ]
        # Drop boundaries near another boundary or a text's edge: tiny chunks are not worth reusing.
        candidates = np.union1d(ends, texts.offsets)
        meets_min_size = np.diff(candidates) >= self.chunk_bytes // 8
        offsets = np.union1d(
            candidates[1:-1][meets_min_size[:-1] & meets_min_size[1:]], texts.offsets
        )
        chunks = Ragged(texts.values, offsets)
        keys = map(xxhash.xxh3_128_digest, chunks.to_binary().to_pylist())
        return _Chunks(texts, chunks, pa.array(keys, pa.binary()))

    def shares(self, column: pa.Array) -> np.ndarray:
        chunked = self.cut(column)
        return (
            chunked.total_by_text(self.shared.may_hold(chunked.keys).to_numpy(False))
            > 0
        )

    def list_chunks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            chunked = self.cut(batch["text"])
            keys = pa.ListArray.from_arrays(chunked.firsts, chunked.keys)
            yield pa.record_batch({"row_key": batch["row_key"], "keys": keys})

    def shared_chunks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            chunked = self.cut(batch["text"])
            chunks = {
                "key": chunked.keys,
                "chunk": chunked.chunks.to_binary().cast(pa.binary()),
            }
            yield pa.record_batch(chunks).filter(self.shared.may_hold(chunked.keys))

    def sharing_documents(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            yield batch.filter(self.shares(batch["text"]))


def _slice_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in iter_slices(batch["text"], max_bytes=max_bytes)
    )


def _rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the polynomial hash of each sliding byte window by repeatedly doubling its width."""
    base, width = 0x9E3779B1, 1
    hashes = data.astype(np.uint32) * np.uint32(base)
    while width < _WINDOW_BYTES:
        left_hashes = hashes[:-width] * np.uint32(pow(base, width, 1 << 32))
        hashes = np.add(left_hashes, hashes[width:], out=left_hashes)
        width *= 2
    return hashes


def _assemble_chunks(
    batch: pa.RecordBatch, chunked: _Chunks, bpe: ByteBPE
) -> pa.RecordBatch:
    """Encode chunks with no precomputed ids, concatenate all in order and repair the boundaries."""
    shared_keys, shared_ids = batch["supplied"].flatten().flatten()
    source_idx = (
        pc.index_in(chunked.keys, shared_keys).fill_null(-1).to_numpy().astype(np.int64)
    )
    reused_bytes = chunked.total_by_text(chunked.chunks.sizes * (source_idx >= 0))
    unmatched = np.flatnonzero(source_idx < 0)
    source_idx[unmatched] = len(shared_ids) + np.arange(len(unmatched))
    local_ids = bpe.encode(chunked.chunks.take(unmatched)).to_binary()
    ordered_ids = pa.concat_arrays([shared_ids.cast(local_ids.type), local_ids]).take(
        source_idx
    )
    ids = _repair_chunk_boundaries(
        chunked, Ragged.of_binary(ordered_ids, ID_TYPE).values, bpe
    )
    return _build_encoded_batch(batch, ids, reused_bytes)


def _repair_chunk_boundaries(chunked: _Chunks, ids: np.ndarray, bpe: ByteBPE) -> Ragged:
    """Re-encode words that span a chunk boundary, then their neighbours, until nothing changes.

    Words are delimited by ``ByteBPE.firm_breaks``, which no token can span, so once a word's tokens
    are unchanged, the words beyond it are unaffected too.
    """
    texts = chunked.texts
    is_word_boundary = np.zeros(len(texts.values) + 1, bool)
    is_word_boundary[texts.offsets] = is_word_boundary[
        bpe.firm_breaks(texts.values)
    ] = True
    words = Ragged(texts.values, np.flatnonzero(is_word_boundary))
    aligned_ids = _align_tokens_to_bytes(ids, bpe)
    mid_word_offsets = chunked.chunks.offsets[~is_word_boundary[chunked.chunks.offsets]]
    pending = np.unique(np.searchsorted(words.offsets, mid_word_offsets) - 1)
    while len(pending):
        pending_words = words.take(pending)
        positions = concat_ranges(words.offsets[pending], pending_words.sizes)
        new_ids = _align_tokens_to_bytes(bpe.encode(pending_words).values, bpe)
        changed = pending[
            np.logical_or.reduceat(
                new_ids != aligned_ids[positions], pending_words.offsets[:-1]
            )
        ]
        aligned_ids[positions] = new_ids
        pending = np.unique(np.clip([changed - 1, changed + 1], 0, len(words) - 1))
    starts = np.flatnonzero(aligned_ids != _NO_TOKEN)
    return Ragged(aligned_ids[starts], np.searchsorted(starts, texts.offsets))


def _align_tokens_to_bytes(ids: np.ndarray, bpe: ByteBPE) -> np.ndarray:
    """Return an array with each token id at its starting byte and ``_NO_TOKEN`` elsewhere."""
    sizes = bpe.token_bytes[ids]
    aligned_ids = np.full(sizes.sum(), _NO_TOKEN, ID_TYPE)
    aligned_ids[np.cumsum(sizes) - sizes] = ids
    return aligned_ids


def _build_encoded_batch(
    batch: pa.RecordBatch, ids: Ragged, reused_bytes: np.ndarray
) -> pa.RecordBatch:
    packed = ids.to_binary().cast(pa.binary())
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "ids": packed, "reused_bytes": reused_bytes}
    )
