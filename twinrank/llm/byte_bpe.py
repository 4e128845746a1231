"""Vectorised byte-level BPE that produces the same token ids as the ``tokenizers`` library."""

import functools
import json
import re
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from twinrank.llm.batches import Ragged, concat_ranges

# Token ids are packed contiguously in this dtype, which ``numpy.frombuffer`` reads directly.
ID_TYPE = np.dtype("<u4")
# Each distinct word in a slice is encoded only once, so larger slices save work.
ENCODE_BYTES = 1 << 21

_UNKNOWN, _LETTER, _NUMBER, _SPACE, _OTHER = range(5)
_CONTRACTIONS = (b"s", b"t", b"m", b"d", b"re", b"ve", b"ll")
# The merge loop is quadratic in word length; longer words use the library's heap-based encoder.
_LONG_WORD = 48


class ByteBPE:
    """A GPT-2 style tokenizer loaded from a ``tokenizers`` JSON definition.

    The object is serialised with the tasks, so executors do not need access to the file.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        _validate_tokenizer_spec(spec)
        vocabulary = spec["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        left, right, merged = (
            np.array(
                [[vocabulary[a], vocabulary[b], vocabulary[a + b]] for a, b in merges]
            )
            .reshape(-1, 3)
            .astype(np.int64)
            .T
        )
        self._definition = definition
        self._pairs = left << 32 | right
        self._merged = merged.astype(ID_TYPE)
        self._added = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        self._byte_ids = np.array(
            [vocabulary[symbol] for symbol in _byte_symbols()], ID_TYPE
        )
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(_byte_symbols())}
        id_to_bytes = {token_id: content for content, token_id in self._added.items()}
        for token, token_id in vocabulary.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(symbol_to_byte.get, token))
        # The trailing empty entry is the fallback for out-of-vocabulary ids.
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a tokenizer from a ``tokenizer.json`` file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: Ragged) -> Ragged:
        """Encode rows of UTF-8 bytes as token ids. Added tokens are matched but never appended."""
        offsets = np.flatnonzero(self._word_starts(texts))
        words = Ragged(texts.values, offsets).to_binary().dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return Ragged.of_binary(ids, ID_TYPE).regroup(
            np.searchsorted(offsets, texts.offsets)
        )

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of ids to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        tokens = self._spellings.take(np.minimum(ids.values, len(self._spellings) - 1))
        texts = Ragged.of_binary(tokens).regroup(ids.offsets).to_binary()
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    @functools.cached_property
    def token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by token id."""
        return pc.binary_length(self._spellings).to_numpy()

    def firm_breaks(self, data: np.ndarray) -> np.ndarray:
        """Return the offsets where whitespace follows non-whitespace, which no token can span."""
        is_space = self._classes(data) == _SPACE
        return np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1

    def _word_starts(self, texts: Ragged) -> np.ndarray:
        """Return a mask of word start offsets under GPT-2's split pattern, plus the end offset."""
        data = texts.values
        added_starts, added_ends = self._added_spans(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[np.concatenate([texts.offsets, added_starts, added_ends])] = True
        classes = self._classes(data)
        is_space = classes == _SPACE

        is_start = is_boundary.copy()
        is_start[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))
        # Split off the last whitespace character before a word; a plain space becomes its prefix.
        last_space = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
        for _ in range(2):
            last_space -= data[last_space] >> 6 == 0b10
        is_start[last_space] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        is_start[concat_ranges(added_starts + 1, added_ends - added_starts - 1)] = False
        return is_start

    def _added_spans(self, texts: Ragged) -> np.ndarray:
        raw, spans = texts.values.tobytes(), []
        if present := [content for content in self._added if content in raw]:
            longest_first = sorted(present, key=len, reverse=True)
            pattern = re.compile(b"|".join(map(re.escape, longest_first)))
            for start, end in zip(texts.offsets[:-1], texts.offsets[1:]):
                spans += [match.span() for match in pattern.finditer(raw, start, end)]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _classes(self, data: np.ndarray) -> np.ndarray:
        """Map each byte to the character class of the code point it belongs to."""
        cache = self._known_classes
        classes = np.frombuffer(
            bytearray(data).translate(cache[:256].tobytes()), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        codepoints = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for codepoint in np.unique(codepoints[cache[codepoints] == _UNKNOWN]):
            cache[codepoint] = _character_class(chr(codepoint))
        classes[non_ascii] = np.repeat(
            cache[codepoints], 2 + (codepoints >= 0x800) + (codepoints >= 0x10000)
        )
        return classes

    @functools.cached_property
    def _known_classes(self) -> np.ndarray:
        cache = np.full(0x110000, _UNKNOWN, np.uint8)
        cache[:0x80] = [_character_class(chr(codepoint)) for codepoint in range(0x80)]
        return cache

    @functools.cached_property
    def _library(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_added = pc.is_in(words, pa.array(self._added, words.type))
        use_fallback = pc.or_(is_added, pc.greater(pc.binary_length(words), _LONG_WORD))
        merged = self._merge(
            Ragged.of_binary(pc.if_else(use_fallback, b" ", words))
        ).to_binary()
        fallback_ids = [
            np.array(
                self._library.encode(word.decode(), add_special_tokens=False).ids,
                ID_TYPE,
            )
            for word in words.filter(use_fallback).to_pylist()
        ]
        replacements = pa.array([ids.tobytes() for ids in fallback_ids], merged.type)
        return (
            pc.replace_with_mask(merged, use_fallback, replacements)
            if fallback_ids
            else merged
        )

    def _merge(self, words: Ragged) -> Ragged:
        """Repeatedly merge each word's leftmost lowest-rank pair until no merge applies."""
        no_merge_rank = len(self._pairs)
        ids = self._byte_ids[words.values]
        keep_token = np.ones(len(ids), bool)
        ranks = np.append(self._ranks(ids[:-1], ids[1:]), no_merge_rank)[: len(ids)]
        ranks[words.offsets[1:] - 1] = no_merge_rank
        # Each entry packs the merge rank of a token and its successor (high bits) with the token's
        # position (low bits), so a word's minimum entry identifies the next pair to merge.
        entries = ranks << 32 | np.arange(len(ids))
        sizes = words.sizes
        while len(sizes):
            starts = np.cumsum(sizes) - sizes
            min_entries = np.minimum.reduceat(entries, starts)
            can_merge = min_entries >> 32 < no_merge_rank
            merge_idx = np.flatnonzero(entries == np.repeat(min_entries, sizes))[
                can_merge
            ]
            keep_entry = np.repeat(can_merge, sizes)
            starts = starts[can_merge]
            sizes = sizes[can_merge]

            ids[_place(entries[merge_idx])] = self._merged[entries[merge_idx] >> 32]
            keep_token[_place(entries[merge_idx + 1])] = keep_entry[merge_idx + 1] = (
                False
            )
            entries[merge_idx] = no_merge_rank << 32 | _place(entries[merge_idx])
            with_prev = merge_idx[merge_idx > starts]
            with_next = merge_idx[merge_idx + 2 < starts + sizes]
            changed = np.concatenate([with_prev - 1, with_next])
            left = _place(entries[changed])
            right = _place(entries[np.concatenate([with_prev, with_next + 2])])
            entries[changed] = self._ranks(ids[left], ids[right]) << 32 | left
            entries, sizes = entries[keep_entry], sizes - 1
        return Ragged(
            ids[keep_token], np.concatenate([[0], np.cumsum(keep_token)])[words.offsets]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank, returning the number of merges for unknown pairs."""
        pairs = left.astype(np.int64) << 32 | right
        slots = self._rank_slots
        known_pairs = np.append(self._pairs, -1)
        slot_idx = _hash_slot(pairs, len(slots))
        ranks = slots[slot_idx]
        pending = np.flatnonzero(
            (known_pairs[ranks] != pairs) & (ranks < len(self._pairs))
        )
        while len(pending):
            slot_idx[pending] = (slot_idx[pending] + 1) % len(slots)
            ranks[pending] = probed = slots[slot_idx[pending]]
            pending = pending[
                (known_pairs[probed] != pairs[pending]) & (probed < len(self._pairs))
            ]
        return ranks.astype(np.int64)

    @functools.cached_property
    def _rank_slots(self) -> np.ndarray:
        """A hash table of merge ranks with linear probing and a low load factor."""
        empty_marker = len(self._pairs)
        slots = np.full(8 << empty_marker.bit_length(), empty_marker, np.int32)
        pending = np.arange(empty_marker)
        slot_idx = _hash_slot(self._pairs, len(slots))
        while len(pending):
            is_empty = slots[slot_idx] == empty_marker
            slots[slot_idx[is_empty]] = pending[is_empty]
            collided = slots[slot_idx] != pending
            pending = pending[collided]
            slot_idx = (slot_idx[collided] + 1) % len(slots)
        return slots


def _place(entries: np.ndarray) -> np.ndarray:
    return entries & 0xFFFFFFFF


def _hash_slot(pairs: np.ndarray, n_slots: int) -> np.ndarray:
    hashes = pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (hashes >> (65 - n_slots.bit_length())).view(np.int64)


def _byte_symbols() -> list[str]:
    """Return the printable character that represents each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(0x100)
    ]


def _character_class(character: str) -> int:
    """Classify a character with the library's pre-tokenizer to match its Unicode version."""
    pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False)
    for example, char_class in (("a", _LETTER), ("0", _NUMBER), ("\t", _SPACE)):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _OTHER


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported))
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in spec["added_tokens"]
        )
        or any(re.search(r"\s", token["content"]) for token in spec["added_tokens"])
    ):
        raise ValueError("Only plain byte-level BPE, as GPT-2 uses it, is supported.")
