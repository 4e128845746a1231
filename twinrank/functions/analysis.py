"""Text analysis for full-text search: convert tokens to lexemes with positions."""

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinrank.functions.stemming import stem
from twinrank.functions.text import tokens

# The Snowball project's English stop words.
ENGLISH_STOP_WORDS = frozenset("""
    a about above after again against all am an and any are as at be because been before being
    below between both but by can did do does doing don down during each few for from further had
    has have having he her here hers herself him himself his how i if in into is it its itself
    just me more most my myself no nor not now of off on once only or other our ours ourselves out
    over own s same she should so some such t than that the their theirs them themselves then
    there these they this those through to too under until up very was we were what when where
    which while who whom why will with you your yours yourself yourselves
    """.split())
MAX_STOP_WORDS = 100_000
_STEM_CACHE_SIZE = 1 << 18


@dataclass(frozen=True)
class Analyzer:
    """Converts text to lexemes. A corpus and its questions must use the same analyzer.

    Token positions are 1-based and assigned before stop word removal, so stop words leave
    position gaps. With ``stemmer=None``, the remaining tokens are used as lexemes unchanged.
    """

    stop_words: frozenset[str] = ENGLISH_STOP_WORDS
    stemmer: Callable[[str], str] | None = stem

    @classmethod
    def from_table(cls, stop_words_df: DataFrame) -> "Analyzer":
        """Create an analyzer using the stop words in a DataFrame's ``word`` column."""
        rows = stop_words_df.select("word").take(MAX_STOP_WORDS + 1)
        if len(rows) > MAX_STOP_WORDS:
            raise ValueError(f"A stop list holds at most {MAX_STOP_WORDS} words.")
        return cls(frozenset(row.word for row in rows))

    def entries(self, text: Column | str) -> Column:
        """Return ``array<struct<lexeme, positions>>`` in code point order (empty for null text).

        Tokenization runs in Spark. Only the distinct tokens of each Arrow batch are stemmed, which
        avoids the skewed token-to-vocabulary join that stemming would otherwise require.
        """
        return_type = "array<struct<lexeme: string, positions: array<int>>>"
        return F.arrow_udf(self.token_analysis(), return_type)(tokens(text))

    def token_analysis(self) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
        """Return the executor-side function that maps batches of ``tokens`` to ``entries``."""
        stop_words = self.stop_words
        stemmer = self.stemmer or str

        def lexeme_entries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            @functools.lru_cache(_STEM_CACHE_SIZE)
            def to_lexeme(token: str) -> str | None:
                return None if token in stop_words else stemmer(token)

            for token_lists in batches:
                yield _group_by_lexeme(token_lists, to_lexeme)

        return lexeme_entries

    def lexemes(self, text: Column | str) -> Column:
        """Return the distinct lexemes in code point order (empty for null text)."""
        return self.entries(text)["lexeme"]


def _group_by_lexeme(
    token_lists: pa.Array, to_lexeme: Callable[[str], str | None]
) -> pa.Array:
    """Group each row's token positions by lexeme, vectorized over the whole batch."""
    lengths = pc.list_value_length(token_lists).fill_null(0).to_numpy()
    row_ids = np.repeat(np.arange(len(lengths)), lengths)
    positions = np.arange(1, len(row_ids) + 1) - (np.cumsum(lengths) - lengths)[row_ids]

    encoded = token_lists.flatten().dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    lexemes = pa.array(map(to_lexeme, encoded.dictionary.to_pylist()), pa.string())
    lexeme_ranks = pc.rank(lexemes, tiebreaker="dense").to_numpy().astype(np.int64)

    group_keys = row_ids * (len(lexemes) + 1) + lexeme_ranks[token_ids]
    valid_idx = np.flatnonzero(
        lexemes.is_valid().to_numpy(zero_copy_only=False)[token_ids]
    )
    valid_idx = valid_idx[np.argsort(group_keys[valid_idx], kind="stable")]
    offsets = np.flatnonzero(np.diff(group_keys[valid_idx], prepend=-1))

    position_lists = pa.ListArray.from_arrays(
        np.append(offsets, len(valid_idx)).astype(np.int32),
        positions[valid_idx].astype(np.int32),
    )
    entries = pa.StructArray.from_arrays(
        [lexemes.take(token_ids[valid_idx[offsets]]), position_lists],
        ["lexeme", "positions"],
    )
    row_offsets = np.searchsorted(
        row_ids[valid_idx[offsets]], np.arange(len(lengths) + 1)
    )
    return pa.ListArray.from_arrays(row_offsets.astype(np.int32), entries)
