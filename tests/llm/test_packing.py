"""Tests for sequence packing against a sequential bin-packing reference."""

import itertools
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    load_reference_tokenizer,
    generate_text,
)
from tests.support import make_df, rows
from twinrank.llm.byte_bpe import ID_TYPE
from twinrank.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
    plan_layouts,
)


def reference_bin_loads(lengths: list[int], capacity: int) -> list[int]:
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large_lengths:
        longest = large_lengths.pop()
        best_fit = max(
            (length for length in large_lengths if longest + length <= capacity),
            default=0,
        )
        if best_fit:
            large_lengths.remove(best_fit)
        loads.append(longest + best_fit)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


@given(st.lists(st.integers(1, 30), max_size=120))
def test_histogram_planning_matches_sequential_packing(lengths):
    sequences = [
        [length for length, n_pieces in runs for _ in range(n_pieces)]
        for count, runs in plan_layouts(Counter(lengths), 30)
        for _ in range(count)
    ]
    assert sorted(itertools.chain(*sequences)) == sorted(lengths)
    assert sorted(map(sum, sequences)) == reference_bin_loads(lengths, 30)


def test_packs_every_token_exactly_once_without_gaps(spark, either_plan, bpe):
    corpus = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n, 1 + 3 * n)) for n in range(60)),
        *((100 + n, "all alike") for n in range(200)),
        *((500 + n, " a" * n) for n in (254, 255, 256, 511, 512)),
    ]
    tokenizer = load_reference_tokenizer()
    expected = Counter()
    for doc_id, text in corpus:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        spans = itertools.pairwise(
            [0, *range((len(ids) - 1) % 256 + 1, len(ids) + 1, 256)]
        )
        expected.update(
            (doc_id, n, a, b - a, ids[a:b].tobytes()) for n, (a, b) in enumerate(spans)
        )

    assigned_df = assign_pieces_to_sequences(
        split_into_pieces(documents(spark, corpus), bpe, 256, 0), 256
    )
    actual = rows(assigned_df)
    assert Counter(row[:5] for row in actual) == expected
    sequences = rows(assemble_sequences(assigned_df))
    assert [sequence_id for sequence_id, _, _ in sequences] == list(
        range(len(sequences))
    )
    loads = sorted(len(ids) // 4 for _, ids, _ in sequences)
    assert loads == reference_bin_loads([row[3] for row in actual], 256)
    assert len({row[5:] for row in actual}) == len(actual)
    for *_, ids, sequence_id, offset in actual:
        assert sequences[sequence_id][1][4 * offset :].startswith(ids)


def test_other_columns_pass_through(spark):
    schema = "doc_id bigint, piece int, length bigint, share string, offset string"
    assigned_df = assign_pieces_to_sequences(
        make_df(spark, schema, [(1, 0, 3, "s", "x"), (2, 0, 7, "t", "y")]), 10
    )
    assert rows(assigned_df) == [(1, 0, 3, "s", 7, 0), (2, 0, 7, "t", 0, 0)]


def test_empty_input_returns_no_rows(spark, bpe):
    assert assign_pieces_to_sequences(
        split_into_pieces(documents(spark, []), bpe, 8, 0), 8
    ).isEmpty()


@pytest.mark.parametrize("length", [0, 11, None])
def test_invalid_piece_length_raises(length):
    with pytest.raises(ValueError, match="length"):
        plan_layouts({length: 1}, 10)
