"""Tests for DartMinHash signatures and near-duplicate clusters against an all-pairs comparison."""

import itertools
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    reference_connected_components,
)
from tests.support import rows
from twinrank.llm.dart_minhash import Shingles
from twinrank.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes


def weights(text: str | None) -> Counter:
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def weighted_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


WORDS = st.sampled_from(
    ["a", "A", "b", "é", "a,", "7", "ninebytes", "ninebytez", " ", "\n"]
)
TEXTS = st.lists(WORDS, max_size=25).map(" ".join)


@given(st.lists(st.tuples(TEXTS, TEXTS), min_size=1, max_size=4))
def test_paired_and_matrix_similarities_match_weighted_jaccard(pairs):
    left, right = zip(*pairs)
    expected = [weighted_jaccard(weights(a), weights(b)) for a, b in pairs]
    paired = Shingles.of(pa.array(left), 5).similarity_to(
        Shingles.of(pa.array(right), 5)
    )
    left_ids = np.arange(len(pairs))
    matrix = Shingles.of(pa.array(left + right), 5).similarities(
        left_ids, left_ids + len(pairs)
    )
    assert paired == pytest.approx(expected)
    assert matrix.diagonal() == pytest.approx(expected)


@pytest.mark.parametrize(
    ("left", "right"),
    [
        (generate_text(1, 12), replace_random_words(generate_text(1, 12), 1, 3)),
        (generate_text(2, 300), replace_random_words(generate_text(2, 300), 8, 0)),
        (
            generate_text(3, 40_000),
            replace_random_words(generate_text(3, 40_000), 3000, 0),
        ),
        (" ".join([generate_text(4, 9)] * 30), " ".join([generate_text(4, 9)] * 3)),
        (generate_text(5, 100), generate_text(6, 100)),
    ],
    ids=["short", "near", "long", "weighted", "unrelated"],
)
def test_signature_match_rate_estimates_weighted_jaccard(left, right):
    left_signature, right_signature = Shingles.of(
        pa.array([left, right]), 5
    ).signatures(4096)
    expected = weighted_jaccard(weights(left), weights(right))
    assert (left_signature == right_signature).mean() == pytest.approx(
        expected, abs=0.03
    )


def test_signatures_are_independent_of_batching():
    texts = ["", None, "one", generate_text(1, 7), generate_text(2, 5000)]
    batched = Shingles.of(pa.array(texts), 5).signatures(125)
    unbatched = [
        Shingles.of(pa.array([text], pa.string()), 5).signatures(125)[0]
        for text in texts
    ]
    assert np.array_equal(batched, unbatched)


def test_clusters_match_brute_force(spark, either_plan):
    source = generate_text(1, 150)
    prefix = generate_text(2, 90)
    revisions = [generate_text(3, 200)]
    for step in range(25):
        revisions.append(replace_random_words(revisions[-1], 3, step))
    texts = [
        *revisions,
        *(replace_random_words(source, 1 + n % 4, n) for n in range(70)),
        *(f"{prefix} {generate_text(100 + n, 5 + n)}" for n in range(30)),
        *[generate_text(4, 50)] * 40,
        generate_text(4, 50).upper(),
        *(generate_text(200 + n, 1 + n) for n in range(20)),
    ]
    shingle_sets = [weights(text) for text in texts]
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if weighted_jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    cluster_sizes = Counter(roots.values())
    expected = [
        (n, roots[n], cluster_sizes[roots[n]], roots[n] == n) for n in range(len(texts))
    ]
    clusters_df = near_duplicate_classes(documents(spark, enumerate(texts))).drop(
        "row_key"
    )
    assert rows(clusters_df) == expected


def test_handles_edge_case_rows_column_conflicts_and_similarity_at_threshold(spark):
    words = generate_text(1, 104).split()
    corpus = [
        *EDGE_CASE_ROWS,
        (1, " ".join(words)),
        (2, " ".join(words[:84])),
        (3, " ".join(words[21:])),
    ]
    docs = documents(spark, corpus).withColumns(
        {"node": F.lit("n"), "signature": F.lit("s")}
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[0] for row in rows(deduplicated_df)] == [
        None,
        -3,
        1,
        3,
        901,
        904,
        905,
        905,
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()
