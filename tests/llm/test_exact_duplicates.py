"""Tests for exact deduplication against a pure-Python grouping reference."""

import hashlib
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import rows
from twinrank.llm.exact_duplicates import drop_exact_duplicates, exact_duplicate_groups

SHARED_PREFIX = generate_text(0, 40)
CORPUS = [
    *EDGE_CASE_ROWS,
    *((1000 + n, "the  hot\ttext" if n % 2 else "the hot\r\ntext") for n in range(400)),
    *((2000 + n, f"{SHARED_PREFIX} {n % 60}") for n in range(200)),
    *[(7, "one id, many rows")] * 90,
    (1, "a b"),
    (2, " a b"),
    (3, "a\u00a0b"),
    (4, "A b"),
    (5, "a\x0b\x0cb"),
]


def expected_groups(corpus) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in corpus:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for content, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(content.encode()).hexdigest()
        expected.update(
            (doc_id, ids[0], len(ids), n == 0, digest) for n, doc_id in enumerate(ids)
        )
    return expected


def test_groups_span_batches_and_ranges(spark, either_plan):
    groups_df = exact_duplicate_groups(documents(spark, CORPUS)).drop("row_key")
    assert Counter(rows(groups_df)) == expected_groups(CORPUS)


def test_deduplication_keeps_one_complete_row_per_group(spark, either_plan):
    conflicting_cols = {
        name: F.lit(name) for name in ("row", "row_key", "kept", "content", "a.b")
    }
    docs = documents(spark, CORPUS).withColumns(conflicting_cols)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = Counter(
        row[0] for row in expected_groups(CORPUS).elements() if row[3]
    )
    actual = rows(deduplicated_df)
    assert Counter(row[0] for row in actual) == expected_ids
    assert all(
        row[:2] in CORPUS and row[2:] == tuple(conflicting_cols) for row in actual
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
