"""Helpers for building small test corpora."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tests.support import make_df
from twinrank.llm.queries import VOCABULARY_FILE

_SYLLABLES = "ka lo mi nu pe ra si to vu we xa yo zi bé dü".split()


def generate_text(seed: int, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with three partitions."""
    return make_df(spark, "doc_id bigint, text string", rows).repartition(3)


def load_reference_tokenizer() -> Tokenizer:
    """Load the vocabulary with the ``tokenizers`` library, as a reference implementation."""
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


# Null and blank texts, a very long text, a duplicate row, a duplicate id and null ids.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (904, generate_text(904, 60_000)),
    (905, generate_text(905, 30)),
    (905, generate_text(905, 30)),
    (905, generate_text(906, 30)),
    (None, generate_text(905, 30)),
    (None, generate_text(907, 30)),
    (-3, "漢字 😀 e\u0301\u00a0\x00"),
]
