"""Tests for BPE encoding and decoding, checked against the ``tokenizers`` library."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    load_reference_tokenizer,
    generate_text,
)
from tests.support import make_df, rows
from twinrank.llm.batches import Ragged
from twinrank.llm.byte_bpe import ID_TYPE, ByteBPE
from twinrank.llm.chunked_encoding import decode_tokens, encode_documents

REFERENCE_TOKENIZER = load_reference_tokenizer()
EDGE_CASE_FRAGMENTS = [
    *"astd' \n\t\u00a0\u3000é漢😀1².\x1c\x85\u0301",
    "re",
    "ll",
    "aaaa",
    "<|endoftext|>",
    "<|",
]


def reference_packed_ids(text: str | None) -> bytes:
    return np.array(
        REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, ID_TYPE
    ).tobytes()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
    )
)
def test_encoding_matches_reference_and_round_trips(bpe, texts):
    ids = bpe.encode(Ragged.of_binary(pa.array(texts, pa.string())))
    assert ids.to_binary().to_pylist() == [reference_packed_ids(text) for text in texts]
    assert bpe.decode(ids).to_pylist() == texts


@pytest.mark.parametrize("chunk_bytes", [16, 256])
def test_reuses_shared_chunks_and_repairs_chunk_boundaries(
    spark, either_plan, bpe, chunk_bytes
):
    passage = generate_text(1, 600)
    edge_case_text = generate_text(2, 900, EDGE_CASE_FRAGMENTS)
    corpus = [
        *EDGE_CASE_ROWS,
        *(
            (n, f"{generate_text(10 + n, n)} {passage} {generate_text(50 + n, 9)}")
            for n in range(30)
        ),
        (40, edge_case_text),
        (41, replace_random_words(edge_case_text, 5, 0)),
        *((42 + n, "x" * n + passage.replace(" ", "")) for n in range(2)),
        *((44 + n, " " * 3000 + "a" * 3000) for n in range(2)),
    ]
    docs = documents(spark, corpus).withColumns({"ids": F.lit(0), "key": F.lit(0)})
    encoded_df = encode_documents(docs, bpe, chunk_bytes)
    actual = rows(
        encoded_df.select("doc_id", "ids", decode_tokens("ids", bpe), "reused_bytes")
    )
    expected = [
        (doc_id, reference_packed_ids(text), text or "") for doc_id, text in corpus
    ]
    assert Counter(row[:3] for row in actual) == Counter(expected)
    assert all(
        reused > len(passage) / 2
        for doc_id, _, _, reused in actual
        if doc_id in range(30)
    )


def test_encoding_handles_empty_input(spark, bpe):
    assert encode_documents(documents(spark, []), bpe).isEmpty()


def test_decoding_partial_characters_and_unknown_ids_matches_reference(spark, bpe):
    emoji_ids = REFERENCE_TOKENIZER.encode("a😀b", add_special_tokens=False).ids
    id_lists = [emoji_ids[:2], emoji_ids[2:], [50256, 64, 4_000_000, 65], []]
    packed = [(n, np.array(ids, ID_TYPE).tobytes()) for n, ids in enumerate(id_lists)]
    df = make_df(spark, "n int, ids binary", [*packed, (9, None)])
    expected = [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    assert [text for _, text in rows(df.select("n", decode_tokens("ids", bpe)))] == [
        *expected,
        "",
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBPE.from_file(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
