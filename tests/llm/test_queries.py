"""End-to-end query and pipeline tests, checked against SQL and the ``tokenizers`` library."""

import hashlib
import os
import re
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    replace_random_words,
    load_reference_tokenizer,
    generate_text,
)
from tests.support import assert_tables_equal, data_folder, make_df, rows, settings
from twinrank.llm import queries, queries_sql
from twinrank.llm.byte_bpe import ID_TYPE
from twinrank.llm.feistel import Permutation
from twinrank.llm.pseudonyms import rewrite_text
from twinrank.runtime import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def folder() -> str:
    return data_folder("sf0.01")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicate_report, queries_sql.EXACT_DUPLICATE_REPORT),
        (queries.secret_report, queries_sql.SECRET_COUNTS),
        (queries.license_report, queries_sql.LICENSE_FAMILIES),
        (queries.url_verdicts, queries_sql.SITE_RULE_MATCHES),
    ],
    ids=["exact_duplicates", "secrets", "licenses", "urls"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(statement))
    assert_tables_equal(query(spark, folder).select(expected.column_names), expected)


@pytest.mark.parametrize(
    ("query", "absent"),
    [
        (queries.url_verdicts, "Python|Arrow|Pandas|Cartesian|NestedLoop"),
        (queries.license_report, "Python|Arrow|Pandas|Exchange"),
        (
            queries.secret_report,
            "Exchange|BatchEvalPython|ArrowEvalPython.*ArrowEvalPython",
        ),
        (queries.pseudonymized_documents, "Exchange|ArrowEvalPython.*ArrowEvalPython"),
    ],
    ids=["urls", "licenses", "secrets", "pseudonyms"],
)
def test_query_plans_avoid_unnecessary_udfs_and_shuffles(
    spark, folder, capsys, query, absent
):
    query(spark, folder).explain()
    assert not re.search(absent, capsys.readouterr().out, re.DOTALL)


def test_readme_example_runs(spark, tmp_path):
    readme = Path(queries.__file__).with_name("README.md").read_text()
    [example] = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, generate_text(n % 3, 900), "xx", None, None) for n in range(5)],
    )
    vocabulary_path = Path(os.environ["TOKENIZER_DIR"]) / queries.VOCABULARY_FILE
    # The key is a dummy test value.
    exec(
        example,
        {
            "docs": docs,
            "key": b"k" * 16,
            "vocabulary": vocabulary_path,
            "output": tmp_path,
        },
    )
    assert spark.read.parquet(str(tmp_path / "sequences")).count() == 4


def test_language_detection_is_accurate_on_holdout_set(spark, folder):
    docs = queries.read_table(spark, folder, "documents")
    predictions_df = queries.language_report(spark, folder).join(docs, "doc_id")
    actual = rows(predictions_df.selectExpr("doc_id", "held_out", "lang_pred = lang"))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _ in actual
    )
    assert (
        np.mean([is_correct for _, held_out, is_correct in actual if held_out]) >= 0.98
    )


def test_token_digests_match_reference(spark, folder):
    tokenizer = load_reference_tokenizer()
    expected = []
    for doc_id, text, *_ in rows(queries.read_table(spark, folder, "documents")):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE)
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, text.encode()))
        expected.append((doc_id, len(ids), *digests))
    assert (
        rows(queries.token_round_trip(spark, folder).drop("reused_bytes")) == expected
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The key and email address are dummy test values.
    key = "made up for the test"
    pii_text = f"{generate_text(3, 40)} ann@example.org"
    texts = {1: generate_text(1, 200), 2: generate_text(2, 2000), 3: pii_text}
    dropped_texts = {
        4: None,
        5: "1234",
        6: texts[1].replace(" ", "\n"),
        7: replace_random_words(texts[1], 1, 0),
    }
    all_texts = texts | dropped_texts
    records = [
        (n, text, None if n == 2 else "xx", None, None) for n, text in all_texts.items()
    ]
    colliding_columns = {
        name: F.lit(0) for name in ("score", "row", "pii", "kept", "length")
    }
    docs = make_df(spark, DOCUMENTS_SCHEMA, [*records, records[0]]).withColumns(
        colliding_columns
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    with settings(spark, {queries.PSEUDONYM_KEY_CONF: key}):
        packed = rows(corpus_pipeline.run(spark, str(tmp_path)))
        assert (
            corpus_pipeline.replace_personal_data(spark, docs, "").dtypes == docs.dtypes
        )

    texts[3] = rewrite_text(pii_text, Permutation(key.encode()))[0]
    tokenizer = load_reference_tokenizer()
    ids = {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for n, text in texts.items()
    }
    assert sum(length for _, _, _, length, *_ in packed) == sum(map(len, ids.values()))
    for doc_id, _, start, length, checksum, _, _ in packed:
        assert checksum == zlib.crc32(
            np.array(ids[doc_id][start : start + length], ID_TYPE)
        )


def test_invalid_utf8_is_treated_as_replacement_characters(spark, tmp_path):
    # The malformed text is synthetic test data.
    docs = spark.sql(
        "SELECT 1L AS doc_id, CAST(X'6361FF66C3' AS string) AS text, 'xx' AS lang"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    n_tokens = len(
        load_reference_tokenizer()
        .encode("ca\ufffdf\ufffd", add_special_tokens=False)
        .ids
    )
    assert rows(queries.token_round_trip(spark, str(tmp_path)).select("n_tokens")) == [
        (n_tokens,)
    ]
    assert rows(queries.secret_report(spark, str(tmp_path)).select("spans")) == [("",)]
    assert rows(corpus_pipeline.run(spark, str(tmp_path)).select("length")) == [
        (n_tokens + 1,)
    ]


def test_pipeline_stages_survive_executor_loss(spark, monkeypatch):
    texts = [
        generate_text(1, 200),
        generate_text(2, 200),
        generate_text(1, 200),
        replace_random_words(generate_text(2, 200), 1, 0),
    ]
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, text, "xx", None, None) for n, text in enumerate(texts)],
    )
    original_checkpoint = type(docs).checkpoint
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def checkpoint_and_simulate_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert not spark._jsc.getPersistentRDDs()
        return checkpointed_df

    monkeypatch.setattr(type(docs), "checkpoint", checkpoint_and_simulate_executor_loss)
    legacy_defaults = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, legacy_defaults):
        for _, stage in corpus_pipeline.PIPELINE_STAGES:
            docs = materialize(stage(spark, docs, ""))
    assert rows(docs.select("doc_id")) == [(0,), (1,)]


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
