"""Tests that long tasks lose no more model calls on failure than short ones. Prompts are synthetic."""

import collections
import itertools

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import make_df, rows
from tests.test_model_calls import CallLog, make_questions_df
from twinrank.models import LanguageModel
from twinrank.operators.generation import generate
from twinrank.plans import inference
from twinrank.plans.answer_table import AnswerTable
from twinrank.runtime import parallelism
from twinrank.sources.batch_table import BatchTable
from twinrank.sources.call_log import read_log


def plain_prompts(questions):
    prompt_columns = ("system_message", "user_message", "first_source")
    return questions.withColumns(dict.fromkeys(prompt_columns, F.col("question")))


def make_task_id_model():
    return LanguageModel(lambda: lambda request: str(TaskContext.get().taskAttemptId()))


def count_calls_per_task(spark, n_prompts):
    store = BatchTable.scratch(spark, "answers")
    questions = make_questions_df(spark, ["a"] * n_prompts)
    answers = inference.answer_incrementally(
        store, questions, plain_prompts, make_task_id_model()
    )
    return collections.Counter(task_id for _, task_id, _ in rows(answers))


def test_task_count_does_not_grow_with_prompt_count(spark):
    calls_per_task = count_calls_per_task(spark, 3000)
    assert (calls_per_task.total(), len(calls_per_task)) == (3000, parallelism(spark))


def test_unmounted_store_uses_one_task_per_commit(spark, monkeypatch):
    monkeypatch.setattr(inference, "mounted_path", lambda *_: None)
    calls_per_task = count_calls_per_task(spark, 32 * parallelism(spark))
    assert (calls_per_task.total(), len(calls_per_task)) == (
        32 * parallelism(spark),
        2 * parallelism(spark),
    )


def test_late_task_failure_preserves_committed_calls(spark, tmp_path):
    def make_failing_client():
        counter = itertools.count()

        def reply(request):
            if next(counter) == 70:
                raise SystemExit("stopped for the test")
            return str(TaskContext.get().partitionId())

        return reply

    store = BatchTable(spark, str(tmp_path / "my answers"))
    n_prompts = 200 * parallelism(spark)
    args = store, make_questions_df(spark, ["a"] * n_prompts), plain_prompts
    with pytest.raises(Exception, match="stopped for the test"):
        inference.answer_incrementally(*args, LanguageModel(make_failing_client))
    answers = rows(
        inference.answer_incrementally(*args, LanguageModel(lambda: lambda _: "later"))
    )
    assert [query_id for query_id, *_ in answers] == list(range(n_prompts))
    committed_per_partition = collections.Counter(
        answer for _, answer, _ in answers if answer != "later"
    )
    assert max(committed_per_partition.values()) == 64


def test_task_retry_repeats_only_calls_from_truncated_log_line(spark, tmp_path_factory):
    calls = CallLog(tmp_path_factory.mktemp("calls"))
    log_dir = tmp_path_factory.mktemp("log")
    prompts = plain_prompts(make_questions_df(spark, ["a"] * 100))
    model = LanguageModel(calls.chat(), calls_per_commit=1)
    expected = rows(generate(prompts, model, ["query_id"], log_folder=str(log_dir)))
    assert len(calls.new_inputs()) == 100
    # Simulate a partial write by truncating a log file.
    log_file = next(log_dir.glob("*/*"))
    log_file.write_bytes(log_file.read_bytes()[:-9])
    assert (
        rows(generate(prompts, model, ["query_id"], log_folder=str(log_dir)))
        == expected
    )
    assert len(calls.new_inputs()) == 1
    assert rows(read_log(spark, str(log_dir))) == expected


def test_build_and_refresh_task_counts_match_parallelism(spark, tmp_path):
    questions = make_questions_df(spark, ["a"] * 3000)
    sources = questions.selectExpr("query_id", "0 AS slot", "1L AS id")
    old_corpus, new_corpus = (
        make_df(spark, "id bigint, text string", [(1, text)]) for text in ("old", "new")
    )
    answer_table = AnswerTable(
        spark, str(tmp_path), "text", "text", make_task_id_model()
    )
    initial_df = answer_table.build(questions, sources, old_corpus).read()
    refreshed_df = (
        answer_table.refresh(questions, sources, new_corpus, new_corpus)
        .read()
        .filter("status = 'changed'")
    )
    for stored_df in (initial_df, refreshed_df):
        calls_per_task = collections.Counter(rows(stored_df.select("answer")))
        assert (calls_per_task.total(), len(calls_per_task)) == (
            3000,
            parallelism(spark),
        )
