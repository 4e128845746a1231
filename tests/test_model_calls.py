"""Tests for embedding and generation with custom models. All prompts and replies are synthetic."""

import json
import uuid
from datetime import UTC, datetime

import pytest
from pyspark import TaskContext

from tests.support import data_folder, make_df, rows, run_sql
from twinrank.models import LanguageModel, hashing_embedder, quoting_chat
from twinrank.operators.embedding import with_embedding
from twinrank.operators.generation import PROMPT_TOO_LONG_ERROR
from twinrank.operators.match_tables import TABLE_INSTRUCTIONS, MatchTables
from twinrank.operators.prompts import (
    CITATION_INSTRUCTIONS,
    build_citation_prompts,
    build_section_contexts,
)
from twinrank.plans.answer_table import AnswerTable
from twinrank.plans.answers import answer_by_any_word, answer_by_pages
from twinrank.plans.hybrid import SearchSettings
from twinrank.plans.indexes import EmbeddingTable
from twinrank.plans.inference import (
    answer_incrementally,
    embed_incrementally,
    delete_failed_calls,
)
from twinrank.plans.knowledge_base import load_and_answer
from twinrank.queries.answers import (
    answer_refresh,
    generate_answers,
    keyword_answer_reduce,
)
from twinrank.queries.answers_sql import HYBRID_ANSWER
from twinrank.queries.streams import stream_hybrid_answer
from twinrank.sources import catalog
from twinrank.sources.batch_table import BatchTable
from twinrank.sources.merged_table import MergedTable


class CallLog:
    """Provides fake models that log their inputs to a directory shared with worker processes."""

    def __init__(self, folder):
        self.folder = folder
        self.seen = set()

    def embedder(self):
        folder = self.folder

        def embed(texts):
            (folder / uuid.uuid4().hex).write_text(json.dumps(texts))
            return [[len(text), 1, 2] for text in texts]

        return lambda: embed

    def chat(self, stop_after=None):
        folder = self.folder

        def reply(request):
            if stop_after and len(list(folder.iterdir())) >= stop_after:
                raise SystemExit("stopped for the test")
            (folder / uuid.uuid4().hex).write_text(json.dumps([request.question]))
            if request.question == "fail":
                raise TimeoutError("no reply")
            return json.dumps(
                [request.messages, request.temperature, request.max_tokens]
            )

        return lambda: reply

    def new_inputs(self):
        files = set(self.folder.iterdir()) - self.seen
        self.seen |= files
        return sorted(
            text or "" for file in files for text in json.loads(file.read_text())
        )


class InterruptedTable(BatchTable):
    """A table that simulates a job interruption just before the second batch is written."""

    def append(self, new_rows, name=None):
        if self.exists():
            raise InterruptedError
        return super().append(new_rows, name)


@pytest.fixture
def calls(tmp_path_factory):
    return CallLog(tmp_path_factory.mktemp("calls"))


@pytest.fixture
def store(spark):
    return BatchTable.scratch(spark, "results")


def make_texts_df(spark, texts):
    return make_df(spark, "id bigint, text string", enumerate(texts))


def make_questions_df(spark, texts):
    return make_df(spark, "query_id bigint, question string", enumerate(texts))


def make_csv_lines_df(spark, lines):
    numbered_lines = [(1, line_no, line) for line_no, line in enumerate(lines)]
    return make_df(
        spark, "file_id bigint, line_no bigint, raw_line string", numbered_lines
    )


def test_embedding_truncates_vectors_and_deduplicates_texts(spark, store, calls):
    texts = make_texts_df(spark, ["abc", None, "", "abc"])
    embeddings = embed_incrementally(
        store, texts, "id", "text", calls.embedder(), dims=2
    )
    assert rows(embeddings) == [(0, [3, 1]), (1, None), (2, [0, 1]), (3, [3, 1])]
    assert calls.new_inputs() == ["", "abc"]


def test_embedding_rejects_model_with_too_few_dimensions(spark, calls):
    with pytest.raises(Exception, match="at least 4 components"):
        with_embedding(
            make_texts_df(spark, ["a"]), "text", calls.embedder(), dims=4
        ).collect()


def test_embedding_resumes_without_reprocessing_stored_rows(spark, store, calls):
    texts = [f"text {i:02}" for i in range(30)]
    args = (make_texts_df(spark, texts), "id", "text", calls.embedder(), 2, 10)
    with pytest.raises(InterruptedError):
        embed_incrementally(InterruptedTable(spark, store.path), *args)
    first_run_inputs = calls.new_inputs()
    assert 0 < len(first_run_inputs) < 30
    assert [row_id for row_id, _ in rows(embed_incrementally(store, *args))] == list(
        range(30)
    )
    assert sorted(first_run_inputs + calls.new_inputs()) == texts


def test_refresh_is_idempotent_and_embeds_only_new_or_changed_texts(
    spark, tmp_path, calls
):
    embeddings = EmbeddingTable(spark, str(tmp_path), "text", calls.embedder(), dims=2)
    embeddings.build(make_texts_df(spark, ["same", "old", "gone", None, "cleared"]))
    calls.new_inputs()
    change_rows = [
        (0, "same", False),
        (1, "altered", False),
        (2, "x", True),
        (3, None, False),
    ]
    change_rows += [(4, None, False), (5, "new", False)]
    changes = make_df(
        spark,
        "id bigint, text string, deleted boolean, change_id bigint, changed_at timestamp",
        [
            (*change, i, datetime(2025, 3, 1, tzinfo=UTC))
            for i, change in enumerate(change_rows)
        ],
    )
    for _ in range(3):
        assert rows(embeddings.refresh(changes).table.read().drop("text_digest")) == [
            (0, False, [4, 1]),
            (1, True, [7, 1]),
            (3, False, None),
            (4, True, None),
            (5, True, [3, 1]),
        ]
    assert calls.new_inputs() == ["altered", "new"]


def prompts_with_one_source(pending):
    spark = pending.sparkSession
    sources = make_df(spark, "query_id bigint, slot int, id bigint", [(0, 1, 5)])
    corpus = make_df(spark, "id bigint, name string, notes string", [(5, "Avel", None)])
    return build_citation_prompts(
        pending, build_section_contexts(sources, corpus, "name", "notes")
    )


def test_sends_system_and_user_messages_and_records_failures(spark, store, calls):
    model = LanguageModel(calls.chat(), concurrency=2, attempts=2)
    results = rows(
        answer_incrementally(
            store,
            make_questions_df(spark, ["why", "fail"]),
            prompts_with_one_source,
            model,
        )
    )
    messages = [
        {"role": "system", "content": CITATION_INSTRUCTIONS},
        {"role": "user", "content": "why\n\nSources:\n\n## Avel\n\n\n"},
    ]
    assert results == [
        (0, json.dumps([messages, 0.3, 1000]), None),
        (1, None, "TimeoutError: no reply"),
    ]
    assert calls.new_inputs() == ["fail", "fail", "why"]


def test_short_prompts_are_distributed_across_partitions(spark, store):
    model = LanguageModel(lambda: lambda request: str(TaskContext.get().partitionId()))
    questions = make_questions_df(spark, ["why"] * 200).dropDuplicates(["query_id"])
    answers = answer_incrementally(store, questions, prompts_with_one_source, model)
    assert answers.select("answer").distinct().count() >= 8


def test_answering_resumes_without_resending_stored_prompts(spark, store, calls):
    texts = [f"question {i:02}" for i in range(20)]
    args = (
        make_questions_df(spark, texts),
        prompts_with_one_source,
        LanguageModel(calls.chat(), calls_per_commit=4),
        (),
        "query_id",
        2,
    )
    with pytest.raises(InterruptedError):
        answer_incrementally(InterruptedTable(spark, store.path), *args)
    for _ in range(2):
        assert answer_incrementally(store, *args).count() == 20
    assert calls.new_inputs() == texts


@pytest.mark.parametrize("job", [generate_answers, keyword_answer_reduce])
def test_repeated_calls_are_bounded_after_mid_task_interruption(spark, tmp_path, job):
    baseline_log, interrupted_log = (
        CallLog(tmp_path / name) for name in ("whole", "stopped")
    )
    baseline_log.folder.mkdir()
    interrupted_log.folder.mkdir()
    data_dir = data_folder("sf0.01")
    output_dir = str(tmp_path / "output")
    expected = rows(job(spark, data_dir, LanguageModel(baseline_log.chat())))
    n_calls = len(baseline_log.new_inputs())

    with pytest.raises(Exception, match="stopped for the test"):
        job(
            spark,
            data_dir,
            LanguageModel(interrupted_log.chat(stop_after=0.9 * n_calls)),
            output_dir,
        )
    assert (
        rows(job(spark, data_dir, LanguageModel(interrupted_log.chat()), output_dir))
        == expected
    )
    repeats_per_task = (
        len(interrupted_log.new_inputs()) - n_calls
    ) / spark.sparkContext.defaultParallelism
    assert repeats_per_task <= 1.5 * LanguageModel.calls_per_commit


def test_answers_are_regenerated_only_when_csv_or_question_changes(
    spark, tmp_path, store, calls
):
    table = catalog.make_temp_table_name(spark, "cars")
    runs = [("Old", "a", 1), ("New", "a", 1), ("New", "a", 0), ("New", "b", 1)]
    for make, question, n_calls in runs:
        (tmp_path / "cars.csv").write_text(f"Make,Notes\n{make},red van\n")
        [(query_id, source_ids, answer, _)] = rows(
            load_and_answer(
                make_questions_df(spark, [question]),
                csv_path=str(tmp_path / "cars.csv"),
                table=table,
                settings=SearchSettings("make", "notes"),
                embedder=hashing_embedder,
                model=LanguageModel(calls.chat()),
                index_path=str(tmp_path / "index"),
                answers=store,
            )
        )
        assert (query_id, source_ids, len(calls.new_inputs())) == (0, [1], n_calls)
        assert (
            get_user_message(answer)
            == f"{question}\n\nSources:\n\n## {make}\n\nred van\n"
        )


def test_streaming_and_batch_send_same_messages(spark, awkward, calls):
    answers = rows(stream_hybrid_answer(spark, awkward, LanguageModel(calls.chat())))
    expected = rows(
        run_sql(HYBRID_ANSWER, awkward).select(["query_id", "user_message"])
    )
    assert [
        (query_id, get_user_message(answer)) for query_id, _, answer, _ in answers
    ] == expected


def get_user_message(answer):
    """Extract the user message echoed in a ``CallLog.chat`` reply."""
    return json.loads(answer)[0][1]["content"]


def test_only_deleted_failed_calls_are_retried(spark, store, calls):
    questions = make_questions_df(spark, ["why", "fail"])
    args = (store, questions, prompts_with_one_source, LanguageModel(calls.chat()))
    answer_incrementally(*args)
    delete_failed_calls(store)
    assert answer_incrementally(*args).count() == 2
    assert calls.new_inputs() == ["fail", "fail", "why"]


def test_oversized_prompt_records_error_and_is_not_sent(spark, store, calls):
    csv_lines = make_csv_lines_df(spark, ["a,b", "red,🚗", "red,", "blue,3"])
    prompt_at_limit = "blue\nSources: a | b\n ---  |  --- \nblue | 3"
    model = LanguageModel(calls.chat())
    red, blue = rows(
        answer_by_any_word(
            store,
            csv_lines,
            make_questions_df(spark, ["red", "blue"]),
            model,
            len(prompt_at_limit),
        )
    )
    assert red == (
        0,
        2,
        len("red\nSources: a | b\n ---  |  --- \nred | 🚗\nred | "),
        None,
        PROMPT_TOO_LONG_ERROR,
    )
    assert [message["content"] for message in json.loads(blue[3])[0]] == [
        TABLE_INSTRUCTIONS,
        prompt_at_limit,
    ]
    assert calls.new_inputs() == ["blue"]


def test_any_word_answers_are_regenerated_when_csv_changes(spark, store):
    questions = make_questions_df(spark, ["red"])
    model = LanguageModel(quoting_chat)
    for price in (1, 2):
        csv_lines = make_csv_lines_df(spark, ["a,b", f"red,{price}"])
        answers = answer_by_any_word(store, csv_lines, questions, model)
        assert rows(answers.select("answer")) == [(f"red | {price}",)]


def test_prompt_includes_all_sources(spark, either_plan):
    source_rows = [(0, 1, 1), *((1, i, i) for i in range(50))]
    sources = make_df(spark, "query_id bigint, slot int, id bigint", source_rows)
    contexts = build_section_contexts(
        sources, make_texts_df(spark, ["x"] * 50), "text", "text"
    )
    prompts = build_citation_prompts(
        make_questions_df(spark, ["a", "b", None]), contexts
    )
    assert rows(
        prompts.select("query_id", "n_sources", "source_ids", "user_message")
    ) == [
        (0, 1, [1], "a\n\nSources:\n\n## x\n\nx\n"),
        (1, 50, list(range(50)), "b\n\nSources:\n\n" + "## x\n\nx\n" * 50),
        (2, 0, [], "\n\nSources:\n\n"),
    ]


def test_segments_concatenate_to_multi_million_character_prompt(spark):
    cells = [f"{i:01000}" for i in range(2500)]
    csv_lines = make_csv_lines_df(spark, ["a", *(f"red,{cell}" for cell in cells)])
    tables = MatchTables(csv_lines, make_questions_df(spark, ["red"]))
    system_segment, *user_segments = rows(tables.prompt_segments())
    assert system_segment == (0, 0, "system", TABLE_INSTRUCTIONS)
    lines = ["red", "Sources: a", " --- ", *(f"red | {cell}" for cell in cells)]
    assert "".join(text for *_, text in user_segments) == "\n".join(lines)


def test_segments_concatenate_to_full_table(spark, either_plan):
    csv_lines = make_csv_lines_df(spark, ["a,b", *(f"red,{i}" for i in range(2500))])
    texts = {0: "", 1: ""}
    for query_id, _, text in rows(
        MatchTables(csv_lines, make_questions_df(spark, ["red", None])).segments()
    ):
        texts[query_id] += text
    header = "a | b\n ---  |  --- \n"
    assert texts == {
        0: header + "\n".join(f"red | {i}" for i in range(2500)),
        1: header,
    }


def test_merging_pages_preserves_all_matches_in_order(spark, store):
    def extract_numbers(request):
        numbers = [
            word for word in request.messages[1]["content"].split() if word.isdigit()
        ]
        if "99" in numbers:
            raise TimeoutError("no reply")
        return " ".join(numbers)

    lines = [f"red,{i}" for i in range(19)] + ["blue,1", "blue,2", "blue,99"]
    questions = make_questions_df(spark, ["red", "green", "blue"])
    model = LanguageModel(lambda: extract_numbers)
    csv_lines = make_csv_lines_df(spark, ["a,b", *lines])
    assert rows(answer_by_pages(store, csv_lines, questions, model, 2, 3)) == [
        (0, 19, 10, 4, " ".join(map(str, range(19))), None),
        (1, 0, 1, 1, "", None),
        (2, 3, 2, 1, None, "TimeoutError: no reply"),
    ]


def test_rerun_does_not_repeat_page_or_merge_calls(spark, store, calls):
    csv_lines = make_csv_lines_df(spark, ["a", *["red"] * 5])
    questions = make_questions_df(spark, ["red"])
    for n_calls in (6, 0):
        answer_by_pages(
            store, csv_lines, questions, LanguageModel(calls.chat()), page_rows=1
        )
        assert len(calls.new_inputs()) == n_calls


def test_merge_rejects_fan_in_below_two(spark, store):
    csv_lines = make_csv_lines_df(spark, [])
    questions = make_questions_df(spark, [])
    with pytest.raises(ValueError, match="two answers"):
        answer_by_pages(store, csv_lines, questions, LanguageModel(quoting_chat), 2, 1)


def test_refresh_sends_only_changed_failed_and_new_prompts(spark, tmp_path, calls):
    texts = ["same", "repriced", "reworded", "deleted", "inserted", "fail", "late"]
    questions = make_questions_df(spark, texts)
    schema = "id bigint, name string, notes string"
    sources = make_df(
        spark, "query_id bigint, slot int, id bigint", [(n, 0, n) for n in range(5)]
    )
    old_corpus = make_df(
        spark, schema, [(row_id, "Avel", "old") for row_id in range(4)]
    )
    notes = {0: "old", 1: "old", 2: "new", 4: None}
    new_corpus = make_df(
        spark, schema, [(row_id, "Avel", text) for row_id, text in notes.items()]
    )
    changes = make_df(spark, "id bigint", [(1,), (2,), (2,), (3,), (4,), (None,)])
    answers = AnswerTable(
        spark, str(tmp_path), "name", "notes", LanguageModel(calls.chat())
    )
    answers.build(questions.filter("question != 'late'"), sources, old_corpus)
    calls.new_inputs()

    for _ in range(2):
        refreshed = answers.refresh(
            questions, sources, new_corpus, changes, "first"
        ).read()
        _, n_sources, statuses, replies, _ = zip(*rows(refreshed))
        assert n_sources == (1, 1, 1, 0, 1, 0, 0)
        assert statuses == (
            "kept",
            "kept",
            "changed",
            "changed",
            "changed",
            "retried",
            "new",
        )
        assert r"\nold" in replies[1] and r"\nnew" in replies[2]
    assert calls.new_inputs() == sorted(texts[2:])

    null_model = LanguageModel(lambda: lambda request: None)
    null_model_answers = AnswerTable(spark, str(tmp_path), "name", "notes", null_model)
    reverted_ids = make_df(spark, "id bigint", [(2,)])
    refreshed = null_model_answers.refresh(
        questions, sources, old_corpus, reverted_ids, "second"
    ).read()
    assert rows(
        refreshed.filter("status != 'kept' OR error IS NOT NULL").drop("error")
    ) == [
        (2, 1, "changed", None),
        (5, 0, "retried", None),
    ]


def test_interrupted_refresh_resumes_without_resending(
    spark, tmp_path, calls, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    args = spark, data_folder("sf0.001"), LanguageModel(calls.chat()), str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MergedTable, "merge", interrupt)
        answer_refresh(*args)
    n_calls = len(calls.new_inputs())
    refreshed = answer_refresh(*args)
    assert calls.new_inputs() == []
    assert (
        n_calls - refreshed.count() == refreshed.filter("status != 'kept'").count() > 0
    )
