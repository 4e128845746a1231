"""Prompt and answer generation for the catalogue's questions. Models default to offline stubs.

When given an ``output`` path, a job persists its answers there and resumes from them on rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrank.models import LanguageModel, citing_chat, quoting_chat
from twinrank.operators.changes import apply_changes, compute_batch_name
from twinrank.operators.prompts import (
    build_chat_messages,
    build_citation_prompts,
    fetch_sources,
    build_section_contexts,
)
from twinrank.plans.answer_table import AnswerTable
from twinrank.plans.answers import answer_by_hybrid_search, answer_by_pages
from twinrank.plans.inference import answer_incrementally
from twinrank.queries.dataset import BODY, TITLE, Dataset, rename_to_ask_id
from twinrank.runtime import make_temp_path
from twinrank.sources.batch_table import BatchTable

CITING_MODEL = LanguageModel(citing_chat)
QUOTING_MODEL = LanguageModel(quoting_chat)


def fetch_by_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the title and body of the cars attached to each logged question."""
    dataset = Dataset(spark, folder)
    source_ids = dataset.attachments.select("query_id", "id").distinct()
    return rename_to_ask_id(fetch_sources(source_ids, dataset.cars, TITLE, BODY))


def markdown_section_context(spark: SparkSession, folder: str) -> DataFrame:
    """Build each logged question's context, with one markdown section per attached car."""
    contexts = _build_attachment_contexts(Dataset(spark, folder))
    return rename_to_ask_id(contexts).select("ask_id", "source_ids", "context")


def prompt_cited(spark: SparkSession, folder: str) -> DataFrame:
    """Persist and return a citation prompt for each logged question as chat messages."""
    dataset = Dataset(spark, folder)
    prompts = rename_to_ask_id(
        build_citation_prompts(
            dataset.asks("question"), _build_attachment_contexts(dataset)
        )
    )
    messages_df = prompts.select(
        "ask_id", "n_sources", build_chat_messages().alias("messages")
    )
    stored_df = BatchTable.scratch(spark, "prompts").replace(messages_df).read()
    contents = F.col("messages.content")
    return stored_df.select(
        "ask_id",
        "n_sources",
        contents[0].alias("system_message"),
        contents[1].alias("user_message"),
    )


def generate_answers(
    spark: SparkSession,
    folder: str,
    model: LanguageModel = CITING_MODEL,
    output: str = "",
) -> DataFrame:
    """Answer each logged question from its attached cars and persist the answer or error."""
    dataset = Dataset(spark, folder)

    def build_prompts(pending_df: DataFrame) -> DataFrame:
        return build_citation_prompts(pending_df, _build_attachment_contexts(dataset))

    store = BatchTable(spark, output or make_temp_path(spark, "answers"))
    return rename_to_ask_id(
        answer_incrementally(store, dataset.asks("question"), build_prompts, model)
    )


def answer_refresh(
    spark: SparkSession,
    folder: str,
    model: LanguageModel = CITING_MODEL,
    output: str = "",
) -> DataFrame:
    """Refresh the stored answers to logged questions after their attached cars change.

    The model is called again only if the prompt has changed or the last call failed.
    """
    dataset = Dataset(spark, folder)
    questions = dataset.asks("question")
    cars = dataset.cars.select("id", TITLE, BODY)
    changes = dataset.changes
    answer_table = AnswerTable(
        spark, output or make_temp_path(spark, "answers"), TITLE, BODY, model
    )
    if not answer_table.exists():
        answer_table.build(questions, dataset.attachments, cars)
    updated_cars = apply_changes(cars, changes)
    answer_table.refresh(
        questions,
        dataset.attachments,
        updated_cars,
        changes,
        compute_batch_name(changes),
    )
    return rename_to_ask_id(answer_table.read())


def hybrid_answer(
    spark: SparkSession,
    folder: str,
    model: LanguageModel = CITING_MODEL,
    output: str = "",
) -> DataFrame:
    """Answer each standing question from its hybrid search hits, with citations."""
    dataset = Dataset(spark, folder)
    store = BatchTable(spark, output or make_temp_path(spark, "answers"))
    return answer_by_hybrid_search(
        store, dataset.cars, dataset.questions, dataset.settings, model
    )


def keyword_answer_reduce(
    spark: SparkSession,
    folder: str,
    model: LanguageModel = QUOTING_MODEL,
    output: str = "",
) -> DataFrame:
    """Answer each question page by page from its matching CSV records, then merge the answers."""
    dataset = Dataset(spark, folder)
    output = output or make_temp_path(spark, "answers")
    calls_table = BatchTable(spark, f"{output}/calls")
    answers = answer_by_pages(
        calls_table, dataset.table("csv_lines"), dataset.questions, model
    )
    return BatchTable(spark, f"{output}/answers").replace(answers).read()


def _build_attachment_contexts(dataset: Dataset) -> DataFrame:
    return build_section_contexts(dataset.attachments, dataset.cars, TITLE, BODY)
