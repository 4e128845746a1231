"""Answer questions using hybrid or any-word retrieval and store the results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinrank.functions.columns import integer_divide
from twinrank.functions.scoring import quantize_score
from twinrank.functions.text import coalesce_to_empty
from twinrank.models import LanguageModel
from twinrank.operators.match_tables import PAGE_ROWS, MatchTables
from twinrank.operators.prompts import build_citation_prompts, build_section_contexts
from twinrank.plans.hybrid import SearchSettings, hybrid_search
from twinrank.plans.inference import answer_incrementally, answer_prompts
from twinrank.runtime import materialize
from twinrank.sources.batch_table import BatchTable

MAX_PROMPT_CHARS = 1_000_000
ANSWERS_PER_MERGE = 32
MERGING_INSTRUCTIONS = (
    "Each partial answer after the question was drawn from another part of the same data. "
    "Combine them into one answer, and add nothing that they do not say."
)
_PART_COLUMNS = ("query_id", "part", "question", "n_matches", "n_pages", "n_levels")


def build_prompts_from_hits(
    questions: DataFrame, hits: DataFrame, corpus: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Build a citation prompt for each question from its fused hits, highest score first."""
    sources = hits.select("query_id", "id", (-quantize_score("score")).alias("slot"))
    contexts = build_section_contexts(sources, corpus, settings.title, settings.body)
    return build_citation_prompts(questions, contexts)


def answer_by_hybrid_search(
    store: BatchTable,
    corpus: DataFrame,
    questions: DataFrame,
    settings: SearchSettings,
    model: LanguageModel,
) -> DataFrame:
    """Store and return ``query_id, source_ids, user_message, answer, error`` per question."""

    def build_prompts(pending: DataFrame) -> DataFrame:
        hits = hybrid_search(corpus, pending, settings)
        return build_prompts_from_hits(pending, hits, corpus, settings)

    return answer_incrementally(
        store, questions, build_prompts, model, ["source_ids", "user_message"]
    )


def answer_by_any_word(
    store: BatchTable,
    records: DataFrame,
    questions: DataFrame,
    model: LanguageModel,
    max_prompt_chars: int = MAX_PROMPT_CHARS,
) -> DataFrame:
    """Store and return ``query_id, n_matches, prompt_chars, answer, error`` per question.

    All matching CSV records are sent to the model as one table. A prompt over ``max_prompt_chars``
    is recorded as an error rather than truncated; use ``answer_by_pages`` for such questions.
    """
    prompts = MatchTables(records, questions).fitting_prompts(max_prompt_chars)
    return answer_prompts(
        store, prompts, model, ["query_id", "n_matches", "prompt_chars"]
    )


def answer_by_pages(
    call_store: BatchTable,
    records: DataFrame,
    questions: DataFrame,
    model: LanguageModel,
    page_rows: int = PAGE_ROWS,
    answers_per_merge: int = ANSWERS_PER_MERGE,
) -> DataFrame:
    """Handle any number of matches by answering per page and tree-reducing the partial answers.

    Returns ``query_id, n_matches, n_pages, n_levels, answer, error``. Each prompt contains at most
    one page or ``answers_per_merge`` partial answers. If a call fails, its error propagates to the
    question, since an answer would silently omit some matches. Results are cached in
    ``call_store`` by prompt digest, so a rerun does not repeat any calls.
    """
    if answers_per_merge < 2:
        raise ValueError("A merge must take at least two answers.")
    pages = MatchTables(records, questions).paged_prompts(page_rows)
    metadata = {
        "part": F.col("page_no"),
        "n_matches": F.col("n_rows").cast("bigint"),
        "n_pages": F.lit(1).cast("bigint"),
        "n_levels": F.lit(1),
    }
    partial_answers = answer_prompts(
        call_store, pages.withColumns(metadata), model, _PART_COLUMNS
    )
    [(max_part,)] = partial_answers.agg(F.max("part")).collect()
    while (max_part or 0) > 1:
        partial_answers = materialize(
            _merge_level(call_store, partial_answers, model, answers_per_merge)
        )
        max_part = (max_part - 1) // answers_per_merge + 1
    return partial_answers.drop("part", "question")


def _merge_level(
    store: BatchTable,
    partial_answers: DataFrame,
    model: LanguageModel,
    answers_per_merge: int,
) -> DataFrame:
    """Merge adjacent partial answers; single-answer and failed groups skip the model call."""
    parent = integer_divide(F.col("part") - 1, answers_per_merge) + 1
    groups = (
        partial_answers.groupBy("query_id", "question", parent.alias("parent"))
        .agg(
            F.sum("n_matches").alias("n_matches"),
            F.sum("n_pages").alias("n_pages"),
            F.max("n_levels").alias("n_levels"),
            F.sort_array(F.collect_list(F.struct("part", "answer")))["answer"].alias(
                "answers"
            ),
            F.min("error").alias("error"),
        )
        .withColumnRenamed("parent", "part")
    )
    succeeded = F.col("error").isNull()
    first_answer = F.get("answers", 0)
    needs_call = succeeded & (F.size("answers") > 1)
    answers_text = F.concat(
        F.lit("\nPartial answers:\n- "), F.array_join("answers", "\n- ")
    )
    prompts = groups.filter(needs_call).withColumns(
        {
            "n_levels": F.col("n_levels") + 1,
            "first_source": first_answer,
            "system_message": F.lit(MERGING_INSTRUCTIONS),
            "user_message": F.concat(coalesce_to_empty("question"), answers_text),
        }
    )
    passthrough = groups.filter(~needs_call).select(
        *_PART_COLUMNS, F.when(succeeded, first_answer).alias("answer"), "error"
    )
    return answer_prompts(store, prompts, model, _PART_COLUMNS).unionByName(passthrough)
