"""Turn retrieved rows into prompts.

A *prompt* is a row with ``system_message`` and ``user_message``. It also includes its ``question``
and ``first_source``, so models that do not parse the message text can still answer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinrank.functions.columns import named
from twinrank.functions.text import coalesce_to_empty
from twinrank.operators.joins import lookup_join
from twinrank.runtime import materialize

CITATION_INSTRUCTIONS = (
    "Answer the question from the sources that follow it. If they do not hold the answer, say that "
    "you don't know. Each source's title is its markdown heading: cite the title of every source "
    "you use in square brackets."
)
# Separator between a question and its cited sources.
SOURCES_HEADING = "\n\nSources:\n\n"


def build_chat_messages() -> Column:
    """Format a prompt as the ``array<struct<role, content>>`` that chat models expect."""
    return F.array(
        F.struct(
            F.lit("system").alias("role"), F.col("system_message").alias("content")
        ),
        F.struct(F.lit("user").alias("role"), F.col("user_message").alias("content")),
    )


def fetch_sources(
    source_ids: DataFrame, corpus: DataFrame, *columns: Column | str
) -> DataFrame:
    """Join corpus ``columns`` to rows of ``query_id, id``, dropping null and unknown ids."""
    lookup_keys = materialize(source_ids.filter(F.col("id").isNotNull()))
    joined = lookup_join(lookup_keys, corpus.select("id", *columns), "id", "query_id")
    return joined.select(
        "query_id", *(named(name) for name in joined.columns if name != "query_id")
    )


def build_section_contexts(
    sources: DataFrame, corpus: DataFrame, title_col: str, body_col: str
) -> DataFrame:
    """Render each question's sources as markdown sections, ordered by lowest ``slot``, then ``id``.

    Returns ``query_id, n_sources, source_ids, first_source, context``. Sources are deduplicated
    before any text is fetched, and sections are aggregated per question only in the last step.
    Nothing is truncated: a context over Spark's 2 GB row limit fails the job.
    """
    unique_sources = sources.groupBy("query_id", "id").agg(F.min("slot").alias("slot"))
    heading = coalesce_to_empty(named(title_col))
    text = coalesce_to_empty(named(body_col))
    section = F.concat(F.lit("## "), heading, F.lit("\n\n"), text, F.lit("\n"))
    sorted_sections = F.sort_array(
        F.collect_list(F.struct("slot", "id", "title", "section"))
    )
    return (
        fetch_sources(
            unique_sources, corpus, heading.alias("title"), section.alias("section")
        )
        .groupBy("query_id")
        .agg(F.count("*").alias("n_sources"), sorted_sections.alias("sources"))
        .select(
            "query_id",
            "n_sources",
            F.col("sources.id").alias("source_ids"),
            F.col("sources")[0]["title"].alias("first_source"),
            F.array_join("sources.section", "").alias("context"),
        )
    )


def build_citation_prompts(
    questions: DataFrame, contexts: DataFrame, instructions: str = CITATION_INSTRUCTIONS
) -> DataFrame:
    """Build a prompt per question, even without sources, with ``query_id, n_sources, source_ids``."""
    message = F.concat(
        coalesce_to_empty("question"),
        F.lit(SOURCES_HEADING),
        coalesce_to_empty("context"),
    )
    return (
        questions.select("query_id", "question")
        .join(contexts, "query_id", "left")
        .select(
            "query_id",
            F.coalesce("n_sources", F.lit(0)).alias("n_sources"),
            F.coalesce("source_ids", F.array()).alias("source_ids"),
            "question",
            "first_source",
            F.lit(instructions).alias("system_message"),
            message.alias("user_message"),
        )
    )
