"""Any-word search over the catalogue and its CSV export, with markdown tables of the matches."""

from pyspark.sql import DataFrame, SparkSession

from twinrank.functions.text import normalize_question, words
from twinrank.operators.any_word import (
    find_any_word_matches,
    count_matches,
    estimate_matches,
)
from twinrank.operators.match_tables import MatchTables, segments_to_lines
from twinrank.queries.dataset import BODY, TITLE, Dataset, rename_to_ask_id
from twinrank.sources.batch_table import BatchTable


def normalized_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each logged question for any-word search."""
    questions = rename_to_ask_id(Dataset(spark, folder).asks("question"))
    return questions.select(
        "ask_id", normalize_question("question").alias("normalized")
    )


def description_words(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each car's description into searchable words."""
    return Dataset(spark, folder).cars.select("id", words(BODY).alias("words"))


def keyword_any_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cars whose make or description shares a whole word with a question."""
    dataset = Dataset(spark, folder)
    return find_any_word_matches(dataset.cars, dataset.questions, [TITLE, BODY])


def match_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact number of cars that share a word with each standing question."""
    dataset = Dataset(spark, folder)
    return count_matches(dataset.cars, dataset.questions, [TITLE, BODY])


def match_count_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of cars that share a word with each logged question."""
    dataset = Dataset(spark, folder)
    return rename_to_ask_id(
        estimate_matches(dataset.cars, dataset.asks("question"), [TITLE, BODY])
    )


def markdown_table_context(spark: SparkSession, folder: str) -> DataFrame:
    """Persist each question's matching CSV records as a markdown table and return its lines."""
    store = BatchTable.scratch(spark, "contexts", compression="zstd")
    return segments_to_lines(
        store.replace(_build_match_tables(spark, folder).segments()).read()
    )


def prompt_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build one untruncated prompt per question with all its matches, as ordered segments."""
    return _build_match_tables(spark, folder).prompt_segments()


def prompt_table_paged(spark: SparkSession, folder: str) -> DataFrame:
    """Paginate each question's matches into self-contained prompts of up to 100 records."""
    return (
        _build_match_tables(spark, folder)
        .paged_prompts()
        .drop("question", "first_source")
    )


def _build_match_tables(spark: SparkSession, folder: str) -> MatchTables:
    dataset = Dataset(spark, folder)
    return MatchTables(dataset.table("csv_lines"), dataset.questions)
