"""Full-text indexing and search over the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrank.operators import fulltext
from twinrank.plans.indexes import TextIndex
from twinrank.queries.dataset import Dataset, rename_to_ask_id, build_car_search_text
from twinrank.runtime import make_temp_path


def build_text_index(dataset: Dataset) -> TextIndex:
    """Build a new text index of the cars, stored in the shared directory."""
    path = make_temp_path(dataset.spark, "text-index")
    return TextIndex(
        dataset.spark, path, build_car_search_text(), dataset.analyzer
    ).build(dataset.cars)


def search_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each car's search text; cars with null text are excluded from full-text search."""
    return Dataset(spark, folder).cars.select(
        "id", build_car_search_text().alias("search_text")
    )


def text_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Persist the inverted index of the cars and return its postings."""
    return build_text_index(Dataset(spark, folder)).table.read()


def question_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lexemes a document must contain to match each logged question."""
    dataset = Dataset(spark, folder)
    return rename_to_ask_id(
        fulltext.build_term_sets(dataset.asks("question"), dataset.analyzer)
    ).select(
        "ask_id", F.explode("terms").alias("lexeme"), F.size("terms").alias("n_terms")
    )


def fulltext_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cars that contain all of a question's lexemes, with cover density scores."""
    dataset = Dataset(spark, folder)
    term_sets = fulltext.anchor_on_longest_term(
        fulltext.build_term_sets(dataset.questions, dataset.analyzer)
    )
    return fulltext.matches(
        fulltext.documents(dataset.cars, build_car_search_text(), dataset.analyzer),
        term_sets,
    )


def stored_cover_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each match's cover density from stored postings instead of raw text."""
    dataset = Dataset(spark, folder)
    return build_text_index(dataset).matches(dataset.questions)


def keyword_topk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 full-text matches for each standing question."""
    dataset = Dataset(spark, folder)
    return fulltext.keyword_search(
        dataset.cars, dataset.questions, build_car_search_text(), dataset.analyzer
    )


def keyword_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids and keyword ranks used as input to rank fusion. Ties share a rank."""
    return keyword_topk(spark, folder).drop("text_score")


def keyword_topk_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 full-text matches for each logged question."""
    dataset = Dataset(spark, folder)
    questions = dataset.asks("question")
    return rename_to_ask_id(
        fulltext.bulk_keyword_search(
            dataset.cars, questions, build_car_search_text(), dataset.analyzer
        )
    )


def keyword_search_relaxed(spark: SparkSession, folder: str) -> DataFrame:
    """Run full-text search, dropping each question's most common terms until a car matches."""
    dataset = Dataset(spark, folder)
    return fulltext.relaxed_search(
        dataset.cars, dataset.questions, build_car_search_text(), dataset.analyzer
    )


def zero_hit_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the term sets of logged questions with no hits, and their out-of-vocabulary terms."""
    dataset = Dataset(spark, folder)
    term_sets = fulltext.find_unmatched_term_sets(
        dataset.cars,
        dataset.asks("question"),
        build_car_search_text(),
        dataset.analyzer,
    )
    return term_sets.withColumn("terms", F.array_join("terms", " "))
