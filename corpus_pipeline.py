"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve the input columns. Empty input produces empty output; see each stage's
underlying operator for how it handles nulls, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrank.llm.batches import configure_small_batches
from twinrank.llm.documents import row_as_struct
from twinrank.llm.exact_duplicates import drop_exact_duplicates
from twinrank.llm.language import LanguageIdentifier
from twinrank.llm.near_duplicates import drop_near_duplicates
from twinrank.llm.pseudonyms import pseudonymize
from twinrank.llm.queries import packing_manifest, get_pseudonym_key, read_documents
from twinrank.runtime import materialize_as_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a classifier on labelled documents and drop texts that clearly match no known language.

    Null texts and texts with no letters are dropped. A null ``lang`` does not cause a row to be
    dropped, and stays null.
    """
    configure_small_batches(spark)
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping one row with the smallest id per group."""
    configure_small_batches(spark)
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping one row with the smallest id per cluster."""
    configure_small_batches(spark)
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, recomputing ``n_chars`` only for texts that changed."""
    configure_small_batches(spark)
    texts_df = docs.select("text", row_as_struct(docs).alias("row"))
    pseudonymized_df = pseudonymize(texts_df, get_pseudonym_key(spark))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("pii") > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return pseudonymized_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each piece to a training sequence and offset."""
    configure_small_batches(spark)
    return packing_manifest(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
