"""Shared helpers for document text, row keys and filtering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinrank.functions.columns import fingerprint, named
from twinrank.operators.joins import broadcast_if_small
from twinrank.runtime import materialize


def text_or_empty() -> Column:
    """Return the text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def row_key() -> Column:
    """Return a fingerprint of id and text, to distinguish documents with duplicate or null ids."""
    return fingerprint(F.struct("doc_id", "text"))


def id_sort_key(*tie_breakers: str, id_column: str = "doc_id") -> Column:
    """Return a sort key that orders by ascending id with nulls last, then by ``tie_breakers``."""
    return F.struct(F.isnull(id_column).alias("unnamed"), id_column, *tie_breakers)


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with intermediate columns."""
    return F.struct(*map(named, df.columns))


def filter_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` by ``decisions`` (one ``row_key, kept`` per document), keeping all columns.

    Only the keys of dropped rows are joined, which avoids shuffling the texts as long as those
    keys can be broadcast. Rows with the same id and text share a key, and at most one is kept.
    """
    drop_keys = materialize(
        decisions.groupBy("row_key")
        .agg(F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay"))
        .filter(~F.col("all_stay"))
    )
    keyed = docs.select(row_key().alias("row_key"), row_as_struct(docs).alias("row"))
    filtered = keyed.join(
        broadcast_if_small(drop_keys.select("row_key")), "row_key", "left_anti"
    )
    duplicate_keys = drop_keys.filter("one_stays").select("row_key")
    if not duplicate_keys.isEmpty():
        duplicates = keyed.join(
            broadcast_if_small(duplicate_keys), "row_key", "left_semi"
        )
        filtered = filtered.unionByName(duplicates.dropDuplicates(["row_key"]))
    return filtered.select("row.*")
