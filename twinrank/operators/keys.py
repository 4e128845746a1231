"""Primary keys, which Parquet tables do not enforce, checked as a job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinrank.functions.columns import named


class KeyViolationError(ValueError):
    """A column that must be a key holds a null or a repeated value."""


def find_key_violations(rows: DataFrame, key: str) -> DataFrame:
    """Every value that keeps ``key`` from being a primary key, with ``problem`` and ``n_rows``."""
    is_null = named(key).isNull()
    return (
        rows.groupBy(named(key))
        .agg(F.count("*").alias("n_rows"))
        .filter(is_null | (F.col("n_rows") > 1))
        .select(
            named(key),
            F.when(is_null, "null").otherwise("repeated").alias("problem"),
            "n_rows",
        )
    )


def validate_primary_key(rows: DataFrame, key: str) -> None:
    """Raise ``KeyViolationError`` unless ``key`` is unique and never null."""
    [(n_values, example)] = (
        find_key_violations(rows, key).agg(F.count("*"), F.min(named(key))).collect()
    )
    if n_values:
        raise KeyViolationError(
            f"{n_values} values of {key} are null or repeated, e.g. {example}."
        )


def move_key_first(rows: DataFrame, key: str) -> DataFrame:
    """Move the key to the front; the other columns keep their order."""
    return rows.select(
        named(key), *(named(name) for name in rows.columns if name != key)
    )
