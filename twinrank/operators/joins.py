"""Join helpers that broadcast based on measured size and salt hot keys to handle skew."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from twinrank.functions.columns import named
from twinrank.runtime import get_block_rows, get_max_broadcast_bytes, parallelism

_log = logging.getLogger(__name__)

# Any key outside the 10,000 most frequent accounts for less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated in-memory size is within the broadcast limit."""
    row_bytes = 8 + sum(
        _estimate_bytes(named(field.name), field.dataType) for field in df.schema
    )
    [(total_bytes,)] = df.agg(F.sum(row_bytes)).collect()
    can_broadcast = (total_bytes or 0) <= get_max_broadcast_bytes(df.sparkSession)
    if not can_broadcast:
        _log.info("Not broadcasting %d bytes of %s.", total_bytes, df.columns)
    return can_broadcast


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise the join shuffles."""
    return F.broadcast(df) if fits_broadcast(df) else df


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Equi-join two DataFrames, salting the join keys that are skewed in ``left``.

    Keys are counted first. Rows with a hot key are assigned to salt buckets by the hash of their
    ``salt_by`` column, and only that key's rows in ``right`` are replicated to each bucket.
    ``how`` must be an inner join or any left join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hot_keys = _find_hot_keys(left, keys)
    if hot_keys is None:
        return left.join(right, keys, how)
    all_salts = F.explode(F.sequence(F.lit(0), F.coalesce("_shares", F.lit(1)) - 1))
    replicated = (
        right.join(hot_keys, keys, "left")
        .withColumn("_salt", all_salts)
        .drop("_shares")
    )
    return (
        _add_salt(left, hot_keys, keys, salt_by)
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def salted_repartition(df: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Repartition by ``key``, salting hot keys across multiple partitions."""
    n_partitions = parallelism(df.sparkSession)
    hot_keys = _find_hot_keys(df, [key])
    if hot_keys is None:
        return df.repartition(n_partitions, key)
    return (
        _add_salt(df, hot_keys, [key], salt_by)
        .repartition(n_partitions, key, "_salt")
        .drop("_salt")
    )


def broadcast_or_salted_join(
    left: DataFrame, right: DataFrame, on: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join a large ``left`` to ``right``, by broadcast if ``right`` is small and salted otherwise."""
    if fits_broadcast(right):
        return left.join(F.broadcast(right), on, how)
    return salted_join(left, right, on, salt_by, how)


def lookup_join(
    requests: DataFrame, table: DataFrame, on: str, salt_by: str
) -> DataFrame:
    """Join ``requests`` to the matching rows of a large ``table``.

    If ``requests`` is small it is broadcast, so the table is scanned but never shuffled. Otherwise
    the join is salted, since many requests may reference the same row. ``requests`` is read more
    than once, so materialize it if it is expensive to compute.
    """
    if fits_broadcast(requests):
        return F.broadcast(requests).join(table, on)
    return salted_join(requests, table, on, salt_by)


def fan_out_results(query_mapping: DataFrame, results: DataFrame) -> DataFrame:
    """Join each deduplicated question's small result set back to the original questions.

    ``query_mapping`` maps ``query_id`` to ``shared_id``, which is the ``query_id`` in ``results``.
    The mapping is read twice, so materialize it if it is expensive to compute. Returns
    ``query_id`` with an array of its ``results``.
    """
    payload = F.struct(*(name for name in results.columns if name != "query_id"))
    grouped_results = results.groupBy(F.col("query_id").alias("shared_id")).agg(
        F.collect_list(payload).alias("results")
    )
    joined = salted_join(
        query_mapping.select("query_id", "shared_id"),
        grouped_results,
        "shared_id",
        "query_id",
    )
    return joined.drop("shared_id")


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return keys exceeding one block of rows with their salt count (``_shares``), or ``None``."""
    spark = df.sparkSession
    n_salts = F.least(
        F.ceil(F.col("_rows") / get_block_rows(spark)), F.lit(4 * parallelism(spark))
    )
    hot_keys = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(n_salts > 1)
        .orderBy(F.desc("_rows"))
        .limit(MAX_HOT_KEYS)
        .select(*keys, n_salts.alias("_shares"))
        .toArrow()
    )
    if not hot_keys.num_rows:
        return None
    _log.info("Splitting %d hot values of %s.", hot_keys.num_rows, keys)
    return F.broadcast(spark.createDataFrame(hot_keys))


def _add_salt(
    df: DataFrame, hot_keys: DataFrame, keys: list[str], salt_by: str
) -> DataFrame:
    salt = F.pmod(F.xxhash64(salt_by), F.coalesce("_shares", F.lit(1)))
    return df.join(hot_keys, keys, "left").withColumn("_salt", salt).drop("_shares")


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        size = F.octet_length(value)
    elif isinstance(data_type, StructType):
        size = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        size = F.array_size(value).cast("bigint") * 8
    elif isinstance(data_type, ArrayType):
        size = F.aggregate(
            value,
            F.lit(0).cast("bigint"),
            lambda acc, element: acc + _estimate_bytes(element, data_type.elementType),
        )
    else:
        return F.lit(8).cast("bigint")
    return F.coalesce(size.cast("bigint"), F.lit(0)) + 8
