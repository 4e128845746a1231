"""Tests for broadcast size checks, salted joins, row numbering and primary key validation."""

import pytest
from pyspark.sql import functions as F

from tests.support import LARGE_SCALE_CONF, assert_tables_equal, make_df, rows, settings
from twinrank.operators.joins import fits_broadcast, salted_join
from twinrank.operators.keys import (
    KeyViolationError,
    find_key_violations,
    validate_primary_key,
)
from twinrank.operators.numbering import with_row_number, with_running_total
from twinrank.runtime import BROADCAST_BYTES


def max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def make_skewed_df(spark):
    """Build a DataFrame where half the rows have key 0 and some have a null key."""
    key = F.when(F.col("id") < 2000, 0).when(F.col("id") < 3900, F.col("id"))
    return spark.range(0, 4000, numPartitions=8).withColumn("key", key)


def test_fits_broadcast_checks_bytes_not_row_count(spark):
    schema = "id int, nested array<struct<word: string>>"
    with settings(spark, {BROADCAST_BYTES: "1000"}):
        assert fits_broadcast(make_df(spark, schema, [(1, [{"word": "x"}]), (2, None)]))
        assert not fits_broadcast(make_df(spark, schema, [(1, [{"word": "x" * 2000}])]))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    right_df = make_df(
        spark,
        "key bigint, label string",
        [(0, "a"), (0, "b"), (2500, "c"), (None, "d")],
    )
    with settings(spark, LARGE_SCALE_CONF):
        joined = salted_join(make_skewed_df(spark), right_df, "key", "id", how)
        assert_tables_equal(joined, make_skewed_df(spark).join(right_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark):
    right_df = make_df(spark, "key bigint, label string", [(0, "a")])
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            max_partition_size(
                salted_join(make_skewed_df(spark), right_df, "key", "id")
            )
            < 700
        )


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_row_numbers_are_consecutive_for_any_partitioning(
    spark, either_plan, n_partitions
):
    numbered = with_row_number(
        spark.range(500).repartition(n_partitions), [F.desc("id")], "n", 1
    )
    assert rows(numbered) == [(n, 500 - n) for n in range(1, 501)]


def test_duplicate_rows_are_numbered_consecutively_across_partitions(spark):
    duplicates = spark.range(0, 4000, numPartitions=8).select(
        (F.col("id") < 0).alias("same")
    )
    with settings(spark, LARGE_SCALE_CONF):
        numbered = with_row_number(duplicates, ["same"], "n")
        assert [n for n, _ in rows(numbered)] == list(range(4000))
        assert max_partition_size(numbered) <= 1500


def test_running_total_resets_per_group(spark, either_plan):
    totals = with_running_total(
        make_skewed_df(spark).dropna(), "key", "id", F.col("id"), "before"
    )
    expected = [(n, n * (n - 1) // 2 if n < 2000 else 0) for n in range(3900)]
    assert rows(totals.select("id", "before")) == expected


def test_with_row_number_handles_empty_input(spark):
    assert rows(with_row_number(spark.range(0), ["id"], "n")) == []


def test_null_and_duplicate_keys_are_reported(spark):
    assert rows(find_key_violations(make_skewed_df(spark), "key")) == [
        (None, "null", 100),
        (0, "repeated", 2000),
    ]
    validate_primary_key(make_skewed_df(spark), "id")
    with pytest.raises(KeyViolationError):
        validate_primary_key(make_skewed_df(spark), "key")
