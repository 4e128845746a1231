"""Gapless row numbers and running totals, without shuffling all rows to a single partition."""

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinrank.functions.columns import named, integer_divide
from twinrank.runtime import get_block_rows, materialize, parallelism

# The column that numbers *runs* in order. A run is a contiguous, sorted sequence of rows
# within one partition of a materialized DataFrame.
RUN_COLUMN = "_run"


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Prepend a column that numbers the rows from ``start``, sorted by ``order_by``."""
    return number_rows_across_runs(build_sorted_runs(df, order_by), output_col, start)


def with_running_total(
    df: DataFrame, group_col: str, order_col: str, amount: Column, output_col: str
) -> DataFrame:
    """Add the sum of ``amount`` over the group's preceding rows, for groups of any size.

    ``order_col`` must hold non-negative integers that are unique within a group. One window runs
    within bounded ranges of that column, and another over the totals of those ranges.
    """

    def sum_preceding(value: Column, order_by: str, *partition_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    df = df.withColumn(
        "_stretch", integer_divide(F.col(order_col), get_block_rows(df.sparkSession))
    )
    range_offsets = (
        df.groupBy(group_col, "_stretch")
        .agg(F.sum(amount).alias("_total"))
        .select(
            group_col,
            "_stretch",
            sum_preceding(F.col("_total"), "_stretch", group_col).alias("_carried"),
        )
    )
    return (
        df.join(range_offsets, [group_col, "_stretch"])
        .withColumn(
            output_col,
            F.col("_carried") + sum_preceding(amount, order_col, group_col, "_stretch"),
        )
        .drop("_stretch", "_carried")
    )


def build_sorted_runs(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort rows into runs of similar size, materialized so that task retries see the same runs.

    The source partition id breaks ties, so even a heavily skewed sort key spreads over many runs.
    """
    return materialize(
        df.withColumn(RUN_COLUMN, F.spark_partition_id())
        .repartitionByRange(parallelism(df.sparkSession), *order_by, RUN_COLUMN)
        .sortWithinPartitions(*order_by)
        .withColumn(RUN_COLUMN, F.spark_partition_id())
    )


def number_rows_across_runs(
    runs: DataFrame, output_col: str, start: int = 0, within: Sequence[str] = ()
) -> DataFrame:
    """Number the rows of materialized runs without shuffling them.

    The runs may have been filtered or extended since they were materialized. Each is offset by
    the row counts of the preceding runs; there are about as many runs as tasks. Numbering restarts
    when the ``within`` columns change, which must only happen at run boundaries.
    """
    if output_col in runs.columns:
        raise ValueError(f"The rows already have a column named {output_col!r}.")
    indexed = runs.withColumn("_serial", F.monotonically_increasing_id())
    run_stats = (
        indexed.groupBy(RUN_COLUMN, *within)
        .agg(F.min("_serial"), F.count("*"))
        .collect()
    )
    offsets = np.zeros(
        max((run[RUN_COLUMN] for run in run_stats), default=0) + 1, np.int64
    )
    for _, group in itertools.groupby(
        sorted(run_stats), lambda run: [run[key] for key in within]
    ):
        next_row_number = start
        for run_id, *_, min_serial, n_rows in group:
            offsets[run_id] = next_row_number - min_serial
            next_row_number += n_rows
    row_number = F.col("_serial") + F.lit(offsets)[F.col(RUN_COLUMN)]
    return indexed.select(
        row_number.alias(output_col), *map(named, runs.drop(RUN_COLUMN).columns)
    )
