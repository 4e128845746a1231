"""Run parameterized SQL and export ordered results in chunks."""

import contextlib
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twinrank.functions.columns import integer_divide
from twinrank.operators.numbering import with_row_number

CHUNK_ROWS = 1_000_000

SqlParameters = Sequence[Any] | Mapping[str, Any] | None


def select(
    spark: SparkSession, statement: str, params: SqlParameters = None
) -> DataFrame:
    """Run a query as written. The result keeps its schema even when it is empty.

    ``params`` are bound to positional ``?`` or named ``:name`` markers and are never parsed as
    SQL. A DataFrame parameter is bound as a temp view name, for use with ``IDENTIFIER(:name)``.
    """
    with contextlib.ExitStack() as cleanup_stack:

        def bind(value: Any) -> Any:
            if not isinstance(value, DataFrame):
                return value
            view_name = f"twinrank_{uuid.uuid4().hex}"
            value.createTempView(view_name)
            cleanup_stack.callback(spark.catalog.dropTempView, view_name)
            return view_name

        if isinstance(params, Mapping):
            return spark.sql(
                statement, {name: bind(value) for name, value in params.items()}
            )
        return spark.sql(statement, list(map(bind, params or ())) or None)


def execute(
    spark: SparkSession, statements: Iterable[str], params: SqlParameters = None
) -> None:
    """Run DDL or DML statements in order, stopping at the first error."""
    for statement in statements:
        select(spark, statement, params)


@dataclass(frozen=True)
class ChunkedExport:
    """A query result stored as Parquet, partitioned by chunk."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read all rows, including the ``chunk`` and ``row_in_chunk`` columns."""
        return self.spark.read.schema(self.schema).parquet(self.path).to(self.schema)

    def chunk(self, chunk_number: int) -> DataFrame:
        """Read one chunk's rows in order. Partition pruning skips the other chunks' files."""
        return (
            self.read().filter(F.col("chunk") == chunk_number).orderBy("row_in_chunk")
        )


def export_chunks(
    df: DataFrame,
    order_by: Sequence[Column | str],
    path: str,
    chunk_rows: int = CHUNK_ROWS,
) -> ChunkedExport:
    """Write ``df`` to a new directory, sorted by ``order_by``, in chunks of ``chunk_rows`` rows."""
    chunked_df = (
        with_row_number(df, order_by, "_number")
        .withColumn("chunk", integer_divide(F.col("_number"), chunk_rows))
        .withColumn("row_in_chunk", F.col("_number") - F.col("chunk") * chunk_rows)
        .drop("_number")
    )
    chunked_df.sortWithinPartitions("chunk", "row_in_chunk").write.partitionBy(
        "chunk"
    ).parquet(path)
    return ChunkedExport(df.sparkSession, path, chunked_df.schema.toNullable())
