"""Create, populate and replace Parquet tables in the session catalog.

Table names are bound as identifiers, never interpolated into SQL. ``batch_rows`` sets the maximum
number of rows per file; by default each task writes all of its rows to one file.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from twinrank.functions.columns import named, quote_identifier
from twinrank.operators.numbering import with_row_number
from twinrank.runtime import make_temp_path
from twinrank.sources import statements

# Table property recording which republish step produced the table.
_STEP_PROPERTY = "twinrank.step"


class ColumnMismatchError(ValueError):
    """Raised when the input columns do not match the target table's columns."""

    def __init__(self, table: str, missing: Iterable[str], extra: Iterable[str]):
        self.missing = sorted(missing)
        self.extra = sorted(extra)
        super().__init__(
            f"Rows for {table} lack columns {self.missing} and add {self.extra}."
        )


def make_temp_table_name(spark: SparkSession, name: str) -> str:
    """Create a unique database in the shared directory and return ``name`` qualified with it."""
    location = make_temp_path(spark, "tables")
    database = "twinrank_" + location.rpartition("-")[2]
    spark.sql(
        "CREATE DATABASE IDENTIFIER(?) LOCATION {location}",
        [database],
        location=location,
    )
    return f"{database}.{name}"


def get_sibling_table_name(table: str, suffix: str) -> str:
    """Append ``_<suffix>`` to a table name, preserving any backtick quoting."""
    return re.sub("(`?)$", rf"_{suffix}\1", table, count=1)


def table_exists(spark: SparkSession, table: str) -> bool:
    """Return whether the table exists in the catalog."""
    return spark.catalog.tableExists(table)


def find_tables(spark: SparkSession, name: str) -> list[str]:
    """Return the qualified names of tables called ``name`` across all databases."""
    candidates = (
        f"{quote_identifier(db.name)}.{quote_identifier(name)}"
        for db in spark.catalog.listDatabases()
    )
    return [table for table in candidates if table_exists(spark, table)]


def table_columns(spark: SparkSession, table: str) -> list[str]:
    """Return a table's column names in order, or an empty list if it does not exist."""
    return spark.table(table).columns if table_exists(spark, table) else []


def create_table(
    spark: SparkSession, table: str, columns: StructType | Mapping[str, str]
) -> None:
    """Create an empty table from a schema or a name-to-type mapping; fails if it exists."""
    if not isinstance(columns, StructType):
        fields = [
            StructField(name, DataType.fromDDL(ddl_type))
            for name, ddl_type in columns.items()
        ]
        columns = StructType(fields)
    spark.catalog.createTable(table, source="parquet", schema=columns.toNullable())


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table if it exists."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(?)", [table])


def append(df: DataFrame, table: str, batch_rows: int | None = None) -> None:
    """Append by column name, creating the table if it is missing."""
    if not table_exists(df.sparkSession, table):
        create_table(df.sparkSession, table, df.schema)
    _insert(df, table, batch_rows, "BY NAME")


def validate_columns(
    table: str, expected: Iterable[str], actual: Iterable[str]
) -> None:
    """Raise ``ColumnMismatchError`` if the column names differ, ignoring order."""
    expected = Counter(list(expected))
    actual = Counter(list(actual))
    if expected != actual:
        raise ColumnMismatchError(table, expected - actual, actual - expected)


def append_checked(df: DataFrame, table: str, batch_rows: int | None = None) -> None:
    """Append ``df`` if it has exactly the table's columns; otherwise raise without writing."""
    validate_columns(table, table_columns(df.sparkSession, table), df.columns)
    append(df, table, batch_rows)


def insert_positional(df: DataFrame, table: str, batch_rows: int | None = None) -> None:
    """Insert into an existing table by column position, ignoring names."""
    _insert(df, table, batch_rows)


def replace(df: DataFrame, table: str, batch_rows: int | None = None) -> None:
    """Create or replace a table with the schema and rows of ``df``, which may read that table.

    The data is written to a staging table and swapped in with two renames, so an interruption at
    any point leaves either the old or the new table intact.
    """
    _stage_and_swap(df, table, batch_rows, step="")


def recover_interrupted_replace(spark: SparkSession, table: str) -> None:
    """Recover an interrupted ``replace``: roll back any partial swap and drop leftover tables."""
    backup_table = get_sibling_table_name(table, "_outgoing")
    if table_exists(spark, backup_table) and not table_exists(spark, table):
        _rename(spark, backup_table, table)
    drop_table(spark, backup_table)
    drop_table(spark, get_sibling_table_name(table, "_incoming"))


def replace_indexed(
    df: DataFrame,
    table: str,
    order_by: Sequence[Column | str],
    batch_rows: int | None = None,
) -> None:
    """Replace a table, prepending a zero-based row number ``index`` ordered by ``order_by``."""
    replace(with_row_number(df, order_by, "index"), table, batch_rows)


def republish(
    spark: SparkSession,
    table: str,
    derive: Callable[[DataFrame], DataFrame],
    batch_rows: int | None = None,
    step: str = "republish",
) -> None:
    """Replace a table with the result of applying ``derive`` to its current rows.

    If a run of the same ``step`` was interrupted after its swap, this only cleans up, so that
    ``derive`` is not reapplied to its own output. Use a distinct ``step`` for each transformation.
    """
    cleanup_pending = table_exists(spark, table) and table_exists(
        spark, get_sibling_table_name(table, "_outgoing")
    )
    show_property_sql = f"SHOW TBLPROPERTIES IDENTIFIER(?) ('{_STEP_PROPERTY}')"
    already_applied = cleanup_pending and spark.sql(
        show_property_sql, [table]
    ).first().value == _digest(step)
    recover_interrupted_replace(spark, table)
    if not already_applied:
        _stage_and_swap(derive(spark.table(table)), table, batch_rows, step)


def delete_and_update(
    spark: SparkSession,
    table: str,
    *,
    delete_where: Column | str = "false",
    update_where: Column | str = "true",
    new_values: Mapping[str, Column | str] | None = None,
) -> None:
    """Apply a delete, then an update that sets ``new_values``, in a single table rewrite.

    Parquet tables support neither ``DELETE`` nor ``UPDATE``. Conditions and values are columns
    or SQL expressions. As in SQL, a null condition is treated as false.
    """
    delete_condition = _to_column(delete_where)
    update_condition = _to_column(update_where)
    assignments = {
        name: _to_column(value) for name, value in (new_values or {}).items()
    }

    def apply_changes(df: DataFrame) -> DataFrame:
        return df.filter(~delete_condition.eqNullSafe(True)).withColumns(
            {
                name: F.when(
                    update_condition, value.cast(df.schema[name].dataType)
                ).otherwise(named(name))
                for name, value in assignments.items()
            }
        )

    republish(
        spark,
        table,
        apply_changes,
        step=repr((delete_condition, update_condition, assignments)),
    )


def _stage_and_swap(
    df: DataFrame, table: str, batch_rows: int | None, step: str
) -> None:
    spark = df.sparkSession
    staging_table = get_sibling_table_name(table, "_incoming")
    backup_table = get_sibling_table_name(table, "_outgoing")
    recover_interrupted_replace(spark, table)
    create_table(spark, staging_table, df.schema)
    if step:
        set_property_sql = f"ALTER TABLE IDENTIFIER(?) SET TBLPROPERTIES ('{_STEP_PROPERTY}' = '{_digest(step)}')"
        spark.sql(set_property_sql, [staging_table])
    append_checked(df, staging_table, batch_rows)
    if table_exists(spark, table):
        _rename(spark, table, backup_table)
    _rename(spark, staging_table, table)
    drop_table(spark, backup_table)


def _insert(
    df: DataFrame, table: str, batch_rows: int | None, match_clause: str = ""
) -> None:
    """Insert via SQL to set per-write options, as existing tables ignore writer options."""
    options = f"WITH ('maxRecordsPerFile' = {int(batch_rows)})" if batch_rows else ""
    insert_sql = f"INSERT INTO IDENTIFIER(?) {options} {match_clause} SELECT * FROM IDENTIFIER(?)"
    statements.select(df.sparkSession, insert_sql, [table, df])


def _to_column(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def _digest(step: str) -> str:
    return hashlib.sha256(step.encode()).hexdigest()


def _rename(spark: SparkSession, table: str, new_name: str) -> None:
    spark.sql("ALTER TABLE IDENTIFIER(?) RENAME TO IDENTIFIER(?)", [table, new_name])
