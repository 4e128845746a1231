"""Tests for catalog tables, SQL statements and chunked exports."""

import uuid

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import make_df, rows
from twinrank.sources import catalog, statements


@pytest.fixture
def table(spark):
    table_name = catalog.make_temp_table_name(spark, "pairs")
    catalog.append(make_df(spark, "a string, b string", [("p", "q")]), table_name)
    return table_name


@pytest.fixture
def swapped(spark):
    return make_df(spark, "b string, a string", [("y", "x")])


def test_table_lookup_create_and_drop(spark, table):
    assert catalog.table_columns(spark, table) == ["a", "b"]
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        catalog.create_table(spark, table, {"c": "int"})
    for _ in range(2):
        catalog.drop_table(spark, table)
    assert not catalog.table_exists(spark, table)
    assert catalog.table_columns(spark, table) == []


def test_drop_table_rejects_sql_injection_in_table_name(spark, table):
    with pytest.raises(AnalysisException):
        catalog.drop_table(spark, f"{table} PURGE")
    assert catalog.table_exists(spark, table)


def test_append_resolves_columns_by_name_and_insert_by_position(spark, table, swapped):
    catalog.append_checked(swapped, table)
    catalog.insert_positional(swapped, table)
    assert rows(spark.table(table)) == [("p", "q"), ("x", "y"), ("y", "x")]
    with pytest.raises(AnalysisException, match="NOT_FOUND"):
        catalog.insert_positional(
            swapped, catalog.get_sibling_table_name(table, "absent")
        )


def test_append_checked_reports_column_mismatch_without_writing(spark, table):
    with pytest.raises(catalog.ColumnMismatchError) as exc_info:
        catalog.append_checked(
            make_df(spark, "a string, c string", [("x", "z")]), table
        )
    assert (exc_info.value.missing, exc_info.value.extra) == (["b"], ["c"])
    assert rows(spark.table(table)) == [("p", "q")]


def test_batch_rows_limits_records_per_file(spark, table):
    catalog.replace(spark.range(0, 25, numPartitions=1), table, batch_rows=10)
    assert len(spark.table(table).inputFiles()) == 3
    assert rows(spark.table(table)) == [(n,) for n in range(25)]
    for batch_rows, n_files in [(5, 8), (None, 9)]:
        catalog.append(spark.range(0, 25, numPartitions=1), table, batch_rows)
        assert len(spark.table(table).inputFiles()) == n_files


def test_find_tables_searches_all_databases(spark):
    table_name = f"cars_{uuid.uuid4().hex}"
    catalog.create_table(
        spark, catalog.make_temp_table_name(spark, table_name), {"c": "int"}
    )
    [qualified_name] = catalog.find_tables(spark, table_name)
    assert catalog.table_columns(spark, qualified_name) == ["c"]


def test_delete_and_update_accepts_sql_strings_or_columns(spark, table, swapped):
    catalog.append(swapped, table)
    catalog.delete_and_update(
        spark, table, delete_where="a = 'p'", new_values={"b": "upper(a)"}
    )
    catalog.delete_and_update(spark, table, new_values={"a": F.lit("z")})
    assert rows(spark.table(table)) == [("z", "X")]


def test_failed_replace_preserves_existing_table(spark, table):
    with pytest.raises(SparkRuntimeException):
        catalog.replace(
            spark.range(1).select(F.raise_error("stop").cast("int").alias("n")), table
        )
    assert rows(spark.table(table)) == [("p", "q")]


@pytest.mark.parametrize("renames_before_stop", [0, 1])
def test_republish_recovers_from_failure_mid_swap(
    spark, table, monkeypatch, renames_before_stop
):
    original_rename = catalog._rename
    completed_renames = []

    def rename_or_fail(*args):
        if len(completed_renames) == renames_before_stop:
            raise InterruptedError
        completed_renames.append(original_rename(*args))

    def select_object_id(df):
        return df.select(F.col("a").alias("object_id"))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(catalog, "_rename", rename_or_fail)
        catalog.republish(spark, table, select_object_id)
    catalog.republish(spark, table, select_object_id)
    assert spark.table(table).toArrow().to_pylist() == [{"object_id": "p"}]
    assert [entry.name for entry in spark.catalog.listTables(table.split(".")[0])] == [
        "pairs"
    ]


@pytest.mark.parametrize(("next_step", "n_rows"), [("double", 2), ("double again", 4)])
def test_republish_step_is_idempotent_when_interrupted_after_swap(
    spark, table, monkeypatch, next_step, n_rows
):
    original_drop = catalog.drop_table

    def fail_if_table_exists(session, table_name):
        if catalog.table_exists(session, table_name):
            raise InterruptedError
        original_drop(session, table_name)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(catalog, "drop_table", fail_if_table_exists)
        catalog.republish(spark, table, lambda df: df.union(df), step="double")
    catalog.republish(spark, table, lambda df: df.union(df), step=next_step)
    assert spark.table(table).count() == n_rows


def test_positional_and_named_parameters_prevent_sql_injection(spark):
    # Synthetic SQL injection payload.
    payload = "x' OR '1'='1"
    df = make_df(spark, "make string", [("x",), (payload,)])
    for markers, params in [
        ("??", (df, payload)),
        ((":t", ":m"), {"t": df, "m": payload}),
    ]:
        statement = "SELECT * FROM IDENTIFIER({}) WHERE make = {}".format(*markers)
        assert rows(statements.select(spark, statement, params)) == [(payload,)]


def test_select_preserves_literal_braces(spark):
    days_df = make_df(spark, "day string", [("2024-01",), ("24-01",)])
    statement = (
        "SELECT day, '{{a}}' FROM IDENTIFIER(:days) WHERE day RLIKE '^[0-9]{4}-'"
    )
    assert rows(statements.select(spark, statement, {"days": days_df})) == [
        ("2024-01", "{{a}}")
    ]


def test_empty_result_preserves_schema(spark, table):
    empty_df = statements.select(
        spark, "SELECT b FROM IDENTIFIER(?) WHERE false", [table]
    )
    assert (empty_df.dtypes, rows(empty_df)) == ([("b", "string")], [])


def test_export_writes_fixed_size_independently_readable_chunks(
    spark, tmp_path, either_plan
):
    export = statements.export_chunks(
        spark.range(25), [F.desc("id")], str(tmp_path / "out"), 10
    )
    assert rows(export.read()) == [(n, *divmod(24 - n, 10)) for n in range(25)]
    assert [row.id for row in export.chunk(2).collect()] == [4, 3, 2, 1, 0]
    assert spark.read.parquet(str(tmp_path / "out" / "chunk=1")).columns == [
        "id",
        "row_in_chunk",
    ]


def test_export_writes_no_chunks_for_empty_input(spark, tmp_path):
    export = statements.export_chunks(spark.range(0), ["id"], str(tmp_path / "out"))
    assert rows(export.read()) == list(tmp_path.glob("out/chunk=*")) == []
