"""Reading and loading CSV files. The damaged records are made up for the tests."""

import csv
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, rows, settings
from twinrank.functions.csv_cells import cast_lossless
from twinrank.models import hashing_embedder
from twinrank.operators.records import (
    parse_data_records,
    infer_file_schemas,
    assign_record_ids,
)
from twinrank.plans import ingest
from twinrank.plans.ingest import (
    EmbeddingConfig,
    append_csv,
    load_csv,
    load_uploads,
    get_quarantine_table_name,
)
from twinrank.sources import catalog
from twinrank.sources.batch_table import BatchTable
from twinrank.sources.csv_files import read_records


def make_csv_lines_df(spark, *files):
    lines = [
        (file_id, line_no, line)
        for file_id, file in enumerate(files)
        for line_no, line in enumerate(file)
    ]
    return make_df(spark, "file_id bigint, line_no bigint, raw_line string", lines)


@pytest.fixture
def table(spark):
    return catalog.make_temp_table_name(spark, "loaded")


@pytest.mark.parametrize(
    ("ending", "split_bytes"), [("\n", 61), ("\r\n", 150), ("\n", 10**6)]
)
def test_records_round_trip_across_arbitrary_file_splits(
    spark, tmp_path, ending, split_bytes
):
    rng = random.Random(split_bytes)
    fragments = ["a", "é🚗", " ", ",", '"', '"', "\n", "\n", "\r\n", "\\"]

    def generate_cell():
        return "".join(rng.choices(fragments, k=rng.randint(0, 5)))

    expected = [[generate_cell() for _ in range(rng.randint(1, 3))] for _ in range(150)]
    expected[70] = ["many\n" * 80, "lines"]
    with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=ending).writerows([["header"], *expected])

    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        parsed_df = parse_data_records(read_records(spark, str(tmp_path))).select(
            "line_no", "cells"
        )
        assert rows(parsed_df) == list(enumerate(expected, 1))


def test_unbalanced_quote_invalidates_only_its_own_record(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        '\ufeffh\n5" rim\nsound\n"open\nswallowed "x"\nlast\n"cut', "utf-8"
    )
    (tmp_path / "b.csv").write_text("h\nnext file\n")
    records = read_records(spark, str(tmp_path))
    assert rows(records.filter("line_no = 0").select("raw_line")) == [("h",), ("h",)]
    cells = [cells for *_, cells in rows(parse_data_records(records))]
    assert cells == [None, ["sound"], None, None, ["last"], None, ["next file"]]


def test_valid_records_after_unclosed_quote_are_loaded_in_order(
    spark, tmp_path, table, capsys
):
    (tmp_path / "a.csv").write_text(
        'n\n"open\n' + "".join(f"{n}\n" for n in range(1, 1001))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        records = read_records(spark, str(tmp_path), max_record_bytes=100)
    load_csv(records, table)
    assert rows(spark.table(table)) == [(n, n) for n in range(1, 1001)]
    assert rows(spark.table(get_quarantine_table_name(table)).select("raw_line")) == [
        ('"open',)
    ]
    assign_record_ids(records, 1).explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize(("split_bytes", "batch_rows"), [(70, 1000), (400, 3)])
def test_parallel_read_of_malformed_file_matches_sequential_read(
    spark, tmp_path, split_bytes, batch_rows
):
    rng = random.Random(batch_rows)
    lines = [
        "h",
        *rng.choices(["a", "a", "a,b", '"', '"a', 'a"', 'a","b', '"a"', 'a"b'], k=500),
    ]
    field_pattern = r"""(?:"(?:[^"]|"")*+"|[^",\n]*+)"""
    is_well_formed = re.compile(rf"{field_pattern}(?:,{field_pattern})*").fullmatch
    expected, start = [], 0
    while start < len(lines):
        candidate_ends = (
            n
            for n in range(start + 1, 502)
            if is_well_formed("\n".join(lines[start:n]))
        )
        end = next(candidate_ends, start + 1)
        expected.append("\n".join(lines[start:end]))
        start = end

    (tmp_path / "a.csv").write_text("\n".join(lines))
    conf = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
    }
    with settings(spark, conf):
        records = read_records(spark, str(tmp_path))
    assert rows(records.select("line_no", "raw_line")) == list(enumerate(expected))
    valid_line_numbers = [
        line_no
        for line_no, record in enumerate(expected)
        if line_no and is_well_formed(record)
    ]
    numbered_df = assign_record_ids(records, None).select("id", "line_no")
    assert rows(numbered_df) == list(enumerate(valid_line_numbers, 1))


def test_oversized_record_raises_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text('h\nsound\n"open\n' + "many lines\n" * 100 + '"')
    with (
        settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}),
        pytest.raises(ValueError, match=r"Record 2 of .*a\.csv is too long"),
    ):
        read_records(spark, str(tmp_path), max_record_bytes=500)


def test_long_cells_are_parsed_without_truncation(spark):
    cell = 'say "hi", ' * 50_000
    line = '"' + cell.replace('"', '""') + '"' + ",x" * 5000
    assert rows(
        parse_data_records(make_csv_lines_df(spark, ["h", line])).select("cells")
    ) == [([cell] + ["x"] * 5000,)]


def test_type_inference_is_strict_and_ignores_nulls(spark):
    expected_types = {
        ("1", "NA", "-3"): "bigint",
        ("1", "2.5", "1e3"): "double",
        ("1", "9223372036854775808"): "double",
        ("TRUE", "false", '""'): "boolean",
        ("Y", "N"): "string",
        ("4D", "2D"): "string",
        ("1", "true"): "string",
        (" 1",): "string",
        ("2024-01-01",): "string",
        ("null",): "string",
    }
    schemas = infer_file_schemas(
        make_csv_lines_df(spark, *(["h", *cells] for cells in expected_types))
    )
    assert rows(schemas.select("file_id", "data_type")) == list(
        enumerate(expected_types.values())
    )


def test_load_assigns_ids_normalizes_column_names_and_infers_types(spark, table):
    header = "Lot No., Model Year ,id,Object ID"
    lines_df = make_csv_lines_df(
        spark, [header, "a,2020,9,1.5", "", '"cut'], [header, "b", "c,1,2,3,4"]
    )
    for _ in range(2):
        load_csv(lines_df, table)
    assert spark.table(table).dtypes == [
        ("id", "bigint"),
        ("lot_no.", "string"),
        ("model_year", "bigint"),
        ("object_id", "double"),
    ]
    assert rows(spark.table(table)) == [(1, "a", 2020, 1.5), (2, "b", None, None)]
    assert rows(spark.table(get_quarantine_table_name(table))) == [
        ("0", 3, '"cut', "malformed"),
        ("1", 2, "c,1,2,3,4", "too many fields"),
    ]


@pytest.mark.parametrize("header", ["ID,make", "Make,make ", '"cut'])
def test_load_rejects_colliding_or_missing_column_names(spark, table, header):
    with pytest.raises(ValueError, match="collide|header"):
        load_csv(make_csv_lines_df(spark, [header, "1,2"]), table)
    assert not catalog.table_exists(spark, table)


def test_columns_keep_inferred_types_and_cast_losslessly(spark, table):
    load_csv(
        make_csv_lines_df(
            spark, ["Price,Doors,Code,Flag", "30000,4.0,007,1", "41,2.5,8,0"]
        ),
        table,
    )
    stored_df = spark.table(table).drop("id")
    assert [data_type for _, data_type in stored_df.dtypes] == [
        "bigint",
        "double",
        "bigint",
        "bigint",
    ]
    casts = zip(stored_df.dtypes, ["double", "bigint", "string", "boolean"])
    columns = [
        cast_lossless(F.col(name), source_type, target_type)
        for (name, source_type), target_type in casts
    ]
    assert rows(stored_df.select(columns)) == [
        (41.0, None, "8", None),
        (30000.0, 4, "7", None),
    ]


def test_blank_header_cells_get_default_names(spark, table):
    load_csv(make_csv_lines_df(spark, [",Make,", "0,a,"]), table)
    assert spark.table(table).columns == ["id", "unnamed_0", "make", "unnamed_2"]


def test_declared_string_column_keeps_leading_zeros_and_is_embedded(spark, table):
    lines_df = make_csv_lines_df(spark, ["Code", "007", "NA"])
    load_csv(
        lines_df, table, EmbeddingConfig("code", hashing_embedder), {"code": "string"}
    )
    expected = hashing_embedder()(["007"])[0].tolist()
    assert rows(spark.table(table)) == [(1, "007", expected), (2, None, None)]


def init_corpus(spark, table):
    catalog.append(
        make_df(
            spark, "id bigint, make string, embedding array<float>", [(40, "a", [1.0])]
        ),
        table,
    )
    return BatchTable.scratch(spark, "journal")


def test_append_continues_id_sequence_and_loads_each_file_once(spark, table):
    journal = init_corpus(spark, table)
    first_file = ["Make", "b", '"cut', "b"]
    second_file = ["Make", "c"]
    for files in ([first_file], [first_file, second_file], [first_file, second_file]):
        append_csv(make_csv_lines_df(spark, *files), table, journal)
    assert rows(spark.table(table)) == [
        (40, "a", [1.0]),
        (41, "b", None),
        (42, "b", None),
        (43, "c", None),
    ]
    assert spark.table(get_quarantine_table_name(table)).count() == 1


def test_rerun_completes_interrupted_append(spark, table, monkeypatch):
    journal = init_corpus(spark, table)
    lines_df = make_csv_lines_df(spark, ["Make", "b", "c"])

    def write_one_row_and_fail(df, table_name):
        catalog.append(df.filter("id = 42"), table_name)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest.catalog, "append_checked", write_one_row_and_fail)
        append_csv(lines_df, table, journal)
    append_csv(lines_df, table, BatchTable(spark, journal.path))
    assert rows(spark.table(table).select("id", "make")) == [
        (40, "a"),
        (41, "b"),
        (42, "c"),
    ]


@pytest.mark.parametrize("header", ["Model", "Make,make", "id,Make", '"cut'])
def test_append_rejects_mismatched_columns(spark, table, header):
    with pytest.raises(catalog.ColumnMismatchError):
        append_csv(
            make_csv_lines_df(spark, [header, "b"]), table, init_corpus(spark, table)
        )
    assert spark.table(table).count() == 1


def test_append_applies_first_header_to_all_files(spark, table):
    catalog.create_table(
        spark, table, {"id": "bigint", "make": "string", "model": "string"}
    )
    lines_df = make_csv_lines_df(
        spark, ["Model,Make", "One,Avel"], ["Make,Model", "Two,Borun"]
    )
    append_csv(lines_df, table, BatchTable.scratch(spark, "journal"))
    assert rows(spark.table(table)) == [(1, "Avel", "One"), (2, "Borun", "Two")]


def test_uploads_match_columns_by_name_and_report_rejected_files(spark, table):
    catalog.create_table(spark, table, {"make": "string", "doors": "int"})
    uploads = make_csv_lines_df(
        spark, ["DOORS, Make", "4,a", "4D,b", "1,2,3"], ["make,make,seats", "c,c,2"]
    )
    assert rows(load_uploads(uploads, table)) == [(1, ["doors"], ["seats"], ["make"])]
    assert rows(spark.table(table)) == [("a", 4), ("b", None)]
    assert rows(spark.table(get_quarantine_table_name(table))) == [
        ("0", 3, "1,2,3", "too many fields")
    ]
