"""Operators over CSV *records*: rows of ``file_id, line_no, raw_line``, where line 0 is a header.

``file_id`` may be of any type that sorts in file order. Callers that shuffle records must drop
``RUN_COLUMN`` if it is present.
"""

import collections
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinrank.functions.csv_cells import (
    parse_cell,
    column_name,
    infer_type,
    is_well_formed,
    split_record,
)
from twinrank.operators.joins import broadcast_or_salted_join
from twinrank.operators.numbering import (
    RUN_COLUMN,
    number_rows_across_runs,
    build_sorted_runs,
)

LINEAGE_COLUMNS = ("file_id", "line_no")


class Header(NamedTuple):
    """A header's raw cells and the column names derived from them."""

    cells: list[str]
    names: list[str]


def parse_data_records(records: DataFrame) -> DataFrame:
    """Parse each non-empty, non-header record into ``cells``, which is null if malformed."""
    line = F.col("raw_line")
    cells = F.when(is_well_formed(line), split_record(line))
    return (
        records.filter(_is_data())
        .withColumn("cells", cells)
        .drop("raw_line", RUN_COLUMN)
    )


def get_valid_records(records: DataFrame, max_fields: int | None = None) -> DataFrame:
    """Return well-formed data records with at most ``max_fields`` fields, parsed into ``cells``."""
    line = F.col("raw_line")
    valid_records = records.filter(_is_data() & is_well_formed(line, max_fields))
    return valid_records.withColumn("cells", split_record(line)).drop("raw_line")


def get_rejected_records(records: DataFrame, max_fields: int) -> DataFrame:
    """Return invalid data records to quarantine, with their lineage and rejection ``reason``."""
    line = F.col("raw_line")
    reason = F.when(is_well_formed(line), "too many fields").otherwise("malformed")
    return (
        records.filter(_is_data() & ~is_well_formed(line, max_fields))
        .select(
            F.col("file_id").cast("string"),
            "line_no",
            "raw_line",
            reason.alias("reason"),
        )
        .hint("rebalance")
    )


def split_into_runs(records: DataFrame) -> DataFrame:
    """Split records into runs in file order. The output of ``read_records`` needs no sort."""
    return (
        records
        if RUN_COLUMN in records.columns
        else build_sorted_runs(records, LINEAGE_COLUMNS)
    )


def assign_record_ids(
    records: DataFrame, max_fields: int | None, first_id: int = 1
) -> DataFrame:
    """Return the valid records with a gapless, sequential ``id`` in file order."""
    return number_rows_across_runs(
        get_valid_records(split_into_runs(records), max_fields), "id", first_id
    )


def parse_headers(records: DataFrame) -> DataFrame:
    """Return ``file_id, header, names`` for each file with a non-empty, well-formed header."""
    line = F.col("raw_line")
    return (
        records.filter((F.col("line_no") == 0) & (line != "") & is_well_formed(line))
        .select("file_id", split_record(line).alias("header"))
        .withColumn("names", F.transform("header", column_name))
    )


def get_first_header(records: DataFrame) -> Header:
    """Return the first valid header in file order, or an empty header if there is none."""
    first_row = parse_headers(records).orderBy("file_id").first()
    return Header(first_row.header, first_row.names) if first_row else Header([], [])


def validate_unique_names(names: Sequence[str]) -> None:
    """Raise if two header cells were normalised to the same column name."""
    duplicates = [
        name for name, count in collections.Counter(names).items() if count > 1
    ]
    if duplicates:
        raise ValueError(f"Column names collide after normalising: {duplicates}")


def cast_cells(
    types: Mapping[str, str], positions: Mapping[str, Column | int] | None = None
) -> list[Column]:
    """Return one typed column per entry of ``types``, cast from the cell at its 0-based position.

    Without ``positions``, cells are taken in order. Missing trailing cells are null.
    """
    positions = positions or {name: position for position, name in enumerate(types)}
    return [
        parse_cell(F.get("cells", positions[name]), data_type).alias(name)
        for name, data_type in types.items()
    ]


def infer_types(
    valid_records: DataFrame, positions: Mapping[str, int]
) -> dict[str, str]:
    """Infer the data type of the column at each position across all records."""
    inferred_types = dict(
        valid_records.select(F.posexplode_outer("cells").alias("place", "cell"))
        .groupBy("place")
        .agg(infer_type(F.col("cell")))
        .collect()
    )
    return {
        name: inferred_types.get(position, "string")
        for name, position in positions.items()
    }


def infer_file_schemas(records: DataFrame) -> DataFrame:
    """Infer each file's schema as ``file_id, column_no, name, data_type, n_values``."""
    headers = parse_headers(records)
    field_counts = headers.select("file_id", F.size("names").alias("width"))
    valid_cells = F.when(F.size("cells") <= F.col("width"), F.col("cells"))
    profiles = (
        broadcast_or_salted_join(
            parse_data_records(records), field_counts, "file_id", "line_no"
        )
        .select("file_id", F.posexplode(valid_cells).alias("place", "cell"))
        .groupBy("file_id", "place")
        .agg(
            infer_type(F.col("cell")).alias("data_type"),
            F.count(parse_cell(F.col("cell"))).alias("n_values"),
        )
    )
    return (
        headers.select("file_id", F.posexplode_outer("names").alias("place", "name"))
        .join(profiles, ["file_id", "place"], "left")
        .select(
            "file_id",
            (F.col("place") + 1).alias("column_no"),
            "name",
            "data_type",
            "n_values",
        )
        .fillna({"data_type": "string", "n_values": 0})
    )


def check_headers(records: DataFrame, target_cols: Sequence[str]) -> DataFrame:
    """Validate each file's column ``names`` against the target table's columns.

    Adds ``accepted`` and the sorted lists ``missing``, ``extra`` and ``repeated``.
    """
    names = F.coalesce("names", F.array().cast("array<string>"))
    expected_names = F.lit(list(target_cols)).cast("array<string>")
    duplicates = F.filter(
        "names", lambda name, index: F.array_position("names", name) <= index
    )
    mismatches = {
        "missing": F.sort_array(F.array_except(expected_names, "names")),
        "extra": F.sort_array(F.array_except("names", expected_names)),
        "repeated": F.sort_array(F.array_distinct(duplicates)),
    }
    return (
        records.select("file_id")
        .distinct()
        .join(parse_headers(records), "file_id", "left")
        .select("file_id", names.alias("names"))
        .withColumns(mismatches)
        .select(
            "file_id",
            "names",
            (F.size(F.concat(*mismatches)) == 0).alias("accepted"),
            *mismatches,
        )
    )


def get_accepted_layouts(files: DataFrame, target_cols: Sequence[str]) -> DataFrame:
    """Return ``file_id, layout`` (each column's position) for files ``check_headers`` accepted."""
    layout = F.array(
        *(F.array_position("names", name).cast("int") - 1 for name in target_cols)
    )
    return files.filter("accepted").select("file_id", layout.alias("layout"))


def get_rejected_files(files: DataFrame) -> DataFrame:
    """Return rejected files with their ``missing``, ``extra`` and ``repeated`` column names."""
    return files.filter(~F.col("accepted")).select(
        "file_id", "missing", "extra", "repeated"
    )


def cast_cells_by_layout(types: Mapping[str, str]) -> list[Column]:
    """Apply ``cast_cells`` using the per-file positions in each record's ``layout``."""
    return cast_cells(
        types, {name: F.col("layout")[index] for index, name in enumerate(types)}
    )


def check_files(records: DataFrame, target_cols: Sequence[str]) -> DataFrame:
    """Run ``check_headers`` and count each file's total (``n_records``) and invalid (``n_bad``) rows."""
    files = check_headers(records, target_cols)
    counts_by_width = (
        parse_data_records(records)
        .groupBy("file_id", F.array_size("cells").alias("width"))
        .count()
    )
    is_invalid = F.col("width").isNull() | (F.col("width") > F.size("names"))
    return (
        files.join(counts_by_width, "file_id", "left")
        .groupBy(*files.drop("names").columns)
        .agg(
            F.sum("count").alias("n_records"),
            F.sum(F.when(is_invalid, F.col("count"))).alias("n_bad"),
        )
        .fillna({"n_records": 0, "n_bad": 0})
    )


def _is_data() -> Column:
    return (F.col("line_no") != 0) & (F.col("raw_line") != "")
