"""Scan, validate and load the catalogue's CSV export and uploads."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrank.operators import records
from twinrank.operators.keys import move_key_first, find_key_violations
from twinrank.operators.records import LINEAGE_COLUMNS
from twinrank.plans.ingest import append_csv, load_uploads
from twinrank.queries.dataset import CAR_TYPES, Dataset
from twinrank.sources import catalog
from twinrank.sources.batch_table import BatchTable

_log = logging.getLogger(__name__)


def csv_scan_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export's well-formed records as raw string fields."""
    csv_lines = Dataset(spark, folder).table("csv_lines")
    return records.get_valid_records(csv_lines).select(*LINEAGE_COLUMNS, "cells")


def csv_scan_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each uploaded file's schema from all of its records."""
    return records.infer_file_schemas(Dataset(spark, folder).table("upload_lines"))


def normalize_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each uploaded header field with its normalized column name."""
    headers = records.parse_headers(Dataset(spark, folder).table("upload_lines"))
    return headers.select("*", F.posexplode("header").alias("place", "cell")).select(
        "file_id",
        (F.col("place") + 1).alias("column_no"),
        F.col("cell").alias("header_cell"),
        F.get("names", "place").alias("name"),
    )


def assign_row_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return the id assigned to each record on load, for tracing rows to their source file."""
    csv_lines = Dataset(spark, folder).table("csv_lines")
    return records.assign_record_ids(csv_lines, len(CAR_TYPES)).select(
        "id", *LINEAGE_COLUMNS
    )


def map_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the export's valid records to the catalogue's column types."""
    valid_df = records.get_valid_records(
        Dataset(spark, folder).table("csv_lines"), len(CAR_TYPES)
    )
    return valid_df.select(*LINEAGE_COLUMNS, *records.cast_cells(CAR_TYPES))


def key_column_first(spark: SparkSession, folder: str) -> DataFrame:
    """Reorder the change feed so that the car's key column comes first, as in the corpus."""
    return move_key_first(
        Dataset(spark, folder).table("car_changes").drop("embedding"), "car_id"
    )


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change feed's ``car_id`` values that would violate a primary key constraint."""
    return find_key_violations(Dataset(spark, folder).table("car_changes"), "car_id")


def upload_check_report(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each uploaded file against the catalogue schema and report any errors."""
    return records.check_files(
        Dataset(spark, folder).table("upload_lines"), list(CAR_TYPES)
    )


def table_append_checked(spark: SparkSession, folder: str) -> DataFrame:
    """Load the uploads whose columns match the table and persist a report of rejected files."""
    table = catalog.make_temp_table_name(spark, "uploads")
    catalog.create_table(
        spark, table, dict.fromkeys(LINEAGE_COLUMNS, "bigint") | CAR_TYPES
    )
    rejected_files = load_uploads(Dataset(spark, folder).table("upload_lines"), table)
    catalog.append(rejected_files, catalog.get_sibling_table_name(table, "refused"))
    return spark.table(table)


def ingest_csv_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the export to a copy of the cars table, continuing its ids, if the header matches."""
    dataset = Dataset(spark, folder)
    table = catalog.make_temp_table_name(spark, "cars")
    catalog.append(dataset.cars, table)
    try:
        append_csv(
            dataset.table("csv_lines"), table, BatchTable.scratch(spark, "journal")
        )
    except catalog.ColumnMismatchError as exc:
        _log.warning("Nothing was appended. %s", exc)
    return spark.table(table).drop("embedding")
