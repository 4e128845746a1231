"""Load CSV records into typed catalog tables with a primary key.

Invalid records are never dropped silently: they are written to a quarantine table alongside the
target, with their lineage and rejection reason.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinrank.functions.vectors import DIMENSIONS
from twinrank.models import EmbedderLoader
from twinrank.operators.embedding import with_embedding
from twinrank.operators.joins import broadcast_if_small, broadcast_or_salted_join
from twinrank.operators.keys import validate_primary_key
from twinrank.operators.numbering import RUN_COLUMN
from twinrank.operators.records import (
    LINEAGE_COLUMNS,
    Header,
    get_accepted_layouts,
    cast_cells_by_layout,
    check_headers,
    get_first_header,
    infer_types,
    assign_record_ids,
    get_rejected_files,
    get_rejected_records,
    validate_unique_names,
    get_valid_records,
    cast_cells,
)
from twinrank.runtime import materialize, run_concurrently
from twinrank.sources import catalog
from twinrank.sources.batch_table import BatchTable

# Columns added to the corpus by jobs, so they are not expected in a CSV export.
_GENERATED_COLUMNS = ("id", "embedding", "embedding_status")


@dataclass(frozen=True)
class EmbeddingConfig:
    """The column to embed during a load and the embedding model to use."""

    column: str
    model: EmbedderLoader
    dims: int = DIMENSIONS


def get_quarantine_table_name(table: str) -> str:
    """Return the name of the table that stores rejected records for ``table``."""
    return catalog.get_sibling_table_name(table, "quarantine")


def load_csv(
    records: DataFrame,
    table: str,
    embedding: EmbeddingConfig | None = None,
    declared_types: Mapping[str, str] | None = None,
) -> None:
    """Overwrite ``table`` with a CSV export, assigning ``id`` values 1..N in file order.

    Column names for all files come from the first header, and types are inferred from all records.
    An input column named exactly ``id`` is overwritten. ``declared_types`` overrides the inferred
    types, e.g. to preserve leading zeros in codes. The old table stays readable until the new one
    is complete, and is then dropped.
    """
    header = get_first_header(records)
    positions = _get_column_positions(header)
    n_columns = len(header.cells)

    def assign_and_validate_ids() -> DataFrame:
        numbered_df = assign_record_ids(records, n_columns)
        validate_primary_key(numbered_df, "id")
        return numbered_df

    numbered_df, inferred_types, _ = run_concurrently(
        records.sparkSession,
        assign_and_validate_ids,
        lambda: infer_types(get_valid_records(records, n_columns), positions),
        lambda: catalog.replace(
            get_rejected_records(records, n_columns), get_quarantine_table_name(table)
        ),
    )
    types = {
        name: (declared_types or {}).get(name, dtype)
        for name, dtype in inferred_types.items()
    }
    typed_df = numbered_df.select("id", *cast_cells(types, positions))
    if embedding:
        typed_df = with_embedding(
            typed_df, embedding.column, embedding.model, embedding.dims
        )
    catalog.replace(typed_df, table)


def append_csv(records: DataFrame, table: str, journal: BatchTable) -> None:
    """Append a CSV export to ``table``, continuing its id sequence and leaving ``embedding`` null.

    The first header must list each of the table's columns exactly once, in any order; fields are
    mapped by name. Otherwise ``ColumnMismatchError`` is raised and the export is not appended.
    Records from new files are first assigned ids and written to ``journal`` in a single commit.
    Only rows missing from the table are then inserted, so retrying after a failure is idempotent.
    """
    spark = records.sparkSession
    _apply_journal(journal, table)
    target_df = spark.table(table)
    types = {
        name: dtype
        for name, dtype in target_df.dtypes
        if name not in _GENERATED_COLUMNS
    }
    header = get_first_header(records)
    catalog.validate_columns(table, types, header.names)
    positions = _get_column_positions(header)

    if journal.exists():
        loaded_files = materialize(journal.read().select("file_id").distinct())
        records = broadcast_or_salted_join(
            records.drop(RUN_COLUMN), loaded_files, "file_id", "line_no", "left_anti"
        )
    [(max_id,)] = target_df.agg(F.max("id")).collect()
    numbered_df = assign_record_ids(
        records, len(header.cells), first_id=(max_id or 0) + 1
    )
    _write_to_quarantine(get_rejected_records(records, len(header.cells)), table)
    row_struct = F.struct("id", *cast_cells(types, positions))
    journal.append(numbered_df.select("file_id", row_struct.alias("row")))
    _apply_journal(journal, table)


def load_uploads(records: DataFrame, table: str) -> DataFrame:
    """Append each uploaded file whose header exactly matches the table's columns, in any order.

    ``file_id`` and ``line_no`` are populated if the table has those columns. Other files are
    skipped entirely and returned with their ``missing``, ``extra`` and ``repeated`` column names.
    """
    target_df = records.sparkSession.table(table)
    types = {
        name: dtype for name, dtype in target_df.dtypes if name not in LINEAGE_COLUMNS
    }
    header_checks = materialize(check_headers(records, list(types)))
    accepted_df = broadcast_or_salted_join(
        records, get_accepted_layouts(header_checks, list(types)), "file_id", "line_no"
    )
    _write_to_quarantine(get_rejected_records(accepted_df, len(types)), table)
    valid_df = get_valid_records(accepted_df, len(types))
    lineage_columns = [name for name in LINEAGE_COLUMNS if name in target_df.columns]
    catalog.append_checked(
        valid_df.select(*lineage_columns, *cast_cells_by_layout(types)), table
    )
    return get_rejected_files(header_checks)


def _get_column_positions(header: Header) -> dict[str, int]:
    """Map each column name to its field position in a record."""
    if not header.cells:
        raise ValueError("No file of the export has a well-formed header.")
    column_positions = [
        (name or f"unnamed_{position}", position)
        for position, name in enumerate(header.names)
        if header.cells[position] != "id"
    ]
    validate_unique_names(["id", *(name for name, _ in column_positions)])
    return dict(column_positions)


def _write_to_quarantine(rejected_df: DataFrame, table: str) -> None:
    spark = rejected_df.sparkSession
    quarantine_table = get_quarantine_table_name(table)
    if catalog.table_exists(spark, quarantine_table):
        rejected_df = rejected_df.join(
            spark.table(quarantine_table), [*LINEAGE_COLUMNS, "raw_line"], "left_anti"
        )
    catalog.append(rejected_df, quarantine_table)


def _apply_journal(journal: BatchTable, table: str) -> None:
    """Replay the latest journal batch into the table unless it is already marked as applied."""
    last_batch = journal.last_batch()
    if not last_batch or last_batch.name.startswith("applied"):
        return
    batch_df = journal.read_batch(last_batch)
    target_df = journal.spark.table(table)
    staged_df = batch_df.select("row.*")
    [(min_id,)] = staged_df.agg(F.min("id")).collect()
    existing_ids = broadcast_if_small(
        target_df.select("id").filter(F.col("id") >= F.lit(min_id))
    )
    catalog.append_checked(
        staged_df.join(existing_ids, "id", "left_anti").to(target_df.schema), table
    )
    journal.append(batch_df.filter(F.lit(False)), f"applied-{last_batch.number}")
