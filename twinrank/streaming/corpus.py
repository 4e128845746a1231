"""Streaming ingestion for the corpus: CSV records and change data capture (CDC) feeds.

Changes are accepted however late they arrive, so there are no watermarks. Deduplication checks
the stored tables instead of using streaming state, which would grow without bound.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from twinrank.functions.analysis import Analyzer
from twinrank.functions.columns import named
from twinrank.operators import fulltext
from twinrank.operators.changes import get_upserts
from twinrank.operators.embedding import with_embedding
from twinrank.operators.joins import broadcast_or_salted_join
from twinrank.operators.numbering import number_rows_across_runs
from twinrank.operators.records import (
    LINEAGE_COLUMNS,
    get_accepted_layouts,
    cast_cells_by_layout,
    check_headers,
    get_rejected_files,
    get_rejected_records,
    get_valid_records,
    cast_cells,
)
from twinrank.plans.indexes import CorpusTable, EmbeddingTable, TextIndex, VectorIndex
from twinrank.plans.ingest import EmbeddingConfig
from twinrank.runtime import literal_path, materialize, parallelism, repartition_evenly
from twinrank.sources.batch_table import BatchTable
from twinrank.sources.csv_files import read_records
from twinrank.streaming.micro_batches import Schedule

_FILES_PER_BATCH = 1000
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def load_records(
    records: DataFrame,
    types: Mapping[str, str],
    table: BatchTable,
    quarantine: BatchTable,
    schedule: Schedule,
) -> StreamingQuery:
    """Cast CSV records to ``types`` and append them to ``table`` with their lineage columns."""
    return schedule.start(
        records,
        lambda df, batch_name: _load_batch(df, types, table, quarantine, batch_name),
    )


def load_files(
    input_dir: str,
    types: Mapping[str, str],
    table: BatchTable,
    quarantine: BatchTable,
    schedule: Schedule,
) -> StreamingQuery:
    """Like ``load_records``, but read complete CSV export files as they arrive in ``input_dir``."""

    def process_batch(records: DataFrame, batch_name: str) -> None:
        _load_batch(records, types, table, quarantine, batch_name)

    return _watch_folder(table.spark, input_dir, process_batch, schedule)


def load_uploaded_files(
    input_dir: str,
    types: Mapping[str, str],
    table: BatchTable,
    quarantine: BatchTable,
    rejected_files: BatchTable,
    schedule: Schedule,
) -> StreamingQuery:
    """Load each complete CSV file arriving in ``input_dir`` once, mapping columns by its header.

    A file is accepted if its header has exactly the columns in ``types``, in any order. Its valid
    records are appended to ``table`` with ``file_id`` (the file path) and a 1-based ``row_no``.
    Its invalid records go to ``quarantine`` unchanged. Any other file is only recorded in
    ``rejected_files``, along with its header errors. Zero-byte files are not detected.
    """
    column_names = list(types)
    num_columns = len(types)

    def process_batch(records: DataFrame, batch_name: str) -> None:
        header_checks = materialize(check_headers(records, column_names))
        layouts = get_accepted_layouts(header_checks, column_names)
        rejected_files.append(get_rejected_files(header_checks), batch_name)
        accepted_file_records = broadcast_or_salted_join(
            records, layouts, "file_id", "line_no", "left_semi"
        )
        quarantine.append(
            get_rejected_records(accepted_file_records, num_columns), batch_name
        )
        numbered_df = number_rows_across_runs(
            get_valid_records(records, num_columns), "row_no", 1, within=["file_id"]
        )
        valid_df = broadcast_or_salted_join(numbered_df, layouts, "file_id", "row_no")
        table.append(
            valid_df.select("file_id", "row_no", *cast_cells_by_layout(types)),
            batch_name,
        )

    return _watch_folder(table.spark, input_dir, process_batch, schedule)


def keep_current(
    changes: DataFrame,
    target: CorpusTable | TextIndex | VectorIndex | EmbeddingTable,
    schedule: Schedule,
) -> StreamingQuery:
    """Merge a CDC feed into a stored corpus or index, handling late and duplicate changes."""
    return schedule.start(changes, target.refresh, target.table.compact)


def embed_changes(
    changes: DataFrame,
    embedding: EmbeddingConfig,
    table: BatchTable,
    schedule: Schedule,
) -> StreamingQuery:
    """Append ``change_id, id, embedding`` for every insert and update, once per change."""

    def embed_batch(batch_df: DataFrame, batch_name: str) -> None:
        unprocessed_df = _get_unprocessed_changes(
            batch_df, table, named(embedding.column)
        )
        embeddings_df = with_embedding(
            unprocessed_df, "text", embedding.model, embedding.dims
        )
        table.append(embeddings_df.drop("text"), batch_name)

    return schedule.start(changes, embed_batch, table.compact)


def alert_on_matches(
    changes: DataFrame,
    questions: DataFrame,
    text: Column,
    analyzer: Analyzer,
    table: BatchTable,
    schedule: Schedule,
) -> StreamingQuery:
    """Append ``change_id, query_id, id, text_score`` when a change matches a saved question."""
    term_sets = fulltext.anchor_on_longest_term(
        fulltext.build_term_sets(questions, analyzer)
    )

    def write_alerts(batch_df: DataFrame, batch_name: str) -> None:
        docs = _get_unprocessed_changes(batch_df, table, text).select(
            F.col("change_id").alias("id"),
            F.col("id").alias("changed_id"),
            analyzer.entries("text").alias("entries"),
        )
        alerts = fulltext.matches(docs, term_sets).select(
            F.col("id").alias("change_id"),
            "query_id",
            F.col("changed_id").alias("id"),
            "text_score",
        )
        table.append(alerts, batch_name)

    return schedule.start(changes, write_alerts, table.compact)


def _watch_folder(
    spark: SparkSession,
    input_dir: str,
    process_batch: Callable[[DataFrame, str], None],
    schedule: Schedule,
) -> StreamingQuery:
    """Watch ``input_dir`` recursively and call ``process_batch(records, batch_name)`` per batch.

    Only file paths are streamed, so no task holds a whole file and a file can be split across tasks.
    By default, Spark starts a listing task per file and subdirectory. If the session does not limit
    listing parallelism, a limit is set here and must remain in place while the stream runs.
    """
    if spark.conf.get(_LISTING_TASKS, None) is None:
        spark.conf.set(_LISTING_TASKS, parallelism(spark))
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    reader = reader.options(
        maxFilesPerTrigger=_FILES_PER_BATCH, recursiveFileLookup=True
    )

    def process_files(batch_df: DataFrame, batch_name: str) -> None:
        if paths := [literal_path(row.path) for row in batch_df.collect()]:
            process_batch(read_records(spark, paths), batch_name)

    return schedule.start(reader.load(input_dir).select("path"), process_files)


def _load_batch(
    records: DataFrame,
    types: Mapping[str, str],
    table: BatchTable,
    quarantine: BatchTable,
    batch_name: str,
) -> None:
    quarantine.append(get_rejected_records(records, len(types)), batch_name)
    table.append(
        get_valid_records(records, len(types)).select(
            *LINEAGE_COLUMNS, *cast_cells(types)
        ),
        batch_name,
    )


def _get_unprocessed_changes(
    batch_df: DataFrame, table: BatchTable, text: Column
) -> DataFrame:
    """Return ``change_id, id, text`` for the batch's deduplicated upserts not yet in ``table``."""
    upserts = get_upserts(batch_df).select("change_id", "id", text.alias("text"))
    return repartition_evenly(
        table.unseen(upserts.dropDuplicates(["change_id"]), "change_id"), "change_id"
    )
