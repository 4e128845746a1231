"""Exact deduplication by sorting documents on their content."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinrank.llm.documents import id_sort_key, filter_documents, row_key, text_or_empty
from twinrank.operators.joins import broadcast_or_salted_join
from twinrank.runtime import materialize, parallelism

# Prefix length of the range partitioning key, which bounds the size of the partitioner's sample.
_RANGE_KEY_BYTES = 48
_RUNS_SCHEMA = (
    "doc_id bigint, row_key string, digest binary, keep_id bigint, group_size bigint, "
    "opens_run boolean, edge_content binary"
)


def normalized(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical once ``normalized``.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest id),
    ``group_size``, ``kept``, ``text_sha256`` of the normalised text, and ``row_key``.

    The normalised bytes are range-partitioned and sorted within partitions, and every text is
    compared in full with its neighbour. A large duplicate group can span several partitions, so
    only the runs at batch boundaries are shuffled again and merged, using one text per run.

    Null text is treated as empty. Exactly one row per group is kept, even if its id is duplicated.
    Null ids sort last. Other columns are ignored, and empty input gives an empty result.
    """
    runs = _sort_by_content(docs).mapInArrow(_find_duplicate_runs, _RUNS_SCHEMA)
    runs = materialize(runs.withColumn("place", F.monotonically_increasing_id()))
    merged_runs = materialize(
        runs.filter(F.isnotnull("edge_content"))
        .groupBy("digest", "edge_content")
        .agg(
            F.min(id_sort_key("place")).alias("first"),
            F.sum("group_size").alias("whole_size"),
        )
        .drop("edge_content")
    )
    return broadcast_or_salted_join(
        runs.drop("edge_content"), merged_runs, "digest", "place", "left"
    ).select(
        "doc_id",
        F.coalesce("first.doc_id", "keep_id").alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        F.coalesce(F.col("first.place") == F.col("place"), "opens_run").alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``exact_duplicate_groups`` keeps, with all columns unchanged."""
    return filter_documents(docs, exact_duplicate_groups(docs))


def _sort_by_content(docs: DataFrame) -> DataFrame:
    """Range-partition and sort documents so that equal texts are adjacent and ordered by id.

    The partition key includes a content hash, the id and the source partition, so that neither
    a common prefix nor a heavily duplicated text causes skew.
    """
    content = F.col("content")
    return (
        docs.select(
            F.col("doc_id").cast("bigint"),
            row_key().alias("row_key"),
            normalized(text_or_empty()).cast("binary").alias("content"),
            F.spark_partition_id().alias("origin"),
        )
        .withColumns(
            {"lead": content.substr(1, _RANGE_KEY_BYTES), "rest": F.xxhash64(content)}
        )
        .repartitionByRange(
            parallelism(docs.sparkSession), "lead", "rest", "doc_id", "origin"
        )
        .sortWithinPartitions("lead", "rest", content, F.asc_nulls_last("doc_id"))
        .select(
            "doc_id",
            "row_key",
            F.unhex(F.sha2(content, 256)).alias("digest"),
            "rest",
            content,
        )
    )


def _find_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find runs of equal content per batch, retaining the text of runs that may span batches."""
    for batch in filter(len, batches):
        content = batch["content"]
        hashes = batch["rest"].to_numpy()
        differs = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        is_run_start = np.concatenate([[True], differs])
        run_starts = np.flatnonzero(is_run_start)
        sizes = np.diff(run_starts, append=len(batch))
        at_boundary = is_run_start & ((hashes == hashes[0]) | (hashes == hashes[-1]))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "digest": batch["digest"],
                "keep_id": batch["doc_id"].take(np.repeat(run_starts, sizes)),
                "group_size": np.repeat(sizes, sizes),
                "opens_run": is_run_start,
                "edge_content": content.take(
                    pa.array(np.arange(len(batch)), mask=~at_boundary)
                ),
            }
        )
