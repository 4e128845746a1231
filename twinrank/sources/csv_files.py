"""Read CSV records in parallel, even when quoted fields contain line breaks.

Spark's ``multiLine`` mode reads each file in one task. This module reads files as splittable text.
A task cannot know whether its split starts inside a quoted field, or whether a quote left open at
the end is ever closed. A first pass therefore counts each split's records for every possible case,
the driver resolves the actual case from those summaries, and a second pass joins lines into
records. Only fragments of records that cross a split boundary are shuffled.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from twinrank.functions.csv_cells import ends_inside_quotes, is_well_formed
from twinrank.operators.numbering import RUN_COLUMN
from twinrank.runtime import materialize

MAX_RECORD_BYTES = 1 << 29
# A line's effect on an already open quoted field: stays open, closes, or becomes malformed.
_CONTINUES, _CLOSES, _BREAKS = range(3)
_QUOTE_STATE_CASES = list(itertools.product((False, True), repeat=2))
_SPLIT_SUMMARY_SCHEMA = (
    "file_id string, start bigint, split bigint, bytes bigint, first_effect int, "
    "n_ends array<bigint>, ends_open array<boolean>"
)
_RECORD_PARTS_SCHEMA = (
    f"file_id string, line_no bigint, raw_line string, {RUN_COLUMN} int, part bigint"
)


class _SplitContext(NamedTuple):
    """A split's record offset, boundary quote states and ``number`` across all files."""

    number: int
    records_before: int
    begins_inside: bool
    closed_later: bool


def read_records(
    spark: SparkSession, path: str | list[str], max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read UTF-8 CSV files into one materialized row per record: ``file_id, line_no, raw_line``.

    ``file_id`` is the file path and ``line_no`` is the record index, with the header at 0.
    ``RUN_COLUMN`` allows numbering the records without a sort. Lines end in LF or CRLF and are
    joined only if they form a well-formed record, so a stray or unclosed quote corrupts only its
    own line. Raises if the splits that a record fully spans total more than ``max_record_bytes``.
    """
    lines_df = _classify_lines(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    )
    # Collects one small row per split, comparable to the metadata Spark keeps to schedule the scan.
    summaries = (
        lines_df.drop("value")
        .mapInArrow(_summarize_splits, _SPLIT_SUMMARY_SCHEMA)
        .collect()
    )
    split_contexts = dict(_resolve_split_contexts(summaries, max_record_bytes))

    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split_id, tables in _group_by_split(batches):
            if split_id not in split_contexts:
                raise RuntimeError(
                    "The files, or how they are split, changed between two passes."
                )
            yield from _records(tables, split_contexts[split_id])

    parts_df = materialize(
        lines_df.drop("start", "bytes").mapInArrow(join_lines, _RECORD_PARTS_SCHEMA)
    )
    records_df = parts_df.filter(F.col("part").isNull()).drop("part")
    if any(context.begins_inside for context in split_contexts.values()):
        sorted_parts = F.sort_array(
            F.collect_list(F.struct(RUN_COLUMN, "part", "raw_line"))
        )["raw_line"]
        reassembled_df = (
            parts_df.filter(F.col("part").isNotNull())
            .groupBy("file_id", "line_no")
            .agg(
                F.array_join(sorted_parts, "\n").alias("raw_line"),
                (F.min(RUN_COLUMN) + 1).alias(RUN_COLUMN),
            )
        )
        records_df = records_df.unionByName(materialize(reassembled_df))
    return records_df


def _classify_lines(text_df: DataFrame) -> DataFrame:
    """Tag each line with its split, whether it ``opens`` a quote and its open-quote ``effect``."""
    line = F.col("value")
    metadata = F.col("_metadata")
    has_quote = line.contains('"')
    quote_prefixed_line = F.concat(F.lit('"'), line)
    effect = (
        F.when(~has_quote | ends_inside_quotes(quote_prefixed_line), _CONTINUES)
        .when(
            is_well_formed(F.regexp_replace(quote_prefixed_line, r"\r\z", "")), _CLOSES
        )
        .otherwise(_BREAKS)
    )
    return text_df.select(
        metadata["file_path"].alias("file_id"),
        metadata["file_block_start"].alias("start"),
        metadata["file_block_length"].alias("bytes"),
        "value",
        (has_quote & ends_inside_quotes(line)).alias("opens"),
        effect.alias("effect"),
    ).withColumn("split", F.xxhash64("file_id", "start", "bytes"))


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.Table]]]:
    def slice_by_split(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        boundaries = np.flatnonzero(np.diff(batch["split"].to_numpy())) + 1
        for start, end in itertools.pairwise([0, *boundaries, len(batch)]):
            yield pa.table(batch[start:end])

    tables = itertools.chain.from_iterable(map(slice_by_split, batches))
    return itertools.groupby(tables, lambda table: table["split"][0].as_py())


def _compute_quote_states(
    lines: pa.Table, begins_inside: bool, closed_later: bool
) -> np.ndarray:
    """Return whether a quoted field is open before each line and after the last line."""
    effects = np.append(lines["effect"], _CLOSES if closed_later else _BREAKS)
    terminator_indices = np.flatnonzero(effects != _CONTINUES)
    next_effects = effects[
        terminator_indices[
            np.searchsorted(terminator_indices, np.arange(len(lines)), "right")
        ]
    ]
    opens_quote = lines["opens"].to_numpy() & (next_effects == _CLOSES)
    transitions = zip(opens_quote.tolist(), (effects == _CONTINUES).tolist())
    states = itertools.accumulate(
        transitions,
        lambda is_open, transition: transition[is_open],
        initial=begins_inside,
    )
    return np.fromiter(states, bool)


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's record-end count and final quote state for all ``_QUOTE_STATE_CASES``."""
    for _, tables in _group_by_split(batches):
        first_table = next(tables)
        all_tables = itertools.chain([first_table], tables)
        lines = pa.concat_tables(
            _copy_columns(table, "opens", "effect") for table in all_tables
        )
        states = [
            _compute_quote_states(lines, *case)[1:] for case in _QUOTE_STATE_CASES
        ]
        effects = lines["effect"].to_numpy()
        summary = first_table.select(["file_id", "start", "split", "bytes"])[
            :1
        ].to_pydict()
        summary["first_effect"] = effects[[np.argmax(effects != _CONTINUES)]]
        summary["n_ends"] = [[int(np.sum(~is_open)) for is_open in states]]
        summary["ends_open"] = [[bool(is_open[-1]) for is_open in states]]
        yield pa.record_batch(summary)


def _copy_columns(table: pa.Table, *names: str) -> pa.Table:
    """Copy the given columns so that the source table's memory can be released."""
    return pa.table({name: table[name].to_numpy().copy() for name in names})


def _resolve_split_contexts(
    summaries: list[Row], max_record_bytes: int
) -> Iterator[tuple[int, _SplitContext]]:
    split_counter = itertools.count()
    for file_id, file_splits in itertools.groupby(
        sorted(summaries), lambda split: split.file_id
    ):
        splits = list(file_splits)
        next_effects = [_BREAKS]
        for split in reversed(splits[1:]):
            continues_quote = split.first_effect == _CONTINUES
            next_effects.append(
                next_effects[-1] if continues_quote else split.first_effect
            )
        n_records = 0
        is_open = False
        open_record_bytes = 0
        for split, next_effect in zip(splits, reversed(next_effects)):
            context = _SplitContext(
                next(split_counter), n_records, is_open, next_effect == _CLOSES
            )
            yield split.split, context
            case_index = _QUOTE_STATE_CASES.index(
                (context.begins_inside, context.closed_later)
            )
            n_records = n_records + split.n_ends[case_index]
            is_open = split.ends_open[case_index]
            open_record_bytes = (
                0 if split.n_ends[case_index] else open_record_bytes + split.bytes
            )
            if open_record_bytes > max_record_bytes:
                raise ValueError(
                    f"Record {n_records} of {file_id} is too long to hold."
                )


def _records(
    tables: Iterator[pa.Table], context: _SplitContext
) -> Iterator[pa.RecordBatch]:
    """Yield a split's records, emitting those that cross a split boundary as numbered parts.

    Complete records go in run ``2 * number``, reserving the next run for a cross-split record.
    """
    n_records = context.records_before
    for part, (lines, states) in enumerate(_resolve_quote_states(tables, context)):
        record_starts = np.flatnonzero(np.append(True, ~states[1:-1]))
        offsets = np.append(record_starts, len(lines))
        lines_by_record = pa.ListArray.from_arrays(
            offsets, lines["value"].combine_chunks()
        )
        texts = pc.binary_join(lines_by_record, "\n")
        ends_open = states[offsets[1:]]
        has_trailing_cr = pc.and_(pc.ends_with(texts, "\r"), ~ends_open)
        yield pa.record_batch(
            {
                "file_id": pa.repeat(lines["file_id"][0], len(record_starts)),
                "line_no": n_records + np.arange(len(record_starts)),
                "raw_line": pc.if_else(
                    has_trailing_cr, pc.utf8_slice_codeunits(texts, 0, -1), texts
                ),
                RUN_COLUMN: np.full(len(record_starts), 2 * context.number, np.int32),
                "part": pa.array(
                    np.full(len(record_starts), part),
                    mask=~(states[record_starts] | ends_open),
                ),
            }
        )
        n_records += np.sum(~ends_open)


def _resolve_quote_states(
    tables: Iterator[pa.Table], context: _SplitContext
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield lines with their quote states, buffering from an opening quote until it is resolved."""
    pending_tables = []
    is_open = context.begins_inside
    for table in tables:
        lines = pa.concat_tables([*pending_tables, table])
        states = _compute_quote_states(lines, is_open, closed_later=True)
        n_resolved = len(lines) if states.all() else np.flatnonzero(~states)[-1]
        if n_resolved:
            yield lines[:n_resolved], states[: n_resolved + 1]
        pending_tables = [lines[n_resolved:]]
        is_open = bool(states[n_resolved])
    for lines in filter(len, pending_tables):
        yield lines, _compute_quote_states(lines, is_open, context.closed_later)
