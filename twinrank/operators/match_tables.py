"""Render each question's any-word matches in a CSV export as a markdown table.

One common word can match the whole export, so matches are found, counted and numbered as
bitmasks. The masks are co-partitioned with the record blocks they select from, which avoids
shuffling a record once per question. Text is only aggregated into strings of bounded size: pages,
or whole prompts already known to fit a model's limit.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twinrank.functions.batches import by_value
from twinrank.functions.columns import integer_divide
from twinrank.functions.text import coalesce_to_empty
from twinrank.operators.any_word import CHUNK, get_chunk_id, build_match_bitmasks
from twinrank.operators.joins import fits_broadcast, broadcast_or_salted_join
from twinrank.operators.numbering import RUN_COLUMN, with_running_total
from twinrank.operators.records import (
    get_first_header,
    split_into_runs,
    get_valid_records,
)
from twinrank.runtime import get_block_rows, materialize, parallelism, run_concurrently

TABLE_INSTRUCTIONS = (
    "Answer the question using only the data supplied in the table after it. "
    "Add nothing that the table does not say."
)
# Table formatting, the separator between a question and its table, and the cell indices to search.
CELL_SEPARATOR = " | "
RULE_CELL = " --- "
SOURCES_LABEL = "\nSources: "
SEARCHED_CELLS = (0, 3)

PAGE_ROWS = 100
_HEADER_LINES = 2
_SERIAL_BITS = 33
# Records can be long, so a task holds only a fraction of the usual block size.
_BLOCK_FRACTION = 4
# Even smaller blocks keep copies of a record close enough to compress well in the output file.
_SEGMENT_BLOCK_FRACTION = 16

# Maps the offset of a block's first match and its matching lines to columns of equal length.
Renderer = Callable[[int, pa.Array], list]


class MatchTables:
    """Builds a markdown table of matching CSV ``records`` for each question in ``questions``."""

    def __init__(
        self,
        records: DataFrame,
        questions: DataFrame,
        searched_cells: Sequence[int] = SEARCHED_CELLS,
        instructions: str = TABLE_INSTRUCTIONS,
    ):
        header, self._records = run_concurrently(
            records.sparkSession,
            lambda: get_first_header(records).cells,
            lambda: _render_records(records, searched_cells),
        )
        delimiter_row = [RULE_CELL] * len(header)
        self._head_lines = [
            CELL_SEPARATOR.join(header),
            CELL_SEPARATOR.join(delimiter_row),
        ]
        self._head = "".join(line + "\n" for line in self._head_lines)
        self._instructions = instructions
        self._questions = questions.select("query_id", "question")
        self._masks = materialize(
            build_match_bitmasks(self._records, self._questions, ["searched"])
        )
        self._few = fits_broadcast(self._masks)

    def segments(self) -> DataFrame:
        """Return ``query_id, line_index, text`` rows that concatenate to each question's table.

        Each segment is one line. The header and delimiter rows end with a newline, and every
        match after the first starts with one. Each question's lines are emitted in order.
        Questions are interleaved by record block, which avoids sorting the matches.
        """

        def number_lines(match_offset: int, lines: pa.Array) -> list:
            return [match_offset + _HEADER_LINES + np.arange(len(lines)), lines]

        blocks = self._blocks(_SEGMENT_BLOCK_FRACTION)
        matches = self._by_block(blocks, number_lines, "line_index bigint, line string")
        header_lines = self._questions.select(
            "query_id", F.posexplode(F.lit(self._head_lines))
        )
        index, line = F.col("line_index"), F.col("line")
        text = (
            F.when(index < _HEADER_LINES, F.concat(line, F.lit("\n")))
            .when(index == _HEADER_LINES, line)
            .otherwise(F.concat(F.lit("\n"), line))
        )
        lines = header_lines.toDF(*matches.columns).union(matches)
        return lines.select("query_id", "line_index", text.alias("text"))

    def prompt_segments(self, page_rows: int = PAGE_ROWS) -> DataFrame:
        """Return each full prompt, regardless of length, as ``query_id, segment_no, role, text``.

        Segment 0 is the system message. The remaining segments hold up to ``page_rows`` matches
        each and concatenate, in order, to the user message.
        """
        continuation_text = F.concat(F.lit("\n"), F.array_join("lines", "\n"))
        user_segments = self._pages(page_rows).select(
            "query_id",
            F.col("page_no").alias("segment_no"),
            F.lit("user").alias("role"),
            F.when(F.col("page_no") == 1, self._message())
            .otherwise(continuation_text)
            .alias("text"),
        )
        system_cols = map(F.lit, (0, "system", self._instructions))
        return user_segments.union(self._questions.select("query_id", *system_cols))

    def paged_prompts(self, page_rows: int = PAGE_ROWS) -> DataFrame:
        """Build a complete prompt per ``page_rows`` matches, with ``query_id, page_no, n_rows``."""
        return self._pages(page_rows).select(
            "query_id",
            "page_no",
            F.size("lines").alias("n_rows"),
            *self._prompt(self._message()),
        )

    def fitting_prompts(self, max_chars: int) -> DataFrame:
        """Build one size-limited prompt per question, with ``query_id, n_matches, prompt_chars``.

        Lengths are computed first. A message over ``max_chars`` code points is neither built
        nor truncated: its ``user_message`` is null, and none of its text is shuffled.
        """
        totals = (
            self._matches(self._masks, F.length("line_text").alias("chars"))
            .groupBy("query_id")
            .agg(F.count("*").alias("n_matches"), F.sum("chars").alias("chars"))
        )
        line_breaks = F.greatest(F.col("n_matches") - 1, F.lit(0))
        prefix_chars = F.length(coalesce_to_empty("question")) + len(
            SOURCES_LABEL + self._head
        )
        prompt_sizes = materialize(
            self._questions.join(totals, "query_id", "left")
            .fillna({"n_matches": 0, "chars": 0})
            .withColumn("prompt_chars", prefix_chars + F.col("chars") + line_breaks)
        )
        within_limit = F.col("prompt_chars") <= max_chars
        masks = broadcast_or_salted_join(
            self._masks,
            prompt_sizes.filter(within_limit).select("query_id"),
            "query_id",
            "chunk",
        )
        bodies = (
            self._matches(masks, F.col("line_text"))
            .groupBy("query_id")
            .agg(_collect_sorted_lines())
        )
        return prompt_sizes.join(bodies, "query_id", "left").select(
            "query_id",
            "n_matches",
            "prompt_chars",
            *self._prompt(F.when(within_limit, self._message())),
        )

    def _pages(self, page_rows: int) -> DataFrame:
        """Return ``query_id, question, page_no, lines``; unmatched questions get one empty page."""

        def build_pages(complete: bool) -> DataFrame:
            def paginate(match_offset: int, lines: pa.Array) -> list:
                starts = np.arange(
                    -(match_offset % page_rows), len(lines), page_rows
                ).clip(0)
                offsets = np.append(starts, len(lines)).astype(np.int32)
                page_indices = np.flatnonzero(
                    (np.diff(offsets) == page_rows) == complete
                )
                pages = pa.ListArray.from_arrays(offsets, lines)
                return [match_offset + starts[page_indices], pages.take(page_indices)]

            pages = self._by_block(
                blocks, paginate, "match_no bigint, lines array<string>"
            )
            return pages.withColumn(
                "page_no", integer_divide(F.col("match_no"), page_rows) + 1
            )

        # Most pages fall within one block, so only partial pages are shuffled and merged.
        blocks = self._blocks()
        matched = self._masks.select("query_id").distinct()
        unmatched = self._questions.join(matched, "query_id", "left_anti")
        empty_pages = unmatched.select("query_id", F.lit(1).alias("page_no"))
        fragment = F.when(F.isnotnull("match_no"), F.struct("match_no", "lines"))
        pages = (
            build_pages(complete=False)
            .unionByName(empty_pages, allowMissingColumns=True)
            .groupBy("query_id", "page_no")
            .agg(
                F.flatten(F.sort_array(F.collect_list(fragment))["lines"]).alias(
                    "lines"
                )
            )
            .unionByName(build_pages(complete=True).drop("match_no"))
        )
        return broadcast_or_salted_join(pages, self._questions, "query_id", "page_no")

    def _blocks(self, size_divisor: int = _BLOCK_FRACTION) -> DataFrame:
        """Return each block's sorted records, followed by one row per question matching any of them.

        That row holds the question's ``masks`` for the block and, in ``before``, its match count
        in earlier blocks.
        """
        spark = self._records.sparkSession
        chunks_per_block = max(1, get_block_rows(spark) // (CHUNK * size_divisor))
        block_masks = self._masks.groupBy(
            "query_id", integer_divide(F.col("chunk"), chunks_per_block)
        ).agg(
            F.sort_array(F.collect_list(F.struct("chunk", "mask"))),
            F.sum(F.bit_count("mask")),
        )
        block_masks = block_masks.toDF("query_id", "block", "masks", "n_matches")
        masks_with_offsets = with_running_total(
            block_masks, "query_id", "block", F.col("n_matches"), "before"
        )
        return (
            self._records.select(
                "id",
                "line_text",
                integer_divide(get_chunk_id(), chunks_per_block).alias("block"),
            )
            .unionByName(masks_with_offsets.drop("n_matches"), allowMissingColumns=True)
            .repartitionByRange(parallelism(spark), "block")
            .sortWithinPartitions("block", F.asc_nulls_last("id"))
        )

    def _by_block(
        self, blocks: DataFrame, render: Renderer, columns_ddl: str
    ) -> DataFrame:
        """Apply ``render`` to each question's matches per block and prepend ``query_id``."""
        schema = StructType(
            [blocks.schema["query_id"], *StructType.fromDDL(columns_ddl)]
        )

        def render_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, block in by_value(batches, "block"):
                for query_id, match_offset, lines in _iter_matched_lines(block):
                    columns = render(match_offset, lines)
                    if n_rows := len(columns[0]):
                        yield pa.record_batch(
                            [pa.repeat(query_id, n_rows), *columns], schema.names
                        )

        return blocks.mapInArrow(render_blocks, schema)

    def _matches(self, masks: DataFrame, value: Column) -> DataFrame:
        """Join ``masks`` to the records they select, giving ``id`` and ``value`` for each match."""
        records = self._records.select("id", get_chunk_id().alias("chunk"), value)
        is_match = F.getbit("mask", (F.col("id") % CHUNK).cast("int")) == 1
        return records.join(F.broadcast(masks) if self._few else masks, "chunk").filter(
            is_match
        )

    def _message(self) -> Column:
        body = coalesce_to_empty(F.array_join("lines", "\n"))
        return F.concat(
            coalesce_to_empty("question"), F.lit(SOURCES_LABEL + self._head), body
        )

    def _prompt(self, user_message: Column) -> list[Column]:
        return [
            F.col("question"),
            F.get("lines", 0).alias("first_source"),
            F.lit(self._instructions).alias("system_message"),
            user_message.alias("user_message"),
        ]


def segments_to_lines(segments: DataFrame) -> DataFrame:
    """Strip the line separators from ``segments``, returning ``query_id, line_index, line_text``."""
    index, text = F.col("line_index"), F.col("text")
    line_text = (
        F.when(index < _HEADER_LINES, F.left(text, F.length(text) - 1))
        .when(index == _HEADER_LINES, text)
        .otherwise(F.substr(text, F.lit(2)))
    )
    return segments.select("query_id", "line_index", line_text.alias("line_text"))


def _render_records(records: DataFrame, searched_cells: Sequence[int]) -> DataFrame:
    """Materialize ``id, line_text, searched`` for each valid record."""
    search_text = F.concat_ws(" ", *(F.get("cells", index) for index in searched_cells))
    line_text = F.array_join("cells", CELL_SEPARATOR).alias("line_text")
    # Ids only need to increase in file order. The low bits are the row's index in its partition.
    row_index = F.monotonically_increasing_id() % (1 << _SERIAL_BITS)
    row_id = (
        F.shiftleft(F.col(RUN_COLUMN).cast("bigint"), _SERIAL_BITS) + row_index
    ).alias("id")
    valid_records = get_valid_records(split_into_runs(records))
    return materialize(
        valid_records.select(row_id, line_text, search_text.alias("searched"))
    )


def _iter_matched_lines(
    block: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, int, pa.Array]]:
    """Yield the query id, prior match count and matching lines for each question in a block."""
    record_batches, ids, lines = [], None, None
    for batch in block:
        n_records = len(batch) - batch["id"].null_count
        if ids is None:
            record_batches.append(batch[:n_records].select(["id", "line_text"]))
            if n_records < len(batch):
                records = pa.Table.from_batches(record_batches)
                ids = records["id"].to_numpy()
                lines = records["line_text"].combine_chunks()
        queries = batch[n_records:]
        for query_id, match_offset, masks in zip(
            queries["query_id"], queries["before"], queries["masks"]
        ):
            chunk_ids, bitmasks = (
                column.to_numpy() for column in masks.values.flatten()
            )
            chunk_indices, bit_positions = np.nonzero(
                (bitmasks[:, None] >> np.arange(CHUNK)) & 1
            )
            row_indices = np.searchsorted(
                ids, chunk_ids[chunk_indices] * CHUNK + bit_positions
            )
            yield query_id, match_offset.as_py(), lines.take(row_indices)


def _collect_sorted_lines() -> Column:
    line = F.when(F.col("id").isNotNull(), F.struct("id", "line_text"))
    return F.sort_array(F.collect_list(line))["line_text"].alias("lines")
