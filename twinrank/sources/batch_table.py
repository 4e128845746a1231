"""A Parquet table with atomic batch commits, for jobs that must be restartable.

Each batch is a regular Spark write to its own directory and is committed once Spark writes the
``_SUCCESS`` marker. Partially written batches are therefore invisible, and writes of named
batches are idempotent. Nothing is overwritten or deleted. Only one job may write to a table at a
time. Batch directories are nested in groups of 100 and listed newest first, so the cost of a read
or write does not grow with the number of batches that a snapshot has superseded.
"""

import functools
import operator
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from twinrank.operators.joins import broadcast_if_small
from twinrank.runtime import list_folder, literal_path, path_exists, make_temp_path

_BATCH_NAME = r"[\w.-]+"
_BATCH_FOLDER_PATTERN = re.compile(
    rf"(\d+)-(append|snapshot)-({_BATCH_NAME})-[0-9a-f]{{12}}"
)
_DEFAULT_BATCH_NAME = "_"
_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class Batch(NamedTuple):
    """A committed write. A snapshot supersedes all earlier batches."""

    number: int
    is_snapshot: bool
    name: str
    folder: str


@dataclass
class BatchTable:
    """A table stored at ``path``. If omitted, ``schema`` is inferred from a write or the files.

    Snapshots are partitioned by ``partition_by``, which requires an explicit ``schema``.
    ``compression`` overrides the session's Parquet compression codec.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    partition_by: str | None = None
    compression: str | None = None

    @classmethod
    def scratch(
        cls, spark: SparkSession, prefix: str, compression: str | None = None
    ) -> Self:
        """Create an empty temporary table in the shared directory."""
        return cls(spark, make_temp_path(spark, prefix), compression=compression)

    def append(self, df: DataFrame, batch_name: str | None = None) -> "BatchTable":
        """Append ``df``, unless a live batch or the last named batch before them has this name."""
        return self._write(df, "append", batch_name)

    def replace(self, df: DataFrame, batch_name: str | None = None) -> "BatchTable":
        """Replace the table's contents with ``df``, which may itself read from this table."""
        return self._write(df, "snapshot", batch_name)

    def compact(self) -> "BatchTable":
        """Compact the live batches into a single snapshot."""
        return self.replace(self.read())

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self.last_batch() is not None

    def has_written(self, batch_name: str) -> bool:
        """Return whether a batch with this name would be skipped as a duplicate."""
        return any(batch.name == batch_name for batch in self._remembered())

    def read(self) -> DataFrame:
        """Read the current rows. Later writes do not affect the returned DataFrame."""
        snapshot_df, appended_df = self.read_parts()
        if snapshot_df is None or appended_df is None:
            return appended_df if snapshot_df is None else snapshot_df
        return snapshot_df.unionByName(appended_df)

    def read_parts(self) -> tuple[DataFrame | None, DataFrame | None]:
        """Return the latest snapshot and the rows appended since, each ``None`` if absent."""
        live_batches = self.live_batches()
        if not live_batches:
            raise FileNotFoundError(f"No batch has been written to {self.path}.")
        snapshot_paths = [batch.folder for batch in live_batches if batch.is_snapshot]
        append_paths = [batch.folder for batch in live_batches if not batch.is_snapshot]
        return self._scan(snapshot_paths), self._scan(append_paths)

    def read_batch(self, batch: Batch) -> DataFrame:
        """Read the rows of a single batch."""
        return self._scan([batch.folder])

    def unseen(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return the rows of ``df`` whose key is not yet in the table.

        Only files overlapping the incoming key ranges are read, and only the stored keys that
        match an incoming key are shuffled.
        """
        if not self.exists():
            return df
        incoming_keys = df.select(key_col)
        stored_keys = (
            self.read()
            .select(key_col)
            .filter(_build_key_range_filter(incoming_keys, key_col))
        )
        duplicate_keys = stored_keys.join(
            broadcast_if_small(incoming_keys), key_col, "left_semi"
        )
        return df.join(duplicate_keys, key_col, "left_anti")

    def superseded_folders(self) -> list[str]:
        """List the directories superseded by a snapshot, which a retention policy may expire."""
        retained_batches = {*self.live_batches(), *self._remembered()}
        return [
            batch.folder for batch in self.batches() if batch not in retained_batches
        ]

    def batches(self) -> list[Batch]:
        """Return all committed batches, oldest first."""
        return sorted(self._newest_first())

    def live_batches(self) -> list[Batch]:
        """Return the latest snapshot and all later batches, oldest first."""
        batches = []
        for batch in self._newest_first():
            batches.append(batch)
            if batch.is_snapshot:
                break
        return batches[::-1]

    def last_batch(self) -> Batch | None:
        """Return the latest committed batch, or ``None`` if there is none."""
        return next(self._newest_first(), None)

    def next_number(self) -> int:
        """Return the sequence number of the next batch."""
        last_batch = self.last_batch()
        return last_batch.number + 1 if last_batch else 0

    def _newest_first(self, subdir: str = "") -> Iterator[Batch]:
        for name in sorted(list_folder(self.spark, self.path + subdir), reverse=True):
            folder = f"{self.path}{subdir}/{name}"
            match = _BATCH_FOLDER_PATTERN.fullmatch(name)
            if name.isdigit():
                yield from self._newest_first(f"{subdir}/{name}")
            elif match and path_exists(self.spark, f"{folder}/_SUCCESS"):
                yield Batch(int(match[1]), match[2] == "snapshot", match[3], folder)

    def _remembered(self) -> Iterator[Batch]:
        """Yield the named batches that could be replayed after a restart."""
        reached_snapshot = False
        for batch in self._newest_first():
            reached_snapshot |= batch.is_snapshot
            if batch.name != _DEFAULT_BATCH_NAME:
                yield batch
                if reached_snapshot:
                    return

    def _scan(self, paths: list[str]) -> DataFrame | None:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*map(literal_path, paths)) if paths else None

    def _write(
        self, df: DataFrame, batch_type: str, batch_name: str | None
    ) -> "BatchTable":
        if batch_name is not None and not re.fullmatch(_BATCH_NAME, batch_name):
            raise ValueError(
                f"A batch name holds only letters, digits, '.', '_' and '-': {batch_name!r}"
            )
        if batch_name is None or not self.has_written(batch_name):
            writer = df.write.option(_MARK_SUCCESS, True)
            if self.compression:
                writer = writer.option("compression", self.compression)
            if self.partition_by and batch_type == "snapshot":
                writer = writer.partitionBy(self.partition_by)
            batch_number = f"{self.next_number():08d}"
            folder = f"{batch_number}-{batch_type}-{batch_name or _DEFAULT_BATCH_NAME}-{uuid.uuid4().hex[:12]}"
            writer.parquet(
                f"{self.path}/{batch_number[:4]}/{batch_number[4:6]}/{folder}"
            )
            if not self.partition_by:
                self.schema = df.schema
        return self


def _build_key_range_filter(keys_df: DataFrame, key_col: str) -> Column:
    """Build a predicate of a few ranges that together cover all keys in ``keys_df``.

    Integer keys are bucketed by log2 of their distance from the maximum, with one range per
    bucket, so that a late duplicate does not widen a single range to cover every later key.
    """
    min_max_exprs = F.min(key_col), F.max(key_col)
    bounds = keys_df.agg(*min_max_exprs).collect()
    if isinstance(keys_df.schema[key_col].dataType, IntegralType):
        distance = F.lit(bounds[0][1]).cast("double") - F.col(key_col)
        bounds = (
            keys_df.groupBy(F.floor(F.log2(distance + 1))).agg(*min_max_exprs).collect()
        )
    predicates = (F.col(key_col).between(low, high) for *_, low, high in bounds)
    return functools.reduce(operator.or_, predicates, F.lit(False))
