"""Log model call results while a task is running so that they survive an interruption.

Spark commits a task's output only when the task ends. On a mounted file system, each task attempt
can also append to its own log file, one line per batch of calls. A truncated last line is ignored.
"""

import base64
import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from twinrank.functions.batches import from_bytes, to_bytes
from twinrank.runtime import list_folder, literal_path

_RECORD_TERMINATOR = "."


class TaskLog:
    """The current task's append-only log under ``log_dir``."""

    def __init__(self, log_dir: str):
        self._file = Path(
            log_dir, str(TaskContext.get().partitionId()), uuid.uuid4().hex
        )

    def earlier(self) -> Iterator[pa.RecordBatch]:
        """Yield the results logged by previous attempts of this task."""
        for file in self._file.parent.glob("*"):
            with file.open(encoding="latin-1") as lines:
                yield from (
                    _decode_batch(line)
                    for line in map(str.strip, lines)
                    if line.endswith(_RECORD_TERMINATOR)
                )

    def append(self, results: pa.RecordBatch) -> None:
        """Log results. On a network file system, closing the file flushes them to the server."""
        self._file.parent.mkdir(parents=True, exist_ok=True)
        with self._file.open("ab") as file:
            file.write(
                base64.b64encode(to_bytes(results)) + f"{_RECORD_TERMINATOR}\n".encode()
            )


def read_log(spark: SparkSession, path: str) -> DataFrame | None:
    """Return the logged results deduplicated on the first column, or ``None`` if there are none."""
    if not list_folder(spark, path):
        return None
    lines_df = spark.read.text(literal_path(path), recursiveFileLookup=True)
    lines_df = lines_df.where(F.col("value").endswith(_RECORD_TERMINATOR))
    first_row = lines_df.first()
    if first_row is None:
        return None

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(_decode_batch, batch["value"].to_pylist())

    schema = from_arrow_schema(_decode_batch(first_row.value).schema)
    return lines_df.mapInArrow(decode, schema).dropDuplicates(schema.names[:1])


def _decode_batch(line: str) -> pa.RecordBatch:
    return from_bytes(base64.b64decode(line.removesuffix(_RECORD_TERMINATOR)))
