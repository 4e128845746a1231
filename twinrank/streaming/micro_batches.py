"""Process micro-batches idempotently, so a restart neither loses nor duplicates output."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from twinrank.runtime import get_shared_folder

_STREAM_ID = "sql.streaming.queryId"


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger settings for a streaming query.

    Without an ``interval`` (e.g. ``"1 minute"``), the query processes all available data and stops.
    Tables that the query reads back are compacted every ``compact_every`` batches.
    """

    progress_path: str
    interval: str | None = None
    compact_every: int = 200

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, str], object],
        compact: Callable[[], object] | None = None,
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch(batch_df, batch_name)`` for each micro-batch.

        Spark replays the last batch after a restart. The replay has the same batch name, and
        ``BatchTable`` skips batch names it has already committed.
        """
        get_shared_folder(stream_df.sparkSession)

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(_STREAM_ID)
            process_batch(batch_df, f"{stream_id}.{batch_id}")
            if compact and (batch_id + 1) % self.compact_every == 0:
                compact()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.option("checkpointLocation", self.progress_path)
        return writer.trigger(**trigger).foreachBatch(run_batch).start()
