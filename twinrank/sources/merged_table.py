"""A merge-on-read table keyed by ``id`` that handles late, duplicate and out-of-order changes.

A merge appends only the changed rows with their CDC metadata, and reads select the latest version
of each id. Deletes are kept as tombstones, so a late-arriving older change cannot restore a
deleted row. ``compact`` applies the merged changes to the base snapshot.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinrank.operators.changes import CDC_COLUMNS, CDC_COLUMN_TYPES, newest_first
from twinrank.operators.joins import broadcast_if_small
from twinrank.sources.batch_table import BatchTable

MERGE_METADATA_SCHEMA = (
    "changed_at timestamp, change_id bigint, deleted boolean, merge_no int"
)


class MergedTable:
    """A table backed by ``store``. An id may have multiple rows, which are versioned together.

    ``layout_fn`` sets the data layout before each write, for example by sorting the rows.
    """

    def __init__(
        self,
        store: BatchTable,
        layout_fn: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.store = store
        self._arrange = layout_fn or (lambda df: df)

    def create(self, df: DataFrame) -> "MergedTable":
        """Initialize or reset the table from ``df``, treating its rows as older than any change."""
        if conflicting_cols := {*CDC_COLUMNS, "merge_no"}.intersection(df.columns):
            raise ValueError(
                f"The table keeps these column names for itself: {sorted(conflicting_cols)}"
            )
        null_cdc_cols = {
            name: F.lit(None).cast(data_type)
            for name, data_type in CDC_COLUMN_TYPES.items()
        }
        df = df.withColumns(
            {**null_cdc_cols, "deleted": F.lit(False), "merge_no": F.lit(0)}
        )
        self.store.replace(self._arrange(df))
        return self

    def merge(
        self, changes_df: DataFrame, batch_name: str | None = None
    ) -> "MergedTable":
        """Merge CDC rows with ``changed_at, change_id, deleted``. Expects one change per id."""
        delta_df = changes_df.withColumn("merge_no", F.lit(self.store.next_number()))
        self.store.append(self._arrange(delta_df), batch_name)
        return self

    def read(self, *metadata_cols: str) -> DataFrame:
        """Read the current rows, including ``changed_at`` or ``change_id`` if requested."""
        return _get_active_records(self._newest(), metadata_cols)

    def read_merged(self) -> DataFrame:
        """Read the current rows for only the ids merged since the last compaction."""
        return _get_active_records(self._untouched_and_merged()[1], ())

    def compact(self) -> "MergedTable":
        """Rewrite the table with its merges applied, which makes later reads a plain scan."""
        self.store.replace(self._arrange(self._newest()))
        return self

    def _newest(self) -> DataFrame:
        unchanged_df, merged_df = self._untouched_and_merged()
        return unchanged_df.unionByName(merged_df)

    def _untouched_and_merged(self) -> tuple[DataFrame, DataFrame]:
        base_df, delta_df = self.store.read_parts()
        if delta_df is None:
            return base_df, base_df.filter(F.lit(False))
        if base_df is None:
            return delta_df.filter(F.lit(False)), _get_latest_versions(delta_df)
        changed_ids = broadcast_if_small(delta_df.select("id").distinct())
        # Any change supersedes a row with a null change_id, so only compare rows that have one.
        candidates_df = base_df.filter(F.col("change_id").isNotNull()).join(
            changed_ids, "id", "left_semi"
        )
        return base_df.join(changed_ids, "id", "left_anti"), _get_latest_versions(
            candidates_df.unionByName(delta_df)
        )


def _get_active_records(df: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    cols_to_drop = [
        name for name in (*CDC_COLUMNS, "merge_no") if name not in metadata_cols
    ]
    return df.filter(~F.col("deleted")).drop(*cols_to_drop)


def _get_latest_versions(df: DataFrame) -> DataFrame:
    """Keep the rows from each id's latest change, using the earliest merge if it was replayed."""
    version_rank = F.rank().over(
        Window.partitionBy("id").orderBy(*newest_first(), "merge_no")
    )
    return df.withColumn("_age", version_rank).filter(F.col("_age") == 1).drop("_age")
