"""Change data capture (CDC) feeds: timestamped full-row upserts and deletes, keyed by ``id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinrank.functions.columns import named
from twinrank.operators.joins import broadcast_if_small
from twinrank.operators.ranking import top_k

CDC_COLUMN_TYPES = {
    "changed_at": "timestamp",
    "change_id": "bigint",
    "deleted": "boolean",
}
CDC_COLUMNS = tuple(CDC_COLUMN_TYPES)


def newest_first() -> list[Column]:
    """Return the sort order that ranks a row's latest change first."""
    return [F.desc("changed_at"), F.desc("change_id")]


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each id, ignoring null ids."""
    return top_k(changes.filter(F.col("id").isNotNull()), ["id"], newest_first(), 1)


def get_upserts(changes: DataFrame) -> DataFrame:
    """Return the changes that insert or update a row."""
    return changes.filter(~F.col("deleted") & F.col("id").isNotNull())


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``snapshot`` with a feed of newer changes applied."""
    changed_ids = broadcast_if_small(changes.select("id").distinct())
    upserts = get_upserts(get_latest_changes(changes)).select(
        *map(named, snapshot.columns)
    )
    return snapshot.join(changed_ids, "id", "left_anti").unionByName(upserts)


def compute_batch_name(changes: DataFrame) -> str:
    """Derive a batch name from a feed's change ids, independent of row order and duplicates."""
    change_ids = changes.select("change_id").distinct()
    [(digest,)] = change_ids.agg(F.bit_xor(F.xxhash64("change_id"))).collect()
    return f"feed.{digest or 0}"


def build_versioned_rows(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one record per row version that exists before or after a feed of newer changes.

    ``first_version`` and ``last_version`` give its validity range: 0 is before and 1 is after.
    """
    changed_ids = changes.select("id", F.lit(0).alias("last_version")).distinct()
    existing_rows = snapshot.join(broadcast_if_small(changed_ids), "id", "left").fillna(
        {"last_version": 1}
    )
    upserts = get_upserts(get_latest_changes(changes)).select(
        *map(named, snapshot.columns)
    )
    return existing_rows.withColumn("first_version", F.lit(0)).unionByName(
        upserts.withColumns({"first_version": F.lit(1), "last_version": F.lit(1)})
    )
