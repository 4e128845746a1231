"""Tests for batch tables, merged tables and the shared checkpoint directory."""

from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import make_df, rows
from twinrank.operators.keys import KeyViolationError
from twinrank.plans.indexes import CorpusTable
from twinrank.runtime import CHECKPOINT_DIR, get_shared_folder
from twinrank.sources.batch_table import BatchTable

CHANGE_SCHEMA = (
    "id bigint, make string, changed_at timestamp, change_id bigint, deleted boolean"
)


def changes(spark, *records):
    """Build change rows from ``(id, make, day, change_id)``; a ``None`` make marks a delete."""
    change_rows = [
        (row_id, make, datetime(2025, 3, day, tzinfo=UTC), change_id, make is None)
        for row_id, make, day, change_id in records
    ]
    return make_df(spark, CHANGE_SCHEMA, change_rows)


@pytest.fixture
def store(spark, tmp_path):
    return BatchTable(spark, str(tmp_path / "a [table]"))


def test_named_batch_append_is_idempotent(spark, store):
    store.append(spark.range(2), "first").append(spark.range(2), "first").append(
        spark.range(1)
    )
    assert rows(BatchTable(spark, store.path).read()) == [(0,), (0,), (1,)]
    assert rows(store.unseen(spark.range(4), "id")) == [(2,), (3,)]


def test_uncommitted_batch_is_not_visible(spark, store):
    failing_df = spark.range(0, 9, numPartitions=3).filter(
        F.assert_true(F.col("id") < 8).isNull()
    )
    with pytest.raises(SparkRuntimeException):
        store.append(failing_df, "first")
    with pytest.raises(FileNotFoundError):
        store.read()
    assert rows(store.append(spark.range(1), "first").read()) == [(0,)]


def test_snapshot_supersedes_earlier_batches_without_affecting_readers(spark, store):
    previous_df = store.append(spark.range(2)).read()
    store.replace(previous_df.select((F.col("id") + 10).alias("id"))).append(
        spark.range(1)
    )
    assert rows(store.read()) == [(0,), (10,), (11,)]
    assert rows(previous_df) == [(0,), (1,)]
    assert store.superseded_folders() == [store.batches()[0].folder]


def test_replayed_batch_is_skipped_after_compaction_and_directory_rollover(
    spark, store, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(BatchTable, "next_number", lambda table: 9998)
        store.append(spark.range(2), "last")
    store.compact().compact().append(spark.range(2), "last")
    assert rows(store.read()) == [(0,), (1,)]
    assert [batch.number for batch in store.live_batches()] == [10_000]


def test_late_duplicates_do_not_trigger_full_scan_or_shuffle(spark, store, capsys):
    for start in range(0, 60_000, 10_000):
        batch = spark.range(start, start + 10_000).union(spark.range(3)).distinct()
        store.append(store.unseen(batch, "id")).compact()
    assert store.read().count() == 60_000 and len(store.live_batches()) == 1

    unseen_df = store.unseen(
        make_df(spark, "id bigint", [(2,), (59_999,), (60_000,)]), "id"
    )
    unseen_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin LeftSemi" in plan and "LessThanOrEqual(id,2)" in plan
    assert rows(unseen_df) == [(60_000,)]


def test_append_rejects_path_traversal_in_batch_name(spark, store):
    with pytest.raises(ValueError, match="batch name"):
        store.append(spark.range(1), "../elsewhere")


@pytest.mark.parametrize("compact_between", [False, True])
def test_stale_changes_do_not_override_newer_updates_or_deletes(
    spark, tmp_path, either_plan, compact_between
):
    initial_df = make_df(
        spark,
        "id bigint, make string",
        [(1, "old"), (2, "old"), (3, "old"), (4, "old")],
    )
    corpus = CorpusTable(spark, str(tmp_path)).build(initial_df)
    first_batch = changes(
        spark, (1, "new", 5, 1), (2, None, 5, 2), (3, "tie", 5, 3), (9, None, 5, 4)
    )
    corpus.refresh(first_batch)
    if compact_between:
        corpus.table.compact()
    late_rows = [
        (1, "late", 4, 5),
        (2, "late", 4, 6),
        (3, "higher", 5, 7),
        (9, "late", 4, 8),
    ]
    corpus.refresh(
        changes(spark, *late_rows, (None, "lost", 9, 9), (5, "added", 1, 10))
    ).refresh(first_batch)
    assert rows(corpus.table.read("change_id")) == [
        (1, "new", 1),
        (3, "higher", 7),
        (4, "old", None),
        (5, "added", 10),
    ]


def test_corpus_build_rejects_duplicate_keys(spark, tmp_path):
    with pytest.raises(KeyViolationError):
        CorpusTable(spark, str(tmp_path)).build(
            make_df(spark, "id bigint", [(1,), (1,)])
        )


def test_corpus_build_rejects_reserved_column_names(spark, tmp_path):
    corpus = make_df(spark, "id bigint, deleted string", [(1, "no")])
    with pytest.raises(ValueError, match="deleted"):
        CorpusTable(spark, str(tmp_path)).build(corpus)


def make_fake_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_shared_folder_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_fake_session(
        "yarn", {CHECKPOINT_DIR: "hdfs:///shared"}
    )
    assert [get_shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_folder(make_fake_session("yarn", {})[0])
