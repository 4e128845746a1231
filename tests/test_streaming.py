"""Streaming results match batch results regardless of batch boundaries, ordering and restarts."""

import itertools

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import assert_tables_equal, rows, run_sql, settings
from twinrank.models import hashing_embedder
from twinrank.plans.ingest import EmbeddingConfig
from twinrank.queries import changes_sql, streams_sql
from twinrank.queries.answers import CITING_MODEL
from twinrank.queries.changes import build_corpus_table
from twinrank.queries.dataset import (
    BODY,
    CAR_TYPES,
    SCHEMAS,
    Dataset,
    build_car_search_text,
)
from twinrank.queries.fulltext import build_text_index
from twinrank.queries.streams import stream_embed_changes
from twinrank.sources.batch_table import BatchTable
from twinrank.streaming.corpus import (
    alert_on_matches,
    embed_changes,
    keep_current,
    load_files,
    load_records,
    load_uploaded_files,
)
from twinrank.streaming.micro_batches import Schedule
from twinrank.streaming.questions import TermTrends, answer_questions, search_arrivals


@pytest.fixture
def data(spark, awkward):
    return Dataset(spark, awkward)


@pytest.fixture
def table(spark):
    return BatchTable.scratch(spark, "output")


def inject_write_failure(monkeypatch, after_write):
    original_write = BatchTable._write
    write_counter = itertools.count(1)

    def write_then_fail(*write_args):
        result = original_write(*write_args)
        if next(write_counter) == after_write:
            raise InterruptedError("stopped for the test")
        return result

    monkeypatch.setattr(BatchTable, "_write", write_then_fail)


@pytest.fixture
def run_with_a_stop(spark, awkward, tmp_path, monkeypatch):
    """Stream a shuffled table to a job in three micro-batches, fail after a write, then restart."""

    def run(table_name, job, *job_args, stop_after_write=2):
        source = pq.read_table(f"{awkward}/{table_name}.parquet")
        input_dir = tmp_path / "feed"
        input_dir.mkdir()
        shuffled_indices = np.random.default_rng(0).permutation(len(source))
        for i, batch_indices in enumerate(np.array_split(shuffled_indices, 3)):
            pq.write_table(source.take(batch_indices), input_dir / f"{i}.parquet")
        reader = spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxFilesPerTrigger", 1
        )
        stream_df = reader.parquet(str(input_dir)).withColumnsRenamed(
            {"car_id": "id", "ask_id": "query_id"}
        )
        schedule = Schedule(str(tmp_path / "progress"), compact_every=2)
        inject_write_failure(monkeypatch, stop_after_write)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            job(stream_df, *job_args, schedule).awaitTermination()
        job(stream_df, *job_args, schedule).awaitTermination()

    return run


def test_load_records_loads_and_quarantines_exactly_once(
    spark, data, table, run_with_a_stop
):
    quarantine = BatchTable.scratch(spark, "quarantine")
    run_with_a_stop(
        "csv_lines", load_records, CAR_TYPES, table, quarantine, stop_after_write=3
    )
    assert_tables_equal(
        table.read(), run_sql(streams_sql.STREAM_INGEST_CSV, data.folder)
    )
    n_records = data.table("csv_lines").filter("line_no > 0 AND raw_line != ''").count()
    assert table.read().count() + quarantine.read().count() == n_records


def test_load_files_ingests_each_file_once(spark, table, tmp_path):
    input_dir = tmp_path / "inbox"
    quarantine = BatchTable.scratch(spark, "quarantine")
    input_dir.mkdir()
    schedule = Schedule(str(tmp_path / "progress"))
    for filename, content in [
        ("a [1].csv", 'Note,Doors\n"two\nlines",4\n'),
        ("b.csv", "N,D\nx,NA\n1,2,3"),
    ]:
        (input_dir / filename).write_text(content)
        column_types = {"note": "string", "doors": "int"}
        load_files(
            str(input_dir), column_types, table, quarantine, schedule
        ).awaitTermination()
    assert rows(table.read().select("note", "doors")) == [
        ("two\nlines", 4),
        ("x", None),
    ]
    assert rows(quarantine.read().select("raw_line")) == [("1,2,3",)]


def test_load_files_avoids_whole_file_reads(spark, table, tmp_path):
    input_dir = tmp_path / "inbox"
    quarantine = BatchTable.scratch(spark, "quarantine")
    input_dir.mkdir()
    (input_dir / "long.csv").write_text("Note\n" + "plain\n" * 100)
    args = (
        str(input_dir),
        {"note": "string"},
        table,
        quarantine,
        Schedule(f"{tmp_path}/progress"),
    )
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "100"}):
        load_files(*args).awaitTermination()
    assert table.read().count() == 100


@pytest.mark.parametrize("stop_after_write", [2, 3])
def test_uploads_load_exactly_once_using_per_file_headers(
    spark, table, tmp_path, monkeypatch, stop_after_write
):
    input_dir = tmp_path / "inbox"
    schedule = Schedule(str(tmp_path / "progress"))
    quarantine, refused = (
        BatchTable.scratch(spark, name) for name in ("quarantine", "refused")
    )
    args = (
        str(input_dir),
        {"note": "string", "doors": "int"},
        table,
        quarantine,
        refused,
        schedule,
    )

    def collect_with_basenames(sink):
        return rows(
            sink.read().withColumn("file_id", F.substring_index("file_id", "/", -1))
        )

    # The malformed records are synthetic test data.
    reordered_csv = (
        ' DOORS ,Note\r\n2,"cut\r\n4,plain\r\n\r\n1,2,3\r\n4D,"two\r\nlines"\r\n4,plain'
    )
    input_dir.mkdir()
    (input_dir / "a").write_text(reordered_csv, newline="")
    (input_dir / "b").write_text('Note,Colour,note\nx,red,y\n"cut')
    (input_dir / "c").write_text("Note,Doors\n É \n", encoding="utf-8")
    inject_write_failure(monkeypatch, stop_after_write)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "25"}):
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            load_uploaded_files(*args).awaitTermination()
        (input_dir / "d").write_bytes((input_dir / "c").read_bytes())
        load_uploaded_files(*args).awaitTermination()
    assert collect_with_basenames(table) == [
        ("a", 1, "plain", 4),
        ("a", 2, "two\r\nlines", None),
        ("a", 3, "plain", 4),
        ("c", 1, " É ", None),
        ("d", 1, " É ", None),
    ]
    expected_rejects = [
        ("a", 1, '2,"cut', "malformed"),
        ("a", 4, "1,2,3", "too many fields"),
    ]
    assert collect_with_basenames(quarantine) == expected_rejects
    assert collect_with_basenames(refused) == [("b", ["doors"], ["colour"], ["note"])]


def test_upload_listing_uses_fewer_tasks_than_files(spark, table, tmp_path):
    for i in range(150):
        upload_dir = tmp_path / "inbox" / str(i)
        upload_dir.mkdir(parents=True)
        (upload_dir / "upload.csv").write_text(f"Doors\n{i}\n")
    error_tables = (
        BatchTable.scratch(spark, name) for name in ("quarantine", "refused")
    )
    input_dir = str(tmp_path / "inbox")
    schedule = Schedule(str(tmp_path / "progress"))
    query = load_uploaded_files(
        input_dir, {"doors": "int"}, table, *error_tables, schedule
    )
    query.awaitTermination()
    assert rows(table.read().select("doors")) == [(i,) for i in range(150)]
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < 150


def test_change_feed_updates_corpus(data, run_with_a_stop):
    corpus = build_corpus_table(data)
    run_with_a_stop("car_changes", keep_current, corpus)
    assert_tables_equal(
        corpus.table.read(), run_sql(changes_sql.CORPUS_UPSERT, data.folder)
    )


def test_change_feed_updates_text_index(data, run_with_a_stop):
    index = build_text_index(data)
    run_with_a_stop("car_changes", keep_current, index, stop_after_write=3)
    assert_tables_equal(
        index.table.read(), run_sql(streams_sql.STREAM_TEXT_INDEX, data.folder)
    )


def test_duplicate_changes_are_embedded_once(data, table, run_with_a_stop):
    run_with_a_stop(
        "car_changes", embed_changes, EmbeddingConfig(BODY, hashing_embedder), table
    )
    embeddings_df = table.read().withColumnRenamed("id", "car_id")
    assert_tables_equal(
        embeddings_df, run_sql(streams_sql.STREAM_EMBED_CHANGES, data.folder)
    )
    assert len(table.live_batches()) <= 2


def test_duplicate_changes_alert_once(data, table, run_with_a_stop):
    run_with_a_stop(
        "car_changes",
        alert_on_matches,
        data.questions,
        build_car_search_text(),
        data.analyzer,
        table,
    )
    alerts_df = table.read().withColumnRenamed("id", "car_id")
    assert_tables_equal(
        alerts_df, run_sql(streams_sql.STREAM_MATCH_ALERTS, data.folder)
    )
    assert len(table.live_batches()) <= 2


def test_answers_each_question_once_and_reuses_index(
    spark, data, table, run_with_a_stop, tmp_path
):
    index_path = str(tmp_path / "index")
    args = (data.cars, data.settings, CITING_MODEL, index_path, table)
    run_with_a_stop("questions", answer_questions, *args)
    assert_tables_equal(
        table.read(), run_sql(streams_sql.STREAM_HYBRID_ANSWER, data.folder)
    )
    assert len(table.live_batches()) <= 2
    assert len(BatchTable(spark, index_path).batches()) == 1


def test_standing_searches_rank_across_all_batches(spark, data, table, run_with_a_stop):
    ranked_lists = BatchTable.scratch(spark, "lists")
    run_with_a_stop(
        "cars",
        search_arrivals,
        data.questions,
        data.settings,
        ranked_lists,
        table,
        stop_after_write=3,
    )
    assert_tables_equal(
        table.read(), run_sql(streams_sql.STREAM_STANDING_SEARCH, data.folder)
    )
    assert len(table.batches()) == 3


@pytest.mark.parametrize("stop_after_write", [3, 4, 5])
def test_late_and_duplicate_questions_are_counted_once(
    spark, data, table, run_with_a_stop, stop_after_write
):
    trends = TermTrends(table, BatchTable.scratch(spark, "seen"), data.analyzer)
    run_with_a_stop("question_log", trends.follow, stop_after_write=stop_after_write)
    assert_tables_equal(
        trends.read(), run_sql(streams_sql.STREAM_QUESTION_TRENDS, data.folder)
    )


def test_rerun_with_same_output_path_skips_committed_batches(spark, awkward, tmp_path):
    first_run = rows(stream_embed_changes(spark, awkward, output=str(tmp_path)))
    assert (
        rows(stream_embed_changes(spark, awkward, lambda: None, str(tmp_path)))
        == first_run
    )
