"""Resumable batch inference jobs that commit their output incrementally."""

import math
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinrank.functions.columns import fingerprint, named
from twinrank.functions.vectors import DIMENSIONS
from twinrank.models import EmbedderLoader, LanguageModel
from twinrank.operators.embedding import repartition_by_text, with_embedding
from twinrank.operators.generation import generate
from twinrank.runtime import (
    list_folder,
    literal_path,
    materialize,
    mounted_path,
    make_temp_path,
)
from twinrank.sources.batch_table import BatchTable
from twinrank.sources.call_log import read_log

TEXTS_PER_COMMIT = 10_000_000
# Maximum tasks per job when each commit is a separate task. Their files are merged into one batch.
TASKS_PER_WAVE = 20_000
# With Hadoop's FileOutputCommitter v2, a task's output is visible as soon as the task finishes and
# is retained even if the job later fails.
_TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def embed_incrementally(
    store: BatchTable,
    df: DataFrame,
    key: str,
    column: str,
    model: EmbedderLoader,
    dims: int = DIMENSIONS,
    rows_per_commit: int = TEXTS_PER_COMMIT,
) -> DataFrame:
    """Embed ``column`` for each ``key`` not yet in ``store``, and return all stored vectors."""
    pending = store.unseen(df.select(key, named(column)), key)
    n_pending = pending.count()
    if n_pending or not store.exists():
        for wave in _split_into_waves(
            pending, key, math.ceil(n_pending / rows_per_commit)
        ):
            embedded = with_embedding(
                repartition_by_text(wave, column, key), column, model, dims
            )
            store.append(embedded.select(key, "embedding"))
    return store.read()


def answer_incrementally(
    store: BatchTable,
    questions: DataFrame,
    build_prompts: Callable[[DataFrame], DataFrame],
    model: LanguageModel,
    passthrough_cols: Sequence[str] = (),
    key: str = "query_id",
    tasks_per_wave: int | None = None,
) -> DataFrame:
    """Send one prompt for each ``key`` not yet in ``store``, and return all stored results.

    Results contain ``key``, ``passthrough_cols``, ``answer`` and ``error``. They are committed to
    a journal in small chunks, so after an interruption or executor loss each running task repeats
    only its uncommitted chunk. On a mounted filesystem, long-running tasks append to the journal.
    On other storage, each commit is a separate task. Every ``tasks_per_wave`` commits form one
    batch of ``store``.
    """
    _commit_journal(store)
    pending = store.unseen(questions, key)
    n_commits = math.ceil(
        pending.count() / (model.calls_per_commit * model.concurrency)
    )
    if n_commits or not store.exists():
        commits_per_wave = tasks_per_wave or (
            math.inf if _get_log_folder(store) else TASKS_PER_WAVE
        )
        n_waves = max(1, math.ceil(n_commits / commits_per_wave))
        for wave in _split_into_waves(build_prompts(pending), key, n_waves):
            if log_folder := _get_log_folder(store):
                store.append(
                    generate(
                        wave, model, [key], passthrough_cols, log_folder=log_folder
                    )
                )
                continue
            results = generate(
                wave, model, [key], passthrough_cols, math.ceil(n_commits / n_waves)
            )
            results.write.options(**_TASK_COMMIT_OPTIONS).parquet(
                _get_journal_path(store), "append"
            )
            store.schema = results.schema
            _commit_journal(store)
    return store.read()


def answer_prompts(
    store: BatchTable,
    prompts: DataFrame,
    model: LanguageModel,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Return model results for only these prompts, which must be unique on ``passthrough_cols``.

    Results are cached by a digest of the prompt content, so a prompt is resent only if it changes.
    """
    digest = fingerprint(F.struct(*passthrough_cols, "system_message", "user_message"))
    keyed = prompts.withColumn("prompt_key", digest)
    _commit_journal(store)
    has_prior_results = store.exists()
    if not has_prior_results and (log_folder := _get_log_folder(store)):
        # With nothing to skip and no tasks to count, prompts are read once; no need to materialize.
        store.append(
            generate(
                keyed, model, ["prompt_key"], passthrough_cols, log_folder=log_folder
            )
        )
        return store.read().drop("prompt_key")
    keyed = materialize(keyed)
    all_results = answer_incrementally(
        store, keyed, lambda pending: pending, model, passthrough_cols, "prompt_key"
    )
    results = (
        all_results.join(keyed, "prompt_key", "left_semi")
        if has_prior_results
        else all_results
    )
    return results.drop("prompt_key")


def delete_failed_calls(store: BatchTable) -> None:
    """Delete failed calls from the stored results so that the next run retries them."""
    _commit_journal(store)
    if store.exists():
        store.replace(store.read().filter(F.col("error").isNull()))


def _get_journal_path(store: BatchTable) -> str:
    """Return the journal path, named after its target batch so that it is committed only once."""
    return f"{store.path}/journal/{store.next_number():08d}"


def _get_log_folder(store: BatchTable) -> str | None:
    """Return the mounted folder where tasks append to the journal, or None if unsupported."""
    return mounted_path(store.spark, f"{_get_journal_path(store)}/log")


def _commit_journal(store: BatchTable) -> None:
    spark = store.spark
    journal_path = _get_journal_path(store)
    if any(name.endswith(".parquet") for name in list_folder(spark, journal_path)):
        reader = spark.read.schema(store.schema) if store.schema else spark.read
        store.append(reader.parquet(literal_path(journal_path)))
    elif (logged_results := read_log(spark, f"{journal_path}/log")) is not None:
        store.append(logged_results)


def _split_into_waves(df: DataFrame, key: str, n_waves: int) -> Iterator[DataFrame]:
    """Hash-partition ``df`` by ``key`` into waves that can be read independently."""
    if n_waves <= 1:
        yield df
        return
    staging_path = make_temp_path(df.sparkSession, "waves")
    bucketed = df.withColumn("wave", F.pmod(F.hash(key), F.lit(n_waves)))
    bucketed.hint("rebalance", "wave").write.partitionBy("wave").parquet(staging_path)
    staged = df.sparkSession.read.schema(bucketed.schema).parquet(staging_path)
    for wave_id in range(n_waves):
        yield staged.filter(F.col("wave") == wave_id).drop("wave")
