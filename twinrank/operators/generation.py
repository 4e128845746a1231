"""Send a DataFrame of prompts to a language model."""

import time
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from twinrank.models import Chat, ChatRequest, LanguageModel
from twinrank.runtime import repartition_evenly
from twinrank.sources.call_log import TaskLog

PROMPT_COLUMNS = ["system_message", "user_message", "question", "first_source"]
PROMPT_TOO_LONG_ERROR = "The prompt is longer than the model accepts."
_INITIAL_BACKOFF_SECONDS = 0.25


def generate(
    prompts: DataFrame,
    model: LanguageModel,
    key_cols: Sequence[str],
    extra_cols: Sequence[str] = (),
    min_tasks: int = 1,
    log_folder: str | None = None,
) -> DataFrame:
    """Call the model for each prompt.

    Returns ``key_cols`` and ``extra_cols``, with exactly one of ``answer`` and ``error`` set.
    Failed calls are recorded without failing the job. A null ``user_message`` marks a prompt that
    was too long to build, and is not sent. Spark may evaluate a DataFrame more than once, so write
    the result before using it. Given a mounted ``log_folder``, tasks checkpoint results there
    incrementally, so a retried task does not repeat those calls.
    """
    passthrough_cols = [*key_cols, *extra_cols]
    result_fields = [
        StructField("answer", StringType()),
        StructField("error", StringType()),
    ]
    schema = StructType([*prompts.select(*passthrough_cols).schema, *result_fields])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chat = model.load()
        task_log = TaskLog(log_folder) if log_folder else None
        logged_results = {
            repr([row[name] for name in key_cols]): (row["answer"], row["error"])
            for batch in (task_log.earlier() if task_log else ())
            for row in batch.select([*key_cols, "answer", "error"]).to_pylist()
        }

        def get_result(prompt: dict) -> tuple[str | None, str | None]:
            return logged_results.get(
                repr([prompt[name] for name in key_cols])
            ) or _call_with_retries(chat, model, prompt)

        def process_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
            rows = chunk.select(
                list(dict.fromkeys([*key_cols, *PROMPT_COLUMNS]))
            ).to_pylist()
            columns = [
                pa.array(texts, pa.string()) for texts in zip(*map_fn(get_result, rows))
            ]
            results = pa.record_batch(
                [*chunk.select(passthrough_cols).columns, *columns], schema.names
            )
            if task_log:
                task_log.append(results)
            return results

        chunk_size = model.calls_per_commit * model.concurrency
        with ThreadPoolExecutor(model.concurrency) as pool:
            map_fn = pool.map if model.concurrency > 1 else map
            for batch in filter(len, batches):
                chunks = [
                    process_chunk(batch.slice(start, chunk_size))
                    for start in range(0, len(batch), chunk_size)
                ]
                yield from pa.Table.from_batches(chunks).combine_chunks().to_batches()

    inputs = prompts.select(*dict.fromkeys([*passthrough_cols, *PROMPT_COLUMNS]))
    return repartition_evenly(inputs, *key_cols, min_tasks=min_tasks).mapInArrow(
        process_partition, schema
    )


def _call_with_retries(
    chat: Chat, model: LanguageModel, prompt: dict
) -> tuple[str | None, str | None]:
    if prompt["user_message"] is None:
        return None, PROMPT_TOO_LONG_ERROR
    messages = [
        {"role": role, "content": prompt[f"{role}_message"]}
        for role in ("system", "user")
    ]
    request = ChatRequest(
        messages,
        model.temperature,
        model.max_tokens,
        prompt["question"],
        prompt["first_source"],
    )
    error = "The model returned no text."
    for attempt in range(model.attempts):
        if attempt:
            time.sleep(_INITIAL_BACKOFF_SECONDS * 2 ** (attempt - 1))
        try:
            answer = chat(request)
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
        else:
            if isinstance(answer, str):
                return answer, None
    return None, error
