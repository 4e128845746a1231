"""The command line: load a CSV export, and answer questions from it."""

import argparse
import pkgutil
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from twinrank.models import (
    Chat,
    LanguageModel,
    citing_chat,
    hashing_embedder,
    quoting_chat,
)
from twinrank.plans.answers import MAX_PROMPT_CHARS, answer_by_any_word
from twinrank.plans.hybrid import SearchSettings
from twinrank.plans.inference import delete_failed_calls
from twinrank.plans.knowledge_base import load_and_answer
from twinrank.sources.batch_table import BatchTable
from twinrank.sources.csv_files import read_records

_MAX_ANSWERS_SHOWN = 20
_LOADER_ARG_OPTIONS = {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected subcommand and print a preview of the stored answers."""
    options = _build_parser().parse_args(argv)
    # Enable Hive support because the default catalog does not persist the corpus table across runs.
    spark = SparkSession.builder.appName("twinrank").enableHiveSupport().getOrCreate()
    questions_df = _questions(spark, options)
    answers_table = BatchTable(spark, options.answers)
    if options.retry_failed:
        delete_failed_calls(answers_table)
    answers_df = options.run(options, questions_df, answers_table)
    result_df = questions_df.select("query_id", "question").join(answers_df, "query_id")
    result_df.orderBy("query_id").show(
        _MAX_ANSWERS_SHOWN, truncate=False, vertical=True
    )


def _run_hybrid(
    options: argparse.Namespace, questions: DataFrame, answers: BatchTable
) -> DataFrame:
    return load_and_answer(
        questions,
        csv_path=options.csv,
        table=options.table,
        settings=SearchSettings(options.title, options.body),
        embedder=options.embedder,
        model=LanguageModel(options.chat, concurrency=options.concurrency),
        index_path=options.index,
        answers=answers,
        load=options.load,
        n_probe=options.probes,
    )


def _run_any_word(
    options: argparse.Namespace, questions: DataFrame, answers: BatchTable
) -> DataFrame:
    records_df = read_records(questions.sparkSession, options.csv)
    model = LanguageModel(options.chat, concurrency=options.concurrency)
    return answer_by_any_word(
        answers, records_df, questions, model, options.max_prompt_chars
    )


def _questions(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load questions, keying ``--ask`` values by text hash so repeats reuse the stored answer."""
    if options.questions:
        return spark.read.parquet(options.questions)
    questions_df = spark.createDataFrame(
        pa.table({"question": sorted(set(options.ask))})
    )
    return questions_df.selectExpr("xxhash64(question) AS query_id", "question")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="twinrank", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    hybrid = subparsers.add_parser(
        "hybrid", help="answer from fused vector and text search"
    )
    hybrid.set_defaults(run=_run_hybrid)
    add = hybrid.add_argument
    add("--csv", help="the export's file, folder or pattern")
    add("--table", required=True, help="the catalog table that holds the corpus")
    add("--title", required=True, help="the column that answers cite")
    add("--body", required=True, help="the column that is embedded")
    add("--index", required=True, help="the folder that holds the indexes")
    add(
        "--no-load",
        dest="load",
        action="store_false",
        help="reuse the table and its indexes",
    )
    add("--probes", type=int, help="cells searched per question; all by default")
    add(
        "--embedder",
        default=hashing_embedder,
        help="the embedder's loader",
        **_LOADER_ARG_OPTIONS
    )
    _add_answering_options(hybrid, citing_chat)

    any_word = subparsers.add_parser(
        "any-word", help="answer from records that share a word"
    )
    any_word.set_defaults(run=_run_any_word)
    add = any_word.add_argument
    add("--csv", required=True, help="the export's file, folder or pattern")
    add(
        "--max-prompt-chars",
        type=int,
        default=MAX_PROMPT_CHARS,
        help="the model's input limit",
    )
    _add_answering_options(any_word, quoting_chat)
    return parser


def _add_answering_options(
    parser: argparse.ArgumentParser, chat_loader: Callable[[], Chat]
) -> None:
    question_group = parser.add_mutually_exclusive_group(required=True)
    question_group.add_argument(
        "--ask", action="append", help="a question; may be repeated"
    )
    question_group.add_argument(
        "--questions", help="Parquet with the columns query_id and question"
    )
    add = parser.add_argument
    add("--answers", required=True, help="the folder that collects the answers")
    add(
        "--chat",
        default=chat_loader,
        help="the language model's loader",
        **_LOADER_ARG_OPTIONS
    )
    add("--concurrency", type=int, default=1, help="model calls in flight per task")
    add(
        "--retry-failed",
        action="store_true",
        help="ask again where an earlier call failed",
    )
