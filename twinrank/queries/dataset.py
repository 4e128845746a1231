"""Schemas and readers for the car catalogue tables, stored as ``<name>.parquet`` in one folder."""

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrank.functions.analysis import Analyzer
from twinrank.functions.text import search_text
from twinrank.plans.hybrid import SearchSettings

TITLE = "make"
BODY = "trim_description"

# Column names and types of the catalogue's CSV export, in column order.
CAR_TYPES = {
    "make": "string",
    "model": "string",
    "model_year": "bigint",
    "trim_description": "string",
    "base_msrp": "double",
    "doors": "bigint",
    "hybrid": "boolean",
    "release_date": "string",
}

_CAR_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in CAR_TYPES.items())
_RECORD_SCHEMA = "file_id bigint, line_no bigint, raw_line string"
SCHEMAS = {
    "cars": f"id bigint, {_CAR_SCHEMA}, embedding array<float>",
    "car_changes": (
        "change_id bigint, car_id bigint, changed_at timestamp, deleted boolean, "
        f"{_CAR_SCHEMA}, embedding array<float>"
    ),
    "csv_lines": _RECORD_SCHEMA,
    "upload_lines": _RECORD_SCHEMA,
    "embedding_calls": (
        "call_id bigint, car_id bigint, finished_at timestamp, raw_vector array<float>"
    ),
    "questions": (
        "query_id bigint, question string, embedding array<float>, "
        "want_make string, min_year bigint, max_msrp double"
    ),
    "question_log": "ask_id bigint, asked_at timestamp, question string, embedding array<float>",
    "ask_sources": "ask_id bigint, slot int, car_id bigint",
    "reply_log": "reply_id bigint, ask_id bigint, reply string",
    "judgments": "query_id bigint, car_id bigint, grade int, judged_at timestamp",
    "cell_centers": "cell_id bigint, center array<float>",
    "stop_words": "word string",
}
_BYTES_PER_BATCH = 64 << 30


class Dataset:
    """Reads the catalogue's tables and renames their key columns to those the operators expect."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read a table without renaming its columns."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table's files as a streaming DataFrame."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # A file stream source needs a directory or glob; braces make a single-file path a glob.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH).parquet(pattern)

    @functools.cached_property
    def analyzer(self) -> Analyzer:
        """The English analyzer, configured with the catalogue's stop words."""
        return Analyzer.from_table(self.table("stop_words"))

    @property
    def settings(self) -> SearchSettings:
        """Settings for hybrid search over make and trim description."""
        return SearchSettings(TITLE, BODY, self.analyzer)

    @property
    def cars(self) -> DataFrame:
        """The cars table, used as the search corpus."""
        return self.table("cars")

    @property
    def questions(self) -> DataFrame:
        """The standing (predefined) questions."""
        return self.table("questions")

    @property
    def changes(self) -> DataFrame:
        """The change feed, with ``car_id`` renamed to ``id``."""
        return self.table("car_changes").withColumnRenamed("car_id", "id")

    @property
    def attachments(self) -> DataFrame:
        """The cars that users attached to logged questions: ``query_id, slot, id``."""
        return self.table("ask_sources").withColumnsRenamed(
            {"ask_id": "query_id", "car_id": "id"}
        )

    @property
    def judgments(self) -> DataFrame:
        """Graded relevance judgments, with ``car_id`` renamed to ``id``."""
        return self.table("judgments").withColumnRenamed("car_id", "id")

    @property
    def replies(self) -> DataFrame:
        """Logged chat service replies, with ``ask_id`` renamed to ``query_id``."""
        return self.table("reply_log").withColumnRenamed("ask_id", "query_id")

    def asks(self, *columns: str) -> DataFrame:
        """Return ``query_id`` and the given question log columns, deduplicated by ``query_id``."""
        question_log = self.table("question_log").select(
            F.col("ask_id").alias("query_id"), *columns
        )
        return question_log.dropDuplicates(["query_id"])


def build_car_search_text() -> Column:
    """Build the column expression for a car's full-text search content."""
    return search_text(TITLE, BODY)


def rename_to_ask_id(df: DataFrame) -> DataFrame:
    """Rename ``query_id`` to ``ask_id``, the question log's key column."""
    return df.withColumnRenamed("query_id", "ask_id")
