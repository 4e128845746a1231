"""Stored answers, refreshed incrementally on corpus changes to minimise model calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrank.functions.columns import fingerprint
from twinrank.models import LanguageModel
from twinrank.operators.joins import broadcast_or_salted_join
from twinrank.operators.prompts import build_citation_prompts, build_section_contexts
from twinrank.plans.inference import answer_prompts
from twinrank.runtime import materialize
from twinrank.sources.batch_table import BatchTable
from twinrank.sources.merged_table import MergedTable

NEW = "new"
CHANGED = "changed"
RETRIED = "retried"
KEPT = "kept"
_CALL_METADATA_COLUMNS = ("id", "n_sources", "prompt_digest", "status")


class AnswerTable:
    """Table of the latest answer or error for each question, with a digest of its prompt.

    Methods take ``questions`` with a unique ``query_id`` and a ``question``, and ``sources``
    mapping questions to corpus rows as ``query_id, slot, id``. Model calls are logged as they are
    made and committed to the table atomically, so an interrupted job can resume and readers never
    see partial results.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        title: str,
        body: str,
        model: LanguageModel,
    ):
        self.table = MergedTable(BatchTable(spark, f"{path}/answers"))
        self._calls_path = f"{path}/calls"
        self._title = title
        self._body = body
        self._model = model

    def build(
        self, questions: DataFrame, sources: DataFrame, corpus: DataFrame
    ) -> "AnswerTable":
        """Answer every question and create the table."""
        prompts = self._prompts(questions, sources, corpus).withColumn(
            "status", F.lit(NEW)
        )
        self.table.create(self._outcomes(prompts))
        return self

    def exists(self) -> bool:
        """Return whether the table has been built."""
        return self.table.store.exists()

    def refresh(
        self,
        questions: DataFrame,
        sources: DataFrame,
        corpus: DataFrame,
        changes: DataFrame,
        batch_name: str | None = None,
    ) -> "AnswerTable":
        """Update the answers from ``corpus``, assuming only the ids in ``changes`` have changed.

        Prompts are rebuilt only for questions that reference a changed id or have no answer, and
        are sent to the model only if they are new, changed or previously failed. A failed call
        overwrites the stale answer. The refresh is a no-op if ``batch_name`` is already committed.
        """
        store = self.table.store
        if batch_name is not None and store.has_written(batch_name):
            return self
        unaffected = self._unaffected(sources, changes.select("id").distinct())
        pending = materialize(questions.join(unaffected, "query_id", "left_anti"))
        pending_sources = broadcast_or_salted_join(
            sources, pending.select("query_id"), "query_id", "id", "left_semi"
        )
        prompts = materialize(
            self._compared(self._prompts(pending, pending_sources, corpus))
        )
        is_reusable = F.col("status") == KEPT
        reused = prompts.filter(is_reusable).select(
            *_CALL_METADATA_COLUMNS, "last.answer", "last.error"
        )
        upserts = self._outcomes(prompts.filter(~is_reusable).drop("last")).unionByName(
            reused
        )
        # Refreshes have no event timestamp, so they are ordered by batch number alone.
        cdc_metadata = {
            "changed_at": F.lit(None).cast("timestamp"),
            "change_id": F.lit(store.next_number()).cast("bigint"),
            "deleted": F.lit(False),
        }
        self.table.merge(upserts.withColumns(cdc_metadata), batch_name)
        return self

    def read(self) -> DataFrame:
        """Return the current answers as ``query_id, n_sources, status, answer, error``.

        If the last write was a refresh, ``status`` gives the reason it called the model: the
        question was ``new``, its prompt had ``changed``, or a failed call was ``retried``. All
        other rows have status ``kept``.
        """
        is_refreshed = F.col("change_id") == self.table.store.next_number() - 1
        status = F.when(is_refreshed, F.col("status")).otherwise(KEPT)
        return self.table.read("change_id").select(
            F.col("id").alias("query_id"),
            "n_sources",
            status.alias("status"),
            "answer",
            "error",
        )

    def _unaffected(self, sources: DataFrame, changed_ids: DataFrame) -> DataFrame:
        """Return the ids of successfully answered questions whose sources have not changed."""
        affected = broadcast_or_salted_join(
            sources, changed_ids, "id", "query_id", "left_semi"
        )
        answered = (
            self.table.read()
            .filter(F.isnull("error"))
            .select(F.col("id").alias("query_id"))
        )
        return answered.join(
            affected.select("query_id").distinct(), "query_id", "left_anti"
        )

    def _prompts(
        self, questions: DataFrame, sources: DataFrame, corpus: DataFrame
    ) -> DataFrame:
        contexts = build_section_contexts(sources, corpus, self._title, self._body)
        return (
            build_citation_prompts(questions, contexts)
            .withColumnRenamed("query_id", "id")
            .withColumn(
                "prompt_digest", fingerprint(F.struct("system_message", "user_message"))
            )
        )

    def _compared(self, prompts: DataFrame) -> DataFrame:
        """Join each prompt to its previous result (``last``) and derive its ``status``."""
        last_result = F.struct("prompt_digest", "answer", "error").alias("last")
        status = (
            F.when(F.isnull("last"), NEW)
            .when(F.col("last.prompt_digest") != F.col("prompt_digest"), CHANGED)
            .when(F.isnotnull("last.error"), RETRIED)
            .otherwise(KEPT)
        )
        stored = self.table.read().select("id", last_result)
        return prompts.join(stored, "id", "left").withColumn("status", status)

    def _outcomes(self, prompts: DataFrame) -> DataFrame:
        """Run the model calls for the next write, reusing results from an interrupted run."""
        store = self.table.store
        call_store = BatchTable(
            store.spark, f"{self._calls_path}/for-{store.next_number():08d}"
        )
        return answer_prompts(call_store, prompts, self._model, _CALL_METADATA_COLUMNS)
