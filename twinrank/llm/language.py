"""Language identification by logistic regression on TF-IDF character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrank.llm.batches import Ragged, sliced_udf, iter_slices
from twinrank.llm.documents import text_or_empty, row_as_struct
from twinrank.llm.ftrl import Ftrl, SparseRows, fit_temperature, softmax
from twinrank.operators.ranking import top_k
from twinrank.runtime import repartition_evenly

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_FEATURE_BITS = 18
_N_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_CALIBRATION_SHARE = 5
# Extra rows sampled on top of twice the per-language quota, so small quotas are reliably filled.
_OVERSAMPLE_MARGIN = 16
_SLICE_BYTES = 1 << 17
_WINDOW_CHARS = 1 << 19
# UTF-8 byte translation table that maps ASCII digits, punctuation and control characters to spaces.
_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier. Only ``features`` with nonzero weights are stored."""

    languages: tuple[str, ...]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float

    @classmethod
    def fit(
        cls, docs: DataFrame, max_examples: int = 4000, optimizer: Ftrl = Ftrl()
    ) -> Self:
        """Train on rows with a non-null ``lang`` and at least one letter in ``text``.

        Document frequencies are computed over all such rows. The weights are fitted on a
        hash-based sample of at most ``max_examples`` distinct texts, with an equal quota per
        language. The sample is augmented with an excerpt of each text so that the model also
        handles short inputs. A fifth of the sample is held out to calibrate the scores. If no
        rows qualify, the returned model has no languages.
        """
        labelled_df = (
            docs.filter(F.isnotnull("lang") & _has_letter())
            .select("lang", text_or_empty().alias("text"))
            .withColumn("draw", F.shiftrightunsigned(F.xxhash64("lang", "text"), 1))
        )
        count_aggs = F.count("*").alias("rows"), F.approx_count_distinct("draw").alias(
            "texts"
        )
        counts = (
            labelled_df.groupBy("lang")
            .agg(*count_aggs)
            .limit(MAX_LANGUAGES + 1)
            .toArrow()
        )
        if len(counts) > min(MAX_LANGUAGES, max_examples):
            raise ValueError(
                "There are more languages than the model or its sample can hold."
            )
        languages = tuple(sorted(counts["lang"].to_pylist()))
        if not languages:
            return cls((), np.ones(0), np.zeros(0, int), np.zeros((0, 0)), 1.0)

        idf = _inverse_document_frequencies(labelled_df, pc.sum(counts["rows"]).as_py())
        examples = _sample_training_examples(
            labelled_df, counts, max_examples // len(languages)
        )
        labels = pc.index_in(examples["lang"], pa.array(languages)).to_numpy()
        ngrams = examples["ngrams"].combine_chunks()
        feature_ids = Ragged.of_binary(ngrams.field("features"), np.uint32)
        term_counts = Ragged.of_binary(ngrams.field("counts"), np.float32).values
        vocabulary = np.flatnonzero(np.bincount(feature_ids.values))
        rows = _reindex_features(
            _tf_idf(SparseRows(feature_ids, term_counts), idf), vocabulary
        )

        is_holdout = examples["calibrates"].to_numpy()
        train_idx = np.flatnonzero(~is_holdout)
        holdout_idx = np.flatnonzero(is_holdout)
        weights = optimizer.fit(
            rows, labels, train_idx, (len(languages), len(vocabulary))
        )
        temperature = fit_temperature(
            rows.take(holdout_idx).logits(weights), labels[holdout_idx]
        )
        is_nonzero = weights.any(axis=0)
        return cls(
            languages, idf, vocabulary[is_nonzero], weights[:, is_nonzero], temperature
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its calibrated probability ``score``, based on the full ``text``.

        Null texts and texts without letters get ``und`` and 0, as do all texts if the model has
        no languages. Ties are broken alphabetically. Rows are scored independently, without a
        shuffle. Existing ``lang_pred`` and ``score`` columns are replaced; others pass through.
        """
        unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
        prediction = unknown
        if self.languages:
            predict_udf = sliced_udf(
                self._predict, "lang string, score double", _SLICE_BYTES
            )
            prediction = F.when(_has_letter(), predict_udf(text_or_empty())).otherwise(
                unknown
            )
        return docs.withColumn("lang_pred", prediction).withColumns(
            {"lang_pred": F.col("lang_pred.lang"), "score": F.col("lang_pred.score")}
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows whose language is identified with a score of at least ``min_score``.

        Rows are returned unchanged. A model with no languages cannot score texts, so it keeps
        every row whose text contains a letter.
        """
        if not self.languages:
            return docs.filter(_has_letter())
        scored_df = self.identify(docs.select("text", row_as_struct(docs).alias("row")))
        return scored_df.filter(_has_letter() & (F.col("score") >= min_score)).select(
            "row.*"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single Parquet row."""
        arrays = {
            name: [getattr(self, name).ravel()]
            for name in ("idf", "features", "weights")
        }
        languages = pa.array([self.languages], pa.list_(pa.string()))
        row = pa.table(
            {"languages": languages, **arrays, "temperature": [self.temperature]}
        )
        spark.createDataFrame(row).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a saved model."""
        languages, *arrays, temperature = (
            col[0] for col in spark.read.parquet(path).toArrow()
        )
        idf, features, weights = (array.values.to_numpy() for array in arrays)
        weights = weights.reshape(len(languages), len(features))
        return cls(
            tuple(languages.as_py()), idf, features, weights, temperature.as_py()
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        rows = _reindex_features(_tf_idf(_count_ngrams(texts), self.idf), self.features)
        logits = rows.logits(np.pad(self.weights, ((0, 0), (0, 1))))
        probs = softmax(logits.astype(float) / self.temperature)
        predicted_langs = pa.array(self.languages).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predicted_langs, probs.max(axis=1)], ["lang", "score"]
        )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _count_ngrams(texts: pa.Array) -> SparseRows:
    """Count hashed n-grams per text, after lowercasing and normalizing word separators."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.fill_null("")), " ", ""
    )
    letters = Ragged.of_binary(padded).values.tobytes().translate(_LETTERS_ONLY)
    code_points = np.frombuffer(letters.decode().encode("utf-32-le"), "<u4")
    # Pack the row index and feature ID into one 32-bit key so a single sort counts the whole slice.
    row_bits = np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS
    row_keys = np.repeat(row_bits, pc.utf8_length(padded).to_numpy())
    is_space = code_points == 0x20
    mask = np.concatenate(
        [[True], ~(is_space[1:] & is_space[:-1]) | (row_keys[1:] != row_keys[:-1])]
    )
    code_points, row_keys = code_points[mask], row_keys[mask]

    starts = range(0, len(code_points), _WINDOW_CHARS)
    windows = [_count_window(code_points[start:], row_keys[start:]) for start in starts]
    keys, counts = map(np.concatenate, zip(*windows))
    if len(windows) > 1:
        keys, inverse_idx = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse_idx, counts)
    offsets = np.append(np.searchsorted(keys, row_bits), len(keys))
    return SparseRows(
        Ragged(keys & (_N_FEATURES - 1), offsets), counts.astype(np.float32)
    )


def _count_window(
    code_points: np.ndarray, row_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count only the n-grams that start in the first window, to bound memory use on long texts."""
    keys = []
    hashes = np.zeros(min(len(code_points), _WINDOW_CHARS), np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        ngram_ends = slice(offset, offset + _WINDOW_CHARS)
        hashes = hashes[: len(code_points[ngram_ends])]
        hashes = (hashes ^ (hashes >> 15) ^ code_points[ngram_ends]) * np.uint32(
            0x9E3779B1
        )
        within_text = row_keys[ngram_ends] == row_keys[: len(hashes)]
        keys.append(
            (row_keys[ngram_ends] | hashes >> (32 - _FEATURE_BITS))[within_text]
        )
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[run_starts], np.diff(run_starts, append=len(keys))


def _tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    values = (1 + np.log(counts.values)) * idf[counts.features.values]
    norms = np.sqrt(counts.row_sums(values**2))
    return SparseRows(counts.features, values / np.repeat(norms, counts.features.sizes))


def _reindex_features(rows: SparseRows, features: np.ndarray) -> SparseRows:
    """Map feature IDs to their index in ``features``; unknown IDs map to ``len(features)``."""
    lookup = np.full(_N_FEATURES, len(features), np.int32)
    lookup[features] = np.arange(len(features))
    return SparseRows(
        Ragged(lookup[rows.features.values], rows.features.offsets), rows.values
    )


def _inverse_document_frequencies(
    labelled_df: DataFrame, n_documents: int
) -> np.ndarray:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(_N_FEATURES, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["text"], max_bytes=_SLICE_BYTES):
                np.add.at(
                    doc_counts,
                    _count_ngrams(batch["text"][row_slice]).features.values,
                    1,
                )
        feature_ids = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {"feature": feature_ids, "documents": doc_counts[feature_ids]}
        )

    totals = (
        labelled_df.select("text")
        .mapInArrow(count_documents, "feature bigint, documents bigint")
        .groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    frequencies = np.zeros(_N_FEATURES)
    frequencies[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (1 + np.log((1 + n_documents) / (1 + frequencies))).astype(np.float32)


def _sample_training_examples(
    labelled_df: DataFrame, counts: pa.Table, quota: int
) -> pa.Table:
    """Return n-gram counts for the ``quota`` lowest-hash texts per language and their excerpts.

    The scan prefilters to about twice the quota, so a single task never has to process all rows
    of a large language.
    """

    def count_ngrams(texts: pa.Array) -> pa.Array:
        term_counts = _count_ngrams(texts)
        fields = (
            term_counts.features,
            Ragged(term_counts.values, term_counts.features.offsets),
        )
        packed = [field.to_binary().cast(pa.binary()) for field in fields]
        return pa.StructArray.from_arrays(packed, ["features", "counts"])

    candidates_df = (
        labelled_df.join(
            F.broadcast(labelled_df.sparkSession.createDataFrame(counts)), "lang"
        )
        .filter(
            F.col("draw") / 2.0**63 * F.col("texts") < 2 * quota + _OVERSAMPLE_MARGIN
        )
        .dropDuplicates(["draw"])
    )
    sample_df = top_k(candidates_df, ["lang"], ["draw"], quota, "place")
    excerpt_length = 8 + F.pmod(F.xxhash64("draw"), 56)
    excerpt_start = 1 + F.pmod(
        "draw", F.greatest(F.length("text") - excerpt_length, F.lit(1))
    )
    excerpt = F.substring("text", excerpt_start.cast("int"), excerpt_length.cast("int"))
    ngrams_udf = sliced_udf(
        count_ngrams, "features binary, counts binary", _SLICE_BYTES
    )
    return (
        repartition_evenly(sample_df, "draw")
        .select(
            "lang",
            "place",
            F.posexplode(F.array("text", excerpt)).alias("form", "text"),
        )
        .withColumn("calibrates", F.col("place") % _CALIBRATION_SHARE == 0)
        .withColumn("ngrams", ngrams_udf("text"))
        .drop("text")
        .toArrow()
        .sort_by([(name, "ascending") for name in ("lang", "place", "form")])
    )
