"""Training-data queries over a directory of tables, exposed as ``(spark, folder)`` functions.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url)
and ``embeddings`` (vec_id, embedding, label), each stored as ``<name>.parquet``. Most jobs report
counts and hashes, so runs or implementations can be compared without transferring the full output.
"""

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrank.llm import url_filter
from twinrank.llm.batches import configure_small_batches
from twinrank.llm.byte_bpe import ByteBPE
from twinrank.llm.chunked_encoding import decode_tokens, encode_documents, token_count
from twinrank.llm.embedding_duplicates import find_embedding_duplicates
from twinrank.llm.exact_duplicates import exact_duplicate_groups
from twinrank.llm.language import LanguageIdentifier
from twinrank.llm.license_scan import scan_licenses
from twinrank.llm.license_signatures import Priority
from twinrank.llm.near_duplicates import near_duplicate_classes
from twinrank.llm.packing import split_into_pieces, assign_pieces_to_sequences
from twinrank.llm.pseudonyms import pseudonymize
from twinrank.llm.secret_scan import PATTERN_KINDS, scan_secrets

_log = logging.getLogger(__name__)

VOCABULARY_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.twinrank.pseudonymSecret"
SITE_RULES = (
    ("com", "/", url_filter.ALLOW),
    ("example.com", "/en/", url_filter.BLOCK),
    ("www.example.com", "/en/", url_filter.ALLOW),
    ("net", "/es/", url_filter.BLOCK),
    ("net", "/fr/", url_filter.BLOCK),
)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``folder``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table_name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Configure small batches for passing text to Python, then read the documents table."""
    configure_small_batches(spark)
    return read_table(spark, folder, "documents")


def load_vocabulary(folder: str | None = None) -> ByteBPE:
    """Load the byte-level BPE vocabulary from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return ByteBPE.from_file(
        Path(folder or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key, or warn and use an insecure test-only default."""
    if key := spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return key.encode()
    _log.warning(
        "%s is not set, so anyone can reverse the pseudonyms.", PSEUDONYM_KEY_CONF
    )
    return b"a public key, for trials only"


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secret spans, with counts and a hash of the pattern-based findings."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return scan_secrets(read_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_secrets(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate cluster (5-word shingles, 0.8 similarity threshold)."""
    return near_duplicate_classes(read_documents(spark, folder)).drop("row_key")


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's predicted language and whether it is in the 20% holdout set."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    )
    docs = read_documents(spark, folder).withColumn("held_out", is_held_out)
    model = LanguageIdentifier.fit(docs.filter(~F.col("held_out")))
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page by the longest matching site ``rule``, else by a blocklist ``pattern``."""
    sites = url_filter.create_literal_df(spark, SITE_RULES, "host", "path", "verdict")
    blocklist_rows = (
        (pattern, url_filter.BLOCK) for pattern in url_filter.BLOCKLIST_PATTERNS
    )
    patterns = url_filter.create_literal_df(spark, blocklist_rows, "pattern", "verdict")
    rules = url_filter.build_site_rules(sites).unionByName(
        url_filter.build_pattern_rules(patterns)
    )
    return url_filter.classify_urls(
        read_table(spark, folder, "pages").select("page_id", "url"), rules
    ).select(
        "page_id",
        "host",
        "path",
        F.when(F.col("by_site"), F.col("rule")).alias("rule"),
        "verdict",
        F.when(~F.col("by_site"), F.col("rule")).alias("pattern"),
    )


def embedding_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each vector's same-label matches (0.93 cosine threshold) and its duplicate group."""
    return find_embedding_duplicates(read_table(spark, folder, "embeddings"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's MIT, Apache and GPL mention positions and all its license labels."""
    families = F.filter(
        "licenses.detections", lambda d: d["priority"] == int(Priority.FAMILY)
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scan_licenses(read_documents(spark, folder)).select(
        "doc_id",
        "licenses.n_words",
        F.size(families).cast("bigint").alias("n_base"),
        F.array_min(families["first_word"]).alias("first_word"),
        F.array_max(families["first_word"]).alias("last_word"),
        format_labels(families["label"]).alias("base_labels"),
        format_labels(F.concat(families["label"], "licenses.labels")).alias("labels"),
        "licenses.score",
    )


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's whitespace-normalized duplicate group and its canonical document."""
    return exact_duplicate_groups(read_documents(spark, folder)).drop("row_key")


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, plus the replacement count and spans."""
    spans = F.transform(
        "pii", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return pseudonymize(read_documents(spark, folder), get_pseudonym_key(spark)).select(
        "doc_id",
        "text",
        F.size("pii").cast("bigint").alias("n_replaced"),
        F.array_join(spans, ",").alias("spans"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's token count and hashes of its token ids and decoded text."""
    bpe = load_vocabulary()
    return encode_documents(read_documents(spark, folder), bpe).select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode_tokens("ids", bpe), 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the token id checksum and sequence position of each document piece."""
    pieces = split_into_pieces(
        docs, load_vocabulary(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``packing_manifest`` for all documents, using 2,048-token sequences."""
    return packing_manifest(read_documents(spark, folder))
