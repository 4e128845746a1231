"""Full-text search: a row matches a question if it contains all of the question's lexemes.

Matching is a set-containment join. Each question is keyed by an *anchor* and joined only to the
documents that contain it. The remaining lexemes are checked on the joined row, which avoids
grouping by question and document. For small batches the anchor is one lexeme. For a full query log
it is the three rarest, joined one at a time, so the cost per document scales with the questions it
nearly matches rather than all that share a term with it. Top-k search over a log instead selects
results within tiles of documents and questions, as there are too many matches to emit as rows.

*Documents* are rows of ``id, entries`` and *term sets* are rows of ``query_id, terms``.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twinrank.functions.analysis import Analyzer
from twinrank.functions.columns import fingerprint
from twinrank.functions.posting_blocks import PostingBlock
from twinrank.functions.scoring import quantize_score, cover_density
from twinrank.functions.text import tokens
from twinrank.operators.joins import fits_broadcast, salted_join, fan_out_results
from twinrank.operators.limits import (
    MetadataFilter,
    admitted,
    get_bound_columns,
    get_filter_columns,
)
from twinrank.operators.ranking import (
    DEFAULT_TOP_K,
    order_by_score_desc,
    top_k,
    with_rank,
)
from twinrank.runtime import get_block_rows, materialize, parallelism, run_concurrently

# Number of anchor terms used for large query logs.
_LOG_ANCHOR = 3
# If an anchor prefix has more possible next terms, the document's own lexemes are tried instead.
_MAX_LISTED_BRANCHES = 16
# Growth factor between successive corpus samples when checking whether any match exists.
_SAMPLE_GROWTH_FACTOR = 16
# Tile size, in blocks of documents and blocks of term sets.
_TILE_DOCS, _TILE_SETS = 4, 16


def documents(
    corpus: DataFrame,
    text: Column | str,
    analyzer: Analyzer,
    limits: Sequence[MetadataFilter] = (),
) -> DataFrame:
    """Analyze each row's text without a shuffle."""
    return corpus.select(
        "id",
        analyzer.entries(text).alias("entries"),
        *get_filter_columns(corpus, limits)
    )


def deduplicate_documents(
    corpus: DataFrame,
    text: Column,
    analyzer: Analyzer,
    k: int = DEFAULT_TOP_K,
    as_text: bool = False,
) -> DataFrame:
    """Deduplicate by text, keeping the lowest id, then analyze and materialize the result.

    ``copies`` lists the ``k`` lowest ids for each text. Duplicates score equally and ties go to the
    lower id, so no other duplicate can reach the top ``k``. With ``as_text``, the much smaller
    ``text`` is materialized instead and also returned, and ``entries`` is recomputed on each read.
    """
    texts = corpus.select("id", text.alias("text")).filter(F.col("text").isNotNull())
    deduplicated = (
        top_k(texts, ["text"], ["id"], k)
        .groupBy("text")
        .agg(F.min("id").alias("id"), F.collect_list("id").alias("copies"))
    )
    entries = analyzer.entries("text").alias("entries")
    if as_text:
        return materialize(deduplicated).select("id", "copies", "text", entries)
    repartitioned = deduplicated.repartition(parallelism(corpus.sparkSession), "id")
    return materialize(repartitioned.select("id", "copies", entries))


def build_postings(docs: DataFrame) -> DataFrame:
    """Build the inverted index of ``docs`` as rows of ``id, lexeme, positions``."""
    return docs.select("id", F.inline_outer("entries")).filter(
        F.col("lexeme").isNotNull()
    )


def build_term_sets(
    questions: DataFrame, analyzer: Analyzer, limits: Sequence[MetadataFilter] = ()
) -> DataFrame:
    """Materialize each question's distinct lexemes, dropping questions that have none."""
    analyzed = questions.select(
        "query_id",
        analyzer.lexemes("question").alias("terms"),
        *get_bound_columns(questions, limits)
    )
    return materialize(analyzed).filter(F.size("terms") > 0)


def anchor_on_longest_term(term_sets: DataFrame) -> DataFrame:
    """Anchor each term set on its longest term, a proxy for the rarest that needs no statistics."""
    terms_by_length = F.array_sort(
        "terms", lambda left, right: F.length(right) - F.length(left)
    )
    return term_sets.withColumn("terms", terms_by_length)


def sort_terms_by_doc_frequency(term_sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Sort each term set by ascending document frequency, so the rarest term is its anchor.

    Ties are broken by descending code point order. Terms that appear in no document are moved
    from ``terms`` to ``unknown``.
    """
    # A plain explode makes Spark filter on entries first, analyzing unmaterialized documents twice.
    doc_frequencies = (
        docs.select(F.explode_outer("entries.lexeme").alias("lexeme"))
        .groupBy("lexeme")
        .agg(F.count("*").alias("n_docs"))
    )
    query_terms = term_sets.select("query_id", F.explode("terms").alias("lexeme"))
    is_known = F.col("n_docs").isNotNull()
    known_terms = F.collect_list(F.when(is_known, F.struct(-F.col("n_docs"), "lexeme")))
    unknown_terms = F.collect_list(F.when(~is_known, F.col("lexeme")))
    return materialize(
        salted_join(query_terms, doc_frequencies, "lexeme", "query_id", "left")
        .groupBy("query_id")
        .agg(
            F.sort_array(known_terms, asc=False)["lexeme"].alias("terms"),
            F.sort_array(unknown_terms).alias("unknown"),
        )
    )


def matches(
    docs: DataFrame,
    term_sets: DataFrame,
    limits: Sequence[MetadataFilter] = (),
    anchor_length: int = 1,
) -> DataFrame:
    """Match term sets to documents containing all their terms, with ``n_covers, text_score``.

    The first ``anchor_length`` terms of a set form its anchor. Extra columns of ``docs`` are kept.
    """
    term_positions = F.transform(
        "terms", lambda term: F.get("positions", F.array_position("lexemes", term) - 1)
    )
    passthrough_cols = [
        "query_id",
        *(name for name in docs.columns if name != "entries"),
    ]
    return (
        _join_on_all_terms(docs, term_sets, anchor_length, limits)
        .select(*passthrough_cols, cover_density(term_positions).alias("covers"))
        .select(*passthrough_cols, "covers.*")
    )


def best_matches(
    docs: DataFrame,
    term_sets: DataFrame,
    k: int = DEFAULT_TOP_K,
    limits: Sequence[MetadataFilter] = (),
    anchor_length: int = 1,
) -> DataFrame:
    """Return the top ``k`` matches per term set as ``query_id, id, text_score, keyword_rank``."""
    return _rank_top_k(matches(docs, term_sets, limits, anchor_length), k)


def keyword_search(
    corpus: DataFrame,
    questions: DataFrame,
    text: Column,
    analyzer: Analyzer,
    k: int = DEFAULT_TOP_K,
    limits: Sequence[MetadataFilter] = (),
) -> DataFrame:
    """Return each question's top ``k`` rows by cover density, in a single pass over the corpus."""
    term_sets = anchor_on_longest_term(build_term_sets(questions, analyzer, limits))
    return best_matches(documents(corpus, text, analyzer, limits), term_sets, k, limits)


def bulk_keyword_search(
    corpus: DataFrame,
    questions: DataFrame,
    text: Column,
    analyzer: Analyzer,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the same result as ``keyword_search``, optimized for large numbers of questions.

    Uses extra passes to deduplicate term sets and texts and to search by the rarest terms.
    """
    # A set's terms identify it, so this wide key is derived where needed instead of carried along.
    shared_id = fingerprint(F.sort_array("terms"))
    query_mapping, docs = run_concurrently(
        corpus.sparkSession,
        lambda: build_term_sets(questions, analyzer).withColumn("shared_id", shared_id),
        lambda: deduplicate_documents(corpus, text, analyzer, k, as_text=True),
    )
    term_sets = query_mapping.select("terms").distinct()
    term_sets = materialize(
        term_sets.withColumn("query_id", F.monotonically_increasing_id())
    )
    tile_hits = _top_k_per_tile(
        docs,
        _filter_satisfiable(sort_terms_by_doc_frequency(term_sets, docs)),
        analyzer,
        k,
    )
    hits = _rank_top_k(tile_hits.withColumn("query_id", shared_id).drop("terms"), k)
    return fan_out_results(query_mapping, hits).select("query_id", F.inline("results"))


def relaxed_search(
    corpus: DataFrame,
    questions: DataFrame,
    text: Column,
    analyzer: Analyzer,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Search like ``keyword_search``, but drop terms from each question until a document matches.

    Unknown terms are dropped first, then the most frequent, one at a time; ``dropped`` lists them.
    The remaining terms are the longest rarest-first prefix contained in any one document, so a
    single join finds them without retrying each shorter question.
    """
    docs = materialize(documents(corpus, text, analyzer))
    sorted_sets = sort_terms_by_doc_frequency(
        build_term_sets(questions, analyzer), docs
    ).filter(F.size("terms") > 0)
    first_missing = F.get(F.array_except("terms", "lexemes"), 0)
    prefix_length = F.coalesce(
        F.array_position("terms", first_missing) - 1, F.size("terms")
    )
    max_prefix_lengths = (
        _join_on_anchor_terms(docs, sorted_sets.drop("unknown"), 1)
        .groupBy("query_id")
        .agg(F.max(prefix_length).cast("int").alias("n_kept"))
    )
    retained_terms = F.slice("terms", 1, F.col("n_kept"))
    dropped_terms = F.sort_array(
        F.concat("unknown", F.array_except("terms", retained_terms))
    )
    relaxed_sets = materialize(
        sorted_sets.join(max_prefix_lengths, "query_id").select(
            "query_id", retained_terms.alias("terms"), dropped_terms.alias("dropped")
        )
    )
    return best_matches(docs, relaxed_sets.drop("dropped"), k).join(
        relaxed_sets.drop("terms"), "query_id"
    )


def find_unmatched_term_sets(
    corpus: DataFrame, questions: DataFrame, text: Column, analyzer: Analyzer
) -> DataFrame:
    """Return ``terms, n_asks, unknown_terms`` for each term set that matches no document."""
    term_set_counts = (
        build_term_sets(questions, analyzer)
        .groupBy("terms")
        .agg(F.count("*").alias("n_asks"))
        .withColumn("query_id", fingerprint("terms"))
    )
    docs = deduplicate_documents(corpus, text, analyzer, k=1).drop("copies")
    sorted_sets = sort_terms_by_doc_frequency(term_set_counts, docs)
    all_known = F.size("unknown") == 0
    unmatched = sorted_sets.filter(~all_known).unionByName(
        _filter_unmatched_sets(docs, sorted_sets.filter(all_known))
    )
    return term_set_counts.join(unmatched.drop("terms"), "query_id").select(
        "terms", "n_asks", F.col("unknown").alias("unknown_terms")
    )


def _rank_top_k(scored: DataFrame, k: int) -> DataFrame:
    sort_order = order_by_score_desc("text_score")
    top_hits = top_k(scored, ["query_id"], sort_order, k)
    if "copies" in scored.columns:
        top_hits = top_k(
            top_hits.withColumn("id", F.explode("copies")), ["query_id"], sort_order, k
        )
    top_hits = top_hits.select("query_id", "id", "text_score")
    return with_rank(top_hits, quantize_score("text_score").desc(), "keyword_rank")


def _top_k_per_tile(
    docs: DataFrame, term_sets: DataFrame, analyzer: Analyzer, k: int
) -> DataFrame:
    """Return each term set's top ``k`` matches per bounded block of ``deduplicate_documents`` rows.

    Term sets are identified by ``terms`` alone. Documents are shuffled as text and analyzed within
    the tile, because entries are three times the size.
    """
    spark = docs.sparkSession
    n_doc_splits, n_set_splits = _compute_tile_grid(
        spark, docs.count(), term_sets.count()
    )
    analyze_tokens = analyzer.token_analysis()
    batch_rows = get_block_rows(spark)

    def replicate_to_tiles(
        df: DataFrame, first_tile: Column, stride: int, n_tiles: int
    ) -> DataFrame:
        tile = F.explode(
            F.sequence(first_tile, first_tile + stride * (n_tiles - 1), F.lit(stride))
        )
        replicated = df.select(
            *(F.col(name).alias(name) for name in df.columns), tile.alias("tile")
        )
        return replicated.repartition(
            max(parallelism(spark), n_doc_splits * n_set_splits), "tile"
        )

    def analyze_block(doc_block: pa.Table) -> pa.Table:
        offsets = range(
            0, len(doc_block) or 1, batch_rows
        )  # An empty block yields one empty batch.
        batches = (
            doc_block["tokens"].slice(offset, batch_rows).combine_chunks()
            for offset in offsets
        )
        return pa.table(
            {
                "id": doc_block["id"],
                "entries": pa.concat_arrays(list(analyze_tokens(batches))),
            }
        )

    def search_tile(doc_block: pa.Table, set_block: pa.Table) -> pa.Table:
        terms = set_block["terms"].combine_chunks()
        set_indices, doc_ids, scores = PostingBlock(
            analyze_block(doc_block)
        ).best_matches(terms, k)
        hits = doc_block.select(["id", "copies"]).take(
            pc.index_in(doc_ids, doc_block["id"].combine_chunks())
        )
        columns = [terms.take(set_indices), *hits.columns, scores]
        return pa.table(columns, ["terms", "id", "copies", "text_score"])

    hit_fields = [term_sets.schema["terms"], docs.schema["id"], docs.schema["copies"]]
    tiled_sets = replicate_to_tiles(
        term_sets.select("terms"),
        F.pmod(F.hash("terms"), n_set_splits) * n_doc_splits,
        1,
        n_doc_splits,
    )
    return (
        replicate_to_tiles(
            docs.drop("entries"),
            F.pmod(F.hash("id"), n_doc_splits),
            n_doc_splits,
            n_set_splits,
        )
        .select("tile", "id", "copies", tokens("text").alias("tokens"))
        .groupBy("tile")
        .cogroup(tiled_sets.groupBy("tile"))
        .applyInArrow(search_tile, StructType(hit_fields).add("text_score", "double"))
    )


def _compute_tile_grid(
    spark: SparkSession, n_docs: int, n_sets: int
) -> tuple[int, int]:
    """Return the document and term set split counts that bound tile size and use every core.

    Each side is replicated once per split of the other, so square tiles shuffle the fewest rows.
    """
    n_cores = spark.sparkContext.defaultParallelism
    n_doc_splits = n_docs // (_TILE_DOCS * get_block_rows(spark)) + 1
    n_set_splits = n_sets // (_TILE_SETS * get_block_rows(spark)) + 1
    ideal_doc_splits = round(math.sqrt(n_cores * n_docs / max(n_sets, 1)))
    n_doc_splits = max(n_doc_splits, min(ideal_doc_splits, n_cores // n_set_splits))
    return n_doc_splits, max(n_set_splits, n_cores // n_doc_splits)


def _filter_satisfiable(sorted_sets: DataFrame) -> DataFrame:
    return sorted_sets.filter(F.size("unknown") == 0).drop("unknown")


def _filter_unmatched_sets(docs: DataFrame, term_sets: DataFrame) -> DataFrame:
    """Return the term sets with no match, searching progressively larger document samples.

    A set is removed at its first match, so sets with many matches are eliminated by a small sample
    and their matches are never fully enumerated.
    """
    n_docs = docs.count()
    start = 0
    end = get_block_rows(docs.sparkSession)
    while start < n_docs:
        sample = docs.filter(F.pmod(F.xxhash64("id"), n_docs).between(start, end - 1))
        matched_ids = (
            _join_on_all_terms(sample, term_sets, _LOG_ANCHOR)
            .select("query_id")
            .distinct()
        )
        term_sets = materialize(term_sets.join(matched_ids, "query_id", "left_anti"))
        start, end = end, end * _SAMPLE_GROWTH_FACTOR
    return term_sets


def _join_on_all_terms(
    docs: DataFrame,
    term_sets: DataFrame,
    anchor_length: int,
    limits: Sequence[MetadataFilter] = (),
) -> DataFrame:
    """Join term sets to the documents that contain all their terms and pass the filters."""
    has_next_term = F.coalesce(
        F.array_contains("lexemes", F.get("terms", anchor_length)), F.lit(True)
    )
    has_all_terms = F.size(F.array_except("terms", "lexemes")) == 0
    return _join_on_anchor_terms(docs, term_sets, anchor_length, limits).filter(
        F.when(has_next_term, has_all_terms)
    )


def _join_on_anchor_terms(
    docs: DataFrame,
    term_sets: DataFrame,
    anchor_length: int,
    limits: Sequence[MetadataFilter] = (),
) -> DataFrame:
    """Join term sets on their first ``anchor_length`` terms to documents that pass the filters.

    If the term sets can be broadcast, documents are not shuffled. Otherwise only ids and anchor
    prefix hashes are shuffled, and each step joins back to the documents for their lexemes.
    """
    docs = docs.withColumns(
        {"lexemes": F.col("entries.lexeme"), "positions": F.col("entries.positions")}
    ).drop("entries")
    can_broadcast = fits_broadcast(term_sets)

    def join_on_anchor(
        candidates: DataFrame, anchor_lookup: DataFrame, condition: Column
    ) -> DataFrame:
        if can_broadcast:
            return candidates.join(F.broadcast(anchor_lookup), "_anchor").filter(
                condition
            )
        joined = salted_join(candidates, anchor_lookup, "_anchor", "id").filter(
            condition
        )
        return (
            joined.select("id", *anchor_lookup.columns)
            .join(docs, "id")
            .filter(condition)
        )

    candidates = docs.withColumn("_term", F.explode_outer("lexemes"))
    candidates = candidates.withColumn("_anchor", F.xxhash64("_term"))
    branches = (
        _build_anchor_branches(term_sets, anchor_length) if anchor_length > 1 else None
    )
    for _ in range(1, anchor_length):
        candidates = (
            join_on_anchor(candidates, branches, F.lit(True))
            .withColumn("_term", F.explode(F.coalesce("_next", "lexemes")))
            .filter(F.isnull("_next") | F.array_contains("lexemes", F.col("_term")))
            .withColumn("_anchor", F.xxhash64("_anchor", "_term"))
            .drop("_next")
        )
    return join_on_anchor(
        candidates,
        term_sets.withColumn("_anchor", _anchor(anchor_length)),
        admitted(limits),
    )


def _build_anchor_branches(term_sets: DataFrame, anchor_length: int) -> DataFrame:
    """Map each ``_anchor`` prefix to its possible ``_next`` terms, or null if there are too many."""
    transitions = (
        F.struct(_anchor(length).alias("_anchor"), _term(length).alias("term"))
        for length in range(1, anchor_length)
    )
    branches = term_sets.select(F.inline(F.array(*transitions))).distinct()
    next_terms = F.when(
        F.count("*") <= _MAX_LISTED_BRANCHES, F.collect_list("term")
    ).alias("_next")
    capped_branches = top_k(branches, ["_anchor"], ["term"], _MAX_LISTED_BRANCHES + 1)
    return materialize(capped_branches.groupBy("_anchor").agg(next_terms))


def _anchor(length: int) -> Column:
    """Hash a set's first ``length`` terms, chaining hashes as the document side of the join does."""
    prefix_hash = [_anchor(length - 1)] if length > 1 else []
    return F.xxhash64(*prefix_hash, _term(length - 1))


def _term(index: int) -> Column:
    """Return the term at ``index``. Shorter sets repeat their first, leaving matches unchanged."""
    return F.coalesce(F.get("terms", index), F.get("terms", 0))
