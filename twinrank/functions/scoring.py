"""Relevance scoring: cover density ranking for text search and reciprocal rank fusion (RRF)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from twinrank.functions.columns import let

# Score of a cover that contains only query terms.
COVER_WEIGHT = 0.1
# Scores and distances are compared at nine decimals so that summation order cannot affect ties.
SCORE_SCALE = 1e9


def quantize_score(score: Column | str) -> Column:
    """Scale a score by 1e9 and round it to an integer for use as a sort key."""
    column = F.col(score) if isinstance(score, str) else score
    return F.floor(column * SCORE_SCALE + 0.5)


def reciprocal_rank(
    rank: Column, constant: Column | int, weight: Column | float = 1.0
) -> Column:
    """Return one ranking's contribution to the RRF score, or 0 if the row is not ranked."""
    return F.coalesce(F.lit(weight) / (rank + constant), F.lit(0.0))


def cover_density(term_positions: Column) -> Column:
    """Compute a match's cover density score as ``struct<n_covers, text_score>``.

    A cover is a minimal span containing every query term. Each cover contributes
    ``0.1 / (1 + number of non-matching positions in it)`` (Clarke, Cormack and Tudhope, 2000).
    ``term_positions`` must contain one non-empty position list per term.
    """

    def compute_score(position_lists: Column) -> Column:
        hits = F.flatten(position_lists)
        n_terms = F.size(position_lists)
        n_hits = F.size(hits)
        n_unmatched = F.array_max(hits) - F.array_min(hits) + 1 - n_terms
        return (
            F.when(n_terms == 1, _cover_struct(n_hits, n_hits * COVER_WEIGHT))
            .when(
                n_hits == n_terms,
                _cover_struct(F.lit(1), COVER_WEIGHT / (n_unmatched + 1)),
            )
            .otherwise(
                let(
                    _sort_hits(position_lists),
                    lambda ordered: _scan_covers(ordered, n_terms),
                )
            )
        )

    return let(term_positions, compute_score)


def _cover_struct(count: Column, score: Column) -> Column:
    return F.struct(count.cast("bigint").alias("n_covers"), score.alias("text_score"))


def _sort_hits(position_lists: Column) -> Column:
    def tag_with_term(positions: Column, term: Column) -> Column:
        return F.transform(
            positions, lambda pos: F.struct(pos.alias("at"), term.alias("term"))
        )

    return F.sort_array(F.flatten(F.transform(position_lists, tag_with_term)))


def _scan_covers(hits: Column, n_terms: Column) -> Column:
    """Count and score covers in one pass, tracking the 1-based index of each term's latest hit.

    A hit ends a cover when its term was the least recently seen and all terms have now been seen.
    The cover starts at the latest hit of the term that is then the least recently seen.
    """

    def build_state(latest: Column, covers: Column) -> Column:
        return F.struct(latest.alias("latest"), covers.alias("covers"))

    def merge_hit(acc: Column, hit: Column) -> Column:
        last_seen, covers = acc["latest"], acc["covers"]
        hit_idx = F.array_max(last_seen) + 1

        def update_state(latest: Column) -> Column:
            start_idx = F.array_min(latest)
            n_unmatched = (
                hit["at"] - F.get(hits, start_idx - 1)["at"] - (hit_idx - start_idx)
            )
            updated_covers = _cover_struct(
                covers["n_covers"] + 1,
                covers["text_score"] + COVER_WEIGHT / (n_unmatched + 1),
            )
            ends_cover = (start_idx > 0) & (
                F.get(last_seen, hit["term"]) == F.array_min(last_seen)
            )
            return build_state(
                latest, F.when(ends_cover, updated_covers).otherwise(covers)
            )

        return let(
            F.transform(
                last_seen,
                lambda old, term: F.when(term == hit["term"], hit_idx).otherwise(old),
            ),
            update_state,
        )

    initial_state = build_state(
        F.array_repeat(F.lit(0), n_terms), _cover_struct(F.lit(0), F.lit(0.0))
    )
    return F.aggregate(hits, initial_state, merge_hit)["covers"]
