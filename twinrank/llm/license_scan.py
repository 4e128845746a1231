"""Detect licence statements with ordered signature rules, using only Spark SQL functions."""

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinrank.functions.columns import let
from twinrank.llm.documents import text_or_empty
from twinrank.llm.license_signatures import SIGNATURES, Signature

# A word is a run of digits, letters and non-ASCII characters. Separators are listed individually
# because Java checks listed characters with one table lookup but makes a separate call per range.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
_RULES_SCHEMA = (
    "array<struct<rule: int, label: string, keyword: string, screen: string, regex: string, "
    "priority: int, confidence: double>>"
)


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Add ``licenses``: a struct of ``n_words``, ``detections``, ``labels`` and ``score``.

    Signatures match word sequences, with A-Z lowercased and separators ignored. A signature is
    evaluated only if its keyword is one of the text's words. Each detection has ``first_word``
    and ``last_word`` (zero-based), ``label``, ``priority``, ``confidence`` and ``suppressed``. It
    is suppressed if a higher-priority detection overlaps it or an equal-priority one contains it;
    ties on identical spans go to the earlier signature. ``labels`` holds the sorted, distinct
    labels of the unsuppressed detections, and ``score`` is their highest confidence, or 0.

    Each row is scanned independently and in full, without a shuffle. A null or empty text has no
    words and no detections. An existing ``licenses`` column is replaced; others pass through.
    """
    rule_rows = [
        signature.as_row(rule_id) for rule_id, signature in enumerate(signatures)
    ]
    rules = F.from_json(F.lit(json.dumps(rule_rows)), _RULES_SCHEMA)
    keywords = F.array_distinct(rules["keyword"])

    def scan(words: Column) -> Column:
        matched_keywords = F.array_intersect(words, keywords)
        candidate_rules = let(
            matched_keywords, lambda found: _prefilter_rules(words, found, rules)
        )
        detections = let(candidate_rules, _match_rules)
        return let(
            detections,
            lambda found: _summarize_detections(F.size(words).cast("bigint"), found),
        )

    # Full Unicode lowercasing is faster, preserves word boundaries and can only add keyword hits.
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD), 0)
    return docs.withColumn("licenses", let(words, scan))


def _prefilter_rules(words: Column, keywords: Column, rules: Column) -> Column:
    """Return the rules whose keyword is in ``keywords`` and whose ``screen`` regex matches.

    Many keywords are common words, so most texts that contain one have no licence statement.
    Prefiltering lets those texts skip word indexing, which costs more than all other steps.
    """
    keyword_rules = F.filter(
        rules, lambda rule: F.array_contains(keywords, rule["keyword"])
    )
    padded_text = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))

    def apply_prefilter(text: Column) -> Column:
        return F.filter(keyword_rules, lambda rule: F.regexp_like(text, rule["screen"]))

    return F.when(F.size(keywords) > 0, let(padded_text, apply_prefilter)).otherwise(
        F.array()
    )


def _match_rules(rules: Column) -> Column:
    """Match ``rules`` against the text's words, each tagged as ``word#index``."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(_WORD), 0)
    indexed_words = F.transform(
        words, lambda word, i: F.concat(F.lit(" "), word, F.lit("#"), i)
    )

    def match_rule(text: Column, rule: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(text, rule["regex"], 0),
            lambda match: F.struct(
                F.regexp_extract(match, r"#(\d+)", 1)
                .cast("bigint")
                .alias("first_word"),
                F.substring_index(match, "#", -1).cast("bigint").alias("last_word"),
                *(
                    rule[name].alias(name)
                    for name in ("rule", "label", "priority", "confidence")
                ),
            ),
        )

    def match_all_rules(text: Column) -> Column:
        return F.sort_array(
            F.flatten(F.transform(rules, lambda rule: match_rule(text, rule)))
        )

    detections = let(
        let(F.array_join(indexed_words, ""), match_all_rules), _with_suppression
    )
    return F.when(F.size(rules) > 0, detections).otherwise(F.array())


def _with_suppression(found: Column) -> Column:
    """Add a ``suppressed`` flag to each detection; ``found`` must be sorted by ``first_word``.

    Matches of the same rule never overlap, so overlapping detections lie within a bounded
    distance in the array. This keeps the cost linear for texts with very many detections.
    """
    max_span = F.array_max(
        F.transform(found, lambda d: d["last_word"] - d["first_word"] + 1)
    )
    radius = F.least(
        max_span * F.size(F.array_distinct(found["rule"])), F.size(found)
    ).cast("int")

    def flag_suppressed(detection: Column, index: Column, distance: Column) -> Column:
        window = F.slice(
            found, F.greatest(index - distance, F.lit(0)) + 1, 2 * distance + 1
        )
        return detection.withField(
            "suppressed", F.exists(window, lambda d: _suppresses(d, detection))
        )

    return let(
        radius, lambda r: F.transform(found, lambda d, i: flag_suppressed(d, i, r))
    )


def _suppresses(other: Column, detection: Column) -> Column:
    first = detection["first_word"]
    last = detection["last_word"]
    overlaps = (other["first_word"] <= last) & (other["last_word"] >= first)
    contains = (other["first_word"] <= first) & (other["last_word"] >= last)
    is_longer = other["last_word"] - other["first_word"] > last - first
    subsumes = contains & (is_longer | (other["rule"] < detection["rule"]))
    return (overlaps & (other["priority"] > detection["priority"])) | (
        subsumes & (other["priority"] == detection["priority"])
    )


def _summarize_detections(n_words: Column, detections: Column) -> Column:
    unsuppressed = F.filter(detections, lambda d: ~d["suppressed"])
    return F.struct(
        n_words.alias("n_words"),
        detections.alias("detections"),
        F.array_sort(F.array_distinct(unsuppressed["label"])).alias("labels"),
        F.coalesce(F.array_max(unsuppressed["confidence"]), F.lit(0.0)).alias("score"),
    )
