"""Tests for licence scanning against a brute-force match of every signature and detection pair."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import rows
from twinrank.llm.license_scan import scan_licenses
from twinrank.llm.license_signatures import SIGNATURES, Priority, Signature

# These notices are synthetic test data and do not license anything.
BSD = "Redistribution and use in source and binary forms, with or without modification"
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "GNU Lesser General Public License": ["lgpl"],
    "GNU Lesser General\n * Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License v3.0 or later": ["agpl-3.0-or-later"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 "
    "of the License, or (at your option) any later version": ["gpl-2.0-or-later"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "CC BY-NC-SA 4.0, or else the ISC licence": ["cc-by-nc-sa-4.0", "isc"],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "© 2020. Tous droits réservés.": ["proprietary"],
    BSD: ["bsd"],
    f"{BSD} {generate_text(1, 60)}. Neither the name of": ["bsd-3-clause"],
    f"{BSD} {generate_text(1, 60)}. All advertising {generate_text(2, 25)} Neither the name of": [
        "bsd-4-clause"
    ],
    "Please submit license plates; mit licenses; ÉMIT LICENSE": [],
}


def detections_by_brute_force(text: str) -> list[tuple]:
    lowercased = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = " " + " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))
    detections = []
    for index, signature in enumerate(SIGNATURES):
        pattern = re.sub("[<>]", "", signature.pattern).replace("_", "[^ ]+")
        for match in re.finditer(f" (?:{pattern})(?= |$)", words):
            first, last = (
                words.count(" ", 0, match.start()),
                words.count(" ", 0, match.end()) - 1,
            )
            detections.append((first, last, index, signature.priority))

    def is_suppressed(first: int, last: int, index: int, priority: int) -> bool:
        return any(
            (p > priority and a <= last and b >= first)
            or (
                p == priority
                and a <= first
                and b >= last
                and (a - b, i) < (first - last, index)
            )
            for a, b, i, p in detections
        )

    return sorted(
        (*detection[:3], is_suppressed(*detection)) for detection in detections
    )


def test_keeps_most_specific_label(spark):
    scanned_df = scan_licenses(documents(spark, enumerate(NOTICES)))
    assert dict(rows(scanned_df.select("text", "licenses.labels"))) == NOTICES


def test_prefilter_and_local_suppression_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(list(NOTICES), k=count)) for count in (1, 2, 3, 5, 8, 60)
    ]
    texts.append("gnu lesser general public license v3 " * 200)
    detections_df = scan_licenses(documents(spark, enumerate(texts))).selectExpr(
        "doc_id", "inline(licenses.detections)"
    )
    by_doc = enumerate(map(detections_by_brute_force, texts))
    expected = [
        (doc_id, *detection)
        for doc_id, detections in by_doc
        for detection in detections
    ]
    assert rows(detections_df.drop("label", "priority", "confidence")) == expected


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    chars = [*map(chr, range(256)), "\u0130", "\u2028", "\u212a", "😀"]
    docs = documents(spark, enumerate(f"MIT{char}License" for char in chars))
    scanned_df = scan_licenses(docs).select(
        "doc_id", "licenses.n_words", "licenses.labels"
    )
    assert rows(scanned_df) == [
        (
            (doc_id, 2, ["mit"])
            if char.isascii() and not char.isalnum()
            else (doc_id, 1, [])
        )
        for doc_id, char in enumerate(chars)
    ]


def test_word_regex_uses_no_character_ranges(spark, capsys):
    scan_licenses(documents(spark, [(1, "text")])).explain()
    char_classes = re.findall(r"\[\^\\x00[^\]]*\]", capsys.readouterr().out)
    assert char_classes
    assert not any("-" in char_class for char_class in char_classes)


def test_keyword_alone_does_not_trigger_word_indexing(spark, monkeypatch):
    as_row = Signature.as_row
    # Inject an invalid regex so that running any rule on the indexed words fails.
    monkeypatch.setattr(
        Signature, "as_row", lambda *args: as_row(*args) | {"regex": "("}
    )
    texts = [
        "Only for general use.",
        "Wir fahren mit dem Zug.",
        "A license for beer",
        None,
        "",
    ]
    scanned_df = scan_licenses(documents(spark, enumerate(texts)))
    assert rows(scanned_df.select("licenses.detections")) == [([],)] * len(texts)


@pytest.mark.parametrize(
    ("pattern", "text", "n_found"),
    [
        ("<own> terms", "own terms", 1),
        ("<own> _ terms", "(OWN İİ\n\nTerms)", 1),
        ("<own> terms|<own> rules", "our own rules apply", 1),
        ("<own> Übereinkunft", "OWN Übereinkunft, own übereinkunft", 1),
        ("<own> l.sans", "own LİSANS", 1),
        (r"<own> \p{Lu}", "own É", 1),
        ("<own> work", "own wor\u212a", 0),
    ],
)
def test_prefilter_preserves_custom_signature_matches(spark, pattern, text, n_found):
    docs = documents(spark, [(1, text)])
    scanned_df = scan_licenses(docs, [Signature("own", pattern, Priority.NAME)])
    assert rows(scanned_df.select(F.size("licenses.detections"))) == [(n_found,)]


def test_every_keyword_is_a_required_whole_word():
    assert len(SIGNATURES) > 200
    for signature in SIGNATURES:
        top_level_pattern, n_groups = signature.pattern, 1
        while n_groups:
            top_level_pattern, n_groups = re.subn(
                r"\([^()]*\)[?]?", " ", top_level_pattern
            )
        assert f"<{signature.keyword}>" in top_level_pattern.split(), signature


def test_handles_edge_case_rows_and_many_detections(spark):
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, "under MIT license; " * 20_000)])
    scanned_df = scan_licenses(docs.withColumn("licenses", F.lit(0))).select(
        "doc_id", "licenses.*"
    )
    actual = rows(scanned_df.select("doc_id", "n_words", F.size("detections"), "score"))
    assert len(actual) == len(EDGE_CASE_ROWS) + 1
    assert {(1, 60_000, 20_000, 0.5), (901, 0, 0, 0.0), (904, 60_000, 0, 0.0)} <= set(
        actual
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_signature_without_keyword_raises(spark):
    with pytest.raises(ValueError, match="keyword"):
        scan_licenses(
            documents(spark, []), [Signature("own", "own terms", Priority.NAME)]
        )
