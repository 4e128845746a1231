"""URL rules, against trying every rule on every URL. All addresses are made up for the test."""

import itertools
import random
import re

from pyspark.sql import functions as F

from tests.support import make_df, rows
from twinrank.llm.queries import SITE_RULES
from twinrank.llm.url_filter import (
    index_rules,
    classify_urls,
    build_pattern_rules,
    build_site_rules,
)

PAGES_SCHEMA = "page_id bigint, url string"
PATTERNS_SCHEMA = "pattern string, verdict string"


def matches_pattern(pattern: str, address: str) -> bool:
    wildcard_regexes = {"*": ".*", "^": r"(?:[^\w.%-]|\Z)"}
    body = pattern.removeprefix("||").removesuffix("|")
    start_anchor = r"\A(?:[^/?#]*\.)?" if pattern.startswith("||") else ""
    end_anchor = r"\Z" if pattern.endswith("|") else ""
    regex = (
        start_anchor
        + "".join(wildcard_regexes.get(char, re.escape(char)) for char in body)
        + end_anchor
    )
    return bool(re.search(regex, address, re.IGNORECASE | re.ASCII))


def test_site_rules_handle_edge_case_urls(spark, either_plan):
    cases = [
        (
            "https://WWW.Example.COM/en/a?b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
        ("http://example.com/EN/login", "example.com", "/EN/login", "com/"),
        ("http://example.com?x=/en/", "example.com", "", None),
        ("http://example.com:80/en/", "example.com:80", "/en/", None),
        (
            "http://net/es/\n" + "x" * 200_000,
            "net",
            "/es/\n" + "x" * 200_000,
            "net/es/",
        ),
        ("http://a.org/?to=http://a.net/es/", "a.org", "/", None),
        ("http://a.org/a.net/es/", "a.org", "/a.net/es/", None),
        ("http://É.org/Login?x", "É.org", "/Login", "/login^"),
        ("example.com/en/", "", "", None),
        ("", "", "", None),
        *[(None, "", "", None)] * 40,
    ]
    rules = build_site_rules(
        make_df(spark, "host string, path string, verdict string", SITE_RULES)
    )
    rules = rules.unionByName(
        build_pattern_rules(make_df(spark, PATTERNS_SCHEMA, [("/login^", "block")]))
    )
    verdicts = {host + path: verdict for host, path, verdict in SITE_RULES}
    verdicts |= {None: "allow", "/login^": "block"}
    pages = make_df(spark, PAGES_SCHEMA, [(None, url) for url, *_ in cases]).withColumn(
        "address", F.lit(7)
    )
    classified_df = classify_urls(pages, rules).select(
        "url", "host", "path", "rule", "verdict", "address"
    )
    expected = [(*case, verdicts[case[3]], 7) for case in cases]
    assert sorted(rows(classified_df), key=str) == sorted(expected, key=str)


def test_token_index_matches_brute_force(spark, either_plan):
    rng = random.Random(0)
    parts = ["ad", "ads", "Shop", "x1", "/", "/", ".", "-", "?", "(", "\\", "é"]
    addresses = ["h.ad/" + "".join(rng.choices(parts, k=7)) for _ in range(300)]
    bodies = ("".join(rng.choices([*parts, "*", "^", "^"], k=4)) for _ in range(150))
    templates = ["{}", "{}|", "||ad/{}"]
    patterns = {
        template.format(body) for body, template in itertools.product(bodies, templates)
    }
    rules = make_df(
        spark,
        PATTERNS_SCHEMA,
        [*((pattern, "block") for pattern in patterns), (None, "block")],
    )
    pages = make_df(
        spark, PAGES_SCHEMA, enumerate("http://" + address for address in addresses)
    )

    def find_longest_matching_pattern(address: str) -> str | None:
        matches = (pattern for pattern in patterns if matches_pattern(pattern, address))
        return max(matches, key=lambda pattern: (len(pattern), pattern), default=None)

    classified_df = classify_urls(pages, build_pattern_rules(rules)).select(
        "page_id", "rule"
    )
    assert rows(classified_df) == list(
        enumerate(map(find_longest_matching_pattern, addresses))
    )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    patterns = [("/common/rare/unseen", "block"), ("ad*", "block")]
    tokens = make_df(spark, "token string", [("common",), ("common",), ("rare",)])
    index = index_rules(
        build_pattern_rules(make_df(spark, PATTERNS_SCHEMA, patterns)), tokens
    )
    assert rows(index.select("rule", "token")) == [
        ("/common/rare/unseen", "rare"),
        ("ad*", "*"),
    ]


def test_handles_empty_pages_and_rules(spark):
    empty_rules = build_pattern_rules(make_df(spark, PATTERNS_SCHEMA, []))
    assert classify_urls(make_df(spark, PAGES_SCHEMA, []), empty_rules).isEmpty()
    classified_df = classify_urls(
        make_df(spark, PAGES_SCHEMA, [(1, "a://b")]), empty_rules, "block"
    )
    assert rows(classified_df.select("verdict")) == [("block",)]
