"""Classify URLs against pattern rules using only Spark SQL.

Each rule has a ``pattern`` in Adblock-style filter syntax, matched against the part of the URL
after ``://``. ``*`` matches any text and ``^`` matches a separator or the end. A leading ``||``
anchors the pattern to the host or a parent domain, and a trailing ``|`` anchors it to the end.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrank.llm.documents import row_as_struct
from twinrank.operators.joins import broadcast_if_small, broadcast_or_salted_join
from twinrank.runtime import materialize

ALLOW, BLOCK = "allow", "block"

# Pages that rarely contain useful training text.
BLOCKLIST_PATTERNS = (
    # Account, e-commerce and admin pages.
    *("/login^", "/logout^", "/signin^", "/signup^", "/password-reset^", "/wp-admin/"),
    *(
        "/wp-login.php",
        "/xmlrpc.php",
        "/cgi-bin/",
        "/cart^",
        "/checkout^",
        "^add-to-cart=",
    ),
    # Crawler traps and session-specific variants of other pages.
    *(
        "^sessionid=",
        "^phpsessid=",
        "^jsessionid=",
        "^replytocom=",
        "/search?",
        "/calendar/*?",
    ),
    # Advertising and redirects.
    *("||ads.", "||adserver.", "||tracker.", "/adclick^", "/banners/", "/redirect?"),
    # Gambling, pharmacy spam and adult content.
    *("^casino^", "^sportsbook^", "^viagra^", "^cialis^", "^porn^", "^xxx^", "^warez^"),
    # Binary files.
    *(
        ".exe|",
        ".apk|",
        ".iso|",
        ".zip|",
        ".torrent|",
        ".jpg|",
        ".png|",
        ".gif|",
        ".mp4|",
    ),
)

# Wildcard token added to every URL, used to index rules that have no complete literal token.
_ANY_URL = "*"
# A token is literal only if it is delimited on both sides within the pattern.
_LITERAL_TOKEN = r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"


def build_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build ASCII case-insensitive rules from ``pattern, verdict`` rows."""
    return patterns.select(
        F.col("pattern").alias("rule"),
        "pattern",
        "verdict",
        F.lit(False).alias("by_site"),
    )


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from ``host, path, verdict`` rows. These take precedence over pattern rules.

    A site rule matches its host and all subdomains, with ``path`` as a case-sensitive prefix.
    """
    site = F.concat(_ascii_lower("host"), "path")
    host_boundary = F.when(F.col("path") == "", "^").otherwise("")
    return sites.select(
        site.alias("rule"),
        F.concat(F.lit("||"), site, host_boundary).alias("pattern"),
        "verdict",
        F.lit(True).alias("by_site"),
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple[str, ...]], *columns: str
) -> DataFrame:
    """Create a small DataFrame of rules from literals, so that no Python worker is needed."""
    structs = (
        F.struct(*(F.lit(value).alias(c) for value, c in zip(row, columns)))
        for row in rows
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the applied ``rule``, its ``by_site`` flag and the ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end and is ASCII-lowercased.
    The path continues to ``?``, ``#`` or the end. Among matching rules, precedence goes to site
    rules, then the longest rule, then block rules, then the last in alphabetical order.

    Each rule is indexed by its literal token that occurs in the fewest input URLs. Joining on a
    URL's tokens yields its candidate rules, and only their regexes are evaluated.

    A URL that is null or has no ``://`` has an empty host and path. If no rule matches, ``rule``
    is null and the verdict is ``default``. Rules with a null pattern or verdict are ignored. All
    rows are returned, including duplicates. Input columns are preserved unless an added column
    has the same name.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    host, path, suffix = (
        F.regexp_extract(url, r"(?s)://([^/?#]*)([^?#]*)(.*)", group)
        for group in (1, 2, 3)
    )
    parsed = pages.select(
        row_as_struct(pages)
        .withField("host", _ascii_lower(host))
        .withField("path", path)
        .alias("row"),
        F.concat(_ascii_lower(host), path, suffix).alias("address"),
        F.spark_partition_id().alias("origin"),
    )
    token_array = F.regexp_extract_all(_ascii_lower("address"), F.lit("[a-z0-9]+"), 0)
    url_tokens = materialize(parsed.select("address").distinct()).withColumn(
        "token", F.explode(F.array_append(F.array_distinct(token_array), _ANY_URL))
    )
    precedence = F.struct(
        "by_site", F.length("rule").alias("length"), "verdict", "rule"
    )
    best_matches = materialize(
        broadcast_or_salted_join(
            url_tokens, materialize(index_rules(rules, url_tokens)), "token", "address"
        )
        .filter(F.regexp_like("address", "regex"))
        .groupBy("address")
        .agg(F.max(precedence).alias("winner"))
    )
    output_row = (
        F.col("row")
        .withField("rule", F.col("winner.rule"))
        .withField("by_site", F.coalesce("winner.by_site", F.lit(False)))
        .withField("verdict", F.coalesce("winner.verdict", F.lit(default)))
    )
    classified = broadcast_or_salted_join(
        parsed, best_matches, "address", "origin", "left"
    )
    return classified.select(output_row.alias("row")).select("row.*")


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct rule with its ``regex`` and its rarest ``token`` in ``url_tokens``."""
    literal_tokens = F.regexp_extract_all(
        _ascii_lower("pattern"), F.lit(_LITERAL_TOKEN), 0
    )
    rule_tokens = (
        rules.dropna(subset=["pattern", "verdict"])
        .select(
            "rule",
            "verdict",
            "by_site",
            "pattern",
            F.explode_outer(literal_tokens).alias("token"),
        )
        .fillna(_ANY_URL, ["token"])
    )
    vocabulary = broadcast_if_small(rule_tokens.select("token").distinct())
    frequencies = (
        url_tokens.groupBy("token").count().join(vocabulary, "token", "left_semi")
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return (
        rule_tokens.join(frequencies, "token", "left")
        .groupBy(
            "rule",
            "verdict",
            "by_site",
            _pattern_to_regex(F.col("pattern")).alias("regex"),
        )
        .agg(F.min_by("token", sort_key).alias("token"))
    )


def _pattern_to_regex(pattern: Column) -> Column:
    """Escape all punctuation, then translate filter wildcards and anchors to regex syntax."""
    regex = F.regexp_replace(pattern, r"\p{Punct}", r"\\$0")
    for syntax, replacement in (
        (r"\\\*", ".*"),
        (r"\\\^", r"(?:[^A-Za-z0-9_.%-]|\\z)"),
        (r"\A\\\|\\\|", r"\\A(?:[^/?#]*\\.)?"),
        (r"\\\|\z", r"\\z"),
    ):
        regex = F.regexp_replace(regex, syntax, replacement)
    return F.concat(F.when(F.col("by_site"), "(?s)").otherwise("(?si)"), regex)


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
