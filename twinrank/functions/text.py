"""String expressions shared by full-text search, any-word search and the audits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = r"[\p{L}\p{N}]+"
_WORD = r"\P{IsWhite_Space}+"
_OUTER_SPACE = r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"


def coalesce_to_empty(text: Column | str) -> Column:
    """Cast to string and replace null with an empty string."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string"), F.lit(""))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes plain spaces."""
    return F.regexp_replace(text, _OUTER_SPACE, "")


def search_text(title: Column | str, body: Column | str) -> Column:
    """Concatenate title and body with a space for full-text search; null if either is null."""
    return F.concat(title, F.lit(" "), body)


def tokens(text: Column | str) -> Column:
    """Lowercase the text and extract its Unicode alphanumeric tokens in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(_TOKEN), 0)


def words(text: Column | str) -> Column:
    """Lowercase the text and split it on Unicode whitespace, preserving punctuation."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def normalize_question(question: Column | str) -> Column:
    """Lowercase a question, replace parentheses with spaces and remove question marks."""
    return F.translate(F.lower(question), "()?", "  ")
