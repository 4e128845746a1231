"""English Snowball (Porter2) stemmer for lowercase alphanumeric tokens.

Follows M. F. Porter, "Snowball: a language for stemming algorithms" (2001). R1 is the region of a
word after its first vowel-consonant pair, and R2 is the region after the next such pair. A ``y``
that acts as a consonant is marked as ``Y`` while the rules are applied.
"""

import re
from collections.abc import Iterable

# Exception lists: irregular words, and words that are left unchanged after plural removal.
IRREGULAR = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
    "sky": "sky",
    "news": "news",
    "howe": "howe",
    "atlas": "atlas",
    "cosmos": "cosmos",
    "bias": "bias",
    "andes": "andes",
}
INVARIANT = {
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
}

# Suffix tables for steps 2, 3 and 4 of the algorithm.
COMPOUND_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
DERIVED_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
RESIDUAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)
# Suffixes that match only when preceded by one of the given letters.
REQUIRED_PRECEDING_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}

_VOWEL = re.compile("[aeiouy]")
_CONSONANT_Y = re.compile("(^|[aeiouy])y")
_BEFORE_R1 = re.compile("gener|commun|arsen|[^aeiouy]*[aeiouy]+[^aeiouy]|.*")
_BEFORE_R2 = re.compile("[^aeiouy]*[aeiouy]+[^aeiouy]|.*")
_SHORT_SYLLABLE = re.compile("(^[aeiouy][^aeiouy]|[^aeiouy][aeiouy][^aeiouywxY])$")
_DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")


def stem(word: str) -> str:
    """Reduce a word to its stem, so that ``heated`` and ``heating`` both become ``heat``."""
    if len(word) <= 2 or word in IRREGULAR:
        return IRREGULAR.get(word, word)
    word = _CONSONANT_Y.sub(r"\1Y", word)
    r1 = _BEFORE_R1.match(word).end()
    r2 = _BEFORE_R2.match(word, r1).end()
    word = _drop_plural(word)
    if word in INVARIANT:
        return word
    word = _drop_participle(word, r1)
    if len(word) > 2 and word[-1] in "yY" and not _VOWEL.match(word[-2]):
        word = word[:-1] + "i"
    word = _replace_suffix(word, COMPOUND_SUFFIXES, r1)
    word = _replace_suffix(word, DERIVED_SUFFIXES, r2 if word.endswith("ative") else r1)
    word = _replace_suffix(word, RESIDUAL_SUFFIXES, r2)
    return _drop_last_letter(word, r1, r2).replace("Y", "y")


def _split_longest_suffix(word: str, suffixes: Iterable[str]) -> tuple[str, str]:
    suffix = max(filter(word.endswith, suffixes), key=len, default="")
    return word.removesuffix(suffix), suffix


def _drop_plural(word: str) -> str:
    base, suffix = _split_longest_suffix(word, ("sses", "ied", "ies", "us", "ss", "s"))
    if suffix == "sses":
        return base + "ss"
    if suffix in ("ied", "ies"):
        return base + ("i" if len(base) > 1 else "ie")
    return base if suffix == "s" and _VOWEL.search(base[:-1]) else word


def _drop_participle(word: str, r1: int) -> str:
    base, suffix = _split_longest_suffix(
        word, ("eed", "eedly", "ed", "edly", "ing", "ingly")
    )
    if suffix.startswith("eed"):
        return base + "ee" if len(base) >= r1 else word
    if not suffix or not _VOWEL.search(base):
        return word
    if base.endswith(_DOUBLES):
        return base[:-1]
    is_short = len(base) == r1 and _SHORT_SYLLABLE.search(base)
    return base + "e" if is_short or base.endswith(("at", "bl", "iz")) else base


def _replace_suffix(word: str, replacements: dict[str, str], region_start: int) -> str:
    base, suffix = _split_longest_suffix(word, replacements)
    if not suffix or len(base) < region_start:
        return word
    if (
        suffix in REQUIRED_PRECEDING_LETTERS
        and base[-1] not in REQUIRED_PRECEDING_LETTERS[suffix]
    ):
        return word
    return base + replacements[suffix]


def _drop_last_letter(word: str, r1: int, r2: int) -> str:
    base = word[:-1]
    if word.endswith(("e", "ll")) and len(base) >= r2:
        return base
    if word.endswith("e") and len(base) >= r1 and not _SHORT_SYLLABLE.search(base):
        return base
    return word
