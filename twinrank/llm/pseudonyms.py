"""Replace personally identifiable information (PII) with keyed, format-preserving pseudonyms."""

import ipaddress
import re
import unicodedata
from collections.abc import Callable, Iterable
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinrank.llm.batches import SCAN_BYTES, matching_rows, sliced_udf
from twinrank.llm.documents import text_or_empty
from twinrank.llm.feistel import Permutation

MIN_KEY_BYTES = 16
_FIRST_DAY = date(1900, 1, 1)
_END_DAY = date(2100, 1, 1)
_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]
# Valid values for IPv4 octets and IPv6 groups, keyed by digit count, and for each field of
# a US social security number.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_GROUPS = {0: range(1)} | {
    n_digits: range(16 ** (n_digits - 1), 16**n_digits) for n_digits in range(1, 5)
}
_SSN_FIELDS = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000))
# Lazily populated cache, keyed by the block's first code point and the Unicode category.
_ALPHABETS: dict[tuple[int, str], str] = {}


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace the PII in ``text`` with pseudonyms and record their spans in ``pii``.

    Each value is validated, then permuted among the valid values of its format:

    - ``card`` numbers pass the Luhn check and ``iban`` accounts the mod-97 check, and so do their
      pseudonyms. Any other card-length ``number`` still fails the Luhn check afterwards.
    - A ``date`` is a calendar day from 1900 to 2099; ambiguous dates with slashes are month-first.
    - ``ssn``, ``ip`` and ``phone`` numbers keep their ranges, widths and punctuation. An IPv6
      address must have at least three non-zero groups, and its zero groups are preserved.
    - A ``mac`` address is six colon-separated pairs of hex digits.
    - An ``email`` address keeps its structure, script and top-level domain.

    Equal values get equal pseudonyms across documents, regardless of punctuation, and no value
    maps to itself. Spans are ``kind, start, end``, with code point offsets into the new text.

    Rows are processed independently, without a shuffle or a lookup table. Null, empty and PII-free
    texts are unchanged and have no spans. Other columns pass through; an existing ``pii`` column
    is overwritten. Anyone with ``key`` can recover the values using ``depseudonymize``.
    """
    return _rewrite_documents(docs, Permutation(key))


def depseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymize``. Date formatting may differ, and hex digits may be lowercased."""
    return _rewrite_documents(docs, Permutation(key, step=-1))


def rewrite_text(
    text: str, permutation: Permutation
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with its PII permuted, and a ``(kind, start, end)`` span per replacement."""
    parts, spans, read_pos, write_pos = [], [], 0, 0
    for start in _find_candidate_starts(text):
        candidates = [
            (match.end(), *replacement)
            for pattern, replace in (_FORMATS if start >= read_pos else ())
            if (match := pattern.match(text, start))
            and (replacement := replace(match, permutation))
        ]
        if candidates:
            end, kind, pseudonym = max(candidates)
            parts += [text[read_pos:start], pseudonym]
            read_pos, write_pos = end, write_pos + start - read_pos + len(pseudonym)
            spans.append((kind, write_pos - len(pseudonym), write_pos))
    return "".join(parts) + text[read_pos:], spans


def _find_candidate_starts(text: str) -> list[int]:
    """Find possible PII start offsets with a few fast scans instead of one scan per format."""
    emails = _EMAIL_LOCAL_PART.finditer(text) if "@" in text else ()
    hex_groups = _FIRST_GROUP.finditer(text) if _INNER_GROUP.search(text) else ()
    return sorted(
        {
            match.start()
            for match in (*_NUMBER_START.finditer(text), *emails, *hex_groups)
        }
    )


def _rewrite_documents(docs: DataFrame, permutation: Permutation) -> DataFrame:
    if len(permutation.key) < MIN_KEY_BYTES:
        raise ValueError(f"The key needs at least {MIN_KEY_BYTES} bytes.")

    def rewrite_texts(texts: pa.Array) -> pa.Array:
        """Rewrite a batch, using null for unchanged texts to avoid sending them back to Spark."""
        results: list[tuple] = [(None, [])] * len(texts)
        for row, text in matching_rows(texts, f"[0-9@]|{_INNER_GROUP.pattern}"):
            rewritten, spans = rewrite_text(text, permutation)
            if spans:
                results[row] = (rewritten, spans)
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        return pa.array(
            results, pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})
        )

    output_schema = (
        "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    result_col = sliced_udf(rewrite_texts, output_schema, SCAN_BYTES)(text_or_empty())
    return docs.withColumn("pii", result_col).withColumns(
        {"text": F.coalesce("pii.text", "text"), "pii": F.col("pii.spans")}
    )


def _fill_template(
    template: str, symbols: Iterable[str], slot_pattern: str = "[0-9]"
) -> str:
    """Replace each ``slot_pattern`` match with the next symbol, preserving punctuation."""
    remaining = iter(symbols)
    return re.sub(slot_pattern, lambda _: next(remaining), template)


def _permute_alphanumerics(value: str, permutation: Permutation, tweak: str) -> str:
    """Jointly permute the letters and digits of a value, each within its own alphabet."""
    symbols = [symbol for symbol in value if _alphabet(symbol)]
    permuted = iter(
        permutation.of_symbols(symbols, list(map(_alphabet, symbols)), tweak)
    )
    return "".join(next(permuted) if _alphabet(symbol) else symbol for symbol in value)


def _alphabet(symbol: str) -> str:
    """Return the alphanumerics in the symbol's Unicode category and block of 128 code points."""
    if not symbol.isalnum():
        return ""
    start, category = cache_key = ord(symbol) & -128, unicodedata.category(symbol)
    if cache_key not in _ALPHABETS:
        block = map(chr, range(start, start + 128))
        _ALPHABETS[cache_key] = "".join(
            char for char in block if unicodedata.category(char) == category
        )
    return _ALPHABETS[cache_key]


def _permute_email(match: re.Match, permutation: Permutation) -> tuple[str, str] | None:
    address = re.sub(
        "[A-Z]", lambda upper_match: upper_match[0].lower(), match["address"]
    )
    permuted = _permute_alphanumerics(address, permutation, "email")
    cased = (
        new.upper() if "A" <= old <= "Z" else new
        for old, new in zip(match[0], permuted)
    )
    return ("email", "".join(cased) + match["suffix"]) if permuted != address else None


def _permute_iban(match: re.Match, permutation: Permutation) -> tuple[str, str] | None:
    def with_check_digits(country: str, account: str) -> str:
        number = int(
            "".join(str(int(symbol, 36)) for symbol in f"{account}{country}00")
        )
        return f"{country}{98 - number % 97:02}{account}"

    # The match may include a following word, so also try shorter prefixes.
    groups = match[0].split(" ")
    for count in range(len(groups), 0, -1):
        iban = "".join(groups[:count])
        if 15 <= len(iban) <= 34 and with_check_digits(iban[:2], iban[4:]) == iban:
            permuted = with_check_digits(
                iban[:2], _permute_alphanumerics(iban[4:], permutation, iban[:2])
            )
            return "iban", _fill_template(
                match[0], permuted + "".join(groups[count:]), "[0-9A-Z]"
            )
    return None


def _permute_card(match: re.Match, permutation: Permutation) -> tuple[str, str]:
    def compute_luhn_checksum(digits: str) -> int:
        doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
        return (sum(map(int, digits[::-2])) + sum(doubled)) % 10

    digits = re.sub("[^0-9]", "", match[0])
    checksum = compute_luhn_checksum(digits)
    payload = _permute_alphanumerics(digits[:-1], permutation, f"card {checksum}")
    check_digit = (checksum - compute_luhn_checksum(payload + "0")) % 10
    return "number" if checksum else "card", _fill_template(
        match[0], f"{payload}{check_digit}"
    )


def _permute_ssn(match: re.Match, permutation: Permutation) -> tuple[str, str] | None:
    fields = [int(field) for field in match[0].split("-")]
    if not all(
        field in valid_values for field, valid_values in zip(fields, _SSN_FIELDS)
    ):
        return None
    return "ssn", "{:03}-{:02}-{:04}".format(
        *permutation.of_symbols(fields, _SSN_FIELDS, "ssn")
    )


def _permute_ipv4(match: re.Match, permutation: Permutation) -> tuple[str, str] | None:
    raw_octets = match[0].split(".")
    octets = list(map(int, raw_octets))
    if max(octets) > 255:
        return None
    permuted = permutation.of_symbols(
        octets, [_OCTETS[len(str(octet))] for octet in octets], "ip"
    )
    return "ip", ".".join(
        f"{new:0{len(old)}}" for old, new in zip(raw_octets, permuted)
    )


def _permute_ipv6(match: re.Match, permutation: Permutation) -> tuple[str, str] | None:
    try:
        groups = [
            int(group, 16)
            for group in ipaddress.IPv6Address(match[0]).exploded.split(":")
        ]
    except ValueError:
        return None
    if sum(map(bool, groups)) < 3:
        return None
    ranges = [_GROUPS[(group.bit_length() + 3) // 4] for group in groups]
    permuted = (
        f"{group:x}"
        for group in permutation.of_symbols(groups, ranges, "ipv6")
        if group
    )
    return "ip", _match_case(
        match[0], _fill_template(match[0], permuted, f"(?!0){_HEX}+")
    )


def _permute_mac(match: re.Match, permutation: Permutation) -> tuple[str, str]:
    permuted = permutation.of_number(int(match[0].replace(":", ""), 16), 1 << 48, "mac")
    return "mac", _match_case(
        match[0], _fill_template(match[0], f"{permuted:012x}", _HEX)
    )


def _match_case(value: str, pseudonym: str) -> str:
    return pseudonym.upper() if value.isupper() else pseudonym


def _permute_phone(match: re.Match, permutation: Permutation) -> tuple[str, str] | None:
    if not 7 <= sum(map(str.isdigit, match["number"])) <= 14:
        return None
    return "phone", match["country"] + _permute_alphanumerics(
        match["number"], permutation, "phone"
    )


def _permute_date(match: re.Match, permutation: Permutation) -> tuple[str, str] | None:
    month_names = _MONTHS if match["month"] in _MONTHS else _SHORT_MONTHS
    has_month_name = match["month"] in month_names
    day_first = "/" in match[0][:3] and int(match["month"]) > 12
    month_field, day_field = ("day", "month") if day_first else ("month", "day")
    month = (
        month_names.index(match["month"]) + 1
        if has_month_name
        else int(match[month_field])
    )
    try:
        elapsed = date(int(match["year"]), month, int(match[day_field])) - _FIRST_DAY
    except ValueError:
        return None
    n_days = (_END_DAY - _FIRST_DAY).days
    permuted = _FIRST_DAY + timedelta(
        permutation.of_number(elapsed.days, n_days, "date")
    )
    width = 1 if has_month_name else min(len(match["month"]), len(match["day"]))
    fields = {
        "year": str(permuted.year),
        "month": (
            month_names[permuted.month - 1]
            if has_month_name
            else f"{permuted.month:0{width}}"
        ),
        "day": f"{permuted.day:0{width}}",
    }
    ordered_values = (fields[name] for name in sorted(fields, key=match.start))
    return "date", _fill_template(match[0], ordered_values, "[0-9A-Za-z]+")


def _compile_with_boundaries(
    pattern: str, end: str = r"(?![0-9A-Za-z]|[.-][0-9])"
) -> re.Pattern:
    """Compile a pattern that cannot match inside a longer word or number."""
    return re.compile(rf"(?<![0-9A-Za-z])(?<![0-9][.-])(?:{pattern}){end}", re.ASCII)


def _compile_with_hex_boundaries(pattern: str) -> re.Pattern:
    """Compile a pattern that cannot match inside a longer hex sequence, e.g. a key fingerprint."""
    start = rf"(?<!::)(?<!\b{_HEX}{{2}}:)(?<!\b{_HEX}{{4}}:)"
    return _compile_with_boundaries(rf"{start}{pattern}(?!:{_HEX}|::)")


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_DAY = r"(?P<day>\d\d?)"
_MONTH = r"(?P<month>\d\d?)"
_MONTH_NAME = f"(?P<month>{'|'.join(_MONTHS + _SHORT_MONTHS)})"
_EMAIL_LOCAL_PART = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,254}+@")
_DOMAIN = r"[\w-]{1,63}(?:\.[\w-]{1,63}){0,8}"
_NUMBER_START = re.compile(r"[0-9]+|[+(](?=[0-9])|[A-Z](?=[A-Z][0-9]|[a-z]{2,8} [0-9])")
_HEX = "[0-9A-Fa-f]"
_FIRST_GROUP = re.compile(rf"\b{_HEX}{{1,4}}:", re.ASCII)
_INNER_GROUP = re.compile(f":{_HEX}{{0,4}}:")

# When valid matches overlap, prefer the leftmost, then the longest.
_FORMATS: tuple[tuple[re.Pattern, Callable[..., tuple[str, str] | None]], ...] = (
    (
        re.compile(
            rf"(?P<address>{_EMAIL_LOCAL_PART.pattern}{_DOMAIN})(?P<suffix>\.[A-Za-z]{{2,24}})"
        ),
        _permute_email,
    ),
    (
        _compile_with_boundaries(
            r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
        ),
        _permute_iban,
    ),
    (
        _compile_with_boundaries(
            r"\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})"
        ),
        _permute_card,
    ),
    (_compile_with_boundaries(r"\d{3}-\d\d-\d{4}"), _permute_ssn),
    (_compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _permute_ipv4),
    (
        _compile_with_hex_boundaries(
            rf"{_HEX}{{1,4}}(?:::?{_HEX}{{1,4}}){{2,7}}(?:::)?"
        ),
        _permute_ipv6,
    ),
    (_compile_with_hex_boundaries(rf"{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}"), _permute_mac),
    (
        _compile_with_boundaries(
            r"(?P<country>\+?1[ .-]?|)(?P<number>(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4})"
        ),
        _permute_phone,
    ),
    (
        _compile_with_boundaries(
            r"(?P<country>\+1[ .-]?)(?P<number>\(?\d{3}\)?[ .-]?\d{3} ?\d{4})"
        ),
        _permute_phone,
    ),
    (
        _compile_with_boundaries(
            r"(?P<country>\+[2-9]\d{0,2}[ .-]|\+[2-9]\d)(?P<number>(?:[ ().-]{0,2}\d){7,12})"
        ),
        _permute_phone,
    ),
    (
        _compile_with_boundaries(
            rf"{_YEAR}([-/]){_MONTH}\2{_DAY}", end=r"(?![0-9A-SU-Za-z]|[.-][0-9])"
        ),
        _permute_date,
    ),
    (_compile_with_boundaries(rf"{_MONTH}/{_DAY}/{_YEAR}"), _permute_date),
    (_compile_with_boundaries(rf"{_DAY}\.{_MONTH}\.{_YEAR}"), _permute_date),
    (_compile_with_boundaries(rf"{_MONTH_NAME} {_DAY},? {_YEAR}"), _permute_date),
    (_compile_with_boundaries(rf"{_DAY} {_MONTH_NAME} {_YEAR}"), _permute_date),
)
