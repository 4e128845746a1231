"""Detect secrets in text, validating encoded candidates by decoding and parsing them."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from twinrank.llm.batches import SCAN_BYTES, matching_rows, sliced_udf
from twinrank.llm.documents import text_or_empty
from twinrank.llm.key_formats import (
    decode_base64,
    detect_private_key_format,
    detect_token_format,
)

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "signed_token")

_SECRET_NAME_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
_ASSIGNMENT = re.compile(
    _SECRET_NAME_PATTERN + r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_PEM_BLOCK = re.compile(
    r"-----BEGIN ([A-Z0-9 ]{1,40})-----((?:[^-]++|-(?!----))*+)-----END \1-----"
)
_LINE_BREAK = re.compile(r"[\r\n]|\\[rn]")
_JWT = re.compile(r"(?<![\w-])e[wy][\w-]{10,}+(?:\.[\w-]*+){2,4}", re.ASCII)
_BASE64_RUN = re.compile(r"(?<![\w+/-])[\w+/-]{40,}+={0,2}", re.ASCII)
_BASE64_LINES = re.compile(
    r"(?<![\w+/])(?:[\w+/]{60,80}+\r?\n)+[\w+/]++={0,2}", re.ASCII
)
_HEX_RUN = re.compile(r"(?:[0-9A-Fa-f]{2}){24,}+")
_MAX_DECODE_DEPTH = 3

# Every finding matches this prefilter, so non-matching texts can skip the slower patterns.
_PREFILTER_PATTERN = rf"(?i){_SECRET_NAME_PATTERN}|[a-z0-9+/_-]{{20}}|-----BEGIN "


class Finding(NamedTuple):
    """A secret's span in code points (end exclusive) and its validated ``format``, if any."""

    kind: str
    start: int
    end: int
    format: str | None = None


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add a ``secrets`` column with every ``Finding`` in the text, sorted by start, then ``KINDS``.

    ``PATTERN_KINDS`` need only a regex match: a value of six or more characters assigned to a
    credential name, a cloud access key id, or 24 or more lowercase hex digits. PEM blocks and
    base64 or hex strings are only candidates. They are reported if they decode, possibly through
    several encoding layers, to a private key with consistent nested length fields or a token whose
    header is consistent with its signature. Spans of different kinds may overlap.

    Rows are scanned independently, without a shuffle, so duplicate rows get identical results. Null
    or empty text has no findings. Other columns are preserved; an existing ``secrets`` is replaced.
    """
    return_type = (
        "array<struct<kind: string, start: bigint, end: bigint, format: string>>"
    )
    return docs.withColumn(
        "secrets", sliced_udf(_scan_texts, return_type, SCAN_BYTES)(text_or_empty())
    )


def find_secrets(text: str) -> list[Finding]:
    """Return all findings in a single text."""
    assignments = (
        match
        for match in _ASSIGNMENT.finditer(text)
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH
    )
    kind_matches = zip(
        PATTERN_KINDS, (assignments, _ACCESS_KEY.finditer(text), _HEX.finditer(text))
    )
    findings = [
        Finding(kind, *match.span())
        for kind, matches in kind_matches
        for match in matches
    ]
    last_end = 0
    for finding in sorted(
        _find_validated_secrets(text, _MAX_DECODE_DEPTH),
        key=lambda span: (span.start, -span.end),
    ):
        if finding.start >= last_end:
            findings.append(finding)
            last_end = finding.end
    return sorted(
        findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
    )


def _scan_texts(texts: pa.Array) -> pa.Array:
    findings: list[list[Finding]] = [[] for _ in range(len(texts))]
    for row_idx, text in matching_rows(texts, _PREFILTER_PATTERN):
        findings[row_idx] = find_secrets(text)
    fields = zip(Finding._fields, (pa.string(), pa.int64(), pa.int64(), pa.string()))
    return pa.array(findings, pa.list_(pa.struct(fields)))


def _find_validated_secrets(text: str, max_depth: int) -> Iterator[Finding]:
    """Recursively decode candidates and yield those that parse as, or contain, a key or token."""
    for match in _JWT.finditer(text):
        signed_token = ".".join(match[0].split(".")[:3])
        for token in dict.fromkeys([signed_token, match[0]]):
            if secret_format := detect_token_format(token):
                yield Finding(
                    "signed_token",
                    match.start(),
                    match.start() + len(token),
                    secret_format,
                )
    for match, data in _decode_candidates(text):
        if secret_format := detect_private_key_format(data) or _detect_encrypted_pem(
            match[0], data
        ):
            yield Finding("private_key", *match.span(), secret_format)
        elif max_depth > 1 and (
            nested := next(
                _find_validated_secrets(data.decode("latin-1"), max_depth - 1), None
            )
        ):
            yield Finding(nested.kind, *match.span(), nested.format)


def _decode_candidates(text: str) -> Iterator[tuple[re.Match, bytes]]:
    decoders = {
        _PEM_BLOCK: lambda match: decode_base64(_extract_pem_body(match[2])),
        _BASE64_RUN: lambda match: decode_base64(match[0]),
        _BASE64_LINES: lambda match: decode_base64("".join(match[0].split())),
        _HEX_RUN: lambda match: bytes.fromhex(match[0]),
    }
    for pattern, decode in decoders.items():
        for match in pattern.finditer(text):
            try:
                yield match, decode(match)
            except ValueError:
                continue


def _extract_pem_body(pem_block: str) -> str:
    """Extract a PEM block's base64 body, stripping headers, the checksum and source-code quotes."""
    lines = (line.strip("\"', \t") for line in _LINE_BREAK.split(pem_block))
    body = (line for line in lines if ":" not in line and not line.startswith("="))
    return "".join(body).replace(" ", "")


def _detect_encrypted_pem(pem_block: str, data: bytes) -> str | None:
    """Detect a legacy encrypted key; only its cipher header and ciphertext size can be checked."""
    cipher_header = re.search(r"DEK-Info: [A-Z0-9-]+,(?:[0-9A-F]{16}){1,2}", pem_block)
    return (
        "pem-encrypted"
        if cipher_header and len(data) >= 48 and len(data) % 8 == 0
        else None
    )
