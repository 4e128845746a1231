"""Secret scans. Every key, token and password here is made up for the test."""

import base64
import json
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import rows
from twinrank.llm.key_formats import detect_private_key_format
from twinrank.llm.secret_scan import PATTERN_KINDS, find_secrets, scan_secrets


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    length = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + length + body


def integers(*values: int) -> list[bytes]:
    return [
        encode_der(0x02, value.to_bytes(value.bit_length() // 8 + 1))
        for value in values
    ]


def algorithm(oid: str) -> bytes:
    return encode_der(0x30, encode_der(0x06, bytes.fromhex(oid)))


def sized(*fields: bytes) -> bytes:
    return b"".join(len(field).to_bytes(4) + field for field in fields)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def armoured(data: bytes, headers: str = "") -> str:
    body = "\n".join(textwrap.wrap(b64(data), 64))
    return f"-----BEGIN PRIVATE KEY-----\n{headers}{body}\n-----END PRIVATE KEY-----"


def make_jwt(header: object, *parts: bytes) -> str:
    encoded = map(base64.urlsafe_b64encode, (json.dumps(header).encode(), *parts))
    return ".".join(part.decode().rstrip("=") for part in encoded)


def find_validated_secrets(text: str) -> list[tuple]:
    findings = find_secrets(text)
    return [
        (text[f.start : f.end], f.kind, f.format)
        for f in findings
        if f.kind not in PATTERN_KINDS
    ]


FILLER = bytes(range(100, 132))
P, Q = 2**127 - 1, 2**107 - 1
RSA = encode_der(0x30, *integers(0, P * Q, 65537, 3, P, Q, 5, 7, 11))
KEYS = {
    "pkcs1-rsa": RSA,
    "pkcs8-rsa": encode_der(
        0x30, *integers(0), algorithm("2a864886f70d010101"), encode_der(0x04, RSA)
    ),
    "pkcs8-ed25519": encode_der(
        0x30,
        *integers(0),
        algorithm("2b6570"),
        encode_der(0x04, encode_der(0x04, FILLER)),
    ),
    "pkcs8-encrypted": encode_der(
        0x30, algorithm("2a864886f70d01050d"), encode_der(0x04, FILLER)
    ),
    "sec1-ec": encode_der(0x30, *integers(1), encode_der(0x04, FILLER)),
    "dsa": encode_der(0x30, *integers(0, 6 * P + 1, P, 2, 3, Q)),
    "openssh": b"openssh-key-v1\x00"
    + sized(b"none", b"none", b"")
    + (1).to_bytes(4)
    + sized(FILLER, b"samesame" + FILLER),
    "openpgp": b"\xc5\x46\x04time\x16" + 2 * FILLER,
    "jwk": json.dumps({"kty": "EC", "d": b64(FILLER)}).encode(),
}


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('😀 API_KEY" : "abc.de-"', [("assign", 2, 21)]),
        ("password=short secret: longer", [("assign", 15, 29)]),
        ("token: token: abcdefg", []),
        ("ſecret=abcdefg to\u212aen=abcdefg", []),
        ("AKIA" + "A" * 15 + " xAKIA" + "A1" * 9, [("access", 21, 43)]),
        ("f" * 23 + " " + "F" * 30, []),
        ("token=" + "0a" * 12, [("assign", 0, 30), ("hex", 6, 30)]),
    ],
)
def test_pattern_matches_are_reported_without_validation(text, expected):
    assert [finding[:3] for finding in find_secrets(text)] == expected


@pytest.mark.parametrize("name", KEYS)
@pytest.mark.parametrize("encode", [b64, bytes.hex, armoured])
def test_validates_complete_keys_and_rejects_truncated_keys(name, encode):
    encoded_key = encode(KEYS[name])
    assert find_validated_secrets(f"é see ({encoded_key}) here") == [
        (encoded_key, "private_key", name)
    ]
    assert find_validated_secrets(encode(KEYS[name][:-1])) == []


def test_detects_keys_in_json_wrapped_lines_and_nested_encodings():
    escaped = json.dumps(armoured(RSA))[1:-1]
    wrapped = "\n".join(textwrap.wrap(b64(RSA), 76))
    for encoded_key in (
        escaped,
        wrapped,
        b64(b64(f'{{"key": "{escaped}"}}'.encode()).encode()),
    ):
        assert find_validated_secrets(f'"{encoded_key}"') == [
            (encoded_key, "private_key", "pkcs1-rsa")
        ]


def test_scans_large_attachment_in_one_pass():
    assert find_validated_secrets(("QUJD" * 19 + "\n") * 30_000 + "\n") == []


def test_detects_legacy_encrypted_pem_key():
    pem_block = armoured(
        2 * FILLER, f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'AB' * 16}\n\n"
    )
    assert find_validated_secrets(pem_block) == [
        (pem_block, "private_key", "pem-encrypted")
    ]


def test_validation_rejects_false_positives():
    public_key = encode_der(
        0x30, algorithm("2b6570"), encode_der(0x03, b"\x00" + FILLER)
    )
    bad_modulus_key = encode_der(
        0x30, *integers(0, P * Q + 2, 65537, 3, P, Q, 5, 7, 11)
    )
    nested_der = b""
    for _ in range(2000):
        nested_der = encode_der(0x30, nested_der)
    for data in (
        public_key,
        bad_modulus_key,
        nested_der,
        FILLER * 9,
        b'{"a":' + b"[" * 100_000,
    ):
        assert find_validated_secrets(armoured(data)) == []


def test_jwt_header_must_be_consistent_with_signature():
    jws = make_jwt({"alg": "HS256"}, b"{}", FILLER)
    jwe = make_jwt(
        {"alg": "dir", "enc": "A256GCM"}, b"", FILLER[:12], FILLER, FILLER[:16]
    )
    assert find_validated_secrets(f"Bearer {jws}. Next") == [
        (jws, "signed_token", "jws-hs256")
    ]
    assert find_validated_secrets(jwe) == [(jwe, "signed_token", "jwe")]
    for header in (
        {"alg": "ES256"},
        {"alg": "none"},
        {"alg": ["HS256"]},
        {"typ": "JWT"},
    ):
        assert find_validated_secrets(make_jwt(header, b"{}", FILLER)) == []


@given(st.sampled_from(list(KEYS.values())), st.integers(0, 120), st.binary(max_size=3))
def test_corrupted_keys_never_raise(key, offset, replacement):
    key_format = detect_private_key_format(
        key[:offset] + replacement + key[offset + 1 :]
    )
    assert key_format is None or isinstance(key_format, str)


def test_scans_full_text_and_preserves_edge_case_rows(spark):
    long_text = f"{generate_text(1, 50_000)} {b64(RSA)}"
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, long_text), (2, "PASSWD:abcdef")])
    scanned_df = scan_secrets(docs.withColumn("secrets", F.lit(1)))
    actual = rows(scanned_df.selectExpr("doc_id", "inline_outer(secrets)"))
    assert [row for row in actual if row[1]] == [
        (1, "private_key", len(long_text) - len(b64(RSA)), len(long_text), "pkcs1-rsa"),
        (2, "assign", 0, 13, None),
    ]
    assert len(actual) == len(EDGE_CASE_ROWS) + 2
    assert scan_secrets(documents(spark, [])).isEmpty()
