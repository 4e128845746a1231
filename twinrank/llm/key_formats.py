"""Detect private keys and signed tokens by parsing their structure rather than pattern matching."""

import base64
import json
from collections.abc import Callable

# DER tags (X.690).
_INTEGER = 0x02
_OCTETS = 0x04
_OID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_DEPTH = 16

# Encoded OIDs of key algorithms, and OID prefixes of password-based encryption schemes.
_KEY_ALGORITHMS = {
    bytes.fromhex("2a864886f70d010101"): "rsa",
    bytes.fromhex("2a864886f70d01010a"): "rsa",
    bytes.fromhex("2a8648ce380401"): "dsa",
    bytes.fromhex("2a8648ce3d0201"): "ec",
    bytes.fromhex("2b656e"): "x25519",
    bytes.fromhex("2b656f"): "x448",
    bytes.fromhex("2b6570"): "ed25519",
    bytes.fromhex("2b6571"): "ed448",
}
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_PKCS7_DATA = bytes.fromhex("2a864886f70d010701")

# Signature lengths in bytes for each algorithm in RFC 7518 and RFC 8037.
_RSA_SIZES = (128, 256, 384, 512, 1024)
_SIGNATURE_BYTES = {
    **{f"HS{bits}": (bits // 8,) for bits in (256, 384, 512)},
    **{
        f"{scheme}{bits}": _RSA_SIZES
        for scheme in ("RS", "PS")
        for bits in (256, 384, 512)
    },
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Raises ``ValueError`` if invalid."""
    text = text.rstrip("=")
    return base64.b64decode(
        text + "=" * (-len(text) % 4), altchars=b"-_", validate=True
    )


def detect_private_key_format(data: bytes) -> str | None:
    """Return the private key format of ``data``, or None. Public keys are ignored as non-secret."""
    parsers: tuple[Callable[[bytes], str | None], ...] = (
        _detect_der_format,
        _detect_openssh_format,
        _detect_openpgp_format,
        _detect_jwk_format,
    )
    for parse in parsers:
        try:
            if key_format := parse(data):
                return key_format
        except ValueError:
            continue
    return None


def detect_token_format(token: str) -> str | None:
    """Return the JWT format if the header parses and matches the other segments, else None."""
    try:
        header, *parts = map(decode_base64, token.split("."))
        fields = _parse_json_object(header)
    except ValueError:
        return None
    match fields, parts:
        case {"alg": str(name)}, [_, signature] if len(
            signature
        ) in _SIGNATURE_BYTES.get(name, ()):
            return f"jws-{name.lower()}"
        case {"alg": str(), "enc": str()}, [_, nonce, _, tag] if (
            len(nonce) in (12, 16) and tag
        ):
            return "jwe"
    return None


def _detect_der_format(data: bytes) -> str | None:
    [(tag, fields)] = _parse_der(data)
    if tag != _SEQUENCE or len(fields) < 2:
        return None
    tags, values = zip(*fields)
    if set(tags[:9]) == {_INTEGER} and values[0] in (b"\x00", b"\x01"):
        return _detect_integer_key_format(
            [int.from_bytes(value) for value in values[:9]]
        )
    if (
        tags[:2] == (_INTEGER, _OCTETS)
        and values[0] == b"\x01"
        and 20 <= len(values[1]) <= 72
    ):
        return "sec1-ec"
    if tags[:3] == (_INTEGER, _SEQUENCE, _OCTETS) and _parse_der(values[2]):
        algorithm = _KEY_ALGORITHMS.get(_leading_oid(values[1]))
        return algorithm and f"pkcs8-{algorithm}"
    if tags == (_SEQUENCE, _OCTETS) and _leading_oid(values[0]).startswith(
        _PASSWORD_SCHEMES
    ):
        return "pkcs8-encrypted"
    if tags[:2] == (_INTEGER, _SEQUENCE) and values[0] == b"\x03":
        return "pkcs12" if _leading_oid(values[1]) == _PKCS7_DATA else None
    return None


def _parse_der(data: bytes, depth: int = 0) -> list[tuple[int, bytes | list]]:
    """Parse DER into nested ``(tag, value)`` pairs. The lengths must account for every byte."""
    if depth > _MAX_DEPTH:
        raise ValueError("No key nests this deeply.")
    values, reader = [], _ByteReader(data)
    while reader.left:
        tag, size = reader.take(2)
        if size & 0x80:
            size = int.from_bytes(reader.take(size & 0x7F))
        body = reader.take(size)
        values.append(
            (tag, _parse_der(body, depth + 1) if tag & _CONSTRUCTED else body)
        )
    return values


def _leading_oid(fields: list) -> bytes:
    return fields[0][1] if fields and fields[0][0] == _OID else b""


def _detect_integer_key_format(numbers: list[int]) -> str | None:
    match numbers:
        case [_, modulus, _, _, p, q, _, _, _] if (
            min(modulus, p, q) > 1 and modulus % (p * q) == 0
        ):
            return "pkcs1-rsa"
        case [0, p, q, _, _, secret] if 0 < secret < q < p and (p - 1) % q == 0:
            return "dsa"
    return None


def _detect_openssh_format(data: bytes) -> str | None:
    reader = _ByteReader(data)
    if reader.take(15) != b"openssh-key-v1\x00":
        return None
    cipher, _, _ = (reader.sized(4) for _ in range(3))
    public_keys = [reader.sized(4) for _ in range(int.from_bytes(reader.take(4)))]
    private_section = reader.sized(4)
    checkints_match = cipher != b"none" or private_section[:4] == private_section[4:8]
    is_valid = (
        public_keys and len(private_section) > 8 and checkints_match and not reader.left
    )
    return "openssh" if is_valid else None


def _detect_openpgp_format(data: bytes) -> str | None:
    """Detect a secret-key packet (RFC 9580) of a known version, with an old or new header."""
    reader = _ByteReader(data)
    [header] = reader.take(1)
    if header in (0x94, 0x95, 0x96):
        packet = reader.sized(1 << (header & 3))
    elif header == 0xC5:
        [size] = reader.take(1)
        if size == 255:
            size = int.from_bytes(reader.take(4))
        elif size >= 192:
            size = (size - 192) * 256 + reader.take(1)[0] + 192
        packet = reader.take(size)
    else:
        return None
    is_known = (
        len(packet) > 38
        and packet[0] in (4, 5, 6)
        and packet[5] in (1, 17, 19, 22, 27, 28)
    )
    next_is_packet = not reader.left or reader.take(1)[0] in (
        0x88,
        0x89,
        0xB4,
        0xC2,
        0xCD,
    )
    return "openpgp" if is_known and next_is_packet else None


def _detect_jwk_format(data: bytes) -> str | None:
    match _parse_json_object(data):
        case {"kty": "RSA" | "EC" | "OKP", "d": str(secret)} | {
            "kty": "oct",
            "k": str(secret),
        }:
            return "jwk" if len(decode_base64(secret)) >= 16 else None
    return None


def _parse_json_object(data: bytes) -> dict:
    if not data.lstrip().startswith(b"{"):
        raise ValueError("Not a JSON object.")
    try:
        return json.loads(data)
    except RecursionError as error:
        raise ValueError("No header nests this deeply.") from error


class _ByteReader:
    """A sequential byte reader that raises ``ValueError`` on reads past the end of the data."""

    def __init__(self, data: bytes):
        self._data = data
        self.left = len(data)

    def take(self, size: int) -> bytes:
        if size > self.left:
            raise ValueError("A length exceeds the data.")
        start = len(self._data) - self.left
        self.left -= size
        return self._data[start : start + size]

    def sized(self, length_bytes: int) -> bytes:
        return self.take(int.from_bytes(self.take(length_bytes)))
