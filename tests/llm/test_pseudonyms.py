"""Pseudonyms for personal data. Every key, number and address here is made up for the test."""

import ipaddress
import re
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import rows
from twinrank.llm.feistel import Permutation
from twinrank.llm.pseudonyms import pseudonymize, depseudonymize, rewrite_text

KEY = b"made up for the test"
FORTH = Permutation(KEY)
BACK = Permutation(KEY, step=-1)
PII_SAMPLES = {
    "Ann.lée+x7@mail3.example.com": "email",
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "0111111111111113": "number",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "219-09-9999": "ssn",
    "192.0.2.55": "ip",
    "192.000.002.055": "ip",
    "+1 (017) 555-0113": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "2024-02-29": "date",
    "31.12.1999": "date",
}


def pseudonym(value: str) -> str:
    return rewrite_text(value, FORTH)[0]


def shape(value: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-zµß-ÿ]", "a", re.sub("[0-9]", "9", value)))


@pytest.mark.parametrize("size", [2, 10, 97, 256, 1000])
def test_permutation_is_bijective_with_no_fixed_points(size):
    outputs = [FORTH.of_number(value, size, "t") for value in range(size)]
    assert sorted(outputs) == list(range(size))
    assert all(output != value for value, output in enumerate(outputs))
    assert [BACK.of_number(output, size, "t") for output in outputs] == list(
        range(size)
    )


@pytest.mark.parametrize(("value", "kind"), PII_SAMPLES.items())
def test_pseudonym_is_valid_and_preserves_format(value, kind):
    text = f"😀 é{value}!! ".replace("éA", "é,A")
    start = text.index(value)
    rewritten, spans = rewrite_text(text, FORTH)
    assert spans == [(kind, start, start + len(value))]
    assert value not in rewritten and shape(rewritten) == shape(text)
    assert rewrite_text(rewritten, BACK) == (text, spans)
    assert rewrite_text(text, Permutation(KEY + b"2"))[0] != rewritten


@given(st.lists(st.sampled_from(list(PII_SAMPLES)), min_size=2, max_size=5))
def test_replaces_all_adjacent_values(values):
    assert pseudonym(" ".join(values)) == " ".join(map(pseudonym, values))


def test_pseudonymizes_non_latin_email_local_part():
    rewritten = pseudonym("иванова@example.org")
    assert (
        "иванова" not in rewritten
        and rewrite_text(rewritten, BACK)[0] == "иванова@example.org"
    )


def test_pseudonyms_are_consistent_across_formats():
    assert pseudonym("4111-1111-1111-1111").replace("-", "") == pseudonym(
        "4111111111111111"
    )
    assert pseudonym("ANN@EXAMPLE.ORG").lower() == pseudonym("ann@example.org")
    phones = ["+1 (202) 555-0143", "202.555.0143", "+12025550143"]
    assert len({re.sub(r"\D", "", pseudonym(phone))[-10:] for phone in phones}) == 1


@given(st.dates(date(1900, 1, 1), date(2099, 12, 31)))
def test_date_pseudonym_is_consistent_across_formats(day):
    formats = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%B %d, %Y", "%d %B %Y"]
    [parsed] = {
        datetime.strptime(pseudonym(day.strftime(fmt)), fmt).date() for fmt in formats
    }
    assert parsed != day


@given(
    st.dates(date(1900, 1, 1), date(2099, 12, 31)).filter(lambda day: day.month != 5)
)
def test_preserves_abbreviated_month_format(day):
    expected = date.fromisoformat(pseudonym(day.isoformat()))
    for fmt in ("%b %d, %Y", "%d %b %Y"):
        assert datetime.strptime(pseudonym(day.strftime(fmt)), fmt).date() == expected


@given(
    st.lists(st.sampled_from([0, 0, 1, 0xAB, 0x100, 0xFFFF]), min_size=5, max_size=5)
)
def test_ipv6_pseudonym_is_consistent_across_formats(groups):
    address = ipaddress.IPv6Address(
        "2001:db8:c:" + ":".join(f"{group:x}" for group in groups)
    )
    variants = [address.compressed, address.exploded, address.exploded.upper()]
    outputs = [pseudonym(f"[{variant}]:443")[1:-5] for variant in variants]
    [parsed] = set(map(ipaddress.IPv6Address, outputs))
    assert parsed != address and outputs == [
        parsed.compressed,
        parsed.exploded,
        parsed.exploded.upper(),
    ]
    assert rewrite_text(outputs[0], BACK) == (
        variants[0],
        [("ip", 0, len(variants[0]))],
    )


def test_preserves_mac_address_format():
    rewritten, spans = rewrite_text("hwaddr:fa:00:5e:00:53:af.", FORTH)
    assert spans == [("mac", 7, 24)] and "5e:00:53" not in rewritten
    assert rewrite_text(rewritten, BACK)[0] == "hwaddr:fa:00:5e:00:53:af."
    assert pseudonym("FA:00:5E:00:53:AF") == rewritten[7:24].upper()


def test_times_scope_operators_and_fingerprints_are_not_detected_as_addresses():
    text = (
        f"At 12:30:45, a::b and x[1::2] gave 1:2:3:4 and {':'.join(['ab', '12'] * 8)}."
    )
    assert rewrite_text(text, FORTH) == (text, [])


def test_invalid_and_non_pii_numbers_are_unchanged():
    text = (
        "Version 2.0, 1.2.3.4.5 and 300.1.1.1 cost 1234567 on 2023-02-30; 000-12-3456, "
        "GB00WEST12345698765432, 3.1415926535897932, a1234567890123456 and me@home."
    )
    assert rewrite_text(text, FORTH) == (text, [])


def test_documents_round_trip_and_rows_without_pii_are_unchanged(spark):
    pii_rows = [
        (1, f"{generate_text(1, 50_000)} 192.0.2.55"),
        (2, "192.0.2.55."),
        (2, "192.0.2.55."),
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, *pii_rows])
    pseudonymized_df = pseudonymize(docs.withColumn("pii", F.lit(1)), KEY)
    changed_rows = rows(pseudonymized_df.drop("pii").exceptAll(docs))
    ip_pseudonym = pseudonym("192.0.2.55")
    assert changed_rows == [
        (n, text.replace("192.0.2.55", ip_pseudonym)) for n, text in pii_rows
    ]
    assert pseudonymized_df.filter("size(pii) = 0").count() == len(EDGE_CASE_ROWS)
    assert rows(depseudonymize(pseudonymized_df, KEY).drop("pii")) == rows(docs)
    assert pseudonymize(documents(spark, []), KEY).isEmpty()


def test_short_key_raises(spark):
    with pytest.raises(ValueError, match="key"):
        pseudonymize(documents(spark, []), b"short")
