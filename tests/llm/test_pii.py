"""Test that PII is replaced with format-preserving surrogates and all other text is unchanged.

All names, numbers and credentials here are synthetic test data.
"""

import re

import pyarrow as pa
import pytest

from cartlake.llm.entities import (
    NAME_GROUPS,
    find_entities,
    iban_remainder,
    luhn_remainder,
)
from cartlake.llm.queries import surrogate_texts
from cartlake.llm.surrogates import generate_surrogate, match_mention_format
from tests.helpers import rows_of

PII_CASES = {
    "write to Jo.ßé+x@mail.example.com.": [("email", "Jo.ßé+x@mail.example.com")],
    "+1 (212) 555-0147!! or 212.555.0148": [
        ("phone", "(212) 555-0147"),
        ("phone", "212.555.0148"),
    ],
    "call +44 20 7946 0958, please": [("phone", "20 7946 0958")],
    "4111 1111 1111 1111 378282246310005": [
        ("card", "4111 1111 1111 1111"),
        ("card", "378282246310005"),
    ],
    "from 192.0.2.17. and 2001:db8::8a2e:370": [
        ("ip_address", "192.0.2.17"),
        ("ip_address", "2001:db8::8a2e:370"),
    ],
    "GB82 WEST 1234 5698 7654 32": [("iban", "GB82 WEST 1234 5698 7654 32")],
    "number 078-05-1120": [("national_id", "078-05-1120")],
    'token = "0123abcd0123abcd" AKIA'
    + "X" * 16: [("secret", "0123abcd0123abcd"), ("secret", "X" * 16)],
    "postgres://shop:made-up@localhost:5432/carts": [("secret", "made-up")],
    "-----BEGIN PRIVATE KEY-----\nMadeUp01\n-----END PRIVATE KEY-----": [
        ("secret", "\nMadeUp01\n")
    ],
    "Bearer eyJhead.eyJclaims.signature, Bearer "
    + "x1" * 12: [("secret", "claims.signature"), ("secret", "x1" * 12)],
    "00:00:5E:00:53:AF, 12 Old Mill Road": [
        ("mac_address", "00:00:5E:00:53:AF"),
        ("street_address", "12 Old Mill"),
    ],
    "Anna Keller left. KELLER did.": [
        ("given_name", "Anna"),
        ("family_name", "Keller"),
        ("family_name", "KELLER"),
    ],
    "Dr. Okafor и Ольга Петрова": [
        ("family_name", "Okafor"),
        ("given_name", "Ольга"),
        ("family_name", "Петрова"),
    ],
}
NON_PII_TEXT = "Version 1.2.3.4.5 of 2024-01-15 at 10:30:15 has 1,234,567 lines, 3.1415926535897932 a@b, 300.1.1.1 std::cab"


def extract_pii_entities(text: str) -> list[tuple]:
    return [
        (entity.kind, text[entity.start : entity.stop])
        for entity in find_entities(pa.array([text]))[0]
    ]


@pytest.mark.parametrize(
    "text", [*PII_CASES, NON_PII_TEXT, "The General Public. The password: forgotten."]
)
def test_detects_pii_entities(text):
    assert extract_pii_entities(text) == PII_CASES.get(text, [])


@pytest.mark.parametrize("attempt", range(6))
def test_surrogates_preserve_checksums_gender_and_script(attempt):
    def make_surrogate(kind: str, value: str) -> str:
        return generate_surrogate(b"key", kind, value, attempt)

    assert luhn_remainder(make_surrogate("card", "4111111111111111")) == 0
    assert iban_remainder(make_surrogate("iban", "GB82WEST12345698765432")) == 1
    for name in ("anna", "john", "ольга", "иван", "ελένη"):
        assert {
            NAME_GROUPS[part] for part in make_surrogate("given_name", name).split("-")
        } == {NAME_GROUPS[name]}
    assert re.fullmatch("[а-я]+ова", make_surrogate("family_name", "петрова"))
    assert re.fullmatch(
        r"[一-鿿]{2}\d?@[a-z]\.example", make_surrogate("email", "文字@x.cn")
    )
    assert re.fullmatch(
        r"\(\d{3}\) \d{3}-\d+",
        match_mention_format(
            "(212) 555-0147", "phone", make_surrogate("phone", "2125550147")
        ),
    )


@pytest.mark.parametrize(
    ("text", "form"),
    [
        ("00-00-5E-00-53-AF", r"[0-9A-F]{2}(-[0-9A-F]{2}){5}"),
        ("00:00:5e:00:53:af", r"[0-9a-f]{2}(:[0-9a-f]{2}){5}"),
        ("12 Old Mill Road", r"[1-9]\d [A-Z][a-z]{2} [A-Z][a-z]{3}"),
    ],
)
def test_address_surrogates_preserve_format(text, form):
    ((entity,),) = find_entities(pa.array([text]))
    surrogate = generate_surrogate(b"key", entity.kind, entity.value, 0)
    assert surrogate != entity.value and re.fullmatch(
        form,
        match_mention_format(text[entity.start : entity.stop], entity.kind, surrogate),
    )
