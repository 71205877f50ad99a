"""Generate keyed, format-preserving surrogates for PII."""

import hmac
import string
import unicodedata
from functools import lru_cache
from random import Random

from cartlake.llm.entities import (
    GIVEN_NAMES,
    NAME_GROUPS,
    iban_remainder,
    luhn_remainder,
)

# Vowels and consonants of the Latin, Cyrillic and Greek alphabets, and the digits.
_SYMBOL_CLASSES = (
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
    string.digits,
)
# Gender-specific family name suffixes, longest first.
_GENDERED_ENDINGS = (
    "ская",
    "ский",
    "ова",
    "ева",
    "ина",
    "ová",
    "ska",
    "ski",
    "ов",
    "ев",
    "ин",
    "ος",
    "ου",
    "ης",
)
_ATTEMPTS_PER_WIDTH = 4
_FORMATTED_KINDS = ("card", "iban", "mac_address", "national_id", "phone")
_CAPITALISED_KINDS = ("family_name", "given_name", "street_address")


def generate_surrogate(
    secret: bytes, kind: str, value: str, attempt: int, gender: str | None = None
) -> str:
    """Generate a canonical surrogate of the same kind, seeded by an HMAC so that it does not reveal the original.

    Each attempt yields a new candidate. Candidates get longer every few attempts so that no format runs out of values.
    Given names preserve their usual gender, falling back to ``gender``.
    """
    rng = Random(hmac.digest(secret, f"{kind}\0{attempt}\0{value}".encode(), "sha256"))
    extra_width = attempt // _ATTEMPTS_PER_WIDTH
    match kind:
        case "given_name" if names := GIVEN_NAMES.get(
            NAME_GROUPS.get(value) or (_unicode_script(value[0]), gender)
        ):
            return "-".join(rng.choices(names, k=1 + extra_width)).lower()
        case "given_name" | "family_name":
            return _generate_name(rng, value, extra_width)
        case "email":
            local_part, _, domain = value.rpartition("@")
            host = _randomize_characters(
                Random(hmac.digest(secret, domain.encode(), "sha256")),
                domain.rpartition(".")[0],
            )
            return f"{_randomize_characters(rng, local_part + '0' * extra_width)}@{host}.example"
        case "ip_address":
            return _generate_ip_address(rng, value, extra_width)
        case "mac_address":
            return rng.randbytes(len(value) // 2 + extra_width).hex()
        case "street_address":
            return rng.choice(string.digits[1:]) + _randomize_characters(
                rng, "0" * extra_width + value[1:]
            )
        case "card":
            payload = value[0] + _randomize_characters(
                rng, value[1:-1] + "0" * extra_width
            )
            return payload + str(-luhn_remainder(payload + "0") % 10)
        case "iban":
            account = _randomize_characters(rng, value[4:] + "0" * extra_width)
            return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + account):02}{account}"
        case "secret" if set(value) <= set("0123456789abcdef") and not value.isdigit():
            return rng.randbytes(len(value) + extra_width).hex()[
                : len(value) + extra_width
            ]
        case _:
            return _randomize_characters(rng, value + "0" * extra_width)


def match_mention_format(mention: str, kind: str, value: str) -> str:
    """Format a canonical value to match the punctuation and case of ``mention``."""
    if kind in _FORMATTED_KINDS:
        chars = iter(value)
        value = "".join(
            next(chars) if char.isalnum() else char for char in mention
        ) + "".join(chars)
    if kind != "secret" and mention.isupper():
        return value.upper()
    return value.title() if kind in _CAPITALISED_KINDS else value


def _generate_name(rng: Random, name: str, extra_width: int) -> str:
    suffix = next(
        (suffix for suffix in _GENDERED_ENDINGS if name[2:].endswith(suffix)), ""
    )
    stem = name.removesuffix(suffix)
    return _randomize_characters(rng, stem[:2] * extra_width + stem) + suffix


def _generate_ip_address(rng: Random, address: str, extra_width: int) -> str:
    """Generate an IP address whose parts have the same lengths as the original's.

    As ``extra_width`` grows, fall back to any IPv4 address (for IPv4 input), then to the IPv6 documentation range.
    """
    if extra_width > 1:
        return "2001:db8:" + rng.randbytes(12).hex(":", 2)
    if ":" in address:
        return ":".join(
            rng.randbytes(2).hex()[: len(part)] for part in address.split(":")
        )
    ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
    return ".".join(
        str(rng.choice(range(1, 255) if extra_width else ranges[len(part)]))
        for part in address.split(".")
    )


def _randomize_characters(rng: Random, text: str) -> str:
    return "".join(rng.choice(_substitute_characters(char)) for char in text)


@lru_cache(maxsize=4096)
def _substitute_characters(char: str) -> str:
    """Return replacement characters with the same script, case and vowel/consonant class. Punctuation is preserved."""
    if not char.isalnum():
        return char
    base_char = unicodedata.normalize("NFD", char)[0].casefold()[0]
    for char_class in _SYMBOL_CLASSES:
        if base_char in char_class:
            return char_class.upper() if char.isupper() else char_class
    block_chars = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
    return "".join(
        other
        for other in block_chars
        if _category_and_script(other) == _category_and_script(char)
    )


def _category_and_script(char: str) -> tuple[str, str]:
    return unicodedata.category(char), _unicode_script(char)


def _unicode_script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0]
