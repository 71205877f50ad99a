"""Detect PII in text: addresses, identifying numbers, credentials and person names."""

import re
from bisect import bisect
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

# Common given names, keyed by script and typical gender.
GIVEN_NAMES = {
    (
        "LATIN",
        "female",
    ): "Alice Amina Anna Barbara Camille Carmen Claire Elizabeth Emily Emma Fatima Hannah Jane "
    "Jennifer Julia Katrin Laura Linda Lucía Margaret Maria Marie Mary Olivia Patricia Priya Sarah Sofia Susan".split(),
    (
        "LATIN",
        "male",
    ): "Ahmed Antonio Carlos Charles Daniel David François George Hans Henry Jacques James Javier John "
    "José Joseph Juan Jürgen Klaus Luis Michael Miguel Omar Paul Peter Pierre Richard Robert Thomas William".split(),
    (
        "CYRILLIC",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "CYRILLIC",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("GREEK", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "GREEK",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος".split(),
}
NAME_GROUPS = {
    name.lower(): group for group, names in GIVEN_NAMES.items() for name in names
}

# Honorifics and the gender they imply, if any.
_TITLES = (
    r"(?:(?:Mr|Mrs|Ms|Mx|Dr|Prof|Mme|Sr|Sra)\.?|Herr|Frau|Madame|Monsieur|Señora?)"
)
_TITLE_GENDERS = {
    **dict.fromkeys("Frau Madame Mme Mrs Ms Señora Sra".split(), "female"),
    **dict.fromkeys("Herr Monsieur Mr Señor Sr".split(), "male"),
}
_GIVEN = (
    "(?:" + "|".join(name for names in GIVEN_NAMES.values() for name in names) + ")"
)
_NAME = r"(?:\p{Lu}')?\p{Lu}\p{Ll}+(?:-?\p{Lu}\p{Ll}+)*\b"
_PERSON = regex.compile(
    rf"\b(?:(?P<title>{_TITLES}) (?:(?P<given>{_NAME}) )?|(?P<given>{_GIVEN}) (?:\p{{Lu}}\. )?)(?P<family>{_NAME})"
)
_CAPITALISED_WORD = regex.compile(r"\b\p{Lu}(?:'\p{Lu})?\p{L}+(?:-\p{Lu}\p{L}+)*")
_SECRET_NAMES = (
    r"(?i:token|secret|passwd|password|(?:api|access|secret|private)[_-]?key)"
)
_KEY_PREFIXES = (
    r"(?:AIza|AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|xox[abp]-|sk_live_|sk-)"
)
_STREETS = "(?:Avenue|Ave|Boulevard|Blvd|Lane|Road|Rd|Street|St)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_NUMBER_START = r"(?<![\w+])(?<!\d[.,-])"
_NUMBER_END = r"(?!\w|[.,-]\d)"


class Entity(NamedTuple):
    """A detected span, in code points. Mentions of the same entity share ``kind`` and a normalised ``value``.

    ``gender`` is set for a given name if a gendered title precedes it anywhere in the same text.
    """

    start: int
    stop: int
    kind: str
    value: str
    gender: str | None = None


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a card number with a valid check digit."""
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _alphanumeric_only(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def _has_alphanumeric(text: str) -> bool:
    return any(map(str.isalnum, text))


@dataclass(frozen=True)
class _Detector:
    """A regex detector. ``cue`` is a cheap prefilter, and group 1 of ``pattern`` captures the entity."""

    kind: str
    cue: str
    pattern: str
    canonical: Callable[[str], str] = _alphanumeric_only
    accepts: Callable[[str], bool] = bool
    flags: int = re.ASCII

    def find(self, text: str) -> Iterator[Entity]:
        for match in re.finditer(self.pattern, text, self.flags):
            if self.accepts(value := self.canonical(match[1])):
                yield Entity(*match.span(1), self.kind, value)


class _NameDetector:
    """Detects names that start with a title or known given name, then all other mentions of their parts in the text."""

    cue = f"{_TITLES} |{_GIVEN} "

    @staticmethod
    def find(text: str) -> Iterator[Entity]:
        kind_by_name, gender_by_name = {}, {}
        for match in _PERSON.finditer(text):
            if (
                match["title"]
                and match["given"]
                and (gender := _TITLE_GENDERS.get(match["title"].rstrip(".")))
            ):
                gender_by_name.setdefault(match["given"].lower(), gender)
            for part in filter(match.group, ("family", "given")):
                name = match[part].lower()
                kind_by_name.setdefault(
                    name, "given_name" if name in NAME_GROUPS else f"{part}_name"
                )
        for match in _CAPITALISED_WORD.finditer(text) if kind_by_name else ():
            if (name := match[0].lower()) in kind_by_name:
                yield Entity(
                    *match.span(), kind_by_name[name], name, gender_by_name.get(name)
                )


# In priority order: when two matches overlap, the earlier detector takes precedence.
_DETECTORS = [
    _Detector(
        "secret",
        "PRIVATE KEY-",
        r"PRIVATE KEY-----([\s\w+/=]++)(?=-----END)",
        str,
        _has_alphanumeric,
    ),
    _Detector("secret", "://", r"://[^\s/:@]*+:([^\s/@]++)@", str, _has_alphanumeric),
    _Detector("secret", r"\.eyJ", r"(?<![\w-])eyJ[\w-]++\.eyJ([\w-]++\.[\w-]++)", str),
    _Detector("secret", "Bearer ", r"\bBearer (\w[\w.~+/-]{18,}[\w=]+)", str),
    _Detector(
        "email",
        "@",
        r"(?<![\w.%+-])[.%+-]*+(\w[\w.%+-]*+@[\w-]++(?:\.[\w-]*\w)+)",
        str.lower,
        flags=re.UNICODE,
    ),
    _Detector(
        "secret", _KEY_PREFIXES, rf"\b{_KEY_PREFIXES}([A-Za-z0-9][\w-]{{15,}})", str
    ),
    _Detector(
        "secret",
        rf"""{_SECRET_NAMES}["']? ?[:=]""",
        rf"""{_SECRET_NAMES}["']? ?[:=] ?["']?((?<=["'])[^\s"']{{6,}}|(?=[^\s"']{{0,64}}\d)[\w+/=-]{{8,}})""",
        str,
        _has_alphanumeric,
    ),
    _Detector(
        "iban",
        r"[A-Z]{2}\d\d",
        r"\b([A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?)\b",
        accepts=lambda value: iban_remainder(value) == 1,
    ),
    _Detector(
        "ip_address",
        r"\d\.\d+\.\d",
        rf"(?<!\w)(?<!\d\.)({_OCTET}(?:\.{_OCTET}){{3}})(?!\w|\.\d)",
        str,
    ),
    _Detector(
        "ip_address",
        r"[[:xdigit:]]:[[:xdigit:]]*:[[:xdigit:]]",
        r"(?i)(?<![\w:])((?:[\da-f]{1,4}:){7}[\da-f]{1,4}"
        r"|[\da-f]{4}(?::[\da-f]{1,4}){0,5}:(?::[\da-f]{1,4}){1,6})(?![\w:])",
        str.lower,
    ),
    _Detector(
        "mac_address",
        r"[:-][[:xdigit:]]{2}[:-]",
        r"(?i)(?<![\w:-])([\da-f]{2}([:-])(?:[\da-f]{2}\2){4}[\da-f]{2})(?![\w:-])",
        lambda text: _alphanumeric_only(text).lower(),
    ),
    _Detector(
        "card",
        r"\d{4}[ -]?\d{4}",
        rf"{_NUMBER_START}(\d{{13,19}}|\d{{4}}([ -])(?:\d{{4}}\2\d{{4}}\2\d{{4}}|\d{{6}}\2\d{{5}})){_NUMBER_END}",
        accepts=lambda value: len(value) == 16 or luhn_remainder(value) == 0,
    ),
    _Detector(
        "national_id",
        r"\d-\d\d-\d",
        rf"{_NUMBER_START}(\d{{3}}-\d\d-\d{{4}}){_NUMBER_END}",
    ),
    _Detector(
        "phone",
        r"\d{3}[ .-]\d{4}",
        rf"(?<!\w)((?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}){_NUMBER_END}",
    ),
    _Detector(
        "phone",
        r"\+\d",
        r"(?<!\w)\+(?:\d{1,3}[ .-]|[17]|\d\d)(\(?\d(?:[ .()-]{0,2}\d){6,11})(?!\w)",
    ),
    _Detector(
        "street_address",
        r"\d [A-Z]",
        rf"{_NUMBER_START}(\d{{1,5}}(?: [A-Z][a-z]+){{1,3}}) {_STREETS}\b",
        str.lower,
    ),
    _NameDetector,
]


def find_entities(texts: pa.Array) -> list[list[Entity]]:
    """Return each text's non-overlapping entities, sorted by position. Null text gives an empty list."""
    entities_by_row = [[] for _ in range(len(texts))]
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(
            texts, "|".join(detector.cue for detector in _DETECTORS)
        )
    )
    candidates = texts.take(candidate_rows)
    for detector in _DETECTORS:
        for row in candidate_rows.filter(
            pc.match_substring_regex(candidates, detector.cue)
        ).to_pylist():
            row_entities = entities_by_row[row]
            for entity in detector.find(texts[row].as_py()):
                insert_index = bisect(row_entities, entity)
                neighbours = row_entities[max(insert_index - 1, 0) : insert_index + 1]
                if all(
                    other.stop <= entity.start or entity.stop <= other.start
                    for other in neighbours
                ):
                    row_entities.insert(insert_index, entity)
    return entities_by_row
