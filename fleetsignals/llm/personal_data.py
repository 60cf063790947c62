"""Detect PII in text: addresses and numbers by regex, and person names by title and given-name lookups."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

FEMALE = "female_name"
MALE = "male_name"
FAMILY = "family_name"
NAME_KINDS = (FEMALE, MALE, FAMILY)

# Common given names and titles in English, French, German, Spanish, Russian and Greek.
_FEMALE_NAMES = """Alice Amanda Ana Anna Barbara Camille Carmen Catherine Claire Claudia Elena Elizabeth Emily Emma
    Isabel Isabelle Jane Jennifer Jessica Julia Julie Karen Laura Linda Lisa Lucía Margaret Maria María Marie Mary
    Monika Nathalie Olivia Patricia Petra Sabine Sarah Sofía Sophie Susan Ursula Анна Елена Ирина Мария Наталья Ольга
    Татьяна Ελένη Μαρία Σοφία""".split()
_MALE_NAMES = """Andreas Andrew Antonio Bob Carlos Charles Daniel David Francisco François George Hans Jacques James
    Javier Jean John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Michel Miguel Nicolas Paul Pedro Peter
    Philippe Pierre Richard Robert Stefan Thomas William Wolfgang Александр Алексей Андрей Владимир Дмитрий Иван
    Сергей Γιώργος Δημήτρης Νίκος""".split()
_FEMALE_TITLES = (
    "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra Srta Госпожа Κυρία".split()
)
_MALE_TITLES = "Herr Herrn Monsieur Mr Señor Sir Sr Господин Κύριος".split()
_OTHER_TITLES = "Dr Prof".split()

_GIVEN_NAMES = dict.fromkeys(_FEMALE_NAMES, FEMALE) | dict.fromkeys(_MALE_NAMES, MALE)
_TITLES = (
    dict.fromkeys(_FEMALE_TITLES, FEMALE)
    | dict.fromkeys(_MALE_TITLES, MALE)
    | dict.fromkeys(_OTHER_TITLES)
)
_NAME_START_WORDS = frozenset(_GIVEN_NAMES | _TITLES)

_CAPITALISED = re.compile(r"[A-ZÀ-ÖØ-ÞΆ-ΩЁА-Я](?<!\w.)(?:'[A-Z])?[^\W\d_]+")
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"

# Listed in order of precedence. Only the first matched capture group is replaced, which preserves country codes.
_PII_PATTERNS = {
    "email": re.compile(r"(?<![\w.%+-])([\w.%+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,})"),
    "iban": re.compile(
        r"\b([A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b", re.ASCII
    ),
    "ipv6": re.compile(
        r"(?<![\w:])([0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7})(?![\w:])"
    ),
    "ipv4": re.compile(
        rf"(?<!\w)(?<!\d\.)({_OCTET}(?:\.{_OCTET}){{3}})(?!\w|\.\d)", re.ASCII
    ),
    "card": re.compile(
        r"\b(?<!\+)(\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})\b",
        re.ASCII,
    ),
    "ssn": re.compile(r"(?<![\w-])(\d{3}-\d\d-\d{4})(?![\w-])", re.ASCII),
    "phone": re.compile(
        r"(?<![\w+])(?:(?:\+?1[ .-]?)?(\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})"
        r"|\+(?:[17]|\d\d\d(?=[ .-])|\d\d)[ .-]?((?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11}))(?!\w)",
        re.ASCII,
    ),
}
# Every match contains a digit, "@" or ":", so the patterns only need to scan the spans around those characters.
_CANDIDATE_SPAN = re.compile(r"[0-9@:](?:[^0-9@:]{0,64}[0-9@:])*\S*")
_REVERSED_WORD = re.compile(r"\S*")


class Mention(NamedTuple):
    """A span of text containing PII. Mentions of one entity share ``kind`` and ``value`` regardless of formatting."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(text: str) -> list[Mention]:
    """Return the PII mentions in text order, resolving overlaps by earliest start and then by longest span."""
    mentions: list[Mention] = []
    for mention in sorted(
        [*_find_pattern_mentions(text), *_names(text)],
        key=lambda mention: (mention.start, -mention.end),
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum of a card number, which is 0 if it is valid."""
    return (
        sum(
            sum(divmod(int(digit) << (index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder of an IBAN, which is 1 if it is valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_pattern_mentions(text: str) -> Iterator[Mention]:
    scan_end = 0
    for span in _CANDIDATE_SPAN.finditer(text):
        scan_start = (
            span.start()
            - _REVERSED_WORD.match(text[scan_end : span.start()][::-1]).end()
        )
        scan_end = span.end()
        for kind, pattern in _PII_PATTERNS.items():
            for match in pattern.finditer(text, scan_start, scan_end):
                raw_value = match[match.lastindex]
                value = _lower_preserving_length(
                    raw_value
                    if kind in ("email", "ipv4", "ipv6")
                    else "".join(filter(str.isalnum, raw_value))
                )
                if _is_plausible(kind, value):
                    yield Mention(*match.span(match.lastindex), kind, value)


def _is_plausible(kind: str, value: str) -> bool:
    if kind == "card":
        return luhn_sum(value) == 0
    if kind == "iban":
        return iban_remainder(value) == 1
    if kind == "ipv6":
        try:
            ipaddress.IPv6Address(value)
        except ValueError:
            return False
    return True


def _names(text: str) -> Iterator[Mention]:
    """Yield each part of a person's name as a separate entity, including standalone occurrences elsewhere in the text."""
    if _NAME_START_WORDS.isdisjoint(_CAPITALISED.findall(text)):
        return
    words = list(_CAPITALISED.finditer(text))
    kind_by_name: dict[str, str] = {}
    for index, word in enumerate(words):
        if word[0] in _NAME_START_WORDS:
            for part, kind in _parse_name_parts(text, words[index : index + 4]):
                kind_by_name.setdefault(_lower_preserving_length(part), kind)
    for word in words:
        if (value := _lower_preserving_length(word[0])) in kind_by_name:
            yield Mention(*word.span(), kind_by_name[value], value)


def _parse_name_parts(text: str, words: list[re.Match]) -> Iterator[tuple[str, str]]:
    """Yield ``(part, kind)`` for the name starting at ``words[0]``. A standalone title or given name yields nothing."""
    parts = [words[0][0]]
    for prev_word, word in zip(words, words[1:]):
        separators = (" ", ". ") if prev_word[0] in _TITLES else (" ", "-")
        if (
            text[prev_word.end() : word.start()] not in separators
            or word[0] == prev_word[0]
        ):
            break
        parts.append(word[0])
    names = [part for part in parts if part not in _TITLES]
    if len(parts) == 1 or not names:
        return
    for index, name in enumerate(names[:-1]):
        kind_from_suffix = FEMALE if name[-1] in "aeаяαη" else MALE
        yield name, _GIVEN_NAMES.get(name) or (
            FAMILY if index else _TITLES.get(parts[0]) or kind_from_suffix
        )
    yield names[-1], FAMILY


def _lower_preserving_length(text: str) -> str:
    """Lowercase ``text`` without changing its length, so that a surrogate value aligns with the original."""
    return "".join(char.lower()[0] for char in text)
