"""Generate format-preserving surrogates for personal data as a keyed function of the original value."""

from __future__ import annotations

import hmac
import string
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

from fleetsignals.llm.personal_data import (
    FAMILY,
    FEMALE,
    MALE,
    NAME_KINDS,
    iban_remainder,
    luhn_sum,
)

# After this many collisions, assume the format's value space is nearly exhausted and lengthen the entity's surrogate.
ATTEMPTS_PER_LENGTH = 4

_FEMININE_FAMILY = "feminine_family_name"
_FEMININE_FAMILY_ENDINGS = ("ва", "на", "ая", "ου", "η")


@dataclass(frozen=True)
class _Alphabet:
    consonants: str
    vowels: str
    endings: dict[str, str]


# Letters for pronounceable syllables and suffixes for each kind of name, keyed by Unicode script.
_ALPHABETS = {
    "LATIN": _Alphabet(
        "bcdfghjklmnprstvz",
        "aeiou",
        {
            FEMALE: "la lia na ra ssa tta",
            MALE: "do lan mir nus rik ton",
            FAMILY: "berg ford ley mann rez son",
        },
    ),
    "CYRILLIC": _Alphabet(
        "бвгдзклмнпрст",
        "аеиоу",
        {
            FEMALE: "лия на ра та",
            MALE: "дим мир слав тон",
            FAMILY: "ков лев нин",
            _FEMININE_FAMILY: "кова лева нина",
        },
    ),
    "GREEK": _Alphabet(
        "βγδκλμνπρτ",
        "αειο",
        {
            FEMALE: "λία νη ρα",
            MALE: "νος ρης τας",
            FAMILY: "δης κης πουλος",
            _FEMININE_FAMILY: "δου κη πούλου",
        },
    ),
}


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a format-preserving surrogate for the entity with this ``kind`` and ``value``.

    The surrogate cannot be linked to the original without ``key``. Each ``attempt`` generates a new candidate.
    """
    rng = _KeyedRandom(key, f"{kind}\0{value}\0{attempt}")
    expansion = attempt // ATTEMPTS_PER_LENGTH
    if kind in NAME_KINDS:
        return _generate_name(rng, kind, value, expansion)
    if kind == "email":
        mailbox, _, domain = value.rpartition("@")
        host, _, tld = domain.rpartition(".")
        return f"{_randomize_chars(rng, mailbox + '0' * expansion)}@{_randomize_chars(_KeyedRandom(key, domain), host)}.{tld}"
    if kind == "ipv4":
        return ".".join(
            str(rng.pick(_octet_range(len(octet), expansion)))
            for octet in value.split(".")
        )
    if kind == "ipv6":
        return "".join(
            char if char == ":" else rng.pick("0123456789abcdef")
            for char in value + "0" * expansion
        )
    if kind == "card":
        payload = value[0] + _randomize_chars(rng, value[1:-1] + "0" * expansion)
        return f"{payload}{-luhn_sum(payload + '0') % 10}"
    if kind == "iban":
        account = _randomize_chars(rng, value[4:] + "0" * expansion)
        return (
            f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + account):02}{account}"
        )
    return ("0" if value[0] == "0" else rng.pick("2345678")) + _randomize_chars(
        rng, value[1:] + "0" * expansion
    )


def match_formatting(original: str, kind: str, surrogate: str) -> str:
    """Apply the original mention's case, spacing and punctuation to a surrogate."""
    if kind in NAME_KINDS:
        return surrogate.upper() if original.isupper() else surrogate.capitalize()
    if kind == "ipv4":
        return surrogate
    if kind in ("email", "ipv6"):
        return "".join(
            new.upper() if old.isupper() else new
            for old, new in zip(original.ljust(len(surrogate)), surrogate)
        )
    remaining = iter(surrogate.upper())
    return "".join(
        next(remaining) if char.isalnum() else char for char in original
    ) + "".join(remaining)


class _KeyedRandom:
    """A deterministic pseudorandom generator seeded with the HMAC of a message under a key."""

    def __init__(self, key: bytes, message: str) -> None:
        self._seed = hmac.digest(key, message.encode(), "sha256")
        self._throws = 0

    def pick(self, options: Sequence):
        self._throws += 1
        digest = hmac.digest(self._seed, str(self._throws).encode(), "sha256")
        return options[int.from_bytes(digest, "big") % len(options)]


def _generate_name(
    rng: _KeyedRandom, kind: str, value: str, extra_syllables: int
) -> str:
    alphabet = _ALPHABETS.get(_script(value[0]), _ALPHABETS["LATIN"])
    if (
        kind == FAMILY
        and value.endswith(_FEMININE_FAMILY_ENDINGS)
        and _FEMININE_FAMILY in alphabet.endings
    ):
        kind = _FEMININE_FAMILY
    syllables = [
        rng.pick(alphabet.consonants) + rng.pick(alphabet.vowels)
        for _ in range(2 + extra_syllables)
    ]
    return "".join(syllables) + rng.pick(alphabet.endings[kind].split())


def _octet_range(n_digits: int, expansion: int) -> range:
    """Return octet values with ``n_digits`` digits. Repeated collisions widen this to any octet, then beyond 255."""
    if expansion == 0:
        return range(10 ** (n_digits - 1), min(10**n_digits, 224))
    return range(256 * expansion)


def _randomize_chars(rng: _KeyedRandom, text: str) -> str:
    """Replace digits with random digits and letters with random letters of the same script; keep other characters."""
    return "".join(rng.pick(_similar_chars(char)) for char in text)


def _similar_chars(char: str) -> Sequence[str]:
    if char.isdigit():
        return string.digits
    if not char.isalpha():
        return char
    if (script := _script(char)) in _ALPHABETS:
        alphabet = _ALPHABETS[script]
        return alphabet.vowels if char in alphabet.vowels else alphabet.consonants
    block_chars = map(chr, range(ord(char) // 128 * 128, ord(char) // 128 * 128 + 128))
    return [
        c
        for c in block_chars
        if unicodedata.category(c) == unicodedata.category(char)
        and _script(c) == script
    ]


def _script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0]
