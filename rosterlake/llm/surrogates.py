"""Generate PII surrogates that preserve the original's entity type, gender, script and format.

A surrogate is a keyed function of the entity and an attempt number. Without the key it reveals
nothing about the original value except its shape.
"""

from __future__ import annotations

import hmac
import ipaddress
import itertools
import re
import string
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, field

from rosterlake.llm.entities import (
    GIVEN_NAMES,
    NAME_KINDS,
    iban_remainder,
    luhn_remainder,
)

# Consonants and vowels used to generate synthetic words in each script.
_CONSONANTS_AND_VOWELS = {
    "LATIN": ("bcdfghklmnprstvz", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрстф", "аеиоу"),
    "GREEK": ("βγδζθκλμνπρτφ", "αειου"),
}
# Suffixes that mark the gender of a given name.
_GIVEN_NAME_SUFFIXES = {
    "female_name": {"LATIN": "ina", "CYRILLIC": "ина", "GREEK": "ίνα"},
    "male_name": {"LATIN": "an", "CYRILLIC": "ан", "GREEK": "ος"},
}
# Surname suffixes that are preserved because they indicate gender or origin.
_SURNAME_SUFFIX_PATTERN = re.compile(
    "(ова|ева|ина|ская|ов|ев|ин|ский|ová|ska|ski|ος|ου|ης|ας)?$"
)
# From this attempt on, assume the value space is exhausted and lengthen the surrogate on each retry.
_WIDENING_ATTEMPT = 6


class _KeyedRandom:
    """Deterministic pseudorandom generator whose output is unpredictable without the key."""

    def __init__(self, key: bytes, *context: object):
        self._seed = hmac.digest(key, repr(context).encode(), "sha256")
        self._throws = itertools.count()

    def below(self, limit: int) -> int:
        digest = hmac.digest(self._seed, next(self._throws).to_bytes(8), "sha256")
        return int.from_bytes(digest) % limit

    def pick[T](self, options: Sequence[T]) -> T:
        return options[self.below(len(options))]


@dataclass(frozen=True)
class SurrogateGenerator:
    key: bytes = field(repr=False)

    def tag(self, kind: str, value: str) -> bytes:
        """Return a keyed hash that identifies an entity without revealing its value."""
        return hmac.digest(self.key, f"{kind}:{value}".encode(), "sha256")[:16]

    def invent(self, kind: str, value: str, attempt: int) -> str:
        """Generate a surrogate in the canonical form for `kind`. Increment `attempt` to retry."""
        rng = _KeyedRandom(self.key, kind, value, attempt)
        padding = max(0, attempt + 1 - _WIDENING_ATTEMPT)
        if kind in NAME_KINDS:
            return self._name(kind, value, attempt, rng, padding)
        if kind == "email":
            local_part, host, tld = re.fullmatch(r"(.*)@(.*)\.(.*)", value).groups()
            # Seed by host so that addresses sharing a host also share its surrogate.
            host = _randomize_characters(host, _KeyedRandom(self.key, "host", host))
            return (
                f"{_randomize_characters(local_part + '0' * padding, rng)}@{host}.{tld}"
            )
        if kind == "ipv4" and not padding:
            return ".".join(
                _random_octet(octet, rng, attempt) for octet in value.split(".")
            )
        if kind in ("ipv4", "ipv6"):
            return str(ipaddress.IPv6Address("2001:db8::") + rng.below(1 << 96))
        if kind == "card":
            payload = value[0] + _randomize_characters(value[1:-1] + "0" * padding, rng)
            return payload + str(-luhn_remainder(payload + "0") % 10)
        if kind == "iban":
            account = _randomize_characters(value[4:] + "0" * padding, rng)
            return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}"
        if kind in ("phone", "ssn"):
            first_digit = "0" if value[0] == "0" else rng.pick("2345678")
            return first_digit + _randomize_characters(value[1:] + "0" * padding, rng)
        for alphabet in (
            "0123456789",
            "0123456789abcdef",
            string.ascii_uppercase + "234567",
        ):
            if set(value) <= set(alphabet):
                return "".join(rng.pick(alphabet) for _ in range(len(value) + padding))
        return _randomize_characters(value + "0" * padding, rng)

    def _name(
        self, kind: str, name: str, attempt: int, rng: _KeyedRandom, padding: int
    ) -> str:
        script = _get_unicode_script(name[0])
        known_names = GIVEN_NAMES.get((kind, script), [])
        if attempt == 0 and name in known_names:
            permuted_names = sorted(
                known_names, key=lambda candidate: self.tag(kind, candidate)
            )
            return permuted_names[permuted_names.index(name) - 1]
        if script not in _CONSONANTS_AND_VOWELS:
            return _randomize_characters(name + name[-1] * padding, rng)
        consonants, vowels = _CONSONANTS_AND_VOWELS[script]
        stem = "".join(
            map(rng.pick, [consonants, vowels] * (2 + padding) + [consonants])
        )
        if kind in _GIVEN_NAME_SUFFIXES:
            return stem + _GIVEN_NAME_SUFFIXES[kind][script]
        return stem + (
            _SURNAME_SUFFIX_PATTERN.search(name)[0]
            or rng.pick(vowels) + rng.pick(consonants)
        )


def match_mention_format(mention: str, kind: str, surrogate: str) -> str:
    """Apply the original mention's case and separators to its surrogate."""
    if kind in NAME_KINDS:
        return surrogate.upper() if mention.isupper() else surrogate.capitalize()
    if kind == "email":
        pairs = zip(surrogate, mention.ljust(len(surrogate)))
        return "".join(new.upper() if old.isupper() else new for new, old in pairs)
    if kind in ("card", "iban", "phone", "ssn"):
        chars = iter(surrogate)
        return "".join(
            [*(next(chars) if old.isalnum() else old for old in mention), *chars]
        )
    return surrogate


def _random_octet(octet: str, rng: _KeyedRandom, attempt: int) -> str:
    """Return a random octet with the same digit count, or of any length after two collisions."""
    same_length_range = range(10 ** (len(octet) - 1), min(10 ** len(octet), 224))
    return str(rng.pick(same_length_range if attempt < 2 else range(1, 224)))


def _randomize_characters(value: str, rng: _KeyedRandom) -> str:
    """Replace digits with random digits, and letters with ones of the same script and case."""
    return "".join(rng.pick(_replacement_alphabet(char)) for char in value)


def _replacement_alphabet(char: str) -> str:
    if char.isdigit():
        return string.digits
    if not char.isalpha():
        return char
    script = _get_unicode_script(char)
    if script in _CONSONANTS_AND_VOWELS:
        letters = "".join(_CONSONANTS_AND_VOWELS[script])
        return letters.upper() if char.isupper() else letters
    nearby_chars = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
    same_script = [
        other for other in nearby_chars if _get_unicode_script(other) == script
    ]
    category = unicodedata.category(char)
    return "".join(
        other for other in same_script if unicodedata.category(other) == category
    )


def _get_unicode_script(letter: str) -> str:
    return unicodedata.name(letter, "UNKNOWN").split()[0]
