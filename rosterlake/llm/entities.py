"""Detect PII in text: names, contact details, account numbers and credentials."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from rosterlake.llm.texts import as_strings

# Common given names by gender and script, excluding names that are also ordinary words.
GIVEN_NAMES = {
    ("female_name", "LATIN"): (
        "alice amélie anna barbara camille carmen charlotte chloé claire claudia elena elizabeth "
        "emily emma fatima greta hannah isabel jane jennifer jessica julia karen katharina laura "
        "linda lisa lucía maria maría marie mary monika olivia patricia priya sabine sarah sophie "
        "susan"
    ).split(),
    ("male_name", "LATIN"): (
        "ahmed alejandro andreas andrew antoine antonio carlos charles daniel david diego françois "
        "george hans jacques james javier john josé joseph juan jürgen klaus luis lukas matthew "
        "michael miguel nicolas pablo paul pedro peter pierre richard robert stefan thomas william "
        "wolfgang"
    ).split(),
    (
        "female_name",
        "CYRILLIC",
    ): "анна екатерина елена ирина мария наталья ольга татьяна".split(),
    (
        "male_name",
        "CYRILLIC",
    ): "алексей андрей владимир дмитрий иван михаил николай сергей".split(),
    ("female_name", "GREEK"): "αικατερίνη βασιλική γεωργία ελένη μαρία σοφία".split(),
    ("male_name", "GREEK"): "γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης".split(),
}

# Honorifics, keyed by the kind of given name that follows them.
TITLES = {
    "female_name": "Mrs Ms Mme Mlle Madame Frau Sra Señora госпожа κυρία".split(),
    "male_name": "Mr Monsieur Herr Herrn Señor господин κύριος".split(),
    "given_name": "Dr Prof".split(),
}

NAME_KINDS = ("female_name", "male_name", "given_name", "surname")


class EntityMention(NamedTuple):
    """A character span `[start, stop)` that refers to the entity `(kind, value)`."""

    start: int
    stop: int
    kind: str
    value: str


def luhn_remainder(digits: str) -> int:
    doubled = [sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10


def iban_remainder(iban: str) -> int:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _extract_digits(found: str) -> str:
    return re.sub(r"\D", "", found)


def _normalize_card(found: str) -> str | None:
    digits = _extract_digits(found)
    # Payment card numbers start with a major industry identifier from 2 to 6.
    is_plausible = digits[0] in "23456" and len(set(digits)) > 1
    return digits if is_plausible and luhn_remainder(digits) == 0 else None


def _normalize_iban(found: str) -> str | None:
    iban = found.replace(" ", "")
    return iban if len(iban) >= 15 and iban_remainder(iban) == 1 else None


def _normalize_phone(found: str) -> str | None:
    return _extract_digits(found) if 7 <= len(_extract_digits(found)) <= 13 else None


def _normalize_ip_address(found: str) -> str | None:
    try:
        return (
            None
            if found in ("0.0.0.0", "127.0.0.1")
            else str(ipaddress.ip_address(found))
        )
    except ValueError:
        return None


@dataclass(frozen=True)
class _Detector:
    """A regex-based PII detector. The last matched group in `pattern` is the span to replace.

    `value` returns the span's canonical form, or None for a false positive. `hint` is a cheap RE2
    prefilter that must match every text that `pattern` matches.
    """

    kind: str
    hint: str
    pattern: str
    value: Callable[[str], str | None]


_SECRET_NAME_PATTERN = (
    r"(?i:pass(?:word|wd|wort)|pwd|secret|token|(?:api|access|secret)[_-]?key)"
)
_SECRET_PREFIX_PATTERN = r"(?:AKIA|ASIA|AIza|gh[pousr]_|sk-|[sr]k_live_|xox[abprs]-)"
_THREE_DIGITS_PATTERN = r"\d[ .-]?\d[ .-]?\d"

# Ordered by precedence: each detector's matches are masked before the next detector runs.
_DETECTORS = [
    _Detector(
        "email", "@", r"(?<![\w.+%-])([\w.+%-]++@(?:[\w-]++\.)+[^\W\d_]{2,})", str.lower
    ),
    _Detector(
        "secret",
        _SECRET_PREFIX_PATTERN,
        rf"\b{_SECRET_PREFIX_PATTERN}(?![a-z-]++\b)([\w-]{{16,}})",
        str,
    ),
    _Detector(
        "secret",
        rf"""{_SECRET_NAME_PATTERN}["']? *[=:]""",
        rf"""{_SECRET_NAME_PATTERN}["']? *[=:] *"""
        r"""(?:["']([^\s"'\0]{6,})["']|(?=[^\s\d]{0,200}\d)([^\s"',;\0]{5,}\w))""",
        lambda found: found if any(map(str.isalnum, found)) else None,
    ),
    _Detector(
        "iban",
        r"[A-Z]{2}\d\d",
        r"(?a)\b([A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?)\b",
        _normalize_iban,
    ),
    _Detector(
        "ipv4",
        _THREE_DIGITS_PATTERN,
        r"(?a)(?<!\w)(?<!\d\.)((?:\d{1,3}\.){3}\d{1,3})(?!\w|\.\d)",
        _normalize_ip_address,
    ),
    _Detector(
        "ipv6",
        r":[0-9A-Fa-f]{0,4}:",
        r"(?ai)(?<![\w:])([\da-f]{4}(?::[\da-f]{0,4}){1,6}:[\da-f]{1,4})(?![\w:])",
        _normalize_ip_address,
    ),
    _Detector(
        "card",
        _THREE_DIGITS_PATTERN,
        r"(?a)(?<![\w+])(?<!\d\.)(\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})\b",
        _normalize_card,
    ),
    _Detector(
        "ssn",
        _THREE_DIGITS_PATTERN,
        r"(?a)(?<![\w-])(\d{3}-\d\d-\d{4})(?!\w|-\d)",
        _extract_digits,
    ),
    _Detector(
        "phone",
        _THREE_DIGITS_PATTERN,
        r"(?a)(\(\d{3}\) ?\d{3}[ .-]\d{4}|\b\d{3}[.-]\d{3}[.-]\d{4})\b",
        _normalize_phone,
    ),
    _Detector(
        "phone",
        _THREE_DIGITS_PATTERN,
        r"(?a)(?<!\w)\+(?:\d{1,3}[ .-]|[17]|\d\d)((?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){5,12})\b",
        _normalize_phone,
    ),
]

_GIVEN_NAME_GENDERS = {
    name: kind for (kind, _), names in GIVEN_NAMES.items() for name in names
}
_TITLE_GENDERS = {title: kind for kind, titles in TITLES.items() for title in titles}
_GIVEN = "|".join(map(str.capitalize, _GIVEN_NAME_GENDERS))
_TITLE = "|".join(_TITLE_GENDERS)
_NAME_PATTERN = r"(?:Ma?c|O['’])?\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"
_PERSON_HINT = rf"(?:(?:{_TITLE})\.?|{_GIVEN}) \p{{Lu}}"
_PERSON_PATTERN = regex.compile(
    rf"\b(?:(?P<title>{_TITLE})\.? (?:(?:{_TITLE})\.? )*+(?:(?P<given>{_NAME_PATTERN}) )?"
    rf"|(?:(?P<given>{_GIVEN}) ){{1,3}})(?:\p{{Lu}}\. )?(?P<surname>{_NAME_PATTERN})\b"
)
_CAPITALISED_PATTERN = regex.compile(rf"\b(?:{_NAME_PATTERN}|\p{{Lu}}{{2,}})\b")


def detect_mentions(texts: pa.Array) -> Iterator[tuple[int, str, list[EntityMention]]]:
    """Yield the row index, text and sorted mentions for each text that contains PII.

    The whole batch is prefiltered in Arrow, so most texts are never converted to Python strings.
    """
    hints = {_PERSON_HINT, *(detector.hint for detector in _DETECTORS)}
    candidate_rows = np.flatnonzero(
        pc.match_substring_regex(texts, "|".join(hints)).fill_null(False)
    )
    texts = texts.take(candidate_rows)
    hint_matches = {
        hint: pc.match_substring_regex(texts, hint).to_pylist() for hint in hints
    }
    for i, text in enumerate(as_strings(texts)):
        mentions, masked_text = [], text
        for detector in _DETECTORS:
            if hint_matches[detector.hint][i]:
                found = list(_find_detector_mentions(detector, masked_text))
                masks = {
                    mention: "\0" * (mention.stop - mention.start) for mention in found
                }
                masked_text = replace_mentions(masked_text, masks)
                mentions += found
        if hint_matches[_PERSON_HINT][i]:
            mentions += _find_person_mentions(masked_text)
        if mentions:
            yield int(candidate_rows[i]), text, sorted(mentions)


def replace_mentions(text: str, replacements: dict[EntityMention, str]) -> str:
    """Replace each mention's span in `text`. `replacements` must be ordered by start offset."""
    parts, offset = [], 0
    for mention, replacement in replacements.items():
        parts += [text[offset : mention.start], replacement]
        offset = mention.stop
    return "".join([*parts, text[offset:]])


def _find_detector_mentions(detector: _Detector, text: str) -> Iterator[EntityMention]:
    for match in re.finditer(detector.pattern, text):
        if value := detector.value(match[match.lastindex]):
            yield EntityMention(*match.span(match.lastindex), detector.kind, value)


def _find_person_mentions(text: str) -> Iterator[EntityMention]:
    """Find full or titled names, then yield every occurrence of their given names and surnames."""
    kind_by_name = {}
    for match in _PERSON_PATTERN.finditer(text):
        for given_name in map(str.lower, match.captures("given")):
            kind_by_name[given_name] = (
                _GIVEN_NAME_GENDERS.get(given_name) or _TITLE_GENDERS[match["title"]]
            )
        kind_by_name.setdefault(match["surname"].lower(), "surname")
    for word in _CAPITALISED_PATTERN.finditer(text):
        if kind := kind_by_name.get(word[0].lower()):
            yield EntityMention(*word.span(), kind, word[0].lower())
