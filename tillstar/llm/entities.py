"""Detect personal data (PII) and credentials in text using regexes, check digits and known given names."""

from __future__ import annotations

import functools
import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

from tillstar.llm.names import GENDER_BY_WORD, GIVEN_NAMES, TITLES

# API key prefixes used by some public services.
API_KEY_PREFIXES = r"(?:AKIA|ASIA|AIza|gh[opsur]_|xox[abps]-|[sp]k_(?:live|test)_|sk-)"


class Mention(NamedTuple):
    """A text span that refers to an entity. All surface forms of an entity share the same ``kind`` and ``value``."""

    start: int
    end: int
    kind: str
    value: str


def iban_remainder(iban: str) -> int:
    """Return the IBAN's mod-97 remainder, which is 1 if the check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _normalise_alphanumeric(text: str) -> str:
    return "".join(filter(str.isalnum, text)).lower()


def _parse_phone(text: str) -> str | None:
    return digits if len(digits := _normalise_alphanumeric(text)) >= 7 else None


def _parse_iban(text: str) -> str | None:
    return iban if iban_remainder(iban := _normalise_alphanumeric(text)) == 1 else None


def _parse_ipv4(text: str) -> str | None:
    octets = [int(octet) for octet in text.split(".")]
    return ".".join(map(str, octets)) if max(octets) < 256 else None


def _parse_ipv6(text: str) -> str | None:
    try:
        return ipaddress.IPv6Address(text).compressed
    except ValueError:
        return None


class _Detector(NamedTuple):
    """A detection rule. ``hint`` prefilters texts for ``pattern``; ``value`` normalises or rejects its first group."""

    kind: str
    hint: str
    pattern: str
    value: Callable[[str], str | None]


_NUMBER_HINT = r"[0-9][ .()-]{0,2}[0-9]"
_SECRET_NAME = (
    r"(?i:token|secret|password|passwd|(?:api|access|secret)[_-]?key)[\"']? ?[=:]"
)
# The country code is barely identifying. Exclude it so a number normalises to the same value with or without it.
_COUNTRY_CODE = r"\+(?:[0-9]{1,3}[ .-]|[17]|[0-9]{2})"
_NORTH_AMERICAN_PHONE = r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
_GROUPED_CARD = (
    r"[0-9]{4}(?P<gap>[ -])(?:(?:[0-9]{4}(?P=gap)){2}[0-9]{4}|[0-9]{6}(?P=gap)[0-9]{5})"
)
# Earlier detectors take precedence when matches overlap.
_DETECTORS = [
    _Detector(
        "email", "@", r"(?<![\w.%+-])([\w.%+-]++@(?:[\w-]++\.)+\p{L}{2,})", str.lower
    ),
    _Detector(
        "secret", API_KEY_PREFIXES, rf"\b({API_KEY_PREFIXES}[A-Za-z0-9_-]{{16,}})", str
    ),
    _Detector(
        "secret", _SECRET_NAME, rf"{_SECRET_NAME} ?[\"']([^\s\"'\0]{{6,}}+)[\"']", str
    ),
    _Detector(
        "secret",
        _SECRET_NAME,
        rf"{_SECRET_NAME} ?(?=[\w+/=.-]{{0,200}}[0-9])([\w+/=.-]{{7,}}[\w=])",
        str,
    ),
    _Detector(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        _parse_iban,
    ),
    _Detector(
        "ipv4",
        _NUMBER_HINT,
        r"(?<!\w|[0-9]\.)((?:[0-9]{1,3}\.){3}[0-9]{1,3})(?!\w|\.[0-9])",
        _parse_ipv4,
    ),
    _Detector(
        "ipv6",
        "[0-9a-fA-F]{4}:",
        r"(?i)(?<![\w:])([0-9a-f]{4}(?::{1,2}[0-9a-f]{1,4}){2,7})(?![\w:])",
        _parse_ipv6,
    ),
    _Detector(
        "card",
        _NUMBER_HINT,
        r"(?<![\w+]|[0-9][.,])([0-9]{13,19})(?!\w)",
        _normalise_alphanumeric,
    ),
    _Detector(
        "card", _NUMBER_HINT, rf"(?<![\w-])({_GROUPED_CARD})\b", _normalise_alphanumeric
    ),
    _Detector(
        "ssn",
        _NUMBER_HINT,
        r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?!\w|-[0-9])",
        _normalise_alphanumeric,
    ),
    _Detector(
        "phone",
        _NUMBER_HINT,
        rf"(?<!\w|\+[2-9][0-9 ]{{0,5}})({_NORTH_AMERICAN_PHONE})\b",
        _parse_phone,
    ),
    _Detector(
        "phone",
        _NUMBER_HINT,
        rf"(?<!\w){_COUNTRY_CODE}(\(?[0-9](?:[ .()-]{{0,2}}[0-9]){{6,12}})\b",
        _parse_phone,
    ),
    _Detector(
        "phone",
        _NUMBER_HINT,
        r"(?<![\w.,-])(0[1-9](?:[ /-]?[0-9]){8,10})\b(?![:-][0-9])",
        _parse_phone,
    ),
]
_NAME_PATTERN = r"\p{Lu}(?:\p{Ll}+|')(?:-?\p{Lu}\p{Ll}+)?\b(?<!')"
_GIVEN, _TITLE = (
    "|".join(word for words in table.values() for word in words)
    for table in (GIVEN_NAMES, TITLES)
)
_PERSON_HINT = rf"(?:{_GIVEN}|{_TITLE})\.? \p{{Lu}}"
_PERSON_PATTERN = (
    rf"\b(?:(?:(?P<title>{_TITLE})\.? ){{1,3}}+(?:(?P<given>{_NAME_PATTERN}) )?|(?P<given>{_GIVEN}) (?:(?P<given>{_GIVEN}) )?)"
    rf"(?:\p{{Lu}}\. )?(?P<surname>{_NAME_PATTERN})"
)


def find_mentions(texts: pa.Array) -> list[list[Mention]]:
    """Scan each text in full and return its sorted, non-overlapping mentions. Offsets are in characters."""

    @functools.cache
    def find_candidate_rows(hint: str) -> frozenset[int]:
        return frozenset(
            pc.indices_nonzero(pc.match_substring_regex(texts, hint)).to_pylist()
        )

    mentions_by_row: list[list[Mention]] = [[] for _ in range(len(texts))]
    for row in find_candidate_rows(_PERSON_HINT).union(
        *(find_candidate_rows(detector.hint) for detector in _DETECTORS)
    ):
        text = texts[row].as_py()
        for detector in _DETECTORS:
            if row in find_candidate_rows(detector.hint):
                mentions = list(_run_detector(detector, text))
                # Mask the matched spans so later detectors don't match them again.
                text = replace_spans(
                    text,
                    [(start, end, "\0" * (end - start)) for start, end, *_ in mentions],
                )
                mentions_by_row[row] += mentions
        if row in find_candidate_rows(_PERSON_HINT):
            mentions_by_row[row] += _find_person_mentions(text)
        mentions_by_row[row].sort()
    return mentions_by_row


def replace_spans(text: str, edits: list[tuple[int, int, str]]) -> str:
    """Apply ``(start, end, replacement)`` edits to the text. The edits must be sorted and must not overlap."""
    parts, prev_end = [], 0
    for start, end, replacement in edits:
        parts += [text[prev_end:start], replacement]
        prev_end = end
    return "".join([*parts, text[prev_end:]])


def _run_detector(detector: _Detector, text: str) -> Iterator[Mention]:
    for match in regex.finditer(detector.pattern, text):
        if value := detector.value(match[1]):
            yield Mention(*match.span(1), detector.kind, value)


def _find_person_mentions(text: str) -> list[Mention]:
    """Find names that start with a title or known given name, then every occurrence of their parts in the text."""
    kind_by_name: dict[str, str] = {}
    for match in regex.finditer(_PERSON_PATTERN, text):
        titles = match.captures("title")
        given_names = match.captures("given")
        if match["surname"] not in given_names:
            for given_name in given_names:
                kind_by_name.setdefault(
                    given_name.lower(),
                    f"{GENDER_BY_WORD.get(given_name) or GENDER_BY_WORD[titles[0]]}_name",
                )
            kind_by_name.setdefault(match["surname"].lower(), "surname")
    words = (
        regex.finditer(rf"\b(?:{_NAME_PATTERN}|\p{{Lu}}{{2,}}\b)", text)
        if kind_by_name
        else ()
    )
    return [
        Mention(*word.span(), kind_by_name[name], name)
        for word in words
        if (name := word[0].lower()) in kind_by_name
    ]
