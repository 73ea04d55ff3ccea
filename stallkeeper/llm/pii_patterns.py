"""Regex patterns and validators for PII that can be identified by format alone."""

from collections.abc import Iterator
from typing import NamedTuple

import regex

# Supported PII kinds. The order breaks ties when sorting spans with the same start offset.
PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret", "name", "address")


class Span(NamedTuple):
    """The code point range [`start`, `end`). `certain` is true for pattern matches, false for classifier predictions."""

    kind: str
    start: int
    end: int
    certain: bool


def extract_digits(text: str) -> str:
    return "".join(filter(str.isdecimal, text))


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def is_ipv4(text: str) -> bool:
    octets = (part.lstrip("0") for part in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_card(text: str) -> bool:
    return 12 <= len(digits := extract_digits(text)) <= 19 and passes_luhn(digits)


def is_phone(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15


# Each entry is (kind, required substring, pattern, validator). (*SKIP) does not change the matches: it prevents
# a long non-matching run from being retried at each of its characters.
_PATTERNS = (
    (
        "email",
        "@",
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    ("ip", ".", regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"), is_ipv4),
    ("card", "", regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), is_card),
    ("phone", "+", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), is_phone),
)


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost, non-overlapping matches of each kind that pass validation."""
    for kind, required_substring, pattern, validator in _PATTERNS:
        if required_substring in text:
            yield from (
                Span(kind, *match.span(), True)
                for match in pattern.finditer(text)
                if validator(match[0])
            )
