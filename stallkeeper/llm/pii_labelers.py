"""Candidate PII span extraction, and the regex, gazetteer and context labeling functions that vote on candidates."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from stallkeeper.llm.pii_patterns import extract_digits, is_card, is_ipv4, is_phone

YES, ABSTAIN, NO = 1, 0, -1

_CAPITALIZED_WORD_PATTERN = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}"
_AT = r"(?:@| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_STREET_TYPES = "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Street|St|Way"
_HAS_DIGIT = re.compile("[0-9]")

# Maps each kind to a cheap prefilter and a candidate pattern that favors recall over precision.
_CANDIDATE_PATTERNS = {
    "email": (
        re.compile(r"@|\[at\]|\(at\)"),
        re.compile(rf"\b[\w.%+-]{{1,64}}+{_AT}[\w-]++(?:{_DOT}[\w-]++)*+"),
    ),
    "ip": (_HAS_DIGIT, re.compile(r"\d(?<![\d.]\d)\d{0,2}(?:\.\d{1,3}){3}\b")),
    "card": (
        _HAS_DIGIT,
        re.compile(
            r"\d(?<!\d\d)(?:\d{12,18}|\d{3}(?:[ -]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{5})(?!\d)"
        ),
    ),
    "phone": (
        _HAS_DIGIT,
        re.compile(
            r"(?<![\d.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3,4}[ .-])\d{3,4}[ .-]\d{4}(?!\d)"
        ),
    ),
    "ssn": (_HAS_DIGIT, re.compile(r"\d(?<!\d\d)\d\d-\d\d-\d{4}(?!\d)")),
    "iban": (
        _HAS_DIGIT,
        re.compile(r"[A-Z](?<!\w\w)[A-Z]\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?\b"),
    ),
    "secret": (
        re.compile(r"[0-9_]|AKIA"),
        re.compile(r"(?<![\w-])(?=[\w-]{10})(?=AKIA|[\w-]*[\d_])[\w-]++", re.ASCII),
    ),
    "name": (
        re.compile(""),
        re.compile(
            rf"{_CAPITALIZED_WORD_PATTERN}(?: {_CAPITALIZED_WORD_PATTERN}){{1,2}}\b"
        ),
    ),
    "address": (
        _HAS_DIGIT,
        re.compile(
            rf"\d(?<!\d\d)\d{{0,4}}(?: {_CAPITALIZED_WORD_PATTERN}){{1,3}} (?:{_STREET_TYPES})\b"
        ),
    ),
}

# The standard format of each kind.
_STRICT_FORMATS = {
    "email": re.compile(rf".+{_AT}.+{_DOT}[A-Za-z]{{2,}}"),
    "ip": re.compile(r"[1-9]\d*(?:\.(?:0|[1-9]\d*)){3}"),
    "card": re.compile(r"(?:\d[ -]?){15,16}"),
    "phone": re.compile(r"[+(].*|\d{3}([.-])\d{3}\1\d{4}"),
    "ssn": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
    "secret": re.compile(
        r"AKIA\w{16}|(?:[A-Za-z]+[_-]){0,3}(?=\D*\d)(?=\d*[A-Za-z])[A-Za-z\d]{16,}"
    ),
    "address": re.compile(r"[1-9].*"),
}

# Gazetteers: common given names and surnames, card number and access key prefixes, and known non-PII values.
_GIVEN_NAMES = frozenset(
    """Ahmed Alice Ana Andrew Anna Antonio Barbara Carlos Carmen Charles Daniel David Elizabeth Emily Emma Fatima Hans
    James Jane Jean Jennifer Jessica John José Joseph Juan Julia Karen Klaus Laura Linda Maria Marie Mark Mary Michael
    Mohammed Olivia Patricia Paul Peter Pierre Priya Richard Robert Sarah Sophie Susan Thomas William""".split()
)
_SURNAMES = frozenset(
    """Anderson Bernard Brown Chen Davis Dubois Fernández Fischer García Garcia González Johnson Jones Khan Kim Lee
    López Martin Martínez Miller Müller Nguyen Patel Rodríguez Schmidt Schneider Singh Smith Taylor Wang Weber
    Williams Wilson""".split()
)
_KNOWN_PREFIXES = {
    "card": ("34", "35", "37", "4", "51", "52", "53", "54", "55", "6011", "62", "65"),
    "secret": (
        "AIza",
        "AKIA",
        "gho_",
        "ghp_",
        "glpat-",
        "sk-",
        "sk_live_",
        "xoxb-",
        "xoxp-",
    ),
}
_NON_PII_VALUES = frozenset(
    {"0.0.0.0", "127.0.0.1", "255.255.255.0", "255.255.255.255", "000-000-0000"}
)

# Keywords that typically precede each kind, and negative keywords that precede non-PII numbers or codes.
_CONTEXT_KEYWORDS = {
    "email": {"contact", "email", "mail", "write"},
    "ip": {"client", "host", "ip", "login"},
    "card": {"amex", "card", "credit", "mastercard", "visa"},
    "phone": {"call", "cell", "fax", "mobile", "phone", "tel", "telephone"},
    "ssn": {"security", "social", "ssn"},
    "iban": {"account", "bank", "iban", "transfer"},
    "secret": {"bearer", "key", "password", "secret", "token"},
    "name": {
        "dear",
        "dr",
        "mr",
        "mrs",
        "ms",
        "name",
        "patient",
        "prof",
        "regards",
        "signed",
        "sincerely",
    },
    "address": {"address", "deliver", "live", "lives", "ship"},
}
_NEGATIVE_CONTEXT_KEYWORDS = {
    "build",
    "checksum",
    "commit",
    "hash",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sha",
    "sku",
    "version",
}
_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 48, 3


class Candidate(NamedTuple):
    """A candidate span with its `text`, preceding words (`words_before`) and adjacent characters (`neighbours`)."""

    kind: str
    start: int
    end: int
    text: str
    words_before: list[str]
    neighbours: str


def candidates(text: str) -> Iterator[Candidate]:
    prefilter_matches = {
        prefilter: prefilter.search(text)
        for prefilter in {prefilter for prefilter, _ in _CANDIDATE_PATTERNS.values()}
    }
    for kind, (prefilter, pattern) in _CANDIDATE_PATTERNS.items():
        for match in pattern.finditer(text) if prefilter_matches[prefilter] else ():
            start, end = match.span()
            if kind == "name":
                start += _non_name_prefix_length(match[0])
            context_words = re.findall(
                r"[^\W\d_]+", text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower()
            )
            adjacent_chars = text[max(start - 1, 0) : start] + text[end : end + 1]
            yield Candidate(
                kind,
                start,
                end,
                text[start:end],
                context_words[-_CONTEXT_WORDS:],
                adjacent_chars,
            )


def _non_name_prefix_length(name: str) -> int:
    """Return the length of a capitalized prefix that is not part of the name ("Dear " in "Dear Anna Weber"), or 0."""
    first_word, second_word, *_ = name.split()
    has_prefix = first_word.lower() in _CONTEXT_KEYWORDS["name"] or (
        first_word not in _GIVEN_NAMES and second_word in _GIVEN_NAMES
    )
    return len(first_word) + 1 if has_prefix else 0


def strict_format(span: Candidate) -> int:
    # Short passwords have no fixed format and keys can resemble checksums, so leave both to the context labelers.
    if span.kind not in _STRICT_FORMATS or (
        span.kind == "secret" and (len(span.text) < 16 or counter_cue_word(span))
    ):
        return ABSTAIN
    return (
        YES
        if _STRICT_FORMATS[span.kind].fullmatch(span.text) and valid_number(span) != NO
        else NO
    )


def valid_number(span: Candidate) -> int:
    validator = {
        "ip": is_ipv4,
        "card": is_card,
        "phone": is_phone,
        "iban": _is_valid_iban,
    }.get(span.kind)
    return ABSTAIN if validator is None else YES if validator(span.text) else NO


def inside_longer_code(span: Candidate) -> int:
    return NO if re.search(r"[\w/-]", span.neighbours) else ABSTAIN


def known_given_name(span: Candidate) -> int:
    return (
        ABSTAIN
        if span.kind != "name"
        else YES if span.text.split()[0] in _GIVEN_NAMES else NO
    )


def known_surname(span: Candidate) -> int:
    if span.kind != "name":
        return ABSTAIN
    *leading_words, last_word = span.text.split()
    return (
        YES
        if last_word in _SURNAMES
        else NO if last_word in leading_words or not leading_words else ABSTAIN
    )


def known_beginning(span: Candidate) -> int:
    if (
        span.text.startswith(_KNOWN_PREFIXES.get(span.kind, ()))
        and valid_number(span) != NO
    ):
        return YES
    return (
        NO
        if span.kind == "secret" and span.text == extract_digits(span.text)
        else ABSTAIN
    )


def impersonal_value(span: Candidate) -> int:
    return (
        NO
        if span.text in _NON_PII_VALUES or len(set(span.text) - set(" .-")) == 1
        else ABSTAIN
    )


def cue_word(span: Candidate) -> int:
    return (
        ABSTAIN if _CONTEXT_KEYWORDS[span.kind].isdisjoint(span.words_before) else YES
    )


def counter_cue_word(span: Candidate) -> int:
    return ABSTAIN if _NEGATIVE_CONTEXT_KEYWORDS.isdisjoint(span.words_before) else NO


LABELERS = (
    strict_format,
    valid_number,
    inside_longer_code,
    known_given_name,
    known_surname,
    known_beginning,
    impersonal_value,
    cue_word,
    counter_cue_word,
)


def apply_labelers(span: Candidate) -> list[int]:
    return [labeler(span) for labeler in LABELERS]


def extract_span_features(span: Candidate) -> list[str]:
    """Return the classifier features that complement the labeler votes: shape, length and preceding word."""
    shape = re.sub(r"\d+", "9", re.sub(r"[^\W\d_]+", "a", span.text))
    features = (
        f"shape {shape[:12]}",
        f"length {len(span.text).bit_length()}",
        f"after {span.words_before[-1:]}",
    )
    return [f"{span.kind} {feature}" for feature in features]


def _is_valid_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )
