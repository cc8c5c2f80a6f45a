"""Generate candidate PII spans and extract the features used to classify them."""

from __future__ import annotations

import ipaddress
from collections.abc import Iterator
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone")

# Prefilter: every span contains a match for this pattern, so texts without one can be skipped.
TRIGGER_PATTERN = r"(?i)[0-9@]|[\[({]at[\])}]|[ \[({]dot[ \])}]"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


_DIGITS = regex.compile(r"[0-9]+")
_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def extract_digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def passes_luhn(digits: str) -> bool:
    checksum = sum(map(int, digits[::-2])) + sum(
        _LUHN_DOUBLED[int(digit)] for digit in digits[-2::-2]
    )
    return checksum % 10 == 0


def _is_dotted_quad(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = extract_digits(text)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


# Strict formats as (kind, pattern, validator). A match can start only at the end of the previous
# match or at the start of its run of characters. Anchoring it there keeps the search linear.
_STRICT_PATTERNS = (
    (
        "email",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    ("ip", regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_dotted_quad),
    ("card", regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"), _is_card_number),
    (
        "phone",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
)

_AT_PATTERN = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT_PATTERN = r"(?: ?[\[({]dot[\])}] ?| dot |\[\.\])"
_LOOSE_PATTERNS = (
    (
        "email",
        regex.compile(
            rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+(?:{_DOT_PATTERN}[\w-]{{1,64}}+){{0,3}}"
            rf"{_AT_PATTERN}[\w-]{{1,63}}+(?:(?:\.|{_DOT_PATTERN})[\w-]{{1,63}}+){{1,6}}"
        ),
    ),
    (
        "ip",
        regex.compile(
            rf"(?ai)(?<!\d)\d{{1,3}}(?:(?:\.|{_DOT_PATTERN})\d{{1,3}}){{3}}(?!\d)"
        ),
    ),
    (
        "ip",
        regex.compile(r"(?i)(?<![\w:])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}(?!\w)"),
    ),
)
_DIGIT_GROUP = regex.compile(r"\([0-9]{1,5}\)|\+?[0-9]+")
_DIGIT_SEPARATORS = ("", " ", "-", ".", "/")
_DIGIT_COUNTS = {"phone": range(7, 16), "card": range(13, 20)}


def find_strict_spans(text: str) -> list[Span]:
    """Return each strict pattern's leftmost non-overlapping matches that pass validation."""
    return [
        Span(kind, *match.span())
        for kind, pattern, is_valid in _STRICT_PATTERNS
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def generate_candidate_spans(text: str) -> Iterator[Span]:
    """Yield loose pattern matches and digit-group runs of phone or card length. Spans may overlap."""
    for kind, pattern in _LOOSE_PATTERNS:
        yield from (Span(kind, *match.span()) for match in pattern.finditer(text))
    runs, previous_end = [], 0
    for group in _DIGIT_GROUP.finditer(text):
        if text[previous_end : group.start()] not in _DIGIT_SEPARATORS:
            runs = []
        n_digits, previous_end = len(group[0].strip("+()")), group.end()
        runs = [
            (start, count + n_digits)
            for start, count in [*runs, (group.start(), 0)]
            if count < 19
        ]
        for start, count in runs:
            kinds = (
                kind
                for kind, valid_counts in _DIGIT_COUNTS.items()
                if count in valid_counts
            )
            yield from (Span(kind, start, previous_end) for kind in kinds)


_CONTEXT_CHARACTERS = 32
_FORMAT_PATTERNS = [
    regex.compile(pattern, regex.IGNORECASE)
    for pattern in (
        r"^(?:19|20)\d\d[-./]\d\d[-./]\d\d\b|^\d\d[-./]\d\d[-./](?:19|20)\d\d\b",
        r"^(?:19|20)\d\d\b",
        r"^(?:4|5[1-5]|3[0478]|6[05])",
        r"[\[({]at[\])}]",
        r" at ",
        r"\bdot\b",
        r"\b[a-z]{2,4}$",
    )
]
_LEFT_CONTEXT_PATTERNS = [
    regex.compile(pattern, regex.IGNORECASE)
    for pattern in (
        r"[0-9)][ ./-]?$",
        r"[0-9][./:,-]$",
        r"(?:\p{L}-?|[#$€£=_/])$",
        r"\b(?:t[eé]l\w*|phone|call|fax|mobile|cell|dial|sms|handy|m[oó]vil)\b\D*$",
        r"\b(?:card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta)\b\D*$",
        r"\b(?:e-?mail|mail|write|contact|kontakt|courriel|correo)\b\D*$",
        r"\b(?:ip|ipv6|host|server|client|address|login)\b\D*$",
        r"\b(?:order|invoice|isbn|serial|version|build|tracking|ref|id|sku|total|mac|page)\b\D*$",
    )
]
_RIGHT_CONTEXT_PATTERNS = [
    regex.compile(pattern)
    for pattern in (r"[ ./-]?[0-9(]", r"[./:,-][0-9]", r"[\p{L}%_/]")
]


def _is_address(text: str) -> bool:
    try:
        ipaddress.ip_address(text if ":" in text else ".".join(_DIGITS.findall(text)))
    except ValueError:
        return False
    return True


def features(text: str, span: Span) -> list[float]:
    """Extract format features and left and right context features for a candidate span."""
    span_text = text[span.start : span.end]
    left_context = text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start]
    group_lengths = [len(group) for group in _DIGITS.findall(span_text)] or [0]
    return [
        *(span.kind == kind for kind in KINDS),
        len(span_text),
        len(group_lengths),
        sum(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        *map(span_text.count, " -./:(+@"),
        span_text.lstrip("(").startswith("0"),
        span_text.startswith(("+", "(")),
        span.kind == "card" and passes_luhn(extract_digits(span_text)),
        span.kind == "ip" and _is_address(span_text),
        *(bool(pattern.search(span_text)) for pattern in _FORMAT_PATTERNS),
        *(bool(pattern.search(left_context)) for pattern in _LEFT_CONTEXT_PATTERNS),
        *(bool(pattern.match(text, span.end)) for pattern in _RIGHT_CONTEXT_PATTERNS),
    ]
