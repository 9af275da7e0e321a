"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(found: str) -> bool:
    digits = _extract_digits(found)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Each kind maps to (prefilter, pattern, validator). Texts that do not match the prefilter are skipped. The
# first two patterns also consume prefixes that never complete a match, which keeps the search linear in time.
_PATTERNS = {
    "email": (
        "@",
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        lambda found: "@" in found,
    ),
    "ip": (r"\.[0-9]", r"[0-9]+(?:(?:\.[0-9]++){3})?", _is_ip),
    "card": ("", r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (
        "",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 10 <= len(_extract_digits(found)) <= 15,
    ),
}
_COMPILED_PATTERNS = [
    (kind, re.compile(prefilter), re.compile(pattern), is_valid)
    for kind, (prefilter, pattern, is_valid) in _PATTERNS.items()
]

PATTERN_KINDS = tuple(_PATTERNS)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by start, then pattern order."""
    spans = [
        Span(kind, *match.span())
        for kind, prefilter, pattern, is_valid in _COMPILED_PATTERNS
        if prefilter.search(text)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)
