"""High-precision PII detection with regex patterns and validators.

Matches are leftmost and non-overlapping within each kind. A match that fails validation is dropped
without retrying its substrings. The email and IP address patterns consume a non-matching run in one
step, which finds the same matches in linear time.
"""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_card_number(text: str) -> bool:
    return 13 <= len(digits := extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_ipv4_address(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda match: "@" in match,
    ),
    "ip": (re.compile(r"[0-9]++(?:\.[0-9]++\.[0-9]++\.[0-9]++)?"), _is_ipv4_address),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), is_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return the validated matches, ordered by kind and start offset."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, validator) in PATTERNS.items()
        for match in pattern.finditer(text)
        if validator(match[0])
    ]
