"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers.

Matches are leftmost and non-overlapping within an entity type. A match that fails validation is dropped without
retrying its substrings.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")

EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind anchors matches to the start of a digit run, which keeps the search linear on long runs.
IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """An entity span covering the code point offsets ``[start, end)`` of a text."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield the valid matches for all base entity types, grouped by type."""
    yield from _find_emails(text)
    for kind, pattern, is_valid in (
        ("ip", IP_PATTERN, is_ip),
        ("card", CARD_PATTERN, is_card),
        ("phone", PHONE_PATTERN, is_phone),
    ):
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def is_ip(value: str) -> bool:
    """Return whether every octet is at most 255."""
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_card(value: str) -> bool:
    """Return whether the value has 12 to 19 digits and passes the Luhn check."""
    digits = extract_digits(value)[::-1]
    if not 12 <= len(digits) <= 19:
        return False
    return (
        sum(map(int, digits[::2]))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    ) % 10 == 0


def is_phone(value: str) -> bool:
    """Return whether the value has 9 to 15 digits."""
    return 9 <= len(extract_digits(value)) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for the local part. A forward search would be quadratic in word length."""
    last_match_end = 0
    for domain_match in DOMAIN_PATTERN.finditer(text):
        start = domain_match.start()
        while start > last_match_end and text[start - 1] in EMAIL_LOCAL_CHARS:
            start -= 1
        if start < domain_match.start():
            last_match_end = domain_match.end()
            yield Span("email", start, last_match_end)
