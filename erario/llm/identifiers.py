"""Pattern-based detection of personal identifiers (PII). Each search runs in time linear in the text length."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

Span = tuple[int, int]

_EMAIL_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_DOTTED_QUAD = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    """Return whether the last digit is the Luhn check digit of the preceding digits."""
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans. Matching the domain first and extending left avoids trying a local part at every character."""
    search_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARACTERS)
        )
        search_start = domain.start()
        if start < domain.start():
            search_start = domain.end()
            yield start, search_start


def _find_ip_addresses(text: str) -> Iterator[Span]:
    for match in _DOTTED_QUAD.finditer(text):
        octets = (octet.lstrip("0") for octet in match[0].split("."))
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
            yield match.span()


def _find_card_numbers(text: str) -> Iterator[Span]:
    for match in _GROUPED_DIGITS.finditer(text):
        if 13 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield match.span()


def _find_phone_numbers(text: str) -> Iterator[Span]:
    return (
        match.span()
        for match in _INTERNATIONAL_NUMBER.finditer(text)
        if 9 <= len(_extract_digits(match[0])) <= 15
    )


_FINDERS = {
    "email": _find_emails,
    "ip": _find_ip_addresses,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}
KINDS = tuple(_FINDERS)


def find_known_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, stop)`` tuples in ``KINDS`` order, then by start. Spans of different kinds may overlap.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is not searched
    for a shorter valid match.
    """
    return [(kind, *span) for kind, finder in _FINDERS.items() for span in finder(text)]
