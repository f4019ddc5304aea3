"""Detect direct identifiers (PII) in text: email addresses, IP addresses, card numbers and phone numbers.

Each pattern consumes a full run of its leading characters before matching the remainder, so a long
non-matching run is scanned once instead of being rescanned from every position.
"""

from __future__ import annotations

import re
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")
# Every identifier contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile("[^0-9]+")


class Identifier(NamedTuple):
    kind: str
    start: int
    end: int
    value: str
    """Normalized value, shared by all formatting variants of the identifier."""


def find_identifiers(text: str) -> list[Identifier]:
    """Return the leftmost matches of each kind that pass validation, sorted by start offset, then ``KINDS`` order.

    Matches of the same kind never overlap, and invalid matches are not searched for shorter valid ones.
    """
    identifiers = []
    for match in _EMAIL.finditer(text) if "@" in text else ():
        if match[1]:
            identifiers.append(Identifier("email", *match.span(), match[0].lower()))
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if match[1] and all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            identifiers.append(Identifier("ip", *match.span(), ".".join(octets)))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", match[0])
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            identifiers.append(Identifier("card", *match.span(), digits))
    for match in _PHONE.finditer(text):
        digits = _NOT_DIGITS.sub("", match[0])
        if 10 <= len(digits) <= 15:
            identifiers.append(Identifier("phone", *match.span(), f"+{digits}"))
    return sorted(identifiers, key=lambda identifier: identifier.start)


def _passes_luhn(digits: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0
