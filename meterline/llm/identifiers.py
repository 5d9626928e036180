"""Detect direct identifiers (PII) in text: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

IDENTIFIER_TYPES = ("email", "ip", "card", "phone")

_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AT_WORD_START = re.compile(f"(?<!{_LOCAL_PART_CHAR}){_EMAIL.pattern}")
# The lookbehind prevents the search from restarting at every digit of a long number.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile("[^0-9]+")


class Mention(NamedTuple):
    """An identifier's span in code points, with its canonical form in ``entity``."""

    kind: str
    start: int
    end: int
    entity: str


def find_identifiers(text: str) -> list[Mention]:
    """Return the leftmost matches of each kind that pass validation, ordered by kind and then start offset.

    Runs in linear time. Matches of the same kind do not overlap, and no part of a match that fails
    validation is rescanned.
    """
    mentions = [
        Mention("email", *match.span(), match[0].lower())
        for match in _find_emails(text)
    ]
    if any(digit in text for digit in "0123456789"):
        for kind, pattern, parse in _NUMERIC_MATCHERS:
            matches = ((match, parse(match[0])) for match in pattern.finditer(text))
            mentions += [
                Mention(kind, *match.span(), entity)
                for match, entity in matches
                if entity
            ]
    return mentions


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield email matches. Only word starts and the end of the previous match need to be tried as start positions."""
    position = 0
    while text.find("@", position) >= 0:
        match = _EMAIL.match(text, position) or _EMAIL_AT_WORD_START.search(
            text, position
        )
        if not match:
            return
        yield match
        position = match.end()


def _parse_ip_address(match: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _parse_card_number(match: str) -> str | None:
    digits = _NOT_DIGITS.sub("", match)
    return digits if 13 <= len(digits) <= 19 and passes_luhn(digits) else None


def _parse_phone_number(match: str) -> str | None:
    digits = _NOT_DIGITS.sub("", match)
    return digits if 9 <= len(digits) <= 15 else None


_NUMERIC_MATCHERS: list[tuple[str, re.Pattern, Callable[[str], str | None]]] = [
    ("ip", _IP, _parse_ip_address),
    ("card", _CARD, _parse_card_number),
    ("phone", _PHONE, _parse_phone_number),
]
