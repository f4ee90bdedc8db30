"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "name", "account", "secret")

# The first two patterns consume the leading run even when the rest is missing. No valid match can
# start inside such a run, so skipping it is safe and avoids rescanning long runs.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


class Span(NamedTuple):
    """A PII span, with code point offsets (end exclusive) and whether a pattern detected it."""

    kind: str
    start: int
    end: int
    by_pattern: bool = True


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping matches of each PII kind that pass validation."""
    spans = []
    if "@" in text:
        spans += [
            Span("email", *match.span()) for match in _EMAIL.finditer(text) if match[1]
        ]
    if _DIGIT.search(text):
        rules = (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        )
        for kind, pattern, is_valid in rules:
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match)
            ]
    return spans


def extract_digits(text: str) -> str:
    """Return the ASCII digits in ``text``."""
    return "".join(_DIGIT.findall(text))


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def _is_ip(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return bool(match[1]) and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    digits = extract_digits(match[0])
    return 14 <= len(digits) <= 19 and luhn_remainder(digits) == 0


def _is_phone(match: re.Match) -> bool:
    return 10 <= len(extract_digits(match[0])) <= 15
