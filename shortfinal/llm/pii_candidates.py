"""Candidate span generation for PII detection.

*Base* candidates pass strict validation and are always reported. All other candidates are scored
by the labelers and the classifier. Every search runs in time linear in the text length.
"""

import re
import string
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

from shortfinal.llm.pii_gazetteer import STREET_WORDS

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn", "birthdate", "address", "name")
CAPITALISED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++"


class Candidate(NamedTuple):
    """A text span with code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    base: bool = False


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in a value."""
    return re.sub("[^0-9]", "", value)


def is_ipv4(value: str) -> bool:
    """Check that every octet of a dotted-decimal value is at most 255."""
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def is_card_number(value: str) -> bool:
    """Check that a value has 12 to 19 digits and a valid Luhn checksum."""
    digits = extract_digits(value)
    weighted = (int(digit) << index % 2 for index, digit in enumerate(reversed(digits)))
    return 12 <= len(digits) <= 19 and sum(n // 10 + n % 10 for n in weighted) % 10 == 0


def is_phone_number(value: str) -> bool:
    """Check that a value has 9 to 15 digits, the length of a complete phone number."""
    return 9 <= len(extract_digits(value)) <= 15


_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Each entry: kind, pattern, validator for base candidates, digit counts allowed for non-base ones.
_NUMERIC_DETECTORS = (
    ("ip", re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), is_ipv4, range(4, 13)),
    ("card", re.compile(r"[0-9](?:[ -]?[0-9])++"), is_card_number, range(13, 20)),
    ("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), is_phone_number, range(7, 9)),
)
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"
_LOOSE_PATTERNS = {
    "email": rf"(?i)\b[a-z0-9._+-]{{1,64}}{_AT}[a-z0-9-]{{1,63}}(?:{_DOT}[a-z0-9-]{{1,63}})+",
    "ip": r"\b[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}\b",
    "phone": r"(?:\([0-9]{2,4}\) ?|\b[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}\b",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ssn": r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
    "birthdate": r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
    "address": rf"\b[0-9]{{1,5}} (?:[A-Z][a-z]{{1,20}} ){{1,3}}(?i:{'|'.join(STREET_WORDS)})\b",
}
_LOOSE_REGEXES = {
    kind: re.compile(pattern) for kind, pattern in _LOOSE_PATTERNS.items()
}
# Line prefilter: every pattern above matches within one line and requires one of these characters.
_REST_OF_SUSPECT_LINE = re.compile(r"[0-9@(\[].*")
_CAPITALISED_RUN = re.compile(f"{CAPITALISED}(?: {CAPITALISED})++")


def find_candidates(text: str) -> list[Candidate]:
    """Return all base candidates, which may overlap across kinds, and any others disjoint from them."""
    candidates = list(_find_names(text))
    for match in _REST_OF_SUSPECT_LINE.finditer(text):
        candidates += _find_line_candidates(
            text, text.rfind("\n", 0, match.start()) + 1, match.end()
        )
    base_spans = [span for span in candidates if span.base]
    if not base_spans:
        return candidates
    base_mask = bytearray(len(text))
    for span in base_spans:
        base_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    return base_spans + [
        span for span in candidates if base_mask.find(1, span.start, span.end) < 0
    ]


def _find_line_candidates(text: str, start: int, end: int) -> Iterator[Candidate]:
    yield from _find_emails(text, start, end)
    for kind, pattern, validator, digit_range in _NUMERIC_DETECTORS:
        for match in pattern.finditer(text, start, end):
            is_valid = validator(match[0])
            if is_valid or len(extract_digits(match[0])) in digit_range:
                yield Candidate(kind, *match.span(), is_valid)
    for kind, pattern in _LOOSE_REGEXES.items():
        for match in pattern.finditer(text, start, end):
            yield Candidate(kind, *match.span())


def _find_emails(text: str, cursor: int, end: int) -> Iterator[Candidate]:
    """Yield leftmost email matches. Anchoring on ``@`` avoids rescanning long words without one."""
    for domain in _MAIL_DOMAIN.finditer(text, cursor, end):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        cursor = domain.start()
        if start < domain.start():
            yield Candidate("email", start, domain.end(), True)
            cursor = domain.end()


def _find_names(text: str) -> Iterator[Candidate]:
    """Yield a name candidate for every pair of adjacent capitalised words."""
    for run in _CAPITALISED_RUN.finditer(text):
        for first, second in pairwise(re.finditer(r"\S+", run[0])):
            yield Candidate(
                "name", run.start() + first.start(), run.start() + second.end()
            )
