"""Labeling functions: cheap, noisy heuristics that vote on whether a candidate is PII.

Each takes a ``Mention`` and returns ``True``, ``False``, or ``None`` to abstain.
"""

import ipaddress
import re
from typing import NamedTuple

from shortfinal.llm import pii_gazetteer as gazetteer
from shortfinal.llm.pii_candidates import (
    CAPITALISED,
    Candidate,
    extract_digits,
    is_card_number,
    is_phone_number,
)

CONTEXT_CHARACTERS, CONTEXT_WORDS = 48, 4


class Mention(NamedTuple):
    """A candidate's text with its left and right context."""

    kind: str
    before: str
    value: str
    after: str


def extract_mention(text: str, candidate: Candidate) -> Mention:
    """Extract a candidate's value and surrounding context from the text."""
    kind, start, end, _ = candidate
    before = text[max(0, start - CONTEXT_CHARACTERS) : start]
    return Mention(kind, before, text[start:end], text[end : end + 3])


_FORMAT_PATTERNS = {
    "email": re.compile(r"\w.*\W[A-Za-z]{2,}"),
    "ip": re.compile(r"(?:(?:1?\d?\d|2[0-5]\d)(?:\.|$)){4}|\w+(?::\w+){7}|.+::.+"),
    "card": re.compile(r"\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})"),
    "phone": re.compile(r"\+.{9,}|(?:\(\d+\) ?|0\d+[ .-]|\d{3}[.-])\d{3,4}[ .-]\d{4}"),
    "ssn": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
    "address": re.compile(r"[1-9]\d* .*[A-Z][a-z]+"),
}


def usual_layout(mention: Mention) -> bool | None:
    """Regex: check that the value matches the standard format for its kind."""
    pattern = _FORMAT_PATTERNS.get(mention.kind)
    return pattern and bool(pattern.fullmatch(mention.value))


def valid_number(mention: Mention) -> bool | None:
    """Regex: validate the value's checksum or numeric ranges."""
    match mention.kind:
        case "card":
            return is_card_number(mention.value)
        case "phone":
            return is_phone_number(mention.value)
        case "iban":
            iban = mention.value.replace(" ", "")
            return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
        case "ip":
            try:
                ipaddress.ip_address(mention.value)
            except ValueError:
                return False
            return True
    return None


def not_a_filler(mention: Mention) -> bool | None:
    """Regex: vote against placeholder values that repeat a single character or word."""
    parts = (
        mention.value.split()
        if mention.kind == "name"
        else re.findall(r"\w", mention.value)
    )
    return False if len(set(parts)) == 1 else None


def known_start(mention: Mention) -> bool | None:
    """Gazetteer: check for a leading given name, card issuer prefix or IBAN country code."""
    value = mention.value.lower()
    match mention.kind:
        case "name" if _starts_with_name_cue(mention):
            return False
        case "name":
            return _gazetteer_vote(value.split()[0], gazetteer.GIVEN_NAMES)
        case "card":
            return extract_digits(value).startswith(gazetteer.CARD_PREFIXES)
        case "iban":
            return gazetteer.IBAN_LENGTHS.get(value[:2]) == len(value.replace(" ", ""))
    return None


def known_end(mention: Mention) -> bool | None:
    """Gazetteer: check for a trailing surname, top-level domain or street suffix."""
    last_word = re.split(r"\W", mention.value.lower())[-1]
    match mention.kind:
        case "name":
            return _gazetteer_vote(last_word, gazetteer.SURNAMES)
        case "email":
            return last_word in gazetteer.TOP_LEVEL_DOMAINS
        case "address":
            return last_word in gazetteer.STREET_WORDS
    return None


def announced(mention: Mention) -> bool | None:
    """Context: vote based on the nearest preceding cue word, and against dates without a cue."""
    cues = gazetteer.CUES[mention.kind].split()
    window_size = 1 if mention.kind == "name" else CONTEXT_WORDS
    for word in reversed(
        re.findall(r"[^\W\d_]+", mention.before.lower())[-window_size:]
    ):
        if word in cues or word in gazetteer.NEGATIVE_CUES:
            return word in cues
    return False if mention.kind == "birthdate" else None


def stands_alone(mention: Mention) -> bool | None:
    """Context: vote against values embedded in a longer word or number."""
    pattern = r"\w" if mention.kind in ("name", "address", "email") else r"\w|[ ./:-]\d"
    is_embedded = re.match(pattern, mention.before[::-1]) or re.match(
        pattern, mention.after
    )
    return False if is_embedded else None


def _starts_with_name_cue(mention: Mention) -> bool:
    """Check whether a word pair starts with a cue such as "Dear" and the next pair is the name."""
    has_next_word = re.match(f" {CAPITALISED}", mention.after) is not None
    return (
        has_next_word
        and mention.value.split()[0].lower() in gazetteer.CUES["name"].split()
    )


def _gazetteer_vote(word: str, names: frozenset[str]) -> bool | None:
    if word in gazetteer.NON_NAME_WORDS:
        return False
    return word in names or None


LABELERS = (
    usual_layout,
    valid_number,
    not_a_filler,
    known_start,
    known_end,
    announced,
    stands_alone,
)
