"""Extraction of validated PII, candidate identifiers and their context patterns from a text.

All regexes run in linear time, even on megabytes of digits or letters with no spaces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

SEED_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 48
"""Size of the context window on each side of a mention, in characters."""
MIN_IDENTIFIER_LENGTH = 6

# Also match runs of address characters with no domain, so each run is scanned only once.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CANDIDATE = re.compile(
    r"""
    (?<![\w.+-]) (?: \( (?=[0-9]{2,4}\)) )?
    [^\W0-9]*+ (?: [.+-] [^\W0-9]*+ )*+ [0-9@]
    (?: [\w@] | [.+-](?=\w) | (?<=[0-9]) [ ()-]{1,2} (?=[0-9]) )*+
    """,
    re.VERBOSE,
)
_NOT_DIGIT = re.compile(r"[^0-9]")
_DIGITS = re.compile(r"[0-9]+")
_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Mention(NamedTuple):
    """A span in code points, with ``end`` exclusive. ``kind`` is set only for validated seeds."""

    kind: str | None
    start: int
    end: int
    value: str
    patterns: list[str]


def find_mentions(text: str) -> list[Mention]:
    """Return seeds ordered by kind and start offset, then candidates that overlap no seed."""
    spans: list[tuple[str | None, int, int]] = list(find_seed_spans(text))
    seed_mask = bytearray(len(text))
    for _, start, end in spans:
        seed_mask[start:end] = b"\1" * (end - start)
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        if end - start >= MIN_IDENTIFIER_LENGTH and seed_mask.find(1, start, end) < 0:
            spans.append((None, start, end))
    return [
        Mention(
            kind,
            start,
            end,
            text[start:end].lower(),
            _extract_context_patterns(text, start, end),
        )
        for kind, start, end in spans
    ]


def find_seed_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield each kind's valid leftmost matches. Substrings of an invalid match aren't retried."""
    detectors = (
        ("email", "@", _EMAIL, lambda value: "@" in value),
        ("ip", ".", _IP, _is_ip),
        ("card", "", _CARD, _is_card),
        ("phone", "+", _PHONE, lambda value: 9 <= len(_NOT_DIGIT.sub("", value)) <= 15),
    )
    for kind, required_substring, pattern, is_valid in detectors:
        if required_substring in text:
            yield from (
                (kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            )


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _NOT_DIGIT.sub("", value)
    if not 13 <= len(digits) <= 19:
        return False
    checksum = sum(map(int, digits[::-2])) + sum(
        _LUHN_DOUBLED[int(digit)] for digit in digits[-2::-2]
    )
    return checksum % 10 == 0


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return same-line patterns: the previous word, the previous two, and one word on each side."""
    before = text[max(start - CONTEXT_CHARS, 0) : start].rpartition("\n")[2]
    after = text[end : end + CONTEXT_CHARS].partition("\n")[0]
    left, right = (
        _DIGITS.sub("0", context.lower()).split() for context in (before, after)
    )
    if not left:
        return []
    patterns = ([left[-1], "_"], [*left[-2:], "_"], [left[-1], "_", *right[:1]])
    return sorted({" ".join(pattern) for pattern in patterns})
