"""Extraction of candidate PII spans, with checksum and range validators."""

from __future__ import annotations

import ipaddress
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

_CONTEXT_CHARACTERS = 40


@dataclass(frozen=True)
class PiiKind:
    """A kind of PII, matched by ``pattern`` in texts that pass the cheap ``gate`` prefilter regex.

    For a ``strict`` kind, matches that pass ``check`` are PII regardless of the model score, and
    the rest are dropped. For other kinds, the check is only one signal for the model.
    """

    name: str
    gate: str
    pattern: str
    check: Callable[[str], bool] | None = None
    strict: bool = False


class Candidate(NamedTuple):
    """A span with its text and surrounding context. Offsets are code points, end exclusive."""

    kind: PiiKind
    start: int
    end: int
    value: str
    before: str
    after: str


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in ``value``."""
    return regex.sub("[^0-9]+", "", value)


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        return ipaddress.IPv6Address(value).packed[0] >= 0x20
    except ValueError:
        return False


def _is_card(value: str) -> bool:
    digits = [int(digit) for digit in reversed(extract_digits(value))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 10 <= len(extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


_DIGIT_PATTERN = "[0-9]"
_NAME_PATTERN = r"\p{Lu}(?:'\p{Lu})?\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"
_TITLE_PATTERN = r"\b(?:Mr|Mrs|Ms|Dr|Prof|Mme|Herr|Frau|Sr|Sra)\.? "
_AT_PATTERN = r" ?[\[(](?:at|AT)[\])] ?"
_DOT_PATTERN = r"(?:\.| ?[\[(](?:dot|DOT)[\])] ?| dot )"
_STREET_PATTERN = "(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd)"

# (*SKIP) prevents a failed match from being retried at every later character of the same run,
# which would take quadratic time. It does not change what matches.
PII_KINDS = (
    PiiKind(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        strict=True,
    ),
    PiiKind(
        "ip", _DIGIT_PATTERN, r"[0-9]++(*SKIP)(?:\.[0-9]++){3}", _is_ipv4, strict=True
    ),
    PiiKind("card", _DIGIT_PATTERN, r"[0-9](?:[ -]?[0-9])++", _is_card, strict=True),
    PiiKind(
        "phone", _DIGIT_PATTERN, r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, strict=True
    ),
    PiiKind(
        "spelled_email",
        r"[\[(](?:at|AT)[\])]| dot [a-z]",
        rf"[\w.+-]++(*SKIP)(?:{_AT_PATTERN}[\w-]++(?:{_DOT_PATTERN}[\w-]++)++| at [\w-]++(?: dot [a-z]++)++)",
    ),
    PiiKind(
        "ipv6",
        _DIGIT_PATTERN,
        r"(?i)(?<![\w:])[0-9a-f]{4}(?::[0-9a-f]{0,4}){2,7}(?![\w:])",
        _is_ipv6,
    ),
    PiiKind(
        "iban",
        _DIGIT_PATTERN,
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        _is_iban,
    ),
    PiiKind(
        "card_number",
        _DIGIT_PATTERN,
        r"(?<![0-9])[0-9]{4}([ -]?)(?:[0-9]{4}\1){2}[0-9]{4}\b",
        _is_card,
    ),
    PiiKind(
        "national_id",
        _DIGIT_PATTERN,
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        _is_social_security_number,
    ),
    PiiKind(
        "phone_number",
        _DIGIT_PATTERN,
        r"(?<!\w)(?:(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}"
        r"|0[1-9](?:[ ./-]?[0-9]){8,10})\b",
    ),
    PiiKind(
        "birth_date",
        _DIGIT_PATTERN,
        r"\b(?:[0-9]{4}(?:-[0-9]{2}){2}|(?:[0-9]{1,2}[./]){2}[0-9]{4})\b",
    ),
    PiiKind(
        "address",
        _DIGIT_PATTERN,
        rf"\b(?:[0-9]{{1,5}},? (?:(?:{_NAME_PATTERN} ){{1,3}}{_STREET_PATTERN}"
        rf"|(?:rue|avenue|boulevard)(?: (?:de|du|des|la)){{0,2}}(?: {_NAME_PATTERN}){{1,3}})"
        rf"|(?:\p{{Lu}}\p{{Ll}}{{1,30}}(?:straße|weg|platz)|Calle {_NAME_PATTERN},?) [0-9]{{1,4}})\b",
    ),
    PiiKind(
        "name",
        r"\p{Lu}\p{Ll}+ \p{Lu}['\p{Ll}]|(?:Mrs?|Ms|Dr|Prof|Mme|Sra?)\. ",
        rf"{_TITLE_PATTERN}\K{_NAME_PATTERN}(?: {_NAME_PATTERN}){{0,2}}\b|\b{_NAME_PATTERN}(?: (?!{_TITLE_PATTERN}){_NAME_PATTERN}){{1,2}}\b",
    ),
)


def find_candidates(texts: pa.Array) -> dict[int, list[Candidate]]:
    """Return candidates by row index, sorted by start offset and then in ``PII_KINDS`` order.

    Rows without candidates are omitted. Strict candidates may overlap each other. A non-strict
    candidate is dropped if a strict one covers it.
    """
    prefilters = {kind.gate for kind in PII_KINDS}
    rows_by_prefilter = {
        p: np.flatnonzero(pc.match_substring_regex(texts, p)).tolist()
        for p in prefilters
    }
    text_by_row = {
        row: texts[row].as_py() for row in set().union(*rows_by_prefilter.values())
    }
    candidates_by_row = defaultdict(list)
    for kind in PII_KINDS:
        pattern = regex.compile(kind.pattern)
        for row in rows_by_prefilter[kind.gate]:
            text = text_by_row[row]
            for match in pattern.finditer(text):
                if kind.strict and kind.check and not kind.check(match[0]):
                    continue
                start, end = match.span()
                before = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
                after = text[end : end + _CONTEXT_CHARACTERS]
                candidates_by_row[row].append(
                    Candidate(kind, start, end, match[0], before, after)
                )
    return {
        row: _drop_covered_candidates(candidates)
        for row, candidates in candidates_by_row.items()
    }


def _drop_covered_candidates(candidates: list[Candidate]) -> list[Candidate]:
    filtered, max_strict_end = [], 0
    for candidate in sorted(candidates, key=lambda c: c.start):
        if candidate.kind.strict:
            max_strict_end = max(max_strict_end, candidate.end)
        if candidate.kind.strict or candidate.end > max_strict_end:
            filtered.append(candidate)
    return filtered
