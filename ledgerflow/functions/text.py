"""Normalization and matching of free text from banks and households."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lower,
    octet_length,
    regexp_replace,
    translate,
    upper,
    when,
)

# Transfer keywords and honorifics that banks prepend to a payee. A dot matches any character.
PAYEE_PREFIXES = (
    "VIR INST",
    "WEB",
    "DE",
    "VERS",
    "MLLE.",
    "MLLE",
    "MR.",
    "MR",
    "M.",
    "M",
    "M.OU",
    "OU",
    "MME",
    "ET",
)

# Stripped in order: card code, trailing dates and times, prefixes, surrounding whitespace.
_PAYEE_NOISE_PATTERNS = (
    r"(?U)^[A-Z][0-9]{4}\s+",
    r"(?U)(?:\s++[0-9]{2}[/H][0-9]{2})++\z",
    rf"(?sU)^(?:(?:{'|'.join(PAYEE_PREFIXES)})\s+)++",
    r"(?U)^\s+|\s+\z",
)

# This code point range covers all precomposed accented letters.
_ACCENTED_RANGE = range(0xC0, 0x3100)


def fold_literal(text: str) -> str:
    """Lowercase a Python string and strip its accents, matching :func:`fold`."""
    decomposed = unicodedata.normalize("NFD", text.lower())
    unaccented = "".join(
        char for char in decomposed if unicodedata.category(char) != "Mn"
    )
    return unicodedata.normalize("NFC", unaccented)


_UNACCENTED_LETTERS = {
    letter: plain
    for letter in map(chr, _ACCENTED_RANGE)
    if letter == letter.lower()
    and len(plain := fold_literal(letter)) == 1
    and plain != letter
}


def fold(text: Column | str) -> Column:
    """Return a case- and accent-insensitive comparison key. Whitespace is preserved."""
    lowered = lower(text)
    unaccented = translate(
        lowered, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lowered).otherwise(regexp_replace(unaccented, r"\p{Mn}", ""))


def is_any_of(text: Column | str, *values: str) -> Column:
    """Check whether ``text`` equals any of ``values``, ignoring case and accents."""
    return fold(text).isin(*map(fold_literal, values))


def normalize_payee(payee: Column | str) -> Column:
    """Uppercase a payee and collapse repeated whitespace into a single space."""
    return regexp_replace(upper(payee), r"(?U)\s{2,}", " ")


def strip_payee_noise(payee: Column) -> Column:
    """Strip the card code, dates, prefixes and surrounding whitespace from a normalized payee."""
    for pattern in _PAYEE_NOISE_PATTERNS:
        payee = regexp_replace(payee, pattern, "")
    return payee


def like_pattern(raw_pattern: Column | str) -> Column:
    """Sanitize a user-supplied pattern for use with ``LIKE``.

    Spark rejects a backslash before an ordinary character or at the end of a pattern. The former
    is removed and the latter is escaped as a literal.
    """
    sanitized = regexp_replace(raw_pattern, r"(?s)(\\[%_\\])|\\(.)", "$1$2")
    return regexp_replace(sanitized, r"(?s)^(?:[^\\]|\\.)*+(\\)\z", "$0$1")


def like_literal(text: Column | str) -> Column:
    """Escape ``text`` so that ``LIKE`` matches it literally."""
    return regexp_replace(text, r"[%_\\]", r"\\$0")
