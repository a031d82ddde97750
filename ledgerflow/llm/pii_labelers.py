"""Noisy labeling functions that vote on a candidate: 1 for PII, -1 for not PII, 0 to abstain.

No single labeler has to be reliable, since each one's accuracy is estimated from the corpus.
"""

from __future__ import annotations

import re

from ledgerflow.llm.pii_candidates import Candidate, extract_digits

# Common English, French, German and Spanish names.
GIVEN_NAMES = frozenset(
    """alice ana andreas anna anne antonio barbara camille carlos carmen catherine charles claire
    daniel david elena elizabeth emily emma françois george hans isabel isabelle jacques james jane
    javier jean jennifer john josé juan julia karl klaus laura linda louis lucía luis manuel maria
    maría marie mary michael michel monika nathalie nicolas pablo patricia paul pedro peter
    philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula william
    wolfgang""".split()
)
SURNAMES = frozenset(
    """anderson becker bernard brown clark davis dubois dupont durand fernández fischer garcia
    garcía gómez gonzález harris hoffmann jackson johnson jones laurent lee lefebvre leroy lópez
    martin martínez meyer miller moore moreau müller pérez robinson rodríguez sánchez schmidt
    schneider schulz smith taylor thompson wagner walker weber williams wilson""".split()
)

# Words found in names of organisations, places and works, plus common sentence-initial words.
NON_PERSON_WORDS = frozenset(
    """agency airport association bank bridge center church city college commons company
    corporation council county court department foundation gmbh group hall hospital hotel inc
    institute island lake licence license ltd ministry mount museum new north park prize public
    river saint san school society software south square states station street united university
    west das der die el la las le les los the""".split()
)

# Local parts of role-based email addresses, which do not identify a person.
ROLE_MAILBOXES = frozenset(
    "admin contact info noreply postmaster sales support webmaster".split()
)

# Known top-level domains, card issuer prefixes, calling codes and IBAN country codes.
_KNOWN_VALUE_PATTERNS = {
    "email": r".*\.(?:com|de|edu|es|fr|gov|io|net|org|uk)",
    "card": r"(?:3[47]|4|5[1-5]|60|65).*",
    "phone": r"\+(?:1|33|34|44|49|52).*",
    "iban": r"(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|LU|NL|PT).*",
}

# Common formats for each kind.
_LAYOUT_PATTERNS = {
    "email": r"[a-zA-Z][\w.+-]*(?:@| ?[\[(]).*",
    "ipv6": r"(?:[^:]*:){3,7}[^:]+",
    "card": r"[0-9]{4}(?:[ -][0-9]{4}){3}",
    "phone": r"(?:\+[0-9]+[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
    r"|(?:0|\+33 ?)[1-9](?:[ .][0-9]{2}){4}",
    "iban": r"(?:\w{4} )+\w{1,4}",
    "address": r"[1-9][0-9]{0,2}\b.*|.* [1-9][0-9]{0,2}",
}

# Keywords that typically precede each kind.
_CONTEXT_KEYWORDS = {
    "email": "contact correo courriel email mail reach write",
    "ip": "address client from host ip login",
    "ipv6": "address client from host ip ipv login",
    "card": "amex card carte credit karte mastercard tarjeta visa",
    "phone": "call cell fax mobile phone tel tél telefon teléfono telephone téléphone",
    "iban": "account compte cuenta iban konto transfer",
    "national_id": "security social ssn taxpayer",
    "birth_date": "birth birthday born dob geboren nacida nacido naissance né née",
    "address": "address adresse dirección habite live lives ship vive wohnt",
    "name": "dear dr frau herr mme mr mrs ms name named patient prof signed sr sra",
}

# Keywords that typically precede a non-personal number or title.
NON_PII_KEYWORDS = frozenset(
    """build chapter checksum invoice isbn licensed model order part published ref release released
    section serial sku ticket tracking updated version""".split()
)

# Loosely matched kinds reuse the patterns and keywords of the corresponding strict kind.
_KIND_FAMILIES = {
    "spelled_email": "email",
    "card_number": "card",
    "phone_number": "phone",
}

_CONTEXT_WINDOW_WORDS = 3


def tokenize_words(text: str) -> list[str]:
    """Split text into lowercase alphabetic tokens."""
    return re.findall(r"[^\W\d_]+", text.lower())


def _get_kind_family(candidate: Candidate) -> str:
    return _KIND_FAMILIES.get(candidate.kind.name, candidate.kind.name)


def _matches_pattern(patterns: dict[str, str], candidate: Candidate) -> bool:
    pattern = patterns.get(_get_kind_family(candidate))
    return bool(pattern and re.fullmatch(pattern, candidate.value))


def regex_checksum(candidate: Candidate) -> int:
    """Vote 1 if the span passes its kind's validator and -1 if it fails; abstain if there is none."""
    if candidate.kind.check is None:
        return 0
    return 1 if candidate.kind.check(candidate.value) else -1


def regex_layout(candidate: Candidate) -> int:
    """Vote 1 if the span matches a common format for its kind."""
    return int(_matches_pattern(_LAYOUT_PATTERNS, candidate))


def regex_placeholder(candidate: Candidate) -> int:
    """Vote -1 for placeholder numbers: a single repeated digit or an ascending sequence."""
    return -bool(
        re.fullmatch(r"(.)\1{6,}|0?12345678.*", extract_digits(candidate.value))
    )


def gazetteer_register(candidate: Candidate) -> int:
    """Vote 1 for a known card issuer, calling code, country code or top-level domain."""
    return int(_matches_pattern(_KNOWN_VALUE_PATTERNS, candidate))


def gazetteer_given_name(candidate: Candidate) -> int:
    """Vote 1 for a name with a known given name before its last word."""
    is_name = candidate.kind.name == "name"
    return int(
        is_name and not GIVEN_NAMES.isdisjoint(tokenize_words(candidate.value)[:-1])
    )


def gazetteer_surname(candidate: Candidate) -> int:
    """Vote 1 for a name that ends in a known surname."""
    is_name = candidate.kind.name == "name"
    return int(
        is_name and not SURNAMES.isdisjoint(tokenize_words(candidate.value)[-1:])
    )


def gazetteer_impersonal(candidate: Candidate) -> int:
    """Vote -1 for organisation names, place names and role-based email addresses."""
    words = tokenize_words(candidate.value)
    if _get_kind_family(candidate) == "email":
        return -(not ROLE_MAILBOXES.isdisjoint(words[:1]))
    return -(candidate.kind.name == "name" and not NON_PERSON_WORDS.isdisjoint(words))


def context_personal(candidate: Candidate) -> int:
    """Vote 1 if the span closely follows a context keyword for its kind."""
    keywords = _CONTEXT_KEYWORDS[_get_kind_family(candidate)].split()
    return int(
        any(
            word in keywords
            for word in tokenize_words(candidate.before)[-_CONTEXT_WINDOW_WORDS:]
        )
    )


def context_impersonal(candidate: Candidate) -> int:
    """Vote -1 if the span closely follows a non-PII keyword such as "invoice" or "version"."""
    return -(
        not NON_PII_KEYWORDS.isdisjoint(
            tokenize_words(candidate.before)[-_CONTEXT_WINDOW_WORDS:]
        )
    )


def context_embedded(candidate: Candidate) -> int:
    """Vote -1 if the span is part of a longer identifier or path."""
    return -bool(
        re.search(r"\w[-_/]\Z", candidate.before)
        or re.match(r"[-_/]\w", candidate.after)
    )


LABELERS = (
    regex_checksum,
    regex_layout,
    regex_placeholder,
    gazetteer_register,
    gazetteer_given_name,
    gazetteer_surname,
    gazetteer_impersonal,
    context_personal,
    context_impersonal,
    context_embedded,
)
