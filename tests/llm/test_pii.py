"""Test strict PII spans against reference regexes, and weakly supervised detection of the rest.

All names, addresses and numbers in this module are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ledgerflow.llm import pii, queries
from ledgerflow.llm.pii_candidates import find_candidates
from tests.compare import collect_rows

CARD_NUMBER = "4000 0000 0000 0002"


def is_card(value):
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    luhn_digits = "".join(
        str(digit * (1 + pos % 2)) for pos, digit in enumerate(digits)
    )
    return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0


REFERENCE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= sum(map(str.isdigit, value)) <= 15,
    ),
]


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in REFERENCE_RULES
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(documents):
    rng = random.Random(0)
    given_names = ["Anna", "Pablo", "Claire", "John"]
    surnames = ["Meyer", "Smith", "Dubois"]
    texts = []
    for _ in range(200):
        name = f"{rng.choice(given_names)} {rng.choice(surnames)}"
        filler = "".join(rng.choices("abcdefgh", k=5))
        texts += [
            f"kind regards, {name} {filler}",
            f"we saw {filler.title()} Harbour {filler}",
        ]
    return pii.fit_pii_model(documents([*texts, None, ""]))


TEXT_FRAGMENTS = [
    *"a@.-_+( 1é🎂",
    "x@y.z",
    "10.0.",
    "255",
    "256",
    "007",
    CARD_NUMBER,
    "+1 (555) 010-2030",
]


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_strict_candidates_match_reference_regexes(text):
    candidates = find_candidates(pa.array([text])).get(0, [])
    actual = [
        (span.kind.name, span.start, span.end)
        for span in candidates
        if span.kind.strict
    ]
    assert actual == find_reference_spans(text)


@pytest.mark.parametrize(
    "filler", ["a", "1", "1 ", "1.", "Aa", "Aa ", "+1 ", "a@", "a dot "]
)
def test_long_repetitive_input_is_scanned_in_linear_time(filler):
    text = f"Ann Lee [at] 7 {filler * 100_000}, x@y.org"
    assert find_candidates(pa.array([text]))[0][-1].value == "x@y.org"


def test_estimates_labelling_function_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.6, 0.7, 0.9])
    true_labels = np.where(rng.random((40_000, 1)) < pii.PII_PRIOR, 1, -1)
    votes = np.where(rng.random((40_000, 5)) < accuracies, true_labels, -true_labels)
    patterns_and_counts = np.unique(
        votes * (rng.random(votes.shape) < 0.6), axis=0, return_counts=True
    )
    assert pii.estimate_accuracies(*patterns_and_counts) == pytest.approx(
        accuracies, abs=0.02
    )


def test_redacts_non_strict_kinds_using_votes_and_learned_context(model, documents):
    cases = {
        "ask Dr. Quillon or Maria Schmidt": "ask Dr. [NAME] or [NAME]",
        "kind regards, Zorba Quux": "kind regards, [NAME]",
        "mail jo [at] example [dot] org": "mail [SPELLED_EMAIL]",
        "call (555) 010-2030, SSN 219-09-9999": "call [PHONE_NUMBER], SSN [NATIONAL_ID]",
        "pay DE89 3704 0044 0532 0130 00 now": "pay [IBAN] now",
        "born 1984-03-02, lives at 12 Elm Street": "born [BIRTH_DATE], lives at [ADDRESS]",
        "mistyped card 4000 0000 0000 0003": "mistyped card [CARD_NUMBER]",
        f"{CARD_NUMBER} {CARD_NUMBER}": "[CARD_NUMBER] [CARD_NUMBER]",
        "🎂 10.0.0.1@x.org, login from 2001:db8::8a2e:370": "🎂 [EMAIL], login from [IPV6]",
    }
    clean_texts = [
        "we saw Zorba Harbour",
        "the Apache License",
        "invoice 5550102030",
        "on 2024-03-02",
    ]
    clean_texts += ["4000000000000003", "999.1.1.1", "Der Der Der Der", "", None]
    redacted_df = pii.redact_pii(documents([*cases, *clean_texts]), model)
    assert [text for _, text in collect_rows(redacted_df)] == [
        *cases.values(),
        *clean_texts,
    ]


def test_keeps_low_confidence_strict_spans_and_preserves_columns(model, documents):
    docs_df = documents(["build version 1.1.1.1-rc", None]).withColumn("pii", lit(1))
    actual = collect_rows(
        pii.find_pii(docs_df.union(docs_df).withColumn("kind", lit(2)), model).drop(
            "text"
        )
    )
    assert actual[2:] == [(1, [], 2)] * 2 and actual[0] == actual[1]
    (span,) = actual[0][1]
    assert span[:3] == ("ip", 14, 21) and span.confidence < 0.5


def test_model_fitted_on_empty_table_is_usable(documents):
    untrained_model = pii.fit_pii_model(documents())
    assert pii.find_pii(documents(), untrained_model).isEmpty()
    assert collect_rows(
        pii.redact_pii(documents(["Dear John Smith"]), untrained_model)
    ) == [(0, "[NAME]")]


def test_report_hashes_and_counts_match_reference_spans(spark, medium_dir, generated):
    report = {
        row.doc_id: row for row in queries.personal_data(spark, medium_dir).collect()
    }
    for row in generated("documents"):
        actual = report.pop(row["doc_id"])
        expected_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(row["text"])
        ]
        assert (
            actual.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert actual.n_email + actual.n_ip + actual.n_card + actual.n_phone == len(
            expected_spans
        )
        assert set(expected_spans) <= set(actual.spans.split(","))
        assert re.search("[0-9@]", row["text"]) or not actual.spans
    assert not report
