"""Test secret scanning against reference regexes and a brute-force sliding-window entropy.

All keys and passwords in this file are fake.
"""

import hashlib
import random
import re
from collections import Counter
from math import log2
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest
from pyspark.sql.functions import col, lit

from ledgerflow.llm import queries
from ledgerflow.llm.secret_scan import (
    CHARACTER_CLASSES,
    max_window_entropy,
    scan_secrets,
)
from tests.compare import collect_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
]
REFERENCE_RULES += [("hex", "[0-9a-f]+", 0, 16)]


def rule_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture
def scan(documents):
    return lambda texts: [
        spans
        for _, spans in collect_rows(
            scan_secrets(documents(texts)), "doc_id", "secrets"
        )
    ]


def test_rule_spans_match_reference_regexes(scan):
    rng = random.Random(0)
    fragments = [
        "Token",
        "API_KEY",
        "secret",
        "ſecret",
        " ",
        "=",
        ":",
        '"',
        "🎂",
        "é\n",
        "a.",
        "AKIA",
    ]
    fragments += ["0123abcd", "ZX81ZX8", "token=", "passwd: '"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)] + [None, ""]
    actual = [
        [span[:3] for span in spans if span.bits is None] for spans in scan(texts)
    ]
    assert actual == list(map(rule_spans, texts))
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES[::3], ids=lambda char_class: char_class.name
)
def test_max_window_entropy_matches_brute_force(documents, characters):
    def entropy(window):
        return -sum(
            n / len(window) * log2(n / len(window)) for n in Counter(window).values()
        )

    rng = random.Random(0)
    window_size = characters.window
    texts = [
        "".join(rng.choices(characters.alphabet[:size], k=18 + size))
        for size in range(1, 50)
    ]
    expected = [
        max(
            (
                entropy(text[i : i + window_size])
                for i in range(len(text) - window_size + 1)
            ),
            default=None,
        )
        for text in texts
    ]
    rows = collect_rows(
        documents(texts).select("doc_id", max_window_entropy(col("text"), characters))
    )
    assert [max_entropy for _, max_entropy in rows] == pytest.approx(expected)


def test_flags_high_entropy_strings_unless_allowlisted_or_matched_by_rule(scan):
    cases = {
        "é q7Rk2Vx9Lm4Zp8Tb1Nw6Yc3H.": [("entropy_base64", 2, 26)],
        "A" * 60 + "q7Rk2Vx9Lm4Zp8Tb1Nw6" + "A" * 60: [("entropy_base64", 0, 140)],
        "9F3A7C1E5B8D2046AF71C3E9": [("entropy_hex", 0, 24)],
        "JBSWY3DPEHPK3PXPQ7M2ZT4N": [("entropy_upper", 0, 24)],
        "password = q7Rk2Vx9Lm4Zp8Tb1Nw6Yc3H": [("assign", 0, 35)],
        "AKIA" + "X" * 9 + "EXAMPLE": [("access", 0, 20)],
        "q7Rk2Vx9Lm4Zp8Tb1EXAMPLE": [],
        "3f2b8c1e-9d4a-4b7e-a6c5-0e1d2f3a4b5c": [],
        "sha256-q7Rk2Vx9Lm4Zp8Tb1Nw6Yc3H": [],
        "AbstractSingletonProxyFactory Donaudampfschifffahrt src/main/python3/quickJobs": [],
        "a1a1a1a1Z" * 5: [],
    }
    assert [[span[:3] for span in spans] for spans in scan(cases)] == list(
        cases.values()
    )


def test_distinguishes_keys_from_identifiers(scan):
    cases = {
        "kqzv7mxwp42hdtr9bnfy3": [("entropy_lower", 0, 21)],
        "sk_kqzv7mxwp42hdtr9bnfy3": [("entropy_lower", 0, 24)],
        "9F3A7C1E5B8D2046": [("entropy_hex", 0, 16)],
        "JBSWY3DPEHQ7M2ZT": [("entropy_upper", 0, 16)],
        "python3quickstart2024guide html5boilerplate docs/windows10upgradehelp": [],
        "parseHtml5DocumentFragment uncopyrightables MAX_BROADCAST_ROWS": [],
    }
    assert [[span[:3] for span in spans] for spans in scan(cases)] == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("alphabet", "lengths"),
    [
        pytest.param(digits + "ABCDEF", [16, 19, 20, 32], id="hex"),
        pytest.param(ascii_uppercase + digits, [16, 19, 20, 32], id="upper"),
        pytest.param(ascii_lowercase + digits, [16, 19, 20, 32], id="lower"),
        pytest.param(ascii_letters + digits + "+/", [20, 32], id="base64"),
    ],
)
def test_detects_random_keys_of_each_character_class(scan, alphabet, lengths):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(alphabet, k=size)) for size in lengths for _ in range(1000)
    ]
    detected_by_length = Counter(
        len(key) for key, spans in zip(keys, scan(keys)) if spans
    )
    assert all(
        detected_by_length[length] >= 950 for length in lengths
    ), detected_by_length


def test_handles_long_texts_with_many_matches(scan):
    repeated_spans, long_token_spans = scan(
        ["é deadbeefdeadbeef" * 20_000, "Ab" * 20_000 + " AKIA" + "Z" * 14]
    )
    assert len(repeated_spans) == 20_000 and repeated_spans[-1][:3] == (
        "hex",
        359_984,
        360_000,
    )
    assert [span[:3] for span in long_token_spans] == [("access", 40_001, 40_019)]


def test_preserves_rows_and_columns_without_python_udf_or_shuffle(documents, capsys):
    docs_df = documents(["f" * 16]).withColumns({"secrets": lit(1), "start": lit(2)})
    scanned_df = scan_secrets(docs_df.union(docs_df))
    assert collect_rows(scanned_df.drop("text")) == [(0, [("hex", 0, 16, None)], 2)] * 2
    assert scan_secrets(documents()).isEmpty()
    scanned_df.explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)


def test_report_counts_and_hashes_rule_spans(spark, medium_dir, generated):
    expected = []
    for row in generated("documents"):
        spans = rule_spans(row["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            (row["doc_id"], serialized.count("assign"), serialized.count("hex"), digest)
        )
    report_df = queries.leaked_secrets(spark, medium_dir)
    assert collect_rows(
        report_df, "doc_id", "n_assign", "n_hex", "base_sha256"
    ) == sorted(expected)
