"""Test suffix-array decontamination against a brute-force reference implementation."""

import hashlib
import random
import re
from itertools import groupby, takewhile

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ledgerflow.llm import queries
from ledgerflow.llm.decontamination import (
    ContaminationConfig,
    decontaminate,
    find_contamination,
)
from ledgerflow.llm.suffix_array import SEPARATOR, SuffixArray
from tests.compare import collect_rows

ITEMS_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[0-9A-Za-z\x80-\U0010ffff]+"

symbol_lists = st.lists(st.sampled_from([0, 0, 0, 1, 1, 2, SEPARATOR]), max_size=40)


def common_prefix_length(left, right):
    return len(
        list(takewhile(lambda pair: pair[0] == pair[1] != SEPARATOR, zip(left, right)))
    )


def tokenize_words(text):
    return [word.encode().lower() for word in re.findall(WORD_PATTERN, text or "")]


def brute_force_findings(text, items, window):
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    longest = (0, None)
    for start in range(len(words)):
        for item_id, item_text in items:
            item_words = tokenize_words(item_text)
            for offset in range(len(item_words)):
                length = common_prefix_length(words[start:], item_words[offset:])
                if length >= min(window, len(item_words)):
                    hit_positions.update(range(start, start + length))
                    item_ids |= {str(item_id)} - {"None"}
                    longest = max(longest, (length, start), key=lambda match: match[0])
    word_spans = [match.span() for match in re.finditer(WORD_PATTERN, text or "")]
    runs = groupby(range(len(words)), lambda pos: pos in hit_positions)
    hit_runs = [list(run) for is_hit, run in runs if is_hit]
    passages = [
        (run[0], len(run), word_spans[run[0]][0], word_spans[run[-1]][1])
        for run in hit_runs
    ]
    contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return (
        len(words),
        len(hit_positions),
        sorted(item_ids),
        passages,
        *longest,
        contaminated,
    )


@settings(deadline=None, database=None)
@given(symbol_lists, symbol_lists, st.sampled_from([1, 3, 13, np.inf]))
def test_longest_matches_returns_length_and_all_positions_per_suffix(
    text, pattern, limit
):
    index = SuffixArray(np.array([*text, SEPARATOR]))
    matches = index.longest_matches(np.array([*pattern, SEPARATOR]), limit)
    for start, (length, low, high) in enumerate(zip(*matches)):
        lengths = [
            min(common_prefix_length(pattern[start:], text[pos:]), limit)
            for pos in range(len(text))
        ]
        assert length == max(lengths, default=0)
        if length:
            assert (
                sorted(index.order[low:high])
                == np.flatnonzero(lengths == length).tolist()
            )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 120}])
def test_findings_match_brute_force_for_any_shard_and_block_size(
    table, documents, sizes
):
    rng = random.Random(0)

    def random_text(n_words):
        words = rng.choices(["a", "A", "b", "é", "É", "7"], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(item_id, random_text(rng.choice([3, 5, 9, 14]))) for item_id in range(12)]
    items += [
        items[3],
        (3, random_text(8)),
        (None, random_text(6)),
        (20, None),
        (21, "..."),
        (22, "b " * 9),
    ]
    texts = [
        random_text(rng.randrange(30)) + rng.choice(items[:15])[1][2:] + random_text(5)
        for _ in range(40)
    ]
    texts += [
        None,
        "",
        "!",
        "b " * 30,
        texts[0],
        random_text(200),
        *(item_text for _, item_text in items),
    ]
    result_df = find_contamination(
        documents(texts),
        table(ITEMS_SCHEMA, items),
        ContaminationConfig(window=5, **sizes),
    )
    expected = [brute_force_findings(text, items, window=5) for text in texts]
    assert [tuple(row)[2:] for row in result_df.orderBy("doc_id").collect()] == expected


def test_five_percent_overlap_is_contaminated_and_columns_are_preserved(
    table, documents
):
    item_text = " ".join(f"w{i}" for i in range(13))
    texts = [
        item_text + " x" * 247,
        item_text + " x" * 248,
        "x " * 500_000 + item_text,
        item_text[3:],
        None,
    ]
    docs_df = documents(texts).withColumns(
        dict.fromkeys(["row", "found", "contaminated"], lit(7))
    )
    benchmark_df = table(ITEMS_SCHEMA, [(1, item_text)])
    clean_df = decontaminate(docs_df, benchmark_df)
    assert collect_rows(clean_df.drop("text")) == [
        (doc_id, 7, 7, 7) for doc_id in (1, 2, 3, 4)
    ]
    assert clean_df.schema == docs_df.schema
    findings = collect_rows(
        find_contamination(docs_df, benchmark_df),
        "doc_id",
        "found",
        "n_hit",
        "contaminated",
    )
    assert findings[:3] == [(0, 7, 13, True), (1, 7, 13, False), (2, 7, 13, False)]


def test_long_benchmark_item_is_matched_in_full(table, documents):
    item_text = " ".join(str(i % 7919) for i in range(60_000))
    result_df = find_contamination(
        documents([f"intro {item_text}"]), table(ITEMS_SCHEMA, [(1, item_text)])
    )
    assert collect_rows(result_df, "n_hit", "longest_match", "longest_match_at") == [
        (60_000, 60_000, 1)
    ]


def test_empty_tables(table, documents):
    assert collect_rows(decontaminate(documents(["a", None]), table(ITEMS_SCHEMA))) == [
        (0, "a"),
        (1, None),
    ]
    assert find_contamination(documents(), table(ITEMS_SCHEMA, [(1, "a")])).isEmpty()


def test_benchmark_overlap_reports_items_sharing_an_ngram(spark, medium_dir, generated):
    def make_ngrams(text):
        words = tokenize_words(text)
        return set(zip(*(words[offset:] for offset in range(13))))

    ngrams_by_item = {
        str(row["item_id"]): make_ngrams(row["text"]) for row in generated("benchmark")
    }
    expected = []
    for row in generated("documents"):
        doc_ngrams = make_ngrams(row["text"])
        matched_ids = sorted(
            item_id for item_id, ngrams in ngrams_by_item.items() if doc_ngrams & ngrams
        )
        digest = hashlib.sha256(",".join(matched_ids).encode()).hexdigest()
        expected.append(
            (row["doc_id"], len(tokenize_words(row["text"])), len(matched_ids), digest)
        )
    result_df = queries.benchmark_overlap(spark, medium_dir)
    assert collect_rows(
        result_df, "doc_id", "n_words", "n_items", "items_sha256"
    ) == sorted(expected)
