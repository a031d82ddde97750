"""Test CRF forward-backward and language identification on held-out and code-switched texts."""

import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from ledgerflow.llm import crf, queries
from ledgerflow.llm.crf import TokenSequences, Crf
from ledgerflow.llm.language import fit_language_model, identify_languages
from tests.compare import collect_rows

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(table, generated):
    train_rows = [(row["lang"], row["text"]) for row in generated("documents")[:600]]
    return fit_language_model(
        table(
            LABELLED_SCHEMA, [*train_rows, (None, "stray"), ("xx", "123"), ("en", None)]
        )
    )


@pytest.mark.parametrize("lane", [2, 128])
def test_marginals_match_brute_force_enumeration(monkeypatch, lane):
    monkeypatch.setattr(crf, "_LANE", lane)
    rng = np.random.default_rng(0)
    crf_model = Crf(rng.normal(size=(3, 4)), 2 * rng.normal(size=(3, 3)))
    token_types = rng.integers(4, size=8)
    is_start = np.isin(np.arange(8), [0, 5])
    marginals, transition_counts = crf_model.marginals(
        TokenSequences(token_types, is_start, 4, np.arange(4), np.arange(4))
    )

    labellings = np.array(list(product(range(3), repeat=8)))
    label_pairs = (
        labellings[:, :-1][:, ~is_start[1:]],
        labellings[:, 1:][:, ~is_start[1:]],
    )
    weights = np.exp(
        crf_model.emissions[labellings, token_types].sum(1)
        + crf_model.transitions[label_pairs].sum(1)
    )
    weights /= weights.sum()
    expected_counts = np.zeros((3, 3))
    np.add.at(expected_counts, label_pairs, weights[:, None])
    assert marginals == pytest.approx(np.tensordot(weights, np.eye(3)[labellings], 1))
    assert transition_counts == pytest.approx(expected_counts)


def test_identifies_language_of_held_out_documents(spark, medium_dir, generated):
    true_langs = {row["doc_id"]: row["lang"] for row in generated("documents")}
    predictions = queries.document_languages(spark, medium_dir).collect()
    assert len(predictions) == len(true_langs) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_langs[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_segments_unseen_code_switched_texts_by_language(model, documents, generated):
    unseen_rows = [
        row for row in generated("documents")[600:] if len(row["text"].split()) > 120
    ]
    excerpts = [
        (row["lang"], " ".join(row["text"].split()[60:75])) for row in unseen_rows[:150]
    ]
    excerpt_groups = list(zip(excerpts[::3], excerpts[1::3], excerpts[2::3]))
    texts = [" ".join(words for _, words in parts) for parts in excerpt_groups]
    predictions = collect_rows(
        identify_languages(documents(texts), model), "doc_id", "segments"
    )
    is_correct = []
    for parts, (_, segments) in zip(excerpt_groups, predictions):
        char_langs = [lang for lang, words in parts for _ in f"{words} "]
        is_correct += [
            char_langs[pos] == seg.lang
            for seg in segments
            for pos in range(seg.start, seg.end)
        ]
    assert np.mean(is_correct) > 0.93
    assert (model.field.transitions.argmax(axis=1) == np.arange(4)).all()


def test_handles_edge_case_texts_and_column_name_collisions(model, documents):
    assert model.languages == ["de", "en", "es", "fr"]
    texts = [
        None,
        "",
        "12 — 🎂 ½",
        "🎂 UND die über",
        "the and of " * 10 + "der die und " * 100_000,
    ]
    docs_df = documents(texts).withColumns({"score": lit("old"), "lang": lit("fr")})
    actual = collect_rows(
        identify_languages(docs_df.union(docs_df), model).drop("text", "lang")
    )
    assert actual[::2] == actual[1::2]
    assert actual[:6:2] == [(doc_id, 0.0, "und", []) for doc_id in range(3)]
    assert actual[6][2:] == ("de", [("de", 2, 14)])
    assert actual[8][2:] == ("de", [("en", 0, 109), ("de", 110, 1_200_109)])
    assert identify_languages(documents(), model).isEmpty()


@pytest.mark.parametrize(
    ("known", "expected"), [([], ("und", 0)), ([("zh", "你好")], ("zh", 1))]
)
def test_fits_on_empty_or_single_word_training_data(table, documents, known, expected):
    result_df = identify_languages(
        documents(["hello"]), fit_language_model(table(LABELLED_SCHEMA, known))
    )
    assert collect_rows(result_df, "lang_pred", "score") == [expected]
