"""Test the quality classifier's scoring, held-out accuracy and edge-case handling."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from ledgerflow.llm import quality, queries
from tests.compare import collect_column, collect_rows

LABELS_SCHEMA = "doc_id long, quality int"

# Synthetic prose and deliberately degraded, low-quality texts.
PROSE_TEMPLATE = "The boats came in at dusk, and {} of them were full. We sold the catch to a man from town."
HIGH_QUALITY_TEXTS = [
    PROSE_TEMPLATE.format(word)
    for word in "two three most all none some few several".split()
]
LOW_QUALITY_TEXTS = [
    text.upper().replace(" ", "!! ") for text in HIGH_QUALITY_TEXTS[:4]
] + ["buy now " * 20, "x | y | " * 15]


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(table):
    rng = np.random.default_rng(0)
    class_samples = [
        rng.normal(size=(60, 3)) @ rng.normal(size=(3, 3)) + shift for shift in (0, 1)
    ]
    features = np.concatenate(class_samples)
    features_df = table(
        "doc_id long, statistics array<double>", enumerate(features.tolist())
    )
    labels_df = table(LABELS_SCHEMA, [(doc_id, doc_id // 60) for doc_id in range(120)])
    model = quality.fit_quality_model(
        features_df.repartition(3), labels_df, pooling=0.3, shrinkage=0.2
    )

    covariances = [np.cov(samples.T, bias=True) for samples in class_samples]
    pooled_cov = np.mean(covariances, axis=0)
    densities = []
    for samples, covariance in zip(class_samples, covariances):
        shrunk_cov = 0.8 * (0.7 * covariance + 0.3 * pooled_cov) + np.diag(
            0.2 * np.diag(pooled_cov) + 1e-3
        )
        centred = features - samples.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(shrunk_cov), centred
        )
        densities.append(
            np.exp(-mahalanobis_sq / 2) / np.sqrt(np.linalg.det(shrunk_cov))
        )
    scores = [
        score
        for _, score in collect_rows(
            features_df.select("doc_id", model.score("statistics"))
        )
    ]
    assert scores == pytest.approx(densities[1] / sum(densities))


def test_predicts_held_out_labels(spark, medium_dir, generated):
    predictions = queries.quality_scores(spark, medium_dir).collect()
    assert len(predictions) == len(generated("documents"))
    for row in predictions:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.3)
    true_labels = {row["doc_id"]: row["quality"] for row in generated("labels")}
    for label in (0, 1):
        held_out = [
            row
            for row in predictions
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= 0.9


def test_handles_invalid_labels_edge_case_texts_and_column_name_collisions(
    table, documents
):
    label_rows = [
        (doc_id, int(doc_id < len(HIGH_QUALITY_TEXTS)))
        for doc_id in range(len(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS))
    ]
    labels_df = table(
        LABELS_SCHEMA,
        [*label_rows, *label_rows, (0, None), (None, 0), (1, 7), (999, 0)],
    )
    model = quality.fit_quality_model(
        quality.compute_text_statistics(
            documents(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS)
        ),
        labels_df,
    )
    assert model.prior_log_odds == pytest.approx(np.log(9 / 7))

    edge_cases_df = documents(
        [None, "", " \n", "🎂", "a" * 1_000_000, HIGH_QUALITY_TEXTS[0] * 20_000]
    )
    scores = collect_rows(
        quality.compute_text_statistics(edge_cases_df).select(
            "doc_id", model.score("statistics")
        )
    )
    assert scores[0][1] == scores[1][1] == scores[2][1]
    assert all(0 <= score <= 1 for _, score in scores)

    docs_df = documents(
        [HIGH_QUALITY_TEXTS[0], LOW_QUALITY_TEXTS[0], LOW_QUALITY_TEXTS[-1]]
    ).withColumn("statistics", lit("mine"))
    assert (
        collect_rows(quality.filter_by_quality(docs_df.union(docs_df), model))
        == [(0, HIGH_QUALITY_TEXTS[0], "mine")] * 2
    )
    assert quality.filter_by_quality(documents(), model).isEmpty()


@pytest.mark.parametrize(("marks", "expected"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(table, documents, marks, expected):
    features_df = quality.compute_text_statistics(
        documents([HIGH_QUALITY_TEXTS[0], LOW_QUALITY_TEXTS[0]])
    )
    model = quality.fit_quality_model(features_df, table(LABELS_SCHEMA, marks))
    scored_df = features_df.select(model.score("statistics").alias("score"))
    assert collect_column(scored_df, "score") == pytest.approx([expected] * 2)
