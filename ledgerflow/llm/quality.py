"""Quality classification by regularised quadratic discriminant analysis of document statistics.

Each class is modelled as a Gaussian with covariance shrinkage as in Friedman, "Regularized
Discriminant Analysis" (1989). Fitting sums moments over all labelled rows in one aggregation, and
scoring is map-only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from ledgerflow.llm.arrays import sigmoid
from ledgerflow.llm.text_statistics import document_statistics
from ledgerflow.operators.relational import skew_join
from ledgerflow.session import materialize_with_stats

ACCEPT_THRESHOLD = 0.3

# Added to every variance, so that a feature that was constant in training cannot dominate the score.
_VARIANCE_FLOOR = 1e-3


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal distribution, with its covariance stored as the lower Cholesky factor."""

    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log-density of each row, up to a constant that depends only on the dimension."""
        whitened = (points - self.mean).T.copy()
        for axis, row in enumerate(self.factor):
            whitened[axis] = (whitened[axis] - row[:axis] @ whitened[:axis]) / row[axis]
        squared_mahalanobis = np.square(whitened).sum(axis=0)
        return -0.5 * squared_mahalanobis - np.log(np.diag(self.factor)).sum()


@dataclass(frozen=True)
class QualityModel:
    """The prior log-odds of good quality, and the distributions of bad and good documents."""

    prior_log_odds: float
    classes: tuple[Gaussian, Gaussian] | None

    def score(self, statistics: Column | str) -> Column:
        """Return the probability of good quality, given a :func:`document_statistics` column."""

        def predict_proba(column: pa.Array) -> pa.Array:
            log_odds = np.full(len(column), self.prior_log_odds)
            if self.classes:
                log_p_bad, log_p_good = (
                    gaussian.log_density(_to_matrix(column))
                    for gaussian in self.classes
                )
                log_odds += log_p_good - log_p_bad
            return pa.array(sigmoid(log_odds))

        return arrow_udf(predict_proba, "double")(statistics)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``statistics``, the only features the model uses."""
    return docs.select("doc_id", document_statistics("text").alias("statistics"))


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    pooling: float = 0.1,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit a model of ``labels.quality`` (0 or 1) on the output of :func:`compute_text_statistics`.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards the
    pooled diagonal by ``shrinkage``.

    Labels that are null, not 0 or 1, or have no matching document are ignored. Labels are
    deduplicated but documents are not, and a document with both labels counts in both classes. If
    either class has no examples, every text is scored as the smoothed fraction of good labels,
    which is 0.5 when there are no labels.
    """
    valid_labels = (
        labels.select("doc_id", "quality").filter(col("quality").isin(0, 1)).distinct()
    )
    examples = skew_join(
        doc_stats.select("doc_id", "statistics"), valid_labels, ["doc_id"]
    )
    # Materialize first: two Python UDF steps in one task would double an executor's Python workers.
    bad_moments, good_moments = moments = _compute_class_moments(
        materialize_with_stats(examples)
    )
    n_bad, n_good = (matrix[0, 0] if matrix.size else 0.0 for matrix in moments)
    prior_log_odds = float(np.log((n_good + 1) / (n_bad + 1)))
    if not (n_bad and n_good):
        return QualityModel(prior_log_odds, None)

    pooled_cov = (
        n_bad * _covariance(bad_moments) + n_good * _covariance(good_moments)
    ) / (n_bad + n_good)

    def fit_gaussian(class_moments: np.ndarray) -> Gaussian:
        blended_cov = (1 - pooling) * _covariance(class_moments) + pooling * pooled_cov
        diagonal = np.diag(shrinkage * np.diag(pooled_cov) + _VARIANCE_FLOOR)
        return Gaussian(
            _mean(class_moments),
            np.linalg.cholesky((1 - shrinkage) * blended_cov + diagonal),
        )

    return QualityModel(
        prior_log_odds, (fit_gaussian(bad_moments), fit_gaussian(good_moments))
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Return the rows whose full ``text`` scores at least ``threshold``, preserving all columns.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    return docs.filter(model.score(document_statistics("text")) >= threshold)


def _to_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _mean(moments: np.ndarray) -> np.ndarray:
    return moments[0, 1:] / moments[0, 0]


def _covariance(moments: np.ndarray) -> np.ndarray:
    return moments[1:, 1:] / moments[0, 0] - np.outer(_mean(moments), _mean(moments))


def _compute_class_moments(examples: DataFrame) -> list[np.ndarray]:
    """Sum the outer products of ``[1, *statistics]`` for each class, bad first and then good."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.column_stack(
                [np.ones(len(batch)), _to_matrix(batch["statistics"])]
            )
            is_good = batch["quality"].to_numpy() == 1
            sums = np.ravel([x.T @ x for x in (points[~is_good], points[is_good])])
            yield pa.record_batch({"cell": np.arange(len(sums)), "total": sums})

    partial_sums = examples.mapInArrow(compute_partial_sums, "cell long, total double")
    cells = sorted(partial_sums.groupBy("cell").agg(F.sum("total")).collect())
    width = round((len(cells) / 2) ** 0.5)
    return list(np.array([total for _, total in cells]).reshape(2, width, width))
