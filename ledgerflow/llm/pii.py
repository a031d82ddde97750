"""PII detection by weak supervision, with no hand-labelled spans.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each one.
Expectation-maximisation estimates each labeler's accuracy from vote agreement across the corpus,
and those accuracies turn the votes into soft labels. A logistic classifier is trained on the soft
labels. It also uses a span's shape and neighbouring words as features, so it can generalise beyond
the rules. See Ratner et al., "Data Programming: Creating Large Training Sets, Quickly" (2016).
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, inline

from ledgerflow.llm.arrays import logit, sigmoid
from ledgerflow.llm.batches import map_texts
from ledgerflow.llm.pii_candidates import Candidate, find_candidates
from ledgerflow.llm.pii_labelers import LABELERS, tokenize_words
from ledgerflow.llm.sampling import stratified_sample
from ledgerflow.session import materialize_with_stats

# Prior probability that a candidate is PII.
PII_PRIOR = 0.3

# Smoothing prior for each labeler: an initial accuracy and its weight as a pseudo-count of votes.
_PRIOR_ACCURACY = 0.85
_PRIOR_VOTE_COUNT = 20

# Clip accuracies so that no labeler is worse than chance or able to outvote all the others.
_ACCURACY_RANGE = (0.5, 0.99)

_FEATURE_NAMES = ("shape", "first", "last", "before", "two before", "after")
_NUM_HASHED_FEATURES = 1 << 18

# Sample weight of candidates with no votes, which are only weak evidence for the prior.
_MASKED_VOTES_WEIGHT = 0.1

_EVIDENCE_TYPE = "array<struct<kind: string, votes: array<int>, traits: array<int>>>"
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, confidence: double>>"


@dataclass(frozen=True)
class PiiModel:
    """Estimated labeler accuracies by name, and the weights of the span classifier."""

    accuracies: dict[str, float]
    vote_weights: np.ndarray
    trait_weights: np.ndarray

    def confidence(self, candidate: Candidate) -> float:
        """Return the probability that a candidate is PII."""
        vote_score = self.vote_weights @ _apply_labelers(candidate)
        feature_score = self.trait_weights[_hash_features(candidate)].sum()
        return float(sigmoid(logit(PII_PRIOR) + vote_score + feature_score))


def fit_pii_model(docs: DataFrame, max_examples: int = 50_000) -> PiiModel:
    """Fit the model on the candidates found in the full ``text`` of every row.

    Accuracies are estimated from all candidates, aggregated by vote pattern; there are at most
    ``3 ** len(LABELERS)`` patterns. The classifier is trained on at most ``max_examples`` distinct
    candidates, sampled evenly across kinds. If there are no candidates, as with empty input, all
    labelers get the same accuracy.
    """
    evidence = docs.select(inline(map_texts(_evidence, _EVIDENCE_TYPE, "text")))
    examples = materialize_with_stats(
        evidence.groupBy("kind", "votes", "traits").count()
    )
    vote_patterns = (
        examples.groupBy("votes").agg(F.sum("count").alias("count")).toArrow()
    )
    accuracies = estimate_accuracies(
        _to_matrix(vote_patterns["votes"], len(LABELERS)),
        vote_patterns["count"].to_numpy(),
    )
    sample = stratified_sample(examples.drop("count"), "kind", max_examples)
    weights = _train_classifier(
        _to_matrix(sample["votes"], len(LABELERS)),
        _to_matrix(sample["traits"], len(_FEATURE_NAMES)),
        accuracies,
    )
    return PiiModel(
        dict(zip((labeler.__name__ for labeler in LABELERS), accuracies.tolist())),
        *weights,
    )


def find_pii(docs: DataFrame, model: PiiModel, threshold: float = 0.5) -> DataFrame:
    """Add a ``pii`` column of spans (``kind``, ``start``, ``end``, ``confidence``) in the full ``text``.

    Valid matches of the strict kinds (email, ip, card, phone) are always reported; other
    candidates need a confidence of at least ``threshold``. Offsets are 0-based code points, with
    an exclusive end. Spans are sorted by start, then in ``pii_candidates.PII_KINDS`` order.

    Null or empty text has no spans. All rows, including duplicates, and all other columns are
    preserved; an existing ``pii`` column is replaced.
    """

    def detect_spans(texts: pa.Array) -> list[list[dict]]:
        spans_by_row = _find_accepted_spans(model, threshold, texts)
        return [spans_by_row.get(row, []) for row in range(len(texts))]

    return docs.withColumn("pii", map_texts(detect_spans, _SPANS_TYPE, "text"))


def redact_pii(docs: DataFrame, model: PiiModel, threshold: float = 0.5) -> DataFrame:
    """Replace each :func:`find_pii` span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's kind. Null text and text without spans
    are left unchanged, and all rows and other columns are preserved.
    """
    redacted = map_texts(partial(_redact, model, threshold), "string", "text")
    return docs.withColumn("text", coalesce(redacted, "text"))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, num_iterations: int = 200
) -> np.ndarray:
    """Estimate each labeler's accuracy when it votes, from vote patterns and their ``counts``.

    Labeler errors are assumed to be independent. The E-step computes the probability that each
    pattern is PII, and the M-step scores each labeler against those probabilities. Patterns with
    a single vote are excluded, since no other labeler can confirm or contradict it.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    total_votes = counts @ np.abs(votes) + _PRIOR_VOTE_COUNT
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(num_iterations):
        pii_probs = soft_labels(votes, accuracies)
        correct_votes = (counts * pii_probs) @ (votes > 0) + (
            counts * (1 - pii_probs)
        ) @ (votes < 0)
        accuracies = np.clip(
            (correct_votes + _PRIOR_ACCURACY * _PRIOR_VOTE_COUNT) / total_votes,
            *_ACCURACY_RANGE,
        )
    return accuracies


def soft_labels(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the posterior probability of PII for each row of votes."""
    return sigmoid(logit(PII_PRIOR) + votes @ logit(accuracies))


def _train_classifier(
    votes: np.ndarray,
    features: np.ndarray,
    accuracies: np.ndarray,
    num_iterations: int = 100,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit logistic regression on the soft labels, using AdaGrad with a unit L2 penalty.

    Each example is included twice, once with its votes masked. Otherwise the votes would fully
    explain the labels, and the model would learn nothing about spans where every labeler abstains.
    """
    labels = np.tile(soft_labels(votes, accuracies), 2)
    sample_weights = np.tile(np.where(votes.any(axis=1), 1.0, _MASKED_VOTES_WEIGHT), 2)
    votes = np.concatenate([votes, np.zeros_like(votes)]).astype(float)
    unique_hashes, feature_idx = np.unique(
        np.tile(features, (2, 1)).ravel(), return_inverse=True
    )
    feature_idx = feature_idx.reshape(-1, len(_FEATURE_NAMES))

    initial_weights = np.concatenate([logit(accuracies), np.zeros(len(unique_hashes))])
    weights = initial_weights.copy()
    squared_grad_sum = np.ones(len(initial_weights))
    vote_weights = weights[: len(accuracies)]
    feature_weights = weights[len(accuracies) :]
    for _ in range(num_iterations):
        predicted = sigmoid(
            logit(PII_PRIOR)
            + votes @ vote_weights
            + feature_weights[feature_idx].sum(axis=1)
        )
        errors = sample_weights * (labels - predicted)
        feature_grad = np.bincount(
            feature_idx.ravel(),
            np.repeat(errors, len(_FEATURE_NAMES)),
            len(unique_hashes),
        )
        grad = np.concatenate([errors @ votes, feature_grad]) - (
            weights - initial_weights
        )
        squared_grad_sum += np.square(grad)
        weights += 0.5 * grad / np.sqrt(squared_grad_sum)
    weights_by_hash = np.zeros(_NUM_HASHED_FEATURES)
    weights_by_hash[unique_hashes] = feature_weights
    return vote_weights, weights_by_hash


def _apply_labelers(candidate: Candidate) -> list[int]:
    return [labeler(candidate) for labeler in LABELERS]


def _hash_features(candidate: Candidate) -> list[int]:
    """Return the hashed features of a span, in ``_FEATURE_NAMES`` order."""
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"\d", "9", candidate.value))
    tokens = tokenize_words(candidate.value) or [shape]
    before = ["", "", *tokenize_words(candidate.before)]
    after = [*tokenize_words(candidate.after), ""]
    values = (shape, tokens[0], tokens[-1], before[-1], " ".join(before[-2:]), after[0])
    keys = (
        f"{candidate.kind.name}|{feature}|{value}"
        for feature, value in zip(_FEATURE_NAMES, values)
    )
    return [zlib.crc32(key.encode()) % _NUM_HASHED_FEATURES for key in keys]


def _to_matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, width)


def _evidence(texts: pa.Array) -> list[list[dict]]:
    evidence = [[] for _ in range(len(texts))]
    for row, candidates in find_candidates(texts).items():
        evidence[row] = [
            {
                "kind": c.kind.name,
                "votes": _apply_labelers(c),
                "traits": _hash_features(c),
            }
            for c in candidates
        ]
    return evidence


def _find_accepted_spans(
    model: PiiModel, threshold: float, texts: pa.Array
) -> dict[int, list[dict]]:
    accepted = {}
    for row, candidates in find_candidates(texts).items():
        for candidate in candidates:
            confidence = model.confidence(candidate)
            if candidate.kind.strict or confidence >= threshold:
                span = dict(
                    kind=candidate.kind.name,
                    start=candidate.start,
                    end=candidate.end,
                    confidence=confidence,
                )
                accepted.setdefault(row, []).append(span)
    return accepted


def _redact(model: PiiModel, threshold: float, texts: pa.Array) -> list[str | None]:
    """Return the redacted texts, with ``None`` for those that need no redaction."""
    redacted = [None] * len(texts)
    for row, spans in _find_accepted_spans(model, threshold, texts).items():
        text, parts, offset = texts[row].as_py(), [], 0
        for span in spans:
            if span["start"] >= offset:
                parts += [text[offset : span["start"]], f"[{span['kind'].upper()}]"]
            offset = max(offset, span["end"])
        redacted[row] = "".join([*parts, text[offset:]])
    return redacted
