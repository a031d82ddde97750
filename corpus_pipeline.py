"""Pipeline from raw documents to a training mix: filter, deduplicate, decontaminate, redact, mix.

Each stage consumes the output of the previous one. All but the last preserve the input columns,
including any extra ones, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ledgerflow.llm import decontamination, jaccard_join, mixing, pii, quality
from ledgerflow.llm.queries import SOURCE_WEIGHTS, read_table
from ledgerflow.operators.relational import ensure_parallelism
from ledgerflow.session import materialize_with_stats


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``.

    Null text is scored as an empty string. If there are no labels, all documents are kept.
    """
    features = quality.compute_text_statistics(
        ensure_parallelism(read_table(spark, sf_dir, "documents"))
    )
    model = quality.fit_quality_model(features, read_table(spark, sf_dir, "labels"))
    return quality.filter_by_quality(ensure_parallelism(docs), model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% overlap of five-word shingles).

    Duplicate rows are reduced to one. Documents with no words are all kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark in ``sf_dir``.

    Documents with no words are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``.

    No rows are dropped, and null text stays null.
    """
    redacted = pii.redact_pii(docs, pii.fit_pii_model(docs))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, with up to three copies per document, numbered in ``copy``.

    Documents with no words are excluded, and a null source is treated as a separate source.
    """
    return mixing.apply_mix(docs, mixing.plan_mix(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_stats(stage(spark, docs, sf_dir))
    return docs
