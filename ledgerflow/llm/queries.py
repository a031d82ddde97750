"""Queries that run each corpus operator on a full input table with production settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from ledgerflow.llm import (
    chat,
    decontamination,
    extraction,
    jaccard_join,
    language,
    mixing,
    neighbours,
    pii,
    quality,
    secret_scan,
)
from ledgerflow.llm.batches import configure_arrow_batch_size
from ledgerflow.llm.pii_candidates import PII_KINDS
from ledgerflow.llm.shingles import JaccardThreshold
from ledgerflow.operators.relational import ensure_parallelism
from ledgerflow.session import materialize_with_stats

SOURCE_WEIGHTS = (5, 2, 1)
QUERY_SAMPLE_INTERVAL = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Set the Arrow batch size for long texts and read Parquet table ``name`` from ``data_dir``."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for the strict PII kinds."""
    docs = _read_documents(spark, data_dir)
    strict_kinds = [kind.name for kind in PII_KINDS if kind.strict]
    return pii.find_pii(docs, pii.fit_pii_model(docs)).select(
        "doc_id", *_span_summary_columns("pii", strict_kinds)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and segments, holding out a third from training."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _in_fold(1, of=3))
    model = language.fit_language_model(docs.filter("NOT held_out"))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        _format_spans(col("segments"), "lang").alias("segments"),
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest for the rule-based matches."""
    scanned = secret_scan.scan_secrets(_read_documents(spark, data_dir))
    kinds = [rule.kind for rule in secret_scan.RULES]
    return scanned.select("doc_id", *_span_summary_columns("secrets", kinds))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation, render it as ChatML and report the edits applied."""
    chats = chat.format_chats(read_table(spark, data_dir, "conversations"))
    return chats.withColumns(
        {
            "roles": array_join("roles", ","),
            "assistant_spans": _format_spans(col("assistant_spans")),
        }
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, cycling weights 5, 2, 1 over sources in name order."""
    plan = mixing.plan_mix(_read_documents(spark, data_dir), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a fifth from training."""
    features = materialize_with_stats(
        quality.compute_text_statistics(_read_documents(spark, data_dir))
    )
    held_out = _in_fold(0, of=5)
    model = quality.fit_quality_model(
        features, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = features.select(
        "doc_id", held_out.alias("held_out"), model.score("statistics").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.ACCEPT_THRESHOLD).cast("int")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination: overlap size, matched items and spans."""
    contamination = decontamination.find_contamination(
        _read_documents(spark, data_dir).select("doc_id", "text"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
        "longest_match_at",
        _format_spans(col("passages")).alias("passages"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and link count at word-trigram Jaccard >= 0.9."""
    components = jaccard_join.jaccard_components(
        _read_documents(spark, data_dir), JaccardThreshold(3, 90)
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return neighbours.nearest_neighbours(queries, embeddings, k=5)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = ensure_parallelism(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    articles = extraction.extract_articles(pages, extraction.infer_wrappers(pages))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the row to ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _format_spans(spans: Column, *label_fields: str) -> Column:
    """Format an array of spans as a single string, such as ``email:4:20,ip:31:42``."""
    fields = (*label_fields, "start", "end")
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[field] for field in fields))
    )
    return array_join(formatted, ",")


def _span_summary_columns(column: str, base_kinds: Sequence[str]) -> list[Column]:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(column, lambda span: span["kind"].isin(*kinds))

    return [
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(_format_spans(filter_by_kind(*base_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col(column), "kind").alias("spans"),
    ]
