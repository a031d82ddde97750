"""Test that each corpus pipeline stage affects only the rows it is meant to handle."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from ledgerflow.session import materialize_with_stats

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_pipeline_stages(spark, docs_df, data_dir):
    """Run the stages in order and return each stage's output rows, keyed by stage name."""
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = materialize_with_stats(stage(spark, docs_df, data_dir))
        assert docs_df.drop("copy").dtypes == input_df.dtypes
        results[name] = docs_df.collect()
    return results


def test_each_stage_affects_only_its_target_rows(spark, table, generated, medium_dir):
    high_quality_ids = {
        row["doc_id"] for row in generated("labels") if row["quality"] == 1
    }
    texts = [
        row["text"]
        for row in generated("documents")
        if row["doc_id"] in high_quality_ids
    ]
    first, second, third, fourth = [text for text in texts if 1500 < len(text) < 3000][
        :4
    ]
    benchmark_text = max((row["text"] for row in generated("benchmark")), key=len)
    # The spam text and the email address are synthetic.
    texts_by_id = {
        1: first,
        2: "BUY!! NOW!! " * 100,
        3: first,
        4: f"{first} And more.",
        5: f"{second} {benchmark_text}",
        6: f"{third} Write to jo.doe@example.org today.",
        7: None,
        None: fourth,
    }
    input_rows = [
        (doc_id, text, None, None, None) for doc_id, text in texts_by_id.items()
    ]
    docs_df = table(DOCUMENTS_SCHEMA, [*input_rows, input_rows[0]]).withColumn(
        "score", lit("extra")
    )
    stage_outputs = run_pipeline_stages(spark, docs_df, medium_dir)

    id_counts = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in stage_outputs.items()
    }
    assert id_counts["quality"] == Counter([1, 1, 3, 4, 5, 6, 7, None])
    assert id_counts["near_duplicates"] == Counter([1, 5, 6, 7, None])
    assert id_counts["decontamination"] == id_counts["pii"] == Counter([1, 6, 7, None])
    assert id_counts["mixing"] == Counter([1, 6, None])
    (redacted_row,) = (row for row in stage_outputs["mixing"] if row.doc_id == 6)
    assert redacted_row.text.endswith("Write to [EMAIL] today.")
    assert (redacted_row.n_chars, redacted_row.score) == (
        len(redacted_row.text),
        "extra",
    )


@pytest.fixture
def empty_dir(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        df.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_empty_tables_return_empty_output(spark, empty_dir):
    result_df = corpus_pipeline.run(spark, empty_dir)
    assert result_df.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
    assert result_df.isEmpty()
