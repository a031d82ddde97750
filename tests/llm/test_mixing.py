"""Test per-source target allocation and unbiased rounding of document copy counts."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from ledgerflow.llm import queries
from ledgerflow.llm.mixing import apply_mix, plan_mix
from tests.compare import collect_rows

DOCS_SCHEMA = "doc_id long, source string, text string"


def assert_near_targets(plan):
    for source in {row.source for row in plan}:
        source_rows = [row for row in plan if row.source == source]
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        deviation = abs(sum(row.taken for row in source_rows) - source_rows[0].target)
        assert deviation <= max(row.size for row in source_rows) / 2 + 1e-6
    assert all(
        row.taken == row.copies * row.size and 0 <= row.copies <= 3 for row in plan
    )


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(table):
    # In code point order the weights are Z 5, a 2, b 1, é 5, 🎂 2 and null 1.
    sizes = {"🎂": 470, "a": 70, "Z": 10, "b": 200, "é": 0, None: 250}
    docs_df = table(
        DOCS_SCHEMA, [(1, source, "w\t" * size) for source, size in sizes.items()]
    )
    targets = dict(collect_rows(plan_mix(docs_df, (5, 2, 1)), "source", "target"))
    assert targets == {"Z": 30, "a": 210, "b": 190, "é": 0, "🎂": 380, None: 190}


def test_multilevel_rounding_meets_target_without_bias_in_any_row_order(table):
    rng = random.Random(0)
    rows = [(doc_id, "hot", "w " * rng.choice([1, 40])) for doc_id in range(3000)]
    options = dict(weights={"hot": 1}, share=1.3, fan_in=12)
    plan = plan_mix(table(DOCS_SCHEMA, rows), **options).collect()
    assert_near_targets(plan)
    for size in (1, 40):
        assert np.mean(
            [row.copies for row in plan if row.size == size]
        ) == pytest.approx(1.3, 0.03)
    reordered_plan = plan_mix(
        table(DOCS_SCHEMA, reversed(rows)).repartition(4), **options
    ).collect()
    assert sorted(reordered_plan) == sorted(plan)


@pytest.mark.parametrize("fan_in", [16, 64])
def test_short_documents_offset_long_document_rounding_error_without_bias(
    table, fan_in
):
    sizes = [300, *range(1, 60)]
    rows = [
        (100 * source + i, str(source), "w " * size)
        for source in range(200)
        for i, size in enumerate(sizes)
    ]
    plan = plan_mix(table(DOCS_SCHEMA, rows), [1], share=1.3, fan_in=fan_in).collect()
    words_by_source = Counter()
    for row in plan:
        words_by_source[row.source] += row.taken
    assert list(words_by_source.values()) == pytest.approx(
        [1.3 * sum(sizes)] * 200, abs=5
    )
    assert {row.copies for row in plan} == {1, 2}
    assert np.mean([row.copies for row in plan if row.size == 300]) == pytest.approx(
        1.3, abs=0.08
    )


def test_plans_and_applies_copy_counts_for_edge_case_rows(table):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "z z"),
        (2, "a", None),
        (3, "a", " "),
    ]
    rows += [(4, None, "w " * 200_000), (5, "unweighted", "w")]
    docs_df = table(DOCS_SCHEMA, rows).withColumns(
        dict.fromkeys(["copies", "row", "copy"], lit(9))
    )
    plan_df = plan_mix(docs_df, {"a": 1, None: 1})
    assert collect_rows(plan_df, "doc_id", "size", "copies") == [
        *[(1, 2, 3)] * 2,
        (2, 0, 0),
        (3, 0, 0),
        (4, 200_000, 1),
        (5, 1, 0),
        (None, 1, 3),
    ]
    mixed_rows = collect_rows(
        apply_mix(docs_df, plan_df), "doc_id", "copy", "copies", "row"
    )
    assert Counter(doc_id for doc_id, *_ in mixed_rows) == {1: 6, 4: 1, None: 3}
    assert mixed_rows[-3:] == [(None, copy, 9, 9) for copy in (1, 2, 3)]


def test_empty_table_returns_empty_mix(table):
    assert apply_mix(
        table(DOCS_SCHEMA), plan_mix(table(DOCS_SCHEMA), (5, 2, 1))
    ).isEmpty()


def test_source_mix_targets_sum_to_total_word_count(spark, medium_dir, generated):
    plan = queries.source_mix(spark, medium_dir).collect()
    assert_near_targets(plan)
    total_words = sum(
        len(row["text"].encode().split()) for row in generated("documents")
    )
    assert sum({row.source: row.target for row in plan}.values()) == pytest.approx(
        total_words
    )
