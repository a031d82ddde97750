"""Test the quantised block join against a double-precision brute-force neighbour search."""

import numpy as np
import pytest

from ledgerflow.llm import queries, sql
from ledgerflow.llm.neighbours import cosine_bounds, nearest_neighbours, quantise
from tests.compare import assert_same_table, connect_duckdb, collect_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def cosine_similarity_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("length", [1, 3, 64, 1500])
def test_cosine_bounds_are_valid_and_tight(length):
    vectors = np.random.default_rng(0).standard_t(4, size=(80, length))
    quantised = quantise(np.arange(80), vectors)
    lower, upper = cosine_bounds(quantised, quantised)
    assert quantised.codes.dtype == np.int8
    assert (lower <= cosine_similarity_matrix(vectors)).all() and (
        cosine_similarity_matrix(vectors) <= upper
    ).all()
    assert np.median(upper - lower) < 0.1


@pytest.mark.parametrize(("count", "block_values"), [(600, 500), (15_000, 1 << 20)])
def test_full_recall_with_duplicate_and_near_duplicate_vectors(
    table, count, block_values
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(count, 8))
    vectors[::3] = vectors[0]
    vectors[1::9] = vectors[1] + rng.normal(size=vectors[1::9].shape) / 1000
    candidates_df = table(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    result_df = nearest_neighbours(
        candidates_df.filter("vec_id < 100"), candidates_df, 5, block_values
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = []
    for query_id in range(100):
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:6]
            if vec_id != query_id
        ][:5]
        expected += [
            (query_id, rank + 1, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids)
        ]
    assert np.array(collect_rows(result_df)) == pytest.approx(
        np.array(expected), abs=1e-12
    )


def test_ignores_invalid_vectors(table):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [-np.inf, 1.0]]
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0**700] * 2),
        (3, [0.0, 2.0**-700]),
        (3, [5.0, 0.0]),
    ]
    rows += [
        rows[0],
        (4, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    vectors_df = table(VECTORS_SCHEMA, rows).selectExpr("*", "7 AS score", "7 AS id")
    actual = collect_rows(
        nearest_neighbours(vectors_df, vectors_df), "query_id", "rank", "vec_id"
    )
    assert actual == [(1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3), (3, 1, 2), (3, 2, 1)]
    assert nearest_neighbours(vectors_df, table(VECTORS_SCHEMA)).isEmpty()
    assert nearest_neighbours(table(VECTORS_SCHEMA), vectors_df).isEmpty()


def test_query_matches_reference_sql(spark, large_dir):
    expected = connect_duckdb(large_dir).sql(sql.EMBEDDING_NEIGHBOURS).to_arrow_table()
    assert_same_table(
        queries.embedding_neighbours(spark, large_dir).toArrow(), expected
    )
