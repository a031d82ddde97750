"""Exact cosine k-nearest-neighbour search, as a block matrix join on int8-quantised vectors.

Queries are hash-partitioned into blocks and candidates into stripes, and each (block, stripe) pair
is processed in one task. Dot products of the int8 codes estimate every cosine to within a proven
error bound. Only pairs that could still be in a query's top k are rescored from the original
vectors and pushed onto its heap. Because the bounds always hold, the result matches a brute-force
search.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from ledgerflow.llm.arrays import run_start_mask
from ledgerflow.operators.relational import repartition_for_explode, top_n_per_key

_INT8_MAX = 127
_TILE_QUERIES = 256
_TILE_CANDIDATES = 4096

# Allows for rounding error, since bounds are compared in single precision.
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class QuantisedVectors:
    """Vectors whose unit directions are within distance ``errors`` of ``scales * codes``."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    values_per_block: int = 2 << 20,
) -> DataFrame:
    """Return each query's top ``k`` candidates by cosine; both inputs need ``vec_id``, ``embedding``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the cosine similarity in
    double precision. Ties are broken by the smaller id, and a query gets fewer than ``k`` rows if
    there are too few candidates. Each task holds about ``values_per_block`` vector components from
    each side, and nothing is broadcast.

    A query is compared with candidates of the same dimension, excluding those with the same id.
    Rows are dropped if the id or vector is null, or if the vector is empty, zero, or has a null or
    non-finite component. Rows are deduplicated by id and dimension, keeping the lexicographically
    smallest vector. Other columns are ignored, and the result is empty if either input is.
    """
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    num_blocks, num_stripes = (
        ceil((df.agg(F.sum("length")).first()[0] or 1) / values_per_block)
        for df in (queries, candidates)
    )
    num_stripes = max(
        num_stripes,
        ceil(queries.sparkSession.sparkContext.defaultParallelism / num_blocks),
    )

    def partition_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        keys = ("length", "block", "stripe")
        bucketed = df.withColumn(
            bucket_col, pmod(xxhash64("id"), lit(num_buckets)).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return repartition_for_explode(replicated, *keys).groupBy(*keys)

    def search(block: pa.Table, stripe: pa.Table) -> pa.Table:
        return _search_stripe(block, stripe, k)

    local_top_k = (
        partition_and_replicate(queries, "block", num_blocks, "stripe", num_stripes)
        .cogroup(
            partition_and_replicate(
                candidates, "stripe", num_stripes, "block", num_blocks
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    top_k = top_n_per_key(local_top_k, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def quantise(ids: np.ndarray, vectors: np.ndarray) -> QuantisedVectors:
    """Normalise and quantise each vector to int8, scaling its largest component to the full range."""
    # Scaling by a power of two preserves cosines and prevents overflow when squaring.
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors.astype(np.float64), -exponents)
    norms = np.sqrt(np.square(vectors).sum(axis=1))
    unit_vectors = vectors / norms[:, None]
    scales = np.abs(unit_vectors).max(axis=1) / _INT8_MAX
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    errors = (
        np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        + _ROUNDING_TOLERANCE
    )
    return QuantisedVectors(
        ids, vectors, norms, codes, np.float32(scales), np.float32(errors)
    )


def cosine_bounds(
    left: QuantisedVectors, right: QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the cosine of each pair, computed from the int8 codes.

    By Cauchy-Schwarz, quantisation errors ``a`` and ``b`` change a cosine by at most
    ``a + b + a * b``.
    """
    # BLAS has no integer matrix multiply, so use a float type that represents these sums exactly.
    dtype = np.float32 if left.codes.shape[1] * _INT8_MAX**2 < 1 << 24 else np.float64
    estimate = left.codes.astype(dtype) @ right.codes.astype(dtype).T
    estimate *= left.scales[:, None]
    estimate *= right.scales
    margin = np.outer(1 + left.errors, 1 + right.errors) - 1
    return estimate - margin, estimate + margin


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_nonzero = exists("embedding", lambda x: x != 0)
    return df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero).select(
        col("vec_id").cast("long").alias("id"),
        col("embedding").alias("vector"),
        size("embedding").alias("length"),
    )


def _iter_quantised_tiles(
    table: pa.Table, tile_size: int
) -> Iterator[QuantisedVectors]:
    if not len(table):
        return
    ids = table["id"].to_numpy()
    vectors = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    has_duplicates = len(np.unique(ids)) < len(ids)
    order = np.lexsort([*vectors.T[::-1], ids]) if has_duplicates else np.argsort(ids)
    order = order[run_start_mask(ids[order])]
    for start in range(0, len(order), tile_size):
        tile = order[start : start + tile_size]
        yield quantise(ids[tile], vectors[tile])


def _search_stripe(block: pa.Table, stripe: pa.Table, k: int) -> pa.Table:
    candidate_tiles = list(_iter_quantised_tiles(stripe, _TILE_CANDIDATES))
    neighbours = []
    for queries in _iter_quantised_tiles(block, _TILE_QUERIES):
        heaps = [[] for _ in queries.ids]
        for candidates in candidate_tiles:
            _update_top_k(queries, candidates, heaps, k)
        for query_id, heap in zip(queries.ids.tolist(), heaps):
            neighbours += [(query_id, -negated_id, score) for score, negated_id in heap]
    row_type = pa.struct(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.Table.from_struct_array(pa.array(neighbours, row_type))


def _update_top_k(
    queries: QuantisedVectors, candidates: QuantisedVectors, heaps: list[list], k: int
) -> None:
    """Update each query's min-heap of ``(score, -id)``, whose root is its worst neighbour."""
    lower, upper = cosine_bounds(queries, candidates)
    thresholds = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    if np.isinf(thresholds).any() and len(candidates.ids) > k:
        # Use the (k + 1)th largest lower bound, because the query itself may be a candidate.
        thresholds = np.maximum(
            thresholds, np.partition(lower, -k - 1, axis=1)[:, -k - 1]
        )
    needs_rescoring = (upper >= thresholds[:, None]) & (
        queries.ids[:, None] != candidates.ids
    )
    for query_idx in np.flatnonzero(needs_rescoring.any(axis=1)):
        indices, heap = np.flatnonzero(needs_rescoring[query_idx]), heaps[query_idx]
        # Sum row by row: a matrix product may round equal vectors differently, so they would not tie.
        dot_products = (candidates.vectors[indices] * queries.vectors[query_idx]).sum(
            axis=1
        )
        scores = dot_products / (candidates.norms[indices] * queries.norms[query_idx])
        for i in np.argsort(-scores, kind="stable")[:k]:
            push = heapq.heappush if len(heap) < k else heapq.heappushpop
            push(heap, (float(scores[i]), -int(candidates.ids[indices[i]])))
