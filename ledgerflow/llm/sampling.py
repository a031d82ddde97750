"""Deterministic hash-based sampling, so that reruns and task retries give the same results."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, shiftrightunsigned, xxhash64

from ledgerflow.operators.relational import broadcast_if_small, skew_join
from ledgerflow.session import materialize_with_stats


def hash_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def stratified_sample(df: DataFrame, stratum_col: str, sample_size: int) -> pa.Table:
    """Sample up to ``sample_size`` distinct rows in random order, balanced across non-null strata.

    A row's uniform hash times its stratum size estimates its rank in a random permutation of that
    stratum. Taking the lowest ranks includes small strata in full and avoids a per-stratum sort.
    """
    stratum_sizes = materialize_with_stats(
        df.groupBy(stratum_col).agg(count("*").alias("_stratum_size"))
    )
    ranked = skew_join(df, broadcast_if_small(stratum_sizes), [stratum_col]).select(
        *df.columns, (hash_uniform(*df.columns) * col("_stratum_size")).alias("_place")
    )
    candidates = ranked.filter(col("_place") < sample_size).distinct()
    return (
        candidates.orderBy("_place").limit(sample_size).toArrow().drop_columns("_place")
    )
