"""General-purpose relational operators that stay parallel under key skew."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_set,
    contains,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    substring,
    transform,
    when,
    xxhash64,
)

from ledgerflow.session import materialize_with_stats
from ledgerflow.sources.filesystem import count_files

# Maximum row count for broadcasting a narrow DataFrame; larger ones use a shuffle join.
MAX_BROADCAST_ROWS = 500_000

# Approximate limit on wide rows sorted or grouped per task, when the row count is known up front.
MAX_TASK_ROWS = 1_000_000

# The Bloom filter is a table of blocks, each with _BLOCK_WORDS 64-bit words for _BLOCK_KEYS keys.
# Its size is capped at 32 MB, beyond which the false positive rate rises.
MAX_FILTER_BLOCKS = 1 << 18
_BLOCK_WORDS, _BLOCK_KEYS = 16, 80

# Surrogate keys come from this many interleaved sequences, allowing as many parallel tasks.
_NUM_SEQUENCES = 4096

# Maximum number of batch key ranges pushed down to a table scan.
_MAX_PUSHDOWN_RANGES = 8

# Bucket dates by month and ids in steps of 1/20 on a natural log scale, to bound the bucket count.
_RANGE_BUCKET_EXPRS = {
    "date": "trunc({0}, 'month')",
    "bigint": "INT(signum({0}) * 20 * log1p(abs(DOUBLE({0}))))",
}

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33

# A pattern is joined on its prefix (anchor), whose length is rounded down to a multiple of this.
_ANCHOR_STEP = 4


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input with few files so that expensive per-row work uses every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if count_files(df) < parallelism else df


def repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ahead of an explode or a fan-out join.

    Adaptive query execution (AQE) sizes partitions by a stage's input bytes, so a small input with
    a large output would run in only a few tasks. An explicit partition count is not coalesced.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys)


def repartition_by_row_count(df: DataFrame, count: int, *keys: str) -> DataFrame:
    """Repartition for a step that processes ``count`` rows in total, bounding the rows per task.

    Targets a tenth of ``MAX_TASK_ROWS`` per partition up to the session's shuffle partition count,
    and adds more partitions only once those reach the limit. At least two are used, because a
    single partition would run in one task together with anything it is unioned with.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_partitions = count / MAX_TASK_ROWS
    return df.repartition(
        math.ceil(max(min_partitions, min(10 * min_partitions, shuffle_partitions), 2)),
        *keys,
    )


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame that was exploded from a much smaller one.

    Spark estimates its size from the input to the explode, and would otherwise broadcast it.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, cheap-to-read DataFrame and hint a broadcast join only if it is small."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else prevent_broadcast(df)


def hint_hash_join(df: DataFrame, at_most: int | None = None) -> DataFrame:
    """Like :func:`broadcast_if_small`, but fall back to a shuffle hash join.

    Use this when the other side is too wide to sort. ``at_most`` is a known upper bound on the row
    count; if it is within the broadcast limit, the count is skipped.
    """
    is_known_small = at_most is not None and at_most <= MAX_BROADCAST_ROWS
    is_small = is_known_small or df.count() <= MAX_BROADCAST_ROWS
    return broadcast(df) if is_small else df.hint("shuffle_hash")


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that lets AQE split hot keys across tasks.

    AQE splits skewed partitions, but not in a join that shares its partitioning with an upstream
    or downstream aggregation. Adding a hash of the keys to the join keys gives the join its own
    partitioning. A side that Spark measures as small is still broadcast.
    """
    select_exprs = ["*", f"{_key_hash(left, keys)} AS _key_hash"]
    joined = left.selectExpr(*select_exprs).join(
        right.selectExpr(*select_exprs), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def _key_hash(df: DataFrame, keys: Sequence[str]) -> str:
    """Return a SQL expression that hashes ``keys`` after casting them to their types in ``df``."""
    dtypes = dict(df.dtypes)
    typed_keys = ", ".join(f"try_cast({key} AS {dtypes[key]})" for key in keys)
    return f"xxhash64({typed_keys})"


def split_by_bloom_filter(
    table: DataFrame, batch: DataFrame, keys: Sequence[str], count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into rows that may match ``batch`` on ``keys`` and rows that cannot.

    The table is not shuffled: it probes a broadcast Bloom filter sized for the batch's ``count``
    rows. The first result may contain false positives, so an exact join must follow. Null keys
    compare as equal.
    """
    num_blocks = min(max(math.ceil(count / _BLOCK_KEYS), 1), MAX_FILTER_BLOCKS)
    hash_expr = f"{_key_hash(table, keys)} AS _hash"
    block_index = expr(f"pmod(shiftright(_hash, 32), {num_blocks})")
    word_index = f"INT(pmod(shiftright(_hash, 24), {_BLOCK_WORDS}))"
    bitmask = " | ".join(
        f"shiftleft(1L, INT(shiftright(_hash, {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )
    word_aggs = (
        expr(f"bit_or(IF({word_index} = {i}, {bitmask}, 0))")
        for i in range(_BLOCK_WORDS)
    )
    # Repartition before aggregating, or every task would build and shuffle a full-size filter.
    hashes = (
        batch.selectExpr(hash_expr)
        .withColumn("_block", block_index)
        .repartition("_block")
    )
    bloom_filter = hashes.groupBy("_block").agg(array(*word_aggs).alias("_words"))
    probes = table.selectExpr("*", hash_expr).withColumn("_block", block_index)
    joined = probes.join(broadcast(bloom_filter), "_block", "left")
    might_match = expr(f"(({bitmask}) & ~coalesce(_words[{word_index}], 0)) = 0")
    return joined.filter(might_match).select(table.columns), joined.filter(
        ~might_match
    ).select(table.columns)


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str], exact: bool = True
) -> DataFrame:
    """Return the rows of a large table whose ``keys`` appear in a cheap-to-read batch.

    The batch's date or id ranges are pushed down to the table scan for file skipping. The batch is
    also counted up front, because Spark would only learn its size after starting to shuffle the
    table. A small batch is broadcast, so the table is filtered without a shuffle. For a large one,
    only rows that pass a Bloom filter are shuffled. Callers that join the result to the batch
    anyway can pass ``exact=False`` to skip that shuffle, at the cost of a few false positives.
    """
    batch_keys = batch.select(*keys)
    count, range_filter = _get_count_and_range_filter(batch_keys)
    if count <= MAX_BROADCAST_ROWS:
        return table.filter(range_filter).join(
            broadcast(batch_keys), list(keys), "semi"
        )
    candidates, _ = split_by_bloom_filter(
        table.filter(range_filter), batch_keys, keys, count
    )
    if not exact:
        return candidates
    # A semi join would be pushed below computed keys, re-evaluating them in every sort comparison.
    return skew_join(candidates, batch_keys.distinct(), keys)


def _get_count_and_range_filter(batch_keys: DataFrame) -> tuple[int, Column]:
    """Return the row count and a range predicate covering all dates, or failing that, all ids."""
    range_cols = [
        (col_name, dtype)
        for dtype in _RANGE_BUCKET_EXPRS
        for col_name, col_type in batch_keys.dtypes
        if col_type == dtype
    ]
    if not range_cols:
        return batch_keys.count(), lit(True)
    col_name, dtype = range_cols[0]
    by_bucket = batch_keys.groupBy(expr(_RANGE_BUCKET_EXPRS[dtype].format(col_name)))
    bucket_stats = by_bucket.agg(
        F.min(col_name), F.max(col_name), F.count("*")
    ).collect()
    spans = sorted((low, high) for _, low, high, _ in bucket_stats if low is not None)
    if not spans:
        return 0, lit(False)
    gaps = [(high, low) for (_, high), (low, _) in zip(spans, spans[1:])]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[
        : _MAX_PUSHDOWN_RANGES - 1
    ]
    bounds = sorted(
        [spans[0][0], spans[-1][1], *(bound for gap in widest_gaps for bound in gap)]
    )
    predicates = (
        col(col_name).between(low, high) for low, high in zip(bounds[::2], bounds[1::2])
    )
    return sum(count for *_, count in bucket_stats), reduce(or_, predicates)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str | Column],
    count: int,
    with_ties: bool = False,
) -> DataFrame:
    """Return the top ``count`` rows per key, with their 1-based rank in a ``place`` column.

    Spark also applies the limit in each task before the shuffle, so a hot key's rows are never all
    sent to one task.
    """
    rank_function = F.rank() if with_ties else row_number()
    rank = rank_function.over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(f"place <= {count}")


def first_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str | Column],
    with_ties: bool = False,
) -> DataFrame:
    """Return the first row per key in ``order_by`` order, including ties if ``with_ties``."""
    return top_n_per_key(df, keys, order_by, 1, with_ties).drop("place")


def with_surrogate_key(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add a unique, positive surrogate key in column ``name`` to rows identified by ``keys``.

    The values are not consecutive. They depend only on the data, so a retried task generates the
    same ones.
    """
    row_index = (
        row_number().over(Window.partitionBy("_sequence").orderBy(*keys)).cast("bigint")
        - 1
    )
    return (
        df.withColumn("_sequence", pmod(xxhash64(*keys), lit(_NUM_SEQUENCES)))
        .withColumn(name, row_index * _NUM_SEQUENCES + col("_sequence") + 1)
        .drop("_sequence")
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str | Column], name: str
) -> DataFrame:
    """Add a 0-based global row number in column ``name``, without a single-partition sort."""
    numbered = materialize_with_stats(
        df.orderBy(*order_by).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, _ROW_BITS)
    partition_sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
        ),
    ]
    return numbered.withColumn(
        name, lit(offsets)[partition_id] + col(name) % (1 << _ROW_BITS)
    )


def assign_ids(df: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each row, identified by ``keys``, a unique ``id`` above the maximum in ``stored``."""
    max_id = stored.agg(expr("greatest(max(id), 0L)")).scalar()
    return with_surrogate_key(df, keys, "id").withColumn("id", max_id + col("id"))


def containment_join(
    texts: DataFrame,
    patterns: DataFrame,
    text: str,
    pattern: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join ``texts`` to ``patterns`` on ``keys`` where ``pattern`` is a substring of ``text``.

    This runs as an equi-join: each pattern's anchor, a prefix that omits at most three characters,
    is matched against the text's distinct n-grams for the anchor lengths in use. Cost scales with
    the length of the texts rather than the number of patterns.
    """
    pattern_length = F.length(pattern)
    anchor_length = when(pattern_length < _ANCHOR_STEP, pattern_length).otherwise(
        pattern_length - pattern_length % _ANCHOR_STEP
    )
    anchored_patterns = patterns.withColumn("_anchor", F.left(pattern, anchor_length))
    anchor_lengths = patterns.agg(collect_set(anchor_length)).scalar()

    def extract_ngrams(length: Column) -> Column:
        starts = sequence(lit(1), greatest(F.length(text) - length + 1, lit(1)))
        return transform(starts, lambda start: substring(text, start, length))

    ngrams = array_distinct(flatten(transform("_lengths", extract_ngrams)))
    probes = texts.withColumn("_lengths", anchor_lengths).withColumn(
        "_anchor", explode(ngrams)
    )
    candidates = skew_join(
        probes.drop("_lengths"),
        broadcast_if_small(anchored_patterns),
        [*keys, "_anchor"],
    )
    return candidates.filter(contains(text, pattern)).drop("_anchor")
