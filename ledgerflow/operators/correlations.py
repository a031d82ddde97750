"""Pairwise correlations of daily return series, computed in tiles of the correlation matrix."""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from ledgerflow.operators.relational import repartition_for_explode, skew_join
from ledgerflow.session import run_concurrently, materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Securities are hashed into blocks, and each task correlates two blocks (a tile). A series is
# shuffled once per block it is paired with, so once there are enough blocks for parallelism,
# blocks are allowed to grow beyond this size.
BLOCK_SIZE = 512
_TARGET_BLOCKS = 8

# Per-task memory limits: cells per block (securities x market days) and pairs per tile.
MAX_BLOCK_CELLS = 10_000_000
MAX_TILE_PAIRS = 250_000

# Cells per batch (pairs x days), sized to fit in the CPU cache.
_BATCH_CELLS = 50_000

_TILE_KEY = ["block_a", "block_b"]


def correlate_pairs(pairs: DataFrame, returns: DataFrame) -> DataFrame:
    """Add ``common_days`` and the Pearson ``correlation`` to pairs of ``isin_a`` and ``isin_b``.

    ``returns`` has one ``daily_return`` per ``isin`` and ``date``. Each series is shuffled once per
    tile that needs it, regardless of how many pairs it appears in. The correlation is null if
    either series is constant over the common days.
    """
    collected = returns.groupBy("isin").agg(
        expr("collect_list(struct(date, daily_return)) AS days")
    )
    series_arrays = collected.selectExpr(
        "isin", "days.date AS dates", "days.daily_return AS returns"
    )
    pairs, series = run_concurrently(
        pairs.sparkSession,
        lambda: materialize(pairs),
        lambda: materialize(series_arrays),
    )
    market_days = series.select(explode("dates")).distinct()
    counts = run_concurrently(
        pairs.sparkSession, series.count, market_days.count, pairs.count
    )
    block_ids = [
        pmod(xxhash64(f"isin_{side}"), lit(_choose_block_count(*counts)))
        for side in "ab"
    ]
    tiled_pairs = pairs.withColumns(
        {"block_a": least(*block_ids), "block_b": greatest(*block_ids)}
    )
    tile_isins = tiled_pairs.select(
        *_TILE_KEY, explode(array("isin_a", "isin_b"))
    ).toDF(*_TILE_KEY, "isin")
    inputs = (tiled_pairs, skew_join(tile_isins.distinct(), series, ["isin"]))
    grouped_pairs, grouped_series = (
        repartition_for_explode(df, *_TILE_KEY).groupBy(*_TILE_KEY) for df in inputs
    )
    output_schema = (
        f"{tiled_pairs.schema.toDDL()}, common_days bigint, correlation double"
    )
    return (
        grouped_pairs.cogroup(grouped_series)
        .applyInArrow(_correlate_tile, output_schema)
        .drop(*_TILE_KEY)
    )


def _choose_block_count(securities: int, market_days: int, pairs: int) -> int:
    """Return the smallest block count that gives enough parallelism and fits a tile in memory."""
    return max(
        min(math.ceil(securities / BLOCK_SIZE), _TARGET_BLOCKS),
        math.ceil(securities * market_days / MAX_BLOCK_CELLS),
        math.ceil(math.sqrt(2 * pairs / MAX_TILE_PAIRS)),
        1,
    )


def _correlate_tile(pairs: pa.Table, series: pa.Table) -> pa.Table:
    returns = _pivot_by_market_day(series)
    rows_a, rows_b = (
        pc.index_in(pairs[column], series["isin"].combine_chunks())
        .fill_null(len(series))
        .to_numpy()
        for column in ("isin_a", "isin_b")
    )
    common_days = np.zeros(len(pairs), np.int64)
    correlations = np.full(len(pairs), np.nan)
    if returns.size:
        batch_size = math.ceil(_BATCH_CELLS / returns.shape[1])
        for start in range(0, len(pairs), batch_size):
            batch = slice(start, start + batch_size)
            common_days[batch], correlations[batch] = _correlate_rows(
                returns[rows_a[batch]], returns[rows_b[batch]]
            )
    with_counts = pairs.append_column("common_days", pa.array(common_days))
    null_mask = ~np.isfinite(correlations)
    return with_counts.append_column(
        "correlation", pa.array(correlations.clip(-1, 1), mask=null_mask)
    )


def _correlate_rows(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row-wise count of common days and Pearson correlation of ``a`` and ``b``."""
    common_mask = np.isfinite(a) & np.isfinite(b)
    common_days = common_mask.sum(axis=1)
    first_index = common_mask.argmax(axis=1)[:, None]
    # Shift each series by its value on the first common day. This makes a constant series exactly
    # zero and avoids catastrophic cancellation for a nearly constant one.
    a, b = (
        np.where(common_mask, arr - np.take_along_axis(arr, first_index, axis=1), 0)
        for arr in (a, b)
    )

    def comoment(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", x, y) - x.sum(axis=1) * y.sum(axis=1) / common_days

    with np.errstate(divide="ignore", invalid="ignore"):
        return common_days, comoment(a, b) / np.sqrt(comoment(a, a) * comoment(b, b))


def _pivot_by_market_day(series: pa.Table) -> np.ndarray:
    """Pivot returns into a series-by-day matrix, with a final all-NaN row for missing series."""
    market_days = pc.unique(pc.list_flatten(series["dates"])).sort()
    returns = np.full((len(series) + 1, len(market_days)), np.nan)
    for start in range(0, len(series), BLOCK_SIZE):
        chunk = series.slice(start, BLOCK_SIZE)
        dates = chunk["dates"].combine_chunks()
        values = chunk["returns"].combine_chunks()
        row_indices = start + pc.list_parent_indices(dates).to_numpy()
        returns[row_indices, pc.index_in(dates.flatten(), market_days).to_numpy()] = (
            values.flatten()
        )
    return returns
