"""Exact ranks and medians within groups that may be too large for one task.

The input is a histogram: one row per group and value, with the frequency in ``count``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from ledgerflow.operators.relational import skew_join

# With cent precision, this width gives at most 100,000 distinct values per band and 200,000 bands.
MONEY_BAND = 1000


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, band_width: float
) -> DataFrame:
    """Add each value's inclusive cumulative count (``at_most``) and its group's ``total``.

    Values are bucketed into bands. One window runs across a group's bands and another within each
    band, so no window partition has to hold the whole group.
    """
    banded = histogram.withColumn(
        "_band", floor(col(value_col).cast("double") / band_width)
    )
    group_window = Window.partitionBy(*keys)
    band_offsets = (
        banded.groupBy(*keys, "_band")
        .agg(F.sum("count").alias("_size"))
        .select(
            *keys,
            "_band",
            (F.sum("_size").over(group_window.orderBy("_band")) - col("_size")).alias(
                "_below"
            ),
            F.sum("_size").over(group_window).alias("total"),
        )
    )
    band_running_count = F.sum("count").over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    return (
        banded.join(band_offsets, [*keys, "_band"])
        .withColumn("at_most", col("_below") + band_running_count)
        .drop("_band", "_below")
    )


def compute_median_bounds(
    histogram: DataFrame, keys: Sequence[str], value_col: str, band_width: float
) -> DataFrame:
    """Compute each group's ``total`` and ``lower`` and ``upper`` medians (equal for odd totals)."""
    return (
        with_cumulative_counts(histogram, keys, value_col, band_width)
        .filter("2 * at_most >= total AND 2 * (at_most - count) <= total")
        .groupBy(*keys, "total")
        .agg(F.min(value_col).alias("lower"), F.max(value_col).alias("upper"))
    )


def with_median(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    band_width: float,
) -> DataFrame:
    """Add the group's ``total`` and its median (mean of the middle values) as ``output_col``."""
    counts = histogram.groupBy(*keys, value_col).agg(F.sum("count").alias("count"))
    medians = compute_median_bounds(counts, keys, value_col, band_width).select(
        *keys,
        "total",
        expr("CAST((lower + upper) / 2 AS decimal(14,4))").alias(output_col),
    )
    return skew_join(histogram, medians, keys)
