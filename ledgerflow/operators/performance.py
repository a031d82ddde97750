"""Performance and risk metrics for securities and household investments."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    datediff,
    exp,
    expr,
    isnotnull,
    lag,
    lit,
    signum,
    stddev_samp,
    when,
)

from ledgerflow.functions.numbers import find_root, signed_quantity, ticks
from ledgerflow.operators.correlations import correlate_pairs
from ledgerflow.operators.relational import repartition_for_explode, skew_join
from ledgerflow.schemas import VALUATION

TRADING_DAYS_PER_YEAR = 252
MIN_COMMON_DAYS = 30

# Search bounds for the annual growth factor when solving for the money-weighted return.
ANNUAL_FACTOR_RANGE = (0.01, 100.0)

# Approximate number of securities per tile side in the portfolio self-join (one task per tile).
TILE_SIZE = 256


def compute_price_returns(prices: DataFrame) -> DataFrame:
    """Return each positive ``close``, in ticks, with its ``daily_return`` and running ``peak``."""
    security_window = Window.partitionBy("isin").orderBy("date", "id")
    close = ticks("close_price")
    return prices.filter("close_price > 0").select(
        "isin",
        "date",
        close.alias("close"),
        (close / lag(close).over(security_window) - 1).alias("daily_return"),
        F.max(close).over(security_window).alias("peak"),
    )


def security_risk(prices: DataFrame) -> DataFrame:
    """Compute each security's growth, annualized volatility and maximum drawdown."""
    return (
        compute_price_returns(prices)
        .groupBy("isin")
        .agg(
            expr("count(*) AS quotes"),
            expr("max_by(close, date) / min_by(close, date) AS growth"),
            (stddev_samp("daily_return") * math.sqrt(TRADING_DAYS_PER_YEAR)).alias(
                "volatility"
            ),
            expr("max(1 - close / peak) AS max_drawdown"),
        )
    )


def compute_money_weighted_return(
    operations: DataFrame, prices: DataFrame, as_of: date
) -> DataFrame:
    """Compute the money-weighted return per household and security, as an annual growth factor.

    Cash flows are aggregated by day, so each row's array has at most one entry per calendar day.
    """
    on_or_before_as_of = col("date") <= as_of
    cash_flow = expr(
        "CASE WHEN operation_type = 'sale' THEN net_amount "
        "WHEN operation_type IN ('purchase', 'tax') THEN -net_amount ELSE 0 END"
    )
    investments = (
        operations.filter(on_or_before_as_of)
        .groupBy("owner_id", "isin", datediff(lit(as_of), "date").alias("age"))
        .agg(
            F.sum(cash_flow).cast("double").alias("cash"),
            F.sum(signed_quantity()).alias("held"),
        )
        .groupBy("owner_id", "isin")
        .agg(
            expr("sort_array(collect_list(struct(age / 365 AS years, cash))) AS flows"),
            F.sum("held").alias("held"),
        )
    )
    latest_closes = (
        prices.filter(on_or_before_as_of & isnotnull("close_price"))
        .groupBy("isin")
        .agg(expr("max_by(close_price, date) AS close_price"))
    )
    valuations = skew_join(investments, latest_closes, ["isin"], "left").withColumn(
        "final_value", expr("IF(held > 0, held * close_price, 0)").cast(VALUATION)
    )

    def compute_npv(log_factor: Column) -> Column:
        return aggregate(
            "flows",
            expr("DOUBLE(final_value)"),
            lambda acc, flow: acc + flow["cash"] * exp(log_factor * flow["years"]),
        )

    low, high = map(math.log, ANNUAL_FACTOR_RANGE)
    is_bracketed = signum(compute_npv(lit(low))) * signum(compute_npv(lit(high))) < 0
    factor = when(is_bracketed, exp(find_root(compute_npv, low, high)))
    return valuations.select(
        "owner_id", "isin", "final_value", factor.alias("annual_factor")
    )


def find_co_held_securities(operations: DataFrame, as_of: date) -> DataFrame:
    """Return each pair of securities held together, with the number of ``households`` holding it.

    Every pair is part of the output, so the self-join is unavoidable. Large portfolios are split
    into tiles that are joined independently, and pair counts are pre-aggregated within each task.
    """
    holdings = (
        operations.filter(col("date") <= as_of)
        .groupBy("owner_id", "isin")
        .agg(F.sum(signed_quantity()).alias("quantity"))
        .filter("quantity > 0")
    )
    tile_counts = holdings.groupBy("owner_id").agg(
        expr(f"ceil(count(*) / {TILE_SIZE}) AS tiles")
    )
    tiled = skew_join(holdings, tile_counts, ["owner_id"]).selectExpr(
        "owner_id",
        "isin",
        "pmod(xxhash64(isin), tiles) AS own_tile",
        "explode(sequence(0L, tiles - 1)) AS other_tile",
    )
    tile_key = ["owner_id", "tile_a", "tile_b"]
    left = repartition_for_explode(
        tiled.toDF("owner_id", "isin_a", "tile_a", "tile_b"), *tile_key
    )
    right = tiled.toDF("owner_id", "isin_b", "tile_b", "tile_a")
    pairs = left.join(right, tile_key).filter("isin_a < isin_b")
    return pairs.groupBy("isin_a", "isin_b").agg(expr("count(*) AS households"))


def holding_correlations(
    operations: DataFrame, prices: DataFrame, as_of: date
) -> DataFrame:
    """Compute the correlation of daily returns for each pair of co-held securities."""
    returns = compute_price_returns(prices).filter("daily_return IS NOT NULL")
    correlations = correlate_pairs(find_co_held_securities(operations, as_of), returns)
    has_enough_days = col("common_days") >= MIN_COMMON_DAYS
    return correlations.withColumn(
        "correlation", when(has_enough_days, col("correlation"))
    )
