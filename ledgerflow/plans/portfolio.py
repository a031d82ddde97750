"""Investment portfolio queries: holdings, valuation and performance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import performance, positions, splits, valuation
from ledgerflow.plans.common import AS_OF, read_tables, register_report_view
from ledgerflow.plans.quotes import share_splits
from ledgerflow.schemas import DAILY_VALUATION, OPERATIONS, PRICES, SECURITIES

_PORTFOLIO_TABLES = (OPERATIONS, PRICES, SECURITIES)


def portfolio_daily_valuation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each holding's daily value, cost, gain and weight, with its household's return."""
    return register_report_view(spark, data_dir, DAILY_VALUATION, as_of)


def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quantity held and the average cost after each day with trades."""
    return positions.compute_position_changes(*read_tables(spark, data_dir, OPERATIONS))


def holding_intervals(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the intervals in which an account held a constant quantity of a security."""
    return positions.build_holding_intervals(
        *read_tables(spark, data_dir, OPERATIONS), as_of
    )


def month_end_portfolio_value(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the market value of each broker account on each month's last trading day."""
    return valuation.compute_month_end_values(
        *read_tables(spark, data_dir, *_PORTFOLIO_TABLES), as_of
    )


def portfolio_daily_return(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each household's daily portfolio value, return and drawdown."""
    return valuation.compute_daily_returns(
        *read_tables(spark, data_dir, *_PORTFOLIO_TABLES), as_of
    )


def asset_allocation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each household's month-end portfolio allocation by security type."""
    return valuation.asset_allocation(
        *read_tables(spark, data_dir, *_PORTFOLIO_TABLES), as_of
    )


def realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly realized gains on an average cost basis, with the fees and taxes paid."""
    return positions.realized_gains(*read_tables(spark, data_dir, OPERATIONS))


def money_weighted_return(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the annualized money-weighted return per household and security."""
    tables = read_tables(spark, data_dir, OPERATIONS, PRICES)
    return performance.compute_money_weighted_return(*tables, as_of)


def security_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's growth, volatility and maximum drawdown from its stored quotes."""
    return performance.security_risk(*read_tables(spark, data_dir, PRICES))


def holding_correlations(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute correlations between securities held together to reveal poor diversification."""
    tables = read_tables(spark, data_dir, OPERATIONS, PRICES)
    return performance.holding_correlations(*tables, as_of)


def split_adjusted_holdings(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return open holdings with their quantity and average cost adjusted for share splits."""
    (operations,) = read_tables(spark, data_dir, OPERATIONS)
    return splits.adjust_holdings(operations, share_splits(spark, data_dir), as_of)
