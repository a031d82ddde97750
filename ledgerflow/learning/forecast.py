"""Forecast each household's expenses for the next quarter.

A household's level is its median monthly spending over a lookback window, which is robust to
one-off large purchases. The window length is selected by backtesting on the last known quarter.
The level is then scaled by seasonal factors, estimated across all households from the same
calendar months of the previous year.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    sort_array,
    transform,
    try_element_at,
    when,
)

from ledgerflow.functions.dates import month_end_after, calendar_months_between
from ledgerflow.schemas import MONEY_TOTAL
from ledgerflow.session import materialize

HORIZON_MONTHS = 3
LOOKBACK_MONTHS = (3, 6, 12, 24)

# Shrinks seasonal factors towards 1, like adding this many households with no seasonality.
SEASONAL_PRIOR = 30


def _build_spending_histories(transactions: DataFrame, first_month: date) -> DataFrame:
    """Build a map of month offset to spending for each household with prior expenses.

    Month 0 is the first forecast month.
    """
    return (
        transactions.filter("is_expense AND NOT user_ignore_transaction")
        .groupBy(
            "owner_id", calendar_months_between(lit(first_month), "date").alias("month")
        )
        .agg(F.sum("amount").cast(MONEY_TOTAL).alias("spent"))
        .groupBy("owner_id")
        .agg(
            expr("map_from_entries(collect_list(struct(month, spent))) AS spending"),
            expr("min(month) AS active_since"),
        )
        .filter("active_since < 0")
    )


def _spending_in_month(month: Column | int) -> Column:
    return coalesce(try_element_at("spending", lit(month)), lit(0))


def _median_spending(origin: int, lookback: int) -> Column:
    """Return the median of up to ``lookback`` active months before ``origin``, or null if none."""
    start = greatest(lit(origin - lookback), "active_since")
    sorted_amounts = sort_array(
        transform(sequence(start, lit(origin - 1)), _spending_in_month)
    )
    lower, upper = (
        sorted_amounts[floor((origin - start - offset) / 2)] for offset in (1, 0)
    )
    return when(start < origin, (lower + upper).cast("double") / 2)


def _fit_forecast_params(histories: DataFrame) -> tuple[int, list[float]]:
    """Fit the lookback and a seasonal factor per forecast month, using only data before month 0."""
    levels = {
        f"level_{months}": _median_spending(-HORIZON_MONTHS, months)
        for months in LOOKBACK_MONTHS
    }
    error_exprs = [
        F.sum(
            sum(
                F.abs(_spending_in_month(month) - col(level))
                for month in range(-HORIZON_MONTHS, 0)
            )
        )
        for level in levels
    ]
    year_ago_level = expr("IF(year_ago > 0, year_ago, NULL)")
    factor_exprs = [
        percentile_approx(_spending_in_month(step - 12) / year_ago_level, 0.5)
        for step in range(HORIZON_MONTHS)
    ]
    backtest = histories.withColumns({**levels, "year_ago": _median_spending(-12, 12)})
    errors, seasonal_factors, num_households = backtest.agg(
        array(*error_exprs), array(*factor_exprs), count(year_ago_level)
    ).first()
    _, lookback = min(
        (error or 0.0, months) for error, months in zip(errors, LOOKBACK_MONTHS)
    )
    weight = num_households / (num_households + SEASONAL_PRIOR)
    return lookback, [
        1 - weight + weight * (factor or 0.0) for factor in seasonal_factors
    ]


def forecast_spending(transactions: DataFrame, first_month: date) -> DataFrame:
    """Forecast three months of spending starting at ``first_month``, using only earlier months.

    ``actual`` is the observed spending, and ``baseline`` is a naive forecast that repeats the
    month before ``first_month``.
    """
    histories = materialize(_build_spending_histories(transactions, first_month))
    lookback, factors = _fit_forecast_params(histories)
    return (
        histories.withColumn("level", _median_spending(0, lookback))
        .select("*", posexplode(lit(factors)).alias("ahead", "factor"))
        .select(
            "owner_id",
            month_end_after(lit(first_month), col("ahead")).alias("month_last_day"),
            expr("greatest(level * factor, 0D) AS forecast"),
            _spending_in_month(col("ahead")).alias("actual"),
            _spending_in_month(-1).alias("baseline"),
        )
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the total absolute errors of the forecast and the baseline."""
    return forecasts.agg(
        expr("sum(abs(forecast - actual)) AS forecast_error"),
        expr("DOUBLE(sum(abs(baseline - actual))) AS baseline_error"),
    )
