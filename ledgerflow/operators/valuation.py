"""Market valuation of holdings, daily and on each month's last trading day.

Daily rows are by far the largest dataset here, so they are never shuffled. Holdings and their
quotes are shuffled at monthly grain, with each month's quotes packed into arrays, and are exploded
to daily rows only in the task that aggregates them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    get,
    lag,
    lit,
    sequence,
    try_divide,
    when,
)

from ledgerflow.functions.dates import month_end_after, calendar_months_between
from ledgerflow.functions.numbers import round_double, rounded_ratio, ticks
from ledgerflow.operators.positions import (
    build_constant_quantity_periods,
    cost_basis,
    with_cost_basis,
)
from ledgerflow.operators.quotes import get_last_trading_days
from ledgerflow.operators.relational import (
    prevent_broadcast,
    repartition_by_row_count,
    repartition_for_explode,
    skew_join,
)
from ledgerflow.schemas import DAILY_VALUATION, VALUATION
from ledgerflow.session import run_concurrently, materialize

RATE_DECIMAL_PLACES = 8

_OWNER_DAY_KEY = ["owner_id", "date"]
_OWNER_MONTH_KEY = ["owner_id", "month_last_day"]
_ACCOUNT_MONTH_KEY = ["owner_id", "account_id", "month_last_day"]
_SECURITY_MONTH_KEY = ["isin", "month_last_day"]

_QUOTE_ARRAY_COLUMNS = {"dates": "date", "opens": "open_price", "closes": "close_price"}


def _explode_periods_by_month(periods: DataFrame, securities: DataFrame) -> DataFrame:
    """Explode the periods of known securities to one row per month they overlap."""
    enriched_periods = skew_join(
        periods, securities.select("isin", "name", "type"), ["isin"]
    )
    offsets = sequence(lit(0), calendar_months_between("valid_from", "valid_to"))
    return (
        enriched_periods.withColumnRenamed("date", "valid_from")
        .withColumn("offset", explode(offsets))
        .withColumn("month_last_day", month_end_after("valid_from", col("offset")))
    )


def _with_market_value(df: DataFrame) -> DataFrame:
    market_value = expr("total_quantity * close_price").cast(VALUATION)
    return df.withColumn("capital_value", market_value)


def _value_quotes_in_period(period_quotes: DataFrame) -> DataFrame:
    """Keep quotes within their period and add the market value. Prices are not forward-filled."""
    return _with_market_value(
        period_quotes.filter("date BETWEEN valid_from AND valid_to")
    )


def _build_periods_with_purchase_totals(
    operations: DataFrame, as_of: date
) -> DataFrame:
    """Build constant-quantity periods with the purchase totals needed for their cost basis."""
    return with_cost_basis(
        build_constant_quantity_periods(operations, as_of), operations
    ).drop("unit_cost_price")


def _with_costs(periods: DataFrame) -> DataFrame:
    """Add the cost columns, whose wide decimals are costly to shuffle and slow to compute per day.

    Rates are derived from the ``_ticks`` columns, which are doubles.
    """
    quantity = col("total_quantity")
    cost = cost_basis(quantity)
    return periods.withColumns(
        {
            "unit_cost_price": cost_basis(lit(1)).cast(VALUATION),
            "cost_price": cost.cast(VALUATION),
            "exact_cost": cost,
            "spent_ticks": when(col("bought") != 0, ticks("spent")),
            "cost_ticks": try_divide(quantity * ticks("spent"), col("bought")),
        }
    )


def _collect_monthly_quotes(prices: DataFrame, securities: DataFrame) -> DataFrame:
    """Collect each known security's ``months``: date-sorted arrays of dates, opens and closes."""
    arrays_sql = ", ".join(
        f"quotes.{field} AS {name}" for name, field in _QUOTE_ARRAY_COLUMNS.items()
    )
    return (
        prices.repartition("isin")
        .groupBy("isin", expr("last_day(date) AS month_last_day"))
        .agg(
            expr(
                "sort_array(collect_list(struct(date, open_price, close_price))) AS quotes"
            )
        )
        .groupBy("isin")
        .agg(expr(f"collect_list(struct(month_last_day, {arrays_sql})) AS months"))
        .join(securities.select("isin", "name", "type"), "isin")
    )


def _join_monthly_quotes(periods: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return one row per period and month with the quotes in both, omitting months with none."""
    sliced_arrays = {
        name: expr(f"slice({name}, skipped + 1, days)") for name in _QUOTE_ARRAY_COLUMNS
    }
    return (
        skew_join(periods, prevent_broadcast(quotes), ["isin"])
        .selectExpr("* EXCEPT (date, months)", "date AS valid_from", "inline(months)")
        .filter("month_last_day BETWEEN valid_from AND last_day(valid_to)")
        .selectExpr(
            "*",
            "size(filter(dates, day -> day < valid_from)) AS skipped",
            "size(filter(dates, day -> day >= valid_from AND day <= valid_to)) AS days",
        )
        .filter("days > 0")
        .withColumns(sliced_arrays)
    )


def _explode_daily_quotes(holding_months: DataFrame) -> DataFrame:
    return _with_daily_valuation(
        holding_months.selectExpr("*", "posexplode(dates) AS (day, date)"), col("day")
    )


def _with_daily_valuation(holding_months: DataFrame, day_index: Column) -> DataFrame:
    """Add the prices at ``day_index`` in the quote arrays, and the resulting value and gain."""
    price_columns = {
        "open_price": get("opens", day_index),
        "close_price": get("closes", day_index),
    }
    return (
        holding_months.withColumns(price_columns)
        .withColumn("value_ticks", col("total_quantity") * ticks("close_price"))
        .withColumn(
            "gain_ticks", expr("IF(cost_ticks <> 0, value_ticks - cost_ticks, NULL)")
        )
    )


def _aggregate_household_months(holding_months: DataFrame) -> DataFrame:
    """Compute each household month's ``quoted_days`` bitmask and the last return before it.

    Only each holding's last quote is needed: if a holding is quoted on the household's last quoted
    day of the month, that is also its own last quote.
    """
    last_index = col("days") - 1
    last_valuations = _with_daily_valuation(
        _with_costs(holding_months).withColumn("date", get("dates", last_index)),
        last_index,
    )
    bitmask_sql = "aggregate(dates, 0L, (bits, quoted) -> bits | shiftleft(1L, dayofmonth(quoted)))"
    closing_rates = (
        last_valuations.groupBy(*_OWNER_MONTH_KEY, "date")
        .agg(
            expr("try_divide(sum(gain_ticks), sum(cost_ticks)) AS rate"),
            expr(f"bit_or({bitmask_sql}) AS quoted_days"),
        )
        .repartition("owner_id")
        .groupBy(*_OWNER_MONTH_KEY)
        .agg(
            expr("max_by(rate, date) AS rate"),
            expr("bit_or(quoted_days) AS quoted_days"),
        )
    )
    opening_rate = lag("rate").over(
        Window.partitionBy("owner_id").orderBy("month_last_day")
    )
    return closing_rates.select(
        *_OWNER_MONTH_KEY, "quoted_days", opening_rate.alias("opening_rate")
    )


def _with_household_totals(holding_days: DataFrame) -> DataFrame:
    """Add the household's daily value and return to rows already joined to household months."""
    day_index = expr(
        "BIGINT(bit_count(quoted_days & (shiftleft(1L, dayofmonth(date)) - 1)))"
    )
    month_window = Window.partitionBy(*_OWNER_MONTH_KEY).orderBy("turn")
    current_day_window = month_window.rangeBetween(0, 0)
    previous_day_window = month_window.rangeBetween(-1, -1)
    rate_columns = ("gain_ticks", "cost_ticks")
    current_totals = {
        f"total_{name}": F.sum(name).over(current_day_window)
        for name in ("value_ticks", *rate_columns)
    }
    previous_totals = {
        f"earlier_{name}": F.sum(name).over(previous_day_window)
        for name in rate_columns
    }
    previous_rate_sql = (
        "IF(turn = 0, opening_rate, try_divide(earlier_gain_ticks, earlier_cost_ticks))"
    )
    with_totals = holding_days.withColumn("turn", day_index).withColumns(
        current_totals | previous_totals
    )
    return _with_global_rates(with_totals, expr(previous_rate_sql))


def _with_global_rates(totals: DataFrame, previous_rate: Column) -> DataFrame:
    gain = col("total_gain_ticks")
    cost = col("total_cost_ticks")
    rate_change = try_divide(gain, cost) - previous_rate
    return totals.withColumn("change", coalesce(rate_change, lit(0.0))).withColumns(
        {
            "global_gain_rate": rounded_ratio(gain, cost, RATE_DECIMAL_PLACES),
            "global_gain_rate_since_yesterday": round_double(
                col("change"), RATE_DECIMAL_PLACES
            ),
        }
    )


def _aggregate_daily_totals(holding_months: DataFrame) -> DataFrame:
    """Compute each household's daily totals, cost-weighted return and change in return."""
    holding_days = _explode_daily_quotes(
        repartition_for_explode(_with_costs(holding_months), *_ACCOUNT_MONTH_KEY)
    )
    totals = (
        _with_market_value(holding_days)
        .groupBy(*_OWNER_DAY_KEY)
        .agg(
            expr("count(*) AS positions"),
            expr("sum(capital_value)::decimal(28,4) AS total_value"),
            expr("sum(cost_price)::decimal(28,4) AS total_cost"),
            expr("sum(value_ticks) AS total_value_ticks"),
            expr("sum(cost_ticks) AS total_cost_ticks"),
            expr("sum(gain_ticks) AS total_gain_ticks"),
        )
    )
    rate = expr("try_divide(total_gain_ticks, total_cost_ticks)")
    previous_rate = lag(rate).over(Window.partitionBy("owner_id").orderBy("date"))
    return _with_global_rates(totals, previous_rate)


def daily_valuation(
    operations: DataFrame, prices: DataFrame, securities: DataFrame, as_of: date
) -> DataFrame:
    """Compute each holding's daily value, cost, gain and weight, with its household's return."""
    # Both the household aggregates and the daily rows reuse these inputs. Materialize them
    # separately, since they are smaller than their join.
    periods, quotes = run_concurrently(
        operations.sparkSession,
        lambda: materialize(_build_periods_with_purchase_totals(operations, as_of)),
        lambda: materialize(_collect_monthly_quotes(prices, securities)),
    )
    holding_months = _join_monthly_quotes(periods, quotes)
    estimated_row_count = (
        periods.agg(expr("sum(datediff(valid_to, date) + 1)")).first()[0] or 0
    )
    holdings, households = (
        repartition_by_row_count(df, estimated_row_count, *_OWNER_MONTH_KEY)
        for df in (holding_months, _aggregate_household_months(holding_months))
    )
    holding_days = _explode_daily_quotes(
        _with_costs(holdings).join(prevent_broadcast(households), _OWNER_MONTH_KEY)
    )
    spent_ticks = col("spent_ticks")
    metrics = {
        "capital_gain_value": expr("capital_value - exact_cost"),
        "capital_rate": rounded_ratio(
            col("value_ticks"), col("total_value_ticks"), RATE_DECIMAL_PLACES
        ),
        "capital_gain_rate": rounded_ratio(
            ticks("close_price") * col("bought") - spent_ticks,
            spent_ticks,
            RATE_DECIMAL_PLACES,
        ),
    }
    return DAILY_VALUATION.conform(
        _with_market_value(_with_household_totals(holding_days)).withColumns(metrics)
    )


def compute_daily_returns(
    operations: DataFrame, prices: DataFrame, securities: DataFrame, as_of: date
) -> DataFrame:
    """Compute each household's daily portfolio value, return, change in return and drawdown."""
    peak_rate = F.max("global_gain_rate").over(
        Window.partitionBy("owner_id").orderBy("date")
    )
    periods = _build_periods_with_purchase_totals(operations, as_of)
    quotes = _collect_monthly_quotes(prices, securities)
    totals = _aggregate_daily_totals(_join_monthly_quotes(periods, quotes))
    return totals.withColumn("fall", peak_rate - col("global_gain_rate")).select(
        *_OWNER_DAY_KEY,
        "positions",
        expr("total_value AS capital_value"),
        expr("total_cost AS cost_price"),
        "global_gain_rate",
        "global_gain_rate_since_yesterday",
        round_double(col("fall"), RATE_DECIMAL_PLACES).alias("drawdown"),
    )


def _get_month_end_positions(
    operations: DataFrame, prices: DataFrame, securities: DataFrame, as_of: date
) -> DataFrame:
    """Return holdings on each month's last trading day, without computing other days or costs."""
    # Broadcast the last trading days (only one row per month) to filter quotes without a shuffle.
    month_end_quotes = prices.join(broadcast(get_last_trading_days(prices)), "date")
    holding_months = _explode_periods_by_month(
        build_constant_quantity_periods(operations, as_of), securities
    )
    return _value_quotes_in_period(
        skew_join(holding_months, month_end_quotes, _SECURITY_MONTH_KEY)
    )


def compute_month_end_values(
    operations: DataFrame, prices: DataFrame, securities: DataFrame, as_of: date
) -> DataFrame:
    """Compute the market value of each broker account on each month's last trading day."""
    return (
        _get_month_end_positions(operations, prices, securities, as_of)
        .groupBy(*_ACCOUNT_MONTH_KEY, expr("date AS trading_day"))
        .agg(
            expr("count(*) AS positions"),
            F.sum("capital_value").cast(VALUATION).alias("value"),
        )
    )


def asset_allocation(
    operations: DataFrame, prices: DataFrame, securities: DataFrame, as_of: date
) -> DataFrame:
    """Compute each household's month-end portfolio allocation by security type."""
    month_total = F.sum("value").over(Window.partitionBy(*_OWNER_MONTH_KEY))
    return (
        _get_month_end_positions(operations, prices, securities, as_of)
        .filter("close_price IS NOT NULL")
        .groupBy(*_OWNER_MONTH_KEY, "type", "isin")
        .agg(F.sum("capital_value").alias("held"))
        .groupBy(*_OWNER_MONTH_KEY, "type")
        .agg(
            expr("count(*) AS securities"),
            F.sum("held").cast(VALUATION).alias("value"),
            expr("min_by(isin, struct(-held, isin)) AS largest_isin"),
        )
        .withColumn(
            "share", try_divide(expr("DOUBLE(value)"), month_total.cast("double"))
        )
        .select(
            *_OWNER_MONTH_KEY, "type", "securities", "value", "share", "largest_isin"
        )
    )


def value_at_latest_close(
    positions: DataFrame, tickers: DataFrame, bars: DataFrame
) -> DataFrame:
    """Add each position's latest non-null close, its ``quote_date`` and the market value."""
    latest_closes = (
        bars.filter("close_price IS NOT NULL")
        .groupBy("ticker")
        .agg(
            expr("max(date) AS quote_date"),
            expr("max_by(close_price, date) AS close_price"),
        )
    )
    priced_positions = skew_join(
        positions, skew_join(tickers, latest_closes, ["ticker"]), ["isin"], "left"
    )
    return _with_market_value(priced_positions)
