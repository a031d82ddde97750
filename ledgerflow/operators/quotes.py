"""Synchronize securities and their daily quotes with the provider's feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from ledgerflow.conventions import UNDEFINED
from ledgerflow.functions.numbers import signed_quantity
from ledgerflow.functions.text import fold, is_any_of
from ledgerflow.operators.relational import (
    assign_ids,
    broadcast_if_small,
    skew_join,
    filter_by_batch_keys,
)
from ledgerflow.schemas import BAR_COLUMNS
from ledgerflow.sources.feed import deduplicate_bars

# Sentinel for the last quote date of a security that has no quotes.
NO_QUOTE_DATE = date(1900, 1, 1)

QUOTE_KEY = ["isin", "date"]


def filter_listed_securities(securities: DataFrame) -> DataFrame:
    """Return the securities with a known ticker."""
    return securities.filter(~is_any_of("ticker", UNDEFINED))


def get_tickers_to_enrich(securities: DataFrame) -> DataFrame:
    """Return the distinct ``ticker_key`` values of listed securities missing a type or market."""
    is_incomplete = is_any_of("type", UNDEFINED) | isnull("market")
    incomplete_securities = filter_listed_securities(securities).filter(is_incomplete)
    return incomplete_securities.select(fold("ticker").alias("ticker_key")).distinct()


def enrich_securities(securities: DataFrame, listings: DataFrame) -> DataFrame:
    """Return all securities, taking type and market from ``listings`` if a ticker lacks either."""
    matched_listings = listings.join(get_tickers_to_enrich(securities), "ticker_key")
    keyed_securities = securities.withColumn("ticker_key", fold("ticker"))
    updates = {
        "type": expr("coalesce(quote_type, type)"),
        "market": expr("IF(quote_type IS NULL, market, exchange)"),
    }
    joined = skew_join(keyed_securities, matched_listings, ["ticker_key"], "left")
    return joined.withColumns(updates).select(*securities.columns)


def compute_holding_spans(
    securities: DataFrame, operations: DataFrame, as_of: date
) -> DataFrame:
    """Compute the date range each listed security was held, starting at its first purchase.

    The range ends at the last sale if the net quantity is zero, and at ``as_of`` otherwise.
    """
    trade_summary = operations.groupBy("isin").agg(
        expr("min(date) FILTER (WHERE operation_type = 'purchase') AS first_day"),
        expr("max(date) FILTER (WHERE operation_type = 'sale') AS last_sale"),
        F.sum(signed_quantity()).alias("held"),
    )
    last_day = when(col("held") == 0, col("last_sale")).otherwise(lit(as_of))
    spans = trade_summary.select(
        "isin", "first_day", last_day.alias("last_day")
    ).dropna()
    return (
        filter_listed_securities(securities)
        .select("isin", "ticker")
        .join(spans, "isin")
    )


def compute_import_windows(spans: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the date range of quotes to import for each span. The end date is exclusive."""
    last_quote_dates = prices.groupBy("isin").agg(F.max("date").alias("last_quoted"))
    return (
        spans.join(last_quote_dates, "isin", "left")
        .withColumn("last_quoted", coalesce("last_quoted", lit(NO_QUOTE_DATE)))
        .filter("last_day > last_quoted")
        .selectExpr(
            "isin",
            "ticker",
            "greatest(first_day, last_quoted) AS start_import_date",
            "date_add(last_day, 1) AS end_import_date",
        )
    )


def get_latest_bars_in_windows(windows: DataFrame, raw_bars: DataFrame) -> DataFrame:
    """Return the latest version of each bar within its security's import window.

    Bars are filtered first, so deduplication shuffles only those inside a window.
    """
    bars_in_window = skew_join(
        raw_bars, broadcast_if_small(windows), ["ticker"]
    ).filter("date >= start_import_date AND date < end_import_date")
    return deduplicate_bars(bars_in_window, per="isin").select(*QUOTE_KEY, *BAR_COLUMNS)


def new_prices(quotes: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the quotes whose security and date are not yet in ``prices``."""
    return quotes.join(
        filter_by_batch_keys(prices, quotes, QUOTE_KEY), QUOTE_KEY, "anti"
    )


def failed_tickers(windows: DataFrame, feed: DataFrame, bars: DataFrame) -> DataFrame:
    """Return tickers that need quotes but have no bars, with the provider's last error, if any."""
    failure_reasons = feed.groupBy("ticker").agg(
        expr(
            "coalesce(max_by(error, struct(fetched_at, response_id)), 'no bars') AS reason"
        )
    )
    requested = windows.select("ticker").distinct()
    received = bars.select("ticker").distinct()
    missing = requested.join(received, "ticker", "anti")
    return missing.join(failure_reasons, "ticker", "left").fillna(
        {"reason": "no answer"}
    )


def get_restated_prices(
    securities: DataFrame, prices: DataFrame, bars: DataFrame
) -> DataFrame:
    """Return the changed or missing bars to upsert within each security's stored date range.

    An ``update`` keeps the stored quote's id and an ``insert`` gets a new one.
    """
    date_ranges = prices.groupBy("isin").agg(
        expr("min(date) AS first_quoted"), expr("max(date) AS last_quoted")
    )
    ticker_ranges = (
        filter_listed_securities(securities)
        .select("isin", "ticker")
        .join(date_ranges, "isin")
    )
    incoming = skew_join(
        bars.filter("close_price IS NOT NULL"), ticker_ranges, ["ticker"]
    ).filter("date BETWEEN first_quoted AND last_quoted")
    bar = struct(*BAR_COLUMNS)
    stored = prices.select(*QUOTE_KEY, expr("id AS stored_id"), bar.alias("stored"))
    changed = incoming.join(stored, QUOTE_KEY, "left").filter(
        ~bar.eqNullSafe(col("stored"))
    )
    return assign_ids(changed, prices, QUOTE_KEY).selectExpr(
        "coalesce(stored_id, id) AS id",
        *QUOTE_KEY,
        *BAR_COLUMNS,
        "IF(stored_id IS NULL, 'insert', 'update') AS action",
        "stored.close_price AS old_close_price",
    )


def get_last_trading_days(prices: DataFrame) -> DataFrame:
    """Return the latest quote ``date`` in each month, across all securities."""
    by_month = prices.groupBy(expr("last_day(date) AS month_last_day"))
    return by_month.agg(expr("max(date) AS date"))


def build_market_calendar(prices: DataFrame) -> DataFrame:
    """Build a calendar of quoted dates, each with its index and previous and next market day."""
    calendar = prices.agg(expr("sort_array(collect_set(date)) AS days"))
    return calendar.selectExpr(
        "days", "posexplode(days) AS (day_number, date)"
    ).selectExpr(
        "date",
        "day_number",
        "get(days, day_number - 1) AS day_before",
        "get(days, day_number + 1) AS day_after",
    )


def quote_gaps(prices: DataFrame) -> DataFrame:
    """Find runs of consecutive market days with no close price in each security's history.

    Gaps are derived from consecutive stored rows, so the missing days are never generated. The
    broadcast calendar has at most one row per day, regardless of the number of quotes.
    """
    quote_days = prices.groupBy(*QUOTE_KEY).agg(
        expr("count(close_price) > 0 AS priced")
    )
    security_window = Window.partitionBy("isin").orderBy("date")
    intervals = quote_days.join(
        broadcast(build_market_calendar(prices)), "date"
    ).withColumns(
        {
            "closes_so_far": count_if("priced").over(security_window),
            "until": coalesce(lead("day_before").over(security_window), "date"),
            "next_day": coalesce(lead("date").over(security_window), "day_after"),
            "span": coalesce(
                lead("day_number").over(security_window) - col("day_number"), lit(1)
            ),
        }
    )
    return (
        intervals.filter("span > 1 OR NOT priced")
        .groupBy("isin", "closes_so_far")
        .agg(
            expr("min(IF(priced, day_after, date)) AS gap_start"),
            expr("max(until) AS gap_end"),
            expr("sum(span - INT(priced)) AS missing_days"),
            expr("max_by(next_day, date) AS next_day"),
        )
        .withColumn(
            "hits_month_end", expr("NOT last_day(next_day) <=> last_day(gap_start)")
        )
        .drop("closes_so_far", "next_day")
    )
