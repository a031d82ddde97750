"""Market data queries: feed normalization, incremental loads, restatements and gap detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs import quotes as quote_jobs
from ledgerflow.operators import quotes, splits
from ledgerflow.plans.common import AS_OF, read_tables, working_copy
from ledgerflow.schemas import MARKET_FEED, OPERATIONS, PRICES, SECURITIES
from ledgerflow.sources.feed import get_daily_bars
from ledgerflow.sources.store import Store


def quote_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the provider's wide, overlapping responses to one bar per ticker and day."""
    return get_daily_bars(*read_tables(spark, data_dir, MARKET_FEED))


def holding_spans(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the date span in which each listed security was held and therefore needs quotes."""
    return quotes.compute_holding_spans(
        *read_tables(spark, data_dir, SECURITIES, OPERATIONS), as_of
    )


def price_import_windows(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the date range to request from the provider for each security ever bought."""
    return quote_jobs.find_missing_quote_windows(Store.open(spark, data_dir), as_of)


def update_security_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate security type and market from the feed and return one row per security."""
    store = working_copy(spark, data_dir)
    return quote_jobs.update_securities(store, store.read(MARKET_FEED)).drop("file_id")


def quote_refresh(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Update security metadata, load new quotes and return the inserted quotes."""
    store = working_copy(spark, data_dir)
    return quote_jobs.refresh_quotes(store, store.read(MARKET_FEED), as_of).drop("id")


def restate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the provider's restated history, backfill gaps and return the changed quotes."""
    store = working_copy(spark, data_dir)
    return quote_jobs.restate_prices(store, store.read(MARKET_FEED)).drop("id")


def last_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's last day with any quote, used as the portfolio valuation date."""
    return quotes.get_last_trading_days(*read_tables(spark, data_dir, PRICES))


def quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in closing prices and flag those that drop a security from a month-end value."""
    return quotes.quote_gaps(*read_tables(spark, data_dir, PRICES))


def share_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect share splits and their ratios from restated prices in the feed."""
    return splits.detect_splits(
        *read_tables(spark, data_dir, SECURITIES, PRICES, MARKET_FEED)
    )
