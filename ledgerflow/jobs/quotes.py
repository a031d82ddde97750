"""Jobs that update stored securities and quotes from the market data provider's feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from ledgerflow import schemas
from ledgerflow.operators import quotes
from ledgerflow.operators.relational import assign_ids
from ledgerflow.session import run_concurrently, materialize
from ledgerflow.sources.feed import get_daily_bars, explode_bars, get_latest_listings
from ledgerflow.sources.store import Store


def find_missing_quote_windows(store: Store, as_of: date) -> DataFrame:
    """Return the date range of quotes to request for each security ever purchased."""
    holding_spans = quotes.compute_holding_spans(
        store.read(schemas.SECURITIES), store.read(schemas.OPERATIONS), as_of
    )
    return quotes.compute_import_windows(holding_spans, store.read(schemas.PRICES))


def update_securities(store: Store, feed: DataFrame) -> DataFrame:
    """Fill in missing types and markets, and return all securities with a ``changed`` flag."""
    before = store.read(schemas.SECURITIES)
    enriched = quotes.enrich_securities(before, get_latest_listings(feed))
    after = store.replace(schemas.SECURITIES, enriched)
    joined = after.join(
        before.selectExpr("isin", "struct(type, market) AS was"), "isin"
    )
    return joined.selectExpr(
        *after.columns, "NOT struct(type, market) <=> was AS changed"
    )


def refresh_quotes(store: Store, feed: DataFrame, as_of: date) -> DataFrame:
    """Update the securities, then return the missing quotes appended for them.

    Tickers that needed quotes but got none are recorded in ``failed_tickers`` and do not fail
    the job.
    """
    windows = materialize(find_missing_quote_windows(store, as_of))
    feed_bars = explode_bars(feed)
    failed_tickers = quotes.failed_tickers(windows, feed, feed_bars)

    def append_prices() -> DataFrame:
        bars = materialize(quotes.get_latest_bars_in_windows(windows, feed_bars))
        prices = quotes.new_prices(bars, store.read(schemas.PRICES))
        prices_with_ids = assign_ids(
            prices, store.top(schemas.PRICES), quotes.QUOTE_KEY
        )
        return store.append(schemas.PRICES, prices_with_ids)

    appended, *_ = run_concurrently(
        store.spark,
        append_prices,
        lambda: update_securities(store, feed),
        lambda: store.replace(schemas.FAILED_TICKERS, failed_tickers),
    )
    return appended


def restate_prices(store: Store, feed: DataFrame) -> DataFrame:
    """Upsert restated history into the stored quotes, backfilling gaps, and return the changes."""
    changes = materialize(
        quotes.get_restated_prices(
            store.read(schemas.SECURITIES),
            store.read(schemas.PRICES),
            get_daily_bars(feed),
        )
    )
    store.merge(schemas.PRICES, changes)
    return changes
