"""Streaming job backfills. Each replays entire source tables and returns the target table."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans.common import AS_OF, working_copy
from ledgerflow.schemas import (
    BALANCES,
    INBOX_FILES,
    INGEST_LEDGER,
    MARKET_FEED,
    OPERATIONS,
    TRANSACTIONS,
)
from ledgerflow.streaming import ingest, live
from ledgerflow.streaming.replay import replay_as_stream, replay_in_order


def stream_statement_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest bank statements in arrival order and return the inserted transactions."""
    store = working_copy(spark, data_dir)
    replay_in_order(
        store, INBOX_FILES, partial(ingest.start_statement_ingest, store=store)
    )
    return store.appended(TRANSACTIONS).drop("imported_at")


def stream_broker_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest broker exports in arrival order and return the inserted operations."""
    store = working_copy(spark, data_dir)
    replay_in_order(
        store, INBOX_FILES, partial(ingest.start_broker_ingest, store=store)
    )
    return store.appended(OPERATIONS).drop("id")


def stream_inbox_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all files in arrival order, retrying failures, and return the resulting ledger."""
    store = working_copy(spark, data_dir)
    replay_in_order(
        store, INBOX_FILES, partial(ingest.start_inbox_routing, store=store)
    )
    latest_delivery_cols = ["file_id", "kind", "digest", "status", "reason"]
    aggregate_cols = ["deliveries", "corrected", "attempts"]
    return store.read(INGEST_LEDGER).select(
        *INGEST_LEDGER.key, *latest_delivery_cols, *aggregate_cols
    )


def stream_quote_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily bars from the provider's responses, keeping the latest version of each."""
    store = working_copy(spark, data_dir)
    live.start_quote_bars(
        replay_as_stream(store, MARKET_FEED), store
    ).awaitTermination()
    return store.read(live.QUOTE_BARS).drop("fetched_at")


def stream_monthly_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the monthly spending report as transactions arrive, including any late data."""
    store = working_copy(spark, data_dir)
    live.start_monthly_spending(
        replay_as_stream(store, TRANSACTIONS), store
    ).awaitTermination()
    return store.read(live.SPENDING).drop("batch_id")


def stream_current_balance(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Maintain each account's current balance from the snapshot and transaction streams."""
    store = working_copy(spark, data_dir)
    snapshots = replay_as_stream(store, BALANCES)
    transactions = replay_as_stream(store, TRANSACTIONS)
    live.start_current_balances(
        snapshots, transactions, store, as_of
    ).awaitTermination()
    return store.read(live.BALANCES)


def stream_plan_status(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Maintain the number of settled occurrences of each plan as payments arrive."""
    store = working_copy(spark, data_dir)
    live.start_plan_status(
        replay_as_stream(store, TRANSACTIONS), store, as_of
    ).awaitTermination()
    return store.read(live.PLAN_STATUS)


def stream_portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain open holdings, valued at their latest close, from the trade and quote streams."""
    store = working_copy(spark, data_dir)
    operations = replay_as_stream(store, OPERATIONS)
    feed = replay_as_stream(store, MARKET_FEED)
    live.start_portfolio_value(operations, feed, store).awaitTermination()
    return store.read(live.HOLDINGS)
