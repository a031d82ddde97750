"""Tables maintained incrementally from streams of transactions, snapshots, trades and quotes.

Results are independent of arrival order, and there is no watermark because any month can receive
late data. For the same reason the queries are stateless, as state would grow without bound: each
micro-batch is aggregated on its own and merged idempotently into the stored tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct
from pyspark.sql.streaming import StreamingQuery

from ledgerflow import schemas
from ledgerflow.functions.numbers import signed_quantity
from ledgerflow.jobs.totals import merge_increment, upsert_latest
from ledgerflow.operators.balances import (
    ACCOUNT_KEY,
    compute_current_balances,
    aggregate_daily_flows,
)
from ledgerflow.operators.positions import HOLDING_KEY, filter_trades
from ledgerflow.operators.quotes import filter_listed_securities
from ledgerflow.operators.recurring import (
    aggregate_daily_payments,
    compute_plan_status,
    filter_to_planned_payees,
)
from ledgerflow.operators.relational import first_per_key, filter_by_batch_keys
from ledgerflow.operators.spending import PAYEE_KEY, monthly_spending, with_payee_key
from ledgerflow.operators.valuation import value_at_latest_close
from ledgerflow.schemas import BAR_COLUMNS, MONEY, MONEY_TOTAL, PRICE, VALUATION, Table
from ledgerflow.session import run_concurrently, materialize
from ledgerflow.sources.feed import explode_bars, deduplicate_bars
from ledgerflow.sources.store import Store
from ledgerflow.streaming.runner import start_stream

_RESPONSE_ORDER_COLUMNS = dict(fetched_at="timestamp", response_id="bigint")

QUOTE_BARS = Table(
    "live_quote_bars",
    ["ticker", "date"],
    ticker="string",
    date="date",
    **BAR_COLUMNS,
    **_RESPONSE_ORDER_COLUMNS,
)
SPENDING = Table(
    "live_spending",
    schemas.SPENDING_REPORT.key,
    **schemas.SPENDING_REPORT.columns,
    batch_id="bigint",
)
BALANCES = Table(
    "live_balances",
    ACCOUNT_KEY,
    owner_id="bigint",
    account_id="bigint",
    snapshot_date="date",
    snapshot_value=MONEY,
    later_transactions="bigint",
    balance=MONEY_TOTAL,
)
PLAN_STATUS = Table(
    "live_plan_status",
    ["plan_id"],
    plan_id="bigint",
    owner_id="bigint",
    payments="bigint",
    total_paid_amount=MONEY_TOTAL,
    last_paid_date="date",
    occurrences="bigint",
    settled="bigint",
    next_due_month="date",
)
_POSITION_COLUMNS = dict(
    owner_id="bigint", account_id="bigint", isin="string", total_quantity="bigint"
)
HOLDINGS = Table(
    "live_holdings",
    HOLDING_KEY,
    **_POSITION_COLUMNS,
    quote_date="date",
    close_price=PRICE,
    capital_value=VALUATION,
)

# Intermediate tables used to recompute the affected rows of the tables above.
_ACCOUNT_DAYS = Table(
    "live_account_days",
    [*ACCOUNT_KEY, "date"],
    owner_id="bigint",
    account_id="bigint",
    date="date",
    transactions="bigint",
    flow=MONEY_TOTAL,
    batch_id="bigint",
)
_SNAPSHOTS = Table("live_snapshots", ACCOUNT_KEY, **schemas.BALANCES.columns)
_PAYEE_DAYS = Table(
    "live_payee_days",
    [*PAYEE_KEY, "date"],
    owner_id="bigint",
    is_expense="boolean",
    payee_key="string",
    date="date",
    payments="bigint",
    day_amount=MONEY_TOTAL,
    batch_id="bigint",
)
_POSITIONS = Table(
    "live_positions", HOLDING_KEY, **_POSITION_COLUMNS, batch_id="bigint"
)
_CLOSES = Table(
    "live_closes",
    QUOTE_BARS.key,
    ticker="string",
    date="date",
    close_price=PRICE,
    **_RESPONSE_ORDER_COLUMNS,
)

TABLES = (
    QUOTE_BARS,
    SPENDING,
    BALANCES,
    PLAN_STATUS,
    HOLDINGS,
    _ACCOUNT_DAYS,
    _SNAPSHOTS,
    _PAYEE_DAYS,
    _POSITIONS,
    _CLOSES,
)


def _union_streams(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    """Union two streams as separate struct columns, so that a single writer handles both."""
    return first_df.select(struct("*").alias("first")).unionByName(
        second_df.select(struct("*").alias("second")), allowMissingColumns=True
    )


def _split_batch(batch_df: DataFrame) -> list[DataFrame]:
    return [
        batch_df.filter(f"{side} IS NOT NULL").select(f"{side}.*")
        for side in ("first", "second")
    ]


def start_quote_bars(
    feed_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert one bar per ticker and day; a late, older response never overwrites a newer one."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_latest(
            store,
            QUOTE_BARS,
            deduplicate_bars(explode_bars(batch_df)),
            [*_RESPONSE_ORDER_COLUMNS],
        )

    return start_stream(feed_df, store, QUOTE_BARS.name, process_batch, interval)


def start_monthly_spending(
    transactions_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain the monthly spending report, using the rules and lookups stored at startup."""
    rules_df = store.read(schemas.CATEGORY_RULES)
    lookups_df = store.read(schemas.LOOKUPS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spending_df = monthly_spending(batch_df, rules_df, lookups_df).withColumn(
            "batch_id", lit(batch_id)
        )
        merge_increment(store, SPENDING, spending_df, ["amount"], "batch_id")

    return start_stream(transactions_df, store, SPENDING.name, process_batch, interval)


def start_current_balances(
    snapshots_df: DataFrame,
    transactions_df: DataFrame,
    store: Store,
    as_of: date,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each account's balance: its latest snapshot plus the transactions dated after it."""
    if store.paths(_SNAPSHOTS):
        # as_of may have advanced since the last start, so also refresh accounts no batch updates.
        stored_dfs = map(store.read, (_SNAPSHOTS, _ACCOUNT_DAYS))
        store.replace(BALANCES, compute_current_balances(*stored_dfs, as_of))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_snapshots_df, new_transactions_df = _split_batch(batch_df)
        latest_snapshots_df = first_per_key(
            new_snapshots_df, ACCOUNT_KEY, [desc("date"), desc("id")]
        )
        daily_flows_df = aggregate_daily_flows(new_transactions_df).withColumn(
            "batch_id", lit(batch_id)
        )
        changed_dfs = run_concurrently(
            store.spark,
            lambda: upsert_latest(
                store, _SNAPSHOTS, latest_snapshots_df, ["date", "id"]
            ),
            lambda: merge_increment(
                store,
                _ACCOUNT_DAYS,
                daily_flows_df,
                ["transactions", "flow"],
                "batch_id",
            ),
        )
        account_keys_df = materialize(
            DataFrame.union(*(df.select(*ACCOUNT_KEY) for df in changed_dfs)).distinct()
        )
        current_dfs = map(store.read, (_SNAPSHOTS, _ACCOUNT_DAYS))
        affected_dfs = (
            filter_by_batch_keys(df, account_keys_df, ACCOUNT_KEY) for df in current_dfs
        )
        store.merge(BALANCES, compute_current_balances(*affected_dfs, as_of))

    combined_df = _union_streams(snapshots_df, transactions_df)
    return start_stream(combined_df, store, BALANCES.name, process_batch, interval)


def start_plan_status(
    transactions_df: DataFrame, store: Store, as_of: date, interval: str | None = None
) -> StreamingQuery:
    """Maintain the count of settled occurrences for the plans stored at startup.

    Only payments to payees with a plan are stored, so a plan for a new payee is not backfilled.
    """
    plans_df = with_payee_key(store.read(schemas.PLANS))
    store.replace(
        PLAN_STATUS, compute_plan_status(plans_df, store.read(_PAYEE_DAYS), as_of)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_payments_df = aggregate_daily_payments(
            filter_to_planned_payees(batch_df, plans_df)
        ).withColumn("batch_id", lit(batch_id))
        changed_df = merge_increment(
            store,
            _PAYEE_DAYS,
            daily_payments_df,
            ["payments", "day_amount"],
            "batch_id",
        )
        affected_plans_df = filter_by_batch_keys(plans_df, changed_df, PAYEE_KEY)
        payment_history_df = filter_by_batch_keys(
            store.read(_PAYEE_DAYS), changed_df, PAYEE_KEY
        )
        store.merge(
            PLAN_STATUS,
            compute_plan_status(affected_plans_df, payment_history_df, as_of),
        )

    return start_stream(
        transactions_df, store, PLAN_STATUS.name, process_batch, interval
    )


def start_portfolio_value(
    operations_df: DataFrame,
    feed_df: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each open holding's value at its latest close price, and delete closed holdings."""
    tickers_df = filter_listed_securities(store.read(schemas.SECURITIES)).select(
        "isin", "ticker"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_operations_df, responses_df = _split_batch(batch_df)
        bars_df = deduplicate_bars(explode_bars(responses_df))
        position_deltas_df = (
            filter_trades(new_operations_df)
            .groupBy(*HOLDING_KEY)
            .agg(F.sum(signed_quantity()).alias("total_quantity"))
            .withColumn("batch_id", lit(batch_id))
        )
        changed_positions_df, changed_closes_df = run_concurrently(
            store.spark,
            lambda: merge_increment(
                store, _POSITIONS, position_deltas_df, ["total_quantity"], "batch_id"
            ),
            lambda: upsert_latest(store, _CLOSES, bars_df, [*_RESPONSE_ORDER_COLUMNS]),
        )
        repriced_df = tickers_df.join(
            changed_closes_df.select("ticker").distinct(), "ticker"
        )
        affected_isins_df = materialize(
            changed_positions_df.select("isin")
            .union(repriced_df.select("isin"))
            .distinct()
        )
        positions_df = filter_by_batch_keys(
            store.read(_POSITIONS), affected_isins_df, ["isin"]
        )
        closes_df = filter_by_batch_keys(
            store.read(_CLOSES), tickers_df.join(affected_isins_df, "isin"), ["ticker"]
        )
        holdings_df = value_at_latest_close(positions_df, tickers_df, closes_df)
        store.merge(HOLDINGS, holdings_df, remove=col("total_quantity") <= 0)

    return start_stream(
        _union_streams(operations_df, feed_df),
        store,
        HOLDINGS.name,
        process_batch,
        interval,
    )
