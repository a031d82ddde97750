"""Reconstruct account balances from snapshots and stored transactions.

Ignored transactions are included because they still affect the balance. Transactions are
pre-aggregated by day or month, so each window partition is bounded by one account's date range.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    lit,
    sequence,
    trunc,
)

from ledgerflow.functions.dates import month_end_after, calendar_months_between
from ledgerflow.functions.numbers import signed_amount
from ledgerflow.operators.relational import first_per_key, skew_join
from ledgerflow.schemas import BALANCE_HISTORY, MONEY_TOTAL
from ledgerflow.session import materialize

ACCOUNT_KEY = ["owner_id", "account_id"]


def get_latest_balances(balances: DataFrame) -> DataFrame:
    """Return the latest snapshot per account, as ``snapshot_date`` and ``snapshot_value``."""
    latest_balances = first_per_key(balances, ACCOUNT_KEY, [desc("date"), desc("id")])
    return latest_balances.selectExpr(
        *ACCOUNT_KEY, "date AS snapshot_date", "value AS snapshot_value"
    )


def aggregate_daily_flows(transactions: DataFrame) -> DataFrame:
    """Compute the ``transactions`` count and net ``flow`` per account and day."""
    return transactions.groupBy(*ACCOUNT_KEY, "date").agg(
        expr("count(*) AS transactions"), F.sum(signed_amount()).alias("flow")
    )


def aggregate_monthly_cash_flow(transactions: DataFrame) -> DataFrame:
    """Compute inflow, outflow, and net and cumulative cash flow per account and month."""
    cumulative_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("month_last_day")
    return (
        transactions.groupBy(*ACCOUNT_KEY, expr("last_day(date) AS month_last_day"))
        .agg(
            expr("count(*) AS transactions"),
            expr("sum(IF(is_expense, 0, amount))::decimal(24,2) AS inflow"),
            expr("sum(IF(is_expense, amount, 0))::decimal(24,2) AS outflow"),
        )
        .withColumn("cash_flow", expr("inflow - outflow").cast(MONEY_TOTAL))
        .withColumn(
            "cumulative_cash_flow",
            F.sum("cash_flow").over(cumulative_window).cast(MONEY_TOTAL),
        )
    )


def build_month_spine(latest_balances: DataFrame, start_dates: DataFrame) -> DataFrame:
    """Generate one row per account and month-end.

    The spine runs from the snapshot month back to the last month-end on or before the owner's
    ``first_date``.
    """
    first_month_end = expr("date_sub(trunc(date_add(first_date, 1), 'month'), 1)")
    months_back = greatest(
        calendar_months_between(first_month_end, "snapshot_date"), lit(0)
    )
    return (
        skew_join(latest_balances, start_dates, ["owner_id"], "left")
        .withColumn("back", explode(sequence(lit(0), months_back)))
        .select(
            *ACCOUNT_KEY,
            month_end_after("snapshot_date", expr("-back")).alias("month_last_day"),
            "snapshot_value",
        )
    )


def backcast_balances(spine: DataFrame, cash_flow: DataFrame) -> DataFrame:
    """Compute the ``value`` at each spine month-end as the snapshot minus later months' flows."""
    flows = cash_flow.select(*ACCOUNT_KEY, "month_last_day", "cash_flow")
    desc_window = Window.partitionBy(*ACCOUNT_KEY).orderBy(
        desc("month_last_day"), isnull("snapshot_value")
    )
    subsequent_flow = coalesce(F.sum("cash_flow").over(desc_window), lit(0))
    return (
        spine.unionByName(flows, allowMissingColumns=True)
        .withColumn(
            "value", (col("snapshot_value") - subsequent_flow).cast(MONEY_TOTAL)
        )
        .filter("snapshot_value IS NOT NULL")
        .select(*ACCOUNT_KEY, "month_last_day", "value")
    )


def balance_history(
    balances: DataFrame, transactions: DataFrame, portfolio_values: DataFrame
) -> DataFrame:
    """Return each account's month-end cash and securities values, deduplicating equal values."""
    monthly_flows = materialize(
        transactions.groupBy(
            *ACCOUNT_KEY, expr("last_day(date) AS month_last_day")
        ).agg(
            F.sum(signed_amount()).alias("cash_flow"), expr("min(date) AS first_date")
        )
    )
    start_dates = monthly_flows.groupBy("owner_id").agg(
        expr("min(first_date) AS first_date")
    )
    cash = backcast_balances(
        build_month_spine(get_latest_balances(balances), start_dates), monthly_flows
    )
    holdings = skew_join(portfolio_values, start_dates, ["owner_id"]).filter(
        "month_last_day > first_date"
    )
    values = cash.unionByName(holdings.select(*cash.columns)).distinct()
    return BALANCE_HISTORY.conform(
        values.withColumn("month_first_day", trunc("month_last_day", "month"))
    )


def build_daily_account_activity(
    balances: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return the ``snapshot_value`` (if any), transaction count and ``flow`` per account and day."""
    snapshots = balances.selectExpr(*ACCOUNT_KEY, "date", "id AS snapshot_id", "value")
    signed_amounts = transactions.select(
        *ACCOUNT_KEY, "date", signed_amount().alias("signed")
    )
    return (
        snapshots.unionByName(signed_amounts, allowMissingColumns=True)
        .groupBy(*ACCOUNT_KEY, "date")
        .agg(
            expr("max_by(value, snapshot_id) AS snapshot_value"),
            expr("count(signed) AS transactions"),
            expr("coalesce(sum(signed), 0) AS flow"),
        )
    )


def compute_current_balances(
    balances: DataFrame, daily_flows: DataFrame, as_of: date
) -> DataFrame:
    """Roll each account's latest snapshot forward to ``as_of`` using its ``daily_flows``."""
    return (
        get_latest_balances(balances)
        .join(daily_flows.filter(col("date") <= as_of), ACCOUNT_KEY, "left")
        .withColumn("counts", expr("date > snapshot_date"))
        .groupBy(*ACCOUNT_KEY, "snapshot_date", "snapshot_value")
        .agg(
            expr("sum(IF(counts, transactions, 0)) AS later_transactions"),
            expr(
                "(snapshot_value + sum(IF(counts, flow, 0)))::decimal(24,2) AS balance"
            ),
        )
    )


def reconcile_balances(balances: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute the balance change between consecutive snapshots that transactions do not explain."""
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("date")
    snapshot_totals = (
        build_daily_account_activity(balances, transactions)
        .withColumns(
            {
                name: F.sum(name).over(account_window)
                for name in ("transactions", "flow")
            }
        )
        .filter("snapshot_value IS NOT NULL")
    )
    transaction_count, net_flow, balance_change = (
        col(name) - lag(name).over(account_window)
        for name in ("transactions", "flow", "snapshot_value")
    )
    return snapshot_totals.select(
        *ACCOUNT_KEY,
        "date",
        lag("date").over(account_window).alias("previous_date"),
        transaction_count.alias("transactions"),
        net_flow.cast(MONEY_TOTAL).alias("net_flow"),
        (balance_change - net_flow).cast(MONEY_TOTAL).alias("difference"),
    ).filter("previous_date IS NOT NULL")


def overdraft_episodes(balances: DataFrame, transactions: DataFrame) -> DataFrame:
    """Find the periods when each account had a negative balance, up to its latest snapshot.

    A balance is valid until the next day with transactions, so no rows are generated for days
    without activity.
    """
    desc_window = Window.partitionBy(*ACCOUNT_KEY).orderBy(desc("date"))
    subsequent_flow = F.sum("flow").over(desc_window) - col("flow")
    valid_until = coalesce(date_sub(lag("date").over(desc_window), 1), "snapshot_date")
    return (
        aggregate_daily_flows(transactions)
        .join(get_latest_balances(balances), ACCOUNT_KEY)
        .filter("date <= snapshot_date")
        .withColumns(
            {"balance": col("snapshot_value") - subsequent_flow, "until": valid_until}
        )
        .withColumn("recoveries", count_if(expr("balance >= 0")).over(desc_window))
        .filter("balance < 0")
        .groupBy(*ACCOUNT_KEY, "recoveries")
        .agg(
            expr("min(date) AS start_date"),
            expr("max(until) AS end_date"),
            expr("datediff(max(until), min(date)) + 1 AS days"),
            expr("min(balance)::decimal(24,2) AS lowest_balance"),
            expr("max(until) = max(snapshot_date) AS ongoing"),
        )
        .drop("recoveries")
    )
