"""Balance, savings and net worth queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import schemas
from ledgerflow.jobs.refresh import refresh
from ledgerflow.jobs.reports import Reports
from ledgerflow.operators import balances, loans, spending, wealth
from ledgerflow.plans.common import (
    AS_OF,
    read_tables,
    register_report_view,
    working_copy,
)
from ledgerflow.schemas import BALANCES, LOANS, TRANSACTIONS


def balance_history(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each account's month-end value, covering cash and securities at market value."""
    return register_report_view(spark, data_dir, schemas.BALANCE_HISTORY, as_of)


def net_worth_15_months(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each household's assets, debt, net worth and savings for the last 15 months."""
    return register_report_view(spark, data_dir, schemas.NET_WORTH, as_of)


def inbox_to_net_worth(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the nightly pipeline: ingest the inbox and the feed, then write the net worth report."""
    store = working_copy(spark, data_dir)
    refresh(
        store, store.read(schemas.INBOX_FILES), store.read(schemas.MARKET_FEED), as_of
    )
    return store.replace(schemas.NET_WORTH, Reports(store, as_of).net_worth())


def monthly_gross_assets(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Sum each household's account values at every month-end in its history."""
    return wealth.compute_gross_assets(balance_history(spark, data_dir, as_of))


def latest_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored balance snapshot for each account."""
    return balances.get_latest_balances(*read_tables(spark, data_dir, BALANCES))


def monthly_net_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inflows and outflows by account and month, with a running total."""
    return balances.aggregate_monthly_cash_flow(
        *read_tables(spark, data_dir, TRANSACTIONS)
    )


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile snapshots with transactions to expose discrepancies such as missing statements."""
    return balances.reconcile_balances(
        *read_tables(spark, data_dir, BALANCES, TRANSACTIONS)
    )


def overdraft_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which each account had a negative balance."""
    return balances.overdraft_episodes(
        *read_tables(spark, data_dir, BALANCES, TRANSACTIONS)
    )


def savings_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's monthly income, expenses and savings rate from checking accounts."""
    transactions, rules, lookups, accounts = read_tables(
        spark,
        data_dir,
        TRANSACTIONS,
        schemas.CATEGORY_RULES,
        schemas.LOOKUPS,
        schemas.ACCOUNTS,
    )
    report = spending.monthly_spending(transactions, rules, lookups)
    return wealth.compute_savings_rate(report, accounts, lookups)


def debt_service_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly instalment-to-income ratio, ranked among indebted households."""
    repayments = loans.build_repayment_schedule(*read_tables(spark, data_dir, LOANS))
    return wealth.compute_debt_service_ratio(savings_rate(spark, data_dir), repayments)


def cash_projection(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Project each household's cash for the next twelve months from its plans and instalments."""
    snapshots, plans, loans_df = read_tables(
        spark, data_dir, BALANCES, schemas.PLANS, LOANS
    )
    return wealth.cash_projection(
        snapshots, plans, loans.build_repayment_schedule(loans_df), as_of
    )
